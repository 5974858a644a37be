"""Determine which stations the service must create or update, and build the resulting station table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_append, array_join, col, lit, struct

from obsync.operators.keyed import union_with_label
from obsync.operators.stations import (
    SYNCED_FIELDS,
    apply_all_sources,
    build_catalogue,
    classify_stations,
    match_stations,
    merge_stations,
)
from obsync.runs import DEFAULT_RUN, Run
from obsync.schemas import CREATE, UNCHANGED, UPDATE
from obsync.session import map_concurrently
from obsync.sinks.scratch import materialise
from obsync.sinks.tables import Table
from obsync.sinks.workspace import Workspace
from obsync.sources.tables import InputTables
from obsync.specs import CLIMATE, GAUGE, LOGGER, SOURCES, Source


def sync_logger_stations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Classify each logger station that has coordinates as create, update or unchanged, and build its record."""
    return _sync_from_tables(LOGGER, spark, data_dir, out_dir, run)


def sync_climate_stations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Classify each climate station as create, update or unchanged, and build its record."""
    return _sync_from_tables(CLIMATE, spark, data_dir, out_dir, run)


def sync_gauge_stations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Classify each gauge station as create, update or unchanged, and build its record."""
    return _sync_from_tables(GAUGE, spark, data_dir, out_dir, run)


def station_catalogue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Write the stations from all sources to one table, with their derived owner, type, status and coordinates."""
    stations = build_catalogue(InputTables(spark, data_dir), run.run_date.year)
    return Workspace(spark, out_dir).table("station_catalogue").replace(stations)


def upsert_stored_stations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Upsert the three station lists, in nightly sync order, into ``stored_stations`` in the output directory.

    The table is initialised from the input, and all three sources are written in a single commit.
    """
    tables = InputTables(spark, data_dir)
    target = Workspace(spark, out_dir).table("stored_stations")
    stored = target.read() if target.exists() else tables["stored_stations"]
    synced = materialise(
        apply_all_sources(
            match_stations(build_catalogue(tables, run.run_date.year), stored)
        )
    )
    return target.replace(merge_stations(stored, synced))


def station_sync_rounds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Repeat the station sync until the table converges, and return each station's operation history.

    A station that is not ``settled`` would be rewritten every night: it has a missing status or coordinate, or a logger
    and a gauge write conflicting values to its record. The final table is written to ``settled_stations``.
    """
    tables = InputTables(spark, data_dir)
    record = struct("is_stored", *SYNCED_FIELDS)
    state = match_stations(
        build_catalogue(tables, run.run_date.year), tables["stored_stations"]
    )
    state = state.withColumns(
        {f"{s.name}_ops": array().cast("array<string>") for s in SOURCES}
    )
    history_exprs = {
        f"{s.name}_ops": array_append(f"{s.name}_ops", col(f"{s.name}_op"))
        for s in SOURCES
    }
    while True:
        synced = apply_all_sources(state.withColumn("before", record)).withColumns(
            history_exprs
        )
        state = materialise(
            synced.withColumn("changed", record != col("before")).drop("before")
        )
        if state.filter("changed").isEmpty():
            break
    final_table = merge_stations(tables["stored_stations"], state).drop("op")
    Workspace(spark, out_dir).table("settled_stations").replace(final_table)
    return union_with_label(
        "source", {source.name: _op_history(state, source) for source in SOURCES}
    )


def sync_stations(
    stations: DataFrame, stored: DataFrame, source: Source, out: Workspace, run: Run
) -> DataFrame:
    """Classify a prepared station list, and write the records to create and update to separate tables."""
    classified = classify_stations(stations, stored, source, run.run_date.year)
    decisions = station_decisions(out, source, run).replace(classified)

    def write_changes(op: str) -> None:
        records = decisions.filter(col("op") == op).withColumn(
            "monitoring_type", lit(source.monitoring_type)
        )
        station_changes_table(out, source, run, op).replace(records.drop("op"))

    map_concurrently(out.spark, (CREATE, UPDATE), write_changes)
    return decisions


def station_decisions(out: Workspace, source: Source, run: Run) -> Table:
    return out.table("changes", source.name, run.folder, "stations")


def station_changes_table(out: Workspace, source: Source, run: Run, op: str) -> Table:
    return out.table("changes", source.name, run.folder, f"stations_to_{op}")


def _sync_from_tables(
    source: Source, spark: SparkSession, data_dir: str, out_dir: str | None, run: Run
) -> DataFrame:
    tables = InputTables(spark, data_dir)
    return sync_stations(
        source.stations(tables),
        tables["stored_stations"],
        source,
        Workspace(spark, out_dir),
        run,
    )


def _op_history(state: DataFrame, source: Source) -> DataFrame:
    return state.filter(col(source.name).isNotNull()).select(
        "station_id",
        array_join(f"{source.name}_ops", ",").alias("ops"),
        (col(f"{source.name}_op") == UNCHANGED).alias("settled"),
    )
