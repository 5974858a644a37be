"""Observation sync: classify each daily row as an add, an update or unchanged.

A run writes the classified rows, the full update records and a per-station report to
``changes/<source>/run_date=<date>``, and stages new rows in ``staged/<source>/run_date=<date>``. A missing observation
table is reported and produces no changes.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from obsync.operators.changes import build_updates, classify_source, op_counts
from obsync.operators.keyed import union_with_label
from obsync.operators.stored import with_record_keys, prefilter_updated_records
from obsync.runs import DEFAULT_RUN, Run
from obsync.schemas import ADD
from obsync.session import map_concurrently, run_concurrently
from obsync.sinks.staging import StagingArea, staged_schema
from obsync.sinks.tables import Table
from obsync.sinks.workspace import Workspace
from obsync.sources.tables import InputTables
from obsync.specs import (
    CLIMATE,
    GAUGE,
    LOGGER,
    OBSERVATION_TABLES,
    SOURCES,
    Source,
    Tables,
)


def sync_logger_observations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Compare each daily logger row's four measures with the stored records, and write the changes."""
    return _sync_from_tables(LOGGER, spark, data_dir, out_dir, run)


def sync_climate_observations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Compare each climate row's eleven measures and flags with the stored records, and write the changes."""
    return _sync_from_tables(CLIMATE, spark, data_dir, out_dir, run).drop(
        "station_name"
    )


def sync_gauge_observations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Compare each gauge row's flow, level and published flag with the stored records, and write the changes."""
    return _sync_from_tables(GAUGE, spark, data_dir, out_dir, run)


def build_logger_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Write a full update record for each changed logger row, replacing the stored record's four measures."""
    return _updates_from_tables(LOGGER, spark, data_dir, out_dir, run)


def build_climate_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Write a full update record for each changed climate row, replacing the stored record's measures and flags."""
    return _updates_from_tables(CLIMATE, spark, data_dir, out_dir, run)


def build_gauge_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Write a full update record for each changed gauge row, replacing the stored flow, level and published flag."""
    return _updates_from_tables(GAUGE, spark, data_dir, out_dir, run)


def station_change_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Report each station's added, updated and unchanged row counts, along with its stored record count."""
    tables = InputTables(spark, data_dir)
    report = union_with_label(
        "source",
        map_concurrently(
            spark, SOURCES, lambda source: _change_counts(tables, source, run)
        ),
    )
    return (
        Workspace(spark, out_dir)
        .table("reports", "station_change_counts", run.folder)
        .replace(report)
    )


def write_changes(
    classified: DataFrame, records: DataFrame, source: Source, out: Workspace, run: Run
) -> DataFrame:
    """Write the classified rows and their derived outputs, using the keyed ``records`` they were compared with."""
    decisions = observation_decisions(out, source, run).replace(classified)
    write_derived_outputs(
        decisions, prefilter_updated_records(records, decisions), source, out, run
    )
    return decisions


def write_derived_outputs(
    decisions: DataFrame, records: DataFrame, source: Source, out: Workspace, run: Run
) -> None:
    """Stage the new rows and write the update records and per-station counts from persisted decisions."""
    report = out.table("changes", source.name, run.folder, "station_counts")
    run_concurrently(
        out.spark,
        [
            partial(
                StagingArea(out, source, run).stage, decisions.filter(col("op") == ADD)
            ),
            lambda: record_updates_table(out, source, run).replace(
                build_updates(decisions, records, source)
            ),
            lambda: report.replace(decisions.groupBy("station_id").agg(*op_counts())),
        ],
    )


def observation_decisions(out: Workspace, source: Source, run: Run) -> Table:
    return out.table("changes", source.name, run.folder, "observations")


def record_updates_table(out: Workspace, source: Source, run: Run) -> Table:
    return out.table("changes", source.name, run.folder, "records_to_update")


def _sync_from_tables(
    source: Source, spark: SparkSession, data_dir: str, out_dir: str | None, run: Run
) -> DataFrame:
    tables = InputTables(spark, data_dir, optional=OBSERVATION_TABLES)
    columns = [*staged_schema(source).names, "op", "record_id"]
    classified = classify_source(tables, source, run.days).select(
        *columns, *source.load_times
    )
    records = with_record_keys(tables[source.stored_table], run.days)
    decisions = write_changes(
        classified, records, source, Workspace(spark, out_dir), run
    )
    return source.with_own_id(decisions.select(columns))


def _updates_from_tables(
    source: Source, spark: SparkSession, data_dir: str, out_dir: str | None, run: Run
) -> DataFrame:
    tables = InputTables(spark, data_dir)
    records = with_record_keys(tables[source.stored_table], run.days)
    updates = build_updates(classify_source(tables, source, run.days), records, source)
    return record_updates_table(Workspace(spark, out_dir), source, run).replace(updates)


def _change_counts(tables: Tables, source: Source, run: Run) -> DataFrame:
    counts = (
        classify_source(tables, source, run.days)
        .groupBy("station_id")
        .agg(*op_counts())
    )
    records = with_record_keys(tables[source.stored_table], run.days.widened())
    stored_counts = records.groupBy("station_id").agg(
        count("*").alias("stored_records")
    )
    return counts.join(stored_counts, "station_id", "left").fillna(
        {"stored_records": 0}
    )
