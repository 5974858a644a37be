"""Nightly pipeline: export the source data, then sync the stations and observations of every source."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from obsync.operators.changes import classify_days, clean_incoming, op_counts
from obsync.operators.keyed import lookup_join, union_all
from obsync.operators.skew import fits_in_one_task
from obsync.operators.stored import with_record_keys
from obsync.plans.gather import (
    daily_loads_table,
    gather,
    read_daily_export,
    station_export_table,
)
from obsync.plans.observation_sync import observation_decisions, write_changes
from obsync.plans.station_sync import station_decisions, sync_stations
from obsync.runs import DEFAULT_RUN, Run
from obsync.schemas import ADD, CREATE, DAY_KEY, UNCHANGED, UPDATE
from obsync.sinks.sketches import FrequentDays, materialise_with_sketch
from obsync.sinks.staging import file_label
from obsync.sinks.workspace import ProgressTracker, Workspace
from obsync.sources.tables import InputTables
from obsync.specs import OBSERVATION_TABLES, SOURCES, Source, Tables


def sync_all_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Export and sync all sources, and return row counts by source, kind and operation.

    Each source is compared with the original stored tables and does not see changes from earlier sources. An
    interrupted run resumes from its first incomplete step when restarted with the same dates.
    """
    return run_nightly(
        InputTables(spark, data_dir, optional=OBSERVATION_TABLES),
        Workspace(spark, out_dir),
        run,
    )


def sync_source_from_exports(
    spark: SparkSession,
    data_dir: str,
    exports_dir: str,
    source: Source,
    run: Run,
    out_dir: str | None = None,
) -> DataFrame:
    """Sync one source's stations and observations from existing exports in ``exports_dir``.

    Only the stored tables are read from ``data_dir``, and exports are not modified. Stations are still synced if the
    run date has no daily export; a missing station export is an error. Returns each station's operation, its daily row
    counts by operation and, if it has rows to add, its staged file label.
    """
    tables = InputTables(spark, data_dir)
    exports = Workspace(spark, exports_dir)
    out = Workspace(spark, out_dir)
    stations = _sync_exported_stations(tables, source, exports, out, run).selectExpr(
        "station_id", "op AS station_op"
    )
    decisions = _sync_exported_days(
        _shared_stored_reader(tables, run), source, exports, out, run
    )
    counts = decisions.groupBy("station_id").agg(*op_counts())
    report = stations.join(counts, "station_id", "left").fillna(0)
    return report.withColumn("file_label", when(col("adds") > 0, file_label(run)))


def run_nightly(tables: Tables, out: Workspace, run: Run) -> DataFrame:
    progress = ProgressTracker(out, "nightly", str(run))
    read_stored = _shared_stored_reader(tables, run)
    progress.once("gather", gather, tables, out, run)
    for source in SOURCES:
        progress.once(
            f"{source.name}_stations",
            _sync_exported_stations,
            tables,
            source,
            out,
            out,
            run,
        )
        progress.once(
            f"{source.name}_observations",
            _sync_exported_days,
            read_stored,
            source,
            out,
            out,
            run,
        )
    summary = out.table("reports", "run_summary", run.folder).replace(
        _build_summary(out, run)
    )
    progress.finish()
    return summary


def _sync_exported_stations(
    tables: Tables, source: Source, exports: Workspace, out: Workspace, run: Run
) -> DataFrame:
    return sync_stations(
        station_export_table(exports, source).read(),
        tables["stored_stations"],
        source,
        out,
        run,
    )


def _sync_exported_days(
    stored: Callable[[str], DataFrame],
    source: Source,
    exports: Workspace,
    out: Workspace,
    run: Run,
) -> DataFrame:
    exported = read_daily_export(exports, source, run)
    records = stored(source.stored_table)
    incoming = clean_incoming(
        exported, station_export_table(exports, source).read(), source
    )
    decisions = write_changes(
        classify_days(incoming, records, source, [exported]), records, source, out, run
    )
    if (
        exports.root != out.root
        and (loads := daily_loads_table(exports, source, run)).exists()
    ):
        # Copy the load times of updated days: the push needs them and only reads the output directory.
        updated_keys = decisions.filter(col("op") == UPDATE).select(DAY_KEY).distinct()
        daily_loads_table(out, source, run).replace(
            lookup_join(loads.read(), updated_keys, DAY_KEY, "semi")
        )
    return decisions


def _shared_stored_reader(tables: Tables, run: Run) -> Callable[[str], DataFrame]:
    """Return a cached reader for each stored table's keyed records in the run's date range.

    Unless the records already have a hot-key sketch or fit in one task, they are materialised and sketched in a single
    scan shared by all sources and their updates. This avoids sampling for hot keys per source.
    """

    @cache
    def read_records(table_name: str) -> DataFrame:
        records = with_record_keys(tables[table_name], run.days)
        return (
            records
            if FrequentDays.noted_in(records) or fits_in_one_task(records)
            else materialise_with_sketch(records)
        )

    return read_records


def _build_summary(out: Workspace, run: Run) -> DataFrame:
    kinds = {
        "station": (station_decisions, CREATE),
        "observation": (observation_decisions, ADD),
    }
    summaries = []
    for source in SOURCES:
        for kind, (get_decisions_table, insert_op) in kinds.items():
            ops = [insert_op, UPDATE, UNCHANGED]
            counts = (
                get_decisions_table(out, source, run)
                .read()
                .agg(*[count_if(col("op") == op).alias(op) for op in ops])
            )
            id_columns = [lit(source.name).alias("source"), lit(kind).alias("kind")]
            summaries.append(counts.unpivot(id_columns, ops, "op", "row_count"))
    return union_all(summaries)
