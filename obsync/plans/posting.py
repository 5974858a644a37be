"""Stage new rows per station and deliver the staged files in the service's upload layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from obsync.functions.dates import day_span
from obsync.operators.changes import read_incoming_rows, get_rows_to_add
from obsync.operators.keyed import union_with_label, lookup_join, union_all
from obsync.operators.stored import with_record_keys
from obsync.runs import DEFAULT_RUN, Run
from obsync.schemas import DATE, DAY_KEY, LONG, STRING, struct_of
from obsync.session import map_concurrently
from obsync.sinks.delivery import Delivery, to_upload_layout
from obsync.sinks.scratch import materialise
from obsync.sinks.staging import StagingArea, file_label, staged_schema
from obsync.sinks.tables import empty_dataframe
from obsync.sinks.workspace import Workspace
from obsync.sources.tables import InputTables
from obsync.specs import CLIMATE, GAUGE, LOGGER, SOURCES, Source, Tables

_STAGED_FILES_SCHEMA = struct_of(
    station_id=STRING, run_date=DATE, row_count=LONG, file_label=STRING
)


def post_logger_adds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Stage the logger rows missing from the service, and deliver them in its upload layout."""
    return _post_from_tables(LOGGER, spark, data_dir, out_dir, run)


def post_climate_adds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Stage the climate rows missing from the service, and deliver them in its upload layout."""
    return _post_from_tables(CLIMATE, spark, data_dir, out_dir, run)


def post_gauge_adds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Stage the gauge rows missing from the service, and deliver them in its upload layout."""
    return _post_from_tables(GAUGE, spark, data_dir, out_dir, run)


def staged_file_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Stage new rows for all sources, and return the row count and date range of each station's pending files."""
    tables = InputTables(spark, data_dir)
    out = Workspace(spark, out_dir)
    staged = map_concurrently(
        spark,
        SOURCES,
        lambda s: stage_adds(tables, s, out, run).read().select("file_label", *DAY_KEY),
    )
    files = union_with_label("source", staged).groupBy(
        "source", "station_id", "file_label"
    )
    return files.agg(count("*").alias("row_count"), *day_span())


def deliver_staged_backlog(spark: SparkSession, out_dir: str) -> DataFrame:
    """Deliver the pending files of all sources and run dates without dropping or duplicating any station-day.

    Returns the count and date range of delivered rows for each file staged in ``out_dir``. A day restaged by a later
    run is delivered from that run's file, or stays pending if that file is corrupt. Files from backfills and
    incremental syncs are handled like nightly ones. Delivery is idempotent.
    """
    out = Workspace(spark, out_dir)
    return union_with_label(
        "source",
        map_concurrently(
            spark, SOURCES, lambda source: _delivered_by_file(source, out)
        ),
    )


def stage_adds(tables: Tables, source: Source, out: Workspace, run: Run) -> StagingArea:
    """Stage the run's rows whose station and day have no stored record."""
    staging = StagingArea(out, source, run)
    staging.stage(_materialise_adds(tables, source, run))
    return staging


def deliver(source: Source, out: Workspace) -> Delivery:
    """Append the deliverable rows from a source's pending files, across all run dates, to its delivery table."""
    delivery = Delivery(out, source)
    if delivery.waiting or not delivery.rows.exists():
        delivery.rows.append(delivery.due_rows())
    delivery.finish()
    return delivery


def _materialise_adds(tables: Tables, source: Source, run: Run) -> DataFrame:
    records = with_record_keys(tables[source.stored_table], run.days)
    new_rows = get_rows_to_add(
        read_incoming_rows(tables, source, run.days), records, DAY_KEY
    )
    return materialise(new_rows.select(staged_schema(source).names))


def _post_from_tables(
    source: Source, spark: SparkSession, data_dir: str, out_dir: str | None, run: Run
) -> DataFrame:
    """Stage and deliver the run's new rows, and return the current values of those delivered now or previously."""
    out = Workspace(spark, out_dir)
    new_rows = _materialise_adds(InputTables(spark, data_dir), source, run)
    StagingArea(out, source, run).stage(new_rows)
    delivered_keys = (
        deliver(source, out)
        .rows.read_days(run.days)
        .select("station_id", "datetime")
        .distinct()
    )
    return lookup_join(
        to_upload_layout(new_rows.withColumn("file_label", file_label(run)), source),
        delivered_keys,
        delivered_keys.columns,
        "semi",
    )


def _delivered_by_file(source: Source, out: Workspace) -> DataFrame:
    delivered = (
        deliver(source, out).rows.read().withColumnRenamed("datetime", "obs_day")
    )
    counts = delivered.groupBy("file_label").agg(
        count("*").alias("delivered_rows"), *day_span()
    )
    staging_areas = StagingArea.of_all_runs(out, source)
    manifests = [
        area.files().withColumn("run_date", lit(area.run.run_date))
        for area in staging_areas
    ]
    files = union_all(
        [empty_dataframe(out.spark, _STAGED_FILES_SCHEMA), *manifests]
    ).withColumnRenamed("row_count", "staged_rows")
    return files.join(counts, "file_label", "left").fillna(0).drop("file_label")
