"""Deliver late-arriving data to the service: rows missed by the nightly window, and days that change after upload."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, struct

from obsync.operators.changes import (
    build_updates,
    classify_source,
    summarise_ops_by_day,
)
from obsync.operators.keyed import (
    first_per_key,
    union_with_label,
    lookup_join,
    union_all,
)
from obsync.operators.station_days import StationDays
from obsync.operators.stored import with_record_keys
from obsync.plans.backfill import backfill_all_history
from obsync.plans.new_loads import sync_new_loads
from obsync.plans.observation_sync import observation_decisions, write_changes
from obsync.plans.posting import deliver
from obsync.runs import (
    DEFAULT_CUT_OFF,
    DEFAULT_WATERMARK,
    DEFAULT_RUN,
    DEFAULT_RUN_DATE,
    DayRange,
    Run,
)
from obsync.schemas import DAY_KEY, DOUBLE, UPDATE
from obsync.session import map_concurrently
from obsync.sinks.delivery import delivered_rows, uploaded_digest
from obsync.sinks.scratch import materialise
from obsync.sinks.staging import StagingArea, file_label, staged_schema, staging_job
from obsync.sinks.tables import Table
from obsync.sinks.update_queue import UpdateQueue, get_pending_records
from obsync.sinks.workspace import ProgressTracker, Workspace
from obsync.sources.tables import InputTables
from obsync.specs import OBSERVATION_TABLES, SOURCES, STORED_TABLES, Source, Tables

_SOME_DAYS = timedelta(days=5)


def deliver_late_adds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: datetime = DEFAULT_CUT_OFF + _SOME_DAYS,
    first_mark: datetime = DEFAULT_WATERMARK,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Backfill rows loaded before ``first_mark``, sync later loads, and deliver the adds from both jobs.

    Use this to bootstrap incremental syncs with a fully populated service. A day staged by both jobs is delivered from
    the incremental sync, which has more complete data. Returns each delivered station-day with the job that staged it
    and its counts of delivered rows, numeric values and superseded staged rows. Rerunning any step adds no duplicates.
    """
    out = Workspace(spark, out_dir)
    backfill_all_history(
        spark, data_dir, out.root, cut_off=first_mark, run_date=run_date
    )
    sync_new_loads(spark, data_dir, out.root, cut_off, first_mark, run_date)
    return union_with_label(
        "source",
        map_concurrently(spark, SOURCES, lambda source: _delivered_by_day(source, out)),
    )


def queue_late_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: datetime = DEFAULT_CUT_OFF + _SOME_DAYS,
    first_mark: datetime = DEFAULT_WATERMARK,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Backfill rows loaded before ``first_mark``, sync later loads, and queue the updates from both jobs.

    Returns each queued station-day with its record id, latest load timestamp and state: 'waiting' for the next push,
    'sent', or 'withdrawn' because a later load matches the service. Rerunning never restores a stale value.
    """
    out = Workspace(spark, out_dir)
    backfill_all_history(
        spark, data_dir, out.root, cut_off=first_mark, run_date=run_date
    )
    sync_new_loads(spark, data_dir, out.root, cut_off, first_mark, run_date)
    columns = *DAY_KEY, "id AS record_id", "loaded_at", "state"
    return union_with_label(
        "source",
        {
            source: UpdateQueue(out, source).read().selectExpr(*columns)
            for source in SOURCES
        },
    )


def preview_due_updates(
    spark: SparkSession, out_dir: str, table: str = "stored_water"
) -> DataFrame:
    """Return a stored table's queued records exactly as a push would send them, without changing any state.

    A record updated by both the logger and gauge sources is merged into one row with the latest values from either.
    Updates from a nightly sync are included only after a push has attempted them.
    """
    if table not in STORED_TABLES:
        raise ValueError(f"table must be one of {', '.join(STORED_TABLES)}")
    return get_pending_records(
        [UpdateQueue(Workspace(spark, out_dir), source) for source in SOURCES], table
    )


def sync_and_deliver(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Sync the observations loaded up to the run date and deliver the adds, accounting for earlier deliveries.

    The stored tables may predate the last upload, so delivered rows from any source count as stored records for days
    missing from those tables. Such a day is never added again, and is updated if it has new or corrected values.

    These records have no id yet. Their updates are written to ``uploads_to_update`` alongside the usual sync outputs,
    with ``replaces`` identifying the target as source/file label/day/row number within that day in the file. Returns
    the outcome of every station-day. A restart resumes an interrupted run; rerunning a completed one does not
    redeliver its adds.
    """
    tables = InputTables(
        spark, data_dir, OBSERVATION_TABLES, loaded_before=run.end_of_day
    )
    out = Workspace(spark, out_dir)
    progress = ProgressTracker(out, f"sync_and_deliver/{run.folder}", str(run))
    uploads = map_concurrently(
        spark,
        STORED_TABLES,
        lambda name: read_unconfirmed_uploads(tables, name, out, run.days),
    )

    def sync_once(source: Source) -> None:
        progress.once(
            source.name,
            _sync_source,
            tables,
            uploads[source.stored_table],
            source,
            out,
            run,
        )

    # Sync all sources before delivering any, so no source sees another's adds from the same run, even after a restart.
    map_concurrently(spark, SOURCES, sync_once)
    map_concurrently(spark, SOURCES, lambda source: deliver(source, out))
    progress.finish()
    return union_with_label(
        "source",
        {
            s: summarise_ops_by_day(observation_decisions(out, s, run).read())
            for s in SOURCES
        },
    )


def resync_delivered_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_date: date = DEFAULT_RUN_DATE,
    run_date: date = DEFAULT_RUN_DATE + _SOME_DAYS,
) -> DataFrame:
    """Sync and deliver as of ``first_date`` and again as of ``run_date``, and report the outcomes of uploaded days.

    Both runs use ``sync_and_deliver``; the first is skipped if it has already completed in ``out_dir``. For each
    station-day in either run that is missing from the stored tables, returns the first run's delivered row count and
    the second run's operation counts.
    """
    out = Workspace(spark, out_dir)
    first_run = Run(first_date)
    if not ProgressTracker.has_finished(out, f"sync_and_deliver/{first_run.folder}"):
        sync_and_deliver(spark, data_dir, out.root, first_run)
    outcomes = sync_and_deliver(spark, data_dir, out.root, Run(run_date))
    tables = InputTables(spark, data_dir)

    def build_report(source: Source) -> DataFrame:
        stored_keys = (
            with_record_keys(tables[source.stored_table], Run(run_date).days)
            .select(DAY_KEY)
            .distinct()
        )
        second_outcomes = lookup_join(
            outcomes.filter(col("source") == source.name), stored_keys, DAY_KEY, "anti"
        )
        delivered = (
            delivered_rows(out, source)
            .read_days(first_run.days)
            .filter(col("file_label") == file_label(first_run))
        )
        first_adds = (
            delivered.groupBy("station_id", "datetime")
            .count()
            .toDF(*DAY_KEY, "first_adds")
        )
        return first_adds.join(
            second_outcomes.drop("source", "record_id"), DAY_KEY, "full"
        ).fillna(0)

    return union_with_label(
        "source", {source: build_report(source) for source in SOURCES}
    )


def read_unconfirmed_uploads(
    tables: Tables, stored_table: str, out: Workspace, days: DayRange
) -> DataFrame | None:
    """Return delivered rows as keyed records for station-days missing from a stored table.

    Returns None if nothing was delivered. Once the stored table contains a day it takes precedence, since the record
    may have been updated after delivery.
    """
    sources = [
        s
        for s in SOURCES
        if s.stored_table == stored_table and delivered_rows(out, s).paths()
    ]
    if not sources:
        return None
    uploads = union_all(
        _to_keyed_records(delivered_rows(out, source).read_days(days), source)
        for source in sources
    )
    stored = StationDays.of(uploads.select(DAY_KEY).distinct()).records(
        tables, sources[0]
    )
    unconfirmed = lookup_join(
        uploads, stored.select(DAY_KEY).distinct(), DAY_KEY, "anti"
    )
    return materialise(union_all([unconfirmed, stored.filter("false")]))


def upload_updates_table(out: Workspace, source: Source, run: Run) -> Table:
    return out.table("changes", source.name, run.folder, "uploads_to_update")


def _to_keyed_records(delivered: DataFrame, source: Source) -> DataFrame:
    """Convert delivered rows to keyed records.

    Updates target the first source's first row for each day, because the service received that row first.
    """
    return delivered.withColumns(
        {
            "obs_day": col("datetime"),
            "datetime": col("datetime").cast("string"),
            "arrival": struct(
                lit(SOURCES.index(source)).alias("turn"),
                uploaded_digest(source).alias("place"),
            ),
            "replaces": concat_ws(
                "/", lit(source.name), "file_label", "datetime", lit(1)
            ),
        }
    ).drop("file_label")


def _sync_source(
    tables: Tables, uploads: DataFrame | None, source: Source, out: Workspace, run: Run
) -> None:
    columns = [*staged_schema(source).names, "op", "record_id", *source.load_times]
    records = with_record_keys(tables[source.stored_table], run.days)
    classified = classify_source(
        tables, source, run.days, further_records=uploads
    ).select(columns)
    decisions = write_changes(classified, records, source, out, run)
    if uploads is None:
        update_targets = records.filter("false").withColumn("replaces", lit(""))
    else:
        changed_keys = (
            decisions.filter((col("op") == UPDATE) & col("record_id").isNull())
            .select(DAY_KEY)
            .distinct()
        )
        update_targets = first_per_key(
            lookup_join(uploads, changed_keys, DAY_KEY, "semi"), DAY_KEY, ["arrival"]
        )
    upload_updates_table(out, source, run).replace(
        build_updates(decisions, update_targets, source, "replaces")
    )


def _delivered_by_day(source: Source, out: Workspace) -> DataFrame:
    delivered = (
        deliver(source, out).rows.read().withColumnRenamed("datetime", "obs_day")
    )
    value_count = sum(
        count(field.name) for field in delivered.schema if field.dataType == DOUBLE
    )
    daily_counts = delivered.groupBy(*DAY_KEY, staging_job().alias("staged_by"))
    daily_counts = daily_counts.agg(
        count("*").alias("delivered_rows"), value_count.alias("value_count")
    )
    ledgers = union_all(area.ledger() for area in StagingArea.of_all_runs(out, source))
    staged_counts = ledgers.groupBy(DAY_KEY).agg(
        F.sum("row_count").alias("staged_rows")
    )
    superseded_expr = "greatest(staged_rows - delivered_rows, 0) AS superseded_rows"
    return daily_counts.join(staged_counts, DAY_KEY, "left").selectExpr(
        *daily_counts.columns, superseded_expr
    )
