"""Backfill jobs for data outside the nightly range: full history sync, range planning and replay of missed runs."""

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from obsync.functions.dates import month_start, parse_date_prefix
from obsync.functions.values import number, rounded
from obsync.operators.changes import (
    build_updates,
    classify_all_sources,
    classify_source,
    op_counts,
)
from obsync.operators.keyed import union_with_label, last_per_key, union_all
from obsync.operators.series import find_consecutive_ranges
from obsync.operators.stations import keep_known_stations
from obsync.operators.stored import (
    first_records,
    with_record_keys,
    prefilter_updated_records,
)
from obsync.runs import (
    ALL_DAYS,
    DEFAULT_RUN,
    DEFAULT_RUN_DATE,
    LOOKBACK_DAYS,
    DayRange,
    Run,
)
from obsync.schemas import ADD, DAY_KEY, UNCHANGED, UPDATE
from obsync.session import map_concurrently
from obsync.sinks.scratch import materialise
from obsync.sinks.staging import StagingArea, staged_schema
from obsync.sinks.tables import DatePartitionedTable
from obsync.sinks.update_queue import UpdateQueue
from obsync.sinks.workspace import ProgressTracker, Workspace
from obsync.sources.tables import InputTables
from obsync.specs import GAUGE, SOURCES, Source, Tables

DEFAULT_MISSED_NIGHTS = DayRange(date(2024, 3, 28), date(2024, 4, 3))


def backfill_all_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: DayRange = ALL_DAYS,
    rows_per_step: int = 1_000_000_000,
    cut_off: datetime | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Sync the full observation history of all sources and return operation counts per station and month.

    Adds, updates and counts are written to ``backfill/<source>``, partitioned by month. Passing ``days`` overwrites only
    that range, so a long history can be backfilled in parts and a single month can be rerun. Adds are also staged for
    delivery alongside the other files for ``run_date``, and updates are queued for the next push. If ``cut_off`` is
    set, only rows loaded before it are included, and it is the watermark that ``sync_new_loads`` resumes from.

    Data is processed in monthly batches, and a restart skips completed ones. Small months are combined until the batch
    has ``rows_per_step`` observations.
    """
    tables = InputTables(spark, data_dir, loaded_before=cut_off)
    out = Workspace(spark, out_dir)
    progress = ProgressTracker(
        out, "backfill", f"{days}_{cut_off:%Y%m%dT%H%M%S.%f}" if cut_off else str(days)
    )

    def backfill(source: Source) -> None:
        for batch in _split_into_monthly_batches(
            source.observations(tables, days), days, rows_per_step
        ):
            progress.once(
                f"{source}_{batch}",
                _backfill_source,
                tables,
                source,
                out,
                batch,
                cut_off,
            )
        progress.once(f"{source}_staged", stage_backfill, source, out, days, run_date)

    map_concurrently(spark, SOURCES, backfill)
    progress.finish()
    counts = union_with_label(
        "source",
        {s.name: backfill_table(out, s, "counts").read_days(days) for s in SOURCES},
    )
    return counts.groupBy(
        "source", "station_id", month_start("obs_day").alias("month_start")
    ).agg(*[F.sum(name).alias(name) for name in ("adds", "updates", "unchanged")])


def backfill_table(out: Workspace, source: Source, name: str) -> DatePartitionedTable:
    """Return a source's backfill table: 'adds', 'updates' or daily 'counts'."""
    date_col = parse_date_prefix("datetime") if name == "updates" else col("obs_day")
    return DatePartitionedTable(
        out.spark, out.path("backfill", source.name, name), date_col
    )


def _split_into_monthly_batches(
    observations: list[DataFrame], days: DayRange, rows_per_step: int
) -> list[DayRange]:
    """Split ``days`` at month boundaries into batches of at least ``rows_per_step`` rows. The last may be smaller."""
    months = union_all(
        df.select(month_start("obs_day").alias("month")) for df in observations
    )
    # Check the total first: a plain count avoids evaluating dates and grouping.
    if months.count() <= rows_per_step:
        return [days]
    batches, remaining, batch_size = [], days, 0
    for month, count in sorted(months.groupBy("month").count().collect()):
        if batch_size >= rows_per_step:
            batches.append(
                replace(remaining, end=month - timedelta(days=1), end_time=None)
            )
            remaining = replace(remaining, start=month, start_time=None)
            batch_size = 0
        batch_size += count
    return [*batches, remaining]


def _backfill_source(
    tables: Tables,
    source: Source,
    out: Workspace,
    days: DayRange,
    cut_off: datetime | None,
) -> None:
    columns = *staged_schema(source).names, "op", "record_id", *source.load_times
    classified = materialise(classify_source(tables, source, days).select(*columns))
    records = with_record_keys(
        prefilter_updated_records(tables[source.stored_table], classified), days
    )
    write_backfill(classified, records, source, out, days, cut_off)
    backfill_table(out, source, "counts").replace_days(
        classified.groupBy(*DAY_KEY).agg(*op_counts()), days
    )


def write_backfill(
    classified: DataFrame,
    records: DataFrame,
    source: Source,
    out: Workspace,
    days: DayRange,
    cut_off: datetime | None = None,
) -> None:
    """Overwrite a source's backfilled adds and updates for ``days``, and queue the updates for the next push."""
    outputs = {
        "adds": classified.filter(col("op") == ADD).select(staged_schema(source).names),
        "updates": build_updates(classified, records, source),
    }
    map_concurrently(
        out.spark,
        outputs,
        lambda name: backfill_table(out, source, name).replace_days(
            outputs[name], days
        ),
    )
    UpdateQueue(out, source).enter(
        classified,
        backfill_table(out, source, "updates").read_days(days),
        days,
        cut_off,
    )


def stage_backfill(
    source: Source, out: Workspace, days: DayRange, run_date: date
) -> None:
    """Stage the backfilled adds for ``days``. Backfills of other ranges on the same run date use separate files."""
    adds = backfill_table(out, source, "adds").read_days(days)
    StagingArea(out, source, Run(run_date), f"backfill-{days}").stage(adds)


def plan_backfill_ranges(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each station's contiguous date ranges that are out of sync and older than the nightly lookback window."""
    historical_days = DayRange(end=run.days.start - timedelta(days=1))
    changes = classify_all_sources(
        spark, InputTables(spark, data_dir), historical_days
    ).filter(col("op") != UNCHANGED)
    stale_days = changes.groupBy("source", *DAY_KEY).agg(*op_counts())
    return find_consecutive_ranges(
        stale_days, ["source", "station_id"], summed=["adds", "updates"]
    )


def catch_up_missed_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: DayRange = DEFAULT_MISSED_NIGHTS,
    nights_per_pass: int = 7,
) -> DataFrame:
    """Replay the missed nightly flow syncs for ``days`` in order, each against the previous run's resulting state.

    Up to ``nights_per_pass`` runs are batched into one scan and one commit; a restart resumes from the first uncommitted
    run. Changes are written to ``catch_up/<days>/changes``, partitioned by run date, and the final flows to
    ``catch_up/<days>/state``. Returns operation counts per run date and gauge.
    """
    if not (days.start and days.end):
        raise ValueError("catching up needs both the first and the last missed night")
    tables = InputTables(spark, data_dir)
    out = Workspace(spark, out_dir)
    changes, counts = (
        DatePartitionedTable(
            spark, out.path("catch_up", str(days), name), col("run_date"), "day"
        )
        for name in ("changes", "counts")
    )
    pending_dates = [
        run_date
        for run_date in days.dates()
        if not counts.has_batch(run_date.toordinal())
    ]
    for batch_start in pending_dates[::nights_per_pass]:
        run_dates = DayRange(
            batch_start,
            min(batch_start + timedelta(days=nights_per_pass - 1), days.end),
        )
        scan_range = DayRange(Run(run_dates.start).days.start, run_dates.end)
        flows = keep_known_stations(
            GAUGE.keyed(tables["gauge_flow"], scan_range), GAUGE.stations(tables), GAUGE
        )
        classified = materialise(
            replay_nights(
                flows, _flow_state(tables, changes, batch_start, scan_range), run_dates
            )
        )
        changes.replace_days(classified.filter(col("op") != UNCHANGED), run_dates)
        counts.replace_days(
            classified.groupBy("run_date", "station_id").agg(*op_counts()),
            run_dates,
            run_dates.end.toordinal(),
        )
    final_state = _flow_state(tables, changes, days.end + timedelta(days=1), ALL_DAYS)
    out.table("catch_up", str(days), "state").replace(final_state)
    return GAUGE.with_own_id(counts.read())


def replay_nights(flows: DataFrame, state: DataFrame, run_dates: DayRange) -> DataFrame:
    """Classify each gauge-day for consecutive nightly runs, returning ``run_date``, the key, ``flow`` and ``op``.

    In the first run that includes a load, it is compared with the previous load, or with ``state`` if there is none. It
    then becomes the state, so later runs report it as unchanged until a newer load arrives or its day leaves the
    lookback window.
    """
    loads = flows.select(
        *DAY_KEY,
        greatest(lit(run_dates.start), col("obs_day"), to_date("loaded_at")).alias(
            "first_night"
        ),
        "loaded_at",
        number("obs_value").alias("flow"),
    )
    last_run_date = least(lit(run_dates.end), date_add("obs_day", LOOKBACK_DAYS))
    latest_loads = last_per_key(
        loads.filter(col("first_night") <= last_run_date),
        [*DAY_KEY, "first_night"],
        ["loaded_at"],
    )
    window = Window.partitionBy(*DAY_KEY).orderBy("first_night")
    validity_ranges = (
        latest_loads.withColumn("flow", rounded("flow"))
        .join(state.select(*DAY_KEY, struct("flow").alias("stored")), DAY_KEY, "left")
        .withColumn("before", coalesce(lag(struct("flow")).over(window), "stored"))
        .withColumn(
            "last_night",
            coalesce(date_sub(lead("first_night").over(window), 1), last_run_date),
        )
    )
    op = (
        when(col("run_date") > col("first_night"), UNCHANGED)
        .when(col("before").isNull(), ADD)
        .when(col("before.flow").eqNullSafe(col("flow")), UNCHANGED)
        .otherwise(UPDATE)
    )
    per_run_df = validity_ranges.withColumn(
        "run_date", explode(sequence("first_night", "last_night"))
    )
    return per_run_df.select("run_date", *DAY_KEY, "flow", op.alias("op"))


def _flow_state(
    tables: Tables, changes: DatePartitionedTable, run_date: date, days: DayRange
) -> DataFrame:
    """Return the stored flows for ``days``, upserted with the changes from all runs before ``run_date``."""
    field = GAUGE.fields["flow"]
    stored = first_records(with_record_keys(tables["stored_water"], days), field)
    state = stored.select(*DAY_KEY, rounded(field).alias("flow"))
    if not changes.exists():
        return state
    prior_changes = changes.read_days(
        DayRange(end=run_date - timedelta(days=1))
    ).filter(days.covers("obs_day"))
    latest_changes = last_per_key(prior_changes.drop("op"), DAY_KEY, ["run_date"]).drop(
        "run_date"
    )
    return union_all([state.join(latest_changes, DAY_KEY, "anti"), latest_changes])
