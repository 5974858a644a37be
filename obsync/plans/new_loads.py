"""Incrementally sync the station-days that have received rows since the last run, regardless of their age.

The nightly run compares a 31-day window and misses anything that arrives later. This job tracks a watermark on
``loaded_at`` instead, so late-arriving data and corrections need no backfill. After one pass over the key and load
timestamp columns, only the affected days are scanned.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from obsync.functions.dates import timestamp_ntz_literal
from obsync.operators.changes import build_updates, summarise_ops_by_day
from obsync.operators.keyed import union_with_label, union_all
from obsync.operators.station_days import StationDays
from obsync.operators.stored import prefilter_updated_records
from obsync.runs import DEFAULT_CUT_OFF, DEFAULT_WATERMARK, DEFAULT_RUN_DATE, Run
from obsync.schemas import ADD, DAY_KEY
from obsync.session import map_concurrently, run_concurrently
from obsync.sinks.files import Files
from obsync.sinks.staging import StagingArea, staged_schema
from obsync.sinks.update_queue import UpdateQueue
from obsync.sinks.workspace import Workspace
from obsync.sources.tables import InputTables
from obsync.specs import OBSERVATION_TABLES, SOURCES, Source, Tables

_TIME_IN_A_NAME = "%Y%m%dT%H%M%S.%f"


def sync_new_loads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: datetime = DEFAULT_CUT_OFF,
    first_mark: datetime = DEFAULT_WATERMARK,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Sync the station-days with rows loaded in ``[watermark, cut_off)`` and return operation counts for each.

    Each affected day is compared using all of its rows loaded before the cut-off. Adds and updates are written to
    ``new_loads/<source>/since=<watermark>``. Adds are also staged for delivery with the other files for ``run_date``,
    and updates are queued for the next push. Only then does the watermark advance to the cut-off, so a restart
    overwrites the interrupted run's output, even with a later cut-off. ``first_mark`` is used until a watermark has
    been saved.
    """
    tables = InputTables(spark, data_dir, OBSERVATION_TABLES, loaded_before=cut_off)
    out = Workspace(spark, out_dir)
    state = Files(spark, out.path("new_loads"))
    watermark = max(
        (datetime.strptime(name, _TIME_IN_A_NAME) for name in state.names("marks")),
        default=first_mark,
    )
    if cut_off < watermark:
        raise ValueError(
            f"the loads before {watermark} have been synced already, so {cut_off} cannot be the cut-off"
        )
    counts = map_concurrently(
        spark,
        SOURCES,
        lambda source: _sync_affected_days(
            tables, source, out, watermark, cut_off, run_date
        ),
    )
    if cut_off > watermark:
        state.publish("marks", cut_off.strftime(_TIME_IN_A_NAME))
    return union_with_label("source", counts)


def sync_station_days(
    keys: DataFrame,
    tables: Tables,
    folder: Workspace,
    staging: StagingArea,
    queue: UpdateQueue,
    cut_off: datetime | None = None,
) -> DataFrame:
    """Sync the station-days in ``keys``, which must be distinct, for the queue's source and return their outcomes.

    Writes ``adds`` and ``updates`` to ``folder``, stages the adds and queues the updates.
    """
    source = queue.source
    station_days = StationDays.of(keys)
    classified, records = station_days.classify(tables, source)
    updates = build_updates(
        classified, prefilter_updated_records(records, classified), source
    )
    adds = classified.filter(col("op") == ADD).select(staged_schema(source).names)
    run_concurrently(
        folder.spark,
        [
            lambda: folder.table("adds").replace(adds),
            lambda: queue.enter(
                classified,
                folder.table("updates").replace(updates),
                station_days,
                cut_off,
            ),
            lambda: staging.stage(adds),
        ],
    )
    return summarise_ops_by_day(classified)


def _sync_affected_days(
    tables: Tables,
    source: Source,
    out: Workspace,
    watermark: datetime,
    cut_off: datetime,
    run_date: date,
) -> DataFrame:
    new_rows = union_all(
        df.filter(col("loaded_at") >= timestamp_ntz_literal(watermark))
        for df in source.observations(tables)
    )
    watermark_label = watermark.strftime(_TIME_IN_A_NAME)
    folder = Workspace(
        out.spark, out.path("new_loads", source.name, f"since={watermark_label}")
    )
    staging = StagingArea(out, source, Run(run_date), f"new_loads-{watermark_label}")
    return sync_station_days(
        new_rows.select(DAY_KEY).distinct(),
        tables,
        folder,
        staging,
        UpdateQueue(out, source),
        cut_off,
    )
