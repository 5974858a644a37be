"""Repair selected date ranges for selected stations, without processing the dates between those ranges."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from obsync.operators.keyed import union_with_label
from obsync.plans.new_loads import sync_station_days
from obsync.runs import DEFAULT_RUN_DATE, Run
from obsync.session import map_concurrently
from obsync.sinks.staging import StagingArea
from obsync.sinks.update_queue import UpdateQueue
from obsync.sinks.workspace import Workspace
from obsync.sources.ranges import RangeList
from obsync.sources.tables import InputTables
from obsync.specs import OBSERVATION_TABLES, SOURCES, Source


def sync_station_ranges(
    spark: SparkSession,
    data_dir: str,
    ranges: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Sync only the listed station date ranges, such as those produced by ``plan_backfill_ranges``.

    ``ranges`` is a path to CSV files (ending in .csv), Parquet files, or a table written by a job. Its columns are
    ``source``, ``station_id``, ``start_day`` and ``end_day``. Ranges are inclusive and may overlap. If any range has a
    missing field, ends before it starts or has an unknown source, the job fails without syncing anything.

    Rows to add and update records are written to ``repairs/<source>/run_date=<date>/list=<digest of the list>``, so
    rerunning a list overwrites only that list's files. Rows to add are also staged for delivery, and updates are
    queued for the next push. Returns the outcome for each listed station-day that has rows.
    """
    tables = InputTables(spark, data_dir, OBSERVATION_TABLES)
    out = Workspace(spark, out_dir)
    run = Run(run_date)
    range_list = RangeList.read(spark, ranges)

    def repair_source(source: Source) -> DataFrame:
        repair_out = Workspace(
            spark,
            out.path("repairs", source.name, run.folder, f"list={range_list.name}"),
        )
        staging = StagingArea(out, source, run, f"repair-{range_list.name}")
        return sync_station_days(
            range_list.station_days(source),
            tables,
            repair_out,
            staging,
            UpdateQueue(out, source),
        )

    return union_with_label("source", map_concurrently(spark, SOURCES, repair_source))
