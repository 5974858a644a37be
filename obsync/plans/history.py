"""Reconcile and repair a long history, comparing only the station-days that differ.

Each source has two hash trees in ``summaries/<source>``: one for its daily rows and one for the stored records of its
listed stations. Jobs process every whole month that overlaps ``days``, and by default refresh those months in both
trees first. If only some months or one side have changed, refresh just those with ``summarise_history`` and pass
``renew=False`` to avoid reading rows whose hashes match.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from obsync.functions.dates import month_start
from obsync.operators.changes import observations_with_station, op_counts
from obsync.operators.cleaning import normalise_for_comparison
from obsync.operators.hash_tree import HashTree, compare_versions
from obsync.operators.keyed import union_with_label, union_all
from obsync.operators.station_days import StationDays
from obsync.operators.stations import known_ids
from obsync.operators.stored import normalise_records, with_record_keys
from obsync.plans.backfill import stage_backfill, write_backfill
from obsync.runs import ALL_DAYS, DEFAULT_RUN_DATE, DayRange
from obsync.schemas import DAY_KEY, UNCHANGED
from obsync.session import map_concurrently
from obsync.sinks.tables import DatePartitionedTable
from obsync.sinks.workspace import Workspace
from obsync.sources.tables import InputTables
from obsync.specs import SOURCES, Source, Tables

log = logging.getLogger(__name__)

SIDES = ("source", "stored")


def summarise_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: DayRange = ALL_DAYS,
    side: str | None = None,
) -> DataFrame:
    """Refresh the summaries of the months overlapping ``days`` and return station and station-day counts per month.

    If ``side`` is 'source' or 'stored', only that side is refreshed and the other side's tables need not exist. Other
    months are left unchanged.
    """
    if side not in (None, *SIDES):
        raise ValueError(f"side must be one of {', '.join(SIDES)}")
    tables = InputTables(spark, data_dir)
    out = Workspace(spark, out_dir)
    months = days.whole_months()

    def refresh_tree(source: Source, tree_side: str) -> DataFrame:
        nodes = _refresh_summary(
            tables, source, tree_side, out, months
        ).buckets.read_days(months)
        return nodes.withColumns({"source": lit(source.name), "side": lit(tree_side)})

    tree_keys = [
        (source, tree_side)
        for source in SOURCES
        for tree_side in SIDES
        if side in (None, tree_side)
    ]
    nodes = union_all(
        map_concurrently(
            spark, tree_keys, lambda tree_key: refresh_tree(*tree_key)
        ).values()
    )
    count_exprs = F.sum("stations").alias("stations"), F.sum("days").alias(
        "station_days"
    )
    return nodes.groupBy("source", "side", "month_start").agg(*count_exprs)


def diff_history_both_ways(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: DayRange = ALL_DAYS,
    renew: bool = True,
) -> DataFrame:
    """Find every station-day that differs between a source and the stored copy, in either direction.

    A version is a distinct combination of the values that the sync compares. Each day whose version sets differ is
    classified as 'not_stored', 'not_in_source' or 'differs', with counts of source-only, stored-only and shared
    versions. The versions are written to ``history/<source>/versions``, and the counts of skipped and compared
    station-days to ``history/<source>/effort``.
    """
    tables = InputTables(spark, data_dir)
    out = Workspace(spark, out_dir)
    months = days.whole_months()

    def diff_source(source: Source) -> DataFrame:
        differing_days = _find_differing_days(tables, source, out, months, renew)
        daily_rows = source.as_days(differing_days.observations(tables, source))
        stored = normalise_records(
            differing_days.records(tables, source), source.fields
        )
        versions = compare_versions(
            normalise_for_comparison(daily_rows, source.fields),
            stored,
            list(source.fields),
        )
        versions_table = DatePartitionedTable(
            spark, out.path("history", source.name, "versions"), col("obs_day")
        )
        versions_table.replace_days(versions, months)
        return (
            versions_table.read_days(months)
            .groupBy(DAY_KEY)
            .agg(
                when(~bool_or("in_stored"), "not_stored")
                .when(~bool_or("in_source"), "not_in_source")
                .otherwise("differs")
                .alias("finding"),
                count_if(~col("in_stored")).alias("source_only"),
                count_if(~col("in_source")).alias("stored_only"),
                count_if(col("in_source") & col("in_stored")).alias("on_both"),
            )
        )

    return union_with_label("source", map_concurrently(spark, SOURCES, diff_source))


def backfill_differing_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: DayRange = ALL_DAYS,
    renew: bool = True,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write and stage the same changes as ``backfill_all_history``, comparing only days whose summaries differ.

    A day with identical versions on both sides cannot produce a change. Returns add and update counts for each station
    and month with changes.
    """
    tables = InputTables(spark, data_dir)
    out = Workspace(spark, out_dir)
    months = days.whole_months()

    def backfill_source(source: Source) -> DataFrame:
        classified, records = _find_differing_days(
            tables, source, out, months, renew
        ).classify(tables, source)
        write_backfill(classified, records, source, out, months)
        stage_backfill(source, out, months, run_date)
        changes = classified.filter(col("op") != UNCHANGED)
        return changes.groupBy(
            "station_id", month_start("obs_day").alias("month_start")
        ).agg(*op_counts())

    return union_with_label(
        "source", map_concurrently(spark, SOURCES, backfill_source)
    ).drop("unchanged")


def summary_tree(out: Workspace, source: Source, side: str) -> HashTree:
    return HashTree(out, "summaries", source.name, side)


def _refresh_summary(
    tables: Tables, source: Source, side: str, out: Workspace, months: DayRange
) -> HashTree:
    if side == "source":
        normalised = normalise_for_comparison(
            source.as_days(observations_with_station(tables, source, months)),
            source.fields,
        )
    else:
        normalised = normalise_records(
            with_record_keys(tables[source.stored_table], months), source.fields
        )
    tree = summary_tree(out, source, side)
    tree.renew(
        normalised,
        list(source.fields),
        known_ids(source.stations(tables), source),
        months,
    )
    return tree


def _find_differing_days(
    tables: Tables, source: Source, out: Workspace, months: DayRange, renew: bool
) -> StationDays:
    if renew:
        map_concurrently(
            out.spark,
            SIDES,
            lambda side: _refresh_summary(tables, source, side, out, months),
        )
    tree_diff = summary_tree(out, source, "source").differences(
        summary_tree(out, source, "stored"), months
    )
    differing_days = StationDays.of(tree_diff.keys)
    log.info(
        "%s: %d station-days agree and are skipped, %d are compared",
        source,
        tree_diff.skipped_days,
        differing_days.size,
    )
    metrics = {
        "skipped_days": tree_diff.skipped_days,
        "skipped_by_bucket": tree_diff.skipped_by_bucket,
        "compared_days": differing_days.size,
    }
    metric_columns = [
        lit(count).cast("long").alias(name) for name, count in metrics.items()
    ]
    out.table("history", source.name, "effort").replace(
        out.spark.range(1, numPartitions=1).select(metric_columns)
    )
    return differing_days
