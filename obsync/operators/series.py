"""Gaps-and-islands analysis and interval merging for time series.

Every window here runs over at most one row per series and day, so its size is bounded by the date range regardless of
how many readings a station sends.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    lag,
    lit,
    make_dt_interval,
    to_date,
)

# Days per bitmap: one for each bit of a long.
_BLOCK_DAYS = 64


def find_consecutive_ranges(
    daily_df: DataFrame, series: Sequence[str], summed: Sequence[str] = ()
) -> DataFrame:
    """Return ``start_day``, ``end_day`` and the ``summed`` totals for each run of distinct, consecutive ``obs_day``."""
    row_number = F.row_number().over(Window.partitionBy(*series).orderBy("obs_day"))
    runs = daily_df.withColumn("run", date_sub("obs_day", row_number)).groupBy(
        *series, "run"
    )
    bounds = [F.min("obs_day").alias("start_day"), F.max("obs_day").alias("end_day")]
    return runs.agg(*bounds, *[F.sum(name).alias(name) for name in summed]).drop("run")


def day_coverage(df: DataFrame, series: Sequence[str]) -> DataFrame:
    """Return the distinct ``obs_day`` count (``reported_days``) and latest date (``last_day``) of each series."""
    grouped_bitmaps = _build_day_bitmaps(df, series).groupBy(*series)
    return grouped_bitmaps.agg(
        F.sum(bit_count("days")).alias("reported_days"),
        F.max("last_day").alias("last_day"),
    )


def find_gaps(df: DataFrame, series: Sequence[str]) -> DataFrame:
    """Return ``gap_start``, ``gap_end`` and ``gap_days`` for each range of missing days within a series."""
    # Days with both neighbours present cannot border a gap, so mask them out before exploding.
    boundary_bits_sql = f"filter(sequence(0, {_BLOCK_DAYS - 1}), i -> getbit(days & ~((days << 1) & (days >>> 1)), i) = 1)"
    boundary_days = (
        _build_day_bitmaps(df, series)
        .selectExpr("*", f"explode({boundary_bits_sql}) AS bit")
        .selectExpr(
            *series,
            f"date_from_unix_date(int(block * {_BLOCK_DAYS} + bit)) AS obs_day",
            "getbit(days << 1, bit) = 1 AS has_day_before",
        )
    )
    previous_day = lag("obs_day").over(Window.partitionBy(*series).orderBy("obs_day"))
    after_gap_df = boundary_days.withColumn("previous", previous_day).filter(
        "NOT has_day_before AND obs_day > date_add(previous, 1)"
    )
    return after_gap_df.select(
        *series,
        date_add("previous", 1).alias("gap_start"),
        date_sub("obs_day", 1).alias("gap_end"),
        (datediff("obs_day", "previous") - 1).alias("gap_days"),
    )


def _build_day_bitmaps(df: DataFrame, series: Sequence[str]) -> DataFrame:
    """Encode the days of each series as bitmaps, to shuffle one row per block of days instead of one per day."""
    block = expr(f"floor(unix_date(obs_day) / {_BLOCK_DAYS}) AS block")
    bitmap = expr(f"bit_or(1L << pmod(unix_date(obs_day), {_BLOCK_DAYS})) AS days")
    return (
        df.filter("obs_day IS NOT NULL")
        .groupBy(*series, block)
        .agg(bitmap, F.max("obs_day").alias("last_day"))
    )


def merge_spells(
    spells: DataFrame, series: Sequence[str], longest_pause: timedelta
) -> DataFrame:
    """Merge intervals (``first_seen``, ``last_seen``, ``reading_count``) that overlap or lie within ``longest_pause``.

    ``longest_pause`` must be at least one day, so that intervals starting on the same day always merge and can be
    pre-aggregated before the shuffle.
    """
    if longest_pause < timedelta(days=1):
        raise ValueError("the longest pause within a spell must be at least one day")
    daily_df = _merge_adjacent_ranges(
        spells.withColumn("spell", to_date("first_seen")), series
    )
    series_window = Window.partitionBy(*series).orderBy("first_seen")
    previous_max_end = F.max("last_seen").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_gap = make_dt_interval(secs=lit(longest_pause.total_seconds()))
    flagged_df = daily_df.withColumn(
        "starts_anew", col("first_seen") > previous_max_end + max_gap
    )
    return _merge_adjacent_ranges(
        flagged_df.withColumn("spell", count_if("starts_anew").over(series_window)),
        series,
    )


def _merge_adjacent_ranges(spells: DataFrame, series: Sequence[str]) -> DataFrame:
    merged_df = spells.groupBy(*series, "spell").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("reading_count").alias("reading_count"),
    )
    return merged_df.drop("spell")
