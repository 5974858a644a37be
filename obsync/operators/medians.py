"""Exact median computation for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, median

from obsync.operators.keyed import lookup_join, union_all
from obsync.operators.skew import find_oversized_groups
from obsync.sinks.scratch import materialise

# Spark's built-in ``median`` buffers a group's values in one task, so it is only used for groups up to this size.
MAX_ROWS_PER_TASK = 100_000

_HISTOGRAM_BINS = 4096


def with_median_and_mad(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Add each group's ``group_rows``, exact ``median`` and ``mad`` (median absolute deviation) to its rows.

    Values must be finite. Groups of up to ``task_rows`` rows need one shuffle; larger ones use ``distributed_median``.
    """
    abs_deviation = F.abs(col(value_col) - col("median"))
    group_window = Window.partitionBy(*keys)

    def with_window_stats(small_df: DataFrame) -> DataFrame:
        median_df = small_df.withColumns(
            {
                "group_rows": count("*").over(group_window),
                "median": median(value_col).over(group_window),
            }
        )
        return median_df.withColumn("mad", median(abs_deviation).over(group_window))

    oversized_groups = find_oversized_groups(df, keys, task_rows)
    if oversized_groups is None:
        return with_window_stats(df)
    large_df = materialise(lookup_join(df, oversized_groups, keys, "inner"))
    large_df = lookup_join(
        large_df, distributed_median(large_df, keys, col(value_col)), keys
    )
    large_df = lookup_join(
        large_df,
        distributed_median(large_df, keys, abs_deviation).withColumnRenamed(
            "median", "mad"
        ),
        keys,
    )
    return union_all(
        [with_window_stats(lookup_join(df, oversized_groups, keys, "anti")), large_df]
    )


def distributed_median(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Compute the exact ``median`` of each group without shuffling its values.

    Each iteration builds a histogram of the values between two bounds, then narrows the bounds to the bin containing
    the median. A group converges when that bin has a single distinct value, or the median falls between two bins.
    """
    values = df.select(*keys, value.alias("value"))
    bounds = values.groupBy(*keys).agg(
        count("*").alias("total"),
        lit(0).cast("bigint").alias("below"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        (F.min("value") == F.max("value")).alias("settled"),
    )
    midpoint = expr("if(low = high, low, low / 2 + high / 2) AS median")
    medians = []
    while True:
        bounds = materialise(bounds)
        medians.append(bounds.filter("settled").select(*keys, midpoint))
        unconverged = bounds.filter("NOT settled")
        if unconverged.isEmpty():
            return union_all(medians)
        bounds = _narrow_bounds(values, unconverged, keys)


def _narrow_bounds(
    values: DataFrame, bounds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    in_bounds = lookup_join(values, bounds, keys, "inner").filter(
        "value BETWEEN low AND high"
    )
    # Halve before subtracting to avoid overflow. The upper bound gets its own bin, so every iteration makes progress.
    fraction_sql = "coalesce(try_divide(value / 2 - low / 2, high / 2 - low / 2), 0)"
    bin_index = expr(
        f"if(value = high, {_HISTOGRAM_BINS + 1}, floor({fraction_sql} * {_HISTOGRAM_BINS})) AS bin"
    )
    bins = in_bounds.groupBy(*keys, "total", "below", bin_index).agg(
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    last_rank = col("below") + F.sum("size").over(
        Window.partitionBy(*keys).orderBy("bin")
    )
    median_bins = bins.withColumn("last_rank", last_rank).filter(
        "2 * last_rank >= total AND 2 * (last_rank - size) <= total"
    )
    return median_bins.groupBy(*keys, "total").agg(
        expr("min(last_rank - size) AS below"),
        expr("if(count(*) = 2, min(high), min(low)) AS low"),
        expr("if(count(*) = 2, max(low), max(high)) AS high"),
        expr("count(*) = 2 OR min(low) = max(high) AS settled"),
    )
