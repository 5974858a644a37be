"""Data skew handling: detect groups that are too large for one task and join them in salted blocks."""

from collections.abc import Sequence
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, lit, xxhash64

from obsync.operators.keyed import (
    full_join,
    union_with_label,
    lookup_join,
    find_duplicate_keys,
    union_all,
)
from obsync.schemas import DAY_KEY
from obsync.sinks.scratch import input_bytes, materialise, materialise_with_metric
from obsync.sinks.sketches import FrequentDays, to_day_keys_df

# Expected number of sampled rows for a key that is exactly at the ``find_hot_keys`` threshold.
_SAMPLE_ROWS_AT_LIMIT = 20
MAX_BROADCAST_KEYS = 100_000

# Approximate Parquet size of a row with a key and a few measures.
_ROW_BYTES = 16


def with_salt(df: DataFrame) -> DataFrame:
    """Add a deterministic ``salt`` column that is stable across task retries.

    The salt hashes the row and, for direct file scans, its position in the file, which also distinguishes duplicates.
    """
    try:
        metadata_cols = [df.metadataColumn("_metadata")]
    except AnalysisException:
        metadata_cols = []
    return df.withColumn("salt", xxhash64(*df.columns, *metadata_cols))


def find_oversized_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys with more than ``max_rows`` rows and their ``group_rows`` count, or None if there are none.

    The result is materialised, so Spark decides whether to broadcast it from its size on disk.
    """
    group_sizes = df.groupBy(*keys).agg(count("*").alias("group_rows"))
    oversized_groups = materialise(group_sizes.filter(col("group_rows") > max_rows))
    return None if oversized_groups.isEmpty() else oversized_groups


def fits_in_one_task(*dfs: DataFrame, times: int = 1) -> bool:
    """Return whether the total input size, multiplied by ``times``, fits in the advisory shuffle partition size."""
    spark = dfs[0].sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    max_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
    return times * sum(map(input_bytes, dfs)) <= max_bytes


def estimate_rows_per_task(*dfs: DataFrame) -> int:
    """Estimate the rows per task from the input size alone, assuming an even distribution."""
    spark = dfs[0].sparkSession
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return sum(map(input_bytes, dfs)) // (_ROW_BYTES * num_tasks)


def find_hot_keys(
    table_thresholds: Sequence[tuple[DataFrame, int]],
    keys: Sequence[str],
    tolerance_factor: int = 20,
) -> DataFrame | None:
    """Return the keys whose estimated row count in any table exceeds its threshold, or None if there are none.

    A table is not scanned if its hot station-days were recorded in a sketch at write time, provided the sketch cannot
    have missed a key above ``tolerance_factor`` times the threshold. For other tables, only the key columns are read
    and a small sample is counted. The output is approximate: use it to choose a plan, never to determine a result.
    """
    sketch_keys, samples = set(), []
    for df, threshold in table_thresholds:
        sketch = FrequentDays.noted_in(df) if list(keys) == DAY_KEY else None
        if sketch and sketch.unseen <= tolerance_factor * threshold:
            sketch_keys.update(sketch.above(threshold))
        else:
            expected_rows = min(threshold, _SAMPLE_ROWS_AT_LIMIT)
            samples.append(
                df.select(*keys, lit(1 / expected_rows).alias("load")).sample(
                    expected_rows / threshold, seed=0
                )
            )
    sketch_key_dfs = (
        [to_day_keys_df(table_thresholds[0][0].sparkSession, sketch_keys)]
        if sketch_keys
        else []
    )
    if not samples:
        return broadcast(sketch_key_dfs[0]) if sketch_key_dfs else None
    sampled_hot_keys = (
        union_all(samples)
        .groupBy(*keys)
        .agg(F.sum("load").alias("load"))
        .filter("load > 1")
        .select(*keys)
    )
    return materialise_hot_keys(union_all([sampled_hot_keys, *sketch_key_dfs]))


def materialise_hot_keys(keys: DataFrame) -> DataFrame | None:
    """Materialise the distinct keys, or return None if there are none.

    Small key sets are broadcast so that isolating the hot rows does not itself shuffle them by key.
    """
    keys, key_count = materialise_with_metric(keys.distinct(), count("*"))
    if not key_count:
        return None
    return broadcast(keys) if key_count <= MAX_BROADCAST_KEYS else keys


def find_duplicate_keys_partitioned(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    partition_rows: int = 250_000,
) -> DataFrame:
    """Run ``find_duplicate_keys`` on a table of mostly unique keys, with about ``partition_rows`` rows per task.

    Map-side aggregation would hold all such rows in memory without shrinking the shuffle, so it is only used for keys
    that exceed ``partition_rows``. The input is read more than once and should be materialised.
    """
    num_partitions = ceil(df.count() / partition_rows)
    if num_partitions <= 1:
        return find_duplicate_keys(df, keys, value_cols)
    hot_keys = find_hot_keys([(df, partition_rows)], keys)
    if hot_keys is None:
        return find_duplicate_keys(
            df.repartition(num_partitions, *keys), keys, value_cols
        )
    subsets = lookup_join(df, hot_keys, keys, "anti").repartition(
        num_partitions, *keys
    ), lookup_join(df, hot_keys, keys, "semi")
    return union_all(
        find_duplicate_keys(subset, keys, value_cols) for subset in subsets
    )


def skew_full_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = 250
) -> DataFrame:
    """Run ``full_join`` with hot keys salted across tasks, since adaptive execution cannot split full outer joins.

    Each side of a hot key is split into blocks of about ``block_rows`` rows. Every pair of left and right blocks gets
    its own join key, so the result matches the unsalted join.
    """
    sides = {"left": left, "right": right}
    hot_keys = find_hot_keys([(df, block_rows) for df in sides.values()], keys)
    if hot_keys is None:
        return full_join(left, right, keys)
    block_counts = materialise(
        lookup_join(
            union_with_label(
                "side", {side: df.select(*keys) for side, df in sides.items()}
            ),
            hot_keys,
            keys,
            "semi",
        )
        .groupBy(*keys)
        .agg(
            *[
                F.ceil(count_if(col("side") == side) / block_rows).alias(
                    f"{side}_blocks"
                )
                for side in sides
            ]
        )
    )

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        return lookup_join(with_salt(sides[side]), block_counts, keys).select(
            *sides[side].columns,
            expr(f"pmod(salt, greatest({side}_blocks, 1)) AS {side}_block"),
            expr(
                f"explode(sequence(0, greatest({other_side}_blocks, 1) - 1)) AS {other_side}_block"
            ),
            expr(f"coalesce({other_side}_blocks > 0, false) AS {side}_has_partner"),
        )

    block_cols = ["left_block", "right_block"]
    joined_df = full_join(
        salt_and_replicate("left", "right"),
        salt_and_replicate("right", "left"),
        [*keys, *block_cols],
    )
    # Hashing may leave a block empty. Rows replicated to it look unmatched but have matches in other blocks.
    is_unmatched_replica = expr(
        "(left_has_partner AND right_has_partner IS NULL) OR (right_has_partner AND left_has_partner IS NULL)"
    )
    return joined_df.filter(~is_unmatched_replica).drop(
        *block_cols, "left_has_partner", "right_has_partner"
    )
