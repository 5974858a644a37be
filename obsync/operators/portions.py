"""Split each key's rows into fixed-size chunks without shuffling the whole key to a single task."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr, lit, pmod

from obsync.functions.digests import row_digest
from obsync.operators.keyed import lookup_join
from obsync.operators.skew import find_oversized_groups
from obsync.sinks.scratch import materialise


def assign_chunks(df: DataFrame, key: str, chunk_size: int) -> DataFrame:
    """Add ``portion``, a zero-based chunk index per key. All but a key's last chunk have exactly ``chunk_size`` rows.

    Assignment is independent of row order and partitioning, so a rerun produces the same chunks. An oversized key is
    hashed into buckets of about one chunk each, which are numbered independently and then offset by prefix sums.
    Duplicate rows are collapsed into one row with a count, and expanded again after the final shuffle.
    """
    oversized_groups = find_oversized_groups(df, [key], chunk_size)
    if oversized_groups is None:
        return df.withColumn("portion", lit(0).cast("long"))
    row_counts = lookup_join(
        df.groupBy(df.columns).agg(count("*").alias("_copies")), oversized_groups, [key]
    )
    num_buckets = coalesce(ceil(col("group_rows") / chunk_size), lit(1))
    bucketed_df = materialise(
        row_counts.withColumn("_slice", pmod(row_digest(df.columns), num_buckets))
    )

    bucket_key = [key, "_slice"]
    bucket_sizes = bucketed_df.groupBy(bucket_key).agg(
        F.sum("_copies").alias("_copies")
    )
    bucket_offsets = bucket_sizes.select(
        *bucket_key,
        _preceding_row_count(Window.partitionBy(key).orderBy("_slice")).alias("_start"),
    )
    row_offset = col("_start") + _preceding_row_count(
        Window.partitionBy(bucket_key).orderBy(df.columns)
    )
    indexed_df = lookup_join(bucketed_df, bucket_offsets, bucket_key).withColumn(
        "_start", row_offset
    )

    chunk_index = expr(
        f"explode(sequence(_start div {chunk_size}, (_start + _copies - 1) div {chunk_size}))"
    )
    copy_count_sql = f"least(_start + _copies, (portion + 1) * {chunk_size}) - greatest(_start, portion * {chunk_size})"
    chunked_df = indexed_df.withColumn("portion", chunk_index).repartition(
        key, "portion"
    )
    return chunked_df.withColumn(
        "_copy", expr(f"explode(sequence(1L, {copy_count_sql}))")
    ).select(*df.columns, "portion")


def _preceding_row_count(order: WindowSpec) -> Column:
    return F.sum("_copies").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("_copies")
