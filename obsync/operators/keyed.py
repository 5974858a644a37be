"""Skew-tolerant helpers for deduplicating and joining rows by key."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from obsync.functions.values import quoted


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``, breaking ties on the remaining columns. Nulls sort first.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    return _one_per_key(rows, keys, order, "min")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``, breaking ties on the remaining columns. Nulls sort first."""
    return _one_per_key(rows, keys, order, "max")


def _one_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_function: str
) -> DataFrame:
    sort_columns = [
        *order,
        *(name for name in rows.columns if name not in {*keys, *order}),
    ]
    selected_row = expr(
        f"{agg_function}(struct({', '.join(map(quoted, sort_columns))})) AS picked"
    )
    return rows.groupBy(*keys).agg(selected_row).select(*keys, "picked.*")


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], values: Sequence[str] = ()
) -> DataFrame:
    """Return keys that have multiple rows, with their ``row_count`` and ``version_count`` (distinct ``values``)."""
    versions = rows.groupBy(*keys, *values).agg(count("*").alias("copies"))
    counts = versions.groupBy(*keys).agg(
        F.sum("copies").alias("row_count"), count("*").alias("version_count")
    )
    return counts.filter("row_count > 1")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe join to a lookup table with one row per key, without duplicating the key columns.

    Use this wherever ``rows`` may have hot keys. Adaptive query execution splits a skewed join only if both sides come
    directly from a shuffle. A plain join to an aggregate reuses the aggregate's shuffle and so is never split; the
    null-safe keys force a separate shuffle for the join.
    """
    renamed, condition = _prepare_null_safe_join(lookup, keys)
    return rows.join(renamed, condition, how).drop(*map(_right_key_name, keys))


def full_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a null-safe full outer join and coalesce the key columns."""
    renamed, condition = _prepare_null_safe_join(right, keys)
    merged_keys = {key: coalesce(key, _right_key_name(key)) for key in keys}
    return (
        left.join(renamed, condition, "full")
        .withColumns(merged_keys)
        .drop(*map(_right_key_name, keys))
    )


def _prepare_null_safe_join(
    right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    renamed = right.toDF(
        *(_right_key_name(name) if name in keys else name for name in right.columns)
    )
    return renamed, expr(
        " AND ".join(
            f"{quoted(key)} <=> {quoted(_right_key_name(key))}" for key in keys
        )
    )


def _right_key_name(key: str) -> str:
    return f"_other_{key}"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` that holds each DataFrame's key in ``dfs``."""
    return union_all(
        df.select(lit(str(name)).alias(label_column), "*") for name, df in dfs.items()
    )
