"""Join helpers that handle skewed keys and avoid shuffling document text where possible."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from obsync.operators.bloom import BLOOM_FILTER_CAPACITY, might_be_among
from obsync.operators.keyed import lookup_join, union_all
from obsync.sinks.scratch import compact_partitions, materialise

# Session config key and default for the ``broadcast_if_small`` size threshold, in bytes.
BROADCAST_BYTES_KEY = "spark.obsync.llm.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 32
# Above this many keys, the Bloom filter's false positive rate exceeds 50%.
_MAX_BLOOM_FILTER_KEYS = 4 * BLOOM_FILTER_CAPACITY

SALT_MASK_COLUMN = "salts"
_SALT_COUNT = 64


def aggregate_with_salts(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, salt_by: str = "doc_id"
) -> DataFrame:
    """Aggregate by key for ``salted_join``, adding a bitmask of each group's salts in ``SALT_MASK_COLUMN``."""
    salt_mask = bit_or(call_function("shiftleft", lit(1).cast("long"), _salt(salt_by)))
    return df.groupBy(*keys).agg(*aggregates, salt_mask.alias(SALT_MASK_COLUMN))


def salted_join(
    df: DataFrame,
    agg_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: str = "doc_id",
) -> DataFrame:
    """Join each row to its group's aggregates. Null keys never match.

    Joining on key and salt spreads a hot key over 64 tasks, which adaptive query execution may split further. Each
    aggregate row is replicated only for the salts present in its group, so small groups incur no extra cost.
    """
    # Exploding and then filtering compiles to one generated loop, whereas Spark would interpret an array filter.
    replicated = agg_df.withColumn(
        "salt", explode(sequence(lit(0), lit(_SALT_COUNT - 1)))
    )
    replicated = replicated.filter(bit_get(SALT_MASK_COLUMN, "salt") == 1).drop(
        SALT_MASK_COLUMN
    )
    return (
        df.withColumn("salt", _salt(salt_by))
        .join(replicated, [*keys, "salt"], how)
        .drop("salt")
    )


def broadcast_if_small(
    df: DataFrame, variable_bytes: Column | None = None
) -> DataFrame:
    """Materialise a lookup table and add a join hint based on its measured size.

    The table is broadcast if it fits the ``BROADCAST_BYTES_KEY`` threshold, which avoids shuffling the documents.
    Otherwise a sort-merge join shuffles them once. ``variable_bytes`` is the size of a row's strings and arrays.
    """
    df, _, can_broadcast = _materialise_and_measure(df, variable_bytes)
    return df.hint("broadcast" if can_broadcast else "merge")


def join_sparse(
    docs: DataFrame,
    lookup: DataFrame,
    how: str,
    keys: Sequence[str] = ("doc_id",),
    variable_bytes: Column | None = None,
) -> DataFrame:
    """Join documents to a lookup table that matches few of them, using null-safe key equality.

    ``how`` is 'inner', 'semi', 'left' or 'anti'. A small lookup table is broadcast, as in ``broadcast_if_small``.
    Otherwise a size-bounded Bloom filter selects the documents that may match, and only those are shuffled; 'left' and
    'anti' joins read the rest in a second scan. The filter is skipped if there are too many keys.
    """
    lookup, n_rows, can_broadcast = _materialise_and_measure(lookup, variable_bytes)
    if can_broadcast:
        return lookup_join(docs, lookup.hint("broadcast"), keys, how)
    if n_rows > _MAX_BLOOM_FILTER_KEYS:
        return lookup_join(docs, lookup.hint("merge"), keys, how)
    may_match = might_be_among(
        lookup.select(_normalise_key_types(lookup, keys)),
        n_rows,
        _normalise_key_types(docs, keys),
    )
    joined = lookup_join(docs.filter(may_match), lookup.hint("merge"), keys, how)
    return (
        joined
        if how in ("inner", "semi")
        else union_all([joined, docs.filter(~may_match)])
    )


def _materialise_and_measure(
    df: DataFrame, variable_bytes: Column | None
) -> tuple[DataFrame, int, bool]:
    """The rows as stored, their number, and whether they may be broadcast."""
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    metrics = Observation()
    if variable_bytes is not None:
        row_bytes += coalesce(variable_bytes, lit(0))
    df = materialise(
        compact_partitions(df).observe(
            metrics, count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
        )
    )
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    return df, metrics.get["rows"], (metrics.get["bytes"] or 0) <= threshold


def _normalise_key_types(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Return the key columns with integers cast to long, since a value's hash depends on its integer width."""
    is_integral = {
        field.name: isinstance(field.dataType, IntegralType) for field in df.schema
    }
    return [col(key).cast("long") if is_integral[key] else col(key) for key in keys]


def _salt(column: str) -> Column:
    return pmod(xxhash64(column), lit(_SALT_COUNT)).cast("int")
