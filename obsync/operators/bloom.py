"""Two Bloom filters: an unbounded one stored as a table, and a size-limited one available to every task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from obsync.sinks.scratch import materialise

# A key sets one bit in each 64-bit word of its block. At 16 bits per key, the false positive rate is about 0.1%.
_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_KEYS_PER_BLOCK = 32

# The size-limited filter uses at most 16 MB, and a key sets four bits in one word. The false positive rate is 0.5% at
# up to half of ``BLOOM_FILTER_CAPACITY`` and 3% at full capacity.
_FILTER_WORDS = 1 << 21
_WORDS_PER_PAGE = 1 << 10
BLOOM_FILTER_CAPACITY = 8 * _FILTER_WORDS

# Number of precomputed four-bit masks, stored after the filter's words. Spark re-evaluates a key and its hash at every
# reference in a predicate, so looking up a mask lets a membership test reference the hash twice rather than per bit.
_PATTERNS = 1 << 14


def build_bloom_filter(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a split-block Bloom filter table that uses about two bytes per distinct key."""
    (key_count,) = rows.agg(approx_count_distinct(xxhash64(*keys))).first()
    block_count = key_count // _KEYS_PER_BLOCK + 1
    words = [bit_or(mask).alias(word) for word, mask in _word_masks(keys).items()]
    return rows.groupBy(_block(keys, block_count).alias("block")).agg(
        *words, lit(block_count).alias("block_count")
    )


def mark_absent(
    rows: DataFrame, bloom_filter: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add ``flag_column``, which is false for every key in the Bloom filter and true for nearly all others."""
    first_block = bloom_filter.select("block_count").first()
    probes = rows.withColumn(
        "block", _block(keys, first_block.block_count if first_block else 1)
    )
    has_unset_bit = greatest(
        *[col(word).bitwiseAND(mask) == 0 for word, mask in _word_masks(keys).items()]
    )
    return probes.join(bloom_filter, "block", "left").select(
        *rows.columns, coalesce(has_unset_bit, lit(True)).alias(flag_column)
    )


def might_be_among(
    keys: DataFrame, key_count: int, columns: Sequence[str | Column]
) -> Column:
    """Return a null-safe predicate that is true if ``columns`` match a row of ``keys``, with rare false positives.

    Rows are tested against a Bloom filter without a join. The column types must match the key types. Exceeding
    ``BLOOM_FILTER_CAPACITY`` increases the false positive rate rather than the filter size.
    """
    page_count = min(_FILTER_WORDS, key_count // 4 + _WORDS_PER_PAGE) // _WORDS_PER_PAGE
    word_count = page_count * _WORDS_PER_PAGE

    def hash_to_indices(*key: str | Column) -> tuple[Column, Column]:
        digest = xxhash64(*key)
        word_index = shiftrightunsigned(digest, 24) % word_count
        pattern_index = word_count + digest.bitwiseAND(_PATTERNS - 1)
        return word_index.cast("int"), pattern_index.cast("int")

    def collect_sorted(order_column: str, value_column: str) -> Column:
        return sort_array(collect_list(struct(order_column, value_column)))[
            value_column
        ]

    index = col("id").cast("int")
    indices = keys.sparkSession.range(word_count + _PATTERNS, numPartitions=1)
    empty_filter = indices.select(
        index, when(index >= word_count, _four_bit_mask(index)).otherwise(0)
    )
    word_index, pattern_index = hash_to_indices(*keys.columns)
    words = (
        keys.select(word_index, _four_bit_mask(pattern_index))
        .union(empty_filter)
        .toDF("word", "bits")
    )
    words = words.groupBy("word").agg(bit_or("bits").alias("bits"))
    # Aggregate into pages first so the final task concatenates a few packed arrays instead of millions of rows.
    pages = words.groupBy(expr(f"word div {_WORDS_PER_PAGE} AS page")).agg(
        collect_sorted("word", "bits").alias("words")
    )
    bloom_filter = materialise(
        pages.agg(flatten(collect_sorted("page", "words")).alias("words"))
    ).scalar()
    word_index, pattern_index = hash_to_indices(*columns)
    return (
        get(bloom_filter, pattern_index).bitwiseAND(
            bitwise_not(get(bloom_filter, word_index))
        )
        == 0
    )


def _four_bit_mask(pattern_index: Column) -> Column:
    bits = [
        call_function(
            "shiftleft", expr("1L"), _bit_position(xxhash64(pattern_index), index)
        )
        for index in range(4)
    ]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def _bit_position(digest: Column, index: int) -> Column:
    return shiftrightunsigned(digest, 6 * index).bitwiseAND(63).cast("int")


def _block(keys: Sequence[str], block_count: int) -> Column:
    return pmod(xxhash64(*keys), lit(block_count))


def _word_masks(keys: Sequence[str]) -> dict[str, Column]:
    second_hash = f"xxhash64(xxhash64({', '.join(keys)}))"
    return {
        word: expr(f"1L << int(({second_hash} >>> {6 * index}) & 63)")
        for index, word in enumerate(_WORD_COLUMNS)
    }
