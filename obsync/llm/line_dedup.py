"""Removing lines that many documents share, such as menus, footers and licences, with built-in functions only."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from obsync.llm.joins import salted_join, broadcast_if_small, aggregate_with_salts
from obsync.llm.words import WHITESPACE
from obsync.sinks.scratch import materialise

# Two 64-bit hashes stand for a line: among the lines of 100 TB, thousands would collide in one.
_HASH_COLUMNS = ["hash_a", "hash_b"]


def drop_shared_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Every row of ``docs`` with its ``text`` cleaned, and with ``n_lines`` (before) and ``n_dropped``.

    Lines end at a line feed. Their key is the line without outer ASCII whitespace and with A-Z lower-cased. A key of
    at least ``min_length`` code points that is in at least ``min_documents`` documents loses all its lines, except in
    the document with the largest id.

    A null or empty text has one line and stays as it is. Rows that share an id count as one document, null being the
    smallest id, and each is cleaned on its own. Columns called ``n_lines`` or ``n_dropped`` are replaced. A text is
    split in one task, which holds its lines twice. No rows give no rows.

    Shared lines are found by shuffling hashes and positions. The texts are shuffled once, to meet their losses, unless
    those are small enough to broadcast.
    """
    lines = materialise(_hash_lines(docs, min_length))
    holders = lines.select(*_HASH_COLUMNS, "doc_id").distinct()
    keys = aggregate_with_salts(
        holders,
        _HASH_COLUMNS,
        count("*").alias("documents"),
        F.max("doc_id").alias("keeper"),
    )
    shared = salted_join(
        lines, keys.filter(col("documents") >= min_documents), _HASH_COLUMNS
    )
    losses = (
        shared.filter(~col("doc_id").eqNullSafe(col("keeper")))
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("position").alias("dropped"))
    )

    rows = docs.select(struct("*").alias("row"), xxhash64("text").alias("row_hash"))
    is_its_row = col("row.doc_id").eqNullSafe(col("doc_id")) & (
        col("row_hash") == col("text_hash")
    )
    rows = rows.join(
        broadcast_if_small(losses, size("dropped") * 4 + 16), is_its_row, "left"
    )
    rows = rows.withColumn("lines", _lines("row.text"))

    # As a lambda's argument the lines are split once. A filter pushed in here would split them again for each line.
    rebuilt = transform(
        array("lines"), lambda lines: _remove_lines(lines, col("dropped"))
    )[0]
    cleaned = (
        col("row")
        .withField(
            "text", when(col("dropped").isNull(), col("row.text")).otherwise(rebuilt)
        )
        .withField("n_lines", size("lines").cast("long"))
        .withField("n_dropped", coalesce(array_size("dropped"), lit(0)).cast("long"))
    )
    return rows.select(cleaned.alias("row")).select("row.*")


def _lines(text: str) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _remove_lines(lines: Column, dropped: Column) -> Column:
    kept = array_except(sequence(lit(0), size(lines) - 1), dropped)
    return array_join(transform(kept, lambda position: lines[position]), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    texts = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    lines = texts.select(
        "doc_id", "text_hash", posexplode(_lines("text")).alias("position", "line")
    )
    lines = lines.withColumn("line", btrim("line", lit(WHITESPACE))).filter(
        length("line") >= min_length
    )
    # ``lower`` is much faster, but would also change the letters beyond ASCII.
    is_ascii = length("line") == octet_length("line")
    key = when(is_ascii, lower("line")).otherwise(
        translate("line", ascii_uppercase, ascii_lowercase)
    )
    hashes = [
        xxhash64(lit(seed), "key").alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    ]
    return lines.withColumn("key", key).select(
        "doc_id", "text_hash", "position", *hashes
    )
