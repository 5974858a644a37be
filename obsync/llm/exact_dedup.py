"""Exact deduplication using content-defined chunking.

Each text is split at boundaries chosen by a rolling hash and represented by its recipe: the list of its chunk ids.
Recipes are about 1% of the size of the texts, and are grouped and joined in their place.

A chunk id consists of a fingerprint and a variant. The variant is 0 unless there is a fingerprint collision, which is
detected by comparing bytes. Only documents whose fingerprints all match another document's need that comparison.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    lower,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from obsync.llm.batches import rebatch_by_bytes, encode_utf8
from obsync.llm.joins import salted_join, join_sparse, aggregate_with_salts
from obsync.llm.words import GOLDEN_GAMMA, WHITESPACE, segment_ids, segment_positions
from obsync.sinks.scratch import materialise

_WINDOW_BYTES = 8
_WHITESPACE_BYTES = WHITESPACE.encode()
# Composite key that distinguishes rows with the same id.
_ROW_KEY = ["doc_id", "text_sha256"]


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker with a target size of ``chunk_bytes``.

    Chunks range from a quarter of the target to eight times the target. The last chunk may be smaller.
    """

    chunk_bytes: int = 1024
    fingerprint_bits: int = 63

    def cut(self, text: bytes) -> list[bytes]:
        min_size = max(1, self.chunk_bytes // 4)
        max_size = self.chunk_bytes * 8
        windows = np.ndarray(
            max(0, len(text) - _WINDOW_BYTES + 1), "<u8", text or b" ", strides=(1,)
        )
        candidate_ends = (
            np.flatnonzero(windows * GOLDEN_GAMMA <= (2**64 - 1) // self.chunk_bytes)
            + _WINDOW_BYTES
        )
        ends = [0]
        for end in [*candidate_ends.tolist(), len(text)]:
            ends += range(ends[-1] + max_size, end, max_size)
            if end - ends[-1] >= min_size or ends[-1] < end == len(text):
                ends.append(end)
        return [text[start:end] for start, end in pairwise(ends)]

    def fingerprints(self, chunks: list[bytes]) -> list[int]:
        return [
            xxh3_64_intdigest(chunk) >> (64 - self.fingerprint_bits) for chunk in chunks
        ]


def find_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are duplicates if they are identical after removing ASCII whitespace; the digest is of that normalised form.
    Null is treated as empty, and all empty texts form one group. Each group keeps the longest original text, breaking
    ties by smallest id, nulls last. Repeated rows all count towards ``group_size`` and are kept or dropped together.
    A long text is chunked in a single task, which needs a few times its size in memory. Empty input returns no rows.
    """
    recipes = build_chunk_recipes(docs, chunker)
    canonical_id = F.min(struct(-col("n_chars"), col("doc_id").isNull(), "doc_id"))[
        "doc_id"
    ]
    groups = aggregate_with_salts(
        recipes,
        ["recipe"],
        canonical_id.alias("keep_id"),
        count("*").alias("group_size"),
    )
    joined = salted_join(recipes, groups.filter("group_size > 1"), ["recipe"], "left")
    keep_id = when(col("group_size").isNull(), col("doc_id")).otherwise(col("keep_id"))
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        lower(F.hex("text_sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Drop the ids for which ``find_exact_duplicates`` keeps no row. Rows with a null id are always kept."""
    duplicates = (
        find_exact_duplicates(docs, chunker)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"))
        .filter("NOT kept")
    )
    return join_sparse(docs, duplicates.select("doc_id").dropna(), "anti")


def build_chunk_recipes(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return ``doc_id``, ``n_chars``, ``text_sha256`` and ``recipe`` for every row.

    Two rows have the same recipe if and only if their normalised texts are equal.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        encode_utf8(),
        coalesce(length("text"), lit(0)).alias("n_chars"),
    )
    fingerprinted = materialise(_fingerprint_texts(texts, chunker))

    recipe_hashes = fingerprinted.select(
        "doc_id", xxhash64("fingerprints").alias("outline")
    )
    duplicate_hashes = aggregate_with_salts(
        recipe_hashes, ["outline"], count("*").alias("rows")
    ).filter("rows > 1")
    candidate_ids = salted_join(recipe_hashes, duplicate_hashes, ["outline"]).select(
        "doc_id"
    )
    chunks = _extract_chunks(join_sparse(texts, candidate_ids, "semi"), chunker)

    # The only shuffle of chunk contents. Each task sends a chunk once, however many documents contain it.
    chunk_counts = (
        chunks.select("fingerprint", "chunk").distinct().groupBy("fingerprint").count()
    )
    collisions = materialise(chunk_counts.filter("count > 1").select("fingerprint"))
    if collisions.isEmpty():
        fingerprinted = fingerprinted.withColumn(
            "variants", lit(None).cast("array<struct<position:long,variant:int>>")
        )
    else:
        variants = _resolve_fingerprint_collisions(
            chunks.join(collisions, "fingerprint", "left_semi")
        )
        fingerprinted = fingerprinted.withColumn("row", struct(*_ROW_KEY)).join(
            variants, "row", "left"
        )
    return fingerprinted.select(
        "doc_id",
        "n_chars",
        "text_sha256",
        struct("fingerprints", "variants").alias("recipe"),
    )


def _resolve_fingerprint_collisions(chunks: DataFrame) -> DataFrame:
    """Return the positions and variants of each row's colliding chunks. A variant is a rank within a fingerprint."""
    chunks = materialise(chunks.distinct())
    rank = row_number().over(Window.partitionBy("fingerprint").orderBy("chunk")) - 1
    ranked = aggregate_with_salts(chunks, ["fingerprint", "chunk"]).withColumn(
        "variant", rank
    )
    variants = sort_array(collect_list(struct("position", "variant"))).alias("variants")
    return (
        salted_join(chunks, ranked, ["fingerprint", "chunk"])
        .groupBy(struct(*_ROW_KEY).alias("row"))
        .agg(variants)
    )


def _fingerprint_texts(texts: DataFrame, chunker: Chunker) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, digests, chunk_lists in _chunk_batches(batches, chunker):
            fingerprints = pa.array(
                map(chunker.fingerprints, chunk_lists), pa.list_(pa.int64())
            )
            columns = [batch["doc_id"], batch["n_chars"], digests, fingerprints]
            yield pa.record_batch(
                columns, ["doc_id", "n_chars", "text_sha256", "fingerprints"]
            )

    return texts.mapInArrow(
        hash_batches,
        "doc_id long, n_chars int, text_sha256 binary, fingerprints array<long>",
    )


def _extract_chunks(texts: DataFrame, chunker: Chunker) -> DataFrame:
    def explode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, digests, chunk_lists in _chunk_batches(batches, chunker):
            counts = np.array([len(chunks) for chunks in chunk_lists])
            chunks, doc_idx = [
                chunk for chunks in chunk_lists for chunk in chunks
            ], segment_ids(counts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "text_sha256": digests.take(doc_idx),
                    "position": segment_positions(counts),
                    "fingerprint": pa.array(chunker.fingerprints(chunks), pa.int64()),
                    "chunk": pa.array(chunks, pa.binary()),
                }
            )

    schema = (
        "doc_id long, text_sha256 binary, position long, fingerprint long, chunk binary"
    )
    return texts.mapInArrow(explode_chunks, schema)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunker: Chunker
) -> Iterator[tuple[pa.RecordBatch, pa.Array, list[list[bytes]]]]:
    for batch in rebatch_by_bytes(batches, 2 << 20):
        texts = [
            text.translate(None, _WHITESPACE_BYTES)
            for text in batch["text"].to_pylist()
        ]
        digests = pa.array(
            [hashlib.sha256(text).digest() for text in texts], pa.binary()
        )
        yield batch, digests, [chunker.cut(text) for text in texts]
