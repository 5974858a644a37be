"""Positional inverted index with exact phrase and proximity search.

The index is partitioned by document: each segment covers a few megabytes of whole documents and has one posting list
per term. Building it requires no shuffle, and posting list length is bounded by segment size even for frequent terms. A
search reads the posting lists for its query terms, groups them by segment and intersects them, rarest term first.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from obsync.llm.batches import rebatch_by_bytes, slice_by_size, encode_utf8
from obsync.llm.joins import join_sparse
from obsync.llm.words import PUNCTUATION_TABLE, Words, segment_ids, segment_positions
from obsync.sinks.scratch import compact_partitions, materialise, scratch_folder
from obsync.sinks.tables import Table

# Each row is either a posting list (term, gaps) or, if the term is empty, document metadata (row_id, doc_id, n_words).
_INDEX_SCHEMA = (
    "segment long, term binary, gaps binary, row_id long, doc_id long, n_words long"
)
_MATCH_SCHEMA = "row_id long, doc_id long, item int, start long, end long"
_GAP_DTYPE = np.dtype("<u4")
_NO_POSITION = 1 << 31
_CANDIDATES_PER_BATCH = 1 << 19


class PhraseIndex:
    """Persisted inverted index. Each input row is a document, even if it has a null or duplicate id or no text."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._rows = Table(spark, path).read()

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, segment_bytes: int = 4 << 20
    ) -> "PhraseIndex":
        """Index every word in ``docs`` and write the index to ``path`` (by default, in the shared checkpoint folder).

        A document is never split across segments, and indexing it uses about twenty times its size in memory.
        """
        spark = docs.sparkSession
        path = path or scratch_folder(spark)

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment in rebatch_by_bytes(batches, segment_bytes):
                yield from _build_inverted_index(segment)

        df = docs.select(
            monotonically_increasing_id().alias("row_id"),
            col("doc_id").cast("long"),
            encode_utf8(),
        )
        Table(spark, path).replace(df.mapInArrow(index_partition, _INDEX_SCHEMA))
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return ``row_id`` (unique within this index), ``doc_id`` and ``n_words`` for each document."""
        return self._rows.filter("row_id IS NOT NULL").select(
            "row_id", "doc_id", "n_words"
        )

    def search(
        self,
        items: DataFrame,
        window: int | None = None,
        slop: int = 0,
        block_bytes: int = 4 << 20,
    ) -> DataFrame:
        """Find occurrences of the texts in ``items``.

        Returns ``row_id``, ``doc_id``, ``item_id`` and the word offsets ``start`` (inclusive) and ``end`` (exclusive).

        Each n-gram of ``window`` words in an item is searched as a phrase. If ``window`` is unset or the item is
        shorter, the whole item is one phrase. A phrase matches where its words appear in order with at most ``slop``
        intervening words in total. Overlapping matches for the same item are merged into one row. Items without words
        never match.

        Items are searched in blocks of about ``block_bytes`` of text to bound the data collected and broadcast. The
        index is scanned only once: multiple blocks share a materialised subset with the postings for all their terms.
        """
        items = items.select("item_id", encode_utf8())
        (total_bytes,) = items.agg(F.sum(octet_length("text") + 16)).first()
        n_blocks = max(1, ceil((total_bytes or 0) / block_bytes))
        index = self._rows if n_blocks == 1 else self._extract(items)
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        matches = [
            self._search_block(index, items.filter(block_id == i), window, slop)
            for i in range(n_blocks)
        ]
        return reduce(DataFrame.union, matches)

    def _extract(self, items: DataFrame) -> DataFrame:
        def extract_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches):
                terms = Words(batch["text"].to_pylist(), PUNCTUATION_TABLE).numbered()[
                    1
                ]
                yield pa.record_batch(
                    {"term": pa.concat_arrays([pa.array([b""]), terms])}
                )

        query_terms = items.mapInArrow(extract_terms, "term binary").distinct()
        return materialise(
            join_sparse(self._rows, query_terms, "semi", ["term"], octet_length("term"))
        )

    def _search_block(
        self, index: DataFrame, items: DataFrame, window: int | None, slop: int
    ) -> DataFrame:
        spark = self._spark
        block = items.distinct().toArrow()
        words = Words(block["text"].to_pylist(), PUNCTUATION_TABLE)
        term_ids, terms = words.numbered()
        queries = spark.sparkContext.broadcast(
            _Queries(len(terms), list(_extract_phrases(term_ids, words.counts, window)))
        )

        query_terms = {
            "term": pa.concat_arrays([pa.array([b""]), terms]),
            "term_id": np.arange(-1, len(terms)),
        }
        postings = index.join(
            broadcast(spark.createDataFrame(pa.table(query_terms))), "term"
        ).drop("term")

        def search_segment(segment: pa.Table) -> pa.Table:
            return _Segment(segment, queries.value.term_count).search(
                queries.value.phrases, slop
            )

        item_ids = spark.createDataFrame(
            pa.table({"item": np.arange(len(block)), "item_id": block["item_id"]})
        )
        matches = (
            postings.groupBy("segment")
            .applyInArrow(search_segment, _MATCH_SCHEMA)
            .join(broadcast(item_ids), "item")
        )
        matches = materialise(
            compact_partitions(
                matches.select("row_id", "doc_id", "item_id", "start", "end")
            )
        )
        queries.destroy()
        return matches


def _build_inverted_index(segment: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Build the index rows for one segment. Positions are segment-relative and delta-encoded in each posting list."""
    words = Words(segment["text"].to_pylist(), PUNCTUATION_TABLE)
    term_ids, terms = words.numbered()
    positions = np.sort(
        term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
    ).astype(_GAP_DTYPE)
    list_offsets = np.concatenate([[0], np.cumsum(np.bincount(term_ids))])
    gaps = np.diff(positions, prepend=np.zeros(1, _GAP_DTYPE))
    gaps[list_offsets[:-1]] = positions[list_offsets[:-1]]
    buffers = [
        None,
        pa.py_buffer(list_offsets * _GAP_DTYPE.itemsize),
        pa.py_buffer(gaps),
    ]
    posting_lists = pa.Array.from_buffers(pa.large_binary(), len(terms), buffers).cast(
        pa.binary()
    )

    def build_batch(*columns: pa.Array) -> pa.RecordBatch:
        segment_id = pa.repeat(segment["row_id"][0], len(columns[0]))
        return pa.record_batch(
            [segment_id, *columns],
            ["segment", "term", "gaps", "row_id", "doc_id", "n_words"],
        )

    nulls = pa.nulls(len(terms), pa.int64())
    empty = pa.repeat(b"", len(segment))
    documents = build_batch(
        empty, empty, segment["row_id"], segment["doc_id"], pa.array(words.counts)
    )
    return [documents, build_batch(terms, posting_lists, nulls, nulls, nulls)]


@dataclass(frozen=True)
class _Phrases:
    """Phrases of equal length, stored as each phrase's item index and a matrix of term ids."""

    items: np.ndarray
    terms: np.ndarray


@dataclass(frozen=True)
class _Queries:
    term_count: int
    phrases: list[_Phrases]


def _extract_phrases(
    term_ids: np.ndarray, word_counts: np.ndarray, window: int | None
) -> Iterator[_Phrases]:
    lengths = np.minimum(word_counts, window) if window else word_counts
    item = segment_ids(word_counts)
    words_left = np.repeat(word_counts, word_counts) - segment_positions(word_counts)
    for length in np.unique(lengths[lengths > 0]):
        starts = np.flatnonzero((lengths[item] == length) & (words_left >= length))
        ngrams = np.column_stack(
            [
                item[starts].astype(np.int32),
                term_ids[starts[:, None] + np.arange(length)],
            ]
        )
        unique_ngrams = np.unique(ngrams, axis=0)
        yield _Phrases(unique_ngrams[:, 0], unique_ngrams[:, 1:])


class _Segment:
    """One segment's document metadata and decoded postings for the query terms."""

    def __init__(self, rows: pa.Table, term_count: int) -> None:
        self._documents = rows.filter(pc.less(rows["term_id"], 0)).sort_by("row_id")
        self._document_starts = np.concatenate(
            [[0], np.cumsum(self._documents["n_words"].to_numpy())]
        )

        postings = rows.filter(pc.greater_equal(rows["term_id"], 0)).sort_by("term_id")
        self._counts = np.zeros(term_count, np.int64)
        self._counts[postings["term_id"].to_numpy()] = (
            pc.binary_length(postings["gaps"]).to_numpy() // _GAP_DTYPE.itemsize
        )
        self._firsts = np.cumsum(self._counts) - self._counts
        gaps = np.frombuffer(b"".join(postings["gaps"].to_pylist()), _GAP_DTYPE)
        prefix_sums = np.concatenate([[0], np.cumsum(gaps, dtype=np.int64)])
        # Pack the postings into one sorted array of term << 32 | position, ending with a larger sentinel value.
        bases = (np.arange(term_count) << 32) - prefix_sums[self._firsts]
        self._postings = np.append(
            prefix_sums[1:] + np.repeat(bases, self._counts), term_count << 32
        )

    def search(self, queries: list[_Phrases], slop: int) -> pa.Table:
        spans = [
            _merge_overlapping_spans(*hits)
            for phrases in queries
            for hits in self._occurrences(phrases, slop)
        ]
        item, start, end = _merge_overlapping_spans(
            *np.concatenate([np.zeros((3, 0), np.int64), *spans], axis=1)
        )
        doc_idx = self._document_at(start)
        offset = self._document_starts[doc_idx]
        matched_docs = self._documents.take(doc_idx)
        columns = [
            matched_docs["row_id"],
            matched_docs["doc_id"],
            item.astype(np.int32),
            start - offset,
            end - offset,
        ]
        return pa.table(columns, ["row_id", "doc_id", "item", "start", "end"])

    def _occurrences(
        self, phrases: _Phrases, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield matches as (item, start, end) arrays, processing candidates in batches of bounded size."""
        min_freq = reduce(
            np.minimum, (self._counts[column] for column in phrases.terms.T)
        )
        candidates = np.flatnonzero(min_freq)
        length = phrases.terms.shape[1]
        for chunk in slice_by_size(
            min_freq[candidates] * (slop + 1) + length, _CANDIDATES_PER_BATCH
        ):
            terms = phrases.terms[candidates[chunk]].astype(np.int64)
            phrase, start = self._intersect(terms, slop)
            end = start
            for offset in range(length):
                end = self._next(terms[phrase, offset], end) + 1
            is_match = (self._next(terms[phrase, 0], start) == start) & (
                end - start <= length + slop
            )
            is_match &= self._document_at(start) == self._document_at(end - 1)
            yield phrases.items[candidates[chunk]][phrase[is_match]].astype(
                np.int64
            ), start[is_match], end[is_match]

    def _intersect(self, terms: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return phrase indices and start positions where every term occurs at its offset or up to ``slop`` later."""
        term_freqs = self._counts[terms]
        freq_order = np.argsort(term_freqs, axis=1)
        min_freq = term_freqs.min(axis=1)
        phrase = segment_ids(min_freq)
        offset = freq_order[phrase, 0]
        start = (
            self._postings[
                self._firsts[terms[phrase, offset]] + segment_positions(min_freq)
            ]
            & 0xFFFFFFFF
        ) - offset
        phrase = np.repeat(phrase, slop + 1)
        start = (start[:, None] - np.arange(slop + 1)).ravel()
        phrase = phrase[start >= 0]
        start = start[start >= 0]
        for rank in range(1, terms.shape[1]):
            offset = freq_order[phrase, rank]
            is_within_slop = (
                self._next(terms[phrase, offset], start + offset)
                <= start + offset + slop
            )
            phrase = phrase[is_within_slop]
            start = start[is_within_slop]
        return phrase, start

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the position of each term's first occurrence at or after the given position."""
        next_postings = self._postings[
            np.searchsorted(self._postings, (terms << 32) + positions)
        ]
        return np.minimum(next_postings - (terms << 32), _NO_POSITION)

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._document_starts, positions, side="right") - 1


def _merge_overlapping_spans(
    item: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Merge overlapping spans for each item and return the stacked (item, start, end) arrays."""
    starts = np.sort(item << 32 | start)
    ends = np.sort(item << 32 | end)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= ends[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    return np.stack([starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF])
