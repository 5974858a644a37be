"""Word shingles and their b-bit MinHash signatures (Li and König, WWW 2010)."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from hashlib import sha256
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count

from obsync.llm.batches import rebatch_by_bytes
from obsync.llm.words import (
    GOLDEN_GAMMA,
    Words,
    earlier,
    gram_hashes,
    segment_ids,
    segment_positions,
    mix64,
)

_SIGNATURE_SCHEMA = "doc_id long, n_words long, n_shingles long, digest binary, bands array<long>, sketch array<long>"
_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

    Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least ``threshold``. They form
    a candidate pair if all ``band_rows`` MinHash values match in any of the ``bands`` bands. A sketch packs the low
    ``bits`` bits of every MinHash value. A candidate pair is pruned if its sketches differ by ``margin`` standard
    deviations more than expected at the threshold. With the defaults, the false negative rate for pairs at the
    threshold is about three in a million.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    permutations: int = 256
    bands: int = 48
    band_rows: int = 5
    bits: int = 2
    margin: float = 5.0

    def __post_init__(self) -> None:
        if self.permutations % 64 or self.bands * self.band_rows > self.permutations:
            raise ValueError(
                "permutations must be a multiple of 64, and enough for all bands"
            )

    def sign(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_shingles``, SHA-256 ``digest``, ``bands`` and ``sketch`` per text."""

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(self._signatures, rebatch_by_bytes(batches, 512 << 10))

        return docs.mapInArrow(compute_signatures, _SIGNATURE_SCHEMA)

    def shingles(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with its distinct shingle count (``n_shingles``) and distinct hashes (``shingles``)."""

        def compute_shingle_sets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches):
                texts = batch["text"].to_pylist()
                hashes, counts = self._shingle_hashes(Words(texts))
                shingle_sets = [
                    *map(
                        _distinct,
                        np.split(hashes.view(np.int64), np.cumsum(counts)[:-1]),
                    )
                ]
                output = batch.drop_columns("text").append_column(
                    "n_shingles", self._set_sizes(texts, hashes, counts)
                )
                yield output.append_column(
                    "shingles", pa.array(shingle_sets, pa.list_(pa.int64()))
                )

        passthrough_schema = docs.drop("text").schema.toDDL()
        return docs.mapInArrow(
            compute_shingle_sets,
            f"{passthrough_schema}, n_shingles long, shingles array<long>",
        )

    def estimate(self, a: Column, b: Column) -> Column:
        """Estimate Jaccard similarity from two sketch columns."""
        bit_planes = np.arange(self.bits * self.permutations // 64).reshape(
            self.bits, -1
        )
        mismatch_masks = [
            reduce(
                lambda x, y: x.bitwiseOR(y), [a[i].bitwiseXOR(b[i]) for i in indices]
            )
            for indices in bit_planes.T.tolist()
        ]
        return self._corrected(sum(map(bit_count, mismatch_masks)))

    def estimate_rows(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Estimate row-wise Jaccard similarity for two matrices with one sketch per row."""
        mismatch_masks = reduce(
            np.bitwise_or, np.hsplit((a ^ b).view(np.uint64), self.bits)
        )
        return self._corrected(np.bitwise_count(mismatch_masks).sum(axis=1))

    @property
    def lowest_estimate(self) -> float:
        """The estimated similarity below which a candidate pair is pruned."""
        mismatch_prob = (1 - self.threshold) * (1 - 2.0**-self.bits)
        std_dev = sqrt(self.permutations * mismatch_prob * (1 - mismatch_prob))
        return self._corrected(
            ceil(self.permutations * mismatch_prob + self.margin * std_dev) + 0.5
        )

    def linked(self, texts: list[bytes]) -> np.ndarray:
        """Return an adjacency matrix of the pairs that meet the threshold, using exact shingles rather than hashes."""
        text_ids, shingle_ids = self._exact_sets(texts)
        sizes = np.bincount(text_ids, minlength=len(texts))
        is_shared = np.bincount(shingle_ids) > 1
        text_ids = text_ids[is_shared[shingle_ids]]
        column_ids = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]

        intersections = np.zeros((len(texts), len(texts)), np.int64)
        n_columns = int(is_shared.sum())
        block_size = max(1, _MATRIX_CELLS // len(texts))
        for start in range(0, n_columns, block_size):
            block = slice(*np.searchsorted(column_ids, [start, start + block_size]))
            incidence = np.zeros(
                (len(texts), min(block_size, n_columns - start)), np.float32
            )
            incidence[text_ids[block], column_ids[block] - start] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return (intersections > 0) & (
            intersections * threshold.denominator
            >= (sizes[:, None] + sizes - intersections) * threshold.numerator
        )

    def _corrected(self, n_mismatches):
        """Convert a mismatch count to a similarity, correcting for chance low-bit collisions (1 in 2 ** bits)."""
        return 1 - n_mismatches / (self.permutations * (1 - 2.0**-self.bits))

    def _shingle_ends(self, counts: np.ndarray) -> np.ndarray:
        """Return a mask of the words that end a shingle. A text shorter than a shingle has one, at its last word."""
        return segment_positions(counts) >= np.repeat(
            np.minimum(counts, self.shingle_words) - 1, counts
        )

    def _exact_sets(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, shingle id) pairs as two arrays, sorted by shingle id."""
        words = Words(texts)
        word_ids = words.numbered()[0] + 1
        is_end = self._shingle_ends(words.counts)
        ngrams = np.column_stack(
            [
                earlier(word_ids, words.counts, lag)[is_end]
                for lag in range(self.shingle_words)
            ]
        )
        row_type = pa.binary(ngrams.itemsize * self.shingle_words)
        shingles = pa.Array.from_buffers(
            row_type, len(ngrams), [None, pa.py_buffer(ngrams.ravel())]
        ).dictionary_encode()
        pairs = _distinct(
            shingles.indices.to_numpy().astype(np.int64) * len(texts)
            + segment_ids(words.counts)[is_end]
        )
        return pairs % len(texts), pairs // len(texts)

    def _shingle_hashes(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes, including duplicates, and the shingle count per text."""
        hashes = gram_hashes(words.hashes(), words.counts, range(self.shingle_words))
        counts = np.minimum(
            words.counts, np.maximum(words.counts - self.shingle_words + 1, 1)
        )
        return hashes[self._shingle_ends(words.counts)], counts

    def _set_sizes(
        self, texts: list[bytes], hashes: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Count distinct shingles per text. Only texts with duplicate hashes (possible collisions) need a recount."""
        sizes = np.array(
            [
                len(_distinct(text_hashes))
                for text_hashes in np.split(hashes, np.cumsum(counts)[:-1])
            ]
        )
        if len(recount_indices := np.flatnonzero(sizes < counts)):
            sizes[recount_indices] = np.bincount(
                self._exact_sets([texts[i] for i in recount_indices])[0]
            )
        return sizes

    def _signatures(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].to_pylist()
        words = Words(texts)
        hashes, counts = self._shingle_hashes(words)
        minhashes = self._minima(hashes, counts)

        band_hashes = np.tile(np.arange(self.bands, dtype=np.uint64), (len(batch), 1))
        for row in range(self.band_rows):
            band_hashes = mix64(
                band_hashes * GOLDEN_GAMMA
                + minhashes[:, row * self.bands : (row + 1) * self.bands]
            )
        # A product's low bits depend only on the low bits of its factors, so XOR the high half into them.
        minhashes ^= minhashes >> 16
        sketches = np.hstack(
            [np.packbits(minhashes >> bit & 1, axis=1) for bit in range(self.bits)]
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_shingles": self._set_sizes(texts, hashes, counts),
                "digest": [sha256(text).digest() for text in texts],
                "bands": _matrix_to_list_array(band_hashes),
                "sketch": _matrix_to_list_array(sketches),
            }
        )

    def _minima(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one row of MinHash values per text. Multiplying by an odd number permutes the odd 32-bit integers."""
        values = (hashes >> 32).astype(np.uint32) | 1
        factors = (
            mix64(np.arange(1, self.permutations + 1, dtype=np.uint64)) >> 32
        ).astype(np.uint32) | 1
        starts = (np.cumsum(counts) - counts)[counts > 0]
        permuted = np.empty_like(values)
        minima = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
            for factor in factors
        ]
        minhashes = np.zeros((len(counts), self.permutations), np.uint32)
        minhashes[counts > 0] = np.array(minima).T
        return minhashes


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    matrix = np.ascontiguousarray(matrix).view(np.int64)
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], np.int32), matrix.ravel()
    )
