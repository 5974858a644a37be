"""Vectorised tokenisation of text batches into flat arrays, avoiding per-word Python overhead.

Separators and case folding are ASCII-only, so UTF-8 bytes can be tokenised without decoding.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

WHITESPACE = " \t\n\x0b\x0c\r"

_SPACE = ord(" ")
_EIGHT_SPACES = np.uint64(int.from_bytes(b" " * 8))
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lower-cases A-Z and maps separators to spaces."""
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_TABLE = _build_translation_table(WHITESPACE.encode())
PUNCTUATION_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
NON_LETTER_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)


class Words:
    """A tokenised batch of texts, in order and with A-Z lower-cased. ``counts[i]`` is the word count of text ``i``."""

    def __init__(self, texts: Sequence[bytes], split: bytes = WHITESPACE_TABLE) -> None:
        self._data = b" ".join([b"", *texts, b" " * 8]).translate(split)
        in_word = np.frombuffer(self._data, np.uint8) != _SPACE
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = self._edges[::2].copy()
        self._lengths = self._edges[1::2] - self._starts
        text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
        self.counts = np.diff(np.searchsorted(self._starts, text_ends), prepend=0)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        hashes = mix64(self._first_eight)
        pending = np.flatnonzero(self._lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            bytes_left = self._lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ self._eight_bytes(self._starts[pending] + offset, bytes_left)
            )
            pending = pending[bytes_left > 8]
        spans = zip(
            self._starts[pending].tolist(), self._lengths[pending].tolist(), strict=True
        )
        hashes[pending] = np.fromiter(
            (
                xxh3_64_intdigest(self._data[start : start + size])
                for start, size in spans
            ),
            np.uint64,
        )
        return hashes

    def beginnings(self, prefix_length: int) -> np.ndarray:
        """Encode the first ``prefix_length`` bytes (at most eight) of each word as an integer."""
        return self._first_eight & _PREFIX_MASKS[prefix_length]

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and vocabulary. Unaffected by hash collisions."""
        buffers = [
            None,
            pa.py_buffer(np.append(self._edges, len(self._data))),
            pa.py_buffer(self._data),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        encoded = words_and_separators.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary.cast(pa.binary())

    @cached_property
    def _first_eight(self) -> np.ndarray:
        return self._eight_bytes(self._starts, self._lengths)

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        # Words contain no spaces, so XOR with spaces never yields a zero byte that could be mistaken for padding.
        return (sliding_view[starts] ^ _EIGHT_SPACES) & _PREFIX_MASKS[
            np.minimum(lengths, 8)
        ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(counts)), counts)


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the lengths of contiguous segments."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def earlier(values: np.ndarray, counts: np.ndarray, lag: int) -> np.ndarray:
    """Lag per-word values by ``lag`` positions within each text, padding the start of each text with 0."""
    shifted = np.roll(values, lag)
    pad_counts = np.minimum(counts, lag)
    shifted[
        np.repeat(np.cumsum(counts) - counts, pad_counts)
        + segment_positions(pad_counts)
    ] = 0
    return shifted


def gram_hashes(
    hashes: np.ndarray, counts: np.ndarray, lags: Sequence[int]
) -> np.ndarray:
    """For each word, hash the n-gram at the given ``lags``: (0, 1) gives bigrams, and (0, 2) gives skip-grams."""
    ngram_hashes = np.full(len(hashes), sum(1 << lag for lag in lags), np.uint64)
    for lag in lags:
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += earlier(hashes, counts, lag)
    return mix64(ngram_hashes)
