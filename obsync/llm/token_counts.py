"""Token counts for full texts that exactly match the underlying tokenizer library.

Texts are tokenized in batches of similar byte size, and only the counts are returned. Each text is first split at safe
boundaries that no token can span. Splitting on single spaces produces short segments, most of which repeat and are
cached, so they are encoded once per task. Long segments are split again between characters that are never adjacent in
a token, such as at line breaks and punctuation. This keeps tokenizer inputs small unless a text has no safe boundary.
"""

import os
import re
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from obsync.llm.batches import slice_by_size, apply_text_udf

_SPACE = ord(" ")
# Approximate input size per call, since tokenizers use several hundred bytes of memory per character.
CHARACTERS_PER_CALL = 1 << 16
_PIECE_OVERHEAD = 8
# Characters of context to check on each side of a split point.
_CONTEXT = 256
# Limit the per-task cache to about 100 MB.
_MAX_CACHED_PIECES = 750_000
_MAX_CACHED_PIECE_BYTES = 48

# UTF-8 lead bytes that never start a whitespace character, keyed by the character's length in bytes.
_PLAIN_FIRST_BYTES = {
    1: range(0x21, 0x7F),
    2: range(0xC3, 0xE0),
    3: (0xE0, *range(0xE4, 0xEE)),
}
_PLAIN_LENGTH = sum(
    np.uint8(length) * np.isin(range(256), leads)
    for length, leads in _PLAIN_FIRST_BYTES.items()
)

# Matches a space after another character, in any of the three representations that vocabularies use for a space.
_CROSS_WORD_PATTERN = re.compile(".[ Ġ▁]")
_PROBE_TEXT = "It's 12 o'clock, naïve (x) y.\nThe  end 字 z"


class Encoder:
    """Wrapper for a tokenizer backend: ``tokenizers`` for .json files and ``sentencepiece`` for .model files."""

    def __init__(self, file_name: str, content: bytes) -> None:
        self._spell = lambda char: char.replace(" ", "▁")
        if file_name.endswith(".json"):
            from tokenizers import Tokenizer, pre_tokenizers

            tokenizer = Tokenizer.from_buffer(content)
            if "ByteLevel" in repr(tokenizer.pre_tokenizer):
                byte_level = pre_tokenizers.ByteLevel(
                    add_prefix_space=False, use_regex=False
                )
                self._spell = lambda char: byte_level.pre_tokenize_str(char)[0][0]
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = lambda texts: tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            self._entries = lambda: (
                (token, [token_id]) for token, token_id in tokenizer.get_vocab().items()
            )
            self._decode = partial(tokenizer.decode, skip_special_tokens=False)
        elif file_name.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=content)
            self._encode = lambda texts: processor.encode(texts, num_threads=1)
            self._entries = lambda: (
                (processor.id_to_piece(i), [i]) for i in range(len(processor))
            )
            self._decode = processor.decode
        else:
            raise ValueError(
                f"a tokenizer is a .json or a .model file, not {file_name}"
            )

    def lengths(self, texts: list[str], limit: int = CHARACTERS_PER_CALL) -> list[int]:
        """Return the token count of each text, encoding about ``limit`` characters per tokenizer call."""
        char_counts = np.fromiter(map(len, texts), np.int64, len(texts))
        token_counts = []
        for batch_slice in slice_by_size(char_counts + _PIECE_OVERHEAD, limit):
            *short_texts, last_text = texts[batch_slice]
            if len(last_text) <= limit:
                token_counts += map(len, self._encode([*short_texts, last_text]))
            else:
                token_counts += [
                    *map(len, self._encode(short_texts)),
                    self._length_in_parts(last_text, limit),
                ]
        return token_counts

    def cuts(self, text: str, step: int) -> Iterator[int]:
        """Yield offsets at least ``step`` apart that no token spans and where later text can't alter earlier tokens."""
        pos, unsafe = step, set()
        while pos < len(text):
            pair = text[pos - 1 : pos + 1]
            if pair not in unsafe and self._can_cut(
                text[max(0, pos - _CONTEXT) : pos], text[pos : pos + _CONTEXT]
            ):
                yield pos
                pos, unsafe = pos + step, set()
            else:
                unsafe.add(pair)
                pos += 1

    def _can_cut(self, left: str, right: str) -> bool:
        # Tokenization of whitespace and digits can depend on where the run starts.
        if left[-1].isspace() or (left[-1] + right[0]).isnumeric():
            return False
        if (self._spell(left[-1])[-1], self._spell(right[0])[0]) in self._neighbours:
            return False
        left_ids = self._ids([left])
        return self._ids([left + right])[: len(left_ids)] == left_ids

    def _length_in_parts(self, text: str, step: int) -> int:
        """Count tokens in chunks, each with left context because tokenizers treat the start of a text specially."""
        n_tokens = 0
        for start, end in pairwise([0, *self.cuts(text, step), len(text)]):
            context = text[max(0, start - _CONTEXT) : start]
            combined_tokens, context_tokens = self._encode(
                [context + text[start:end], context]
            )
            n_tokens += len(combined_tokens) - len(context_tokens)
        return n_tokens

    @cached_property
    def _neighbours(self) -> set[tuple[str, str]]:
        """All pairs of symbols that are adjacent in at least one vocabulary token."""
        return {pair for token, _ in self._entries() for pair in pairwise(token)}

    def space_to_keep(self) -> bytes | None:
        """Return the prefix to keep when splitting on a space: the space, or empty bytes if the tokenizer adds its own.

        Return None if tokens may span spaces, in which case texts are encoded without splitting on spaces.
        """
        if any(
            _CROSS_WORD_PATTERN.search(token) and self._decode(ids).strip()
            for token, ids in self._entries()
        ):
            return None
        first, *rest = re.split(r"(?<=\S) (?=\S)", _PROBE_TEXT)
        for prefix in (" ", ""):
            if self._ids([first, *(prefix + segment for segment in rest)]) == self._ids(
                [_PROBE_TEXT]
            ):
                return prefix.encode()
        return None

    def _ids(self, texts: list[str]) -> list[int]:
        return [
            token_id
            for encoding in self._encode(texts)
            for token_id in getattr(encoding, "ids", encoding)
        ]


def count_tokens(
    docs: DataFrame, tokenizer_file: str, batch_bytes: int = 4 << 20
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each document's full text, replacing any existing columns with those names.

    No special tokens, truncation or padding are applied. Null text is treated as empty, and ids are ignored. A very
    long text needs about twenty times its size in memory. Empty input gives empty output.

    The tokenizer file is read on the driver and broadcast. A bare file name is resolved against ``$TOKENIZER_DIR``.
    """
    path = Path(tokenizer_file)
    if path.name == tokenizer_file:
        path = os.environ.get("TOKENIZER_DIR", ".") / path
    file_name, content = path.name, path.read_bytes()
    space_prefix = Encoder(file_name, content).space_to_keep()
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(content)

    def count(batches: Iterator[list[bytes]]) -> Iterator[pa.Array]:
        # Disable tokenizer parallelism, since Spark allocates one core to this task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = _TokenCounter(Encoder(file_name, tokenizer_bc.value), space_prefix)
        return (pa.array(counter.count(texts), pa.int64()) for texts in batches)

    return docs.withColumns(
        {
            "n_bytes": _byte_count(),
            "n_tokens": apply_text_udf(count, "long", "text", batch_bytes),
        }
    )


def _byte_count() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")


def find_safe_boundaries(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces between two non-whitespace characters of the same text."""
    spaces = np.flatnonzero(data[:-1] == _SPACE)
    after_non_space = np.zeros(len(spaces), bool)
    for length in _PLAIN_FIRST_BYTES:
        after_non_space |= (
            _PLAIN_LENGTH[data.take(spaces - length, mode="clip")] == length
        )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[text_starts] = True
    return spaces[
        after_non_space
        & (_PLAIN_LENGTH[data[spaces + 1]] > 0)
        & ~is_start[spaces]
        & ~is_start[spaces + 1]
    ]


class _TokenCounter:
    def __init__(self, encoder: Encoder, space_prefix: bytes | None) -> None:
        self._encoder = encoder
        self._space = space_prefix
        self._known: dict[bytes, int] = {}

    def count(self, texts: list[bytes]) -> np.ndarray:
        if self._space is None:
            return self._lengths(texts)
        data = b"".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        boundaries = find_safe_boundaries(np.frombuffer(data, np.uint8), text_starts)
        insert_indices = np.searchsorted(boundaries, text_starts)
        offsets = np.insert(boundaries, insert_indices, text_starts)
        head_indices = insert_indices[:-1] + np.arange(len(texts))

        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        is_tail = np.ones(len(segments), bool)
        is_tail[head_indices] = False
        tail = segments.filter(is_tail).dictionary_encode()
        distinct = tail.dictionary.to_numpy(zero_copy_only=False).tolist()

        counts = np.empty(len(segments), np.int64)
        counts[head_indices] = self._lengths(segments.take(head_indices).to_pylist())
        counts[is_tail] = self._lengths(
            distinct if self._space else [seg[1:] for seg in distinct]
        )[tail.indices]
        return np.add.reduceat(counts, head_indices)

    def _lengths(self, segments: list[bytes]) -> np.ndarray:
        counts = np.fromiter(
            (self._known.get(seg, -1) for seg in segments), np.int64, len(segments)
        )
        miss_indices = np.flatnonzero(counts < 0)
        misses = [segments[index] for index in miss_indices.tolist()]
        counts[miss_indices] = computed = self._encoder.lengths(
            [seg.decode(errors="replace") for seg in misses]
        )
        n_free = _MAX_CACHED_PIECES - len(self._known)
        self._known.update(
            item
            for item in zip(misses[:n_free], computed)
            if len(item[0]) <= _MAX_CACHED_PIECE_BYTES
        )
        return counts
