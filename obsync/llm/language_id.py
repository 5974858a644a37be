"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram is encoded as the element-wise product of its letter
vectors, each rotated by its position, and a text as the sum of its trigram vectors. A language prototype is the sum of
its training text vectors, and texts are classified by highest cosine similarity to a prototype. Summation is
associative, so training needs only one scan and a small aggregation.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from obsync.llm.batches import (
    rebatch_by_bytes,
    slice_by_size,
    apply_text_udf,
    encode_utf8,
)
from obsync.llm.words import GOLDEN_GAMMA, mix64

UNDETERMINED = "und"

_GRAM_LETTERS = 3
_CODE_BITS = 21
_SEPARATOR = ord(" ")
_GRAMS_PER_BATCH = 256
_CHUNK_BYTES = 1 << 20
_MAX_PROTOTYPE_BYTES = 64 << 20


@dataclass(frozen=True, eq=False)
class LanguageProfiles:
    """Sorted language labels and a matrix with one L2-normalised prototype row per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, dimensions: int = 2048) -> "LanguageProfiles":
        """Fit on the full ``text`` of rows with a non-null ``lang``, omitting languages whose texts have no letters.

        ``dimensions`` must be a multiple of 64; higher values distinguish more languages. Languages are counted before
        training, and a ``ValueError`` is raised if their prototypes would exceed 64 MB.
        """
        labelled = docs.where(col("lang").isNotNull()).select(
            col("lang").cast("string"), encode_utf8()
        )
        n_languages = labelled.select("lang").distinct().count()
        if dimensions % 64 or n_languages * dimensions * 8 > _MAX_PROTOTYPE_BYTES:
            raise ValueError(
                f"cannot hold {n_languages} prototypes of {dimensions} dimensions"
            )

        def sum_by_language(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = {}
            for batch in rebatch_by_bytes(batches, _CHUNK_BYTES):
                labels = batch["lang"].dictionary_encode()
                vectors = sum_trigram_vectors(
                    batch["text"].to_pylist(), labels.indices.to_numpy(), dimensions
                )
                for lang, vector in zip(
                    labels.dictionary.to_pylist(), vectors.astype(np.int64), strict=True
                ):
                    sums[lang] = sums.get(lang, 0) + vector
            if sums:
                yield pa.record_batch(
                    {"lang": list(sums), "vector": list(sums.values())}
                )

        partial = labelled.mapInArrow(
            sum_by_language, "lang string, vector array<long>"
        )
        totals = (
            partial.select("lang", posexplode("vector"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").alias("value"))
        )
        totals = totals.toArrow().sort_by([("lang", "ascending"), ("pos", "ascending")])
        sums = totals["value"].to_numpy().reshape(-1, dimensions).astype(np.float64)
        norms = np.linalg.norm(sums, axis=1)
        languages = pc.unique(totals["lang"]).filter(norms > 0).to_pylist()
        return cls(tuple(languages), sums[norms > 0] / norms[norms > 0, None])

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred`` and ``score``, the full text's cosine similarity clipped at 0.

        Null texts and texts without letters get 'und' and 0, as do all texts if the model has no languages. Ties go to
        the first language. Ids are ignored, and existing ``lang_pred`` and ``score`` columns are overwritten. Long
        texts are encoded in chunks split at spaces; each chunk needs about 50 times its size in memory. Empty input
        returns an empty DataFrame.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        prediction = apply_text_udf(
            lambda batches: map(model_bc.value.nearest, batches),
            "lang string, score double",
            "text",
        )
        return docs.withColumns(
            {"lang_pred": prediction["lang"], "score": prediction["score"]}
        )

    def nearest(self, texts: list[bytes]) -> pa.StructArray:
        """Return the ``lang`` and similarity ``score`` of the nearest prototype for each text."""
        vectors = sum_trigram_vectors(
            texts, np.arange(len(texts)), self.prototypes.shape[1]
        )
        norms = np.linalg.norm(vectors, axis=1)
        cosines = vectors @ self.prototypes.T / np.maximum(norms, 1)[:, None]
        best_indices = np.column_stack(
            [cosines, np.where(norms > 0, -np.inf, np.inf)]
        ).argmax(axis=1)
        languages = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [languages, cosines.max(axis=1, initial=0).round(12)], ["lang", "score"]
        )


def sum_trigram_vectors(
    texts: list[bytes], group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the texts' trigram vectors by zero-based group id."""
    chunks = [
        (chunk, group)
        for text, group in zip(texts, group_ids.tolist(), strict=True)
        for chunk in _split_text(text)
    ]
    sums = np.zeros((int(group_ids.max()) + 1, dimensions))
    for batch_slice in slice_by_size(
        np.array([len(chunk) for chunk, _ in chunks]), _CHUNK_BYTES
    ):
        batch_chunks, batch_group_ids = zip(*chunks[batch_slice], strict=True)
        sums += _sum_chunk_vectors(batch_chunks, np.array(batch_group_ids), *sums.shape)
    return sums


def _split_text(text: bytes) -> Iterator[bytes]:
    """Split a long text into chunks at spaces, which preserves its trigrams."""
    start = 0
    while (end := text.find(b" ", start + _CHUNK_BYTES)) >= 0:
        yield text[start:end]
        start = end
    yield text[start:]


def _sum_chunk_vectors(
    texts: Sequence[bytes], group_ids: np.ndarray, n_groups: int, dimensions: int
) -> np.ndarray:
    """Sum vectors by group, encoding each distinct trigram once and applying its counts with a matrix product."""
    trigrams, counts = extract_trigrams(texts)
    trigram_ids, unique_trigrams = pd.factorize(trigrams, size_hint=1 << 14)
    flat_indices = np.sort(trigram_ids * n_groups + np.repeat(group_ids, counts))

    sums = np.zeros((n_groups, dimensions), np.float32)
    for start in range(0, len(unique_trigrams), _GRAMS_PER_BATCH):
        batch = unique_trigrams[start : start + _GRAMS_PER_BATCH]
        low, high = np.searchsorted(
            flat_indices, [start * n_groups, (start + len(batch)) * n_groups]
        )
        occurrences = np.bincount(
            flat_indices[low:high] - start * n_groups, minlength=len(batch) * n_groups
        ).reshape(-1, n_groups)
        sums += occurrences.T.astype(np.float32) @ _trigram_sign_bits(
            batch, dimensions
        ).astype(np.float32)
    return (
        np.bincount(group_ids, counts, n_groups).astype(np.float32)[:, None] - 2 * sums
    )


def extract_trigrams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all lower-cased letter trigrams packed as integers, and the trigram count per text.

    Consecutive non-letters act as a single separator, and each text is padded with a separator on both sides. Trigrams
    are never centred on a separator, so there is exactly one trigram per letter.
    """
    decoded = [text.decode(errors="replace") for text in texts]
    codes = _build_letter_table()[
        np.frombuffer(" ".join(["", *decoded, ""]).encode("utf-32-le"), "<u4")
    ]
    letter_positions = np.flatnonzero(codes[1:-1] != _SEPARATOR)
    trigrams = (
        codes[:-2].astype(np.int64) << _CODE_BITS | codes[1:-1]
    ) << _CODE_BITS | codes[2:]
    end_offsets = np.cumsum([len(text) + 1 for text in decoded])
    return trigrams[letter_positions], np.diff(
        np.searchsorted(letter_positions, end_offsets), prepend=0
    )


def _trigram_sign_bits(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each trigram vector's sign bits (1 for -1, 0 for +1). On packed sign bits, multiplication is XOR."""
    word_indices = np.arange(dimensions // 64, dtype=np.uint64)
    packed_bits = np.zeros((len(trigrams), len(word_indices)), np.uint64)
    for position in range(_GRAM_LETTERS):
        letters = (trigrams >> position * _CODE_BITS & (1 << _CODE_BITS) - 1).view(
            np.uint64
        )
        packed_bits ^= mix64(
            (letters[:, None] << 32 | np.roll(word_indices, position)) * GOLDEN_GAMMA
        )
    return np.unpackbits(packed_bits.view(np.uint8), axis=1)


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lower case and everything else to the separator."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    table = np.full(len(characters), _SEPARATOR, np.int32)
    letter_codes = np.flatnonzero(np.strings.isalpha(characters))
    table[letter_codes] = [
        ord(letter.lower()[0]) for letter in characters[letter_codes].tolist()
    ]
    return table
