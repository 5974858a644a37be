"""A hashed maximum-entropy model for next-word prediction (Mikolov et al., ASRU 2011).

The model uses a hierarchical softmax with 16 branches per node. The first three levels determine a word's class by
hashing its first two bytes, its first four bytes and the whole word. The last level has a dedicated leaf for each of
the 15 most frequent words in the class, and one shared leaf for the rest. A prediction therefore takes four 16-way
softmaxes, regardless of vocabulary size. Each (context feature, tree node) pair hashes to one row of 16 weights.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa

from obsync.llm.words import GOLDEN_GAMMA, Words, gram_hashes, mix64

_BRANCH_BITS = 4
BRANCHES = 1 << _BRANCH_BITS
DEPTH = 4
LEAVES = BRANCHES**DEPTH
CLASSES = LEAVES // BRANCHES

# Bigram, trigram and skip-bigram context features, as backward offsets from the predicted token.
CONTEXTS = ((1,), (1, 2), (2,))
STEP_TOKENS = 1024

_END_TOKEN_HASH = np.uint64(1)
_ONES = np.ones(BRANCHES, np.float32)
_ROW_DTYPE = np.dtype((np.void, _ONES.nbytes))
# Weight pair indices for each row of a mini-batch. Scattering pairs as complex numbers halves the number of indices.
_PAIR_INDICES = np.arange(STEP_TOKENS * DEPTH * BRANCHES // 2).reshape(
    -1, BRANCHES // 2
)
# Per tree level: the number of leaf id bits below it, and the total number of nodes above it.
_LEVEL_SHIFTS = _BRANCH_BITS * np.arange(DEPTH - 1, -1, -1)[:, None]
_LEVEL_OFFSETS = (BRANCHES ** np.arange(DEPTH)[:, None] - 1) // (BRANCHES - 1)


class Tokens:
    """Token ``hashes`` and ``classes`` for a batch of texts, with an end token appended to each text."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self._words = words = Words(texts)
        self._ends = np.cumsum(words.counts)
        hashes = words.hashes()
        classes = (
            mix64(words.beginnings(2)) >> 60 << 8
            | mix64(words.beginnings(4)) >> 60 << 4
            | hashes & 15
        )
        self.counts = words.counts + 1
        self.hashes = np.insert(hashes, self._ends, _END_TOKEN_HASH)
        self.classes = np.insert(classes.view(np.int64), self._ends, 0)

    def distinct(self) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Dictionary-encode the tokens, returning the token ids, the distinct tokens and their hashes."""
        token_ids, words = self._words.numbered()
        token_ids = np.insert(token_ids + 1, self._ends, 0)
        hashes = np.empty(len(words) + 1, np.int64)
        hashes[token_ids] = self.hashes.view(np.int64)
        return token_ids, prepend_end_token(words), hashes

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(values, np.cumsum(self.counts) - self.counts)


def prepend_end_token(words: pa.Array) -> pa.Array:
    """Prepend the end token, an empty byte string that cannot collide with any word."""
    return pa.concat_arrays([pa.array([b""]), words])


@dataclass(frozen=True, eq=False)
class TreeModel:
    """Hierarchical softmax model.

    With all ``weights`` zero, leaf probabilities are proportional to the masses used to build ``prior``. Tokens whose
    hash is in ``leading`` map to the matching entry of ``own_leaves``; all others map to the last leaf of their class.
    """

    leading: pd.Index
    own_leaves: np.ndarray
    prior: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls,
        hashes: np.ndarray,
        leaf_ids: np.ndarray,
        masses: np.ndarray,
        hash_bits: int,
    ) -> "TreeModel":
        levels = [
            masses.reshape(BRANCHES**level, BRANCHES, -1).sum(axis=2)
            for level in range(DEPTH)
        ]
        probs = np.concatenate(
            [level / level.sum(axis=1, keepdims=True) for level in levels]
        )
        log_prior = np.log(
            probs, out=np.full_like(probs, -np.inf), where=probs > 0
        ).astype(np.float32)
        return cls(
            pd.Index(hashes),
            leaf_ids,
            log_prior,
            np.zeros((1 << hash_bits, BRANCHES), np.float32),
        )

    def copy(self) -> "TreeModel":
        """Return a model with copies of the prior and weights, aligned so each row fills exactly one CPU cache line."""
        return replace(
            self, prior=_align_rows(self.prior), weights=_align_rows(self.weights)
        )

    def leaves(self, tokens: Tokens) -> np.ndarray:
        leaf_ids = np.append(self.own_leaves, -1)[
            self.leading.get_indexer(tokens.hashes.view(np.int64))
        ]
        return np.where(
            leaf_ids // BRANCHES == tokens.classes,
            leaf_ids,
            tokens.classes * BRANCHES + BRANCHES - 1,
        )

    def log10_probabilities(self, tokens: Tokens, leaves: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token's leaf given the preceding tokens."""
        log_probs = []
        for feature_rows, nodes, branches in self._steps(tokens, leaves):
            exp_logits = self._odds(feature_rows, nodes)
            target_exp_logits = exp_logits.take(
                np.arange(0, exp_logits.size, BRANCHES) + branches
            )
            # Use einsum: a matrix product would round a row's sum differently depending on its position in the batch.
            probs = target_exp_logits / np.einsum("ij->i", exp_logits)
            log_probs.append(
                np.log10(probs).reshape(DEPTH, -1).sum(axis=0, dtype=np.float64)
            )
        return np.concatenate(log_probs)

    def learn(
        self, tokens: Tokens, update_counts: np.ndarray, learning_rate: float
    ) -> None:
        """Run gradient ascent on the log-likelihood in place. Per-row learning rates decay with ``update_counts``."""
        last_occurrence = np.empty(len(self.weights), np.int16)
        for feature_rows, nodes, branches in self._steps(tokens, self.leaves(tokens)):
            exp_logits = self._odds(feature_rows, nodes)
            gradient = _scale_rows(exp_logits, -1 / (exp_logits @ _ONES))
            gradient.ravel()[np.arange(0, gradient.size, BRANCHES) + branches] += 1
            for row_indices in feature_rows:
                np.add.at(update_counts, row_indices, 1.0)
                step_sizes = learning_rate / np.sqrt(
                    update_counts.take(row_indices), dtype=np.float32
                )
                _scatter_add_rows(
                    self.weights,
                    row_indices,
                    _scale_rows(gradient, step_sizes),
                    last_occurrence,
                )

    def _steps(
        self, tokens: Tokens, leaves: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield per-feature weight row indices, nodes and target branches for each mini-batch, across all levels."""
        contexts = np.stack(
            [gram_hashes(tokens.hashes, tokens.counts, offsets) for offsets in CONTEXTS]
        )
        shift = 65 - len(self.weights).bit_length()
        for start in range(0, len(leaves), STEP_TOKENS):
            paths = leaves[start : start + STEP_TOKENS] >> _LEVEL_SHIFTS
            nodes = (paths >> _BRANCH_BITS) + _LEVEL_OFFSETS
            rows = (
                contexts[:, None, start : start + STEP_TOKENS] + nodes.view(np.uint64)
            ) * GOLDEN_GAMMA >> shift
            yield rows.view(np.int64).reshape(
                len(CONTEXTS), -1
            ), nodes.ravel(), paths.ravel() & (BRANCHES - 1)

    def _odds(self, feature_rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        logits = self.prior.take(nodes, axis=0)
        for row_indices in feature_rows:
            logits += self.weights.take(row_indices, axis=0)
        return np.exp(logits, out=logits)


def _align_rows(rows: np.ndarray) -> np.ndarray:
    buffer = np.empty(rows.size + BRANCHES, rows.dtype)
    start = -buffer.ctypes.data % _ROW_DTYPE.itemsize // rows.itemsize
    buffer[start : start + rows.size] = rows.ravel()
    return buffer[start : start + rows.size].reshape(rows.shape)


def _scale_rows(rows: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,i->ij", rows, factors)


def _scatter_add_rows(
    weights: np.ndarray,
    row_indices: np.ndarray,
    updates: np.ndarray,
    last_occurrence: np.ndarray,
) -> None:
    """Apply ``np.add.at(weights, row_indices, updates)`` row-wise instead of element-wise. Overwrites ``updates``.

    Updates for a duplicate row index are first accumulated into its last occurrence, which is written last.
    """
    last_occurrence[row_indices] = positions = np.arange(
        len(row_indices), dtype=last_occurrence.dtype
    )
    last_positions = last_occurrence.take(row_indices)
    duplicates = np.flatnonzero(last_positions != positions)
    pairs = updates.view(np.complex64)
    np.add.at(
        pairs.ravel(),
        _PAIR_INDICES.take(last_positions.take(duplicates), axis=0).ravel(),
        pairs.take(duplicates, axis=0).ravel(),
    )
    updates += weights.take(row_indices, axis=0)
    weights.view(_ROW_DTYPE).put(row_indices, updates.view(_ROW_DTYPE))
