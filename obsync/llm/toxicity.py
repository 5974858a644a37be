"""Toxicity classifier: logistic regression on hashed word n-grams and skip-grams, trained with FTRL-Proximal.

FTRL (McMahan et al., KDD 2013) uses per-feature learning rates, and its L1 penalty keeps nearly all weights at exactly
zero. Tasks convert a bounded sample of labelled texts to sparse feature lists, and a single task trains on them in a
deterministic order. Averaging several models would dilute rare insults that only some of them had seen. The resulting
model has a few hundred non-zero weights and is broadcast, so scoring a corpus is a scan without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from obsync.llm.batches import rebatch_by_bytes, apply_text_udf, encode_utf8
from obsync.llm.words import PUNCTUATION_TABLE, Words, gram_hashes, mix64
from obsync.sinks.scratch import materialise

# Feature templates, as offsets back from the current word: unigrams, bigrams, one-skip bigrams and trigrams.
GRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 1, 2))
# Word prefixes of these lengths also count as unigrams, so inflections and compounds can share a weight.
_STEM_BYTES = (4, 6, 8)
# Value of each feature kind when present. Longer n-grams are downweighted because they overlap with their unigrams.
_FEATURE_VALUES = np.array([1.0, 0.5, 0.5, 0.5])
# A feature id is a 30-bit hash followed by two bits for its kind. Feature 0 is the intercept, present in every text.
_KIND_MASK = 3
_INTERCEPT = 0
_FILTER_BITS = 22


@dataclass(frozen=True)
class FtrlConfig:
    """Hyperparameters and size limits for FTRL training.

    Training uses the full text of at most ``max_examples`` labelled documents, sampled by id hash. It considers the
    ``max_features`` most frequent features among those in at least ``min_examples`` toxic examples, so a benign word
    that never appears in toxic text cannot offset an insult. The sample is truncated once its total number of feature
    occurrences exceeds ``max_entries``, which bounds training memory. ``l1`` and ``l2`` are per epoch.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.05
    epochs: int = 10
    min_examples: int = 3
    max_examples: int = 40_000
    max_entries: int = 50_000_000
    max_features: int = 1_000_000

    def learn(
        self, features: np.ndarray, examples: list[tuple[np.ndarray, int]]
    ) -> np.ndarray:
        """Train on (feature indices, label) examples and return the weight of each feature."""
        values = _FEATURE_VALUES[features & _KIND_MASK]
        z = np.zeros(len(features))
        sqrt_n = np.zeros(len(features))
        for epoch in range(1, self.epochs + 1):
            for indices, label in examples:
                active = indices.astype(np.intp)
                x = values[active]
                old_z = z[active]
                old_sqrt_n = sqrt_n[active]
                weights = self._weights(old_z, old_sqrt_n, epoch)
                gradient = (_sigmoid(weights @ x) - label) * x
                sqrt_n[active] = new_sqrt_n = np.sqrt(
                    old_sqrt_n * old_sqrt_n + gradient * gradient
                )
                z[active] = (
                    old_z
                    + gradient
                    - (new_sqrt_n - old_sqrt_n) * (weights / self.alpha)
                )
        return self._weights(z, sqrt_n, self.epochs) * values

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray, epoch: int) -> np.ndarray:
        l1 = self.l1 * epoch
        soft_thresholded = np.minimum(np.maximum(z, -l1), l1) - z
        return (
            soft_thresholded
            * self.alpha
            / (sqrt_n + (self.beta + self.alpha * self.l2 * epoch))
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A sparse logistic regression model, stored as ascending feature ids and their non-zero weights."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, config: FtrlConfig = FtrlConfig()
    ) -> "ToxicityModel":
        """Train on the documents in ``docs`` that are labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

        Null ids and labels are ignored, and a document with conflicting labels is treated as toxic. Duplicate documents
        count as separate examples. The result is independent of row order and partitioning. With no training examples,
        every text scores 0.5.
        """
        labels = labels.filter(col("toxic").isin(0, 1)).join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
        sample = labels.orderBy(xxhash64("doc_id")).limit(config.max_examples)
        examples = materialise(
            docs.select("doc_id", "text").join(broadcast(materialise(sample)), "doc_id")
        )
        features = _select_frequent_features(examples.filter("label = 1"), config)
        features_bc = docs.sparkSession.sparkContext.broadcast(features)

        indices = apply_text_udf(
            lambda batches: _lookup_feature_indices(features_bc.value, batches),
            "array<int>",
            "text",
        )
        train_df = materialise(
            examples.select(
                xxhash64("doc_id").alias("order"), "label", indices.alias("indices")
            )
        )
        train_df = train_df.withColumn("tie", xxhash64("indices"))
        # The unpartitioned window only processes one row per sampled id.
        sizes = train_df.groupBy("order").agg(F.sum(F.size("indices")).alias("size"))
        sizes = sizes.withColumn(
            "before", F.sum("size").over(Window.orderBy("order")) - col("size")
        )
        cutoff = (
            sizes.filter(col("before") < config.max_entries)
            .agg(F.max("order"))
            .scalar()
        )

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights = config.learn(features_bc.value, _sort_examples(batches))
            yield pa.record_batch(
                {
                    "feature": features_bc.value[weights != 0],
                    "weight": weights[weights != 0],
                }
            )

        weights = (
            train_df.filter(col("order") <= cutoff)
            .coalesce(1)
            .mapInArrow(train, "feature long, weight double")
        )
        return cls.from_frame(materialise(weights), config.max_features + 1)

    @classmethod
    def from_frame(
        cls, weights: DataFrame, max_weights: int = FtrlConfig.max_features + 1
    ) -> "ToxicityModel":
        """Load a model from ``feature`` and ``weight`` rows. Reject more than ``max_weights`` to cap broadcast size."""
        if (n_weights := weights.count()) > max_weights:
            raise ValueError(
                f"{n_weights} weights are more than the {max_weights} that may be broadcast"
            )
        table = weights.toArrow().sort_by("feature")
        return cls(table["feature"].to_numpy(), table["weight"].to_numpy())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Export the model as a DataFrame that ``from_frame`` can load."""
        return spark.createDataFrame(
            pa.table({"feature": self.features, "weight": self.weights})
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that each document's text is toxic.

        Null or empty text is scored using only the intercept. Ids are ignored, and an existing ``score`` column is
        replaced. Each text is scored in full, using about thirty times its size in memory. Empty input gives empty
        output.
        """
        return docs.withColumn("score", self._probability(docs.sparkSession))

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Keep documents that score below ``threshold``, or all documents if the model has no weights."""
        return (
            docs.filter(self._probability(docs.sparkSession) < threshold)
            if len(self.features)
            else docs
        )

    def _probability(self, spark: SparkSession) -> Column:
        model_bc = spark.sparkContext.broadcast(self)
        return apply_text_udf(
            lambda batches: model_bc.value.probabilities(batches), "double", "text"
        )

    def probabilities(self, batches: Iterator[list[bytes]]) -> Iterator[pa.Array]:
        """Yield the toxicity probabilities for each batch of texts."""
        for index_lists in _lookup_feature_indices(self.features, batches):
            logits = np.bincount(
                index_lists.value_parent_indices(),
                self.weights[index_lists.values],
                len(index_lists),
            )
            yield pa.array(_sigmoid(logits), pa.float64())


def _select_frequent_features(
    toxic_examples: DataFrame, config: FtrlConfig
) -> np.ndarray:
    """Select features by document frequency over all toxic examples. Return sorted ids, including the intercept."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, 1 << 20):
            words = Words(batch["text"].to_pylist(), PUNCTUATION_TABLE)
            features = (
                _distinct_text_features(
                    words.counts, *_extract_features(words, keep=None)
                )
                & 0xFFFFFFFF
            )
            yield pa.record_batch(
                [*np.unique(features, return_counts=True)], ["feature", "examples"]
            )

    counts = (
        toxic_examples.select(encode_utf8())
        .mapInArrow(count_features, "feature long, examples long")
        .groupBy("feature")
    )
    frequent = counts.agg(F.sum("examples").alias("examples")).filter(
        col("examples") >= config.min_examples
    )
    top_features = (
        frequent.orderBy(desc("examples"), "feature")
        .limit(config.max_features)
        .select("feature")
    )
    return np.union1d(top_features.toArrow()["feature"].to_numpy(), [_INTERCEPT])


def _lookup_feature_indices(
    features: np.ndarray, batches: Iterator[list[bytes]]
) -> Iterator[pa.ListArray]:
    """For each batch, yield the indices of each text's features in the ascending ``features`` array."""
    # Most of a text's features have no match, so prefilter on the hash prefix before searching.
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[features >> (32 - _FILTER_BITS)] = True
    features_with_sentinel = np.append(features, 1 << 32)
    for texts in batches:
        words = Words(texts, PUNCTUATION_TABLE)
        pairs = _distinct_text_features(
            words.counts, *_extract_features(words, prefilter)
        )
        indices = np.searchsorted(features_with_sentinel, pairs & 0xFFFFFFFF)
        is_match = features_with_sentinel[indices] == pairs & 0xFFFFFFFF
        offsets = np.searchsorted(pairs[is_match], np.arange(len(texts) + 1) << 32)
        yield pa.ListArray.from_arrays(
            offsets.astype(np.int32), indices[is_match].astype(np.int32)
        )


def _sort_examples(batches: Iterator[pa.RecordBatch]) -> list[tuple[np.ndarray, int]]:
    examples = []
    for batch in batches:
        sort_keys = zip(
            batch["order"].to_pylist(), batch["tie"].to_pylist(), strict=True
        )
        index_lists = (indices.values.to_numpy() for indices in batch["indices"])
        examples += zip(sort_keys, index_lists, batch["label"].to_pylist(), strict=True)
    return [example[1:] for example in sorted(examples, key=lambda example: example[0])]


def _extract_features(
    words: Words, keep: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return word positions and the features ending at them, optionally filtered by the hash-prefix mask ``keep``."""
    hashes = words.hashes()
    positions = []
    features = []
    stems = ((0, mix64(words.beginnings(size))) for size in _STEM_BYTES)
    for kind, ngrams in chain(
        stems,
        enumerate(
            gram_hashes(hashes, words.counts, offsets) for offsets in GRAM_OFFSETS
        ),
    ):
        hash_prefixes = (ngrams >> (64 - _FILTER_BITS)).view(np.int64)
        indices = (
            np.arange(len(ngrams))
            if keep is None
            else np.flatnonzero(keep[hash_prefixes])
        )
        positions.append(indices)
        features.append((ngrams[indices] >> 34 << 2 | kind).view(np.int64))
    return np.concatenate(positions), np.concatenate(features)


def _distinct_text_features(
    word_counts: np.ndarray, positions: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Deduplicate each text's features and add the intercept. Return sorted ``text_index << 32 | feature`` values."""
    text_indices = np.searchsorted(np.cumsum(word_counts), positions, side="right")
    pairs = np.sort(
        np.concatenate(
            [
                text_indices << 32 | features,
                np.arange(len(word_counts)) << 32 | _INTERCEPT,
            ]
        )
    )
    return pairs[np.diff(pairs, prepend=-1) != 0]


def _sigmoid(logit):
    return 0.5 + 0.5 * np.tanh(logit / 2)
