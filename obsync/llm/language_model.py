"""Score texts with a language model trained on the full corpus.

The maximum-entropy model predicts each token from the preceding tokens: first its class, then the word itself if it is
among the most frequent in that class. The remaining words in the class share one leaf, whose probability is split in
proportion to their add-one smoothed counts, with one extra entry for out-of-vocabulary words.

The vocabulary is unbounded, so token counts stay in a distributed table. Only a size-limited set of frequent tokens is
broadcast; rare tokens are looked up with a join. The weight table has a fixed size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    size,
    xxhash64,
)

from obsync.llm.batches import rebatch_by_bytes, encode_utf8
from obsync.llm.joins import salted_join, aggregate_with_salts
from obsync.llm.maxent import BRANCHES, LEAVES, Tokens, TreeModel, prepend_end_token
from obsync.llm.words import Words
from obsync.sinks.scratch import compact_partitions, materialise

_COUNTING_BYTES = 8 << 20
# Updates are averaged in blocks of weight rows. More tasks result in more, smaller blocks.
_MAX_BLOCK_ROWS = 1024
_ROWS_PER_AVERAGING_BLOCK = 1 << 20
# Quantisation step for shuffling updates as 16-bit integers. Integer sums are order-independent.
_UNIT = 2.0**-12
# Initial update count for each weight row, which limits the influence of contexts that occur only once.
_PRIOR_COUNT = 10.0
_MAX_WEIGHT = 10.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the language model.

    The model has ``2 ** hash_bits`` rows of 16 weights. Training runs for one epoch over a corpus divided into
    ``phases`` splits. In each phase, tasks of about ``task_tokens`` tokens take gradient steps from the same initial
    weights, and their updates are averaged per row. ``broadcast_bytes`` caps the size of the broadcast token counts.
    """

    hash_bits: int = 17
    phases: int = 2
    rate: float = 0.3
    task_tokens: int = 1_500_000
    broadcast_bytes: int = 16 << 20


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted model. ``vocabulary`` has one row per distinct training ``token``, with its hash, class and count."""

    vocabulary: DataFrame
    frequent: pa.Table
    masses: np.ndarray
    tree: TreeModel
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Train on the full text of every row, including duplicates. Empty input produces a uniform model.

        A hash of id and text determines each text's phase, partition and sort order. This shuffles the texts once and
        makes the model independent of input row order and partitioning.
        """
        texts = docs.select(encode_utf8(), xxhash64("doc_id", "text").alias("order"))
        token_counts = texts.select("text").mapInArrow(
            _count_tokens, "token binary, count long"
        )
        token_counts = token_counts.groupBy("token").agg(F.sum("count").alias("count"))
        vocabulary = compact_partitions(token_counts).mapInArrow(
            _hash_and_classify_tokens, "token binary, count long, hash long, class long"
        )
        vocabulary = materialise(vocabulary)

        class_totals = (
            vocabulary.groupBy("class").agg(F.sum("count"), count("*")).toArrow()
        )
        class_ids, tokens_per_class, distinct_per_class = (
            column.to_numpy() for column in class_totals.columns
        )
        hashes, leaf_ids, leaf_masses = _select_leaf_tokens(vocabulary)
        masses = np.zeros(LEAVES)
        masses[leaf_ids] = leaf_masses
        masses_by_class = masses.reshape(-1, BRANCHES)
        masses_by_class[:, -1] = 1 - masses_by_class.sum(axis=1)
        masses_by_class[class_ids, -1] += tokens_per_class + distinct_per_class

        tree = TreeModel.untrained(hashes, leaf_ids, masses, config.hash_bits)
        n_tasks = max(
            1, ceil(tokens_per_class.sum() / config.phases / config.task_tokens)
        )
        for phase in range(config.phases):
            phase_texts = texts.where(pmod("order", lit(config.phases)) == phase)
            partitioned = phase_texts.repartitionById(
                n_tasks, pmod(xxhash64("order"), lit(n_tasks)).cast("int")
            )
            tree = _train_phase(
                tree,
                partitioned.sortWithinPartitions("order").select("text"),
                n_tasks,
                config.rate,
            )
        frequent_tokens = _collect_frequent_tokens(vocabulary, config.broadcast_bytes)
        return cls(
            vocabulary,
            frequent_tokens,
            masses,
            tree,
            int(tokens_per_class.sum()),
            int(distinct_per_class.sum()),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        Texts are tokenised on ASCII whitespace, with A-Z lower-cased and an end token appended; a null text has only
        the end token. ``score`` is the text's log10 probability, and ``base_score`` is its log10 probability under an
        add-one smoothed unigram model. Rows with null or duplicate ids are scored independently. Each text is scored
        without chunking and needs about 40 times its size in memory. Empty input returns an empty DataFrame.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (self.tree, self.masses, self.frequent)
        )

        def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _compute_partial_scores(batches, *model_bc.value)

        schema = "doc_id long, n_tokens long, log_counts double, log_leaves double, rare array<binary>"
        partial_scores = docs.select(
            col("doc_id").cast("long"), encode_utf8()
        ).mapInArrow(score_texts, schema)
        partial_scores = partial_scores.withColumns(
            {"row_id": monotonically_increasing_id(), "n_rare": size("rare")}
        )
        partial_scores = materialise(partial_scores)

        # Salt the join to handle skew: a token that was rare in training may be a hot key in these texts.
        rare_tokens = partial_scores.select("row_id", explode("rare").alias("token"))
        vocab_counts = self.vocabulary.select("token", "count")
        rare_counts = aggregate_with_salts(
            rare_tokens, ["token"], salt_by="row_id"
        ).join(vocab_counts, "token")
        # Sum the logarithms as fixed-point integers so the result is order-independent.
        log_sum = F.sum(floor(log10(col("count") + 1) * 2**32 + 0.5)) / 2**32
        rare_scores = salted_join(
            rare_tokens, rare_counts, ["token"], salt_by="row_id"
        ).groupBy("row_id")
        rare_scores = rare_scores.agg(
            count("*").alias("n_found"), log_sum.alias("log_found")
        )

        joined = partial_scores.join(rare_scores, "row_id", "left").fillna(
            0, ["n_found", "log_found"]
        )
        log_counts = col("log_counts") + col("log_found")
        log_total = float(np.log10(self.train_tokens + self.distinct_tokens + 1))
        return joined.select(
            "doc_id",
            "n_tokens",
            expr("n_tokens - n_rare + n_found AS n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("log_leaves")).alias("score"),
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate token counts over large batches to reduce the rows sent back to the JVM."""
    for batch in rebatch_by_bytes(batches, _COUNTING_BYTES):
        word_ids, words = Words(batch["text"].to_pylist()).numbered()
        yield pa.record_batch(
            {
                "token": prepend_end_token(words),
                "count": np.append(len(batch), np.bincount(word_ids)),
            }
        )


def _hash_and_classify_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Append ``hash`` and ``class`` columns, computed by treating each token as a standalone text."""
    for batch in batches:
        tokens = Tokens(batch["token"].to_pylist())
        start_offsets = np.cumsum(tokens.counts) - tokens.counts
        hashed = batch.append_column(
            "hash", pa.array(tokens.hashes[start_offsets].view(np.int64))
        )
        yield hashed.append_column("class", pa.array(tokens.classes[start_offsets]))


def _select_leaf_tokens(vocabulary: DataFrame) -> list[np.ndarray]:
    """Return the hashes, leaf ids and add-one counts of tokens with a dedicated leaf (fewer than ``LEAVES``)."""
    rank = row_number().over(
        Window.partitionBy("class").orderBy(desc("count"), "token")
    )
    top_tokens = vocabulary.withColumn("rank", rank).where(col("rank") < BRANCHES)
    top_tokens = top_tokens.selectExpr(
        "hash", f"class * {BRANCHES} + rank - 1 AS leaf", "count + 1 AS mass"
    ).toArrow()
    return [column.to_numpy() for column in _drop_hash_collisions(top_tokens).columns]


def _collect_frequent_tokens(vocabulary: DataFrame, max_bytes: int) -> pa.Table:
    """Collect ``token``, ``hash`` and ``count``, using the lowest frequency cutoff that fits in ``max_bytes``."""
    count_bucket = floor(log2("count") * 4)
    size_bytes = F.sum(octet_length("token") + 20)
    total_bytes, cutoff = 0, -1
    for bucket, bucket_bytes in sorted(
        vocabulary.groupBy(count_bucket).agg(size_bytes).collect(), reverse=True
    ):
        if (total_bytes := total_bytes + bucket_bytes) > max_bytes:
            cutoff = bucket
            break
    return _drop_hash_collisions(
        vocabulary.where(count_bucket > cutoff)
        .select("token", "hash", "count")
        .toArrow()
    )


def _drop_hash_collisions(tokens: pa.Table) -> pa.Table:
    """Drop all tokens with colliding hashes so the rest can be indexed by hash."""
    return tokens.filter(
        ~pd.Index(tokens["hash"].to_numpy()).duplicated(keep=False)
    ).combine_chunks()


def _train_phase(
    model: TreeModel, texts: DataFrame, n_tasks: int, learning_rate: float
) -> TreeModel:
    """Train one phase and return the new model. Executors average updates per block; only the result is collected."""
    model_bc = texts.sparkSession.sparkContext.broadcast(model)
    block_rows = min(
        _MAX_BLOCK_ROWS,
        len(model.weights),
        max(1, _ROWS_PER_AVERAGING_BLOCK >> n_tasks.bit_length()),
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_model = model_bc.value
        local_model = base_model.copy()
        update_counts = np.full(len(base_model.weights), _PRIOR_COUNT)
        for batch in rebatch_by_bytes(batches):
            local_model.learn(
                Tokens(batch["text"].to_pylist()), update_counts, learning_rate
            )
        updates = np.clip(
            np.rint((local_model.weights - base_model.weights) / _UNIT), -32767, 32767
        ).astype("<i2")
        updates = updates.reshape(-1, block_rows * BRANCHES)
        counts = (update_counts - _PRIOR_COUNT).reshape(-1, block_rows)
        if len(blocks := np.flatnonzero(counts.any(axis=1))):
            columns = [
                blocks,
                list(map(bytes, updates[blocks])),
                list(map(bytes, counts[blocks].astype("<u4"))),
            ]
            yield pa.record_batch(columns, ["block", "update", "uses"])

    def average_updates(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        weighted_sum = np.zeros((block_rows, BRANCHES), np.int64)
        total_counts = np.zeros((block_rows, 1), np.int64)
        for batch in batches:
            for update, counts in zip(batch["update"], batch["uses"], strict=True):
                counts = np.frombuffer(counts.as_buffer(), "<u4").astype(np.int64)[
                    :, None
                ]
                weighted_sum += (
                    np.frombuffer(update.as_buffer(), "<i2").reshape(weighted_sum.shape)
                    * counts
                )
                total_counts += counts
        mean = weighted_sum * _UNIT / np.maximum(total_counts, 1)
        yield pa.record_batch(
            {"block": [key[0].as_py()], "update": [mean.astype("<f4").tobytes()]}
        )

    updates = texts.mapInArrow(
        train_partition, "block long, update binary, uses binary"
    )
    weights = model.weights.copy()
    for block, update in (
        updates.groupBy("block")
        .applyInArrow(average_updates, "block long, update binary")
        .collect()
    ):
        weights.reshape(-1, block_rows * BRANCHES)[block] += np.frombuffer(
            update, "<f4"
        )
    model_bc.destroy()
    return replace(model, weights=np.clip(weights, -_MAX_WEIGHT, _MAX_WEIGHT))


def _compute_partial_scores(
    batches: Iterator[pa.RecordBatch],
    model: TreeModel,
    masses: np.ndarray,
    frequent_tokens: pa.Table,
) -> Iterator[pa.RecordBatch]:
    """Compute each text's score components, except for the counts of its ``rare`` tokens."""
    model = model.copy()
    hash_index = pd.Index(frequent_tokens["hash"].to_numpy())
    log_counts = np.append(np.log10(frequent_tokens["count"].to_numpy() + 1), 0.0)
    for batch in rebatch_by_bytes(batches):
        tokens = Tokens(batch["text"].to_pylist())
        token_ids, unique_tokens, hashes = tokens.distinct()
        indices = hash_index.get_indexer(hashes)
        # Compare the actual tokens to rule out hash collisions.
        is_match = pc.equal(
            frequent_tokens["token"].take(pa.array(indices, mask=indices < 0)),
            unique_tokens,
        ).fill_null(False)
        indices = np.where(is_match.to_numpy(), indices, -1)[token_ids]
        leaves = model.leaves(tokens)
        rare_ends = np.cumsum(
            tokens.sums((indices < 0).astype(np.int32)), dtype=np.int32
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": tokens.counts,
                "log_counts": tokens.sums(log_counts[indices]),
                "log_leaves": tokens.sums(
                    model.log10_probabilities(tokens, leaves) - np.log10(masses[leaves])
                ),
                "rare": pa.ListArray.from_arrays(
                    np.insert(rare_ends, 0, 0),
                    unique_tokens.take(token_ids[indices < 0]),
                ),
            }
        )
