import math
import random
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import product

import numpy as np
import pytest

from obsync.llm.language_model import LanguageModel, TrainingConfig
from obsync.llm.maxent import CLASSES, LEAVES, Tokens
from obsync.llm.words import GOLDEN_GAMMA, gram_hashes
from tests.llm.corpus import (
    COLLIDING_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    words_of,
)
from tests.support import collect_sorted_rows

PHRASES = [" ".join(prose(n, 4)) for n in range(40)]


def sentence(seed: int) -> str:
    return " ".join(random.Random(seed).choices(PHRASES, k=20))


TRAINING_ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, *map(sentence, range(400))]),
    (None, "one"),
    (3, "one"),
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return LanguageModel.fit(
        documents(spark, TRAINING_ROWS),
        TrainingConfig(task_tokens=20_000, broadcast_bytes=2000),
    )


def test_unigram_score_is_exact_with_small_broadcast_limit(spark, model):
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in [*words_of(text), None]
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, sentence(-1), "never seen ONE w7"]),
        (None, "w1 w1"),
        (None, "w1 w1"),
    ]
    scored_rows = collect_sorted_rows(model.score(documents(spark, rows)))
    assert (
        model.train_tokens == counts.total()
        and len(model.frequent) <= 100
        and len(scored_rows) == len(rows)
    )
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, n_tokens, n_known, base_score, score in scored_rows:
        frequencies = [counts[token] for token in [*words_of(dict(rows)[doc_id]), None]]
        assert (n_tokens, n_known) == (
            len(frequencies),
            sum(map(bool, frequencies)),
        ) and -math.inf < score < 0
        assert base_score == pytest.approx(
            sum(math.log10((c + 1) / smoothed_total) for c in frequencies), 1e-9
        )


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    words = sentence(1000).split()
    rows = [
        (0, " ".join(words)),
        (1, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    fluent, shuffled = model.score(documents(spark, rows)).orderBy("doc_id").collect()
    assert fluent.score > fluent.base_score / 3 and fluent.score > shuffled.score / 3


def test_leaf_probabilities_sum_to_one_for_a_given_context(model):
    nonzero_leaves = np.flatnonzero(model.masses)
    tokens = Tokens([" ".join(PHRASES[0].split()[:2]).encode()] * len(nonzero_leaves))
    leaves = model.tree.leaves(tokens)
    probabilities = np.zeros(LEAVES)
    leaves[2::3] = nonzero_leaves
    probabilities[nonzero_leaves] = (
        10 ** model.tree.log10_probabilities(tokens, leaves)[2::3]
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)
    assert probabilities[model.tree.leaves(Tokens([PHRASES[0].encode()]))[2]] > 0.5
    assert model.masses.sum() == model.train_tokens + model.distinct_tokens + CLASSES


def test_scores_are_independent_of_row_order_and_partitioning(spark, model):
    reordered_df = documents(spark, TRAINING_ROWS[::-1]).repartition(5)
    refit_model = LanguageModel.fit(
        reordered_df, TrainingConfig(task_tokens=20_000, broadcast_bytes=2000)
    )
    assert collect_sorted_rows(refit_model.score(reordered_df)) == collect_sorted_rows(
        model.score(documents(spark, TRAINING_ROWS))
    )


def test_score_after_one_gradient_step_matches_reference_hierarchical_softmax(spark):
    train_text = " ".join(map(sentence, range(5)))
    eval_text = sentence(9) + " unknown"
    model = LanguageModel.fit(
        documents(spark, [(1, train_text)]), TrainingConfig(phases=1)
    )
    counts = Counter([*words_of(train_text), None])
    weights = defaultdict(lambda: np.zeros(16))
    update_counts = Counter()

    def iter_branches(text: str) -> Iterator[tuple]:
        """Yield (branch index, sibling masses, feature weight row indices) for each token and tree level."""
        tokens = Tokens([text.encode()])
        contexts = [
            gram_hashes(tokens.hashes, tokens.counts, lags).tolist()
            for lags in ((1,), (1, 2), (2,))
        ]
        for (i, leaf), level in product(
            enumerate(model.tree.leaves(tokens).tolist()), range(4)
        ):
            parent, branch = divmod(leaf // 16 ** (3 - level), 16)
            rows = [
                (context[i] + (16**level - 1) // 15 + parent)
                * int(GOLDEN_GAMMA)
                % 2**64
                >> 47
                for context in contexts
            ]
            yield branch, model.masses.reshape(16**level, 16, -1)[parent].sum(
                axis=1
            ), rows

    for feature in range(3):
        update_counts.update(rows[feature] for _, _, rows in iter_branches(train_text))
        for branch, masses, rows in iter_branches(train_text):
            learning_rate = 0.3 / math.sqrt(10 + update_counts[rows[feature]])
            weights[rows[feature]] += learning_rate * (
                np.eye(16)[branch] - masses / masses.sum()
            )
    leaves = model.tree.leaves(Tokens([eval_text.encode()]))
    expected = np.log10(
        [counts[token] + 1 for token in [*words_of(eval_text), None]]
        / model.masses[leaves]
    ).sum()
    for branch, masses, rows in iter_branches(eval_text):
        unnormalised_probs = masses * np.exp(sum(weights[row] for row in rows))
        expected += math.log10(unnormalised_probs[branch] / unnormalised_probs.sum())
    assert model.score(
        documents(spark, [(1, eval_text)])
    ).first().score == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize("copies", [(3, 0), (3, 1)])
def test_words_with_colliding_hashes_are_counted_separately(spark, copies):
    rows = [
        (0, f"{word} " * n) for word, n in zip(COLLIDING_WORDS, copies, strict=True)
    ]
    model = LanguageModel.fit(documents(spark, rows), TrainingConfig(hash_bits=8))
    smoothed_total = sum(copies) + 2 + sum(map(bool, copies)) + 2
    expected = [
        (1 + bool(n), pytest.approx(math.log10((n + 1) * 3 / smoothed_total**2)))
        for n in copies
    ]
    assert [
        row[2:4]
        for row in collect_sorted_rows(
            model.score(documents(spark, enumerate(COLLIDING_WORDS)))
        )
    ] == expected


def test_empty_training_set_leaves_all_tokens_out_of_vocabulary(spark):
    model = LanguageModel.fit(documents(spark, []), TrainingConfig(hash_bits=8))
    uniform_score = pytest.approx(-2 * math.log10(CLASSES))
    assert collect_sorted_rows(model.score(documents(spark, [(1, "a")]))) == [
        (1, 2, 0, 0.0, uniform_score)
    ]
    assert model.score(documents(spark, [])).collect() == []
