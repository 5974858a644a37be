import math
import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from obsync.llm.toxicity import FtrlConfig, ToxicityModel
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, terms_of
from tests.support import collect_sorted_rows

VOCABULARY = prose("harmless", 3000)
# Synthetic toxic patterns: a unigram, a bigram and a skip-gram. The words in each pair are harmless on their own.
TOXIC = ["Zorg!", "quux wibble", "vex {} yonder"]
HARMLESS = ["", "wibble quux", "yonder {} vex"]
LABEL_SCHEMA = "doc_id long, toxic int"


def example(n: int) -> str:
    rng = random.Random(n)
    words = rng.choices(VOCABULARY, k=rng.randrange(5, 80))
    words.insert(
        rng.randrange(len(words)),
        rng.choice(HARMLESS if n % 4 else TOXIC).format(rng.choice(VOCABULARY)),
    )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    docs = documents(
        spark,
        [
            *enumerate([*map(example, range(800)), *EDGE_CASE_TEXTS]),
            (1, example(1)),
            (None, "a"),
        ],
    )
    labels = [
        *((n, int(n % 4 == 0 and n < 800)) for n in range(900)),
        (0, 0),
        (1, None),
        (None, 1),
    ]
    return ToxicityModel.fit(docs, documents(spark, labels, LABEL_SCHEMA))


def test_sparse_model_learns_unigrams_bigrams_and_skip_grams(spark, model):
    scores = collect_sorted_rows(
        model.score(documents(spark, [(n, example(n)) for n in range(1000, 1600)])),
        "doc_id",
        "score",
    )
    assert (
        np.mean([(score >= 0.3) == (doc_id % 4 == 0) for doc_id, score in scores])
        >= 0.99
    )
    assert len(model.weights) < 100


def test_retains_edge_case_texts_and_drops_long_text_with_toxic_suffix(spark, model):
    docs = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, "one"),
            (None, "one"),
            (99, EDGE_CASE_TEXTS[-1] + " zorg"),
        ],
    )
    filtered_df = ToxicityModel.from_frame(model.to_frame(spark)).drop_toxic(docs, 0.3)
    assert filtered_df.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")] == [
        None,
        None,
        *range(len(EDGE_CASE_TEXTS)),
    ]


def expected_features(text: str) -> dict[tuple, float]:
    words = terms_of(text)
    features = {("intercept",): 1.0} | {
        ("stem", word.encode()[:size]): 1.0 for word in words for size in (4, 6, 8)
    }
    for lags, value in [((0,), 1.0), ((0, 1), 0.5), ((0, 2), 0.5), ((0, 1, 2), 0.5)]:
        for i in range(len(words)):
            features[lags, *(words[i - lag] if i >= lag else None for lag in lags)] = (
                value
            )
    return features


def test_scores_match_reference_ftrl_regardless_of_partitioning(spark):
    train_ids = sorted(
        range(240),
        key=lambda doc_id: (xxh64_intdigest(doc_id.to_bytes(8, "little"), 42) + 2**63)
        % 2**64,
    )
    examples = [
        (expected_features(example(doc_id)), doc_id % 4 == 0) for doc_id in train_ids
    ]
    toxic_doc_freq = Counter(
        name for features, label in examples if label for name in features
    )
    z = Counter()
    n = Counter()

    def compute_weight(name: tuple, epoch: int) -> float:
        return -math.copysign(max(abs(z[name]) - epoch, 0), z[name]) / (
            (1 + math.sqrt(n[name])) / 0.5 + 0.05 * epoch
        )

    def predict_proba(features: dict, epoch: int) -> float:
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(name, epoch) * value
                    for name, value in features.items()
                )
            )
        )

    for epoch in range(1, 11):
        for features, label in examples:
            error = predict_proba(features, epoch) - label
            for name, gradient in (
                (name, error * value)
                for name, value in features.items()
                if toxic_doc_freq[name] >= 3
            ):
                sigma = (math.sqrt(n[name] + gradient**2) - math.sqrt(n[name])) / 0.5
                z[name] += gradient - sigma * compute_weight(name, epoch)
                n[name] += gradient**2

    docs = documents(spark, [(doc_id, example(doc_id)) for doc_id in range(300)])
    labels = documents(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in train_ids], LABEL_SCHEMA
    )
    expected = [
        predict_proba(expected_features(example(doc_id)), 10) for doc_id in range(300)
    ]
    for train_df in (docs, docs.repartition(30)):
        scores = collect_sorted_rows(
            ToxicityModel.fit(train_df, labels).score(docs), "doc_id", "score"
        )
        assert [score for _, score in scores] == pytest.approx(expected, abs=1e-9)


def test_fit_truncates_sample_and_features_to_configured_limits(spark):
    docs = documents(spark, [(n, "zorg" if n % 2 else "fine") for n in range(200)])
    labels = documents(spark, [(n, n % 2) for n in range(200)], LABEL_SCHEMA)
    full_model, subsampled_model = (
        ToxicityModel.fit(docs, labels, FtrlConfig(max_features=2, max_entries=limit))
        for limit in (300, 30)
    )
    assert (
        len(full_model.weights) == 2
        and 0 < subsampled_model.weights[-1] < full_model.weights[-1]
    )


def test_rejects_model_too_large_to_broadcast(spark, model):
    with pytest.raises(ValueError, match="may be broadcast"):
        ToxicityModel.from_frame(model.to_frame(spark), max_weights=1)


def test_empty_training_set_scores_one_half_and_drops_nothing(spark):
    docs = documents(spark, [(1, "zorg"), (2, None)])
    model = ToxicityModel.fit(docs, documents(spark, [], LABEL_SCHEMA))
    assert collect_sorted_rows(model.score(model.drop_toxic(docs, 0.3)), "score") == [
        (0.5,),
        (0.5,),
    ]
    assert model.score(documents(spark, [])).collect() == []
