import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from xxhash import xxh64_intdigest

from obsync.llm.mixing import document_sizes, sample_mix, source_targets
from obsync.llm.queries import weighted_mix_plan
from obsync.sinks.scratch import materialise
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    words_of,
)
from tests.support import collect_sorted_rows, settings

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["", "B", "a", "hot", "hot", "hot", "￿", "😀", None]
ROWS = [
    *((n, " \t".join(prose(n, 50 * (n % 13))), SOURCES[n % 9]) for n in range(300)),
    *((1000 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)),
    (2000, None, "wordless"),
]


def expected_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle((5, 2, 1)),
        )
    )
    capped_targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(
            capped_targets.values()
        )
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in shares
                if shares[source] > 2 * sizes[source]
            }
        ):
            return capped_targets | shares
        capped_targets |= newly_capped


def test_each_source_meets_its_exact_budget_regardless_of_row_order(spark):
    rows = [*ROWS, ROWS[5], ROWS[5], (None, "no id", "a"), (None, "no id at all", None)]
    plan = weighted_mix_plan(documents(spark, rows, SCHEMA)).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc_id, len(words_of(text))) for doc_id, text, _ in rows
    )

    sizes = {
        source: sum(row.size for row in plan if row.source == source)
        for source in {row.source for row in plan}
    }
    targets = expected_targets(sizes)
    assert (
        1 < sum(targets[source] == 2 * sizes[source] for source in sizes) < len(sizes)
    )
    for source, target in targets.items():
        source_rows = sorted(
            (row for row in plan if row.source == source),
            key=lambda row: (row.key, row.offset),
        )
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        epochs = [row.taken / row.size for row in source_rows if row.size]
        assert epochs == sorted(epochs, reverse=True) and max(epochs, default=0) <= 2
        assert sum(n_epochs % 1 > 0 for n_epochs in epochs) <= 1

    with settings(
        spark,
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        assert Counter(
            weighted_mix_plan(documents(spark, rows[::-1], SCHEMA)).collect()
        ) == Counter(plan)


def test_offsets_and_sampled_word_counts_match_sequential_reference(spark):
    rows_by_source, expected = defaultdict(list), []
    for doc_id, text, source in ROWS:
        key = xxh64_intdigest(
            doc_id.to_bytes(8, "little"), xxh64_intdigest(bytes(4), 42)
        )
        rows_by_source[source].append(
            ((key + 2**63) % 2**64, doc_id, len(words_of(text)))
        )
    targets = expected_targets(
        {
            source: sum(size for *_, size in source_rows)
            for source, source_rows in rows_by_source.items()
        }
    )
    for source, source_rows in rows_by_source.items():
        source_rows.sort()
        budget, taken = math.floor(targets[source] + Fraction(1, 2)), Counter()
        for _, doc_id, size in source_rows * 2:
            taken[doc_id] += min(size, budget)
            budget -= min(size, budget)
        expected += [
            (doc_id, sum(size for *_, size in source_rows[:i]), taken[doc_id])
            for i, (_, doc_id, _) in enumerate(source_rows)
        ]
    assert collect_sorted_rows(
        weighted_mix_plan(documents(spark, ROWS, SCHEMA)), "doc_id", "offset", "taken"
    ) == sorted(expected)


def test_sampled_texts_match_planned_word_counts(spark):
    docs = documents(spark, ROWS, SCHEMA)
    plan_df = materialise(weighted_mix_plan(docs))
    mix_df = sample_mix(docs, plan_df)
    texts = {doc_id: text for doc_id, text, _ in ROWS}
    sampled_word_counts = Counter()
    assert mix_df.columns == [*docs.columns, "epoch"]
    for row in mix_df.collect():
        assert texts[row.doc_id].startswith(row.text) and row.key == "extra"
        sampled_word_counts[row.doc_id] += len(words_of(row.text))
    assert sampled_word_counts == dict(
        collect_sorted_rows(plan_df.filter("taken > 0"), "doc_id", "taken")
    )


def test_targets_are_zero_without_valid_weight_and_capped_at_max_epochs(spark):
    sizes_df = document_sizes(
        documents(
            spark, [(n, "a b c", source) for n, source in enumerate("wxyz")], SCHEMA
        )
    )
    weight_rows = [("w", 1.0), ("x", 0.0), ("y", float("nan")), ("absent", 9.0)]
    weights_df = spark.createDataFrame(weight_rows, ["source", "weight"])
    assert collect_sorted_rows(
        source_targets(sizes_df, weights_df, 5, 3), "target"
    ) == [(0.0,), (0.0,), (0.0,), (9.0,)]


def test_empty_input_returns_empty_plan(spark):
    assert weighted_mix_plan(documents(spark, [], SCHEMA)).collect() == []
