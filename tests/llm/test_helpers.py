"""Tests for tokenization, rebatching, skewed joins and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, spark_partition_id

from obsync.llm.batches import rebatch_by_bytes
from obsync.llm.graph import connected_components, find_component_roots
from obsync.llm.joins import (
    BROADCAST_BYTES_KEY,
    salted_join,
    join_sparse,
    broadcast_if_small,
    aggregate_with_salts,
)
from obsync.llm.words import PUNCTUATION_TABLE, WHITESPACE_TABLE, Words, gram_hashes
from obsync.operators.keyed import lookup_join
from tests import support
from tests.llm.corpus import NO_BROADCAST_CONF, terms_of, words_of

TEXT_FRAGMENTS = st.sampled_from([*"aAZéÉ_.9 \t\n\x00\x1c ", "abcdefgh", "x" * 31])
TEXTS = st.lists(st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), max_size=6)


@pytest.mark.parametrize(
    ("split", "expected"),
    [(WHITESPACE_TABLE, words_of), (PUNCTUATION_TABLE, terms_of)],
    ids=["whitespace", "punctuation"],
)
@given(texts=TEXTS)
@settings(deadline=None, database=None, derandomize=True)
def test_tokens_and_skipgrams_match_regex_tokenizer(split, expected, texts):
    words = Words([text.encode() for text in texts], split)
    expected_tokens = list(map(expected, texts))
    token_ids, vocabulary = words.numbered()
    assert words.counts.tolist() == list(map(len, expected_tokens))
    assert [token.decode() for token in vocabulary.take(token_ids).to_pylist()] == sum(
        expected_tokens, []
    )
    skipgrams = [
        (token, tokens[i - 2] if i > 1 else None)
        for tokens in expected_tokens
        for i, token in enumerate(tokens)
    ]
    hashes = gram_hashes(words.hashes(), words.counts, (0, 2)).tolist()
    assert (
        len(set(skipgrams))
        == len(set(hashes))
        == len(set(zip(skipgrams, hashes, strict=True)))
    )


def test_rebatch_by_bytes_splits_and_merges_to_target_size():
    texts = [b"x" * size for size in (10, 5000, 0, 0, *[436] * 8, 1)]
    parts = texts[:5], [], texts[5:6], texts[6:]
    batches = [pa.record_batch({"text": pa.array(part, pa.binary())}) for part in parts]
    rebatched = [batch["text"].to_pylist() for batch in rebatch_by_bytes(batches, 1000)]
    assert sum(rebatched, []) == texts and list(map(len, rebatched)) == [
        2,
        4,
        2,
        2,
        2,
        1,
    ]


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, -1, id) AS key"
    )
    fixed_partitions_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with support.settings(spark, NO_BROADCAST_CONF | fixed_partitions_conf):
        joined = salted_join(
            skewed_df,
            aggregate_with_salts(skewed_df, ["key"], count("*").alias("rows")),
            ["key"],
        )
        joined = joined.withColumn("task", spark_partition_id()).toPandas()
    assert joined["rows"].value_counts().to_dict() == {1: 20_000, 10_000: 10_000}
    assert joined["task"].value_counts(normalize=True).max() < 0.12


@pytest.mark.parametrize(
    ("limit", "join"), [(4000, "BroadcastHashJoin"), (3999, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_size_threshold(spark, limit, join):
    with support.settings(spark, {BROADCAST_BYTES_KEY: str(limit)}):
        assert join in support.final_plan(
            spark.range(1000).join(
                broadcast_if_small(spark.range(100)), "id", "left_anti"
            )
        )


@pytest.mark.parametrize("how", ["inner", "semi", "left", "anti"])
def test_join_sparse_without_broadcast_shuffles_only_candidate_documents(spark, how):
    docs = spark.range(20_000).selectExpr(
        "int(nullif(id, 0)) AS doc_id", "string(id) AS text"
    )
    decisions = spark.range(0, 20_000, 40).selectExpr(
        "nullif(id, 0) AS doc_id", "-id AS decision"
    )
    with support.settings(spark, NO_BROADCAST_CONF):
        joined = join_sparse(docs, decisions, how)
        support.assert_same_rows(joined, lookup_join(docs, decisions, ["doc_id"], how))
        exchanges = [
            node
            for node, node_types in support.iter_executed_operators(joined)
            if node_types[-1] == "ShuffleExchangeExec"
        ]
    assert (
        1000
        <= sum(
            node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
        )
        < 1100
    )


def test_long_shuffled_chain_forms_single_component():
    chain = np.random.default_rng(0).permutation(50_000) - 7
    assert set(find_component_roots(chain[:-1], chain[1:])[1]) == {-7}


@pytest.mark.parametrize("links_per_task", [100, 0], ids=["one task", "contraction"])
def test_components_are_labeled_by_min_node_id(spark, links_per_task):
    chain = random.Random(1).sample(range(-3, 5), 8)
    edges = [*zip(chain, chain[1:]), (20, 21), (22, 21), (21, 20), (30, 30)]
    result = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task
    )
    assert support.collect_sorted_rows(result) == [
        *((n, -3) for n in range(-3, 5)),
        (20, 20),
        (21, 20),
        (22, 20),
    ]


def test_distributed_components_match_union_find_on_star_chain_and_random_edges(spark):
    rng = random.Random(2)
    edges = [(5000, n) for n in range(4000, 6000)] + [
        (n, n + 1) for n in range(-1500, 0)
    ]
    edges += [(rng.randrange(1, 4010), rng.randrange(1, 4010)) for _ in range(2000)]
    components = {node: {node} for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b and components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    result = connected_components(
        spark.createDataFrame([*edges, *edges[::7], (None, 1)], "a long, b long"),
        links_per_task=700,
    )
    assert support.collect_sorted_rows(result) == sorted(
        (node, min(component)) for node, component in components.items()
    )
