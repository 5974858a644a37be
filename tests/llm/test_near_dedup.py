import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from obsync.llm import near_dedup
from obsync.llm.batches import encode_utf8
from obsync.llm.minhash import MinHash
from obsync.llm.near_dedup import TilingConfig, find_near_duplicates
from obsync.llm.queries import near_duplicates
from tests.llm.corpus import (
    COLLIDING_WORDS,
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    words_of,
)
from tests.support import collect_sorted_rows, settings


def shingles(text: str | None) -> set[tuple]:
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words}


def expected_groups(rows: list[tuple]) -> Counter:
    shingle_sets = [shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, doc_shingles in enumerate(shingle_sets):
        for shingle in doc_shingles if rows[i][0] is not None else ():
            inverted_index[shingle].append(i)
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for (a, b), n_shared in Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ).items():
        if 100 * n_shared >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            merged = components[rows[a][0]] | components[rows[b][0]]
            components |= dict.fromkeys(merged, merged)
    return Counter(
        (
            doc_id,
            len(doc_shingles),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for (doc_id, _), doc_shingles in zip(rows, shingle_sets, strict=True)
    )


def make_edge_case_corpus() -> list[tuple]:
    """Build transitive chains, a cluster straddling the similarity threshold, pairs exactly at it, and edge cases."""
    rng = random.Random(7)
    chain_words = prose("road", 400)
    base_words = prose("centre", 100)
    texts = [chain_words[start : start + 104] for start in range(0, 290, 10)]
    for _ in range(70):
        edits = {
            rng.randrange(100): f"edit{rng.random()}"
            for _ in range(rng.randrange(1, 5))
        }
        texts.append([edits.get(i, word) for i, word in enumerate(base_words)])
    for seed in range(30):
        texts += [prose(seed, 44), prose(seed, 34 - seed % 2)]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    texts += ["a b c", "A\tB  c", "a b c d", "É b", "é b", "z " * 5, "z " * 9]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    return [*rows, rows[3], (None, "one"), (None, "one"), (900, "a b c"), (900, "one")]


@pytest.mark.parametrize(
    ("tiling", "conf"),
    [(TilingConfig(), {}), (TilingConfig(4, 300, 5, 3), NO_BROADCAST_CONF)],
    ids=["usual", "tiny tiles"],
)
def test_groups_match_brute_force_comparison(spark, tiling, conf):
    rows = make_edge_case_corpus()
    with settings(spark, conf):
        assert Counter(
            collect_sorted_rows(
                find_near_duplicates(documents(spark, rows), tiling=tiling)
            )
        ) == expected_groups(rows)


def test_sample_data_groups_match_brute_force_comparison(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    assert Counter(
        collect_sorted_rows(near_duplicates(spark, sample_dir))
    ) == expected_groups(rows)


def test_minhash_estimates_are_unbiased_with_variance_covered_by_margin(spark):
    minhash = MinHash()
    triples = [
        (prose(n, 44), prose(n, 34), prose(f"other {n}", 44)) for n in range(300)
    ]
    rows = enumerate(" ".join(words) for triple in triples for words in triple)
    signatures_df = minhash.sign(documents(spark, rows).select("doc_id", encode_utf8()))
    sketches = np.array(
        [sketch for _, sketch in collect_sorted_rows(signatures_df, "doc_id", "sketch")]
    )
    similar_estimates, unrelated_estimates = (
        minhash.estimate_rows(sketches[::3], sketches[offset::3]) for offset in (1, 2)
    )
    assert (similar_estimates.mean(), unrelated_estimates.mean()) == pytest.approx(
        (0.75, 0), abs=0.01
    )
    assert (
        0.75 - minhash.lowest_estimate >= 0.9 * minhash.margin * similar_estimates.std()
    )
    pair_df = spark.createDataFrame(
        [tuple(sketches[:2].tolist())], "a array<long>, b array<long>"
    )
    assert pair_df.select(minhash.estimate(col("a"), col("b"))).first()[
        0
    ] == pytest.approx(similar_estimates[0])


def test_words_with_colliding_hashes_are_treated_as_distinct(spark):
    a, b = COLLIDING_WORDS
    rows = [*enumerate([a, b, f"{a} x x x x {b} x x x x"])]
    assert collect_sorted_rows(find_near_duplicates(documents(spark, rows))) == [
        (0, 1, 0, True),
        (1, 1, 1, True),
        (2, 6, 2, True),
    ]


def test_finds_duplicates_among_templated_pages_without_all_pairs_comparison(
    spark, monkeypatch
):
    candidate_counts = []
    original_confirmed_links = near_dedup._confirmed_links

    def spy_confirmed_links(texts, candidates_df, minhash):
        candidate_counts.append(candidates_df.count())
        return original_confirmed_links(texts, candidates_df, minhash)

    monkeypatch.setattr(near_dedup, "_confirmed_links", spy_confirmed_links)
    template, n_pages = prose("template", 94), 3000
    # Pages have a pairwise Jaccard similarity of 0.69. The first two suffixes give exactly 0.75; the third builds a truncated page.
    suffixes = [prose("a", 15), prose("b", 15), prose(77, 19)]
    texts = [
        " ".join([*template, *suffix])
        for suffix in [
            *([f"w{n}", *prose(n, 19)] for n in range(n_pages)),
            *suffixes[:2],
        ]
    ]
    rows = [*enumerate(texts), (9000, " ".join([*template, "w77", *suffixes[2][:-1]]))]
    result_df = find_near_duplicates(documents(spark, rows))
    assert collect_sorted_rows(
        result_df.filter("NOT kept"), "doc_id", "component_id"
    ) == [(n_pages + 1, n_pages), (9000, 77)]
    assert sum(candidate_counts) < 4 * n_pages


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
