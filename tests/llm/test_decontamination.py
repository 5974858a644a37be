import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from obsync.llm.decontamination import drop_contaminated, measure_contamination
from obsync.llm.phrase_index import PhraseIndex
from obsync.llm.queries import benchmark_overlap
from tests.llm.corpus import NO_BROADCAST_CONF, EDGE_CASE_TEXTS, documents, terms_of
from tests.support import collect_sorted_rows, settings

RNG = random.Random(5)


def babble(length: int) -> str:
    return "".join(
        RNG.choice(["a", "B", "b", "é", "c9"]) + RNG.choice([" ", ", ", "_", "\n"])
        for _ in range(length)
    )


RANDOM_TEXTS = [babble(RNG.randrange(60)) for _ in range(80)]
DOCS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, *RANDOM_TEXTS, "ends with left", "right starts", "a " * 40]
    ),
    (None, "ONE"),
    (3, "one"),
]
ITEMS = [
    *enumerate([None, "", "...", "One!", "left right", "a " * 9, "w4999 w0 w1"]),
    *enumerate(map(babble, (4, 5, 6, 12, 30)), start=7),
    (11, babble(12)),
    (3, "One!"),
    (None, "ends with"),
]


def expected_hits(
    doc_words: list[str], item_words: list[str], window: int, slop: int
) -> set[int]:
    hit_positions = set()
    ngram_size = min(window, len(item_words))
    for ngram in {
        tuple(item_words[i : i + ngram_size])
        for i in range(len(item_words) - ngram_size + 1)
        if ngram_size
    }:
        for start in (i for i, word in enumerate(doc_words) if word == ngram[0]):
            matched = 0
            for end, word in enumerate(
                doc_words[start : start + ngram_size + slop], start + 1
            ):
                if (matched := matched + (word == ngram[matched])) == ngram_size:
                    hit_positions.update(range(start, end))
                    break
    return hit_positions


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory) -> PhraseIndex:
    path = str(tmp_path_factory.mktemp("index"))
    PhraseIndex.build(documents(spark, DOCS), path, segment_bytes=3000)
    return PhraseIndex(spark, path)


@pytest.mark.parametrize(("window", "slop"), [(5, 0), (7, 2)])
def test_contamination_matches_brute_force_search(spark, index, window, slop):
    expected = Counter()
    for doc_id, text in DOCS:
        words = terms_of(text)
        hits = [
            (item_id, expected_hits(words, terms_of(item_text), window, slop))
            for item_id, item_text in ITEMS
        ]
        hit_count = len(set().union(*(positions for _, positions in hits)))
        matched_ids = tuple(
            sorted(
                {
                    item_id
                    for item_id, positions in hits
                    if positions and item_id is not None
                }
            )
        )
        expected[doc_id, len(words), hit_count, matched_ids, hit_count > 0] += 1
    result = measure_contamination(
        index, documents(spark, ITEMS, "item_id long, text string"), window, slop
    ).collect()
    assert (
        Counter((*row[:3], tuple(row.item_ids), row.contaminated) for row in result)
        == expected
    )
    assert 20 < sum(row.contaminated for row in result) < len(DOCS) - 5


def test_search_returns_full_item_match_spans_with_small_blocks(spark, index):
    items = spark.createDataFrame(
        [("x", "WITH, left"), ("y", "ends left"), ("z", "left right")],
        ["item_id", "text"],
    )
    matches = index.search(items, slop=1, block_bytes=30)
    assert collect_sorted_rows(matches, "doc_id", "item_id", "start", "end") == [
        (87, "x", 1, 3),
        (87, "y", 0, 3),
    ]


def test_drop_contaminated_removes_matches_and_preserves_columns(spark):
    docs = documents(
        spark,
        [
            (1, "a leaked item here"),
            (2, "a leaked other item"),
            (None, "leaked item"),
            (3, None),
        ],
    )
    with settings(spark, NO_BROADCAST_CONF):
        clean_docs = drop_contaminated(
            docs, spark.createDataFrame([(1, "Leaked item.")], ["item_id", "text"])
        )
        assert clean_docs.columns == docs.columns and collect_sorted_rows(
            clean_docs, "doc_id"
        ) == [(2,), (3,)]


def test_benchmark_overlap_uses_10_grams_and_hashes_item_ids_in_lexicographic_order(
    spark, tmp_path
):
    words = [f"w{n}" for n in range(30)]
    texts = [
        " ".join(doc_words) for doc_words in (words, words[:9], [*words[2:12], "X-Y"])
    ]
    tables = {
        "benchmark": {
            "item_id": [9, 10, 200],
            "text": [" ".join(words[:12]), " ".join(words[8:20]), "x, y"],
        },
        "documents": {"doc_id": [1, 2, 3], "text": texts},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    assert collect_sorted_rows(benchmark_overlap(spark, str(tmp_path))) == [
        (1, 30, 20, 2, sha256(b"10,9").hexdigest(), True),
        (2, 9, 0, 0, sha256(b"").hexdigest(), False),
        (3, 12, 12, 2, sha256(b"200,9").hexdigest(), True),
    ]


def test_empty_benchmark_or_corpus_has_no_hits(spark, index):
    items = documents(spark, ITEMS, "item_id long, text string")
    assert collect_sorted_rows(
        measure_contamination(index, items.filter("false")), "contaminated"
    ) == [(False,)] * len(DOCS)
    assert (
        measure_contamination(PhraseIndex.build(documents(spark, [])), items).collect()
        == []
    )
