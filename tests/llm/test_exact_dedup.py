import hashlib
import re
from collections import Counter

import pytest

from obsync.llm.exact_dedup import Chunker, drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import NO_BROADCAST_CONF, EDGE_CASE_TEXTS, documents, prose
from tests.support import collect_sorted_rows, settings

LONG_DOC_WORDS = prose("long", 3000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    *(separator.join(LONG_DOC_WORDS) for separator in (" ", "\n", " \r\n", "")),
    " ".join([*LONG_DOC_WORDS[:-1], "other"]),
    *(f"{n:02d}" for n in range(40)),
    "One",
    "o n e",
    "o ne",
]
ROWS = [
    *enumerate(TEXTS),
    (100, "twice"),
    (100, "twice"),
    (100, "one"),
    (None, "00"),
    (None, "alone"),
]


def expected_duplicates() -> Counter:
    def normalize(text: str | None) -> bytes:
        return re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()

    expected = Counter()
    for doc_id, text in ROWS:
        group = [
            (-len(other_text or ""), other_id is None, other_id)
            for other_id, other_text in ROWS
            if normalize(other_text) == normalize(text)
        ]
        expected[
            doc_id,
            min(group)[2],
            len(group),
            doc_id == min(group)[2],
            hashlib.sha256(normalize(text)).hexdigest(),
        ] += 1
    return expected


@pytest.mark.parametrize(
    ("chunker", "conf"),
    [(Chunker(), {}), (Chunker(256, 2), NO_BROADCAST_CONF)],
    ids=["usual", "colliding"],
)
def test_duplicate_groups_are_exact_despite_fingerprint_collisions(
    spark, chunker, conf
):
    with settings(spark, conf):
        assert (
            Counter(
                collect_sorted_rows(
                    find_exact_duplicates(documents(spark, ROWS), chunker)
                )
            )
            == expected_duplicates()
        )


def test_chunk_sizes_are_bounded_and_edits_affect_only_nearby_chunks():
    chunker = Chunker(128)
    text = "".join(LONG_DOC_WORDS).encode()
    for data in (text, b"", b"ab", bytes(5000), b"a" * 5000):
        chunks = chunker.cut(data)
        assert b"".join(chunks) == data and all(
            32 <= len(chunk) <= 1024 for chunk in chunks[:-1]
        )
    assert (
        len(set(chunker.cut(b"inserted" + text)) - set(chunker.cut(text)))
        <= 2
        < len(chunker.cut(text)) / 10
    )


def test_drop_exact_duplicates_keeps_longest_document_and_preserves_columns(spark):
    docs = documents(spark, [(1, "a b"), (2, "a  b"), (3, "c"), (None, "c")])
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns and collect_sorted_rows(
        deduplicated, "doc_id"
    ) == [(None,), (2,), (3,)]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
