import random
import re
from collections import Counter, defaultdict

import pytest

from obsync.llm import divergence
from obsync.llm.divergence import AuditConfig, audit_sources
from tests.llm.corpus import NO_BROADCAST_CONF, EDGE_CASE_TEXTS, documents, lower, prose
from tests.support import collect_sorted_rows, settings

SCHEMA = "lang string, source string, text string"


def expected_audit(rows: list[tuple], min_documents: int) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    report = []
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def smoothed_distribution(counts: Counter, vocabulary: list[str]) -> dict[str, int]:
        total = sum(counts[term] + 2 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}

    def term_divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    for lang, source_counts in term_counts.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        q = smoothed_distribution(sum(source_counts.values(), Counter()), vocabulary)
        distributions = {
            name: smoothed_distribution(counts, vocabulary)
            for name, counts in source_counts.items()
        }
        for source, p in distributions.items():
            pairs = {
                other: sum(
                    term_divergence(p[t], distributions[other][t]) for t in vocabulary
                )
                for other in distributions
                if other != source
            }
            terms = {
                t: term_divergence(p[t], q[t])
                for t in vocabulary
                if source_counts[source][t] and p[t] > q[t]
            }
            for section, scores, limit in [("pair", pairs, None), ("term", terms, 10)]:
                ranked = sorted(
                    scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                report += [
                    (lang, source, section, *entry, rank)
                    for rank, entry in enumerate(ranked, start=1)
                ]
    return sorted(report)


def make_corpus() -> list[tuple]:
    rng = random.Random(3)
    vocabulary = [*prose("terms", 120), "Éa", "éA", "字", "😀", "￮", "a1b", "x_y"]
    rows = [
        (lang, source, " ".join(rng.choices(vocabulary[i * 9 :], k=rng.randrange(40))))
        for lang in ("en", "a b", None, "")
        for i, source in enumerate(["web", "Web", "😀", "￮", "", None])
        for _ in range(4)
    ]
    rows += [("en", "odd", text) for text in EDGE_CASE_TEXTS * 3]
    rows += [
        ("en", "silent", None),
        ("few", "a", "one"),
        ("few", "b", "two"),
        *[("alone", "a", "word")] * 5,
    ]
    tied_terms_text = " ".join(vocabulary[-30:])
    return [*rows, *[("ties", "a", tied_terms_text), ("ties", "b", "other " * 50)] * 3]


@pytest.mark.parametrize(
    ("audit", "conf"),
    [
        (AuditConfig(min_documents=3), {}),
        (
            AuditConfig(
                min_documents=3,
                digest_bits=9,
                tally_bytes=2000,
                tile_terms=40,
                tile_sources=3,
            ),
            NO_BROADCAST_CONF,
        ),
        (AuditConfig(min_documents=3, digest_bits=1), {}),
    ],
    ids=["usual", "some collisions and tiny tiles", "nothing but collisions"],
)
def test_report_matches_reference_implementation(spark, audit, conf):
    with settings(spark, conf):
        assert collect_sorted_rows(
            audit_sources(documents(spark, make_corpus(), SCHEMA), audit)
        ) == expected_audit(make_corpus(), 3)


def test_chunked_text_preserves_terms_and_counts_as_one_document(spark):
    long_term = "字" * 300
    rows = [
        ("en", "a", "Often, éé😀 and ONLY here. " * 40),
        ("en", "b", "often"),
        ("en", "b", f"{long_term} éé😀 " + "1 " * 100 + "and"),
        ("en", "a", long_term),
        ("en", "c", "0 " * 100),
    ]
    report = audit_sources(
        documents(spark, rows, SCHEMA).coalesce(1),
        AuditConfig(min_documents=2, tally_bytes=101),
    )
    assert collect_sorted_rows(report) == expected_audit(rows, 2)


def test_term_count_shuffle_excludes_text_columns(spark, monkeypatch):
    captured_dfs = []
    original_group_counts = divergence._group_counts
    monkeypatch.setattr(
        divergence,
        "_group_counts",
        lambda *tables: captured_dfs.append(original_group_counts(*tables))
        or captured_dfs[0],
    )
    audit_sources(documents(spark, make_corpus(), SCHEMA), AuditConfig(digest_bits=9))
    plan = spark._jvm.PythonSQLUtils.explainString(
        captured_dfs[0]._jdf.queryExecution(), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert set(re.findall(r"(\w+)#", " ".join(shuffle_inputs))) == {
        "digest",
        "variant",
        "group_id",
        "count",
        "lang_count",
    }


@pytest.mark.parametrize("count", [0, 9_223_372_034, 9_223_372_035, 10**13 + 1])
def test_share_is_exact_at_and_beyond_int64_overflow_boundary(spark, count):
    df = spark.createDataFrame(
        [(count, 3 * 10**13, 5)], "count long, total long, terms long"
    )
    assert collect_sorted_rows(df.select(AuditConfig().share("count", "total"))) == [
        (1 + 10**9 * (count + 2) // (3 * 10**13 + 10),)
    ]


def test_empty_vocabulary_has_zero_divergence_and_empty_input_returns_no_rows(spark):
    docs = documents(spark, [(None, "a", "123"), (None, None, None)], SCHEMA)
    assert collect_sorted_rows(audit_sources(docs)) == [
        ("", "", "pair", "a", 0, 1),
        ("", "a", "pair", "", 0, 1),
    ]
    assert audit_sources(documents(spark, [], SCHEMA)).collect() == []
