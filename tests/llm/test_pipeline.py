from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from obsync.llm.queries import read_corpus_table
from obsync.sinks.scratch import materialise
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, words_of
from tests.support import collect_sorted_rows

FOOTER = "All rights of this made-up page are reserved."
BENCHMARK_ITEM = " ".join(prose("item", 14))
SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "source": "string",
        "n_chars": "int64",
        "n_lines": "int32",
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def text(seed: int) -> str:
    return " ".join(prose(seed, 60))


def test_each_stage_removes_expected_documents_from_previous_output(spark, tmp_path):
    # 'zorg' is a synthetic toxic term.
    texts = {n: text(n) + " zorg" * (n < 40) for n in range(160)} | dict(
        enumerate(EDGE_CASE_TEXTS, 200)
    )
    texts |= {300: FOOTER, 301: f"{text(301)}\n{FOOTER}", 302: f"{FOOTER}\n{text(302)}"}
    texts |= {
        400: text(50) + " again",
        401: text(50).upper(),
        500: f"{text(500)} {BENCHMARK_ITEM}",
    }
    rows = [
        (doc_id, doc_text, [None, "a", "b"][doc_id % 3], len(doc_text or ""), 7)
        for doc_id, doc_text in texts.items()
    ]
    rows += [rows[60], (None, text(999), "a", None, 7)]
    labels = [(n, int(n < 40)) for n in range(5, 160)]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, BENCHMARK_ITEM)]
    )

    docs = input_df = read_corpus_table(spark, data_dir)
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs = docs, materialise(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        removed_ids[name] = [
            doc_id
            for (doc_id,) in Counter(collect_sorted_rows(previous_df, "doc_id"))
            - Counter(collect_sorted_rows(docs, "doc_id"))
        ]
    assert removed_ids.pop("toxicity") == [*range(40)]
    assert removed_ids == {
        "line_dedup": [300],
        "near_dedup": [400, 401],
        "decontamination": [500],
    }
    assert collect_sorted_rows(docs.filter("doc_id = 301"), "text", "n_chars") == [
        (text(301), len(text(301)))
    ]

    mix_rows = corpus_pipeline.mix_sources(spark, docs, data_dir).collect()
    total_words = sum(
        len(words_of(doc_text)) for (doc_text,) in collect_sorted_rows(docs, "text")
    )
    assert (
        abs(sum(len(words_of(row.text)) for row in mix_rows) - 1.5 * total_words) <= 1.5
    )
    assert all(row.n_chars == len(row.text) and row.n_lines == 7 for row in mix_rows)


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
