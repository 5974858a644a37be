"""Test queries on the sample tables, against reference SQL where possible and on held-out documents otherwise."""

import zlib

import pyarrow.parquet as pq
import pytest

from obsync.llm import queries
from tests.llm.corpus import words_of
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name",
    [
        "exact_copies",
        "archived_pages",
        "benchmark_overlap",
        "shared_lines",
        "source_divergence",
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    expected = run_sql(sample_dir, getattr(queries, f"{name.upper()}_SQL"))
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


def join_with_input(
    result_df, data_dir: str, table: str, n_folds: int, held_out_fold: int
):
    rows = result_df.toArrow().to_pandas()
    assert len(rows) == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % n_folds == held_out_fold
        for doc_id in rows.doc_id
    ]
    return rows.merge(
        pq.read_table(f"{data_dir}/{table}.parquet").to_pandas(), on="doc_id"
    )


def test_toxicity_model_has_high_auc_and_low_false_positive_rate_on_held_out_documents(
    spark, sample_dir
):
    rows = join_with_input(
        queries.toxicity_scores(spark, sample_dir), sample_dir, "labels", 4, 2
    ).query("held_out")
    toxic = rows.query("toxic == 1")
    clean = rows.query("toxic == 0")
    assert (toxic.score.to_numpy()[:, None] > clean.score.to_numpy()).mean() >= 0.8
    assert clean.predicted.mean() <= 0.03


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    rows = join_with_input(
        queries.languages(spark, sample_dir), sample_dir, "documents", 3, 1
    ).query("held_out")
    assert (rows.lang_pred == rows.lang).mean() >= 0.95 and rows.score.between(
        0, 1
    ).all()


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    rows = join_with_input(
        queries.language_model_scores(spark, sample_dir), sample_dir, "documents", 7, 2
    )
    assert set(rows.train_tokens) == {
        sum(len(words_of(text)) + 1 for text in rows.query("not held_out").text)
    }
    held_out = rows.query("held_out")
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() >= 0.1
