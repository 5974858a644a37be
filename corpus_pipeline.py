"""Build a training mix from raw documents: toxicity filtering, deduplication, decontamination and source weighting.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is written as
Parquet to the shared checkpoint directory and read back, so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, coalesce, col, length, lit, struct

from obsync.llm.decontamination import drop_contaminated
from obsync.llm.line_dedup import drop_shared_lines
from obsync.llm.mixing import sample_mix
from obsync.llm.near_dedup import drop_near_duplicates
from obsync.llm.queries import (
    TOXIC_FROM,
    read_corpus_table,
    toxicity_model,
    weighted_mix_plan,
)
from obsync.llm.words import WHITESPACE
from obsync.sinks.scratch import materialise


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Each row is scored only on its full text, so duplicates get the same result. Null and empty texts are kept unless
    most labelled documents are toxic. Without labels, all rows are kept. Empty input returns an empty DataFrame.
    """
    return toxicity_model(spark, docs, sf_dir).drop_toxic(docs, TOXIC_FROM)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that contain only boilerplate.

    All lines are considered, regardless of length. Null and empty texts are unchanged. Rows that share an id count
    once towards a line's document frequency. Empty input returns an empty DataFrame.
    """
    metadata = struct("*").withField("text", lit("")).alias("document")
    cleaned = drop_shared_lines(docs.select("doc_id", "text", metadata))
    is_boilerplate_only = (col("n_dropped") > 0) & (
        btrim("text", lit(WHITESPACE)) == ""
    )
    filtered = cleaned.filter(~is_boilerplate_only).select(
        col("document").withField("text", col("text")).alias("document")
    )
    return _refresh_char_counts(filtered.select("document.*"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Full texts are compared. Rows with no id or no words are kept, and rows that share an id are kept or dropped
    together. Empty input returns an empty DataFrame.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with the benchmark in ``sf_dir``.

    A match can occur anywhere in the text. Null and empty texts are kept. Rows that share an id, including a null id,
    are kept or dropped together. Empty input returns an empty DataFrame.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix, with one row per document for each ``epoch`` that includes it.

    A null source is treated as its own source. Texts with no words contribute nothing, and a text is truncated only
    where its source's budget runs out. Duplicate rows count separately. Empty input returns an empty DataFrame.
    """
    return _refresh_char_counts(sample_mix(docs, weighted_mix_plan(docs)))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``.

    Null and empty texts pass the filters, unless the labels mark them as toxic, but contribute nothing to the mix. Rows
    that share an id are kept or dropped together in stages that compare documents. Other columns pass through, except
    ``n_chars``, which is recomputed, and ``epoch``, which is overwritten. Empty input returns an empty mix.
    """
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )
