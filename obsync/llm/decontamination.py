"""Benchmark decontamination: detect and drop documents that quote a benchmark, using a positional phrase index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
)

from obsync.llm.joins import join_sparse
from obsync.llm.phrase_index import PhraseIndex


def measure_contamination(
    index: PhraseIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for every indexed row.

    ``n_hit`` counts the words covered by a match of ``window`` consecutive words from a benchmark item (``item_id``,
    ``text``), or of the whole item if it is shorter. ``item_ids`` holds the sorted, distinct ids of the matched items;
    an item with a null id still matches but is not listed. Null texts have no words. Rows with a null or duplicate
    ``doc_id`` are measured independently. An empty benchmark contaminates nothing, and an empty index returns no rows.
    """
    spans = index.search(benchmark, window, slop)
    preceding_spans = (
        Window.partitionBy("row_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_spans)), lit(0)
    )
    hits = (
        spans.withColumn("new_words", new_words)
        .groupBy("row_id")
        .agg(
            F.sum("new_words").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    docs_with_hits = index.documents().join(hits, "row_id", "left")
    return docs_with_hits.select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that match the benchmark. Rows sharing an id, including null, are kept or dropped together."""
    contaminated_ids = (
        PhraseIndex.build(docs)
        .search(benchmark, window, slop)
        .select("doc_id")
        .distinct()
    )
    return join_sparse(docs, contaminated_ids, "anti")
