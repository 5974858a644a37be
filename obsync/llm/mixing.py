"""Weighted sampling of documents to produce a target source mix.

Each source's documents are shuffled deterministically by ordering on a hash of their ids. Words are sampled in that
order, over multiple epochs if necessary, and truncated exactly at the source's word budget.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    nanvl,
    octet_length,
    regexp_count,
    sequence,
    shiftright,
    spark_partition_id,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from obsync.llm.joins import broadcast_if_small
from obsync.sinks.scratch import compact_partitions, materialise

_WORD = r"[^\x20\x09-\x0D]+"
_END_OF_WORD = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

# Hash keys are uniformly distributed, so their top bits range-partition each source evenly without sampling.
_RANGE_BITS = 12


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` (the word count, or 0 for null text) for each document.

    The result is materialised because it is reused often. Counting holds one document's words in memory at a time,
    which takes about ten times the text size for a long document.
    """
    size = coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("long")
    return materialise(
        compact_partitions(docs.select("doc_id", "source", size.alias("size")))
    )


def cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, cycling ``pattern`` over the sources in code point order, nulls last."""
    by_name = col("source").asc_nulls_last()
    ranges = materialise(
        sizes.select("source")
        .distinct()
        .orderBy(by_name)
        .withColumn("range", spark_partition_id())
    )
    ranked = _with_offset(ranges, lit(1), within=[], order=[by_name])
    weight = lit([float(weight) for weight in pattern])[
        (col("offset") % len(pattern)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def source_targets(
    sizes: DataFrame, weights: DataFrame, total_epochs: float, max_epochs: float
) -> DataFrame:
    """Allocate a budget of ``total_epochs`` times the corpus word count across sources by weight.

    Returns ``source``, ``source_size`` and ``target``. Each target is capped at ``max_epochs`` times its source's size,
    and the excess is redistributed by weight until no target exceeds its cap. If every source is capped, the mix is
    smaller than requested. Null is treated as a regular source. Sources without a positive weight get a target of
    zero, and sources listed more than once use their largest weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    deduped = weights.groupBy("source").agg(
        F.max(nanvl(col("weight").cast("double"), lit(0.0))).alias("weight")
    )
    sources = _join_null_safe(sources, deduped, ["source"], "left")
    sources = materialise(sources.withColumn("weight", greatest("weight", lit(0.0))))

    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        capped_budget = F.sum(when(is_capped, col("source_size")).otherwise(0)) * float(
            max_epochs
        )
        remaining_budget = F.sum("source_size") * float(total_epochs) - capped_budget
        (next_scale,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_scale is None or next_scale <= scale:
            return sources.select(
                "source", "source_size", least(cap, weight * scale).alias("target")
            )
        scale = next_scale


def plan_mix(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Compute how many words to sample from each document.

    Returns the rows of ``sizes`` with their source's ``source_size`` and ``target``, plus ``key`` (the sort key within
    the source), ``offset`` (the number of preceding words in the source) and ``taken`` (the number of words sampled
    across all epochs). Per source, ``taken`` sums to the target rounded to a whole word. Every row is treated as a
    document, even if its id is null or duplicated. Empty input produces empty output.
    """
    keyed = sizes.select("doc_id", "source", "size", _key(seed).alias("key"))
    ranges = keyed.withColumn("range", shiftright("key", 64 - _RANGE_BITS))
    offsets = _with_offset(
        ranges,
        col("size"),
        within=["source"],
        order=["key", "doc_id", "size"],
        facts=targets,
    )

    budget = F.round("target").cast("long")
    source_size = greatest("source_size", lit(1))
    partial_epoch_words = least(
        "size", greatest(budget % source_size - col("offset"), lit(0))
    )
    taken = (
        call_function("div", budget, source_size) * col("size") + partial_epoch_words
    )
    return offsets.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        taken.alias("taken"),
        "source",
        "key",
        "offset",
    )


def sample_mix(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Apply a mix plan, returning each row of ``docs`` once per ``epoch`` in which it is sampled.

    ``seed`` must match the seed used to build the plan. The document at a source's cutoff is truncated after the last
    sampled word, and documents without words are dropped. Documents are joined only to the per-source cutoffs, which
    avoids shuffling text. Rows with the same id are sampled identically; if that id is at the cutoff, the source may
    miss its budget by their word count. An existing ``epoch`` column in ``docs`` is overwritten.
    """
    quotas = plan.filter("size > 0").selectExpr(
        "source", "key", "taken div size AS times", "taken % size AS words"
    )
    # The cutoff falls in the first document with the fewest full epochs.
    cutoffs = quotas.groupBy("source").agg(
        F.min(struct("times", "key", (-col("words")).alias("fewer"))).alias("cut")
    )
    keyed = docs.select("source", _key(seed).alias("key"), struct("*").alias("row"))
    keyed = _join_null_safe(
        keyed, broadcast_if_small(cutoffs, octet_length("source") + 32), ["source"]
    )

    text = col("row.text")
    key = col("key")
    cutoff = col("cut")
    has_extra_epoch = (key < cutoff["key"]) | (
        (key == cutoff["key"]) & (cutoff["fewer"] < 0)
    )
    epochs = cutoff["times"] + has_extra_epoch.cast("long")
    sampled = keyed.filter(text.rlike(_WORD) & (epochs > 0)).withColumn(
        "epoch", explode(sequence(lit(0), epochs - 1))
    )

    at_cutoff = (key == cutoff["key"]) & (col("epoch") == cutoff["times"])
    prefix = array_join(
        F.slice(split(text, _END_OF_WORD), 1, (-cutoff["fewer"]).cast("int")), ""
    )
    row = (
        col("row")
        .withField("text", when(at_cutoff, prefix).otherwise(text))
        .withField("epoch", col("epoch"))
    )
    return sampled.select(row.alias("row")).select("row.*")


def _key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id")


def _with_offset(
    df: DataFrame,
    size: Column,
    within: list[str],
    order: list,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size`` within each group, and join any per-group ``facts``.

    The ``range`` column must be non-decreasing when sorted by ``order``. One window accumulates the range totals in a
    group and another accumulates the rows in each range, so no single task processes an entire group.
    """
    keys = [*within, "range"]
    totals = df.groupBy(*keys).agg(F.sum(size).alias("total"))
    group_window = (
        Window.partitionBy(*within)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    range_offsets = totals.select(
        *keys, (F.sum("total").over(group_window) - col("total")).alias("start")
    )
    if facts is not None:
        range_offsets = _join_null_safe(range_offsets, facts, within, "left")
    range_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("start") + F.sum(size).over(range_window) - size
    return (
        _join_null_safe(df, range_offsets, keys)
        .withColumn("offset", offset)
        .drop("start")
    )


def _join_null_safe(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    # Struct equality treats null fields as equal, which makes the join null-safe.
    join_key = struct(*keys)
    right = right.withColumn("keys", join_key).drop(*keys)
    return left.withColumn("keys", join_key).join(right, "keys", how).drop("keys")
