"""Term distribution divergence between the sources of each language, and each source's most distinctive terms.

Terms are counted, joined and compared as fixed-width digests. Only the minimum and maximum spelling of each digest are
shuffled as text. If they differ there is a hash collision, and only the colliding terms are regrouped by text. Term
text is joined back at the end, for the few terms that can appear in the report.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    signum,
    struct,
    substring_index,
    xxhash64,
)

from obsync.llm.batches import rebatch_by_bytes, encode_utf8
from obsync.llm.joins import broadcast_if_small
from obsync.llm.words import NON_LETTER_TABLE, Words, segment_ids
from obsync.sinks.scratch import (
    compact_partitions,
    materialise,
    materialise_with_metric,
)

_GROUP = ["lang", "source"]
_TALLIES = "lang string, term binary, documents long, occurrences long, uses array<struct<source: string, count: long>>"
_SHARE_UNITS = 1_000_000_000
_END_OF_TERM = re.compile(rb"[^A-Za-z\x80-\xFF]|\Z")


@dataclass(frozen=True)
class AuditConfig:
    """Settings for the source divergence audit.

    A language's vocabulary is the terms in at least ``min_documents`` of its documents. ``smoothing`` is added to every
    count, and ``top_terms`` terms are reported per source. The other fields do not affect results: a task counts terms
    in ``tally_bytes`` of text at a time, and sources are compared in tiles of about ``tile_terms`` terms by twice
    ``tile_sources`` sources.
    """

    min_documents: int = 10
    smoothing: int = 2
    top_terms: int = 10
    digest_bits: int = 64
    tally_bytes: int = 8 << 20
    tile_terms: int = 4096
    tile_sources: int = 64

    def share(self, count: str, total: str) -> Column:
        """Return a term's smoothed frequency relative to ``total``, in parts per billion, plus one.

        Decimal arithmetic is slow, so it is used only where the product would overflow 64 bits.
        """
        numerator = f"({count} + {self.smoothing}L)"
        denom = f"greatest({total} + {self.smoothing} * terms, 1)"
        long_sql, decimal_sql = (
            f"{x} * {_SHARE_UNITS} div {denom}"
            for x in (numerator, f"{numerator}::DECIMAL(20)")
        )
        return expr(
            f"1 + if({numerator} <= {(2**63 - 1) // _SHARE_UNITS}, {long_sql}, {decimal_sql})"
        )


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Return two rankings per ``lang`` and ``source``, as rows of ``part``, ``item``, ``value`` and ``rank``.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lower-cased. The divergence between a term's
    relative frequencies p and q is the triangular discrimination, floor((p - q)^2 / (p + q)). Part 'pair' ranks the
    language's other sources by its sum over the vocabulary. Part 'term' ranks the top terms that are overrepresented
    in the source relative to its language. Ranking is by descending value, with ties broken by the item's UTF-8 bytes.
    All arithmetic is exact.

    A null text, language or source is treated as ''. A source with no vocabulary terms is still paired, and a language
    with an empty vocabulary has pairs of value 0. Every row counts as a document, including duplicates, and ids are
    ignored. A very long text is split at term boundaries and counted in chunks, as one document. Empty input returns
    no rows.
    """
    texts = docs.select(
        *[coalesce(col(name).cast("string"), lit("")).alias(name) for name in _GROUP],
        encode_utf8(),
    )
    groups = compact_partitions(texts.select(_GROUP).distinct()).withColumn(
        "group_id", monotonically_increasing_id()
    )
    groups = materialise(groups)
    tallies, vocabulary = _build_vocabulary(_count_terms(texts, config), config)
    counts = materialise(_group_counts(tallies, vocabulary, groups))
    groups = materialise(compact_partitions(_with_totals(groups, counts, vocabulary)))

    group_stats = broadcast_if_small(groups.drop(*_GROUP))
    freqs = counts.join(group_stats, "group_id").withColumns(
        {
            "p": config.share("count", "total"),
            "q": config.share("lang_count", "lang_total"),
        }
    )
    other_sources = groups.selectExpr("group_id AS other_id", "source AS item")
    pairs = _compute_pairwise_divergence(freqs, group_stats, config).join(
        other_sources, "other_id"
    )
    terms = _rank_items(_select_top_terms(freqs, vocabulary, config), "term").filter(
        col("rank") <= config.top_terms
    )
    report = (
        _rank_items(pairs, "pair")
        .unionByName(terms)
        .join(groups.select("group_id", *_GROUP), "group_id")
    )
    return report.select(*_GROUP, "part", "item", "value", "rank")


def _count_terms(texts: DataFrame, config: AuditConfig) -> DataFrame:
    """Materialise partial counts, one row per batch, term and language. This is the only scan of the text column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, config.tally_bytes):
            # An oversized text is always the last row of its batch.
            if batch["text"][-1].as_buffer().size > config.tally_bytes:
                yield _count_long_text_terms(batch[-1:], config.tally_bytes)
                batch = batch[:-1]
            if len(batch):
                yield _count_batch_terms(batch)

    # Terms never contain spaces, so this key is unique per term and language.
    term_key = concat_ws(" ", col("term").cast("string"), "lang")
    digest = shiftrightunsigned(xxhash64(term_key), 64 - config.digest_bits)
    return materialise(texts.mapInArrow(count_partition, _TALLIES)).withColumns(
        {"spelling": term_key, "digest": digest}
    )


def _count_batch_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    batch = batch.sort_by([(name, "ascending") for name in _GROUP])
    words = Words(batch["text"].to_pylist(), NON_LETTER_TABLE)
    term_ids, terms = words.numbered()
    term_doc_keys, counts = np.unique(
        term_ids.astype(np.int64) * len(batch) + segment_ids(words.counts),
        return_counts=True,
    )
    return _build_count_batch(
        batch, terms, *np.divmod(term_doc_keys, len(batch)), counts
    )


def _count_long_text_terms(row: pa.RecordBatch, chunk_bytes: int) -> pa.RecordBatch:
    """Count a long text in chunks, holding only the text, its distinct terms and one chunk's arrays in memory."""
    text = memoryview(row["text"][0].as_buffer())
    start = 0
    counts = pa.schema({"term": pa.binary(), "count": pa.int64()}).empty_table()
    while start < len(text):
        stop = _END_OF_TERM.search(text, start + chunk_bytes).start()
        chunk_term_ids, terms = Words([text[start:stop]], NON_LETTER_TABLE).numbered()
        combined = pa.concat_tables(
            [
                counts,
                pa.table([terms, np.bincount(chunk_term_ids)], schema=counts.schema),
            ]
        )
        counts = combined.group_by("term", use_threads=False).aggregate(
            [("count", "sum")]
        )
        counts = counts.rename_columns({"count_sum": "count"})
        start = stop
    term_ids = np.arange(len(counts))
    return _build_count_batch(
        row,
        counts["term"].combine_chunks(),
        term_ids,
        np.zeros_like(term_ids),
        counts["count"].to_numpy(),
    )


def _build_count_batch(
    batch: pa.RecordBatch,
    terms: pa.Array,
    term: np.ndarray,
    doc_idx: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Aggregate ``counts`` per term and language, with a breakdown by source.

    ``counts`` must be sorted by ``term`` and then ``doc_idx``, and ``batch`` must be sorted by group.
    """
    lang, source = (
        batch[name].dictionary_encode().indices.to_numpy()[doc_idx] for name in _GROUP
    )
    is_new_row = (np.diff(term, prepend=-1) != 0) | (np.diff(lang, prepend=-1) != 0)
    row_starts = np.flatnonzero(is_new_row)
    source_starts = np.flatnonzero(is_new_row | (np.diff(source, prepend=-1) != 0))
    source_counts = [
        batch["source"].take(doc_idx[source_starts]),
        np.add.reduceat(counts, source_starts),
    ]
    offsets = np.append(
        np.searchsorted(source_starts, row_starts), len(source_starts)
    ).astype(np.int32)
    return pa.record_batch(
        {
            "lang": batch["lang"].take(doc_idx[row_starts]),
            "term": terms.take(term[row_starts]),
            "documents": np.diff(row_starts, append=len(term)),
            "occurrences": np.add.reduceat(counts, row_starts),
            "uses": pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(source_counts, ["source", "count"])
            ),
        }
    )


def _build_vocabulary(
    tallies: DataFrame, config: AuditConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the partial counts and the vocabulary, which share the join keys ``digest`` and ``variant``.

    The vocabulary holds each term's ``spelling`` and ``lang_count``. A hash collision can only increase a document
    count, so filtering digests by ``min_documents`` never drops a qualifying term.
    """
    sums = F.sum("documents").alias("documents"), F.sum("occurrences").alias(
        "lang_count"
    )
    is_frequent = col("documents") >= config.min_documents
    has_collision = col("spelling") != col("greatest")
    min_max = F.min("spelling").alias("spelling"), F.max("spelling").alias("greatest")
    digests = tallies.groupBy("digest").agg(*sums, *min_max)
    digests, n_collisions = materialise_with_metric(
        compact_partitions(digests.filter(is_frequent)), count_if(has_collision)
    )
    vocabulary = (
        digests.filter(~has_collision).drop("greatest").withColumn("variant", lit(0))
    )
    if not n_collisions:
        return tallies.withColumn("variant", lit(0)), vocabulary

    colliding = tallies.join(
        broadcast_if_small(digests.filter(has_collision).select("digest")),
        "digest",
        "left_semi",
    )
    variant = row_number().over(Window.partitionBy("digest").orderBy("spelling"))
    resolved = materialise(
        colliding.groupBy("digest", "spelling")
        .agg(*sums)
        .filter(is_frequent)
        .withColumn("variant", variant)
    )
    variants = broadcast_if_small(
        resolved.select("spelling", "variant"), octet_length("spelling")
    )
    return tallies.join(variants, "spelling", "left").fillna(
        {"variant": 0}
    ), vocabulary.unionByName(resolved)


def _group_counts(
    tallies: DataFrame, vocabulary: DataFrame, groups: DataFrame
) -> DataFrame:
    """Count occurrences of each vocabulary term per group. Shuffled rows hold four numeric columns and no text."""
    group_ids = broadcast_if_small(
        groups, octet_length("lang") + octet_length("source")
    )
    counts = (
        tallies.select("digest", "variant", "lang", inline("uses"))
        .join(group_ids, _GROUP)
        .drop(*_GROUP)
    )
    in_vocab = counts.join(
        vocabulary.select("digest", "variant", "lang_count").hint("merge"),
        ["digest", "variant"],
    )
    return in_vocab.groupBy("digest", "variant", "lang_count", "group_id").agg(
        F.sum("count").alias("count")
    )


def _with_totals(
    groups: DataFrame, counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Add each group's ``total`` in-vocabulary count, its index in its language (``place``) and language statistics."""
    lang = expr("substring(spelling, instr(spelling, ' ') + 1) AS lang")
    vocab_sizes = vocabulary.groupBy(lang).agg(F.count("*").alias("terms"))
    totals = counts.groupBy("group_id").agg(F.sum("count").alias("total"))
    lang_window = Window.partitionBy("lang")
    return (
        groups.join(totals, "group_id", "left")
        .join(vocab_sizes, "lang", "left")
        .fillna(0)
        .withColumns(
            {
                "lang_id": F.min("group_id").over(lang_window),
                "lang_total": F.sum("total").over(lang_window),
                "sources": F.count("*").over(lang_window),
                "place": row_number().over(lang_window.orderBy("source")) - 1,
            }
        )
    )


def _compute_pairwise_divergence(
    freqs: DataFrame, group_stats: DataFrame, config: AuditConfig
) -> DataFrame:
    """Return ``group_id``, ``other_id`` and ``value``, summed over tiles of two source blocks and a vocabulary slice.

    The input is sparse: a term absent from a source has no row. Each tile receives the source's default frequency for
    such terms in a row with a null digest. In the first slice, these rows also supply the baseline for all ``terms``.
    """
    n_slices = greatest(ceil(col("terms") / config.tile_terms), lit(1))
    observed = freqs.withColumn("slice", pmod(xxhash64("digest", "variant"), n_slices))
    defaults = group_stats.withColumn("slice", explode(sequence(lit(0), n_slices - 1)))
    defaults = defaults.withColumns(
        {"p": config.share("0", "total"), "weight": expr("if(slice = 0, terms, 0)")}
    )
    replicated = (
        observed.unionByName(defaults, allowMissingColumns=True)
        .filter("sources > 1")
        .selectExpr(
            "*",
            f"place div {config.tile_sources} AS own",
            f"explode(sequence(0, (sources - 1) div {config.tile_sources})) AS met",
        )
    )
    tile = struct(
        "lang_id",
        "slice",
        least("own", "met").alias("low"),
        greatest("own", "met").alias("high"),
    )
    side = signum(col("own") - col("met")).cast("int").alias("side")
    tiles = replicated.select(
        tile.alias("tile"), side, "group_id", "digest", "variant", "p", "weight"
    ).groupBy("tile")
    partial_sums = tiles.applyInArrow(
        _compute_tile_divergence, "group_id long, other_id long, value long"
    )
    return partial_sums.groupBy("group_id", "other_id").agg(
        F.sum("value").alias("value")
    )


def _compute_tile_divergence(tile: pa.Table) -> pa.Table:
    """Return a tile's contribution to the divergence of each source pair, in both directions.

    Observed terms contribute their difference from a baseline of default frequencies, which the first slice adds once.
    """
    groups = tile.filter(tile["digest"].is_null()).sort_by("group_id")
    observed = tile.filter(tile["digest"].is_valid())
    ids, defaults, sides, weights = (
        groups[name].to_numpy() for name in ("group_id", "p", "side", "weight")
    )
    digest_ids = np.unique(observed["digest"].to_numpy(), return_inverse=True)[1]
    terms, term_idx = np.unique(
        digest_ids << 32 | observed["variant"].to_numpy(), return_inverse=True
    )
    freqs = np.repeat(defaults[:, None], len(terms), axis=1)
    freqs[np.searchsorted(ids, observed["group_id"].to_numpy()), term_idx] = observed[
        "p"
    ].to_numpy()

    pair_mask = np.triu(sides[:, None] == -sides, 1)
    a, b = np.nonzero(pair_mask)
    sums = [
        _chi_square_terms(p, freqs[mask]).sum(axis=1)
        for p, mask in zip(freqs, pair_mask, strict=True)
    ]
    values = np.concatenate(sums) + (weights[0] - len(terms)) * _chi_square_terms(
        defaults[a], defaults[b]
    )
    return pa.table(
        {
            "group_id": ids[np.append(a, b)],
            "other_id": ids[np.append(b, a)],
            "value": np.tile(values, 2),
        }
    )


def _chi_square_terms(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _select_top_terms(
    freqs: DataFrame, vocabulary: DataFrame, config: AuditConfig
) -> DataFrame:
    """Return each group's top terms, including ties at the cutoff, with the term text needed to break ties."""
    scores = freqs.filter("p > q").selectExpr(
        "group_id", "digest", "variant", "(p - q) * (p - q) div (p + q) AS value"
    )
    # Spark applies the window group limit in each task before the shuffle, so no task receives all terms of a group.
    rank = row_number().over(Window.partitionBy("group_id").orderBy(desc("value")))
    top_terms = scores.withColumn("place", rank).filter(
        col("place") <= config.top_terms
    )
    cutoffs = broadcast_if_small(
        top_terms.groupBy("group_id").agg(F.min("value").alias("bar"))
    )
    terms = vocabulary.select(
        "digest", "variant", substring_index("spelling", " ", 1).alias("item")
    )
    return terms.join(
        broadcast_if_small(scores.join(cutoffs, "group_id").filter("value >= bar")),
        ["digest", "variant"],
    )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("group_id").orderBy(desc("value"), "item")
    )
    return items.select(
        "group_id", lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
