"""Near-duplicate detection: MinHash LSH candidates are filtered by b-bit sketches and verified on full shingle sets.

Only connected components are needed, so the pairs in a bucket are never materialised. Two passes cover all of them:

1. Each document is assigned to the smallest of its bucket leaders that has a similar sketch. One task compares a leader
   and a block of its followers. This connects a duplicate cluster of any size in linear time.
2. In buckets that still span multiple components, documents outside the largest component are compared with all others
   by sketch, in tiles of bounded size. Similar documents are then grouped by home block and verified.

Pages generated from the same template are similar without being near duplicates, and would make the second pass
quadratic. For each document in an oversized bucket, we therefore first count the shingles unique to its component. Two
documents that both have too many cannot reach the similarity threshold, so the pair is pruned with no false negatives.

Each comparison returns a spanning forest of its verified edges, so it outputs fewer rows than it receives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_min,
    bit_or,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from obsync.llm.batches import slice_by_size, encode_utf8
from obsync.llm.graph import EDGES_PER_TASK, connected_components, find_component_roots
from obsync.llm.joins import (
    SALT_MASK_COLUMN,
    salted_join,
    join_sparse,
    broadcast_if_small,
    aggregate_with_salts,
)
from obsync.llm.minhash import MinHash
from obsync.llm.words import segment_positions
from obsync.sinks.scratch import (
    compact_partitions,
    materialise,
    materialise_with_metric,
)

# Small tiles are batched together for sketch filtering until they reach this many members.
_MEMBERS_AT_ONCE = 4096


@dataclass(frozen=True)
class TilingConfig:
    """Approximate size limits for each unit of comparison work. These affect performance only, not results."""

    block_documents: int = 256
    block_words: int = 250_000
    slice_sketches: int = 512
    crowd_documents: int = 256
    links_per_task: int = EDGES_PER_TASK


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms a single shingle.
    Null texts and texts without words match nothing. Rows with a null id also match nothing and have a null component.
    Rows with the same id are treated as one document with the edges of all their texts. Each text is hashed and
    compared in full, using about thirty times its size in memory. Empty input produces empty output.

    Texts with the same SHA-256 are treated as exact duplicates. All other edges are verified against the actual words.
    """
    signatures, components = _compute_signatures_and_components(docs, minhash, tiling)
    component = coalesce("component_id", "doc_id")
    is_canonical = component.eqNullSafe(col("doc_id"))
    joined = signatures.join(components, "doc_id", "left")
    return joined.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the rows with the smallest id in each component. See ``find_near_duplicates``."""
    _, components = _compute_signatures_and_components(docs, minhash, tiling)
    return join_sparse(
        docs, components.filter("doc_id != component_id").select("doc_id"), "anti"
    )


def _compute_signatures_and_components(
    docs: DataFrame, minhash: MinHash, tiling: TilingConfig
) -> tuple[DataFrame, DataFrame]:
    texts = docs.select(col("doc_id").cast("long"), encode_utf8())
    signatures = materialise(minhash.sign(texts))
    valid_signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_duplicates = broadcast_if_small(
        _find_identical_texts(valid_signatures), octet_length("digest")
    )
    deduped = valid_signatures.join(exact_duplicates, ["doc_id", "digest"], "left_anti")
    candidates = materialise(compact_partitions(_find_candidates(deduped)))

    followers = broadcast_if_small(_assign_leaders(candidates, minhash, tiling))
    assignments = (
        followers.select("block", "doc_id")
        .union(followers.select("block", "leader").distinct())
        .dropna()
    )
    components = connected_components(
        _confirmed_links(texts, assignments, minhash), tiling.links_per_task
    )

    annotated = _annotate_candidates(candidates, followers, components)
    assignments = _plan_comparisons(
        _build_bucket_tiles(
            *_find_unresolved_buckets(annotated, texts, minhash, tiling), tiling
        ),
        minhash,
    )
    edges = (
        _confirmed_links(texts, assignments, minhash)
        .union(components)
        .union(exact_duplicates.select("doc_id", "first_id"))
    )
    return signatures, connected_components(edges, tiling.links_per_task)


def _find_identical_texts(signatures: DataFrame) -> DataFrame:
    """Map each exact duplicate to its canonical ``first_id``, the smallest id with the same text."""
    digests = signatures.select("doc_id", "digest")
    id_bounds = aggregate_with_salts(
        digests,
        ["digest"],
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
    )
    duplicates = salted_join(
        digests, id_bounds.filter("first_id != last_id"), ["digest"]
    ).filter("doc_id != first_id")
    return duplicates.select("doc_id", "digest", "first_id")


def _find_candidates(signatures: DataFrame) -> DataFrame:
    """Return documents that share an LSH bucket, with their ``sketches`` and ``buckets``.

    The leader of a bucket is its smallest document id.
    """
    bands = signatures.select("doc_id", explode("bands").alias("bucket"))
    shared = aggregate_with_salts(
        bands, ["bucket"], F.min("doc_id").alias("leader"), F.count("*").alias("size")
    ).filter("size > 1")
    members = salted_join(bands, shared.drop("size"), ["bucket"])
    buckets = members.groupBy("doc_id").agg(
        collect_set(struct("bucket", "leader")).alias("buckets")
    )
    doc_aggs = F.sum("n_words").alias("n_words"), collect_set("sketch").alias(
        "sketches"
    )
    return buckets.join(signatures.groupBy("doc_id").agg(*doc_aggs), "doc_id")


def _assign_leaders(
    candidates: DataFrame, minhash: MinHash, tiling: TilingConfig
) -> DataFrame:
    """Assign each ``doc_id`` its smallest similar ``leader``, if any, and a ``block`` of that leader's followers.

    ``home`` is the document's block under its smallest leader, regardless of similarity. Loosely related documents are
    assigned to many different leaders, or to none, but fall into only a few home blocks.
    """
    sketch = array_min("sketches")
    leader = explode(array_except("buckets.leader", array("doc_id"))).alias("leader")
    pairs = candidates.select("doc_id", "n_words", sketch.alias("own"), leader)
    blocks_needed = greatest(
        F.count("*") / tiling.block_documents, F.sum("n_words") / tiling.block_words
    )
    leaders = aggregate_with_salts(
        pairs, ["leader"], ceil(blocks_needed).alias("blocks")
    )
    leaders = leaders.join(
        candidates.select(col("doc_id").alias("leader"), sketch.alias("other")),
        "leader",
    )

    is_similar = minhash.estimate(col("own"), col("other")) >= minhash.lowest_estimate
    block = _block(col("leader"), _hash_bucket(col("blocks")))
    compared = salted_join(pairs, leaders, ["leader"]).withColumn(
        "similar", when(is_similar, col("leader"))
    )
    return compared.groupBy("doc_id").agg(
        F.min("similar").alias("leader"),
        min_by(block, "similar").alias("block"),
        min_by(block, "leader").alias("home"),
    )


def _block(leader: Column, block_index: Column) -> Column:
    return xxhash64(leader, block_index.cast("long"))


def _hash_bucket(count: Column) -> Column:
    """Hash ``doc_id`` into ``[0, count)``. Documents in the same bucket tend to stay together for similar counts."""
    return shiftright(shiftrightunsigned(xxhash64("doc_id"), 33) * count, 31)


def _confirmed_links(texts: DataFrame, seats: DataFrame, minhash: MinHash) -> DataFrame:
    """Return verified edges (``a``, ``b``) that connect all near duplicates within each comparison group.

    ``seats`` assigns documents to groups, as rows of (comparison key, document id).
    """

    def verify_group(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        left, right = np.nonzero(np.triu(minhash.linked(group["text"].to_pylist()), 1))
        nodes, roots = find_component_roots(ids[left], ids[right])
        return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

    assigned_texts = join_sparse(texts, seats.toDF("comparison", "doc_id"), "inner")
    deduped = assigned_texts.repartition("comparison").distinct()
    return deduped.groupBy("comparison").applyInArrow(verify_group, "a long, b long")


def _annotate_candidates(
    candidates: DataFrame, followers: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the candidates with their ``buckets`` and their first-pass ``component``, ``block`` and ``home``."""
    joined = candidates.join(followers, "doc_id", "left").join(
        components, "doc_id", "left"
    )
    # A document without a leader has already been compared with the first block of its own followers.
    blocks = [
        coalesce(name, _block(col("doc_id"), lit(0))).alias(name)
        for name in ("block", "home")
    ]
    component = coalesce("component_id", "doc_id").alias("component")
    buckets = col("buckets.bucket").alias("buckets")
    return materialise(
        compact_partitions(
            joined.select("doc_id", "sketches", component, *blocks, buckets)
        )
    )


def _find_unresolved_buckets(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash, tiling: TilingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the members of all buckets, and a summary of each bucket that may still contain an undiscovered edge.

    The summary holds the bucket's ``size``, its largest component (``main``) and its prunable member count (``aloof``).
    """
    members = candidates.withColumn("bucket", explode("buckets")).drop("buckets")
    block_range = F.min("block").alias("low"), F.max("block").alias("high")
    component_stats = aggregate_with_salts(
        members, ["bucket", "component"], F.count("*").alias("size"), *block_range
    )
    unresolved = component_stats.groupBy("bucket").agg(
        F.max(struct("size", "component")).alias("main"),
        F.sum("size").alias("size"),
        (F.min("low") != F.max("high")).alias("spans_blocks"),
        bit_or(SALT_MASK_COLUMN).alias(SALT_MASK_COLUMN),
    )
    is_oversized = col("size") - col("main.size") > tiling.crowd_documents
    unresolved = compact_partitions(
        unresolved.filter("size > main.size AND spans_blocks")
    )
    unresolved, n_oversized = materialise_with_metric(
        unresolved, count_if(is_oversized)
    )
    if not n_oversized:
        return members.withColumn("is_aloof", lit(False)), unresolved.withColumn(
            "aloof", lit(0)
        )

    docs_to_check = (
        salted_join(members, unresolved.filter(is_oversized), ["bucket"])
        .select("doc_id", "component")
        .distinct()
    )
    prunable = broadcast_if_small(
        _find_prunable_docs(
            join_sparse(texts, docs_to_check, "inner"), minhash
        ).withColumn("is_aloof", lit(True))
    )
    members = candidates.join(prunable, "doc_id", "left").fillna({"is_aloof": False})
    members = members.withColumn("bucket", explode("buckets")).drop("buckets")
    prunable_counts = (
        members.filter("is_aloof").groupBy("bucket").agg(F.count("*").alias("aloof"))
    )
    return members, unresolved.join(prunable_counts, "bucket", "left").fillna(
        {"aloof": 0}
    ).filter("aloof < size")


def _find_prunable_docs(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the ids of documents that cannot match each other across components.

    To reach a Jaccard threshold t, the smaller of two sets must share at least 2t / (1 + t) of its elements with the
    other. A pair is therefore ruled out if, for both documents, more than (1 - t) / (1 + t) of the shingles are unique
    to the document's own component. Hash collisions can only lower that count.
    """
    shingle_sets = materialise(
        minhash.shingles(docs).withColumn("row_id", monotonically_increasing_id())
    )
    shingles = shingle_sets.select(
        "row_id", "component", explode("shingles").alias("shingle")
    )
    component_range = F.min("component").alias("low"), F.max("component").alias("high")
    exclusive = (
        aggregate_with_salts(shingles, ["shingle"], *component_range, salt_by="row_id")
        .filter("low = high")
        .drop("low", "high")
    )
    counts = (
        salted_join(
            shingles.drop("component"), exclusive, ["shingle"], salt_by="row_id"
        )
        .groupBy("row_id")
        .count()
    )
    # The epsilon prevents rounding errors from pruning a pair that is exactly at the threshold.
    limit = col("n_shingles") * (1 - minhash.threshold) / (1 + minhash.threshold) + 1e-6
    stats = (
        shingle_sets.drop("shingles")
        .join(counts, "row_id", "left")
        .fillna({"count": 0})
    )
    return (
        stats.groupBy("doc_id")
        .agg(bool_and(col("count") > limit).alias("all"))
        .filter("all")
        .select("doc_id")
    )


def _build_bucket_tiles(
    members: DataFrame, unresolved: DataFrame, tiling: TilingConfig
) -> DataFrame:
    """Split buckets into tiles of ``members`` so that every pair that may have an undiscovered edge shares a tile."""
    df = salted_join(members, unresolved, ["bucket"])

    # Pairs within the main component can be skipped, as can pairs of prunable documents. The larger of these two sets
    # forms the inner members, and all others go in the leading (outer) slices. Outer slices are paired with every
    # slice, while inner slices are paired only with outer slices.
    size = col("size")
    main = col("main")
    limit = tiling.slice_sketches
    inner_size = greatest(main["size"], "aloof")
    outer_slices = ceil((size - inner_size) / limit)
    inner_slices = when(size > limit, ceil(inner_size / limit)).otherwise(0)
    is_main = col("component") == main["component"]
    is_inner = (inner_slices > 0) & when(inner_size == main["size"], is_main).otherwise(
        col("is_aloof")
    )
    df = df.withColumn(
        "own",
        when(is_inner, outer_slices + _hash_bucket(inner_slices)).otherwise(
            _hash_bucket(outer_slices)
        ),
    )
    df = df.withColumn(
        "met",
        explode(
            sequence(
                lit(0),
                when(is_inner, outer_slices).otherwise(outer_slices + inner_slices) - 1,
            )
        ),
    )
    member = struct("doc_id", "component", "block", "home", "is_aloof", "sketch")
    df = df.withColumn("sketch", explode("sketches"))
    tiles = df.groupBy("bucket", least("own", "met"), greatest("own", "met"))
    return tiles.agg(collect_list(member).alias("members")).select("members")


def _plan_comparisons(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign documents with similar sketches to a comparison group keyed by their pair of home blocks."""

    def filter_by_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_sizes = pc.list_value_length(batch["members"]).to_numpy()
            for chunk in slice_by_size(tile_sizes, _MEMBERS_AT_ONCE):
                yield _find_similar_members(
                    batch["members"][chunk].flatten(), tile_sizes[chunk], minhash
                )

    # The same pair of home blocks tends to appear in many bands, so deduplicate its document ids before exploding.
    comparison = xxhash64(least("home", "other"), greatest("home", "other")).alias(
        "comparison"
    )
    matches = tiles.mapInArrow(
        filter_by_sketch, "home long, other long, doc_ids array<long>"
    ).groupBy(comparison)
    merged = matches.agg(
        array_distinct(flatten(collect_list("doc_ids"))).alias("doc_ids")
    )
    return merged.select("comparison", explode("doc_ids"))


def _find_similar_members(
    members: pa.StructArray, tile_sizes: np.ndarray, minhash: MinHash
) -> pa.RecordBatch:
    """For each pair of home blocks, return the ``doc_ids`` in ``home`` similar to one in ``other`` within a tile."""
    ids, component, block = (
        members.field(name).to_numpy() for name in ("doc_id", "component", "block")
    )
    home_ids, home_idx = np.unique(
        members.field("home").to_numpy(), return_inverse=True
    )
    sketches = members.field("sketch").flatten().to_numpy().reshape(len(members), -1)
    is_prunable = members.field("is_aloof").to_numpy(zero_copy_only=False)
    remaining_in_tile = (
        np.repeat(tile_sizes, tile_sizes) - segment_positions(tile_sizes) - 1
    )

    is_similar = np.zeros((len(members), len(home_ids)), bool)
    for offset in range(1, tile_sizes.max()):
        is_candidate = (component[:-offset] != component[offset:]) & (
            block[:-offset] != block[offset:]
        )
        is_candidate &= ~(is_prunable[:-offset] & is_prunable[offset:])
        left = np.flatnonzero(is_candidate & (remaining_in_tile[:-offset] >= offset))
        left = left[
            minhash.estimate_rows(sketches[left], sketches[left + offset])
            >= minhash.lowest_estimate
        ]
        is_similar[left, home_idx[left + offset]] = is_similar[
            left + offset, home_idx[left]
        ] = True
    home_order = np.argsort(home_idx)
    other_idx, rank = np.nonzero(is_similar[home_order].T)
    member_idx = home_order[rank]
    starts = np.flatnonzero(
        np.diff(other_idx * len(home_ids) + home_idx[member_idx], prepend=-1)
    )
    doc_ids = pa.ListArray.from_arrays(
        np.append(starts, len(member_idx)).astype(np.int32), ids[member_idx]
    )
    return pa.record_batch(
        {
            "home": home_ids[home_idx[member_idx[starts]]],
            "other": home_ids[other_idx[starts]],
            "doc_ids": doc_ids,
        }
    )
