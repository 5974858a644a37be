"""Connected components of a document graph, each labelled with its smallest id.

Edges are partitioned evenly across as many tasks as needed, and each task finds the components of its partition. Each
node then merges into whichever of its local components comes first in a newly seeded hash order, which contracts any
graph by a constant factor (Boegeholz, Brand and Todor, ICDE 2020). This repeats until the edges fit in one partition.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from obsync.llm.joins import salted_join, aggregate_with_salts
from obsync.llm.words import mix64
from obsync.sinks.scratch import (
    compact_partitions,
    materialise,
    materialise_with_metric,
)

# This many edges use about 100 MB of memory per task.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for every document connected to another by an edge (``a``, ``b``).

    No task receives many more than ``links_per_task`` edges, even if the graph is skewed towards one node or component.
    Edges with a null endpoint are ignored, and duplicate or reversed edges count once.
    """
    mappings = []
    edges, n_edges = _stored(edges)
    while n_edges > links_per_task:
        mapping = _contract_neighbours(
            edges, ceil(n_edges / max(1, links_per_task)), seed=len(mappings)
        )
        mappings.append(mapping)
        # Many edges may now share endpoint ``a``, which makes it a poor salt unless they are deduplicated first.
        partly_relabelled = materialise(
            _relabel_nodes(edges, "a", mapping, salt_by="b").distinct()
        )
        edges, n_edges = _stored(
            _relabel_nodes(partly_relabelled, "b", mapping, salt_by="a")
        )
    labels = materialise(
        edges.repartition(1).mapInArrow(
            _label_local_components, "doc_id long, component_id long"
        )
    )
    for mapping in reversed(mappings):
        labels = materialise(
            _relabel_nodes(mapping, "component_id", labels, salt_by="doc_id")
        )
    return labels


def find_component_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node reachable from each."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = endpoints[: len(a)], endpoints[len(a) :]
    roots = np.arange(len(nodes))
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    return nodes, nodes[roots]


def _stored(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialise the distinct undirected edges, excluding self-loops, and return them with their count."""
    normalised = edges.filter("a != b").select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    )
    return materialise_with_metric(
        compact_partitions(normalised.distinct()), count("*")
    )


def _contract_neighbours(edges: DataFrame, n_partitions: int, seed: int) -> DataFrame:
    """Run one contraction round, mapping each node (``doc_id``) to the smallest id it merges with (``component_id``)."""
    partitioned = edges.repartition(n_partitions, "a", "b")
    local_ranks = partitioned.mapInArrow(
        partial(_min_reachable_ranks, seed), "doc_id long, rank long"
    )
    min_ranks = materialise(
        local_ranks.groupBy("doc_id").agg(F.min("rank").alias("rank"))
    )
    labels = aggregate_with_salts(
        min_ranks, ["rank"], F.min("doc_id").alias("component_id")
    )
    return materialise(
        salted_join(min_ranks, labels, ["rank"]).select("doc_id", "component_id")
    )


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, salt_by: str
) -> DataFrame:
    """Replace each id in ``column`` with its component id from ``labels``, leaving unmatched ids unchanged."""
    lookup = aggregate_with_salts(df, [column], salt_by=salt_by).join(
        labels.toDF(column, "name"), column
    )
    joined = salted_join(df, lookup, [column], "left", salt_by)
    return joined.withColumn(column, coalesce("name", column)).select(df.columns)


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        nodes, roots = find_component_roots(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"doc_id": nodes, "component_id": roots})


def _min_reachable_ranks(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the minimum ``rank`` reachable from each node within a partition. Every node hashes to a unique rank."""
    for labels in _label_local_components(batches):
        nodes = labels["doc_id"].to_numpy()
        root_idx = np.searchsorted(nodes, labels["component_id"].to_numpy())
        ranks = mix64(mix64(nodes.view(np.uint64)) + np.uint64(seed)).view(np.int64)
        min_ranks = ranks.copy()
        np.minimum.at(min_ranks, root_idx, ranks)
        yield pa.record_batch({"doc_id": nodes, "rank": min_ranks[root_idx]})
