"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from obsync.sinks.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for non-isolated nodes. ``edges`` (``a``, ``b``) must include both directions.

    Each iteration rehashes the nodes and maps each one to the lowest-hashed of itself and its neighbours. This shrinks
    any graph by a constant factor, so even a long chain needs only a logarithmic number of iterations.
    """
    parent_mappings = []
    for seed in count():
        edges = materialise(edges.filter("a != b").distinct())
        if edges.isEmpty():
            break
        min_rank = F.min(least(_hash_rank("a", seed), _hash_rank("b", seed)))
        parents = materialise(
            edges.groupBy("a").agg(min_rank["node"]).toDF("node", "parent")
        )
        parent_mappings.append(parents)
        edges = edges.join(parents.toDF("a", "parent_a"), "a").join(
            parents.toDF("b", "parent_b"), "b"
        )
        edges = edges.selectExpr("parent_a AS a", "parent_b AS b")

    labels = edges.toDF("node", "component")
    for parents in reversed(parent_mappings):
        parent_labels = parents.join(
            labels.toDF("parent", "component"), "parent", "left"
        )
        labels = parent_labels.select(
            "node", coalesce("component", "parent").alias("component")
        )
    return labels


def _hash_rank(node: str, seed: int) -> Column:
    return struct(xxhash64(node, lit(seed)).alias("rank"), col(node).alias("node"))
