"""Traverse linked lists of any length in a logarithmic number of joins using pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from obsync.operators.keyed import lookup_join, union_all
from obsync.sinks.scratch import materialise

COMPLETE = "complete"
BROKEN = "broken"
LOOP = "loop"

# Number of joins between materialisations. Each pass multiplies the traversed path length by this value plus one.
_JUMPS_PER_PASS = 3


def traverse_chains(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Traverse ``links`` (one row of ``node``, ``next`` and ``weight`` per node) from each ``node`` in ``starts``.

    Returns ``node``, ``outcome``, and the ``length``, total ``weight`` and ``last`` of the distinct nodes visited. The
    outcome is 'complete' at a null ``next``, 'broken' at an unknown node and 'loop' at a previously visited node.
    Intermediate tables have at most one row per node, regardless of chain length or how many starts share a chain.
    """
    links = materialise(links)
    paths = _traverse_from_all_nodes(links)
    results = paths.filter(col("outcome") != LOOP)
    cyclic_paths = paths.filter(col("outcome") == LOOP)
    if not cyclic_paths.isEmpty():
        results = union_all([results, _measure_loops(cyclic_paths, links)])
    start_results = starts.join(results, "node", "left").select(
        "node", "outcome", "length", "weight", "last"
    )
    return start_results.fillna({"outcome": BROKEN, "length": 0, "weight": 0})


def _traverse_from_all_nodes(links: DataFrame) -> DataFrame:
    """Extend a path from each node until its outcome is known. ``next`` holds the next node to visit."""
    paths = links.withColumns(
        {
            "outcome": when(col("next").isNull(), COMPLETE),
            "length": lit(1).cast("bigint"),
            "last": col("node"),
            "lowest": col("node"),
            "cycle": lit(None).cast(links.schema["node"].dataType),
        }
    )
    while not paths.filter("outcome IS NULL").isEmpty():
        segments = paths.select(
            col("node").alias("at"), struct(paths.drop("node").columns).alias("ahead")
        )
        for _ in range(_JUMPS_PER_PASS):
            paths = _pointer_jump(paths, segments)
        paths = materialise(paths)
    return paths


def _pointer_jump(paths: DataFrame, segments: DataFrame) -> DataFrame:
    """Extend each path with the segment that starts at its ``next`` node.

    If both have the same minimum node, the path contains a cycle, and that node becomes the cycle id. Cyclic paths keep
    advancing by equal distances, so their ``next`` pointers always cover every node of every cycle.
    """
    is_active = expr(f"outcome IS NULL OR outcome = '{LOOP}'")
    # Finished paths join on their own node and discard the match; a shared null join key would cause skew.
    join_key = when(is_active, col("next")).otherwise(col("node"))
    joined = paths.withColumn("at", join_key).join(segments, "at", "left")
    return joined.withColumn("ahead", when(is_active, col("ahead"))).selectExpr(
        "node",
        "if(ahead IS NULL, next, ahead.next) AS next",
        "weight + coalesce(ahead.weight, 0) AS weight",
        f"""coalesce(outcome, CASE WHEN ahead IS NULL THEN '{BROKEN}'
                                   WHEN lowest = ahead.lowest THEN '{LOOP}'
                                   ELSE ahead.outcome END) AS outcome""",
        "length + coalesce(ahead.length, 0) AS length",
        "coalesce(ahead.last, last) AS last",
        "least(lowest, ahead.lowest) AS lowest",
        "coalesce(cycle, ahead.cycle, if(lowest = ahead.lowest, lowest, NULL)) AS cycle",
    )


def _measure_loops(cyclic_paths: DataFrame, links: DataFrame) -> DataFrame:
    """Recompute the overcounted totals of cyclic paths as the prefix leading to the cycle plus one full cycle."""
    cycle_membership = cyclic_paths.select(
        col("next").alias("node"), "cycle"
    ).distinct()
    nodes = materialise(
        links.join(cyclic_paths, "node", "semi").join(cycle_membership, "node", "left")
    )
    cycle_nodes = nodes.filter("cycle IS NOT NULL")
    cycle_totals = cycle_nodes.groupBy("cycle").agg(
        count("*").alias("cycle_length"), F.sum("weight").alias("cycle_weight")
    )
    entry_points = lookup_join(
        cycle_nodes.selectExpr("next", "node AS before_entry", "cycle"),
        cycle_totals,
        ["cycle"],
        "inner",
    )
    # With the cycle nodes removed, each path stops exactly at its cycle's entry point.
    prefixes = _traverse_from_all_nodes(nodes.filter("cycle IS NULL").drop("cycle"))
    empty_prefixes = cycle_nodes.selectExpr(
        "node", "node AS next", "0L AS length", "0L AS weight"
    )
    return lookup_join(
        union_all([prefixes.select(empty_prefixes.columns), empty_prefixes]),
        entry_points,
        ["next"],
    ).selectExpr(
        "node",
        f"'{LOOP}' AS outcome",
        "length + cycle_length AS length",
        "weight + cycle_weight AS weight",
        "before_entry AS last",
    )
