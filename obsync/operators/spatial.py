"""Exact geospatial nearest-neighbour search and site clustering, with near-linear cost even in dense areas."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    lit,
    rint,
    struct,
    xxhash64,
)

from obsync.functions.geo import to_cartesian, distance_m
from obsync.operators.components import connected_components
from obsync.operators.keyed import first_per_key, lookup_join, union_all
from obsync.operators.skew import find_oversized_groups
from obsync.sinks.scratch import materialise

_POSITION = ["latitude", "longitude"]
_AXES = ("x", "y", "z")

# Floating-point tolerance when pruning cells by a Euclidean distance bound. Also the minimum cell size.
_TOLERANCE_M = 0.001


def nearest_within(
    origins: DataFrame,
    targets: DataFrame,
    radius_m: float,
    per: Sequence[str] = (),
    cell_targets: int = 32,
) -> DataFrame:
    """Return the nearest ``target`` and its ``distance_m`` for each origin position with one within ``radius_m``.

    Both inputs need ``latitude`` and ``longitude``. Ties are broken by the lowest ``target``. With ``per``, the nearest
    target is found for each value of those target columns.

    Each origin probes the cubic grid cells that intersect its radius and computes the distance to their targets.
    A cell with more than ``cell_targets`` targets is subdivided instead, and the origin probes only the subcells that
    could contain its nearest target. This avoids an all-pairs comparison in dense areas.
    """
    points = (
        targets.groupBy(*_POSITION, *per)
        .agg(F.min("target").alias("target"))
        .withColumns(to_cartesian())
    )
    points = points.withColumnsRenamed(
        {name: f"target_{name}" for name in (*_POSITION, *_AXES)}
    )
    cell_size_m = 2 * (radius_m + _TOLERANCE_M)
    probes = _explode_neighbour_cells(
        origins.select(_POSITION).distinct().withColumns(to_cartesian()), cell_size_m
    )
    join_keys, candidate_pairs = ["cell"], []
    while True:
        points = points.withColumn("cell", _target_cell(cell_size_m))
        dense_cells = (
            find_oversized_groups(points, join_keys, cell_targets)
            if cell_size_m > _TOLERANCE_M
            else None
        )
        if dense_cells is None:
            candidate_pairs.append(probes.join(points, join_keys))
            break
        candidate_pairs.append(
            probes.join(lookup_join(points, dense_cells, join_keys, "anti"), join_keys)
        )
        points = materialise(lookup_join(points, dense_cells, join_keys, "semi"))
        cell_size_m /= 4
        probes = materialise(
            _prune_subcells(
                probes.join(_summarise_subcells(points, cell_size_m, per), join_keys),
                radius_m,
                per,
            )
        )
        join_keys = ["cell", *per]

    distance = distance_m(*_POSITION, "target_latitude", "target_longitude").alias(
        "distance_m"
    )
    within_radius = (
        union_all(candidate_pairs)
        .select(*_POSITION, *per, "target", distance)
        .filter(col("distance_m") <= radius_m)
    )
    # Round to micrometres before ranking so that floating-point error does not break ties between equal distances.
    rounded_df = within_radius.withColumn("micrometres", rint(col("distance_m") * 1e6))
    return first_per_key(
        rounded_df, [*_POSITION, *per], ["micrometres", "target"]
    ).drop("micrometres")


def _target_cell(cell_size_m: float) -> Column:
    """Hash the target's grid cell. Collisions only merge cells and do not affect the result."""
    return xxhash64(*[floor(col(f"target_{axis}") / cell_size_m) for axis in _AXES])


def _explode_neighbour_cells(origins: DataFrame, cell_size_m: float) -> DataFrame:
    """Explode each origin into one row for each of the eight cells around its nearest grid corner."""
    for axis in _AXES:
        corner = floor(col(axis) / cell_size_m + 0.5)
        origins = origins.withColumn(
            f"{axis}_index", explode(array(corner - 1, corner))
        )
    return origins.select(
        *_POSITION, *_AXES, xxhash64(*[f"{axis}_index" for axis in _AXES]).alias("cell")
    )


def _summarise_subcells(
    points: DataFrame, subcell_size_m: float, per: Sequence[str]
) -> DataFrame:
    """Return each non-empty subcell with the bounding box of its targets and one representative ``sample`` target."""
    return points.groupBy("cell", *per, _target_cell(subcell_size_m).alias("part")).agg(
        *[F.min(f"target_{axis}").alias(f"low_{axis}") for axis in _AXES],
        *[F.max(f"target_{axis}").alias(f"high_{axis}") for axis in _AXES],
        F.min(struct(*[col(f"target_{axis}").alias(axis) for axis in _AXES])).alias(
            "sample"
        ),
    )


def _prune_subcells(
    probes: DataFrame, radius_m: float, per: Sequence[str]
) -> DataFrame:
    """Drop subcells whose bounding box is outside the radius or farther than the origin's nearest sample target."""
    box_dist_sq = " + ".join(
        f"pow(greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0), 2)"
        for axis in _AXES
    )
    sample_dist_sq = " + ".join(f"pow(sample.{axis} - {axis}, 2)" for axis in _AXES)
    probe_cols = [*_POSITION, *_AXES, *per]
    bounds = probes.selectExpr(
        *probe_cols,
        "part AS cell",
        f"sqrt({box_dist_sq}) AS nearest",
        f"sqrt({sample_dist_sq}) AS seen",
    )
    within_radius = bounds.filter(col("nearest") <= radius_m + _TOLERANCE_M)
    upper_bound = F.min("seen").over(Window.partitionBy(*_POSITION, *per))
    return (
        within_radius.withColumn("best", upper_bound)
        .filter(col("nearest") <= col("best") + _TOLERANCE_M)
        .select(*probe_cols, "cell")
    )


def with_site(stations: DataFrame, radius_m: float) -> DataFrame:
    """Add a ``site`` cluster id, which stations share if and only if hops of at most ``radius_m`` connect them.

    All positions in a cube whose diagonal is shorter than the radius are connected, so the graph uses cubes as nodes
    and only the edges between cubes need to be computed.
    """
    cube_size_m = 0.99 * radius_m / math.sqrt(3)
    cube_id = concat_ws(
        ":",
        *[floor(coordinate / cube_size_m) for coordinate in to_cartesian().values()],
    )
    targets = stations.select(*_POSITION, cube_id.alias("cube"), lit(0).alias("target"))
    neighbours = nearest_within(stations, targets, radius_m, per=["cube"])
    edges = neighbours.select(cube_id.alias("a"), col("cube").alias("b"))
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    clustered_df = lookup_join(
        stations.withColumn("node", cube_id),
        connected_components(symmetric_edges),
        ["node"],
    )
    return clustered_df.select(
        *stations.columns, coalesce("component", "node").alias("site")
    )
