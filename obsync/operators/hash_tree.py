"""Hash trees (Merkle trees) for finding differences between two copies of a history without reading their rows.

A version is a distinct combination of a station-day's values. A day's digest is the XOR of its versions' digests, so
row order and duplicates do not affect it. Daily digests roll up by station and month, then by station bucket and
month. Trees are compared top-down, skipping subtrees whose digests match.

A difference is missed only on a hash collision, with a probability of 1 in 2^64 per differing node.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bit_xor,
    bool_or,
    col,
    count,
    dayofmonth,
    explode,
    expr,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from obsync.functions.dates import month_start
from obsync.functions.digests import row_digest
from obsync.operators.keyed import lookup_join, union_all
from obsync.operators.station_days import collect_days
from obsync.runs import DayRange
from obsync.schemas import DAY_KEY
from obsync.sinks.scratch import materialise_with_metric
from obsync.sinks.tables import DatePartitionedTable
from obsync.sinks.workspace import Workspace

# Trees are built independently, so the bucket count cannot depend on the size of either dataset.
BUCKETS = 4096

_NODE_KEY = ["month_start", "bucket"]


@dataclass(frozen=True, eq=False)
class DiffResult:
    """The ``keys`` of differing station-days, with counts of matching days skipped in total and at the bucket level."""

    keys: DataFrame
    skipped_days: int
    skipped_by_bucket: int


class HashTree:
    """A persisted hash tree. ``stations`` has a row of daily digests per station-month; ``buckets`` aggregates them."""

    def __init__(self, out: Workspace, *folder: str) -> None:
        self.stations, self.buckets = (
            DatePartitionedTable(
                out.spark, out.path(*folder, level), col("month_start")
            )
            for level in ("stations", "buckets")
        )

    def renew(
        self,
        rows: DataFrame,
        values: Sequence[str],
        known_stations: DataFrame,
        months: DayRange,
    ) -> None:
        """Rebuild the given whole months from the keyed rows of ``known_stations``, leaving other months untouched."""
        # Partial aggregation shuffles each version once per task, and even one day's versions are spread across tasks.
        versions = rows.select(
            *DAY_KEY, row_digest([*DAY_KEY, *values]).alias("digest")
        ).distinct()
        leaves = ", ".join(
            f"bit_xor(if(day = {day}, digest, NULL))" for day in range(1, 32)
        )
        stations = (
            versions.withColumn("day", dayofmonth("obs_day"))
            .groupBy(month_start("obs_day").alias("month_start"), "station_id")
            .agg(bit_xor("digest").alias("digest"), expr(f"array({leaves}) AS leaves"))
            .withColumn("bucket", pmod(xxhash64("station_id"), lit(BUCKETS)))
            .withColumn("days", size(array_compact("leaves")))
        )
        self.stations.replace_days(
            stations.join(known_stations, "station_id", "semi"), months
        )
        aggregates = (
            bit_xor("digest").alias("digest"),
            F.sum("days").alias("days"),
            count("*").alias("stations"),
        )
        self.buckets.replace_days(
            self.stations.read_days(months).groupBy(_NODE_KEY).agg(*aggregates), months
        )

    def differences(self, other: "HashTree", months: DayRange) -> DiffResult:
        """Find the station-days that differ in the given whole months, using only the two hash trees."""
        left, right = (
            tree.buckets.read_days(months).select(*_NODE_KEY, "digest", "days")
            for tree in (self, other)
        )
        nodes = _join_digests(left, right, _NODE_KEY)
        nodes, skipped_by_bucket = materialise_with_metric(
            nodes, F.sum(when(col("agrees"), col("days")))
        )
        mismatched_buckets = nodes.filter("NOT agrees").select(_NODE_KEY)

        mismatched_months = collect_days(mismatched_buckets, "month_start")
        left, right = (
            lookup_join(
                tree.stations.read_days(mismatched_months),
                mismatched_buckets,
                _NODE_KEY,
                "semi",
            )
            for tree in (self, other)
        )
        mismatched_days_sql = "filter(sequence(0, 30), day -> NOT get(leaves, day) <=> get(other_leaves, day))"
        stations = _join_digests(left, right, ["month_start", "station_id"])
        stations = stations.withColumn(
            "differing", expr(f"if(agrees, array(), {mismatched_days_sql})")
        )
        match_count_sql = "days - size(filter(differing, day -> get(leaves, day) IS NOT NULL)) AS agreeing"
        stations = stations.selectExpr(
            "station_id", "month_start", "differing", match_count_sql
        )
        stations, skipped_by_station = materialise_with_metric(
            stations, F.sum("agreeing")
        )
        days = stations.withColumn("day", explode("differing"))
        keys = days.selectExpr("station_id", "month_start + day AS obs_day")
        return DiffResult(
            keys, skipped_by_bucket + skipped_by_station, skipped_by_bucket
        )


def compare_versions(
    source_rows: DataFrame, stored_rows: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Return one row per station-day version, with ``in_source`` and ``in_stored`` flags."""
    sides = {"in_source": source_rows, "in_stored": stored_rows}
    rows = union_all(
        rows.select(*DAY_KEY, *values, lit(name).alias("side"))
        for name, rows in sides.items()
    )
    return rows.groupBy(*DAY_KEY, *values).agg(
        *[bool_or(col("side") == name).alias(name) for name in sides]
    )


def _join_digests(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    renamed = right.toDF(
        *(name if name in keys else f"other_{name}" for name in right.columns)
    )
    return left.join(renamed, keys, "full").withColumn(
        "agrees", expr("digest <=> other_digest")
    )
