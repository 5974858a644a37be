"""K-means clustering of climate stations with similar weather.

MLlib samples its initial centroids randomly from the partitions, so its clusters vary with the file layout. Here they
are initialised from equal-sized temperature quantile buckets, so the result depends only on the data.
"""

import json
import math
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count_if,
    expr,
    from_json,
    get,
    lit,
    reduce,
    stddev_pop,
    struct,
    transform,
    zip_with,
)

from obsync.functions.values import finite
from obsync.models.fitting import MIN_TRAINING_DAYS
from obsync.schemas import DAY_KEY
from obsync.sinks.scratch import materialise
from obsync.sinks.workspace import Workspace
from obsync.sources.tables import read_table
from obsync.specs import CLIMATE

# Maps each feature to the daily measure it averages.
FEATURES = {
    "avg_max_temp": "max_temp",
    "avg_min_temp": "min_temp",
    "avg_precip": "total_precip",
}

# Means are rounded to this many decimals to mask floating-point differences caused by summation order.
_ROUNDING_DECIMALS = 10

# K-means has converged when at most this fraction of stations is reassigned in an iteration.
_CONVERGENCE_THRESHOLD = 0.005

Centre = list[float]


def cluster_climate_stations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cluster_count: int = 4,
) -> DataFrame:
    """Cluster climate stations by mean temperatures and precipitation, to select peers for cross-checks.

    The standardised centroids and the scaling parameters are saved to ``models/climate_clusters``.
    """
    stations_df = materialise(
        _station_means(CLIMATE.keyed(read_table(spark, data_dir, "climate_daily")))
    )
    scaling = stations_df.agg(
        array(*[F.round(avg(name), _ROUNDING_DECIMALS) for name in FEATURES]).alias(
            "means"
        ),
        array(
            *[F.round(stddev_pop(name), _ROUNDING_DECIMALS) for name in FEATURES]
        ).alias("deviations"),
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(
            FEATURES, scaling.means, scaling.deviations, strict=True
        )
    ]
    points_df = stations_df.withColumn("point", array(*scaled_features))
    centres = find_centres(points_df, len(FEATURES), cluster_count)

    model_df = spark.range(len(centres), numPartitions=1).select(
        col("id").cast("int").alias("cluster_no"),
        get(_centres_literal(centres), col("id").cast("int")).alias("centre"),
        lit(list(FEATURES)).alias("features"),
        *[
            lit(values).cast("array<double>").alias(name)
            for name, values in scaling.asDict().items()
        ],
    )
    Workspace(spark, out_dir).table("models", "climate_clusters").replace(model_df)
    return CLIMATE.with_own_id(
        points_df.withColumn("cluster_no", _nearest_centre(centres)["cluster_no"]).drop(
            "point"
        )
    )


def find_centres(
    points: DataFrame, dimensions: int, cluster_count: int
) -> list[Centre]:
    """Run Lloyd's algorithm on the ``point`` array column. Each iteration is one aggregation with a row per cluster."""
    mean = array(
        *[
            F.round(avg(col("point")[axis]), _ROUNDING_DECIMALS)
            for axis in range(dimensions)
        ]
    ).alias("centre")
    assignment = _quantile_bucket(points, cluster_count)
    centres = []
    previous_assignment = lit(-1)
    while True:
        count_exprs = [
            F.count("*").alias("size"),
            count_if(assignment != previous_assignment).alias("moved"),
        ]
        clusters = sorted(
            points.groupBy(assignment.alias("cluster_no"))
            .agg(mean, *count_exprs)
            .collect()
        )
        converged = sum(row.moved for row in clusters) <= _CONVERGENCE_THRESHOLD * sum(
            row.size for row in clusters
        )
        if converged and len(clusters) == len(centres):
            return centres
        centres = _reseed_empty_clusters(
            points, [row.centre for row in clusters], cluster_count
        )
        previous_assignment = assignment
        assignment = _nearest_centre(centres)["cluster_no"]


def _quantile_bucket(points: DataFrame, bucket_count: int) -> Column:
    """Return each point's quantile bucket on the first axis, using a histogram of at most 2,001 bins.

    When the points do not divide evenly, the first buckets are larger.
    """
    bin_index = expr("floor(100 * greatest(-10, least(10, point[0])))")
    bins = sorted(points.groupBy(bin_index).count().collect())
    cumulative_counts = list(accumulate(count for _, count in bins))
    bucket_size, remainder = divmod(max(cumulative_counts, default=0), bucket_count)
    boundaries = [
        bins[bisect_left(cumulative_counts, n * bucket_size + min(n, remainder))][0]
        for n in range(1, bucket_count)
        if bins
    ]
    return sum(
        ((bin_index > boundary).cast("int") for boundary in boundaries), start=lit(0)
    )


def _reseed_empty_clusters(
    points: DataFrame, centres: list[Centre], cluster_count: int
) -> list[Centre]:
    """Reseed each empty cluster at the point farthest from its nearest centroid, stopping if no distinct point remains."""
    while len(centres) < cluster_count:
        ((distance, point),) = points.agg(
            F.max(struct(_nearest_centre(centres)["distance"], "point"))
        ).first()
        if math.isnan(distance) or distance < 10.0**-_ROUNDING_DECIMALS:
            break
        centres = [*centres, point]
    return centres


def _nearest_centre(centres: list[Centre]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's ``cluster_no``."""

    def compute_distance(centre: Column, index: Column) -> Column:
        squared_diffs = zip_with(centre, "point", lambda a, b: (a - b) * (a - b))
        return struct(
            reduce(squared_diffs, lit(0.0), lambda acc, x: acc + x).alias("distance"),
            index.alias("cluster_no"),
        )

    return array_min(transform(_centres_literal(centres), compute_distance))


def _centres_literal(centres: list[Centre]) -> Column:
    return from_json(lit(json.dumps(centres)), "array<array<double>>")


def _station_means(df: DataFrame) -> DataFrame:
    max_exprs = [F.max(finite(measure)).alias(measure) for measure in FEATURES.values()]
    daily_df = df.groupBy(*DAY_KEY).agg(*max_exprs).dropna()
    mean_exprs = [avg(measure).alias(name) for name, measure in FEATURES.items()]
    stations_df = daily_df.groupBy("station_id").agg(
        F.count("*").alias("day_count"), *mean_exprs
    )
    return stations_df.filter(col("day_count") >= MIN_TRAINING_DAYS)
