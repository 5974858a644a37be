"""Shared utilities for the per-station models: the holdout split and outlier-robust linear regression.

Inputs have one row per station and day, so each station's window partition is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    lit,
    median,
    regr_slope,
)

MIN_TRAINING_DAYS = 20

# In median absolute deviations; equivalent to three standard deviations for normally distributed noise.
_OUTLIER_THRESHOLD = 4.5

# Prevents floating-point rounding error from marking the points of a perfect fit as outliers.
_EPSILON = 1e-9


def is_held_out() -> Column:
    """Return true for every fifth day of the month, which is excluded from training and used for evaluation."""
    return dayofmonth("obs_day") % 5 == 0


def fit_robust_lines(
    points: DataFrame, x: Column, y: Column, min_points: int = MIN_TRAINING_DAYS
) -> DataFrame:
    """Return ``intercept``, ``slope`` and ``training_days`` for each ``station_id`` with at least ``min_points`` rows.

    Fits by least squares, removes outliers, then refits. The slope is zero if ``x`` is constant. Both fits share one
    shuffle.
    """
    station_window = Window.partitionBy("station_id")
    # A fixed order keeps the floating-point sums, and therefore the coefficients, deterministic across runs.
    ordered_window = station_window.orderBy("x", "y").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    initial_slope = coalesce(regr_slope("y", "x").over(ordered_window), lit(0.0))
    residuals = (
        points.select("station_id", x.alias("x"), y.alias("y"))
        .withColumn("residual", col("y") - initial_slope * col("x"))
        .withColumn(
            "miss", F.abs(col("residual") - median("residual").over(station_window))
        )
        .withColumns(
            {
                "usual_miss": median("miss").over(station_window),
                "training_days": count("*").over(station_window),
            }
        )
    )
    is_inlier = col("miss") <= _OUTLIER_THRESHOLD * col("usual_miss") + _EPSILON
    slope = coalesce(regr_slope("y", "x"), lit(0.0))
    inliers = residuals.filter(
        is_inlier & (col("training_days") >= min_points)
    ).groupBy("station_id", "training_days")
    return inliers.agg(
        (avg("y") - slope * avg("x")).alias("intercept"), slope.alias("slope")
    )


def predict_linear(x: Column) -> Column:
    """Return the prediction at ``x`` using the coefficients from ``fit_robust_lines``."""
    return col("intercept") + col("slope") * x
