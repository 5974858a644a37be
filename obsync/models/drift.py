"""Detect depth sensor drift relative to the staff gauge.

A healthy sensor reads ``offset + gain * level``. The gain is estimated from day-to-day differences, which are
insensitive to slow drift. The residual offset should then be constant. It is fitted with a hinge regression (constant
until an onset day, linear afterwards), evaluating every day as a candidate onset.

After the initial aggregation there is one row per station and day, so window partitions are bounded by the date range.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    lag,
    least,
    lit,
    median,
    percentile,
    sort_array,
    try_divide,
    unix_date,
    var_pop,
    when,
    zeroifnull,
)

from obsync.functions.values import finite
from obsync.models.fitting import MIN_TRAINING_DAYS
from obsync.operators.keyed import last_per_key, union_all
from obsync.operators.medians import with_median_and_mad
from obsync.operators.reshape import filter_measures, measure_value
from obsync.schemas import DAY_KEY
from obsync.sinks.scratch import materialise
from obsync.sinks.workspace import Workspace
from obsync.sources.tables import read_table
from obsync.specs import LOGGER

# Readings more than this many median absolute deviations (MAD) from their series median are treated as fault codes.
# The MAD has a lower bound so that a flood in a very steady river is not misclassified as a fault.
_FAULT_DEVIATIONS = 20
_MIN_DEVIATION_M = 1.0

# Minimum fraction of the offset's variance (R-squared) that the drift model must explain.
_MIN_FIT = 0.8

# Minimum number of days after an onset. With fewer, a spike at the end of a series would be misclassified as drift.
_MIN_DRIFT_DAYS = 7


def detect_sensor_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance_m: float = 0.02,
    min_days: int = MIN_TRAINING_DAYS,
) -> DataFrame:
    """Fit each logger's depth sensor against its staff gauge, and report any drift and its onset.

    Returns one row per logger with readings, also saved to ``models/sensor_drift``. ``is_drifting`` is true if linear
    drift explains the offset and the cumulative drift exceeds ``tolerance_m``; ``onset_day`` is then the last day before
    the drift, or the first day of the series. ``fault_readings`` counts the readings excluded as fault codes. Loggers
    with fewer than ``min_days`` days of both measures are not evaluated, with the reason given in ``not_judged``.
    """
    report_df = build_drift_report(
        read_table(spark, data_dir, "logger_readings"), tolerance_m, min_days
    )
    return Workspace(spark, out_dir).table("models", "sensor_drift").replace(report_df)


def detect_archived_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance_m: float = 0.02,
    min_days: int = MIN_TRAINING_DAYS,
) -> DataFrame:
    """Report which retired loggers had depth sensor drift, and when their archived depths became unreliable.

    Builds the same report as ``detect_sensor_drift`` from ``logger_archive`` and saves it to ``models/archived_drift``.
    """
    report_df = build_drift_report(
        read_table(spark, data_dir, "logger_archive"), tolerance_m, min_days
    )
    return (
        Workspace(spark, out_dir).table("models", "archived_drift").replace(report_df)
    )


def build_drift_report(
    readings: DataFrame, tolerance_m: float, min_days: int = MIN_TRAINING_DAYS
) -> DataFrame:
    readings = LOGGER.keyed(readings).filter("station_id IS NOT NULL")
    daily_df = materialise(_daily_means(readings))
    loggers = union_all([daily_df, readings.select("station_id").distinct()]).groupBy(
        "station_id"
    )
    paired_day_count = count(col("level") + col("depth")).alias("day_count")
    loggers = loggers.agg(
        paired_day_count, zeroifnull(F.sum("faults")).alias("fault_readings")
    )
    fitted_df = _fit_onset(
        _compute_depth_residuals(_with_elapsed_days(daily_df.dropna()))
    ).filter(col("day_count") >= min_days)
    is_drifting = (col("fit") >= _MIN_FIT) & (F.abs("drift_m") > tolerance_m)
    report_df = loggers.join(fitted_df.drop("day_count"), "station_id", "left").select(
        *loggers.columns,
        "gain",
        "offset_m",
        "drift_m_per_day",
        "drift_m",
        "fit",
        is_drifting.alias("is_drifting"),
        when(is_drifting, col("obs_day")).alias("onset_day"),
        when(col("fit").isNull(), "too few days with both level and depth").alias(
            "not_judged"
        ),
    )
    return LOGGER.with_own_id(report_df)


def _daily_means(readings: DataFrame) -> DataFrame:
    measures = {"level": "water_level", "depth": "sensor_depth"}
    finite_value = finite("obs_value").alias("obs_value")
    values_df = filter_measures(readings, [*measures.values()]).select(
        *DAY_KEY, "measure", finite_value
    )
    clamped_mad = greatest("mad", lit(_MIN_DEVIATION_M))
    is_fault = F.abs(col("obs_value") - col("median")) > _FAULT_DEVIATIONS * clamped_mad
    mean_exprs = [
        avg(when(~is_fault, measure_value(measure))).alias(name)
        for name, measure in measures.items()
    ]
    with_stats_df = with_median_and_mad(
        values_df.dropna(), ["station_id", "measure"], "obs_value"
    )
    return with_stats_df.groupBy(*DAY_KEY).agg(
        *mean_exprs, count_if(is_fault).alias("faults")
    )


def _with_elapsed_days(daily_df: DataFrame) -> DataFrame:
    """Add a ``time`` column with the days elapsed since the start of each series.

    Gaps are capped at the interquartile range of the series' dates. A row misdated by decades due to a clock error is
    therefore still included in the fit, but cannot become a high-leverage point.
    """
    station_window = Window.partitionBy("station_id")
    ordered_window = station_window.orderBy("obs_day")
    quartiles = percentile(unix_date("obs_day"), [0.25, 0.75]).over(station_window)
    gap_days = zeroifnull(datediff("obs_day", lag("obs_day").over(ordered_window)))
    gaps_df = daily_df.withColumn("pause", least(gap_days, quartiles[1] - quartiles[0]))
    return gaps_df.withColumn("time", F.sum("pause").over(ordered_window))


def _compute_depth_residuals(daily_df: DataFrame) -> DataFrame:
    """Compute daily residuals ``depth - gain * level``, with a rolling median to remove single-day outliers."""
    station_window = Window.partitionBy("station_id")
    ordered_window = station_window.orderBy("obs_day")
    depth_diff, level_diff = (
        col(name) - lag(name).over(ordered_window) for name in ("depth", "level")
    )
    offset = col("depth") - col("gain") * col("level")
    rolling_median_sql = (
        "(nearby[(size(nearby) - 1) div 2] + nearby[size(nearby) div 2]) / 2"
    )
    return (
        daily_df.withColumn("response", try_divide(depth_diff, level_diff))
        .withColumn("gain", coalesce(median("response").over(station_window), lit(1.0)))
        .withColumn(
            "nearby",
            sort_array(collect_list(offset).over(ordered_window.rowsBetween(-3, 3))),
        )
        .selectExpr(*DAY_KEY, "time", "gain", f"{rolling_median_sql} AS y")
    )


def _fit_onset(residuals_df: DataFrame) -> DataFrame:
    """Fit ``y = offset + rate * h`` per station by least squares, with the best onset for ``h = max(0, time - onset)``.

    The sums for each candidate onset cover the days after it, so one reverse cumulative pass computes them all.
    """
    station_window = Window.partitionBy("station_id")
    suffix_window = station_window.orderBy(desc("time"))
    onset, y = col("time"), col("y")
    n = count("*").over(station_window)
    sum_y = F.sum(y).over(station_window)
    suffix_count = count("*").over(suffix_window)
    suffix_time_sum = F.sum(onset).over(suffix_window)
    sum_h = suffix_time_sum - onset * suffix_count
    sum_hh = (
        F.sum(onset * onset).over(suffix_window)
        - 2 * onset * suffix_time_sum
        + onset * onset * suffix_count
    )
    sum_hy = F.sum(onset * y).over(suffix_window) - onset * F.sum(y).over(suffix_window)
    centred_sum_hy = sum_hy - sum_h * sum_y / n
    rate = when(
        suffix_count > _MIN_DRIFT_DAYS,
        try_divide(centred_sum_hy, sum_hh - sum_h * sum_h / n),
    )
    r_squared = try_divide(rate * centred_sum_hy, n * var_pop(y).over(station_window))
    candidates_df = residuals_df.select(
        *DAY_KEY,
        "gain",
        n.alias("day_count"),
        least(zeroifnull(r_squared), lit(1.0)).alias("fit"),
        ((sum_y - rate * sum_h) / n).alias("offset_m"),
        rate.alias("drift_m_per_day"),
        (rate * (F.max(onset).over(station_window) - onset)).alias("drift_m"),
    )
    return last_per_key(
        candidates_df.filter("drift_m IS NOT NULL"), ["station_id"], ["fit"]
    )
