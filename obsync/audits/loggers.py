"""Logger reading audits: reported parameters, gaps and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    percentile_approx,
    try_divide,
    when,
)

from obsync.functions.dates import day_span
from obsync.functions.values import finite, measure_name, number
from obsync.operators.keyed import lookup_join, find_duplicate_keys
from obsync.operators.medians import with_median_and_mad
from obsync.operators.reshape import EXCLUDED_PARAM, filter_measures
from obsync.operators.series import find_gaps
from obsync.schemas import DAY_KEY, LOGGER_MEASURES
from obsync.sinks.scratch import materialise
from obsync.sources.tables import read_table
from obsync.specs import LOGGER

SERIES = ["station_id", "measure"]

# Scale factor and outlier threshold for the modified z-score (Iglewicz and Hoaglin).
_MAD_SCALE = 0.6745
OUTLIER_SCORE = 3.5
MIN_SERIES_VALUES = 10


def discover_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every parameter that loggers report, the column it maps to and how the sync handles it."""
    by_param = _read_logger_readings(spark, data_dir).groupBy("param")
    counts = by_param.agg(
        count("*").alias("row_count"),
        count(number("obs_value")).alias("value_count"),
        count_distinct("station_id").alias("station_count"),
        *day_span(),
    )
    handling = (
        when(col("param").isNull(), "missing")
        .when(col("param") == EXCLUDED_PARAM, "excluded")
        .when(measure_name().isin(LOGGER_MEASURES), "synced")
        .otherwise("unmapped")
    )
    return counts.select(
        "param",
        measure_name().alias("measure"),
        handling.alias("handling"),
        *counts.columns[1:],
    )


def renamed_loggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each name and its date range for loggers that have reported under multiple names.

    ``shared_days`` counts days when another name was also in use. These yield two export rows and two service records.
    """
    readings = (
        _read_logger_readings(spark, data_dir)
        .select(*DAY_KEY, "station_name")
        .dropna(subset=DAY_KEY)
    )
    daily_names = materialise(readings.distinct())
    multi_name_days = (
        daily_names.groupBy(*DAY_KEY)
        .agg((count("*") > 1).alias("is_shared"))
        .filter("is_shared")
    )
    name_stats = (
        lookup_join(daily_names, multi_name_days, DAY_KEY)
        .groupBy("station_id", "station_name")
        .agg(
            count("*").alias("day_count"),
            count("is_shared").alias("shared_days"),
            *day_span(),
        )
    )
    renamed = find_duplicate_keys(daily_names, ["station_id"], ["station_name"]).filter(
        "version_count > 1"
    )
    return LOGGER.with_own_id(lookup_join(name_stats, renamed, ["station_id"], "semi"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges with no values for each logger and synced measure."""
    readings = filter_measures(
        _read_logger_readings(spark, data_dir), LOGGER_MEASURES
    ).dropna(subset=["station_id", "obs_value"])
    return LOGGER.with_own_id(find_gaps(readings, SERIES))


def logger_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers within each series, such as sensor fault codes.

    The modified z-score uses the series' exact median and median absolute deviation, which are robust to outliers.
    """
    readings = _read_finite_readings(spark, data_dir).select(
        *SERIES, "obs_date", "obs_value"
    )
    with_stats = with_median_and_mad(readings, SERIES, "obs_value").filter(
        col("group_rows") >= MIN_SERIES_VALUES
    )
    scored = with_stats.select(
        *readings.columns,
        col("median").alias("series_median"),
        col("mad").alias("series_mad"),
        try_divide(_MAD_SCALE * (col("obs_value") - col("median")), col("mad")).alias(
            "score"
        ),
    )
    return LOGGER.with_own_id(scored.filter(F.abs("score") > OUTLIER_SCORE))


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per series as a basis for plausibility limits. Rank error is at most 0.1%."""
    by_series = _read_finite_readings(spark, data_dir).groupBy(*SERIES)
    stats = by_series.agg(
        count("*").alias("value_count"),
        F.min("obs_value").alias("lowest"),
        percentile_approx("obs_value", [0.05, 0.5, 0.95], accuracy=1000).alias("q"),
        F.max("obs_value").alias("highest"),
    )
    quantiles = ["q[0] AS p05", "q[1] AS p50", "q[2] AS p95"]
    return LOGGER.with_own_id(
        stats.selectExpr(*SERIES, "value_count", "lowest", *quantiles, "highest")
    )


def _read_logger_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return LOGGER.keyed(read_table(spark, data_dir, "logger_readings"))


def _read_finite_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_measures(_read_logger_readings(spark, data_dir)).filter(
        col("station_id").isNotNull() & finite("obs_value").isNotNull()
    )
