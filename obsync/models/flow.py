"""Rating curves that model a gauge's flow as a power-law function of its water level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    least,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
)

from obsync.functions.values import finite
from obsync.models.fitting import (
    MIN_TRAINING_DAYS,
    fit_robust_lines,
    is_held_out,
    predict_linear,
)
from obsync.operators.reshape import latest_gauge_days
from obsync.schemas import DAY_KEY
from obsync.sinks.scratch import materialise
from obsync.sinks.workspace import Workspace
from obsync.sources.tables import InputTables
from obsync.specs import GAUGE

# exp() overflows to infinity above about 709.
_MAX_LOG = 700.0


def fit_rating_curves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit ``flow = coefficient * level ** exponent`` for each gauge by log-log least squares and save the curves."""
    log_flow = log("flow")
    log_level = log("level")
    valid_days = _read_positive_level_days(spark, data_dir).filter("flow > 0")
    curves = valid_days.groupBy("station_id").agg(
        count("*").alias("day_count"),
        exp(regr_intercept(log_flow, log_level)).alias("coefficient"),
        regr_slope(log_flow, log_level).alias("exponent"),
        regr_r2(log_flow, log_level).alias("r_squared"),
        expr("min(flow) < max(flow) AND min(level) < max(level) AS varies"),
    )
    valid_curves = curves.filter(
        col("varies") & (col("day_count") >= MIN_TRAINING_DAYS)
    ).drop("varies")
    return (
        Workspace(spark, out_dir)
        .table("models", "rating_curves")
        .replace(GAUGE.with_own_id(valid_curves))
    )


def estimate_missing_flow(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate flow for gauge days that have only a level, and for held-out days to evaluate the model.

    The curves are saved to ``models/flow_from_level`` and the held-out error to ``reports/flow_from_level``.
    """
    workspace = Workspace(spark, out_dir)
    days = materialise(_read_positive_level_days(spark, data_dir)).withColumn(
        "held_out", is_held_out()
    )
    curves = fit_robust_lines(
        days.filter("NOT held_out AND flow > 0"), log("level"), log("flow")
    )
    model = workspace.table("models", "flow_from_level").replace(curves)
    estimates = estimate_flow(
        days.filter("held_out OR flow IS NULL"), model
    ).selectExpr(*DAY_KEY, "held_out", "flow AS observed_flow", "estimated_flow")
    metrics = estimates.filter("observed_flow > 0").selectExpr(
        "count(*) AS held_out_days",
        "percentile_approx(abs(estimated_flow - observed_flow) / observed_flow, 0.5) AS median_relative_error",
    )
    workspace.table("reports", "flow_from_level").replace(metrics)
    return GAUGE.with_own_id(estimates)


def estimate_flow(days: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``estimated_flow`` predicted from ``level``, dropping gauges that have no model."""
    log_flow = least(predict_linear(log("level")), lit(_MAX_LOG))
    return days.join(model, "station_id").select(
        *days.columns, exp(log_flow).alias("estimated_flow")
    )


def _read_positive_level_days(spark: SparkSession, data_dir: str) -> DataFrame:
    days = latest_gauge_days(*GAUGE.observations(InputTables(spark, data_dir)))
    return days.select(
        *DAY_KEY, finite("flow").alias("flow"), finite("level").alias("level")
    ).filter("level > 0")
