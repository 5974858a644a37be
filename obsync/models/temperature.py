"""A logger's water temperature as a function of its air temperature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from obsync.functions.values import is_plausible_temperature
from obsync.models.fitting import fit_robust_lines, is_held_out, predict_linear
from obsync.operators.reshape import long_to_wide
from obsync.schemas import DAY_KEY
from obsync.sinks.scratch import materialise
from obsync.sinks.workspace import Workspace
from obsync.sources.tables import read_table
from obsync.specs import LOGGER


def estimate_water_temperature(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate water temperature for days that have only an air temperature, and for held-out days.

    The coefficients are saved to ``models/water_from_air`` and the held-out error to ``reports/water_from_air``.
    """
    workspace = Workspace(spark, out_dir)
    readings = LOGGER.keyed(read_table(spark, data_dir, "logger_readings")).dropna(
        subset=DAY_KEY
    )
    valid_readings = readings.filter(is_plausible_temperature("obs_value"))
    days = long_to_wide(
        valid_readings, DAY_KEY, ["air_temperature", "water_temperature"]
    )
    days = materialise(days.filter("air_temperature IS NOT NULL")).withColumn(
        "held_out", is_held_out()
    )

    training = days.filter("NOT held_out AND water_temperature IS NOT NULL")
    coefficients = fit_robust_lines(
        training, col("air_temperature"), col("water_temperature")
    )
    model = workspace.table("models", "water_from_air").replace(coefficients)
    estimates = estimate_temperature(
        days.filter("held_out OR water_temperature IS NULL"), model
    ).selectExpr(
        *DAY_KEY, "held_out", "water_temperature AS observed_temp", "estimated_temp"
    )
    metrics = estimates.selectExpr(
        "count(observed_temp) AS held_out_days",
        "avg(abs(estimated_temp - observed_temp)) AS mean_absolute_error",
    )
    workspace.table("reports", "water_from_air").replace(metrics)
    return LOGGER.with_own_id(estimates)


def estimate_temperature(days: DataFrame, model: DataFrame) -> DataFrame:
    """Add the water's ``estimated_temp`` predicted from ``air_temperature``, dropping loggers that have no model."""
    estimate = predict_linear(col("air_temperature")).alias("estimated_temp")
    return days.join(model, "station_id").select(*days.columns, estimate)
