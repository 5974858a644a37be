"""Prepare the three station lists for export and map them to the common schema used by the sync.

Each ``describe_*`` function takes a prepared list and the run year, and returns ``row_id``, ``station_id``,
``station_name``, ``status``, ``latitude`` and ``longitude``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, when, year

from obsync.functions.values import whole_number_text
from obsync.operators.cleaning import nan_to_null

ACTIVE = "ACTIVE"
ACTIVE_REALTIME = "ACTIVE-REALTIME"
DISCONTINUED = "DISCONTINUED"

# Columns exported from the gauge list.
_GAUGE_COLUMNS = (
    "row_id",
    "station_number",
    "station_name",
    "station_status",
    "drainage_area_gross",
    "drainage_area_effect",
    "rhbn",
    "real_time",
    "longitude",
    "latitude",
    "datum_id",
)


def prepare_loggers(stations: DataFrame) -> DataFrame:
    """Drop loggers with missing coordinates, which the service cannot display."""
    return stations.dropna(subset=["lat", "lon"])


def prepare_climate_stations(stations: DataFrame) -> DataFrame:
    """Cast the numeric station ids to strings to match the other tables, and convert NaN to null."""
    return nan_to_null(
        stations.withColumn("station_id", whole_number_text("station_id"))
    )


def prepare_gauges(stations: DataFrame) -> DataFrame:
    """Select the export columns and map real-time gauges to ``ACTIVE``, as the service does not distinguish them."""
    renamed_df = stations.withColumnRenamed("hyd_status", "station_status").select(
        *_GAUGE_COLUMNS
    )
    return nan_to_null(renamed_df.replace(ACTIVE_REALTIME, ACTIVE, "station_status"))


def describe_loggers(stations: DataFrame, run_year: int) -> DataFrame:
    return _select_station_attributes(
        stations,
        "station_id",
        _status_by_year(year("end_date"), run_year),
        "lat",
        "lon",
    )


def describe_climate_stations(stations: DataFrame, run_year: int) -> DataFrame:
    status = _status_by_year(greatest("dly_last_year", "hly_last_year"), run_year)
    return _select_station_attributes(
        stations, "station_id", status, "latitude_dd", "longitude_dd"
    )


def describe_gauges(stations: DataFrame, run_year: int) -> DataFrame:
    """Map gauges to the common schema. The list has its own status column, so ``run_year`` is unused."""
    return _select_station_attributes(
        stations, "station_number", col("station_status"), "latitude", "longitude"
    )


def _status_by_year(last_report_year: Column, run_year: int) -> Column:
    """Treat a station as active through the year after its last report, to allow for seasonal gaps."""
    return when(last_report_year >= run_year - 1, ACTIVE).otherwise(DISCONTINUED)


def _select_station_attributes(
    stations: DataFrame, id_col: str, status: Column, lat_col: str, lon_col: str
) -> DataFrame:
    attributes_df = stations.select(
        "row_id", id_col, "station_name", status, lat_col, lon_col
    )
    return attributes_df.toDF(
        "row_id", "station_id", "station_name", "status", "latitude", "longitude"
    )
