"""Derived views: stored records mapped to the source schemas, and source data in wide or long format."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, struct

from obsync.functions.dates import month_start
from obsync.functions.values import rounded
from obsync.operators.changes import classify_rows
from obsync.operators.cleaning import blank_to_null, nan_to_null
from obsync.operators.keyed import union_with_label
from obsync.operators.reshape import (
    EXCLUDED_PARAM,
    union_gauge_loads,
    filter_measures,
    newest_gauge_loads,
)
from obsync.operators.stored import (
    normalise_records,
    to_source_columns,
    with_record_keys,
)
from obsync.runs import ALL_DAYS, DEFAULT_RUN, DayRange, Run
from obsync.schemas import CLIMATE_MEASURES, DAY_KEY
from obsync.sinks.scratch import materialise
from obsync.sinks.wide import WideTable
from obsync.sinks.workspace import Workspace
from obsync.sources.tables import InputTables, read_table
from obsync.specs import CLIMATE, GAUGE, LOGGER, Tables

_READING_KEY = ["station_number", "station_name", "obs_date"]


def normalise_stored_water(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Show the stored surface-water records of the run's widened range in the names and types of the sources."""
    fields = {
        "flow": GAUGE.fields["flow"],
        **LOGGER.fields,
        "pub_status": GAUGE.fields["pub_status"],
    }
    return LOGGER.with_own_id(
        normalise_stored(read_table(spark, data_dir, "stored_water"), fields, run)
    )


def normalise_stored_climate(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return stored climate records in the run's widened date range, with source column names and types."""
    return CLIMATE.with_own_id(
        normalise_stored(
            read_table(spark, data_dir, "stored_climate"), CLIMATE.fields, run
        )
    )


def normalise_stored(
    stored: DataFrame, fields: Mapping[str, str], run: Run
) -> DataFrame:
    """Map records to source column names and convert missing-value placeholders to null. Numbers are not rounded."""
    records = with_record_keys(stored, run.days.widened()).withColumnRenamed(
        "location_name", "station_name"
    )
    renamed = to_source_columns(
        records, fields, "id", "station_id", "station_name", "obs_day"
    )
    return blank_to_null(nan_to_null(renamed), ["station_name", *fields])


def classify_rows_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every raw 'Water Level' reading against the stored levels, retaining null keys and duplicates."""
    tables = InputTables(spark, data_dir)
    readings = LOGGER.keyed(tables["logger_readings"]).filter("param = 'Water Level'")
    incoming = readings.select(
        *DAY_KEY, "obs_date", "loaded_at", rounded("obs_value").alias("water_level")
    )
    stored = normalise_records(
        with_record_keys(tables["stored_water"]),
        {"water_level": LOGGER.fields["water_level"]},
    )
    classified = classify_rows(incoming, stored, DAY_KEY, ["water_level"])
    return LOGGER.with_own_id(classified.drop("obs_day", "record_id"))


def widen_all_parameters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    wide_table: bool = True,
) -> DataFrame:
    """Reshape the full logger history to one row per station and timestamp, discovering parameters from the data.

    The result holds each row's measures in an array, so its schema is fixed and its cost is independent of the number
    of measures. If ``wide_table`` is set, the rows are also written to ``logger_wide`` with one column per measure.
    """
    grouped = _group_readings_by_time(read_table(spark, data_dir, "logger_readings"))
    if wide_table:
        grouped = materialise(grouped)
        logger_wide(Workspace(spark, out_dir)).put(grouped)
    return grouped


def extend_logger_wide(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Refresh ``logger_wide`` for the run's date range. New parameters add columns without rewriting older months.

    If the table does not exist, it is first backfilled with all earlier dates. Returns one row per measure column, with
    its position among the measures, its value count in the run's date range, and whether this run added it.
    """
    table = logger_wide(Workspace(spark, out_dir))
    readings = read_table(spark, data_dir, "logger_readings")

    def write_days(days: DayRange) -> None:
        table.put(
            materialise(
                _group_readings_by_time(
                    LOGGER.with_own_id(LOGGER.keyed(readings, days))
                )
            ),
            days,
        )

    if not table.exists():
        write_days(DayRange(end=run.days.start - timedelta(days=1)))
    existing_measure_count = len(table.measures)
    days = DayRange(run.days.start, run.days.end)
    write_days(days)
    return table.value_counts(days).withColumn(
        "is_new", col("position") > existing_measure_count
    )


def logger_wide(out: Workspace) -> WideTable:
    return WideTable(out.spark, out.path("logger_wide"), _READING_KEY, "obs_date")


def _group_readings_by_time(readings: DataFrame) -> DataFrame:
    readings = filter_measures(readings.filter(col("param") != EXCLUDED_PARAM))
    max_readings = readings.groupBy(*_READING_KEY, "measure").agg(
        F.max("obs_value").alias("reading")
    )
    readings_array = sort_array(collect_list(struct("measure", "reading")))
    return max_readings.groupBy(*_READING_KEY).agg(readings_array.alias("readings"))


def unified_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write current measure values from all sources to one long-format table, partitioned by source and month.

    The latest load takes precedence. If its value is null, it acts as a tombstone for the previous value.
    """
    latest = union_with_label("source", _latest_loads(InputTables(spark, data_dir)))
    current = latest.filter(
        "station_id IS NOT NULL AND load.obs_value IS NOT NULL"
    ).select(
        "source",
        *DAY_KEY,
        "measure",
        col("load.obs_value").alias("reading"),
        col("load.qualifier").alias("qualifier"),
        "load.loaded_at",
        month_start("obs_day").alias("month"),
    )
    table = Workspace(spark, out_dir).table(
        "unified_observations", partition_by=["source", "month"]
    )
    return table.replace(current.hint("rebalance", "source", "month")).drop("month")


def _latest_loads(tables: Tables) -> dict[str, DataFrame]:
    """Return each source's latest ``load`` per station-day and ``measure``.

    Wide tables are aggregated before they are unpivoted.
    """
    load_type = "struct<loaded_at: timestamp_ntz, obs_value: double, qualifier: string>"

    readings = filter_measures(LOGGER.keyed(tables["logger_readings"], ALL_DAYS))
    load_struct = struct("loaded_at", "obs_value", lit(None).cast("string"))
    logger_loads = readings.groupBy(*DAY_KEY, "measure").agg(
        F.max(load_struct).alias("load")
    )

    climate_rows = blank_to_null(CLIMATE.daily_rows(tables, ALL_DAYS), CLIMATE.fields)
    agg_exprs = [
        expr(f"max(struct(loaded_at, {m}, {m}_flag))").cast(load_type).alias(m)
        for m in CLIMATE_MEASURES
    ]
    climate_loads = (
        climate_rows.groupBy(*DAY_KEY)
        .agg(*agg_exprs)
        .unpivot(DAY_KEY, CLIMATE_MEASURES, "measure", "load")
    )

    gauge_days = newest_gauge_loads(union_gauge_loads(*GAUGE.observations(tables)))
    gauge_loads = gauge_days.unpivot(DAY_KEY, ["flow", "level"], "measure", "load")

    loads_by_source = {
        LOGGER.name: logger_loads,
        CLIMATE.name: climate_loads,
        GAUGE.name: gauge_loads,
    }
    return {
        name: df.withColumn("load", col("load").cast(load_type))
        for name, df in loads_by_source.items()
    }
