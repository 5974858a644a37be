"""Source monitoring streams: a climate change data feed, and volume and lateness metrics for all four tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from obsync.functions.dates import hour_start, load_lag_days
from obsync.operators.changes import classify_days, clean_incoming
from obsync.operators.keyed import union_with_label
from obsync.operators.station_days import StationDays
from obsync.runs import ALL_DAYS, LOOKBACK_DAYS
from obsync.schemas import DAY_KEY, UNCHANGED
from obsync.sinks.tables import by_day, empty_dataframe
from obsync.sinks.workspace import Workspace
from obsync.sources.tables import InputTables, stream_table
from obsync.specs import CLIMATE, OBSERVATION_TABLES
from obsync.streaming.runner import AVAILABLE_NOW, Pace, merge_stream, run_stream, sized


def stream_climate_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Compare incoming climate rows with the stored records, and append each add and update to ``climate_changes``."""
    tables = InputTables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    stations = CLIMATE.stations(tables)
    stream_df = CLIMATE.keyed(
        stream_table(spark, data_dir, "climate_daily", **trigger.options), ALL_DAYS
    )
    change_feed = workspace.table("climate_changes")

    def append_changes(batch_df: DataFrame, batch_id: int | None) -> None:
        with sized(clean_incoming(batch_df, stations, CLIMATE)) as incoming:
            records = StationDays.of(incoming.select(DAY_KEY).distinct()).records(
                tables, CLIMATE
            )
            change_feed.append(
                classify_days(incoming, records, CLIMATE).filter(
                    col("op") != UNCHANGED
                ),
                batch_id,
            )

    run_stream(stream_df, append_changes, workspace, "climate_changes", trigger)
    if not change_feed.exists():
        append_changes(empty_dataframe(spark, stream_df.schema), None)
    return CLIMATE.with_own_id(
        change_feed.read().select(*DAY_KEY, "loaded_at", "op", "record_id")
    )


def stream_arrival_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``arrival_counts``: counts of all rows and of rows the nightly run will miss, per table and load hour.

    The nightly run misses rows with a null station or date, and late rows that fall outside its lookback window.
    """
    streams = {
        name: source.keyed(
            stream_table(spark, data_dir, name, **trigger.options)
        ).select(*DAY_KEY, "loaded_at")
        for name, source in OBSERVATION_TABLES.items()
    }
    stats_df = union_with_label("table_name", streams).select(
        "table_name",
        hour_start("loaded_at").alias("hour_start"),
        expr("1L AS row_count"),
        expr("if(station_id IS NULL OR obs_day IS NULL, 1L, 0L) AS keyless_rows"),
        when(load_lag_days() > LOOKBACK_DAYS, 1).otherwise(0).alias("late_rows"),
        col("obs_day").alias("oldest_day"),
        col("obs_day").alias("newest_day"),
    )
    return merge_stream(
        stats_df,
        _combine_hourly_stats,
        by_day("hour_start"),
        Workspace(spark, out_dir),
        "arrival_counts",
        trigger,
    )


def _combine_hourly_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("table_name", "hour_start").agg(
        *[
            F.sum(name).alias(name)
            for name in ("row_count", "keyless_rows", "late_rows")
        ],
        F.min("oldest_day").alias("oldest_day"),
        F.max("newest_day").alias("newest_day"),
    )
