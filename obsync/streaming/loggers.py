"""Streaming jobs for logger readings. Results are independent of file order and batching."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from obsync.operators.cleaning import nan_to_null
from obsync.operators.reshape import filter_measures, measure_value
from obsync.operators.series import merge_spells
from obsync.schemas import DAY_KEY, LOGGER_MEASURES
from obsync.sinks.tables import bucket_partition_expr, by_day
from obsync.sinks.workspace import Workspace
from obsync.sources.tables import stream_table
from obsync.specs import LOGGER
from obsync.streaming.runner import AVAILABLE_NOW, Pace, append_stream, merge_stream

# Maximum gap between a logger's consecutive readings within one reporting spell (session).
MAX_READING_GAP = timedelta(hours=48)


def stream_logger_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    buckets: int = 1,
) -> DataFrame:
    """Incrementally update ``logger_daily`` with each measure's maximum and the reading count per logger and day."""
    readings = filter_measures(
        _stream_keyed_readings(spark, data_dir, pace), LOGGER_MEASURES
    ).select(
        *DAY_KEY,
        *[measure_value(measure).alias(measure) for measure in LOGGER_MEASURES],
        expr("1L AS reading_count"),
        col("loaded_at").alias("last_loaded_at"),
    )
    workspace = Workspace(spark, out_dir)
    return LOGGER.with_own_id(
        merge_stream(
            readings,
            _combine_daily_readings,
            by_day(buckets=buckets),
            workspace,
            "logger_daily",
            pace,
        )
    )


def _combine_daily_readings(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*DAY_KEY).agg(
        *[F.max(measure).alias(measure) for measure in LOGGER_MEASURES],
        F.sum("reading_count").alias("reading_count"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def stream_reporting_spells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    buckets: int = 64,
) -> DataFrame:
    """Sessionize each logger's readings into ``reporting_spells``. A late reading can merge two sessions."""
    point_intervals = _stream_keyed_readings(spark, data_dir, pace).selectExpr(
        "station_id",
        "obs_date AS first_seen",
        "obs_date AS last_seen",
        "1L AS reading_count",
    )
    combine = partial(
        merge_spells, series=["station_id"], longest_pause=MAX_READING_GAP
    )
    workspace = Workspace(spark, out_dir)
    partition_expr = bucket_partition_expr("station_id", buckets)
    return LOGGER.with_own_id(
        merge_stream(
            point_intervals,
            combine,
            partition_expr,
            workspace,
            "reporting_spells",
            pace,
        )
    )


def stream_distinct_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append readings to ``distinct_readings``, dropping duplicates however late they arrive. Corrected values are kept.

    Deduplication state is stored on disk and never evicted by a watermark. Each batch does one state lookup per row and
    never scans the output table. The state's shuffle partition count is fixed on the first run, so size it for years of data.
    """
    dedup_columns = ["station_number", "obs_date", "param", "obs_value"]
    readings = nan_to_null(
        stream_table(spark, data_dir, "logger_readings", **pace.options).select(
            dedup_columns
        )
    )
    # State keys are compared as bytes, so add 0.0 to normalize -0.0 to 0.0.
    deduplicated = readings.withColumn(
        "obs_value", col("obs_value") + 0.0
    ).dropDuplicates()
    return append_stream(
        deduplicated, Workspace(spark, out_dir), "distinct_readings", pace
    )


def _stream_keyed_readings(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return LOGGER.keyed(
        stream_table(spark, data_dir, "logger_readings", **pace.options)
    ).dropna(subset=DAY_KEY)
