"""Gauge audits: revision history, publication status, comparison precision and station numbers shared with loggers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    rint,
    sequence,
)

from obsync.functions.dates import month_start
from obsync.functions.values import number
from obsync.operators.cleaning import normalise_for_comparison
from obsync.operators.history import build_version_history
from obsync.operators.keyed import lookup_join
from obsync.operators.reshape import latest_gauge_days, filter_measures
from obsync.operators.stored import first_records, with_record_keys
from obsync.runs import ALL_DAYS
from obsync.schemas import DAY_KEY
from obsync.sinks.scratch import materialise
from obsync.sinks.workspace import Workspace
from obsync.sources.tables import InputTables
from obsync.specs import GAUGE, get_keyed_table

MAX_DECIMALS = 8


def flow_revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the version history of flow and publication status per gauge and day, for point-in-time queries."""
    flows = get_keyed_table(InputTables(spark, data_dir), "gauge_flow").dropna(
        subset=DAY_KEY
    )
    history = build_version_history(
        flows.withColumn("flow", number("obs_value")), DAY_KEY, ["flow", "pub_status"]
    )
    return (
        Workspace(spark, out_dir)
        .table("flow_history")
        .replace(GAUGE.with_own_id(history))
    )


def publication_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, by gauge and month, the days whose stored publication status differs from the source."""
    tables = InputTables(spark, data_dir)
    records = first_records(
        with_record_keys(tables["stored_water"]), "published"
    ).withColumn("stored", lit(True))
    daily_status = latest_gauge_days(*GAUGE.observations(tables)).join(
        records, DAY_KEY, "left"
    )
    return GAUGE.with_own_id(
        daily_status.groupBy(
            "station_id", month_start("obs_day").alias("month_start")
        ).agg(
            expr("count(*) AS source_days"),
            expr("count_if(pub_status) AS published_days"),
            expr("count_if(stored IS NULL) AS unstored_days"),
            expr(
                "count_if(pub_status AND stored AND published IS NOT TRUE) AS to_publish"
            ),
            expr("count_if(NOT pub_status AND published) AS to_withdraw"),
        )
    )


def shared_station_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days where a logger and a gauge sharing a station number would keep overwriting each other's water level."""
    tables = InputTables(spark, data_dir)

    def get_daily_max_level(df: DataFrame, output_col: str) -> DataFrame:
        return normalise_for_comparison(
            df.groupBy(*DAY_KEY).agg(F.max(number("obs_value")).alias(output_col)),
            [output_col],
        )

    logger_levels = get_daily_max_level(
        filter_measures(get_keyed_table(tables, "logger_readings"), ["water_level"]),
        "logger_level",
    )
    gauge_levels = get_daily_max_level(
        get_keyed_table(tables, "gauge_level"), "gauge_level"
    )
    conflicts = materialise(
        logger_levels.join(gauge_levels, DAY_KEY).filter(
            "NOT logger_level <=> gauge_level"
        )
    )
    affected_records = with_record_keys(tables["stored_water"]).join(
        conflicts, DAY_KEY, "semi"
    )
    records = first_records(affected_records, "owner_code").withColumnRenamed(
        "id", "record_id"
    )
    return GAUGE.with_own_id(conflicts.join(records, DAY_KEY, "left"))


def rounding_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gauge levels that differ from all their stored records at each precision from 0 to 8 decimals."""
    tables = InputTables(spark, data_dir)
    records = with_record_keys(tables["stored_water"], ALL_DAYS)
    stored = records.select(*DAY_KEY, number(GAUGE.fields["level"]).alias("level"))
    rows = get_keyed_table(tables, "gauge_level").dropna(subset=DAY_KEY)
    level_counts = rows.groupBy(*DAY_KEY, number("obs_value").alias("level")).agg(
        count("*").alias("copies")
    )
    comparable = materialise(
        lookup_join(level_counts, stored.select(DAY_KEY).distinct(), DAY_KEY, "semi")
    )

    # Exact matches are equal at every precision, so only the mismatches are compared at all nine.
    mismatches = materialise(
        lookup_join(comparable, stored.distinct(), [*DAY_KEY, "level"], "anti")
    )
    candidate_records = lookup_join(
        stored, mismatches.select(DAY_KEY).distinct(), DAY_KEY, "semi"
    )
    stored_levels = _quantise_levels(candidate_records).distinct()
    changed = lookup_join(
        _quantise_levels(mismatches),
        stored_levels,
        [*DAY_KEY, "decimals", "level"],
        "anti",
    )
    change_counts = changed.groupBy("decimals").agg(
        F.sum("copies").alias("changed_rows"),
        count_distinct("station_id").alias("changed_stations"),
    )
    totals = comparable.agg(F.sum("copies").alias("compared_rows")).select(
        _explode_precisions(), "compared_rows"
    )
    return totals.join(change_counts, "decimals", "left").fillna(0)


def _explode_precisions() -> Column:
    return explode(sequence(lit(0), lit(MAX_DECIMALS))).alias("decimals")


def _quantise_levels(df: DataFrame) -> DataFrame:
    return df.select("*", _explode_precisions()).withColumn(
        "level", rint(col("level") * F.pow(10.0, "decimals"))
    )
