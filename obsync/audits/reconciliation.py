"""Sync audits: control totals, destructive updates, and date handling issues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    struct,
    when,
)

from obsync.functions.dates import (
    day_span,
    load_lag_days,
    month_start,
    utc_day_shift,
    extract_utc_offset,
)
from obsync.functions.values import DECIMALS, finite
from obsync.operators.changes import classify_source
from obsync.operators.keyed import union_with_label, union_all
from obsync.operators.reshape import filter_measures, measure_value
from obsync.operators.stored import normalise_records, with_record_keys
from obsync.runs import ALL_DAYS, DEFAULT_RUN, Run
from obsync.schemas import DAY_KEY, LOGGER_MEASURES
from obsync.session import map_concurrently
from obsync.sources.tables import InputTables
from obsync.specs import (
    LOGGER,
    OBSERVATION_TABLES,
    SOURCES,
    STORED_TABLES,
    Source,
    Tables,
    get_keyed_table,
)

LOOKBACK_CHOICES = (1, 7, 14, 31, 62, 93)


def monthly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source and stored data using control totals per logger, month and measure."""
    tables = InputTables(spark, data_dir)
    readings = filter_measures(
        LOGGER.keyed(tables["logger_readings"], ALL_DAYS), LOGGER_MEASURES
    )
    source = readings.filter(finite("obs_value").isNotNull()).select(
        *DAY_KEY,
        *[
            measure_value(measure).alias(f"source_{measure}")
            for measure in LOGGER_MEASURES
        ],
    )
    records = with_record_keys(tables["stored_water"], ALL_DAYS).filter(
        col("owner_code") == LOGGER.owner_code
    )
    stored = records.select(
        *DAY_KEY,
        *[finite(field).alias(f"stored_{m}") for m, field in LOGGER.fields.items()],
    )

    # Scale daily values to whole numbers so that the floating-point sums do not depend on summation order.
    combined = union_all([source, stored]).filter("station_id IS NOT NULL")
    scale = f"1e{DECIMALS}D"
    daily_aggs = [
        expr(f"rint(max({name}) * {scale}) AS {name}")
        for name in combined.drop(*DAY_KEY).columns
    ]
    daily = combined.groupBy(*DAY_KEY).agg(*daily_aggs)
    monthly_aggs = [
        expr(
            f"""struct(count(source_{m}) AS source_days,
                          count(stored_{m}) AS stored_days,
                          coalesce(sum(source_{m}), 0) / {scale} AS source_total,
                          coalesce(sum(stored_{m}), 0) / {scale} AS stored_total,
                          count_if(NOT source_{m} <=> stored_{m}) AS differing_days) AS {m}"""
        )
        for m in LOGGER_MEASURES
    ]
    monthly = daily.groupBy(
        "station_id", month_start("obs_day").alias("month_start")
    ).agg(*monthly_aggs)
    by_measure = monthly.unpivot(
        ["station_id", "month_start"], LOGGER_MEASURES, "measure", "totals"
    )
    return by_measure.select("station_id", "month_start", "measure", "totals.*").filter(
        "source_days + stored_days > 0"
    )


def values_erased_by_updates(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count the stored records whose values the run would overwrite with null, by station and field.

    Nulls overwrite like any other value, so a sensor that drops out of a feed would erase a month of valid data.
    Review this report before pushing.
    """
    tables = InputTables(spark, data_dir)
    return union_with_label(
        "source",
        map_concurrently(
            spark, SOURCES, lambda source: _find_nullified_values(tables, source, run)
        ),
    )


def _find_nullified_values(tables: Tables, source: Source, run: Run) -> DataFrame:
    stored = normalise_records(
        with_record_keys(tables[source.stored_table], run.days), source.fields
    )
    old_values = stored.select(
        col("id").alias("record_id"), struct(*source.fields).alias("old")
    )
    nullified_fields = [
        expr(f"if({name} IS NULL AND old.{name} IS NOT NULL, '{name}', NULL)")
        for name in source.fields
    ]
    return (
        classify_source(tables, source, run.days)
        .join(old_values, "record_id")
        .withColumn("field_name", explode(array_compact(array(*nullified_fields))))
        .groupBy("station_id", "field_name")
        .agg(count_distinct("record_id").alias("record_count"), *day_span())
    )


def misdated_rows(
    spark: SparkSession, data_dir: str, oldest_days: int = 366
) -> DataFrame:
    """Find stations with rows dated after their load date ('future') or implausibly long before it ('too_old').

    Both indicate an incorrect clock. The nightly run never sees the old rows, and a backfill would store them as is.
    """
    tables = InputTables(spark, data_dir)
    load_times = map_concurrently(
        spark,
        OBSERVATION_TABLES,
        lambda name: get_keyed_table(tables, name).select(*DAY_KEY, "loaded_at"),
    )
    fault = when(load_lag_days() < 0, "future").when(
        load_lag_days() > oldest_days, "too_old"
    )
    return (
        union_with_label("table_name", load_times)
        .filter(fault.isNotNull())
        .groupBy("table_name", "station_id", fault.alias("fault"))
        .agg(
            count("*").alias("row_count"),
            *day_span(),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of each table's rows that arrive in time for a nightly run, for several lookback windows."""
    tables = InputTables(spark, data_dir)
    coverage = map_concurrently(
        spark,
        OBSERVATION_TABLES,
        lambda name: _compute_lookback_coverage(get_keyed_table(tables, name)),
    )
    return union_with_label("table_name", coverage)


def _compute_lookback_coverage(df: DataFrame) -> DataFrame:
    lags = df.select("station_id", load_lag_days().alias("lag"))
    on_time_aggs = [
        expr(f"count_if(lag <= {days}) AS caught_{days}") for days in LOOKBACK_CHOICES
    ]
    station_counts = lags.groupBy("station_id").agg(
        count("lag").alias("dated"), *on_time_aggs
    )
    coverage_aggs = [
        expr(
            f"""struct({days} AS lookback_days,
                          coalesce(sum(dated), 0) AS dated_rows,
                          coalesce(sum(caught_{days}), 0) AS caught_rows,
                          try_divide(sum(caught_{days}), sum(dated)) AS caught_share,
                          count_if(station_id IS NOT NULL AND caught_{days} < dated) AS stations_missed)"""
        )
        for days in LOOKBACK_CHOICES
    ]
    return station_counts.agg(array(*coverage_aggs).alias("choices")).select(
        inline("choices")
    )


def offset_day_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset formats of stored timestamps and count the records whose date would change in UTC."""
    tables = InputTables(spark, data_dir)
    timestamps = union_with_label(
        "table_name",
        {
            t: with_record_keys(tables[t]).select(*DAY_KEY, "datetime")
            for t in STORED_TABLES
        },
    )
    has_date = col("obs_day").isNotNull()
    day_shifts = timestamps.withColumn(
        "offset", when(has_date, extract_utc_offset("datetime"))
    ).withColumns(
        {
            "form": coalesce(
                "offset", when(has_date, "no_offset").otherwise("invalid")
            ),
            "shift": utc_day_shift("datetime", "offset"),
        }
    )
    return day_shifts.groupBy("table_name", "form").agg(
        expr("count(*) AS record_count"),
        expr("count_if(shift < 0) AS day_earlier"),
        expr("count_if(shift > 0) AS day_later"),
        expr("count(DISTINCT if(shift != 0, station_id, NULL)) AS stations_shifted"),
    )
