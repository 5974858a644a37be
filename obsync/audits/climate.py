"""Climate data audits: completeness, physical consistency and the changes a full sync would apply."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    struct,
    when,
)

from obsync.functions.dates import month_start
from obsync.functions.values import number
from obsync.operators.changes import get_rows_to_update
from obsync.operators.cleaning import blank_to_null, normalise_for_comparison
from obsync.operators.keyed import last_per_key
from obsync.operators.stored import normalise_records, with_record_keys
from obsync.runs import ALL_DAYS
from obsync.schemas import CLIMATE_MEASURES, DAY_KEY
from obsync.session import run_concurrently
from obsync.sinks.workspace import Workspace
from obsync.sources.tables import InputTables, read_table
from obsync.specs import CLIMATE, Tables

# Measures that cannot be negative.
_NON_NEGATIVE_FIELDS = (
    "heat_deg_days",
    "cool_deg_days",
    "total_rain",
    "total_snow",
    "total_precip",
    "snow_on_grnd",
    "spd_of_max_gust",
)

# Gust directions are in tens of degrees.
_MAX_WIND_DIRECTION = 36


def climate_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days with a value, days with only a flag, and blank days per station, measure and month."""
    rows = blank_to_null(
        _daily_rows_with_station_id(InputTables(spark, data_dir)), CLIMATE.fields
    )

    def has_value(measure: str) -> Column:
        """Return true if any row for the day has a value, false if there are only flags, and null otherwise."""
        return expr(
            f"max(if({measure} IS NULL AND {measure}_flag IS NULL, NULL, {measure} IS NOT NULL))"
        )

    def count_days(measure: str) -> Column:
        return expr(
            f"struct(count_if({measure}) AS valued, count_if(NOT {measure}) AS flagged)"
        )

    daily_status = rows.groupBy(*DAY_KEY).agg(
        *[has_value(measure).alias(measure) for measure in CLIMATE_MEASURES]
    )
    monthly_counts = daily_status.groupBy(
        "station_id", month_start("obs_day").alias("month_start")
    ).agg(
        count("*").alias("reported_days"),
        *[count_days(measure).alias(measure) for measure in CLIMATE_MEASURES],
    )
    by_measure = monthly_counts.unpivot(
        ["station_id", "month_start", "reported_days"],
        CLIMATE_MEASURES,
        "measure",
        "days",
    )
    return by_measure.selectExpr(
        "station_id AS ec_station_id",
        "month_start",
        "measure",
        "reported_days",
        "days.valued AS value_days",
        "days.flagged AS flagged_days",
        "reported_days - days.valued - days.flagged AS blank_days",
        "days.valued / day(last_day(month_start)) AS completeness",
    )


def climate_consistency_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine physically impossible rows and count them by station, day and rule.

    Each row is written unchanged, either to ``checked/climate_daily`` or to quarantine with its ``failed_rules``.
    """
    workspace = Workspace(spark, out_dir)
    rows = read_table(spark, data_dir, "climate_daily")
    violations = [
        when(condition, rule) for rule, condition in _consistency_rules().items()
    ]
    invalid_rows = rows.filter(coalesce(*violations).isNotNull()).withColumn(
        "failed_rules", array_compact(array(*violations))
    )
    quarantined, _ = run_concurrently(
        spark,
        [
            partial(
                workspace.table("quarantine", "impossible_climate_rows").replace,
                invalid_rows,
            ),
            partial(
                workspace.table("checked", "climate_daily").replace,
                rows.filter(coalesce(*violations).isNull()),
            ),
        ],
    )
    failures = CLIMATE.keyed(quarantined).select(
        *DAY_KEY, explode("failed_rules").alias("rule_name")
    )
    return CLIMATE.with_own_id(
        failures.groupBy(*DAY_KEY, "rule_name").agg(count("*").alias("row_count"))
    )


def _consistency_rules() -> dict[str, Column]:
    """Return each rule's failure condition. Comparisons with missing values are null and do not count as failures."""
    min_temp = number("min_temp")
    mean_temp = number("mean_temp")
    max_temp = number("max_temp")
    return {
        "min_above_max": min_temp > max_temp,
        "mean_outside_range": (mean_temp < min_temp) | (mean_temp > max_temp),
        "negative_amount": least(*map(number, _NON_NEGATIVE_FIELDS)) < 0,
        "bad_direction": ~number("dir_of_max_gust").between(0, _MAX_WIND_DIRECTION),
    }


def climate_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes that the latest row per station and day would apply to its stored record."""
    tables = InputTables(spark, data_dir)
    fields = list(CLIMATE.fields)
    versions = normalise_for_comparison(
        _daily_rows_with_station_id(tables), fields
    ).select(*DAY_KEY, "loaded_at", *fields)
    stored = normalise_records(
        with_record_keys(tables["stored_climate"], ALL_DAYS), CLIMATE.fields
    )
    updates = get_rows_to_update(
        last_per_key(versions, DAY_KEY, ["loaded_at"]), stored, DAY_KEY, fields
    )
    old_values = stored.select(
        col("id").alias("record_id"), struct(*fields).alias("old")
    )
    by_field = updates.join(old_values, "record_id").select(
        *DAY_KEY, "record_id", _explode_field_changes()
    )
    changed = by_field.filter(
        "NOT (old_number <=> new_number AND old_flag <=> new_flag)"
    )
    return CLIMATE.with_own_id(
        changed.select(
            *DAY_KEY,
            "field_name",
            "record_id",
            "old_number",
            "new_number",
            "old_flag",
            "new_flag",
        )
    )


def _explode_field_changes() -> Column:
    """Unpivot the ``old`` struct and the incoming columns into one row per field."""
    measure_exprs = [
        f"'{name}', old.{name}, {name}, NULL, NULL" for name in CLIMATE_MEASURES
    ]
    flag_exprs = [
        f"'{name}_flag', NULL, NULL, old.{name}_flag, {name}_flag"
        for name in CLIMATE_MEASURES
    ]
    rows = measure_exprs + flag_exprs
    return expr(
        f"stack({len(rows)}, {', '.join(rows)}) AS (field_name, old_number, new_number, old_flag, new_flag)"
    )


def _daily_rows_with_station_id(tables: Tables) -> DataFrame:
    return CLIMATE.daily_rows(tables, ALL_DAYS).filter("station_id IS NOT NULL")
