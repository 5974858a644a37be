"""Reshape raw observations into daily rows: pivot readings from long to wide, and combine flow with level.

Input observations must have ``station_id`` and ``obs_day`` columns (see ``Source.keyed``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, struct, when

from obsync.functions.values import measure_name, number
from obsync.operators.keyed import union_all
from obsync.operators.skew import skew_full_join
from obsync.schemas import DAY_KEY, LOGGER_MEASURES

PUBLISHED = "Published"

# The logger parameter that is deliberately not exported.
EXCLUDED_PARAM = "Air Temperature"

_LOGGER_DAY_KEY = ["station_id", "station_name", "obs_day"]


def filter_measures(
    readings: DataFrame, measures: Sequence[str] | None = None
) -> DataFrame:
    """Add ``measure``, convert NaN to null and filter to ``measures`` (by default, any non-null ``param``)."""
    return _with_measure(readings).filter(
        col("measure").isin(*measures) if measures else col("param").isNotNull()
    )


def measure_value(measure: str) -> Column:
    """Return ``obs_value`` for ``filter_measures`` rows that match ``measure``, otherwise null."""
    return when(col("measure") == measure, col("obs_value"))


def long_to_wide(
    readings: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key, with each measure's maximum as a column. Other measures are filtered out first."""
    return (
        filter_measures(readings, measures)
        .groupBy(*keys)
        .agg(*_max_per_measure(measures))
    )


def logger_days(readings: DataFrame) -> DataFrame:
    """Aggregate to one row per logger, name and day, with the service's four measures and their latest load time."""
    return _aggregate_logger_days(filter_measures(readings, LOGGER_MEASURES))


def logger_days_with_unnamed_count(readings: DataFrame) -> DataFrame:
    """Return ``logger_days`` plus a summary row whose ``unnamed`` counts readings with a null ``param``, in one scan.

    The summary row is the only one with a null ``obs_day``. It is omitted if every reading has a ``param``.
    """
    has_param = col("param").isNotNull()
    filtered_df = _with_measure(readings).filter(
        ~has_param | col("measure").isin(LOGGER_MEASURES)
    )
    rekeyed_df = filtered_df.withColumns(
        {key: when(has_param, col(key)) for key in _LOGGER_DAY_KEY}
    )
    return _aggregate_logger_days(rekeyed_df, count_if(~has_param).alias("unnamed"))


def _aggregate_logger_days(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    return readings.groupBy(*_LOGGER_DAY_KEY).agg(
        *_max_per_measure(LOGGER_MEASURES),
        F.max("loaded_at").alias("loaded_at"),
        *extra_aggs,
    )


def _max_per_measure(measures: Sequence[str]) -> list[Column]:
    return [F.max(measure_value(name)).alias(name) for name in measures]


def _with_measure(readings: DataFrame) -> DataFrame:
    return readings.withColumns(
        {"measure": measure_name(), "obs_value": number("obs_value")}
    )


def is_published(*status_cols: str) -> Column:
    """Return whether the first non-null status is ``PUBLISHED``. The result is never null."""
    return coalesce(*status_cols).eqNullSafe(PUBLISHED)


def combine_flow_level(flow: DataFrame, level: DataFrame) -> DataFrame:
    """Full outer join flow and level on station and day. Duplicate keys produce every combination of rows."""

    def prepare_side(df: DataFrame, name: str) -> DataFrame:
        projected_df = df.select(
            *DAY_KEY, number("obs_value"), "pub_status", "loaded_at"
        )
        return projected_df.toDF(*DAY_KEY, name, f"{name}_status", f"{name}_loaded_at")

    joined_df = skew_full_join(
        prepare_side(flow, "flow"), prepare_side(level, "level"), DAY_KEY
    )
    published = is_published("flow_status", "level_status").alias("pub_status")
    return joined_df.select(
        *DAY_KEY, "flow", "level", published, "flow_loaded_at", "level_loaded_at"
    )


def union_gauge_loads(flow: DataFrame, level: DataFrame) -> DataFrame:
    """Union flow and level rows, packing each into a struct whose field order makes the latest load sort last."""
    load_struct = struct(
        "loaded_at", number("obs_value").alias("obs_value"), "pub_status"
    )
    loads = union_all(
        [
            flow.select(*DAY_KEY, load_struct.alias("flow")),
            level.select(*DAY_KEY, load_struct.alias("level")),
        ]
    )
    return loads.dropna(subset=DAY_KEY)


def newest_gauge_loads(loads: DataFrame) -> DataFrame:
    """Return the latest flow and the latest level per station and day from ``union_gauge_loads`` output."""
    return loads.groupBy(*DAY_KEY).agg(
        F.max("flow").alias("flow"), F.max("level").alias("level")
    )


def flatten_gauge_loads(loads: DataFrame) -> DataFrame:
    """Flatten the ``newest_gauge_loads`` structs into flow, level and a publication flag."""
    return loads.select(
        *DAY_KEY,
        col("flow.obs_value").alias("flow"),
        col("level.obs_value").alias("level"),
        is_published("flow.pub_status", "level.pub_status").alias("pub_status"),
    )


def latest_gauge_days(flow: DataFrame, level: DataFrame) -> DataFrame:
    """Return one row per gauge and day from the latest flow and level loads, using a single shuffle."""
    return flatten_gauge_loads(newest_gauge_loads(union_gauge_loads(flow, level)))
