"""Change detection for the sync: classify incoming rows against stored records and build the resulting records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct, when

from obsync.operators.cleaning import (
    normalise_for_comparison,
    missing_to_empty,
    nan_to_null,
)
from obsync.operators.keyed import union_with_label, lookup_join, union_all
from obsync.operators.skew import (
    fits_in_one_task,
    find_hot_keys,
    estimate_rows_per_task,
)
from obsync.operators.stations import keep_known_stations
from obsync.operators.stored import DERIVED_COLUMNS, normalise_records, with_record_keys
from obsync.runs import DayRange
from obsync.schemas import ADD, DAY_KEY, TABLES, UNCHANGED, UPDATE
from obsync.session import map_concurrently
from obsync.specs import PROVINCE, SOURCES, Source, Tables

# A record inserted by a merge has no id yet, but it is then the only record for its station and day.
RECORD_KEY = [*DAY_KEY, "id"]

# A key is hot, and is spread across tasks, if it exceeds the average rows per task clamped to these bounds.
HOT_KEY_ROWS = 20_000
_ALWAYS_HOT_ROWS = 1_000_000
# Keys up to this multiple of ``HOT_KEY_ROWS`` may go undetected: any task in a large job sorts about that many rows.
_SKEW_TOLERANCE = 400

_HAS_STATION = "station_id != ''"


def classify_rows(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    made_from: Sequence[DataFrame] = (),
    hot_key_rows: int | None = None,
) -> DataFrame:
    """Return each incoming row exactly once with its ``op`` and, for updates, the target ``record_id``.

    A row is an 'add' if no stored row has its key, 'unchanged' if any stored row matches both its key and values, and
    otherwise an 'update' of the match with the lowest ``id``. Key and value comparisons are null-safe.

    Both sides are compared in a single shuffle. Hot keys reported by ``find_hot_keys`` are processed separately to
    spread them across tasks. If ``incoming`` is expensive to compute, pass the upstream tables that it aggregates or
    joins by key as ``made_from``; skew detection then scans those instead.
    """
    hot_keys = find_hot_join_keys(made_from or [incoming], [stored], keys, hot_key_rows)
    if hot_keys is None:
        return with_op(_match_single_shuffle(incoming, stored, keys, values))
    matchers_by_join_type = {"anti": _match_single_shuffle, "semi": match_by_lookups}
    return with_op(
        union_all(
            matcher(
                lookup_join(incoming, hot_keys, keys, how),
                lookup_join(stored, hot_keys, keys, how),
                keys,
                values,
            )
            for how, matcher in matchers_by_join_type.items()
        )
    )


def find_hot_join_keys(
    inputs: Sequence[DataFrame],
    stored: Sequence[DataFrame],
    keys: Sequence[str],
    hot_key_rows: int | None,
) -> DataFrame | None:
    """Find keys that have too many rows in a ``stored`` table, or would have after joining the ``inputs``.

    Handling hot keys separately requires extra scans of all tables. Unless ``hot_key_rows`` is given, the threshold is
    therefore based on the number of rows that each task has to compare anyway.
    """
    # Skip counting for small tables, unless a join could multiply their rows.
    if len(inputs) == 1 and fits_in_one_task(*stored, *inputs):
        return None
    max_tolerated_rows = _SKEW_TOLERANCE * (hot_key_rows or HOT_KEY_ROWS)
    hot_key_rows = hot_key_rows or min(
        max(HOT_KEY_ROWS, estimate_rows_per_task(*stored, *inputs)), _ALWAYS_HOT_ROWS
    )
    input_threshold, tolerance = (
        max(1, round(total ** (1 / len(inputs))))
        for total in (hot_key_rows, max_tolerated_rows / hot_key_rows)
    )
    return find_hot_keys(
        [
            *((rows, hot_key_rows) for rows in stored),
            *((rows, input_threshold) for rows in inputs),
        ],
        keys,
        tolerance,
    )


def with_op(matched: DataFrame) -> DataFrame:
    """Derive ``op`` and ``record_id`` from ``_first_id`` and the true-or-null flags ``_stored`` and ``_equal``."""
    op = when(col("_equal"), UNCHANGED).when(col("_stored"), UPDATE).otherwise(ADD)
    record_id = when(col("_equal").isNull(), col("_first_id"))
    return matched.withColumns({"op": op, "record_id": record_id}).drop(
        "_first_id", "_stored", "_equal"
    )


def _match_single_shuffle(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Match rows using windows over the union of both sides, partitioned by key and ordered by values."""
    records = stored.select(
        *keys, *values, col("id").alias("_id"), lit(True).alias("_is_record")
    )
    ordered_window = Window.partitionBy(*keys).orderBy(*values or keys)
    key_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    equal_values_window = ordered_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    match_columns = {
        "_first_id": F.min("_id").over(key_window),
        "_stored": F.max("_is_record").over(key_window),
        "_equal": F.max("_is_record").over(equal_values_window),
    }
    return (
        union_all([incoming, records])
        .withColumns(match_columns)
        .filter("_is_record IS NULL")
        .drop("_id", "_is_record")
    )


def match_by_lookups(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Match against stored rows deduplicated by join key, which avoids fan-out and lets skewed joins be split."""
    first_ids = stored.groupBy(*keys).agg(
        F.min("id").alias("_first_id"), lit(True).alias("_stored")
    )
    versions = stored.select(*keys, *values).distinct().withColumn("_equal", lit(True))
    return lookup_join(
        lookup_join(incoming, first_ids, keys), versions, [*keys, *values]
    )


def get_rows_to_add(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that ``classify_rows`` would label 'add', reading only the key columns of ``stored``."""
    return lookup_join(incoming, stored.select(*keys).distinct(), keys, "anti")


def get_rows_to_update(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return the rows that ``classify_rows`` labels 'update'."""
    return classify_rows(incoming, stored, keys, values).filter(col("op") == UPDATE)


def op_counts() -> list[Column]:
    """Return aggregate expressions that count classified rows as ``adds``, ``updates`` and ``unchanged``."""
    names = {ADD: "adds", UPDATE: "updates", UNCHANGED: "unchanged"}
    return [count_if(col("op") == op).alias(name) for op, name in names.items()]


def summarise_ops_by_day(classified: DataFrame) -> DataFrame:
    """Return the ``op_counts`` and the ``record_id`` to update for each station-day."""
    return classified.groupBy(*DAY_KEY).agg(
        *op_counts(), F.min("record_id").alias("record_id")
    )


def clean_incoming(daily: DataFrame, stations: DataFrame, source: Source) -> DataFrame:
    """Filter daily rows to known stations and normalise their values for comparison."""
    return normalise_for_comparison(
        keep_known_stations(daily, stations, source), source.fields
    )


def read_incoming_rows(tables: Tables, source: Source, days: DayRange) -> DataFrame:
    """Read a source's tables as daily rows and apply ``clean_incoming``.

    Rows without a station are filtered at the scan. The station list is joined to the smaller, daily dataset; if the
    list is small enough to broadcast, Spark automatically pushes the join below the reshaping.
    """
    daily = source.as_days(observations_with_station(tables, source, days))
    return clean_incoming(daily, source.stations(tables), source)


def classify_days(
    incoming: DataFrame,
    records: DataFrame,
    source: Source,
    made_from: Sequence[DataFrame] = (),
) -> DataFrame:
    """Classify a source's incoming rows against keyed records, regardless of owner."""
    return classify_rows(
        incoming,
        normalise_records(records, source.fields),
        DAY_KEY,
        list(source.fields),
        made_from,
    )


def classify_source(
    tables: Tables,
    source: Source,
    days: DayRange,
    further_records: DataFrame | None = None,
) -> DataFrame:
    """Run ``classify_days`` on a source's tables, treating any keyed ``further_records`` as stored records too."""
    records = with_record_keys(tables[source.stored_table], days).filter(_HAS_STATION)
    if further_records is not None:
        records = union_all([further_records, records])
    observations = observations_with_station(tables, source, days)
    return classify_days(
        read_incoming_rows(tables, source, days), records, source, observations
    )


def observations_with_station(
    tables: Tables, source: Source, days: DayRange
) -> list[DataFrame]:
    """Return the observations that have a station id, which are the inputs to ``read_incoming_rows``."""
    return [rows.filter(_HAS_STATION) for rows in source.observations(tables, days)]


def classify_all_sources(
    spark: SparkSession, tables: Tables, days: DayRange
) -> DataFrame:
    """Return ``source``, ``station_id``, ``obs_day`` and ``op`` for every incoming row in the date range."""
    classified = map_concurrently(
        spark,
        SOURCES,
        lambda source: classify_source(tables, source, days).select(*DAY_KEY, "op"),
    )
    return union_with_label("source", classified)


def new_record_defaults(source: Source) -> dict[str, int | str | bool]:
    """Return defaults for the fields of a new record that its daily row does not provide."""
    defaults = {"owner_code": source.owner_code, "comments": "", "published": True}
    return {
        name: value
        for name, value in defaults.items()
        if name not in source.fields.values()
    }


def to_service_columns(rows: DataFrame, source: Source, **kept: str) -> DataFrame:
    """Select the ``kept`` columns (new name = old name), then the source's fields in the service's names and format."""
    values = missing_to_empty(rows, source.fields).select(
        *kept.values(), *source.fields
    )
    return values.toDF(*kept, *source.fields.values())


def build_updates(
    classified: DataFrame, records: DataFrame, source: Source, *kept: str
) -> DataFrame:
    """Build the full record to send for each 'update' row by overwriting the source's fields in the stored record.

    Missing values also overwrite stored ones. Other sources' fields, the location name, the datetime string and the
    ``kept`` columns retain their stored values.
    """
    preserved = nan_to_null(records.drop(*source.fields.values()))
    updated = lookup_join(
        _select_changes(classified, source, UPDATE), preserved, RECORD_KEY, "inner"
    )
    stored_fields = [
        name
        for name in TABLES[source.stored_table].names
        if name not in ("id", "station")
    ]
    return updated.select("id", "station_id", "location_name", *stored_fields, *kept)


def merge_records(
    records: DataFrame, classified: DataFrame, source: Source
) -> DataFrame:
    """Upsert changes into keyed records, returning the stored schema plus ``op`` ('added', 'updated' or 'kept').

    ``classified`` must have at most one row per station and day.
    """
    fields = list(source.fields.values())
    updates = _select_changes(classified, source, UPDATE).select(
        *RECORD_KEY, struct(fields).alias("new")
    )
    merged = lookup_join(records, updates, RECORD_KEY).withColumns(
        {
            **{name: expr(f"if(new IS NULL, {name}, new.{name})") for name in fields},
            "op": expr("if(new IS NULL, 'kept', 'updated')"),
        }
    )
    null_location_name = lit(None).cast("string").alias("location_name")
    added = _select_changes(classified, source, ADD).withColumns(
        {
            "station": struct(
                "station_id",
                null_location_name,
                lit(PROVINCE).alias("prov_terr_state_lc"),
            ),
            "datetime": col("obs_day").cast("string"),
            **{name: lit(value) for name, value in new_record_defaults(source).items()},
            "op": lit("added"),
        }
    )
    return union_all([merged, added]).drop("new", *DERIVED_COLUMNS)


def _select_changes(classified: DataFrame, source: Source, op: str) -> DataFrame:
    changes = classified.filter(col("op") == op)
    return to_service_columns(
        changes, source, station_id="station_id", obs_day="obs_day", id="record_id"
    )
