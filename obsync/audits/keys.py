"""Key audits: duplicate keys and referential integrity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    ltrim,
    struct,
    trim,
    upper,
    when,
)

from obsync.functions.dates import day_span
from obsync.functions.values import whole_number_text
from obsync.operators.cleaning import normalise_for_comparison
from obsync.operators.keyed import union_with_label, lookup_join, union_all
from obsync.operators.skew import find_duplicate_keys_partitioned
from obsync.operators.stations import POSITION, STATION_KEY, known_ids
from obsync.operators.stored import with_record_keys
from obsync.runs import ALL_DAYS
from obsync.schemas import DAY_KEY, WATER_FIELDS
from obsync.session import map_concurrently, run_concurrently
from obsync.sinks.workspace import Workspace
from obsync.sources.tables import InputTables, read_table
from obsync.specs import (
    CLIMATE,
    OBSERVATION_TABLES,
    SOURCES,
    Source,
    Tables,
    get_keyed_table,
)

# Table name -> (key columns, columns normalised before comparison, columns compared exactly).
_TABLE_COLUMNS = {
    "logger_readings": ([*DAY_KEY, "param"], ["obs_value"], []),
    "climate_daily": (DAY_KEY, list(CLIMATE.fields), []),
    "gauge_flow": (DAY_KEY, ["obs_value"], ["pub_status"]),
    "gauge_level": (DAY_KEY, ["obs_value"], ["pub_status"]),
    "stored_water": (DAY_KEY, WATER_FIELDS, ["published"]),
    "stored_climate": (DAY_KEY, list(CLIMATE.fields.values()), []),
}


def duplicate_observation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each source and stored table.

    A ``version_count`` above 1 means the rows conflict. In a source table, such a key triggers an update on every run.
    """
    tables = InputTables(spark, data_dir)

    def find_duplicates(table_name: str) -> DataFrame:
        key_cols, normalised_cols, exact_cols = _TABLE_COLUMNS[table_name]
        return find_duplicate_keys_partitioned(
            normalise_for_comparison(
                get_keyed_table(tables, table_name), normalised_cols
            ),
            key_cols,
            [*normalised_cols, *exact_cols],
        )

    return union_with_label(
        "table_name", map_concurrently(spark, _TABLE_COLUMNS, find_duplicates)
    )


def duplicate_station_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate entries in the source and stored station tables. The sync silently uses the first entry."""
    tables = InputTables(spark, data_dir)
    null_type = lit(None).cast("string")
    columns_by_table = {
        "logger_stations": ("station_id", null_type, "row_id", "lat", "lon"),
        "climate_stations": (
            whole_number_text("station_id"),
            null_type,
            "row_id",
            "latitude_dd",
            "longitude_dd",
        ),
        "gauge_stations": ("station_number", null_type, "row_id", *POSITION),
        "stored_stations": (*STATION_KEY, "id", *POSITION),
    }
    output_cols = [*STATION_KEY, "entry", *POSITION]
    entries = {
        name: tables[name].select(*cols).toDF(*output_cols)
        for name, cols in columns_by_table.items()
    }
    return (
        normalise_for_comparison(
            union_with_label("table_name", entries).filter("station_id IS NOT NULL"),
            POSITION,
        )
        .groupBy("table_name", *STATION_KEY)
        .agg(
            count("*").alias("entry_count"),
            F.min("entry").alias("first_entry"),
            count_distinct(struct(*POSITION)).alias("location_count"),
        )
        .filter("entry_count > 1")
    )


def unknown_station_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the observations that the sync drops because their station is not listed, and count them by id.

    ``suggested_id`` is set when exactly one known id matches, ignoring surrounding spaces, leading zeros and case.
    """
    tables = InputTables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    reports = map_concurrently(
        spark,
        OBSERVATION_TABLES,
        lambda name: _find_unknown_stations(tables, name, workspace),
    )
    return union_with_label("table_name", reports)


def _find_unknown_stations(
    tables: Tables, table_name: str, workspace: Workspace
) -> DataFrame:
    source = OBSERVATION_TABLES[table_name]
    known_stations = known_ids(source.stations(tables), source)
    unmatched = lookup_join(
        tables[table_name],
        source.with_own_id(known_stations),
        [source.observed_id],
        "anti",
    )
    quarantined = source.keyed(
        workspace.table("quarantine", "unknown_stations", table_name).replace(unmatched)
    )
    counts = quarantined.groupBy("station_id").agg(
        count("*").alias("row_count"), *day_span()
    )
    suggestions = known_stations.groupBy(_normalised_station_id()).agg(
        when(count("*") == 1, F.min("station_id")).alias("suggested_id")
    )
    return (
        counts.select("*", _normalised_station_id())
        .join(suggestions, "loose_id", "left")
        .drop("loose_id")
    )


def _normalised_station_id() -> Column:
    return upper(ltrim(trim("station_id"), lit("0"))).alias("loose_id")


def stored_records_without_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned stored records, which no longer match a row in their source. The sync never deletes them.

    ``reason`` is 'no_key' if the record's station or date is null, 'no_station' if the source has no rows for that
    station, and 'no_day' otherwise.
    """
    tables = InputTables(spark, data_dir)
    return union_with_label(
        "source",
        map_concurrently(
            spark, SOURCES, lambda source: _find_orphan_records(tables, source)
        ),
    )


def _find_orphan_records(tables: Tables, source: Source) -> DataFrame:
    source_keys = union_all(df.select(DAY_KEY) for df in source.observations(tables))
    records = with_record_keys(tables[source.stored_table]).filter(
        col("owner_code") == source.owner_code
    )
    orphans = lookup_join(
        records.select("id", *DAY_KEY), source_keys.dropna().distinct(), DAY_KEY, "anti"
    )
    stations = (
        source_keys.select("station_id").distinct().withColumn("reports", lit(True))
    )
    reason = (
        when(col("station_id").isNull() | col("obs_day").isNull(), "no_key")
        .when(col("reports"), "no_day")
        .otherwise("no_station")
    )
    return lookup_join(orphans, stations, ["station_id"]).select(
        "id", *DAY_KEY, reason.alias("reason")
    )


def records_without_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored records whose station is not registered in the service under their table's monitoring type."""
    tables = InputTables(spark, data_dir)
    monitoring_types = {
        source.stored_table: source.monitoring_type for source in SOURCES
    }
    records = {
        name: get_keyed_table(tables, name).select(
            *DAY_KEY, lit(monitoring_type).alias("monitoring_type")
        )
        for name, monitoring_type in monitoring_types.items()
    }
    per_station = union_with_label("table_name", records).groupBy(
        "table_name", *STATION_KEY
    )
    counts = per_station.agg(count("*").alias("record_count"), *day_span())
    registered = tables["stored_stations"].select(STATION_KEY).distinct()
    return counts.join(registered, STATION_KEY, "anti").select(counts.columns)


def compact_stored_water(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the surface-water table without the copies that repeated uploads left, and list what was removed.

    Copies agree in station, day, owner, publication mark and rounded measures. The lowest id among them stays.
    """
    stored = read_table(spark, data_dir, "stored_water")
    workspace = Workspace(spark, out_dir)
    dedup_cols = [*DAY_KEY, "owner_code", "published", *WATER_FIELDS]
    records = normalise_for_comparison(
        with_record_keys(stored, ALL_DAYS).select("id", *dedup_cols), WATER_FIELDS
    ).dropna(subset=DAY_KEY)
    groups = records.groupBy(*dedup_cols).agg(
        F.min("id").alias("kept_id"), count("*").alias("copies")
    )
    duplicates = lookup_join(
        records, groups.filter("copies > 1"), dedup_cols, "inner"
    ).filter("id != kept_id")
    removed = workspace.table("compacted", "removed_records").replace(
        duplicates.select("id", "kept_id", *DAY_KEY)
    )
    deduplicated = workspace.table("compacted", "stored_water").replace(
        stored.join(removed, "id", "anti")
    )

    retained_count, removed_count, stored_count = run_concurrently(
        spark, [deduplicated.count, removed.count, stored.count]
    )
    if retained_count + removed_count != stored_count:
        raise RuntimeError(
            f"{retained_count} kept and {removed_count} removed records do not add up to {stored_count}"
        )
    return removed
