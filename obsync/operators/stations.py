"""Reconcile the source station lists with the service's stored station records."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, lit, struct, when

from obsync.functions.values import rounded
from obsync.operators.cleaning import normalise_for_comparison, nan_to_null
from obsync.operators.keyed import (
    first_per_key,
    union_with_label,
    lookup_join,
    union_all,
)
from obsync.schemas import CREATE, TABLES, UNCHANGED, UPDATE
from obsync.specs import PROVINCE, SOURCES, Source, Tables

# The service looks up a station by these two columns, regardless of owner.
STATION_KEY = ["station_id", "monitoring_type"]
STATION_COLUMNS = TABLES["stored_stations"].names
POSITION = ["latitude", "longitude"]

# The only fields of a stored station that the sync updates.
SYNCED_FIELDS = ["monitoring_status", *POSITION]


def known_ids(stations: DataFrame, source: Source) -> DataFrame:
    """Return the distinct non-empty ``station_id`` values of a prepared station list."""
    return (
        stations.select(col(source.listed_id).alias("station_id"))
        .filter("station_id != ''")
        .distinct()
    )


def keep_known_stations(
    df: DataFrame, stations: DataFrame, source: Source
) -> DataFrame:
    """Filter to rows whose station is listed. The list grows with the data, so broadcasting is left to Spark."""
    return lookup_join(
        df.filter("station_id IS NOT NULL"),
        known_ids(stations, source),
        ["station_id"],
        "semi",
    )


def deduplicate_stations(
    stations: DataFrame, source: Source, run_year: int
) -> DataFrame:
    """Keep the first entry per station in a prepared list and select the attributes sent to the service."""
    attributes_df = source.describe_stations(stations, run_year).filter(
        "station_id != ''"
    )
    return normalise_for_comparison(
        first_per_key(attributes_df, ["station_id"], ["row_id"]), POSITION
    ).select(
        "station_id",
        lit(source.owner_code).alias("owner_code"),
        lit(source.monitoring_type).alias("monitoring_type"),
        "station_name",
        "status",
        *POSITION,
    )


def build_catalogue(tables: Tables, run_year: int) -> DataFrame:
    """Union the ``deduplicate_stations`` output of all sources, with the source name as the first column."""
    return union_with_label(
        "source",
        {
            s.name: deduplicate_stations(s.stations(tables), s, run_year)
            for s in SOURCES
        },
    )


def deduplicate_stored_stations(stored_df: DataFrame) -> DataFrame:
    """Keep the lowest-id record per station id and type, which is the one a service lookup returns."""
    return first_per_key(
        nan_to_null(stored_df.select(STATION_COLUMNS)), STATION_KEY, ["id"]
    )


def match_stations(
    entries: DataFrame, stored_df: DataFrame, sources: tuple[Source, ...] = SOURCES
) -> DataFrame:
    """Return one row per listed station id and type, with its stored record, ``is_stored`` and a struct per source.

    A station's sync operation depends only on this row, so every sync after this join is a projection.
    """
    entry = struct("station_name", "status", *POSITION)
    listed_df = entries.groupBy(*STATION_KEY).agg(
        *[
            F.max(when(col("owner_code") == source.owner_code, entry)).alias(
                source.name
            )
            for source in sources
        ]
    )
    matching_types_df = stored_df.filter(
        col("monitoring_type").isin([source.monitoring_type for source in sources])
    )
    records = deduplicate_stored_stations(matching_types_df).withColumn(
        "is_stored", lit(True)
    )
    return listed_df.join(records, STATION_KEY, "left").fillna({"is_stored": False})


def apply_source(
    matches: DataFrame, source: Source, null_safe: bool = False
) -> DataFrame:
    """Apply one source's upserts to ``match_stations`` rows and record the operation in ``<source>_op``.

    New records have no status, because the service only accepts one in an update. The next sync sends that update.
    """
    entry = col(source.name)
    op = col(f"{source.name}_op")

    def set_when_op(ops: list[str], name: str, value: Column | str | int) -> Column:
        return when(op.isin(ops), value).otherwise(col(name))

    return matches.withColumn(
        f"{source.name}_op", _station_op(entry, null_safe)
    ).withColumns(
        {
            "is_stored": set_when_op([CREATE], "is_stored", True),
            "owner_code": set_when_op([CREATE], "owner_code", source.owner_code),
            "location_name": set_when_op(
                [CREATE], "location_name", entry["station_name"]
            ),
            "prov_terr_state_lc": set_when_op([CREATE], "prov_terr_state_lc", PROVINCE),
            "monitoring_status": set_when_op(
                [UPDATE], "monitoring_status", entry["status"]
            ),
            **{
                name: set_when_op([CREATE, UPDATE], name, entry[name])
                for name in POSITION
            },
        }
    )


def _station_op(entry: Column, null_safe: bool) -> Column:
    stored_values = {
        "status": col("monitoring_status"),
        **{name: rounded(name) for name in POSITION},
    }
    comparisons = [
        entry[name].eqNullSafe(value) if null_safe else entry[name] == value
        for name, value in stored_values.items()
    ]
    is_unchanged = reduce(and_, comparisons)
    return when(
        entry.isNotNull(),
        when(~col("is_stored"), CREATE).when(is_unchanged, UNCHANGED).otherwise(UPDATE),
    )


def classify_stations(
    stations: DataFrame,
    stored_df: DataFrame,
    source: Source,
    run_year: int,
    null_safe: bool = False,
) -> DataFrame:
    """Classify each station in a prepared list as 'create', 'update' or 'unchanged', with the record to send.

    Names are not compared. A null status or coordinate on either side counts as a change, so such a station is
    updated every night. With ``null_safe``, a value that is null on both sides counts as equal.
    """
    matches = match_stations(
        deduplicate_stations(stations, source, run_year), stored_df, (source,)
    )
    synced_df = apply_source(matches, source, null_safe)
    return normalise_for_comparison(synced_df, POSITION).select(
        "station_id",
        col(f"{source.name}_op").alias("op"),
        "id",
        "owner_code",
        "location_name",
        "monitoring_status",
        "longitude",
        "latitude",
        "prov_terr_state_lc",
    )


def apply_all_sources(matches: DataFrame) -> DataFrame:
    """Run one nightly station sync, applying each source in order on top of the previous sources' changes."""
    for source in SOURCES:
        matches = apply_source(matches, source)
    return matches


def merge_stations(stored_df: DataFrame, synced_df: DataFrame) -> DataFrame:
    """Merge ``apply_all_sources`` output into the full station table, with ``op`` as 'created', 'updated' or 'kept'."""
    ops = array(*[f"{source.name}_op" for source in SOURCES])
    op = when(array_contains(ops, CREATE), "created").when(
        array_contains(ops, UPDATE), "updated"
    )
    join_keys = [*STATION_KEY, "id"]
    unmatched_df = lookup_join(
        nan_to_null(stored_df.select(STATION_COLUMNS)),
        synced_df.select(join_keys),
        join_keys,
        "anti",
    )
    return union_all(
        [unmatched_df, synced_df.select(*STATION_COLUMNS, op.alias("op"))]
    ).fillna({"op": "kept"})
