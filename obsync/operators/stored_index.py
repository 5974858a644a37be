"""Compare incoming rows with stored records using a bucketed index, so the stored side is not shuffled.

The stored table is by far the larger side of a sync, and loggers, gauges and every rerun are compared with the same
snapshot of it. The index shuffles it once into a bucketed table with one row per station-day, holding the update target
record and the day's distinct values, normalised for each source. A sync then shuffles only its incoming rows.

A skewed station-day would produce an oversized row, so its key is salted: each record gets its own row, distributed
across all buckets. A comparison shuffles only these stored rows and those whose keys are hot in the incoming data.
"""

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    explode,
    expr,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from obsync.operators.changes import (
    HOT_KEY_ROWS,
    find_hot_join_keys,
    match_by_lookups,
    with_op,
)
from obsync.operators.cleaning import normalise_for_comparison
from obsync.operators.keyed import lookup_join, union_all
from obsync.operators.skew import find_hot_keys, materialise_hot_keys
from obsync.operators.stored import FIRST_RECORD_ORDER, prefilter_updated_records
from obsync.runs import DayRange, Days
from obsync.schemas import DAY_KEY, UPDATE
from obsync.sinks.bucketed import BucketedTable
from obsync.sinks.scratch import input_bytes
from obsync.sinks.workspace import Workspace
from obsync.specs import SOURCES, Source

# Approximate maximum number of records aggregated into one index row.
HOT_KEY_THRESHOLD = 1_000

_BUCKET_KEY = ["obs_day", "station_id", "slot"]
_BUCKET_BYTES = 512 << 20
# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000


class StoredIndex:
    """Bucketed index of one stored table, located at ``indexes/<stored table>``."""

    def __init__(self, out: Workspace, stored_table: str, buckets: int) -> None:
        self._sources = [
            source for source in SOURCES if source.stored_table == stored_table
        ]
        self.table = BucketedTable(
            out.spark, out.path("indexes", stored_table), _BUCKET_KEY, buckets
        )

    @staticmethod
    def buckets_for(stored_df: DataFrame) -> int:
        """Return a bucket count based on the stored table's size, with at least one bucket per core."""
        cores = stored_df.sparkSession.sparkContext.defaultParallelism
        return min(
            _MAX_BUCKETS, max(cores, ceil(input_bytes(stored_df) / _BUCKET_BYTES))
        )

    def stale_days(self, table_version: str, days: DayRange) -> DayRange | None:
        """Return the part of a bounded range that must be refreshed to match ``table_version``, or None."""
        indexed_ranges = self.table.notes.get(table_version, [])
        stale = [
            day
            for day in days.dates()
            if not any(start <= str(day) <= end for start, end in indexed_ranges)
        ]
        return DayRange(stale[0], stale[-1]) if stale else None

    def refresh(
        self,
        records: DataFrame,
        days: DayRange,
        table_version: str,
        crowded_records: int = HOT_KEY_THRESHOLD,
    ) -> None:
        """Overwrite the index for ``days`` with the given keyed records, which must fall within that range."""
        records = records.dropna(subset=DAY_KEY)
        hot_keys = find_hot_keys([(records, crowded_records)], DAY_KEY)
        df = records.withColumn("first", struct("*"))
        if hot_keys is None:
            df = df.withColumn("is_crowded", lit(False))
        else:
            df = lookup_join(
                df, hot_keys.withColumn("is_crowded", lit(True)), DAY_KEY
            ).fillna({"is_crowded": False})
        slot = when(col("is_crowded"), _record_slot()).otherwise(_day_slot())
        df = normalise_for_comparison(
            df, {field for source in self._sources for field in source.fields.values()}
        )

        bucketed_df = df.withColumn("slot", slot).repartition(
            self.table.buckets, *_BUCKET_KEY
        )
        first_record = min_by("first", expr(FIRST_RECORD_ORDER)).alias("first")
        value_sets = [
            collect_set(
                struct(
                    *[col(field).alias(column) for column, field in s.fields.items()]
                )
            ).alias(s.name)
            for s in self._sources
        ]
        refreshed_range = [str(days.start or date.min), str(days.end or date.max)]
        self.table.notes = {
            table_version: [*self.table.notes.get(table_version, []), refreshed_range]
        }
        self.table.replace_days(
            bucketed_df.groupBy(*_BUCKET_KEY, "is_crowded").agg(
                first_record, *value_sets
            ),
            days,
        )

    def classify(
        self,
        incoming: DataFrame,
        source: Source,
        days: Days,
        upstream_dfs: Sequence[DataFrame] = (),
        hot_key_rows: int = HOT_KEY_ROWS,
    ) -> DataFrame:
        """Classify a source's incoming rows like ``classify_days``. Rows must have a station and fall within ``days``."""
        index = self.table.read_days(days)
        index = index.selectExpr(
            *_BUCKET_KEY,
            "is_crowded",
            "first.id AS _first_id",
            f"{source.name} AS _versions",
        )
        incoming_hot_keys = find_hot_join_keys(
            upstream_dfs or [incoming], [], DAY_KEY, hot_key_rows
        )
        stored_hot_keys = index.filter("is_crowded").select(DAY_KEY)
        hot_keys = materialise_hot_keys(
            stored_hot_keys
            if incoming_hot_keys is None
            else stored_hot_keys.union(incoming_hot_keys)
        )
        if hot_keys is None:
            return with_op(_match_bucketed(incoming, index, source))
        versions = lookup_join(index, hot_keys, DAY_KEY, "semi").selectExpr(
            *DAY_KEY, "_first_id AS id", "inline(_versions)"
        )
        hot_matches = match_by_lookups(
            lookup_join(incoming, hot_keys, DAY_KEY, "semi"),
            versions,
            DAY_KEY,
            list(source.fields),
        )
        return with_op(
            union_all(
                [
                    _match_bucketed(
                        lookup_join(incoming, hot_keys, DAY_KEY, "anti"), index, source
                    ),
                    hot_matches,
                ]
            )
        )

    def updated_records(self, classified: DataFrame, days: Days) -> DataFrame:
        """Return the distinct keyed records targeted by the updates in ``classified``."""
        updates = classified.filter(col("op") == UPDATE).selectExpr(
            *DAY_KEY, "record_id AS id"
        )
        # A record is in its station-day's row or, for a hot key, in its own salted row.
        slots = array(_day_slot(), _record_slot())
        lookup_keys = updates.select(*DAY_KEY, explode(slots).alias("slot")).distinct()
        lookup_keys = lookup_keys.repartition(self.table.buckets, *_BUCKET_KEY)
        # Prefilter the index: the bucketed join avoids shuffling it, but would still sort all of its full records.
        records = prefilter_updated_records(
            self.table.read_days(days).withColumn("id", col("first.id")), classified
        )
        return records.join(lookup_keys, _BUCKET_KEY, "semi").select("first.*")


def _match_bucketed(incoming: DataFrame, index: DataFrame, source: Source) -> DataFrame:
    # Use plain equality, as null-safe join keys would not match the bucketing. The hint prevents broadcasting the index.
    joined = incoming.withColumn("slot", _day_slot()).join(
        index.hint("merge"), _BUCKET_KEY, "left"
    )
    is_stored = col("_versions").isNotNull()
    is_equal = array_contains("_versions", struct(*source.fields))
    match_flags = when(is_stored, True).alias("_stored"), when(is_equal, True).alias(
        "_equal"
    )
    return joined.select(*incoming.columns, "_first_id", *match_flags)


def _day_slot() -> Column:
    """Hash the station-day key. Spark would optimise a constant out of the join keys, disabling the bucketed join."""
    return xxhash64(*DAY_KEY)


def _record_slot() -> Column:
    return xxhash64(*DAY_KEY, expr(FIRST_RECORD_ORDER))
