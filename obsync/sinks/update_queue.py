"""Queues of record updates to push to the service, shared by all run types.

Nightly runs, backfills, incremental syncs and repairs may all update the same station-day before anything is sent.
A source's queue holds the latest entry for each station-day that has ever needed an update, so it grows with the number
of corrections rather than the length of the history. Only monthly partitions with changed entries are rewritten.

A service snapshot may predate the last push, so each entry tracks what the service accepted. This ensures that a revert
to the snapshot's values is still sent, and that one source's update does not undo another's on a shared record.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat_ws,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType, TimestampNTZType

from obsync.functions.dates import timestamp_ntz_literal
from obsync.functions.digests import row_digest
from obsync.operators.changes import to_service_columns
from obsync.operators.cleaning import nan_to_null
from obsync.operators.keyed import (
    first_per_key,
    union_with_label,
    last_per_key,
    lookup_join,
    union_all,
)
from obsync.operators.station_days import StationDays
from obsync.runs import ALL_DAYS, DayRange, Days
from obsync.schemas import (
    DATE,
    DAY_KEY,
    LONG,
    STRING,
    TABLES,
    UNCHANGED,
    UPDATE,
    struct_of,
)
from obsync.sinks.scratch import materialise, avoid_broadcast_unless_small
from obsync.sinks.tables import DatePartitionedTable, empty_dataframe
from obsync.sinks.workspace import Workspace
from obsync.specs import SOURCES, Source, Tables

WAITING = "waiting"  # Pending; will be sent by the next push.
WITHDRAWN = "withdrawn"  # A later run found that the day needs no update, or that its rows or its record were deleted.
SENT = "sent"  # Accepted by the service.

# Outcomes of refreshing a pending entry against a newer snapshot.
CURRENT = "current"  # The record is unchanged, ignoring the fields that the entry will overwrite.
REFRESHED = (
    "refreshed"  # Other fields of the record changed and were copied into the entry.
)
MOVED = "moved"  # The record was deleted, so the entry now targets the day's first remaining record.
UNSEEN = "unseen"  # The snapshot has no record for the day, and might not cover it.


class UpdateQueue:
    """A queue with one entry per station-day: the full record to send, its ``state`` and the latest ``loaded_at``.

    ``sent_digest`` is the digest of the source values that the service last accepted, or null if there are none yet.
    """

    def __init__(self, out: Workspace, source: Source) -> None:
        self.source = source
        self._table = DatePartitionedTable(
            out.spark, out.path("update_queue", source.name), col("obs_day")
        )
        queue_fields = struct_of(
            obs_day=DATE, loaded_at=TimestampNTZType(), state=STRING, sent_digest=LONG
        )
        self._schema = StructType([*record_schema(source.stored_table), *queue_fields])

    def read(self, days: Days = ALL_DAYS) -> DataFrame:
        return (
            self._table.read_days(days)
            if self._table.exists()
            else empty_dataframe(self._table.spark, self._schema)
        )

    def waiting(self) -> DataFrame:
        return self.read().filter(col("state") == WAITING)

    def enter(
        self,
        classified: DataFrame,
        updates: DataFrame,
        scope: DayRange | StationDays,
        cutoff: datetime | None = None,
    ) -> None:
        """Upsert a run's results for all of ``scope``: its materialised rows with load times, and its update records.

        The latest row per station-day wins. If it is an update, it is enqueued and replaces any existing entry. If not,
        or if the day no longer has rows, no older row is sent and any pending entry is withdrawn. A run that only saw
        loads before ``cutoff`` skips entries from later loads, so rerunning it cannot restore stale values.
        """
        existing = (
            scope.select(self.read(scope.days))
            if isinstance(scope, StationDays)
            else self.read(scope)
        )
        keys = union_all(
            df.select(DAY_KEY)
            for df in (classified.filter(col("op") == UPDATE), existing)
        ).distinct()
        if cutoff:
            newer_entries = existing.filter(
                col("loaded_at") >= timestamp_ntz_literal(cutoff)
            )
            keys = lookup_join(keys, newer_entries.select(DAY_KEY), DAY_KEY, "anti")
        affected = StationDays.of(keys)
        if not affected.size:
            return
        latest = avoid_broadcast_unless_small(
            _get_latest_rows(affected.select(classified), self.source)
        )
        existing = avoid_broadcast_unless_small(affected.select(existing))
        pending = lookup_join(
            _build_pending_entries(latest, updates, self.source),
            existing.select(*DAY_KEY, "sent_digest"),
            DAY_KEY,
        )
        self._replace(
            union_all(
                [pending, _reconcile_existing_entries(existing, latest, self.source)]
            ),
            affected,
        )

    def mark_sent(self, ids: DataFrame) -> None:
        """Mark the pending entries for the given distinct record ids as accepted by the service."""
        sent_cols = {
            "state": lit(SENT),
            "sent_digest": row_digest(self.source.fields.values()),
        }
        sent = lookup_join(
            self.waiting(), ids.select("id"), ["id"], "semi"
        ).withColumns(sent_cols)
        if self._table.exists() and (affected := StationDays.of(sent)).size:
            self._replace(sent, affected)

    def refresh(self, tables: Tables) -> DataFrame:
        """Update pending entries with a snapshot's values for all fields that their source does not sync.

        Returns each entry's ``record_id``, ``outcome`` and comma-separated ``changed_fields``.
        """
        synced = {"station_id", *self.source.fields.values()}
        unsynced = [
            name
            for name in record_schema(self.source.stored_table).names
            if name not in synced
        ]
        pending = self.waiting()
        records = nan_to_null(StationDays.of(pending).records(tables, self.source))
        entries = lookup_join(
            pending, _select_target_records(records, pending, unsynced), DAY_KEY
        )

        diffs = [
            when(~col(name).eqNullSafe(col("stored")[name]), name)
            for name in unsynced
            if name != "id"
        ]
        changed_fields = when(col("stored").isNotNull(), concat_ws(",", *diffs))
        outcome = (
            when(col("stored").isNull(), UNSEEN)
            .when(col("stored.id") != col("id"), MOVED)
            .when(changed_fields != "", REFRESHED)
            .otherwise(CURRENT)
        )
        entries = materialise(
            entries.withColumns({"outcome": outcome, "changed_fields": changed_fields})
        )
        stale = entries.filter(col("outcome").isin(REFRESHED, MOVED))
        if (affected := StationDays.of(stale)).size:
            # Reset the digest of moved entries: it describes the deleted record, not the new target.
            sent_cols = {
                "sent_digest": when(col("outcome") == REFRESHED, col("sent_digest"))
            }
            self._replace(
                stale.withColumns(
                    {name: col("stored")[name] for name in unsynced} | sent_cols
                ),
                affected,
            )
        return entries.selectExpr(
            *DAY_KEY,
            "coalesce(stored.id, id) AS record_id",
            "outcome",
            "changed_fields",
        )

    def _replace(self, entries: DataFrame, affected: StationDays) -> None:
        retained = lookup_join(self.read(affected.days), affected.keys, DAY_KEY, "anti")
        self._table.replace_days(
            union_all([entries, retained]).select(self._schema.names), affected.days
        )


def get_pending_records(queues: Iterable[UpdateQueue], stored_table: str) -> DataFrame:
    """Return one merged row per ``stored_table`` record with pending entries, with their last ``source`` and ``loaded_at``.

    Each source supplies the fields that it syncs, even if its entry was already sent. If two sources sync the same
    field, a pending entry takes precedence, then the later source in the nightly order. All other fields keep the values
    that were stored when the latest pending load was compared.
    """
    by_source = {
        queue.source: queue.read()
        for queue in queues
        if queue.source.stored_table == stored_table
    }
    ranked = {
        source: df.withColumn("turn", lit(SOURCES.index(source)))
        for source, df in by_source.items()
    }
    entries = (
        union_with_label("source", ranked)
        .filter(col("state") != WITHDRAWN)
        .withColumn("due", col("state") == WAITING)
    )

    def merge_column(column: str) -> Column:
        is_owner = col("source").isin(
            [source.name for source in by_source if column in source.fields.values()]
        )
        priority = struct(
            is_owner, "due", when(is_owner, col("turn")), "loaded_at", "turn"
        )
        return max_by(column, priority).alias(column)

    columns = [name for name in record_schema(stored_table).names if name != "id"]
    lineage = expr("max_by(source, (due, turn)) AS source"), expr(
        "max(loaded_at) FILTER (WHERE due) AS loaded_at"
    )
    affected = entries.join(entries.filter("due").select("id"), "id", "semi")
    return affected.groupBy("id").agg(*map(merge_column, columns), *lineage)


def record_schema(stored_table: str) -> StructType:
    """Return the schema of an update record."""
    fields = [
        field for field in TABLES[stored_table] if field.name not in ("id", "station")
    ]
    return StructType(
        [*struct_of(id=LONG, station_id=STRING, location_name=STRING), *fields]
    )


def latest_load_time(source: Source) -> Column:
    """Return the latest load time among the observations that make up a daily row."""
    return array_max(array(*source.load_times))


def _get_latest_rows(classified: DataFrame, source: Source) -> DataFrame:
    df = classified.select(
        *DAY_KEY, *source.load_times, *source.fields, "op", "record_id"
    )
    return last_per_key(df, DAY_KEY, source.load_times).withColumn(
        "loaded_at", latest_load_time(source)
    )


def _build_pending_entries(
    latest: DataFrame, updates: DataFrame, source: Source
) -> DataFrame:
    """Build one pending entry per id. Its updates differ only in the source's fields, which come from the latest row."""
    passthrough = {"id": "record_id", "obs_day": "obs_day", "loaded_at": "loaded_at"}
    values = to_service_columns(
        latest.filter("record_id IS NOT NULL"), source, **passthrough
    )
    records = first_per_key(updates.drop(*source.fields.values()), ["id"], [])
    return (
        avoid_broadcast_unless_small(records)
        .join(values, "id")
        .withColumn("state", lit(WAITING))
    )


def _select_target_records(
    records: DataFrame, entries: DataFrame, columns: list[str]
) -> DataFrame:
    """Select each station-day's target record as ``stored``: the entry's own record, or else the lowest id.

    Partial aggregation means that each task shuffles only one record per station-day.
    """
    flagged = lookup_join(
        records, entries.selectExpr(*DAY_KEY, "id", "true AS is_own"), [*DAY_KEY, "id"]
    )
    target = min_by(struct(columns), struct(col("is_own").isNull(), "id"))
    return flagged.filter("id IS NOT NULL").groupBy(DAY_KEY).agg(target.alias("stored"))


def _reconcile_existing_entries(
    existing: DataFrame, latest: DataFrame, source: Source
) -> DataFrame:
    """Reconcile existing entries for station-days that need no update according to this run's snapshot.

    If the sent values differ from the latest ones, the snapshot may simply be stale, so the latest must still be sent.
    """
    fields = list(source.fields.values())
    passthrough = {name: name for name in (*DAY_KEY, "op", "record_id")}
    mapped = to_service_columns(latest, source, **passthrough, newest_load="loaded_at")
    joined = lookup_join(
        existing,
        mapped.select(*passthrough, "newest_load", struct(fields).alias("newest")),
        DAY_KEY,
    )
    use_latest = col("op").eqNullSafe(UNCHANGED) & col("sent_digest").isNotNull()
    values = {
        name: when(use_latest, col("newest")[name]).otherwise(col(name))
        for name in fields
    }
    state = (
        when(~use_latest, WITHDRAWN)
        .when(row_digest(fields) == col("sent_digest"), SENT)
        .otherwise(WAITING)
    )
    changes = {"state": state, "loaded_at": greatest("loaded_at", "newest_load")}
    return (
        joined.filter("record_id IS NULL")
        .withColumns(values)
        .withColumns(changes)
        .select(existing.columns)
    )
