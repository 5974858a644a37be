"""Upsert daily rows into a stored table, for teams that maintain their own copy.

The target table is in the output directory, has the same name as the input table, and is initialised from it. It is
partitioned by month, so later merges rewrite only the partitions in their date range. Each upsert job returns the full
table with an ``op`` column showing whether this merge 'added', 'updated' or 'kept' the record.

Each change to the table has a batch id. Before committing, it writes the affected records to an undo log at
``merges/<table>/<batch id>`` so that it can be rolled back.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from obsync.functions.dates import day_span, parse_date_prefix
from obsync.operators.changes import (
    RECORD_KEY,
    classify_days,
    clean_incoming,
    read_incoming_rows,
    merge_records,
)
from obsync.operators.cleaning import nan_to_null
from obsync.operators.keyed import last_per_key, lookup_join, union_all
from obsync.operators.reshape import latest_gauge_days, long_to_wide
from obsync.operators.stored import DERIVED_COLUMNS, with_record_keys
from obsync.runs import DEFAULT_RUN, DayRange, Run
from obsync.schemas import (
    ADD,
    DAY_KEY,
    LOGGER_MEASURES,
    TABLES,
    UNCHANGED,
    UPDATE,
    WATER_FIELDS,
)
from obsync.sinks.scratch import materialise
from obsync.sinks.tables import DatePartitionedTable, Table
from obsync.sinks.workspace import Workspace
from obsync.sources.tables import InputTables
from obsync.specs import CLIMATE, GAUGE, LOGGER, Source, Tables

log = logging.getLogger(__name__)

REMOVED = "removed"
RESTORED = "restored"
CONFLICT = "conflict"


def upsert_logger_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Merge the greatest daily value of each logger measure into the surface-water table."""
    tables = InputTables(spark, data_dir)
    (readings,) = LOGGER.observations(tables, run.days)
    incoming = clean_incoming(
        long_to_wide(readings, DAY_KEY, LOGGER_MEASURES),
        LOGGER.stations(tables),
        LOGGER,
    )
    return upsert_records(incoming, tables, LOGGER, Workspace(spark, out_dir), run)


def upsert_climate_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Upsert the latest version of each climate station-day into the climate table."""
    tables = InputTables(spark, data_dir)
    versions = read_incoming_rows(tables, CLIMATE, run.days).select(
        *DAY_KEY, "loaded_at", *CLIMATE.fields
    )
    incoming = last_per_key(versions, DAY_KEY, ["loaded_at"])
    return upsert_records(incoming, tables, CLIMATE, Workspace(spark, out_dir), run)


def upsert_gauge_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Merge the newest flow, level and publication mark of each gauge day into the surface-water table."""
    tables = InputTables(spark, data_dir)
    incoming = clean_incoming(
        latest_gauge_days(*GAUGE.observations(tables, run.days)),
        GAUGE.stations(tables),
        GAUGE,
    )
    return upsert_records(incoming, tables, GAUGE, Workspace(spark, out_dir), run)


def roll_back_logger_merge(spark: SparkSession, out_dir: str) -> DataFrame:
    """Undo the latest logger merge that changed the surface-water table, without losing what later merges wrote.

    A record that it added is 'removed', and one that it updated is 'restored'. One that a later merge has changed again
    is a 'conflict', and stays as it is. Returns these records as they are afterwards. Undoing again changes nothing.
    """
    report = roll_back(LOGGER, Workspace(spark, out_dir))
    if conflict_count := report.filter(col("action") == CONFLICT).count():
        log.warning(
            "%d records were changed again after the logger merge, and stay as they are",
            conflict_count,
        )
    return nan_to_null(report.select(*RECORD_KEY, "action", *WATER_FIELDS, "published"))


def upsert_records(
    incoming: DataFrame, tables: Tables, source: Source, out: Workspace, run: Run
) -> DataFrame:
    """Upsert cleaned rows for the run's date range, one per station-day, into the source's stored table."""
    target = _target_table(out, source)
    stored = (
        target.read_days(run.days) if target.exists() else tables[source.stored_table]
    )
    records = with_record_keys(stored, run.days)
    # Incoming rows are unique per key, so only the stored side can cause skew.
    classified = classify_days(incoming, records, source, made_from=[records])
    changes = materialise(classified.filter(col("op") != UNCHANGED))
    merged = merge_records(records, changes, source)
    batch_id = target.last_batch + 1
    _undo_log_table(out, source, batch_id).replace(
        _with_old_values(changes, records, source)
    )
    if target.exists():
        target.replace_days(merged, run.days, batch_id)
    else:
        target.append(
            union_all(
                [merged, stored.filter(~run.days.covers(parse_date_prefix("datetime")))]
            ),
            batch_id,
        )

    fields = [
        name
        for name in TABLES[source.stored_table].names
        if name not in ("id", "station", "datetime")
    ]
    # Records outside the date range may have a stale op from an earlier merge.
    op = when(run.days.covers("obs_day"), col("op")).otherwise("kept")
    return nan_to_null(
        with_record_keys(target.read()).select("id", *DAY_KEY, *fields, op.alias("op"))
    )


def roll_back(source: Source, out: Workspace) -> DataFrame:
    """Roll back a source's latest non-empty merge. Returns its records after the rollback, with their ``action``."""
    target = _target_table(out, source)
    later_keys = []
    for batch_id in range(target.last_batch, -1, -1):
        undo_log = _undo_log_table(out, source, batch_id).read()
        made_by = undo_log.select("made_by").first()
        if made_by and made_by[0] == f"undo of {source}":
            return undo_log
        if made_by and made_by[0] == source.name:
            return _revert_change(undo_log, later_keys, source, out)
        later_keys.append(undo_log.select(RECORD_KEY))
    if not target.exists():
        raise FileNotFoundError(
            f"nothing has been merged into {out.path(source.stored_table)}"
        )
    return (
        with_record_keys(target.read())
        .withColumn("action", lit(RESTORED))
        .filter("false")
    )


def _revert_change(
    undo_log: DataFrame, later_keys: list[DataFrame], source: Source, out: Workspace
) -> DataFrame:
    target = _target_table(out, source)
    days = DayRange(*undo_log.agg(*day_span()).first())
    action = when(col("old").isNull(), REMOVED).otherwise(RESTORED)
    if later_keys:
        undo_log = lookup_join(
            undo_log,
            union_all(later_keys).distinct().withColumn("changed_again", lit(True)),
            RECORD_KEY,
        )
        action = when(col("changed_again"), CONFLICT).otherwise(action)
    actions = undo_log.select(*RECORD_KEY, "old", action.alias("action"))

    old_values = {
        "op": lit("kept"),
        **{name: col(f"old.{name}") for name in source.fields.values()},
    }
    restore_exprs = {
        name: when(col("action") == RESTORED, old).otherwise(col(name))
        for name, old in old_values.items()
    }
    records = lookup_join(
        with_record_keys(target.read_days(days)), actions, RECORD_KEY
    ).withColumns(restore_exprs)
    records = materialise(
        records.filter(~col("action").eqNullSafe(REMOVED)).drop("old")
    )

    batch_id = target.last_batch + 1
    report = lookup_join(
        actions.drop("old"),
        records.filter("action IS NOT NULL").drop("action"),
        RECORD_KEY,
    )
    report = _undo_log_table(out, source, batch_id).replace(
        report.withColumn("made_by", lit(f"undo of {source}"))
    )
    target.replace_days(records.drop("action", *DERIVED_COLUMNS), days, batch_id)
    return report


def _target_table(out: Workspace, source: Source) -> DatePartitionedTable:
    return DatePartitionedTable(
        out.spark, out.path(source.stored_table), parse_date_prefix("datetime")
    )


def _undo_log_table(out: Workspace, source: Source, batch_id: int) -> Table:
    """Return the undo log table for a batch.

    The log is valid only once the target table has committed ``batch_id``. Until then, the next attempt overwrites it.
    """
    return out.table("merges", source.stored_table, f"{batch_id:06d}")


def _with_old_values(
    changes: DataFrame, records: DataFrame, source: Source
) -> DataFrame:
    """Return the record keys affected by a merge, with their previous values in ``old`` (null for inserts)."""
    added, updated = (
        changes.filter(col("op") == op).selectExpr(*DAY_KEY, "record_id AS id")
        for op in (ADD, UPDATE)
    )
    old_values = records.select(
        *RECORD_KEY, struct(*source.fields.values()).alias("old")
    )
    return union_all(
        [lookup_join(old_values, updated, RECORD_KEY, "semi"), added]
    ).withColumn("made_by", lit(source.name))
