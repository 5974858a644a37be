"""Reconcile deliveries with the service, restage lost days, and queue updates for changed days.

A delivered day is never added twice, so a day lost by the service would otherwise be missing permanently. These jobs
compare delivered rows with a snapshot of the stored tables, which must cover the run's date range for the listed
stations. Older days are also checked if they are in ``ranges``, which must be the list used to fetch the snapshot.

A snapshot may predate an upload, and timestamps are not trusted to order them. A day is therefore only marked 'awaited'
the first time it is missing, and becomes 'lost' if it is also missing from a snapshot fetched after that check.
Snapshots are identified by their files, so never reconcile against a copy of a snapshot that has already been used.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from obsync.functions.dates import day_span
from obsync.operators.bloom import might_be_among
from obsync.operators.changes import build_updates
from obsync.operators.keyed import union_with_label, lookup_join
from obsync.operators.station_days import Coverage, StationDays, collect_days
from obsync.operators.stations import keep_known_stations
from obsync.operators.stored import normalise_records, with_record_keys
from obsync.runs import ALL_DAYS, DEFAULT_RUN, Days, Run
from obsync.schemas import ADD, DAY_KEY
from obsync.session import map_concurrently
from obsync.sinks.delivery import Delivery, from_upload_layout
from obsync.sinks.scratch import materialise, materialise_with_metric
from obsync.sinks.staging import StagingArea
from obsync.sinks.tables import DatePartitionedTable
from obsync.sinks.update_queue import UpdateQueue
from obsync.sinks.workspace import Workspace
from obsync.sources.ranges import Scope
from obsync.sources.tables import InputTables
from obsync.specs import OBSERVATION_TABLES, SOURCES, Source

log = logging.getLogger(__name__)

CONFIRMED = (
    "confirmed"  # Every delivered row has a one-to-one match with a stored record.
)
DOUBLED = "doubled"  # Every row is matched, but some have duplicate records, e.g. from an upload ingested twice.
ALTERED = "altered"  # The day has records, but some rows are unmatched: it was updated later or partially ingested.
AWAITED = "awaited"  # The day has no records, but the snapshot may predate the upload.
LOST = "lost"  # The day is also missing from a second snapshot.

QUEUED = "queued"  # The day changed after its upload, and its update is queued for the next push.
SETTLED = "settled"  # The day changed, but the service already has its latest row.


def confirm_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    run: Run = DEFAULT_RUN,
    destination: str = "delivery",
    ranges: str | None = None,
) -> DataFrame:
    """Classify each delivered station-day in the run as confirmed, doubled, altered, awaited or lost.

    Rows and records are matched one-to-one on the values the sync compares, regardless of record owner. Each day
    reports ``delivered_rows``, ``stored_records``, ``matched_rows`` and ``extra_copies`` (duplicates of delivered rows).
    Results are written to ``<destination>/<source>/receipts``. Use the destination 'uploaded' to check a push.
    """
    tables = InputTables(spark, data_dir)
    out = Workspace(spark, out_dir)
    scope = Scope(spark, run, ranges)
    results = map_concurrently(
        spark,
        SOURCES,
        lambda source: _confirm_source_deliveries(
            tables, source, out, scope.of(source), destination
        ),
    )
    return union_with_label("source", results).drop("missed_in")


def restage_lost_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    run: Run = DEFAULT_RUN,
    destination: str = "delivery",
    ranges: str | None = None,
) -> DataFrame:
    """Reconcile the run's deliveries and restage lost days for the next delivery.

    Rows are restaged as originally delivered, unless a pending file already holds a newer version of the day. The days
    are then no longer marked as delivered. Returns lost day and row counts per station. The job is idempotent, and an
    interruption neither loses nor duplicates data; at worst, the days are 'awaited' for one more snapshot.
    """
    tables = InputTables(spark, data_dir)
    out = Workspace(spark, out_dir)
    scope = Scope(spark, run, ranges)

    def restage_source(source: Source) -> DataFrame:
        coverage = scope.of(source)
        lost_days = _confirm_source_deliveries(
            tables, source, out, coverage, destination
        ).filter(col("state") == LOST)
        if not lost_days.isEmpty():
            delivery = Delivery(out, source, destination)
            receipts_table = receipts(out, source, destination)
            lost_keys = lost_days.select(DAY_KEY)
            days = coverage.days
            _restage(lost_keys, days, delivery, source, out, run)
            # Delete receipts before withdrawing rows, or the same snapshot could mark a re-uploaded day as lost.
            receipts_table.replace_days(
                lookup_join(receipts_table.read_days(days), lost_keys, DAY_KEY, "anti"),
                days,
            )
            delivery.withdraw(lost_keys, days)
        count_exprs = count("*").alias("lost_days"), F.sum("delivered_rows").alias(
            "lost_rows"
        )
        return lost_days.groupBy("station_id").agg(*count_exprs, *day_span())

    return union_with_label("source", map_concurrently(spark, SOURCES, restage_source))


def update_changed_days(
    spark: SparkSession, data_dir: str, out_dir: str, destination: str = "delivery"
) -> DataFrame:
    """Queue updates for days that changed after upload but before their records appeared in a snapshot.

    Delivery does not add these days again, and the sync that staged them had no record to update. Later syncs skip them
    unless they are in the nightly range or receive another load. This job compares only those days, regardless of age,
    with the snapshot in ``data_dir``. Each is reported as 'queued' (with its ``record_id``), 'settled', or 'awaited'
    (its record or source rows are missing from the tables). Only 'awaited' days are checked again.
    """
    tables = InputTables(spark, data_dir, OBSERVATION_TABLES)
    out = Workspace(spark, out_dir)

    def queue_updates(source: Source) -> DataFrame:
        delivery = Delivery(out, source, destination)
        queue = UpdateQueue(out, source)
        changed_days = StationDays.of(delivery.changed_days())
        classified, records = changed_days.classify(tables, source)
        compared_days = StationDays.of(
            classified.filter(col("op") != ADD).select(DAY_KEY).distinct()
        )
        queue.enter(
            classified, build_updates(classified, records, source), compared_days
        )
        queued = compared_days.select(queue.waiting()).selectExpr(
            *DAY_KEY, "id AS record_id"
        )
        state = (
            when(col("record_id").isNotNull(), QUEUED)
            .when(col("compared"), SETTLED)
            .otherwise(AWAITED)
        )
        days = lookup_join(
            delivery.changed_days(),
            compared_days.keys.withColumn("compared", lit(True)),
            DAY_KEY,
        )
        if compared_days.size:
            delivery.settle(compared_days.keys)
        return lookup_join(days, queued, DAY_KEY).select(
            *DAY_KEY, state.alias("state"), "record_id"
        )

    return union_with_label("source", map_concurrently(spark, SOURCES, queue_updates))


def receipts(
    out: Workspace, source: Source, destination: str = "delivery"
) -> DatePartitionedTable:
    """Return the table holding the latest reconciliation result for each delivered station-day.

    ``missed_in`` identifies the first snapshot from which the day was missing.
    """
    return DatePartitionedTable(
        out.spark, out.path(destination, source.name, "receipts"), col("obs_day")
    )


def unconfirmed_days(
    out: Workspace, source: Source, destination: str = "delivery"
) -> DataFrame:
    """Return delivered station-days, of any age, that have not appeared in a snapshot since their last upload."""
    sent = from_upload_layout(
        Delivery(out, source, destination).sent_on(ALL_DAYS), source
    )
    uploads = sent.groupBy(DAY_KEY).agg(count("*").alias("delivered_rows"))
    if (receipts_table := receipts(out, source, destination)).exists():
        received = receipts_table.read().filter(~col("state").isin(AWAITED, LOST))
        uploads = uploads.join(received, uploads.columns, "anti")
    return uploads.select(DAY_KEY)


def _confirm_source_deliveries(
    tables: InputTables,
    source: Source,
    out: Workspace,
    coverage: Coverage,
    destination: str,
) -> DataFrame:
    days = coverage.days
    sent = coverage.select(
        from_upload_layout(Delivery(out, source, destination).sent_on(days), source)
    )
    sent, sent_count = materialise_with_metric(
        keep_known_stations(sent, source.stations(tables), source), count("*")
    )
    # The aggregation groups rows with records anyway, so dropping Bloom filter false positives needs no extra join.
    records = with_record_keys(tables[source.stored_table], collect_days(sent))
    records = records.filter(might_be_among(sent.select(DAY_KEY), sent_count, DAY_KEY))
    counts = _matched_by_day(
        sent, normalise_records(records, source.fields), list(source.fields)
    )
    counts = counts.filter("delivered_rows > 0")

    receipts_table = receipts(out, source, destination)
    snapshot_id = tables.edition(source.stored_table)
    if receipts_table.exists():
        # A missing day whose row count has since grown was uploaded again, so it resets to 'awaited'.
        join_keys = [*DAY_KEY, "delivered_rows"]
        counts = lookup_join(
            counts,
            receipts_table.read_days(days).select(*join_keys, "missed_in").dropna(),
            join_keys,
        )
    else:
        counts = counts.withColumn("missed_in", lit(snapshot_id))
    is_missing = col("stored_records") == 0
    missed_in = coalesce("missed_in", lit(snapshot_id))
    state = (
        when(is_missing, when(missed_in == snapshot_id, AWAITED).otherwise(LOST))
        .when(expr("matched_rows < delivered_rows"), ALTERED)
        .when(expr("extra_copies > 0"), DOUBLED)
        .otherwise(CONFIRMED)
    )
    receipt_rows = counts.withColumns(
        {"state": state, "missed_in": when(is_missing, missed_in)}
    )
    if coverage.further and receipts_table.exists():
        receipt_rows = receipt_rows.unionByName(
            coverage.others(receipts_table.read_days(days))
        )
    receipts_table.replace_days(receipt_rows, days)
    results = coverage.select(receipts_table.read_days(days))
    if lost_count := results.filter(col("state") == LOST).count():
        log.warning("the service has lost %d delivered %s days", lost_count, source)
    return results


def _matched_by_day(sent: DataFrame, stored: DataFrame, values: list[str]) -> DataFrame:
    """Count delivered, stored, matched and duplicate rows per station-day.

    Identical rows are counted rather than joined, so partial aggregation collapses them before the shuffle and the
    distinct versions of a skewed day are spread across partitions.
    """
    sides = {"sent": sent, "stored": stored}
    unioned = union_with_label(
        "side", {side: df.select(*DAY_KEY, *values) for side, df in sides.items()}
    )
    counts = unioned.groupBy(*DAY_KEY, *values).agg(
        *[count_if(col("side") == side).alias(side) for side in sides]
    )
    return counts.groupBy(DAY_KEY).agg(
        expr("sum(sent) AS delivered_rows"),
        expr("sum(stored) AS stored_records"),
        expr("sum(least(sent, stored)) AS matched_rows"),
        expr("sum(if(sent > 0, greatest(stored - sent, 0), 0)) AS extra_copies"),
    )


def _restage(
    lost_keys: DataFrame,
    days: Days,
    delivery: Delivery,
    source: Source,
    out: Workspace,
    run: Run,
) -> None:
    for area in delivery.waiting:
        lost_keys = lost_keys.join(area.ledger(), DAY_KEY, "anti")
    lost_rows = lookup_join(
        from_upload_layout(delivery.sent_on(days), source), lost_keys, DAY_KEY, "semi"
    )
    lost_rows, row_count = materialise_with_metric(lost_rows, count("*"))
    if row_count:
        # Always use a new label, since an earlier attempt's files may hold the only remaining copy of their rows.
        attempts = sum(
            "_resend-" in area.label
            for area in StagingArea.of_all_runs(out, source, run.run_date)
        )
        StagingArea(out, source, run, f"resend-{attempts + 1}").stage(lost_rows)
