"""Determine, per station-day and across all runs, which staged rows are pending delivery.

Multiple runs may stage the same station-day before the service has it. The run ledgers identify the latest file that
contains it, even if that file is truncated or missing. The station-day is either delivered from that file or held
until the file is valid. Once delivered, it is never sent again from another file.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    when,
    zeroifnull,
)

from obsync.functions.digests import multiset_digest
from obsync.operators.bloom import might_be_among
from obsync.operators.changes import to_service_columns, new_record_defaults
from obsync.operators.cleaning import blank_to_null, missing_to_empty
from obsync.operators.keyed import last_per_key, lookup_join, union_all
from obsync.operators.station_days import collect_days
from obsync.runs import Days
from obsync.schemas import DATE, DAY_KEY, STRING, struct_of
from obsync.sinks.files import Files
from obsync.sinks.scratch import materialise, avoid_broadcast_unless_small
from obsync.sinks.staging import (
    StagingArea,
    station_folder_name,
    staged_digest,
    staged_schema,
    staging_label,
)
from obsync.sinks.tables import DatePartitionedTable, empty_dataframe
from obsync.sinks.workspace import Workspace
from obsync.specs import Source

log = logging.getLogger(__name__)

# Delivery outcomes for a station-day, based on the latest pending file that contains it.
NEW = "new"  # No rows have been delivered yet; send all of them.
GROWN = "grown"  # The file was restaged with all delivered rows plus new ones; send only the new ones.
SENT = "sent"  # Identical rows, or rows from a later file, have already been delivered.
CHANGED = "changed"  # Different rows were delivered. Resending would duplicate the day, so it needs an update.
HELD = "held"  # The file is corrupt or missing.

# Identify a file by run sequence number (``turn``) and station folder, which works even if none of its lines parse.
_FILE = ["turn", "run_date", "folder"]
_UPLOADED_DAY = ["station_id", "datetime"]

# A Bloom filter that removes fewer station-days than this costs more than shuffling them.
_DAYS_WORTH_A_SCREEN = 100_000


class Delivery:
    """Tracks delivery of a source's staged files to one destination, with state stored in ``<destination>/<source>``.

    ``rows`` holds all delivered rows in the upload layout. For the latest attempt, ``failed_files`` lists the invalid
    files and ``days`` the ``outcome`` of each station-day. Changed days accumulate across attempts until resolved.
    """

    def __init__(
        self, out: Workspace, source: Source, destination: str = "delivery"
    ) -> None:
        self._out = out
        self._source = source
        self._files = Files(out.spark, out.path(destination, source.name))
        self.rows = delivered_rows(out, source, destination)
        self.failed_files = out.table(destination, source.name, "failed_files")
        self.days = out.table(destination, source.name, "days")
        self._changed = out.table(destination, source.name, "changed_days")
        finished_runs = set(self._files.names("finished"))
        areas = StagingArea.of_all_runs(out, source)
        self.waiting = [area for area in areas if area.name not in finished_runs]
        self._labels = (
            [area.label for area in areas[areas.index(self.waiting[0]) :]]
            if self.waiting
            else []
        )

    def due_rows(self) -> DataFrame:
        """Return the rows to deliver now in the upload layout, and report invalid files and changed days."""
        if not self.waiting:
            return self._nothing()
        lines_df = materialise(union_all(map(self._lines, self.waiting)))
        ledger_df = union_all(map(self._ledger, self.waiting))
        failed_df = self.failed_files.replace(
            _damaged_files(lines_df, ledger_df, self._source)
        )
        if failed_count := failed_df.count():
            log.warning(
                "%d staged %s files are damaged and stay staged",
                failed_count,
                self._source.name,
            )

        staged_df = to_upload_layout(lines_df.filter("NOT is_header"), self._source)
        sent_df = self.sent_alongside(ledger_df, "obs_day")
        latest_df = (
            last_per_key(ledger_df, DAY_KEY, ["turn"])
            if len(self.waiting) > 1
            else ledger_df
        )
        outcomes_df = self.days.replace(
            self._outcomes(latest_df, failed_df.filter(lit(failed_count > 0)), sent_df)
        )
        outcome_counts = dict(outcomes_df.groupBy("outcome").count().collect())
        if GROWN in outcome_counts:
            outcomes_df = self.days.replace(
                _verify_sent_rows_retained(outcomes_df, sent_df, staged_df)
            )
            outcome_counts = dict(outcomes_df.groupBy("outcome").count().collect())
        if CHANGED in outcome_counts:
            log.warning(
                "%d %s days have changed since they went out, and need updates",
                outcome_counts[CHANGED],
                self._source,
            )
            changed_df = outcomes_df.filter(col("outcome") == CHANGED).select(
                _UPLOADED_DAY
            )
            self._changed.replace(self.changed_days().union(changed_df).distinct())

        # Fast path for most nightly runs: every staged row is new, so no join is needed.
        if (
            len(self.waiting) == 1
            and not failed_count
            and outcome_counts.keys() <= {NEW}
        ):
            return staged_df
        pending_df = _of_days(
            _prefilter_new_rows(staged_df, outcomes_df, outcome_counts),
            outcomes_df,
            NEW,
        )
        if GROWN in outcome_counts:
            pending_df = pending_df.union(
                _of_days(staged_df, outcomes_df, GROWN).exceptAll(
                    _of_days(sent_df, outcomes_df, GROWN)
                )
            )
        return pending_df

    def finish(self) -> None:
        """Mark pending runs as finished. Call this once all due rows are in ``rows``.

        A run stays pending if it or any later run has an invalid file.
        """
        if self.waiting:
            (last_failed_seq,) = self.failed_files.read().agg(F.max("turn")).first()
            for area in self.waiting:
                if self._turn(area) > (last_failed_seq or 0):
                    self._files.publish("finished", area.name)

    def sent_on(self, days: Days) -> DataFrame:
        """Return the delivered rows for the given observation dates."""
        return self.rows.read_days(days) if self.rows.paths() else self._nothing()

    def sent_alongside(self, rows: DataFrame, day: str = "datetime") -> DataFrame:
        """Return the delivered rows of all stations for the dates present in ``rows``."""
        return (
            self.sent_on(collect_days(rows, day))
            if self.rows.paths()
            else self._nothing()
        )

    def withdraw(self, keys: DataFrame, days: Days) -> None:
        """Delete the delivery records for ``keys`` within ``days``, so the next file containing them resends them."""
        remaining_df = lookup_join(
            self.sent_on(days),
            keys.withColumnRenamed("obs_day", "datetime"),
            _UPLOADED_DAY,
            "anti",
        )
        self.rows.replace_days(remaining_df, days)

    def changed_days(self) -> DataFrame:
        """Return the unresolved station-days that were restaged with different rows after delivery."""
        return self._changed.read_or_empty(struct_of(station_id=STRING, obs_day=DATE))

    def settle(self, keys: DataFrame) -> None:
        """Mark the given station-days as resolved by removing them from ``changed_days``."""
        self._changed.replace(
            lookup_join(self.changed_days(), keys.select(DAY_KEY), DAY_KEY, "anti")
        )

    def _nothing(self) -> DataFrame:
        empty_df = empty_dataframe(
            self._out.spark, staged_schema(self._source).add("file_label", STRING)
        )
        return to_upload_layout(empty_df, self._source)

    def _turn(self, area: StagingArea) -> int:
        return self._labels.index(area.label) + 1

    def _of_file(self, area: StagingArea, folder: Column) -> dict[str, Column]:
        return {
            "turn": lit(self._turn(area)),
            "run_date": lit(area.run.run_date),
            "folder": folder,
        }

    def _lines(self, area: StagingArea) -> DataFrame:
        return area.lines_by_folder().withColumns(self._of_file(area, col("folder")))

    def _ledger(self, area: StagingArea) -> DataFrame:
        return area.ledger().withColumns(
            self._of_file(area, station_folder_name(col("station_id")))
        )

    def _outcomes(
        self, latest_df: DataFrame, failed: DataFrame, sent: DataFrame
    ) -> DataFrame:
        """Assign a delivery outcome to each station-day.

        Delivered counts and digests are aggregated directly from ``rows``, so a crash cannot leave them out of sync.
        """
        sent_stats_df = sent.groupBy(
            "station_id", col("datetime").alias("obs_day")
        ).agg(
            F.max(array_position(lit(self._labels), staging_label())).alias(
                "sent_in_turn"
            ),
            count("*").alias("sent_rows"),
            multiset_digest(uploaded_digest(self._source)).alias("sent_digest"),
        )
        failed_keys_df = failed.select(*_FILE, lit(True).alias("is_damaged"))
        outcome = (
            when(
                expr(
                    "sent_in_turn > turn OR (sent_rows = row_count AND sent_digest = digest)"
                ),
                SENT,
            )
            .when(col("is_damaged"), HELD)
            .when(expr("sent_rows IS NULL"), NEW)
            .when(expr("sent_in_turn = turn AND sent_rows < row_count"), GROWN)
            .otherwise(CHANGED)
        )
        # Delivered keys are never null and are unique here, so a plain join can reuse the aggregation's shuffle.
        joined_df = (
            lookup_join(latest_df, failed_keys_df, _FILE)
            .join(sent_stats_df, DAY_KEY, "left")
            .withColumnRenamed("obs_day", "datetime")
        )
        sent_count = zeroifnull("sent_rows").alias("sent_rows")
        return joined_df.select(
            "file_label",
            *_UPLOADED_DAY,
            "row_count",
            sent_count,
            outcome.alias("outcome"),
        )


def delivered_rows(
    out: Workspace, source: Source, destination: str = "delivery"
) -> DatePartitionedTable:
    """Return the table of all rows delivered from a source to a destination, in the upload layout."""
    return DatePartitionedTable(
        out.spark, out.path(destination, source.name, "rows"), col("datetime")
    )


def upload_columns(source: Source) -> dict[str, str]:
    """Map each upload field, in order, to its staged column."""
    return {
        **source.leading_fields,
        **{field: column for column, field in source.fields.items()},
    }


def to_upload_layout(staged_df: DataFrame, source: Source) -> DataFrame:
    """Rename staged columns to service field names and add the constant defaults for new records."""
    filled_df = missing_to_empty(
        staged_df, ["station_name"] if source.sends_names else []
    )
    renamed_df = to_service_columns(
        filled_df, source, file_label="file_label", **source.leading_fields
    )
    return renamed_df.withColumns(
        {name: lit(value) for name, value in new_record_defaults(source).items()}
    )


def from_upload_layout(uploaded_df: DataFrame, source: Source) -> DataFrame:
    """Restore the staged column names and convert blank flags back to null."""
    column_mapping = upload_columns(source)
    return blank_to_null(
        uploaded_df.select(*column_mapping).toDF(*column_mapping.values()),
        source.fields,
    )


def uploaded_digest(source: Source) -> Column:
    """Compute the ``staged_digest`` of a row in the upload layout."""
    return staged_digest(
        source, {column: field for field, column in upload_columns(source).items()}
    )


def _prefilter_new_rows(
    staged_df: DataFrame, days: DataFrame, outcome_counts: dict[str, int]
) -> DataFrame:
    """Prefilter staged rows to new station-days with a Bloom filter when worthwhile. False positives may remain.

    This helps because every run restages delivered days until they appear in a snapshot.
    """
    new_count = outcome_counts.get(NEW, 0)
    if sum(outcome_counts.values()) - new_count < max(new_count, _DAYS_WORTH_A_SCREEN):
        return staged_df
    return staged_df.filter(
        might_be_among(
            days.filter(col("outcome") == NEW).select(_UPLOADED_DAY),
            new_count,
            _UPLOADED_DAY,
        )
    )


def _of_days(rows: DataFrame, days: DataFrame, outcome: str) -> DataFrame:
    join_keys = ["file_label", *_UPLOADED_DAY]
    return lookup_join(
        rows,
        avoid_broadcast_unless_small(
            days.filter(col("outcome") == outcome).select(join_keys)
        ),
        join_keys,
        "semi",
    )


def _verify_sent_rows_retained(
    days: DataFrame, sent: DataFrame, staged_df: DataFrame
) -> DataFrame:
    """Reclassify a ``GROWN`` station-day as ``CHANGED`` if any of its delivered rows are no longer staged."""
    missing_df = _of_days(sent, days, GROWN).exceptAll(_of_days(staged_df, days, GROWN))
    flagged_df = lookup_join(
        days,
        missing_df.select(*_UPLOADED_DAY, lit(CHANGED).alias("instead")).distinct(),
        _UPLOADED_DAY,
    )
    return flagged_df.withColumn("outcome", coalesce("instead", "outcome")).drop(
        "instead"
    )


def _damaged_files(lines: DataFrame, ledger: DataFrame, source: Source) -> DataFrame:
    """Find files that are missing, lack a header, contain malformed lines, or do not match the ledger."""
    # min() on strings forces a sort-based aggregation, so pre-aggregate each file's valid lines into one row.
    line_groups = lines.groupBy(*_FILE, "file_path", "is_header", "bad_text")
    line_groups = line_groups.agg(
        count("*").alias("lines"),
        multiset_digest(staged_digest(source)).alias("digest"),
    )
    actual_stats = line_groups.groupBy(*_FILE).agg(
        F.min("file_path").alias("file_path"),
        bool_or("is_header").alias("has_header"),
        expr("sum(if(is_header, 0, lines)) AS rows_found"),
        multiset_digest(when(~col("is_header"), col("digest"))).alias("digest_found"),
        expr("sum(if(bad_text IS NULL, 0, lines)) AS bad_lines"),
        F.min("bad_text").alias("example"),
    )
    expected_stats = ledger.groupBy("turn", "run_date", "station_id", "file_label")
    expected_stats = expected_stats.agg(
        F.sum("row_count").alias("row_count"), multiset_digest("digest").alias("digest")
    )
    # Derive the folder once per file: a backfill file holds a full history of days, all in the same folder.
    expected_stats = expected_stats.withColumn(
        "folder", station_folder_name(col("station_id"))
    )
    is_valid = expr(
        "(has_header AND bad_lines = 0 AND rows_found = row_count AND digest_found = digest) IS TRUE"
    )
    return actual_stats.join(expected_stats, _FILE, "full").filter(~is_valid)
