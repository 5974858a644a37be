"""Jobs that process raw files: daily logger CSV files and the service's saved JSON pages.

Jobs read the ``inbox_lines`` and ``service_pages`` tables in the data directory, or the raw files directly when
``csv_dir`` or ``pages_dir`` is given. Malformed input is written to ``quarantine`` in the output directory.
"""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    sort_array,
    zeroifnull,
)

from obsync.operators.chains import traverse_chains
from obsync.operators.changes import classify_days
from obsync.operators.cleaning import normalise_for_comparison
from obsync.operators.keyed import first_per_key
from obsync.operators.stations import keep_known_stations
from obsync.operators.stored import with_record_keys
from obsync.plans.observation_sync import write_changes
from obsync.runs import Run
from obsync.schemas import DAY_KEY, LOGGER_MEASURES, TABLES, WATER_FIELDS
from obsync.session import run_concurrently
from obsync.sinks.scratch import materialise
from obsync.sinks.workspace import Workspace
from obsync.sources import inbox, pages
from obsync.sources.tables import InputTables, read_or_empty, read_table
from obsync.specs import LOGGER

log = logging.getLogger(__name__)

DEFAULT_FILE_RUN = Run(date(2023, 11, 30))


def load_daily_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load valid CSV lines as typed rows for known loggers with a location, and quarantine malformed lines."""
    return LOGGER.with_own_id(
        _read_valid_lines(Workspace(spark, out_dir), data_dir, csv_dir)
    )


def validate_daily_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Report each CSV file's missing and extra columns, and its invalid line counts by reason."""
    lines = _lines(spark, data_dir, csv_dir)
    headers = inbox.parse_headers(lines)
    reasons = [inbox.BAD_SHAPE, inbox.BAD_DATE, inbox.BAD_NUMBER]
    counts = (
        inbox.parse_lines(lines, headers)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("data_lines"),
            *[count_if(col("reason") == reason).alias(reason) for reason in reasons],
            count_if(col("reason").isNull()).alias("good_lines"),
        )
    )
    expected_columns = lit(inbox.DECLARED_COLUMNS)
    actual_columns = coalesce("names", array())
    report = counts.join(headers, "file_name", "full").select(
        "file_name",
        array_join(
            sort_array(array_except(expected_columns, actual_columns)), ","
        ).alias("missing_columns"),
        array_join(
            sort_array(array_except(actual_columns, expected_columns)), ","
        ).alias("extra_columns"),
        *[
            zeroifnull(name).alias(name)
            for name in ("data_lines", *reasons, "good_lines")
        ],
    )
    report = report.withColumn(
        "is_valid", expr("missing_columns = '' AND good_lines = data_lines")
    )
    return Workspace(spark, out_dir).table("reports", "csv_validation").replace(report)


def read_saved_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pages_dir: str | None = None,
) -> DataFrame:
    """Flatten each URL's latest readable page into typed records, and quarantine unreadable pages."""
    records = with_record_keys(
        _read_saved_records(Workspace(spark, out_dir), data_dir, pages_dir)
    )
    return records.select(
        "page_url",
        "result_no",
        "id",
        "station_id",
        "location_name",
        "obs_day",
        *WATER_FIELDS,
        "published",
    )


def sync_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: Run = DEFAULT_FILE_RUN,
    csv_dir: str | None = None,
    pages_dir: str | None = None,
) -> DataFrame:
    """Run the logger sync on CSV lines against the records in saved pages, and write its changes.

    All valid lines are classified regardless of date; stored records are filtered to the run's widened date range.
    """
    out = Workspace(spark, out_dir)
    lines, saved_records = run_concurrently(
        spark,
        [
            partial(_read_valid_lines, out, data_dir, csv_dir),
            partial(_read_saved_records, out, data_dir, pages_dir),
        ],
    )
    records = with_record_keys(materialise(saved_records), run.days.widened())
    classified = classify_days(
        normalise_for_comparison(lines, LOGGER.fields), records, LOGGER
    )
    # A record can appear on multiple pages, so deduplicate before building updates.
    distinct_records = first_per_key(
        records, [*DAY_KEY, "id"], ["page_url", "result_no"]
    )
    decisions = write_changes(classified, distinct_records, LOGGER, out, run)
    return LOGGER.with_own_id(
        decisions.select(*inbox.LINE_KEY, *DAY_KEY, *LOGGER_MEASURES, "op", "record_id")
    )


def follow_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each request's saved ``next`` links and report whether its pagination is complete, broken or cyclic.

    The sync treats records on an unsaved page as missing and would insert duplicates of them.
    """
    saved_pages = read_table(spark, data_dir, "service_pages")
    links = pages.parse_pages(saved_pages).select(
        "page_id",
        "page_url",
        "is_readable",
        "next_url",
        array_size("results").cast("bigint").alias("weight"),
    )
    latest_links = pages.get_latest_readable_pages(
        materialise(links), "next_url", "weight"
    )
    chains = traverse_chains(
        starts=saved_pages.filter("first_page")
        .select(col("page_url").alias("node"))
        .distinct(),
        links=latest_links.toDF("node", "next", "weight"),
    )
    return chains.toDF("first_url", "outcome", "page_count", "record_count", "last_url")


def _lines(spark: SparkSession, data_dir: str, csv_dir: str | None) -> DataFrame:
    return (
        inbox.read_csv_lines(spark, csv_dir)
        if csv_dir
        else read_or_empty(spark, data_dir, "inbox_lines")
    )


def _read_valid_lines(out: Workspace, data_dir: str, csv_dir: str | None) -> DataFrame:
    lines = _lines(out.spark, data_dir, csv_dir)
    parsed = materialise(inbox.parse_lines(lines, inbox.parse_headers(lines)))
    _quarantine(inbox.get_rejected_lines(parsed), out, "lines")
    return keep_known_stations(
        inbox.good_lines(parsed),
        LOGGER.stations(InputTables(out.spark, data_dir)),
        LOGGER,
    )


def _read_saved_records(
    out: Workspace, data_dir: str, pages_dir: str | None
) -> DataFrame:
    spark = out.spark
    saved_pages = (
        pages.read_page_files(spark, pages_dir)
        if pages_dir
        else read_table(spark, data_dir, "service_pages")
    )
    parsed = materialise(
        pages.parse_pages(saved_pages.select("page_id", "page_url", "body"))
    )
    _quarantine(pages.get_unreadable_pages(parsed), out, "pages")
    return pages.extract_page_records(
        pages.get_latest_readable_pages(parsed, "results"),
        TABLES["stored_water"],
        "page_url",
    )


def _quarantine(rejected_rows: DataFrame, out: Workspace, table_name: str) -> None:
    if count := out.table("quarantine", table_name).replace(rejected_rows).count():
        log.warning(
            "%d unreadable %s are in %s",
            count,
            table_name,
            out.path("quarantine", table_name),
        )
