"""Streaming ingestion of daily CSV files and the service's JSON pages. Malformed input never fails a stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from obsync.functions.dates import day_span
from obsync.operators.keyed import last_per_key, union_all
from obsync.operators.stations import keep_known_stations
from obsync.operators.stored import with_record_keys
from obsync.schemas import DAY_KEY, LOGGER_MEASURES, TABLES, WATER_FIELDS
from obsync.session import run_concurrently
from obsync.sinks.tables import (
    MergedTable,
    bucket_partition_expr,
    by_day,
    empty_dataframe,
)
from obsync.sinks.workspace import Workspace
from obsync.sources import inbox, pages
from obsync.sources.tables import InputTables, stream_table
from obsync.specs import LOGGER
from obsync.streaming.runner import AVAILABLE_NOW, Pace, run_stream, sized

_COUNT_COLUMNS = ("line_count", "file_count", "value_count")


def stream_inbox_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger_config: Pace = AVAILABLE_NOW,
    csv_dir: str | None = None,
) -> DataFrame:
    """Ingest each daily CSV file once on arrival and maintain running counts per station.

    Files are read from ``csv_dir`` if given, otherwise from the ``inbox_lines`` table, where all lines of a file arrive
    together. Accepted rows are appended to ``inbox_rows`` and rejected lines are quarantined.
    """
    workspace = Workspace(spark, out_dir)
    stations = LOGGER.stations(InputTables(spark, data_dir))
    if csv_dir:
        input_stream = inbox.with_file_metadata(
            spark.readStream.options(
                **inbox.CSV_FILE_OPTIONS, **trigger_config.options
            ).text(csv_dir)
        )
    else:
        input_stream = stream_table(
            spark, data_dir, "inbox_lines", **trigger_config.options
        )
    rows_table = workspace.table("inbox_rows")
    quarantine_table = workspace.table("quarantine", "inbox_lines")
    counts_table = MergedTable(
        spark, workspace.path("inbox_tally"), _combine_counts, by_day()
    )

    def process_batch(batch: DataFrame, batch_id: int | None) -> None:
        lines = inbox.add_line_numbers(batch) if csv_dir else batch
        with sized(inbox.parse_lines(lines, inbox.parse_headers(lines))) as parsed:
            accepted = keep_known_stations(inbox.good_lines(parsed), stations, LOGGER)
            writes = [
                partial(rows_table.append, LOGGER.with_own_id(accepted), batch_id),
                partial(
                    quarantine_table.append, inbox.get_rejected_lines(parsed), batch_id
                ),
                partial(counts_table.merge, _compute_counts(accepted), batch_id),
            ]
            run_concurrently(spark, writes)

    run_stream(input_stream, process_batch, workspace, "inbox", trigger_config)
    if not counts_table.exists():
        process_batch(empty_dataframe(spark, input_stream.schema), None)
    line_count, file_count, value_count = (
        F.sum(name).alias(name) for name in _COUNT_COLUMNS
    )
    per_station = counts_table.read().groupBy("station_id")
    return LOGGER.with_own_id(
        per_station.agg(
            line_count,
            file_count,
            count("obs_day").alias("day_count"),
            *day_span(),
            value_count,
        )
    )


def _compute_counts(accepted: DataFrame) -> DataFrame:
    """Return line, value and file count increments.

    Lines and values are keyed by station and day because a day can recur across batches. Files are counted under a
    null day because each file arrives only once.
    """
    value_count_expr = " + ".join(
        f"bigint({measure} IS NOT NULL)" for measure in LOGGER_MEASURES
    )
    line_counts = accepted.selectExpr(
        *DAY_KEY, "1L AS line_count", f"{value_count_expr} AS value_count"
    )
    file_counts = (
        accepted.select("station_id", "file_name")
        .distinct()
        .selectExpr("station_id", "1L AS file_count")
    )
    return union_all([line_counts, file_counts])


def _combine_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*DAY_KEY).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger_config: Pace = AVAILABLE_NOW,
    buckets: int = 64,
) -> DataFrame:
    """Upsert records from saved pages into ``record_snapshot``, taking each from the latest page that contains it."""
    workspace = Workspace(spark, out_dir)
    input_stream = stream_table(
        spark, data_dir, "service_pages", **trigger_config.options
    ).select("page_id", "page_url", "body")
    quarantine_table = workspace.table("quarantine", "service_pages")
    keep_latest = partial(last_per_key, keys=["id"], order=["page_id", "result_no"])
    # Records on a page tend to have adjacent IDs, so keep contiguous ID ranges in the same partition.
    snapshot = MergedTable(
        spark,
        workspace.path("record_snapshot"),
        keep_latest,
        bucket_partition_expr("id div 1024", buckets),
    )

    def process_batch(batch: DataFrame, batch_id: int | None) -> None:
        with sized(pages.parse_pages(batch)) as parsed:
            records = pages.extract_page_records(
                parsed, TABLES["stored_water"], "page_id"
            ).filter("id IS NOT NULL")
            unreadable_pages = pages.get_unreadable_pages(parsed)
            run_concurrently(
                spark,
                [
                    partial(snapshot.merge, records, batch_id),
                    partial(quarantine_table.append, unreadable_pages, batch_id),
                ],
            )

    run_stream(input_stream, process_batch, workspace, "pages", trigger_config)
    if not snapshot.exists():
        process_batch(empty_dataframe(spark, input_stream.schema), None)
    return with_record_keys(snapshot.read()).select(
        "id", "page_id", *DAY_KEY, *WATER_FIELDS, "published"
    )
