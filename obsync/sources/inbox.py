"""Read and parse daily logger CSV files. Column order varies by file, and a bad line must not fail the whole file."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    transform,
    when,
)

from obsync.functions.csv_fields import (
    parse_decimal,
    split_fields,
    nullify_markers,
    unquote,
)
from obsync.functions.dates import parse_date_prefix
from obsync.functions.paths import file_name
from obsync.operators.keyed import lookup_join
from obsync.schemas import LOGGER_MEASURES, TABLES
from obsync.sinks.files import Files
from obsync.sinks.scratch import materialise
from obsync.sinks.tables import empty_dataframe

DECLARED_COLUMNS = ["station_number", "station_name", "datetime", *LOGGER_MEASURES]
LINE_KEY = ["file_name", "line_no"]

# Rejection reasons, in the order they are checked.
BAD_SHAPE = "bad_shape"
BAD_DATE = "bad_date"
BAD_NUMBER = "bad_number"

CSV_FILE_OPTIONS = {"pathGlobFilter": "*.csv"}


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's CSV files into the ``inbox_lines`` schema. Return an empty DataFrame if the folder is missing."""
    if not Files(spark, folder).exists():
        return empty_dataframe(spark, TABLES["inbox_lines"])
    return add_line_numbers(
        with_file_metadata(spark.read.options(**CSV_FILE_OPTIONS).text(folder))
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file name and split offset to each line of a batch or streaming text source."""
    return text_df.select(file_name(), "_metadata.file_block_start", "value").toDF(
        "file_name", "split", "line_text"
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add 1-based, per-file line numbers to ``with_file_metadata`` output without moving a file into a single task.

    Lines get consecutive ids within each split as they are read, so only the per-split counts need a running total.
    """
    indexed = materialise(lines.withColumn("serial", monotonically_increasing_id()))
    splits = indexed.groupBy("file_name", "split").agg(
        count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = splits.select(
        "file_name", "split", (last_line_no - col("last_serial")).alias("offset")
    )
    with_offsets = lookup_join(indexed, offsets, ["file_name", "split"], "inner")
    return with_offsets.select(
        "file_name", (col("serial") + col("offset")).alias("line_no"), "line_text"
    )


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return each ``file_name`` with its header's column ``names``, or null if the header has an unclosed quote."""
    without_bom = regexp_replace("line_text", r"\A\x{FEFF}", "")
    names = transform(split_fields(without_bom), unquote)
    return lines.filter("line_no = 1").select("file_name", names.alias("names"))


def parse_lines(lines: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Parse data lines into typed columns. ``reason`` is null for valid lines; rejected lines keep ``line_text``.

    Materialise the result before filtering it, or a filter on ``reason`` will make Spark parse each line many times.
    """
    column_positions = file_headers.select(
        "file_name",
        array_size("names").alias("width"),
        *[
            (array_position("names", name).cast("int") - 1).alias(f"{name}_at")
            for name in DECLARED_COLUMNS
        ],
    )
    data_lines = lookup_join(
        lines.filter("line_no != 1"), column_positions, ["file_name"]
    )
    split_df = data_lines.withColumn("fields", split_fields(col("line_text")))
    raw_df = split_df.withColumns(
        {name: unquote(get("fields", f"{name}_at")) for name in DECLARED_COLUMNS}
    )
    raw_df = raw_df.withColumns(
        {name: nullify_markers(col(name)) for name in DECLARED_COLUMNS}
    )
    typed_df = raw_df.withColumns(
        {
            "obs_day": parse_date_prefix("datetime"),
            **{f"{name}_number": parse_decimal(col(name)) for name in LOGGER_MEASURES},
        }
    )
    return typed_df.withColumn("reason", _rejection_reason()).select(
        *LINE_KEY,
        col("station_number").alias("station_id"),
        "station_name",
        "obs_day",
        *[col(f"{name}_number").alias(name) for name in LOGGER_MEASURES],
        "reason",
        when(col("reason").isNotNull(), col("line_text")).alias("line_text"),
    )


def good_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL").drop("reason", "line_text")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL").select(
        *LINE_KEY, "reason", "line_text"
    )


def _rejection_reason() -> Column:
    field_count_matches = coalesce(array_size("fields") == col("width"), lit(False))
    has_bad_number = expr(
        " OR ".join(
            f"({name} IS NOT NULL AND {name}_number IS NULL)"
            for name in LOGGER_MEASURES
        )
    )
    return (
        when(~field_count_matches, BAD_SHAPE)
        .when(col("obs_day").isNull(), BAD_DATE)
        .when(has_bad_number, BAD_NUMBER)
    )
