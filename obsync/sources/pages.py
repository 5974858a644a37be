"""Read and parse saved service responses: JSON pages of the form ``{"count": ..., "next": ..., "results": [...]}``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from obsync.functions.json_fields import parse_typed_value, parse_json_object
from obsync.functions.paths import file_name, percent_decode
from obsync.operators.keyed import last_per_key
from obsync.schemas import STRING
from obsync.sinks.files import Files

# Maps stored column names to the service's JSON field names where they differ.
JSON_FIELD_NAMES = {"owner_code": "owner"}


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of JSON files, one page per file, as ``page_id``, ``page_url`` and ``body``.

    Each file name is the page's percent-encoded URL. Subfolders are read recursively, and ``page_id`` is the array of
    numbers in their names. Arrays compare element by element, so ``10/`` sorts after ``9/`` and ``2024/4/1/`` after
    ``2024/3/31/``. Copying the folder therefore never changes which file takes precedence.
    """
    files = spark.read.text(
        folder, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    depth = sum(map(bool, Files(spark, folder).uri().split("/")))
    subfolders = regexp_extract(
        "_metadata.file_path", rf"\A(?:[^/]++/++){{{depth}}}(.*)/", 1
    )
    return files.select(
        regexp_extract_all(percent_decode(subfolders), lit(r"(\d+)"))
        .try_cast("array<bigint>")
        .alias("page_id"),
        percent_decode(regexp_replace(file_name(), r"\.json\z", "")).alias("page_url"),
        col("value").alias("body"),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into ``is_readable``, ``next_url`` and ``results``, keeping ``body`` only for unreadable pages.

    A page is readable if its body is one complete JSON object whose ``results`` is an array. Materialise the result
    before filtering it, so that each body is parsed only once.
    """
    parsed_df = pages.withColumn(
        "page", parse_json_object("body", values=["next"], arrays=["results"])
    )
    is_readable = col("page.results").isNotNull()
    return parsed_df.withColumns(
        {
            "is_readable": is_readable,
            "next_url": when(is_readable, parse_typed_value(col("page.next"), STRING)),
            "results": col("page.results"),
            "body": when(~is_readable, col("body")),
        }
    ).drop("page")


def get_unreadable_pages(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("NOT is_readable").select("page_id", "page_url", "body")


def get_latest_readable_pages(parsed_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``page_url`` and ``columns`` of each URL's latest readable page by ``page_id``; ``columns`` break ties."""
    readable_df = parsed_df.filter("is_readable").select(
        "page_url", "page_id", *columns
    )
    return last_per_key(readable_df, ["page_url"], ["page_id"]).drop("page_id")


def extract_page_records(
    pages: DataFrame, schema: StructType, *page_cols: str
) -> DataFrame:
    """Explode pages into one row per result, with ``page_cols``, a 1-based ``result_no`` and the ``schema`` fields.

    A field whose JSON type does not match the schema becomes null without affecting the rest of its record.
    """
    json_schema = StructType(
        [
            StructField(JSON_FIELD_NAMES.get(field.name, field.name), field.dataType)
            for field in schema
        ]
    )
    records = transform(
        "results", lambda result: parse_typed_value(result, json_schema)
    )
    results = pages.select(*page_cols, posexplode(records).alias("position", "record"))
    return results.select(*page_cols, col("position") + 1, "record.*").toDF(
        *page_cols, "result_no", *schema.names
    )
