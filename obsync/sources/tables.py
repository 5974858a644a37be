"""Read input tables from a data folder and validate them against their declared schemas."""

import logging
from collections.abc import Container
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    raise_error,
    size,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from obsync.functions.csv_fields import nullify_markers
from obsync.functions.dates import timestamp_ntz_literal
from obsync.schemas import DATE, TABLES
from obsync.sinks.files import Files
from obsync.sinks.scratch import materialise
from obsync.sinks.tables import MANIFESTS_DIR, Table, empty_dataframe
from obsync.sources.csv_records import read_csv_records

log = logging.getLogger(__name__)

_NO_FILES_ERROR_CLASS = "UNABLE_TO_INFER_SCHEMA"
_PATH_SUFFIXES = ("", ".parquet", ".csv")


class SchemaError(ValueError):
    """Raised when an input is missing a declared column or its CSV files have different headers."""


class InputTables(dict[str, DataFrame]):
    """A data folder's tables by name, each loaded lazily on first access.

    A missing ``optional`` table is read as empty; any other missing table raises an error. With ``loaded_before``,
    observation tables include only the rows loaded before that time.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        optional: Container[str] = (),
        loaded_before: datetime | None = None,
    ) -> None:
        super().__init__()
        self._spark = spark
        self._data_dir = data_dir
        self._optional = optional
        self._loaded_before = loaded_before

    def __missing__(self, name: str) -> DataFrame:
        reader = read_or_empty if name in self._optional else read_table
        df = reader(self._spark, self._data_dir, name)
        if self._loaded_before and "loaded_at" in df.columns:
            df = df.filter(
                col("loaded_at") < timestamp_ntz_literal(self._loaded_before)
            )
        return self.setdefault(name, df)

    def edition(self, name: str) -> str:
        """Return a table fingerprint from its file paths, sizes and modification times, without opening any file."""
        folder = Files(self._spark, self._data_dir)
        paths = [
            f"{self._data_dir}/{name}{suffix}"
            for suffix in _PATH_SUFFIXES
            if folder.exists(name + suffix)
        ]
        files = self._spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return files.agg(
            F.hex(zeroifnull(bit_xor(xxhash64("path", "length", "modificationTime"))))
        ).first()[0]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` written by a job, falling back to the file or folder ``name.parquet`` or ``name.csv``."""
    folder = Files(spark, data_dir)
    path = f"{data_dir}/{name}"
    if folder.exists(f"{name}/{MANIFESTS_DIR}"):
        return conform_to_schema(Table(spark, path).read(), name)
    if not folder.exists(f"{name}.parquet") and folder.exists(f"{name}.csv"):
        # Materialise so the CSV is parsed only once, however often the job uses the table.
        return materialise(read_csv_typed(spark, f"{path}.csv", TABLES[name]))
    return conform_to_schema(spark.read.parquet(f"{path}.parquet"), name)


def read_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it is missing. An existing but invalid table still raises."""
    folder = Files(spark, data_dir)
    if any(folder.exists(name + suffix) for suffix in _PATH_SUFFIXES):
        return read_table(spark, data_dir, name)
    log.warning("there is no %s in %s; going on without rows", name, data_dir)
    return empty_dataframe(spark, TABLES[name])


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with identical headers, matching columns by name and casting to ``schema`` without inference.

    Common missing-value markers become null. A record with the wrong field count, or any other value that cannot be
    cast, fails the job. Large files are read in parallel, even if their fields contain line breaks.
    """
    records = read_csv_records(spark, path)
    headers = [
        names
        for (names,) in records.filter("is_header").select("fields").distinct().take(2)
    ] or [[]]
    if len(headers) > 1:
        raise SchemaError(f"the files of {path} have different headers")
    (header,) = headers
    _require_columns(header, schema, path)
    field_count_error = format_string(
        f"line %d of %s does not have {len(header)} fields", "line_no", "file_name"
    )
    fields = when(size("fields") == len(header), col("fields")).otherwise(
        raise_error(field_count_error)
    )
    raw_df = records.filter("NOT is_header").select(fields.alias("fields"))

    def cast_field(field: StructField) -> Column:
        text = nullify_markers(col("fields")[header.index(field.name)])
        cast_error = concat(
            lit(f"{field.name} is not a {field.dataType.simpleString()}: "), text
        )
        return when(
            text.isNotNull(),
            coalesce(text.try_cast(field.dataType), raise_error(cast_error)),
        )

    return raw_df.select([cast_field(field).alias(field.name) for field in schema])


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select a table's declared columns and cast them to their declared types. Unsafe casts raise an error.

    Passing the schema to the reader is not enough: it fills missing columns with nulls, which the sync would then
    write over stored values.

    Observations may also include their date as ``obs_day``, either as a data column or a partition column. It is kept
    because Spark cannot skip Parquet data using a ``timestamp_ntz`` filter.
    """
    schema, actual_types = TABLES[name], dict(df.dtypes)
    _require_columns(df.columns, schema, name)
    if "loaded_at" in schema.names and actual_types.get("obs_day") == "date":
        schema = StructType([*schema, StructField("obs_day", DATE)])
    # ``to`` rebuilds every struct, which prevents nested column pruning, so use it only when types differ.
    types_match = all(
        actual_types[field.name] == field.dataType.simpleString() for field in schema
    )
    return df.selectExpr(*schema.names) if types_match else df.to(schema)


def _require_columns(columns: list[str], schema: StructType, name: str) -> None:
    if missing := [column for column in schema.names if column not in columns]:
        raise SchemaError(f"{name} lacks the declared columns {', '.join(missing)}")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Stream ``name.parquet``, reading each file once. Existing files are first checked for missing columns."""
    path = f"{data_dir}/{name}.parquet"
    try:
        _require_columns(spark.read.parquet(path).columns, TABLES[name], name)
    except AnalysisException as error:
        if error.getCondition() != _NO_FILES_ERROR_CLASS:
            raise
    # A file stream requires a folder or a glob, so pass a single file as a glob that matches only that file.
    location = (
        path if Files(spark, path).is_folder() else f"{data_dir}/{{{name}}}.parquet"
    )
    return spark.readStream.schema(TABLES[name]).options(**options).parquet(location)
