"""Output tables with atomic commits.

Spark's ``overwrite`` deletes before it writes, so a failure in between loses the table, and a table cannot be
overwritten from itself. Here every write goes to a new version folder and is committed by publishing a small manifest
that lists the table's folders. Nothing is ever deleted; ``superseded`` lists what a retention job may remove.
"""

import json
import re
from collections.abc import Callable, Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, substring
from pyspark.sql.types import StructType

from obsync.functions.values import quoted
from obsync.operators.keyed import union_all
from obsync.runs import ALL_DAYS, Days
from obsync.sinks.files import PARQUET_OPTIONS, Files

MANIFESTS_DIR = "_manifests"

# Avoids the key=value form, which Spark would infer as a partition column.
_VERSION_DIR_PATTERN = re.compile(r"v\d{6,}-[0-9a-f]{8}")

# Tiered compaction fan-in: this many appends are compacted into one folder, this many of those into one, and so on.
_APPENDS_PER_FOLDER = 16

# RFC 4180 files that round-trip leading and trailing spaces, quotes, backslashes, line breaks and microseconds.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    # Multiline CSV files are not splittable, so cap their size.
    "maxRecordsPerFile": "1000000",
}


class Table:
    """A single-writer Parquet or CSV table. An instance sees the snapshot that was current when it was opened."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self._files = Files(spark, path)
        self._partition_by = list(partition_by)
        self._format = file_format
        self._options = dict(CSV_OPTIONS if file_format == "csv" else PARQUET_OPTIONS)
        latest = max(self._files.names(MANIFESTS_DIR), default=None)
        self._manifest = (
            json.loads(self._files.read_text(f"{MANIFESTS_DIR}/{latest}"))
            if latest
            else {}
        )

    def exists(self) -> bool:
        return bool(self._manifest)

    @property
    def last_batch(self) -> int:
        """The last committed batch number, or -1 if there is none."""
        return self._manifest.get("batch", -1)

    def has_batch(self, batch: int | None) -> bool:
        """Return whether this batch, or a later one, has been committed."""
        return batch is not None and batch <= self.last_batch

    def paths(self) -> list[str]:
        """Return the current data folders, for readers outside this library."""
        return [f"{self._files.root}/{folder}" for folder in self._folders]

    def superseded(self) -> list[str]:
        """Return unreferenced version folders, both replaced versions and uncommitted writes."""
        current = set(map(_version_of, self._folders))
        versions = filter(_VERSION_DIR_PATTERN.fullmatch, self._files.names())
        return [
            f"{self._files.root}/{name}" for name in versions if name not in current
        ]

    def read(self) -> DataFrame:
        return self._read(self._folders)

    def read_or_empty(self, schema: StructType) -> DataFrame:
        return self.read() if self.exists() else empty_dataframe(self.spark, schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        self._commit(self._write(df), df.schema)
        return self.read()

    def append(
        self, df: DataFrame, batch: int | None = None, compact: bool = True
    ) -> None:
        """Append rows. With increasing ``batch`` numbers, replaying a committed batch is a no-op.

        With ``compact``, an append periodically merges the most recent folders (tiered compaction), so n appends
        leave O(log n) folders.
        """
        if self.has_batch(batch):
            return
        append_count = carry = self._manifest.get("appends", 0) + 1
        retained_versions = list(dict.fromkeys(map(_version_of, self._folders)))
        while compact and carry % _APPENDS_PER_FOLDER == 0:
            carry //= _APPENDS_PER_FOLDER
            del retained_versions[1 - _APPENDS_PER_FOLDER :]
        to_compact = [
            folder
            for folder in self._folders
            if _version_of(folder) not in retained_versions
        ]
        self._exchange(
            to_compact, self._with_rows_of(to_compact, df), batch, appends=append_count
        )

    @property
    def _folders(self) -> list[str]:
        return self._manifest.get("folders", [])

    @property
    def _next_version(self) -> int:
        return self._manifest.get("version", 0) + 1

    def _read(self, folders: list[str]) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(
                f"no finished write of the table {self._files.root}"
            )
        schema = StructType.fromJson(self._manifest["schema"])
        if not folders:
            return empty_dataframe(self.spark, schema)
        paths = [f"{self._files.root}/{folder}" for folder in folders]
        reader = (
            self.spark.read.format(self._format).options(**self._options).schema(schema)
        )
        # Spark's partition discovery only supports one root path at a time.
        df = (
            union_all(map(reader.load, paths))
            if self._manifest.get("partitioned")
            else reader.load(paths)
        )
        return (
            df if df.columns == schema.names else df.select(*map(quoted, schema.names))
        )

    def _with_rows_of(self, folders: list[str], df: DataFrame) -> DataFrame:
        return df.unionByName(self._read(folders)) if folders else df

    def _new_folder(self) -> str:
        return f"v{self._next_version:06d}-{uuid4().hex[:8]}"

    def _write(self, df: DataFrame, folder: str | None = None) -> list[str]:
        folder = folder or self._new_folder()
        writer = (
            df.write.format(self._format)
            .options(**self._options)
            .partitionBy(self._partition_by)
        )
        writer.save(f"{self._files.root}/{folder}")
        return [folder]

    def _exchange(
        self, folders: list[str], df: DataFrame, batch: int | None, **notes: object
    ) -> None:
        """Atomically replace the given folders with the rows of ``df``."""
        replaced = set(folders)
        retained = [folder for folder in self._folders if folder not in replaced]
        self._commit(retained + self._write(df), df.schema, batch, **notes)

    def _commit(
        self,
        folders: list[str],
        schema: StructType,
        batch: int | None = None,
        **notes: object,
    ) -> None:
        manifest = {
            "version": self._next_version,
            "batch": self.last_batch if batch is None else batch,
            "folders": folders,
            "partitioned": any(name in schema.names for name in self._partition_by),
            "schema": schema.toNullable().jsonValue(),
            **notes,
        }
        self._files.publish(
            MANIFESTS_DIR, f"{self._next_version:012d}.json", json.dumps(manifest)
        )
        self._manifest = manifest


class _PartitionedTable(Table):
    """A table with ``column=value`` partitions that can be read and overwritten independently."""

    def __init__(
        self, spark: SparkSession, path: str, partition_col: str, partition_expr: Column
    ) -> None:
        super().__init__(spark, path, partition_by=[partition_col])
        self._unit = partition_col
        self._label = partition_expr

    def _touched_by(self, df: DataFrame) -> list[str]:
        partition_values = {
            value for (value,) in df.select(self._label).distinct().collect()
        }
        return [
            folder
            for folder in self._folders
            if folder.rpartition("=")[2] in partition_values
        ]

    def _write(self, df: DataFrame, folder: str | None = None) -> list[str]:
        # Rebalance so that a small partition gets one file instead of one per task, and a large one is split up.
        (version,) = super()._write(
            df.withColumn(self._unit, self._label).hint("rebalance", self._unit), folder
        )
        return [f"{version}/{name}" for name in self._files.names(version)]


class DatePartitionedTable(_PartitionedTable):
    """A table partitioned by month or day that supports overwriting a date range."""

    # Length of the ISO date prefix used as the partition value.
    _LABEL_LENGTH = {"month": 7, "day": 10}

    def __init__(
        self, spark: SparkSession, path: str, day: Column, unit: str = "month"
    ) -> None:
        partition_expr = coalesce(
            substring(day.cast("string"), 1, self._LABEL_LENGTH[unit]), lit("undated")
        )
        super().__init__(spark, path, unit, partition_expr)
        self._day = day

    def read_days(self, days: Days) -> DataFrame:
        """Read the rows for ``days``, pruning all other partitions before their files are listed."""
        return self._read(self._overlapping(days)).filter(days.covers(self._day))

    def replace_days(self, df: DataFrame, days: Days, batch: int | None = None) -> None:
        """Overwrite ``days`` with ``df``, whose rows must all fall within those days."""
        affected = self._overlapping(days)
        if affected and days != ALL_DAYS:
            df = df.unionByName(self._read(affected).filter(~days.covers(self._day)))
        self._exchange(affected, df, batch)

    def _overlapping(self, days: Days) -> list[str]:
        length = self._LABEL_LENGTH[self._unit]
        bounds = [
            (str(span.start or date.min)[:length], str(span.end or date.max))
            for span in days.ranges
        ]
        return [
            path
            for path in self._folders
            if any(start <= path.rpartition("=")[2] <= end for start, end in bounds)
        ]


class MergedTable(_PartitionedTable):
    """A copy-on-write upsert table whose files hold exactly one current row per key after every merge.

    ``combine`` reduces rows to one per key, and must give the same result however the rows are split across calls.
    ``part`` is a low-cardinality SQL partition expression that must have the same value for all rows that may be
    combined. A merge rewrites only the partitions present in its batch, or the whole table if the partition
    expression has changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        part: str,
    ) -> None:
        super().__init__(spark, path, "part", expr(part))
        self._combine = combine
        self._part = part

    def merge(self, df: DataFrame, batch: int | None = None) -> None:
        if self.has_batch(batch):
            return
        affected = (
            self._touched_by(df)
            if self._manifest.get("part") == self._part
            else self._folders
        )
        self._exchange(
            affected,
            self._combine(self._with_rows_of(affected, df)),
            batch,
            part=self._part,
        )


def bucket_partition_expr(key: str, buckets: int) -> str:
    """Build a partition expression that hashes ``key`` into the given number of buckets."""
    return f"string(pmod(xxhash64({key}), {buckets}))"


def by_day(
    time_col: str = "obs_day", station_col: str = "station_id", buckets: int = 1
) -> str:
    """Build a daily partition expression, further bucketed by station if ``buckets`` is greater than one."""
    day = f"coalesce(string(date({time_col})), 'undated')"
    return (
        day
        if buckets == 1
        else f"{day} || '_' || {bucket_partition_expr(station_col, buckets)}"
    )


def _version_of(folder: str) -> str:
    return folder.partition("/")[0]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer can reduce to an empty relation."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).filter("false")
