"""Stage new rows for upload as one CSV file per station and run, with a ledger of each file's contents."""

import re
from collections.abc import Mapping
from datetime import date
from itertools import batched
from math import ceil

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    from_csv,
    lit,
    nullif,
    pmod,
    raise_error,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    to_csv,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType, StructField, StructType

from obsync.functions.digests import multiset_digest, row_digest
from obsync.operators.keyed import union_all
from obsync.runs import Run
from obsync.schemas import DATE, DAY_KEY, LONG, STRING, TABLES, struct_of
from obsync.sinks.files import NO_CHECKSUM_FILES, PARQUET_OPTIONS, Files
from obsync.sinks.mounted import read_records, write_files
from obsync.sinks.scratch import materialise
from obsync.sinks.tables import CSV_OPTIONS, Table
from obsync.sinks.workspace import Workspace
from obsync.specs import Source

# Approximate output limits per task. Each task writes one shard, which bounds the size of each folder.
_FILES_PER_SHARD = 500
_ROWS_PER_SHARD = 2_000_000

# On a mounted disk, writing a few hundred files costs no more than the task's startup overhead.
_FILES_PER_MOUNTED_SHARD = 4000

# Spark keeps a scan's entire file listing on the driver, so shards are read in batches of at most this size.
_SHARDS_PER_SCAN = 400

# A station-day with more rows than this probably consists of duplicates.
_HOT_DAY_ROWS = 100

_LEDGER_SCHEMA = struct_of(
    station_id=STRING, obs_day=DATE, row_count=LONG, digest=DecimalType(38)
)

# With checksum files enabled, a single corrupt or manually repaired file would fail the whole scan.
_STAGED_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.csv",
    **NO_CHECKSUM_FILES,
}

# ``from_csv`` treats this character as the end of a record unless its field is quoted.
_END_SENTINEL = "\uffff"
_SENTINEL_FIELD_PATTERN = (
    rf'\G((?:(?:"[^"]*+")++,|[^",{_END_SENTINEL}]*+,)*+)([^",]++)(,|\z)'
)


class StagingArea(Table):
    """The staged files of one source and run, at ``shard=<n>/station=<id>/*.csv``. Restaging replaces them all.

    Runs other than the nightly one pass a ``job`` of the form ``<name>-<suffix>``, where the suffix identifies the run.
    """

    def __init__(self, out: Workspace, source: Source, run: Run, job: str = "") -> None:
        self.label = "_".join(filter(None, [str(run.run_date), job]))
        folder = out.path("staged", source.name, f"run_date={self.label}")
        super().__init__(out.spark, folder, ["shard", "station"], "csv")
        self._options |= {"maxRecordsPerFile": "0", **NO_CHECKSUM_FILES}
        self._out = out
        self._source = source
        self.run = run
        self.schema = staged_schema(source)

    @classmethod
    def of_all_runs(
        cls, out: Workspace, source: Source, run_date: date | None = None
    ) -> list["StagingArea"]:
        """List a source's staging areas, optionally for one date, sorted by run date and then staging order."""
        pattern = rf"run_date=({run_date or r'\d{4}-\d\d-\d\d'})_?(.*)"
        matches = (
            re.fullmatch(pattern, name)
            for name in Files(out.spark, out.path("staged", source.name)).names()
        )
        areas = [
            cls(out, source, Run(date.fromisoformat(match[1])), match[2])
            for match in matches
            if match
        ]
        return sorted(
            filter(cls.exists, areas),
            key=lambda area: (area.run.run_date, area._manifest["turn"]),
        )

    @property
    def name(self) -> str:
        """An identifier that is unique within the source, even across versions of the same run."""
        return f"{self.label}_{self._manifest['version']}"

    def stage(
        self,
        df: DataFrame,
        files_per_shard: int | None = None,
        rows_per_shard: int = _ROWS_PER_SHARD,
    ) -> None:
        """Write the new rows and their ledger. ``df`` is read twice, so it should be materialised."""
        if files_per_shard is None:
            files_per_shard = (
                _FILES_PER_MOUNTED_SHARD
                if self._files.mounted_path()
                else _FILES_PER_SHARD
            )
        version = self._new_folder()
        num_files, num_rows, num_hot_rows, digest = self._write_ledger(df, version)

        # Spread even a few files across all cores, since creating a file costs far more than writing its rows.
        min_shards = min(num_files, self.spark.sparkContext.defaultParallelism)
        num_shards = max(
            1,
            min_shards,
            ceil(num_files / files_per_shard),
            ceil(num_rows / rows_per_shard),
        )
        df = df.select(
            *self.schema.names,
            pmod(F.hash("station_id"), lit(num_shards)).alias("shard"),
        )
        if num_hot_rows > rows_per_shard:
            # A single task writes each station's file, so collapse duplicates for the shuffle and expand them after.
            df = _replicate_rows(
                df.groupBy(df.columns).count().repartitionById(num_shards, "shard")
            )
        else:
            df = df.repartitionById(num_shards, "shard")
        self._write_files(
            df.withColumn("station", station_folder_name(col("station_id"))),
            f"{version}/csv",
        )
        self._commit(
            [f"{version}/csv"], self.schema, turn=self._turn_with(digest), digest=digest
        )

    def ledger(self) -> DataFrame:
        """Return each station-day's ``row_count``, ``digest`` and ``file_label`` as staged, without reading any CSV."""
        reader = self.spark.read.options(**PARQUET_OPTIONS).schema(_LEDGER_SCHEMA)
        ledger_df = reader.parquet(self._staged_path().removesuffix("csv") + "ledger")
        return ledger_df.withColumn("file_label", file_label(self.label))

    def files(self) -> DataFrame:
        """Return the ``station_id``, ``file_label`` and ``row_count`` of each file at write time."""
        return (
            self.ledger()
            .groupBy("station_id", "file_label")
            .agg(F.sum("row_count").alias("row_count"))
        )

    def read(self) -> DataFrame:
        """Read the staged rows with their ``file_label`` and ``file_path``, failing on a malformed file."""
        records = self._mounted_records()
        if records is None:
            return self._scan(self.schema, CSV_OPTIONS)
        header_error = raise_error(
            concat("file_path", lit(f" does not start with {self._header}"))
        )
        is_data = (
            when(~col("is_first"), True)
            .when(col("record") == self._header, False)
            .otherwise(header_error)
        )
        df = records.filter(is_data).withColumn(
            "row", _parse_csv_record(col("record"), self.schema, CSV_OPTIONS)
        )
        return df.select("row.*", "file_path").select(
            *self.schema.names, self._file_label, "file_path"
        )

    def read_lines(self) -> DataFrame:
        """Read every staged line, flagging valid headers in ``is_header`` and malformed lines in ``bad_text``.

        Spark only validates the fields that a query uses, so materialise the result before filtering it.
        """
        return self._lines().drop("folder", "has_path")

    def lines_by_folder(self) -> DataFrame:
        """Like ``read_lines``, plus the station's ``folder``. ``file_path`` is only guaranteed on one line per file.

        Paths are longer than most rows, so repeating them would dominate the size of the materialised output.
        """
        return (
            self._lines()
            .withColumn("file_path", when(col("has_path"), col("file_path")))
            .drop("has_path")
        )

    def _lines(self) -> DataFrame:
        schema = StructType([*self.schema, StructField("bad_text", STRING)])
        options = {
            **CSV_OPTIONS,
            "header": "false",
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": "bad_text",
        }
        folder = regexp_extract("file_path", r"station=([^/]+)/[^/]+\z", 1)
        records = self._mounted_records(folder=folder)
        if records is None:
            is_header = btrim("bad_text", lit("\n")).eqNullSafe(self._header)
            lines = self._scan(schema, options)
            lines = lines.withColumns(
                {"is_header": is_header, "folder": folder, "has_path": lit(True)}
            )
        else:
            is_header = col("record") == self._header
            row = _parse_csv_record(when(~is_header, col("record")), schema, options)
            lines = records.withColumns(
                {"row": row, "is_header": is_header, "has_path": col("is_first")}
            )
            metadata_cols = "file_path", "is_header", "folder", "has_path"
            lines = lines.select("row.*", *metadata_cols).select(
                *schema.names, self._file_label, *metadata_cols
            )
        key_error = when(
            col("station_id").isNull() | col("obs_day").isNull(),
            "a row without station or day",
        )
        return lines.withColumn(
            "bad_text", when(~col("is_header"), coalesce("bad_text", key_error))
        )

    @property
    def _header(self) -> str:
        return ",".join(self.schema.names)

    @property
    def _file_label(self) -> Column:
        return file_label(self.label).alias("file_label")

    def _write_files(self, sharded_df: DataFrame, folder: str) -> None:
        sort_cols = "obs_day", staged_digest(self._source)
        if root := self._files.mounted_path():
            partition_path = concat_ws(
                "", lit("shard="), "shard", lit("/station="), "station"
            )
            record = to_csv(struct(self.schema.names), CSV_OPTIONS)
            # Spark sorts fastest when the leading sort column has high cardinality.
            sorted_df = sharded_df.sortWithinPartitions("station", "shard", *sort_cols)
            write_files(
                sorted_df, f"{root}/{folder}", partition_path, self._header, record
            )
        else:
            self._write(
                sharded_df.sortWithinPartitions("shard", "station", *sort_cols), folder
            )

    def _mounted_records(self, **file_cols: Column) -> DataFrame | None:
        root = Files(self.spark, self._staged_path()).mounted_path()
        return read_records(self.spark, root, **file_cols) if root else None

    def _write_ledger(self, df: DataFrame, version: str) -> tuple[int, int, int, str]:
        """Write the ledger and return (approximate station count, row count, hot-key row count, overall digest)."""
        digest = multiset_digest(staged_digest(self._source)).alias("digest")
        metrics = Observation()
        ledger_df = (
            df.groupBy(DAY_KEY)
            .agg(count("*").alias("row_count"), digest)
            .observe(
                metrics,
                approx_count_distinct("station_id").alias("files"),
                expr("coalesce(sum(row_count), 0) AS rows"),
                expr(
                    f"coalesce(sum(if(row_count > {_HOT_DAY_ROWS}, row_count, 0)), 0) AS crowded_rows"
                ),
                zeroifnull(multiset_digest("digest")).cast("string").alias("digest"),
            )
        )
        ledger_df.write.options(**PARQUET_OPTIONS).parquet(
            f"{self._files.root}/{version}/ledger"
        )
        return tuple(
            metrics.get[name] for name in ("files", "rows", "crowded_rows", "digest")
        )

    def _turn_with(self, digest: str) -> int:
        """Return the run date's next sequence number, or the current one when restaging identical rows."""
        if self._manifest.get("digest") == digest:
            return self._manifest["turn"]
        areas = self.of_all_runs(self._out, self._source, self.run.run_date)
        return 1 + max((area._manifest["turn"] for area in areas), default=0)

    def _scan(self, schema: StructType, options: dict[str, str]) -> DataFrame:
        def read_csv(paths: list[str]) -> DataFrame:
            df = (
                self.spark.read.schema(schema)
                .options(**options, **_STAGED_READ_OPTIONS)
                .csv(paths)
            )
            return df.select("*", self._file_label, "_metadata.file_path")

        root = self._staged_path()
        shard_paths = [f"{root}/{name}" for name in Files(self.spark, root).names()]
        if len(shard_paths) <= _SHARDS_PER_SCAN:
            return read_csv([root])
        return union_all(
            materialise(read_csv(list(batch)))
            for batch in batched(shard_paths, _SHARDS_PER_SCAN)
        )

    def _staged_path(self) -> str:
        if not self.exists():
            raise FileNotFoundError(f"nothing has been staged in {self._files.root}")
        return self.paths()[0]


def _parse_csv_record(
    record: Column, schema: StructType, options: dict[str, str]
) -> Column:
    with_quotes = regexp_replace(record, _SENTINEL_FIELD_PATTERN, '$1"$2"$3')
    return from_csv(
        when(record.contains(_END_SENTINEL), with_quotes).otherwise(record),
        schema.toDDL(),
        options,
    )


def _replicate_rows(counts_df: DataFrame) -> DataFrame:
    """Repeat each row ``count`` times, exploding in chunks of 1,000 to keep the arrays small."""
    chunks_df = counts_df.withColumn(
        "made", explode(expr("sequence(0L, count - 1, 1000L)"))
    )
    replicated_df = chunks_df.withColumn(
        "copy", explode(expr("sequence(1L, least(count - made, 1000L))"))
    )
    return replicated_df.drop("count", "made", "copy")


def file_label(run: Run | str) -> Column:
    """Build the label of a station's staged file from a nightly run or a staging label."""
    return concat(
        "station_id", lit(f"_{run.run_date if isinstance(run, Run) else run}")
    )


def staging_label() -> Column:
    """Extract the staging label from ``file_label``."""
    return expr("substring(file_label, length(station_id) + 2)")


def staging_job() -> Column:
    """Extract the name of the job that staged a row's file, defaulting to 'nightly'."""
    return coalesce(
        nullif(regexp_extract(staging_label(), "_([^-]*)", 1), lit("")), lit("nightly")
    )


def staged_digest(source: Source, aliases: Mapping[str, str] | None = None) -> Column:
    """Compute a staged row's digest, which orders a day's rows in their file. ``aliases`` maps any renamed columns."""
    types = {
        (aliases or {}).get(field.name, field.name): field.dataType
        for field in staged_schema(source)
    }
    return row_digest(
        types, texts={name for name in types if types[name] == STRING} - {"station_id"}
    )


def staged_schema(source: Source) -> StructType:
    """Return the schema of a source's staged files."""
    stored_schema = TABLES[source.stored_table]
    name_field = {"station_name": STRING} if source.sends_names else {}
    value_fields = {
        column: stored_schema[field].dataType for column, field in source.fields.items()
    }
    return struct_of(station_id=STRING, **name_field, obs_day=DATE, **value_fields)


def station_folder_name(station_id: Column) -> Column:
    """Return the id if it is a portable folder name, otherwise its SHA-256 hash. The file holds the original id."""
    return when(station_id.rlike(r"\A[A-Za-z0-9][\w-]{0,62}\z"), station_id).otherwise(
        sha2(station_id, 256)
    )
