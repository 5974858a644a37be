"""Direct task-level I/O for large numbers of small CSV files on a file system mounted by all executors.

Without its native library, Hadoop forks a process for every file and directory that it creates on such a mount. A scan
also lists all files on the driver, then assigns only a few to each task. Both overheads far exceed the cost of
processing a small file. Here Spark still shuffles, formats and parses the rows; the tasks only read and write bytes.
"""

import os
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from math import ceil
from operator import attrgetter, itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, posexplode

from obsync.session import ship_package

_SHARDS_PER_TASK = 2

# Stream files in chunks, so no task loads a large file fully into memory.
_RECORDS_PER_CHUNK = 128
_CHUNKS_PER_BATCH = 512

_HIDDEN_PREFIXES = (".", "_")
_URI_SAFE_CHARS = "/=:@&$+,;!*'()"


def write_files(
    df: DataFrame, root: str, folder: Column, header: str, record: Column
) -> None:
    """Write one file per ``folder`` under a new ``root``. Each folder's rows must be contiguous in a single partition.

    Files are written atomically, and their names are stable across task attempts.
    """

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        header_bytes = f"{header}\n".encode()
        chunks = (
            chunk for batch in batches for chunk in _concat_lines_by_folder(batch)
        )
        for file_index, (folder_name, folder_chunks) in enumerate(
            groupby(chunks, itemgetter(0))
        ):
            os.makedirs(f"{root}/{folder_name}", exist_ok=True)
            temp_path = f"{root}/{folder_name}/_{task_context.taskAttemptId()}"
            with open(temp_path, "wb") as file:
                file.write(header_bytes)
                file.writelines(map(itemgetter(1), folder_chunks))
            os.replace(
                temp_path,
                f"{root}/{folder_name}/part-{task_context.partitionId():05d}-{file_index}.csv",
            )
        yield from ()

    ship_package(df.sparkSession)
    os.makedirs(root)
    lines_df = df.select(
        folder.alias("folder"), concat(record, lit("\n")).cast("binary").alias("line")
    )
    lines_df.mapInArrow(write_partition, "folder STRING").collect()


def read_records(spark: SparkSession, root: str, **file_columns: Column) -> DataFrame:
    """Read all CSV files under ``root`` as ``file_path``, ``is_first`` and raw ``record`` text, including headers.

    The driver lists only the shards (the top-level entries of ``root``); each task lists the files in its own shards.
    ``file_columns`` are extra columns derived from ``file_path``, evaluated per chunk rather than per record.
    """
    shards = sorted(
        name for name in os.listdir(root) if not name.startswith(_HIDDEN_PREFIXES)
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_paths = (
            f"{root}/{shards[shard_id]}"
            for batch in batches
            for shard_id in batch["id"].to_pylist()
        )
        chunks = (
            chunk
            for shard in shard_paths
            for path in _iter_csv_files(shard)
            for chunk in _iter_chunks(path)
        )
        for chunk_batch in batched(chunks, _CHUNKS_PER_BATCH):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk_batch, strict=True))),
                ["file_path", "piece", "records"],
            )

    ship_package(spark)
    num_tasks = max(
        1,
        min(len(shards), spark.sparkContext.defaultParallelism),
        ceil(len(shards) / _SHARDS_PER_TASK),
    )
    shard_ids_df = spark.range(len(shards), numPartitions=num_tasks)
    chunks_df = shard_ids_df.mapInArrow(
        read_partition, "file_path STRING, piece LONG, records ARRAY<BINARY>"
    )
    records_df = chunks_df.withColumns(file_columns).select(
        "*", posexplode("records").alias("position", "record")
    )
    is_first_expr = "piece = 0 AND position = 0 AS is_first"
    return records_df.selectExpr(
        "file_path", *file_columns, is_first_expr, "string(record) AS record"
    )


def _concat_lines_by_folder(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Concatenate each folder's contiguous lines in Arrow to avoid creating a Python object per line."""
    folders = pc.run_end_encode(batch["folder"])
    lines = batch["line"]
    lines_by_folder = pa.ListArray.from_arrays(
        [0, *folders.run_ends.to_pylist()], lines
    )
    contents = pc.binary_join(lines_by_folder, pa.scalar(b"", lines.type))
    return zip(folders.values.to_pylist(), contents.to_pylist(), strict=True)


def _iter_csv_files(path: str, is_dir: bool | None = None) -> Iterator[str]:
    """Recursively yield CSV paths. ``is_dir`` comes from the parent listing to avoid a stat call per entry."""
    if is_dir is None:
        is_dir = os.path.isdir(path)
    if is_dir:
        for entry in sorted(os.scandir(path), key=attrgetter("name")):
            if not entry.name.startswith(_HIDDEN_PREFIXES):
                yield from _iter_csv_files(entry.path, entry.is_dir())
    elif path.endswith(".csv"):
        yield path


def _iter_chunks(path: str) -> Iterator[tuple[str, int, tuple[bytes, ...]]]:
    with open(path, "rb") as file:
        for chunk_index, records in enumerate(
            batched(filter(None, _iter_records(file)), _RECORDS_PER_CHUNK)
        ):
            yield f"file:{quote(path, _URI_SAFE_CHARS)}", chunk_index, records


def _iter_records(lines: Iterable[bytes]) -> Iterator[bytes]:
    """Group lines into CSV records, preserving newlines inside quoted fields."""
    buffer, quote_count = [], 0
    for line in lines:
        buffer.append(line)
        quote_count += line.count(b'"')
        if quote_count % 2 == 0:
            yield b"".join(buffer).removesuffix(b"\n")
            buffer.clear()
    yield b"".join(buffer)
