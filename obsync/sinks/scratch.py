"""Store intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

import re
import tempfile
from functools import cache
from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from obsync.sinks.files import PARQUET_OPTIONS

_FILE_BYTES = 128 << 20
_BROADCAST_FILE_BYTES = 512 << 10


def scratch_folder(spark: SparkSession) -> str:
    """A new path under ``<spark.checkpoint.dir>/obsync/<application id>``. Only local sessions may lack that."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = _folder_of_local_sessions()
    return f"{checkpoint_dir.rstrip('/')}/obsync/{sc.applicationId}/{uuid4().hex}"


@cache
def _folder_of_local_sessions() -> str:
    return tempfile.mkdtemp(prefix="obsync-")


def materialise(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage by writing it to Parquet and reading it back.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark)
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.options(**PARQUET_OPTIONS).schema(rows.schema).parquet(path)


def materialise_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialise the DataFrame and return it with a count or sum observed during the write (0 for empty input)."""
    observation = Observation()
    materialised_df = materialise(rows.observe(observation, metric.alias("total")))
    return materialised_df, observation.get["total"] or 0


def compact_partitions(rows: DataFrame) -> DataFrame:
    """Limit the partition count based on input size. Assumes the result is no larger than its input tables.

    The session's shuffle partition count is tuned for its largest input and would split a small result into tiny files.
    """
    num_files = max(1, ceil(input_bytes(rows) / _FILE_BYTES))
    return (
        rows.repartition(num_files)
        if num_files < int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        else rows
    )


def avoid_broadcast_unless_small(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent an automatic broadcast, unless the input tables are very small.

    Spark estimates from file size, but station-day rows can take up to 100 times as much space in driver memory.
    """
    return rows if input_bytes(rows) <= _BROADCAST_FILE_BYTES else rows.hint("merge")


def input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the DataFrame's input tables. Spark reports a very large value for unknown sizes."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
