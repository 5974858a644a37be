"""Helpers for running streaming queries and writing their output to tables.

Late rows must never be dropped, so watermarks cannot be used to evict state. Streams that upsert one row per key are
therefore stateless and accumulate their results in the output tables. Append-only streams keep their state in RocksDB,
which is bounded by disk rather than memory. Each table commits a batch together with its batch ID, so replaying a batch
after a restart is idempotent.

A merge rewrites only the affected partitions: days, or ``buckets`` of stations or IDs. Streams partitioned by day also
accept ``buckets`` to subpartition by station once a day's data is much larger than a batch.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from obsync.sinks.tables import MergedTable, empty_dataframe
from obsync.sinks.workspace import Workspace

# With changelog checkpointing, each batch uploads only its changed keys and full snapshots are taken in the background.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_stream_start_lock = Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a file stream.

    Attributes:
        files_per_batch: Maximum files per source in one micro-batch. Defaults to all available files.
        poll_seconds: Polling interval for a long-running stream. By default, stop after processing the available files.
    """

    files_per_batch: int | None = None
    poll_seconds: float | None = None

    @property
    def options(self) -> dict[str, str]:
        rate_limit = (
            {"maxFilesPerTrigger": str(self.files_per_batch)}
            if self.files_per_batch
            else {}
        )
        # By default Spark ignores files modified over a week before the newest one, which could skip restored files.
        return {"maxFileAge": "36500d", **rate_limit}

    @property
    def trigger(self) -> dict[str, str | bool]:
        return (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )


AVAILABLE_NOW = Pace()


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    workspace: Workspace,
    name: str,
    trigger_config: Pace,
) -> None:
    """Call ``write_batch`` with each micro-batch and its ID, resuming from the checkpoint for ``name``."""
    writer = stream.writeStream.foreachBatch(write_batch).trigger(
        **trigger_config.trigger
    )
    with _use_rocksdb_state_store(workspace.spark):
        query = writer.option(
            "checkpointLocation", workspace.path("checkpoints", name)
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable the RocksDB state store. Queries copy the session config on start, so wrap only that call."""
    with _stream_start_lock:
        original_conf = {key: spark.conf.get(key, None) for key in _ROCKSDB_STATE_CONF}
        try:
            for key, value in _ROCKSDB_STATE_CONF.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def append_stream(
    stream: DataFrame, workspace: Workspace, name: str, trigger_config: Pace
) -> DataFrame:
    """Append a possibly stateful stream to the named table and return its contents after the stream stops."""
    table = workspace.table(name)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The batch is already committed, but it must still be evaluated to update the state store.
            batch.write.format("noop").mode("append").save()
        else:
            table.append(batch, batch_id, compact=False)

    run_stream(stream, append_batch, workspace, name, trigger_config)
    return table.read_or_empty(stream.schema)


def merge_stream(
    stream: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    partition_expr: str,
    workspace: Workspace,
    name: str,
    trigger_config: Pace,
) -> DataFrame:
    """Merge a stream into the named ``MergedTable`` and return its contents after the stream stops."""
    table = MergedTable(workspace.spark, workspace.path(name), combine, partition_expr)
    run_stream(stream, table.merge, workspace, name, trigger_config)
    return (
        table.read()
        if table.exists()
        else combine(empty_dataframe(workspace.spark, stream.schema))
    )


@contextmanager
def sized(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache and materialize a batch so it is computed once and Spark bases broadcast decisions on its actual size."""
    batch.persist().count()
    try:
        yield batch
    finally:
        batch.unpersist()
