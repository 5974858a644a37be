"""Helpers for passing text to Python workers in Arrow batches of similar byte size, regardless of text length."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from obsync.session import ship_package

# Small enough for the arrays derived from one batch to fit in the CPU cache.
BATCH_BYTES = 256 << 10

# Per-row overhead added to the text size, so that a batch of empty texts is also bounded.
_ROW_BYTES = 64

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and lower the Arrow batch size, unless it is already configured.

    By default a task buffers 64 MB of text before sending any to Python, and both sides hold several copies of it.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "2m")


def encode_utf8(text_col: Column | str = "text") -> Column:
    """Encode text as a UTF-8 binary column named ``text``, treating null as empty."""
    return coalesce(text_col, lit("")).cast("binary").alias("text")


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each batch with the row whose ``text`` brings it to ``target_bytes``."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        start = 0
        while start < len(batch):
            stop = min(
                len(batch),
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def apply_text_udf(
    func: Callable[[Iterator[list[bytes]]], Iterator[pa.Array]],
    return_type: str,
    text_col: Column | str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF yielding one array per batch. Other columns stay in the JVM."""

    @arrow_udf(return_type)
    def text_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = rebatch_by_bytes(
            (pa.record_batch({"text": array}) for array in arrays), batch_bytes
        )
        yield from func(batch["text"].to_pylist() for batch in batches)

    return text_udf(encode_utf8(text_col))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose sizes sum to less than ``limit``, excluding each slice's last entry."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])
