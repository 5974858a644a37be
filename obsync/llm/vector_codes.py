"""Product quantisation of vectors to one byte per subvector, using exact integer k-means over all rows.

Each task splits its vectors into bounded blocks and persists one metric tree per subspace per block. Each iteration
traverses the persisted trees with the current codebooks and shuffles only one set of partial sums per task. Vectors are
never shuffled, and only the fixed-size codebooks are collected to the driver. Results do not depend on block boundaries.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    conv,
    desc,
    flatten,
    forall,
    from_json,
    get,
    lit,
    size,
    struct,
    substring,
    transform,
)
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from obsync.llm.anchors import Forest
from obsync.sinks.files import PARQUET_OPTIONS, Files
from obsync.sinks.scratch import scratch_folder

# Each serialised forest takes megabytes, so the Parquet writer must check the row group size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
    "compression": "zstd",
}

_CODEBOOKS_FILE = "codebooks.json"


@dataclass(frozen=True)
class Quantiser:
    """Product quantisation settings.

    Each component x is converted to floor(``scale`` * x). Vectors are split into ``parts`` subvectors, each with a
    codebook of ``entries`` centroids trained for ``rounds`` iterations. ``block_components`` and ``leaf_points`` only
    affect tree size.
    """

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = 256
    block_components: int = 1 << 19
    leaf_points: int = 32

    def __post_init__(self) -> None:
        if not 1 <= self.entries <= 256:
            raise ValueError(
                "a code has one byte per part, so a codebook has 1 to 256 entries"
            )

    def whole_numbers(self, vectors: pa.Array) -> np.ndarray:
        """Scale and floor equal-length vectors into an int64 matrix with one row per vector."""
        matrix = np.floor(
            vectors.flatten().to_numpy().astype(np.float64) * self.scale
        ).reshape(len(vectors), -1)
        if np.abs(matrix).max() > (limit := isqrt((2**61 - 1) // matrix.shape[1])):
            raise ValueError(
                f"with components beyond ±{limit // self.scale}, errors may not fit 64 bits; lower scale"
            )
        return matrix.astype(np.int64)


@dataclass(frozen=True, eq=False)
class EncodedVectors:
    """Encoded ``rows`` with ``code`` and ``error`` columns, and ``codebooks`` indexed by subspace, centroid and dimension."""

    rows: DataFrame
    codebooks: np.ndarray
    quantiser: Quantiser

    def save_codebooks(self, folder: str) -> None:
        """Save the codebooks and settings for ``encode_vectors``.

        Saved codebooks are immutable, because codes are only valid for the codebooks that produced them.
        """
        if not self.codebooks.size:
            raise ValueError(
                "no vector could be coded, so there are no codebooks to save"
            )
        model = {
            "quantiser": asdict(self.quantiser),
            "codebooks": self.codebooks.tolist(),
        }
        Files(self.rows.sparkSession, folder).publish(
            "", _CODEBOOKS_FILE, json.dumps(model)
        )

    def decoded(self) -> DataFrame:
        """Return the rows with a ``decoded`` column holding the integer vector reconstructed from each code."""
        codebooks = from_json(
            lit(str(self.codebooks.tolist())), "array<array<array<long>>>"
        )

        def lookup_centroid(codebook, subspace):
            return get(
                codebook,
                conv(F.hex(substring("code", subspace + 1, 1)), 16, 10).cast("int"),
            )

        return self.rows.withColumn(
            "decoded", flatten(transform(codebooks, lookup_centroid))
        )


def compress_vectors(
    vectors: DataFrame, quantiser: Quantiser = Quantiser()
) -> EncodedVectors:
    """Train codebooks on all rows (``vec_id``, ``embedding``) and replace each vector with ``code`` and ``error``.

    Centroids are initialised from the vectors with the smallest ids (nulls last, ties broken by value), so codebooks
    are smaller when there are too few rows. Each iteration assigns every subvector to its nearest centroid (lowest
    index on ties) and updates each non-empty centroid to the floored mean of its subvectors. ``code`` holds the final
    centroid index of each subvector, and ``error`` is the sum of squared distances.

    Rows with a null vector, or a null or non-finite component, are dropped. The vector length is inferred as the most
    common length divisible by ``parts`` (shortest on ties). Rows of any other length, including empty vectors, are kept
    with a null code and error. Rows are not deduplicated. Other columns pass through, except that existing ``code`` and
    ``error`` columns are overwritten. Empty input produces no rows and empty codebooks.

    Raises if a component is large enough that the error could overflow 64 bits (beyond +/-741,455 with the default
    settings and 64 dimensions).
    """
    finite_df = _filter_finite_vectors(vectors)
    length = _infer_vector_length(finite_df, quantiser.parts)
    if length < 0:
        return _build_encoded_vectors(
            finite_df, None, np.zeros((quantiser.parts, 0, 0), np.int64), quantiser
        )
    length_matches = size("embedding") == length
    forests_df = _build_forests(finite_df.filter(length_matches), quantiser, length)
    codebooks = _init_codebooks(finite_df.filter(length_matches), quantiser)
    for _ in range(quantiser.rounds):
        codebooks = _update_codebooks(codebooks, forests_df)
    return _build_encoded_vectors(
        finite_df.filter(~length_matches), forests_df, codebooks, quantiser
    )


def encode_vectors(vectors: DataFrame, folder: str) -> EncodedVectors:
    """Encode new rows with the codebooks saved in ``folder``, so that new codes are compatible with existing ones.

    Requires no training or shuffle. The expected vector length comes from the codebooks; invalid rows are otherwise
    handled as in ``compress_vectors``. A vector encoded there gets the same code and error here.
    """
    model = json.loads(Files(vectors.sparkSession, folder).read_text(_CODEBOOKS_FILE))
    quantiser = Quantiser(**model["quantiser"])
    codebooks = np.array(model["codebooks"], np.int64)
    finite_df = _filter_finite_vectors(vectors)
    length = codebooks[:, 0].size
    length_matches = size("embedding") == length
    return _build_encoded_vectors(
        finite_df.filter(~length_matches),
        _build_forests(finite_df.filter(length_matches), quantiser, length),
        codebooks,
        quantiser,
    )


def _filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Keep rows whose ``embedding`` has only finite components, packing the other columns into a ``row`` struct."""
    other_columns = struct(
        *[col("row")[name].alias(name) for name in df.columns if name != "embedding"]
    )
    packed_df = df.select(struct("*").alias("row"), "embedding").select(
        other_columns.alias("row"), "embedding"
    )
    return packed_df.filter(
        forall("embedding", lambda component: F.abs(component) < float("inf"))
    )


def _build_encoded_vectors(
    invalid_df: DataFrame,
    forests_df: DataFrame | None,
    codebooks: np.ndarray,
    quantiser: Quantiser,
) -> EncodedVectors:
    encoded_df = invalid_df.selectExpr(
        "row", "binary(NULL) AS code", "bigint(NULL) AS error"
    )
    if forests_df is not None:
        encoded_df = _encode(forests_df, codebooks).unionByName(encoded_df)
    row = col("row").withField("code", col("code")).withField("error", col("error"))
    return EncodedVectors(
        encoded_df.select(row.alias("row")).select("row.*"), codebooks, quantiser
    )


def _infer_vector_length(df: DataFrame, parts: int) -> int:
    """Return the most common non-zero vector length divisible by ``parts``, or -1 if there is none."""
    lengths_df = (
        df.groupBy(size("embedding").alias("length"))
        .count()
        .filter(f"length > 0 AND length % {parts} = 0")
    )
    most_common = lengths_df.orderBy(desc("count"), "length").first()
    return most_common.length if most_common else -1


def _init_codebooks(df: DataFrame, quantiser: Quantiser) -> np.ndarray:
    seeds_df = (
        df.orderBy(asc_nulls_last("row.vec_id"), "embedding")
        .limit(quantiser.entries)
        .select("embedding")
    )
    matrix = quantiser.whole_numbers(
        pa.array([vector for (vector,) in seeds_df.collect()], pa.list_(pa.float64()))
    )
    return np.ascontiguousarray(
        matrix.reshape(len(matrix), quantiser.parts, -1).swapaxes(0, 1)
    )


def _build_forests(df: DataFrame, quantiser: Quantiser, length: int) -> DataFrame:
    """Materialise one row per block, with the vectors in a serialised ``forest`` and the other columns in ``rows``."""

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, max(1, quantiser.block_components // length)):
            forest = Forest.build(
                quantiser.whole_numbers(block["embedding"]),
                quantiser.parts,
                quantiser.leaf_points,
            )
            block_rows = pa.ListArray.from_arrays([0, len(block)], block["row"])
            yield pa.record_batch({"rows": block_rows, "forest": [forest.to_bytes()]})

    schema = (
        StructType()
        .add("rows", ArrayType(df.schema["row"].dataType))
        .add("forest", BinaryType())
    )
    folder = scratch_folder(df.sparkSession)
    df.mapInArrow(build_partition, schema).write.options(
        **PARQUET_OPTIONS, **_LARGE_ROW_WRITE_OPTIONS
    ).parquet(folder)
    return (
        df.sparkSession.read.options(**PARQUET_OPTIONS).schema(schema).parquet(folder)
    )


def _blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= block_size:
            yield buffer.slice(0, block_size)
            buffer = buffer.slice(block_size)
    if buffer is not None and len(buffer):
        yield buffer


def _update_codebooks(codebooks: np.ndarray, forests_df: DataFrame) -> np.ndarray:
    """Run one k-means iteration and return the updated codebooks."""
    shape = (*codebooks.shape[:2], codebooks.shape[2] + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros(shape, np.int64)
        for batch in batches:
            for forest_bytes in batch["forest"]:
                partial_sums += Forest.from_bytes(forest_bytes.as_py()).totals(
                    codebooks
                )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partial_sums),
                "total": partial_sums[partial_sums != 0],
            }
        )

    sums = (
        forests_df.select("forest")
        .mapInArrow(sum_partition, "cell long, total long")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.put(*(column.to_numpy() for column in sums.columns))
    counts = totals[..., -1:]
    return np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), codebooks)


def _encode(forests_df: DataFrame, codebooks: np.ndarray) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_rows, forest_bytes in zip(
                batch["rows"], batch["forest"], strict=True
            ):
                centroid_ids, errors = Forest.from_bytes(forest_bytes.as_py()).assign(
                    codebooks
                )
                codes = list(map(bytes, centroid_ids.astype(np.uint8)))
                yield pa.record_batch(
                    {
                        "row": block_rows.values,
                        "code": codes,
                        "error": errors.sum(axis=1),
                    }
                )

    row_type = forests_df.schema["rows"].dataType.elementType
    schema = (
        StructType()
        .add("row", row_type)
        .add("code", BinaryType())
        .add("error", LongType())
    )
    return forests_df.mapInArrow(encode_partition, schema)
