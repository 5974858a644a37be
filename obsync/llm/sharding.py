"""Deterministic shuffling and sharding, using only built-in Spark functions.

Rows are numbered from 0 in id order. A keyed Feistel network with cycle walking (Black and Rogaway, CT-RSA 2002) maps
each row number to a shuffled position, and positions are assigned to shards round-robin. A row's shard and slot can
therefore be computed from its row number alone, and the mapping is invertible: a reader can look up the row in any
slot, and a numbered corpus can be reshuffled with a new seed without sorting it again.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from obsync.sinks.files import PARQUET_OPTIONS, Files
from obsync.sinks.scratch import materialise_with_metric

# ``monotonically_increasing_id`` stores the per-partition row index in these low bits and the partition id above them.
_SERIAL_BITS = 33
_STEPS_PER_LOOP = 8

# Metadata for a shard directory. Parquet readers skip paths that start with an underscore.
_LAYOUT_FILE = "_layout.json"
_MANIFEST_PATH = "_written/files"


class CorruptShardsError(OSError):
    """Raised when the files in a shard directory do not match its manifest."""


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of ``range(size)``, determined by ``seed``."""

    size: int
    seed: int = 0
    rounds: int = 8

    def permute(self, index: Column) -> Column:
        """Map an index to its shuffled position."""
        n_high, n_low = self._halves

        def forward_round(value: Column, round_no: Column) -> Column:
            right = _low_bits(value, n_low)
            return shiftleft(right, n_high) + shiftright(value, n_low).bitwiseXOR(
                self._noise(right, round_no)
            )

        return self._walk(index, forward_round, range(self.rounds))

    def invert(self, position: Column) -> Column:
        """Map a shuffled position back to its original index. This is the inverse of ``permute``."""
        n_high, n_low = self._halves

        def inverse_round(value: Column, round_no: Column) -> Column:
            right = shiftright(value, n_high)
            return (
                shiftleft(
                    _low_bits(value, n_high).bitwiseXOR(self._noise(right, round_no)),
                    n_low,
                )
                + right
            )

        return self._walk(position, inverse_round, reversed(range(self.rounds)))

    @property
    def _halves(self) -> tuple[int, int]:
        """Bit widths of the high and low halves. They may differ by one, so under half the domain is out of range."""
        n_bits = max(2, (self.size - 1).bit_length())
        return n_bits - n_bits // 2, n_bits // 2

    def _noise(self, half: Column, round_no: Column) -> Column:
        return _low_bits(
            xxhash64(lit(self.seed).cast("long"), round_no, half), self._halves[0]
        )

    def _walk(
        self,
        start: Column,
        round_fn: Callable[[Column, Column], Column],
        round_order: Iterable[int],
    ) -> Column:
        """Cycle-walk: apply the Feistel network repeatedly until the value is below ``size``.

        SQL has no unbounded loops, so fixed-length loops are nested to allow one step per out-of-range value, which is
        an upper bound on the walk length. A value that is already in range skips all inner loops.
        """
        round_numbers = array(*map(lit, round_order))

        def apply_network(value: Column) -> Column:
            return aggregate(round_numbers, value, round_fn)

        def cycle_walk(value: Column, max_steps: int) -> Column:
            if max_steps <= 1:
                next_value = apply_network(value)
            else:
                iterations = array_repeat(lit(0), _STEPS_PER_LOOP)
                inner_steps = -(-max_steps // _STEPS_PER_LOOP)
                next_value = aggregate(
                    iterations, value, lambda acc, _: cycle_walk(acc, inner_steps)
                )
            return when(value < self.size, value).otherwise(next_value)

        n_out_of_range = 2 ** sum(self._halves) - self.size
        return aggregate(
            round_numbers,
            start.cast("long"),
            round_fn,
            lambda value: cycle_walk(value, n_out_of_range),
        )


@dataclass(frozen=True)
class NumberedCorpus:
    """Materialised ``rows`` with a contiguous ``row_no`` from 0 to ``size`` - 1."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, docs: DataFrame) -> "NumberedCorpus":
        """Assign row numbers ordered by ``doc_id`` (nulls first) and then content hash, using one range shuffle.

        The partition key includes the input partition id, so even identical rows are spread across tasks.
        """
        content_hash = xxhash64(to_json(struct("*")))
        partition_key = struct(
            "doc_id",
            content_hash.alias("content"),
            spark_partition_id().alias("origin"),
        )
        keyed = docs.select(struct("*").alias("row"), partition_key.alias("key"))
        sorted_rows = keyed.repartitionByRange("key").sortWithinPartitions(
            "key.doc_id", "key.content"
        )
        indexed_rows = sorted_rows.select(
            "row", monotonically_increasing_id().alias("serial")
        )
        materialised, n_rows = materialise_with_metric(indexed_rows, count("*"))

        # The offsets table has one row per shuffle partition, regardless of corpus size.
        materialised = materialised.withColumn(
            "range", shiftright("serial", _SERIAL_BITS)
        )
        partition_offset = F.sum("count").over(Window.orderBy("range")) - col("count")
        offsets = (
            materialised.groupBy("range")
            .count()
            .select("range", partition_offset.alias("offset"))
        )
        row = col("row").withField(
            "row_no", col("offset") + _low_bits(col("serial"), _SERIAL_BITS)
        )
        return cls(
            materialised.join(broadcast(offsets), "range")
            .select(row.alias("row"))
            .select("row.*"),
            n_rows,
        )

    def shuffled(self, n_shards: int, seed: int = 0) -> DataFrame:
        """Add ``shard`` and ``slot`` columns. This is only a projection and does not trigger a Spark shuffle."""
        if n_shards < 1:
            raise ValueError("there must be at least one shard")
        df = self.rows.withColumn(
            "slot", FeistelPermutation(self.size, seed).permute(col("row_no"))
        )
        return df.withColumns(
            {
                "shard": (col("slot") % n_shards).cast("int"),
                "slot": expr(f"slot div {n_shards}"),
            }
        )

    def row_no_at(
        self, shard: Column, slot: Column, n_shards: int, seed: int = 0
    ) -> Column:
        """Return the row number that ``shuffled`` assigns to a slot, or null past the end of the shard."""
        position = slot.cast("long") * n_shards + shard
        return when(
            position < self.size, FeistelPermutation(self.size, seed).invert(position)
        )


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_no``, ``shard`` and ``slot`` columns to ``docs``, replacing any existing columns with those names.

    Shard row counts differ by at most one, and slots are contiguous from 0 within each shard. The result depends on the
    rows and the seed, not on input order or partitioning. Every row gets its own slot, including rows with null ids or
    texts, duplicate ids and exact duplicates. Long texts add no cost beyond their size. Empty input gives empty output.

    All columns are shuffled during row numbering, so drop the text first if only the assignments are needed.
    """
    return NumberedCorpus.of(docs).shuffled(n_shards, seed)


def write_shards(df: DataFrame, shard_dir: str, slots_per_file: int = 100_000) -> None:
    """Write rows with ``shard`` and ``slot`` to a new directory as Parquet, partitioned by ``shard``, ``first_slot``.

    Each file holds a sorted, contiguous slot range, so multiple tasks can write one shard and readers can locate the
    file for any slot directly. An existing ``first_slot`` column is replaced. Empty input gives a directory with no
    shards. File sizes are recorded in a manifest and the layout file is written last, so ``read_shards`` never treats
    an interrupted write or a partial copy as complete.
    """
    partition_cols = ["shard", "first_slot"]
    rows = df.withColumn("first_slot", col("slot") - col("slot") % slots_per_file)
    sorted_rows = rows.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "slot"
    )
    sorted_rows.write.options(**PARQUET_OPTIONS).partitionBy(*partition_cols).parquet(
        shard_dir
    )
    manifest, n_shards = materialise_with_metric(
        _list_shard_files(df.sparkSession, shard_dir), F.max("shard") + 1
    )
    manifest.write.options(**PARQUET_OPTIONS).parquet(f"{shard_dir}/{_MANIFEST_PATH}")
    layout = {
        "shards": n_shards,
        "slots_per_file": slots_per_file,
        "schema": rows.schema.jsonValue(),
    }
    Files(df.sparkSession, shard_dir).publish("", _LAYOUT_FILE, json.dumps(layout))


def find_corrupt_files(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Return shard files that do not match the manifest, with ``problem`` set to 'missing', 'resized' or 'extra'.

    Files are identified by ``shard``, ``first_slot`` and ``name``, so this also works on a copy of the directory. No
    shard file is opened; corruption inside a Parquet page is detected by its checksum at read time.
    """
    manifest = spark.read.parquet(f"{shard_dir}/{_MANIFEST_PATH}").withColumnRenamed(
        "length", "written"
    )
    joined = manifest.join(
        _list_shard_files(spark, shard_dir), ["shard", "first_slot", "name"], "full"
    )
    problem = (
        when(col("length").isNull(), "missing")
        .when(col("written").isNull(), "extra")
        .otherwise("resized")
    )
    return joined.filter("NOT length <=> written").select(
        "shard", "first_slot", "name", problem.alias("problem")
    )


def read_shards(
    spark: SparkSession, shard_dir: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read the rows at shuffled positions ``[start, stop)`` from the directory containing all the shards.

    Positions are assigned round-robin, so a training run that has consumed n rows can resume at ``start=n`` with any
    number of readers. Only files that overlap the range are opened. A ``position`` column is added, replacing any
    existing one. The result is empty if the range starts past the last row or the shards were written from empty input.

    Raises ``CorruptShardsError`` if ``find_corrupt_files`` reports a file in the range. Other files are ignored.
    """
    layout = json.loads(Files(spark, shard_dir).read_text(_LAYOUT_FILE))
    df = (
        spark.read.options(**PARQUET_OPTIONS)
        .schema(StructType.fromJson(layout["schema"]))
        .parquet(shard_dir)
    )

    def to_position(slot: Column) -> Column:
        return slot * layout["shards"] + col("shard")

    def in_range(first_slot: Column, last_slot: Column) -> Column:
        meets_lower_bound = to_position(last_slot) >= start
        return (
            meets_lower_bound
            if stop is None
            else meets_lower_bound & (to_position(first_slot) < stop)
        )

    slot = col("slot")
    file_start = col("first_slot")
    file_in_range = in_range(file_start, file_start + layout["slots_per_file"] - 1)
    if file := find_corrupt_files(spark, shard_dir).filter(file_in_range).first():
        raise CorruptShardsError(
            f"{shard_dir}/shard={file.shard}/first_slot={file.first_slot}/{file.name} is {file.problem}"
        )
    return (
        df.filter(file_in_range & in_range(slot, slot))
        .withColumn("position", to_position(slot))
        .drop("first_slot")
    )


def _list_shard_files(spark: SparkSession, shard_dir: str) -> DataFrame:
    files = spark.read.load(shard_dir, "binaryFile", recursiveFileLookup=True)
    shard, first_slot = (
        regexp_extract("path", r"/shard=(\d+)/first_slot=(\d+)/[^/]+\z", group)
        for group in (1, 2)
    )
    partition_cols = shard.try_cast("int").alias("shard"), first_slot.try_cast(
        "long"
    ).alias("first_slot")
    return files.select(
        *partition_cols, substring_index("path", "/", -1).alias("name"), "length"
    )


def _low_bits(value: Column, n_bits: int) -> Column:
    return value.bitwiseAND(lit((1 << n_bits) - 1).cast("long"))
