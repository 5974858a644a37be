"""Detect hot station-day keys during a write, so that downstream jobs need no extra scan to find skew.

Each write task keeps a fixed-size frequent-items sketch (Misra and Gries, 1982), which Spark merges as tasks finish.
The few heavy hitters are stored in the station column's metadata, so they are persisted with the table schema and
survive filters and renames. Like a sample, they only affect the choice of query plan, never the results.
"""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    substring_index,
    to_json,
    when,
)

from obsync.functions.values import text_array
from obsync.schemas import DAY_KEY
from obsync.sinks.scratch import materialise
from obsync.sinks.tables import Table

_HOT_KEYS_METADATA_KEY = "frequent_days"
# Gives each task's sketch 4,096 slots. The count error is at most 3.5 * rows / slots, and a key is reported once its
# count is guaranteed to exceed that bound.
_MAX_TRACKED_KEYS = 3000
_SKETCH_ERROR_FRACTION = 2 * 3.5 / 4096
# Keys with fewer rows than this cannot skew a join, so they are not recorded.
_MIN_HOT_KEY_ROWS = 100


@dataclass(frozen=True)
class FrequentDays:
    """Upper bounds on the row counts of hot station-day ``keys``. Every other key has at most ``unseen`` rows."""

    keys: list[str]
    counts: list[int]
    unseen: int

    @classmethod
    def noted_in(cls, df: DataFrame) -> "FrequentDays | None":
        """Return the hot-key statistics recorded when ``df`` or its source table was written, if any."""
        stats = df.schema["station_id"].metadata.get(_HOT_KEYS_METADATA_KEY)
        return cls(**stats) if stats else None

    def above(self, threshold: int) -> list[str]:
        return [
            key
            for key, count in zip(self.keys, self.counts, strict=True)
            if count > threshold
        ]


class DaySketch:
    """Collects station-day frequencies during a single write. ``station`` may name a nested struct field."""

    def __init__(self, station: str, day: Column) -> None:
        self._column = station.partition(".")[0]
        self._key = concat_ws(
            " ", coalesce(day.cast("string"), lit("undated")), station
        )
        self._seen = Observation()

    def watching(self, df: DataFrame) -> DataFrame:
        """Attach the sketch to ``df`` as an observation. Write the returned DataFrame to populate it."""
        top_k = call_function(
            "approx_top_k", self._key, lit(_MAX_TRACKED_KEYS), lit(_MAX_TRACKED_KEYS)
        )
        hot_keys_json = to_json(
            F.filter(top_k, lambda entry: entry["count"] > _MIN_HOT_KEY_ROWS)
        )
        return df.observe(
            self._seen, hot_keys_json.alias("frequent"), F.count("*").alias("rows")
        )

    @property
    def row_count(self) -> int:
        return self._seen.get["rows"]

    def noted_on(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the hot-key statistics from the write in its station column's metadata."""
        entries = json.loads(self._seen.get["frequent"])
        unseen_bound = max(
            _MIN_HOT_KEY_ROWS, ceil(self.row_count * _SKETCH_ERROR_FRACTION)
        )
        stats = FrequentDays(
            [entry["item"] for entry in entries],
            [entry["count"] for entry in entries],
            unseen_bound,
        )
        return df.withMetadata(self._column, {_HOT_KEYS_METADATA_KEY: asdict(stats)})


class SketchedTable(Table):
    """A table that exposes its hot station-day keys to readers through schema metadata."""

    def replace_sketched(self, df: DataFrame, sketch: DaySketch) -> None:
        folders = self._write(sketch.watching(df))
        self._commit(folders, sketch.noted_on(df).schema)


def materialise_with_sketch(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame keyed by station-day and record its hot keys in column metadata."""
    sketch = DaySketch("station_id", col("obs_day"))
    return sketch.noted_on(materialise(sketch.watching(df)))


def copy_hot_key_metadata(df: DataFrame, column: str, struct_column: str) -> DataFrame:
    """Copy hot-key metadata from a struct column to a column extracted from it."""
    metadata = df.schema[struct_column].metadata
    return (
        df.withMetadata(column, metadata) if _HOT_KEYS_METADATA_KEY in metadata else df
    )


def to_day_keys_df(spark: SparkSession, keys: Iterable[str]) -> DataFrame:
    """Parse sketch keys into a DataFrame of ``station_id`` and ``obs_day``."""
    df = spark.range(1, numPartitions=1).select(
        explode(text_array(sorted(keys))).alias("key")
    )
    day = substring_index("key", " ", 1).try_cast("date")
    has_station = col("key").contains(" ")
    return df.select(
        when(has_station, expr("substring(key, instr(key, ' ') + 1)")), day
    ).toDF(*DAY_KEY)
