"""Tables clustered by station and date, so a filter on either can skip most files.

The layout follows sort-tile-recursive packing (Leutenegger et al., ICDE 1997). For n files, the dates are split into
about sqrt(n) equally sized stripes, and each stripe is range-partitioned into files by station. A station then falls in
one file per stripe and a date in one stripe, so either lookup reads about sqrt(n) files.
"""

from collections.abc import Collection
from datetime import date
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    exists,
    lit,
    spark_partition_id,
    substring_index,
    when,
)

from obsync.functions.values import text_array
from obsync.runs import Days
from obsync.sinks.sketches import DaySketch
from obsync.sinks.tables import Table

ROWS_PER_FILE = 4_000_000


class ClusteredTable(Table):
    """A table laid out for data skipping. Any scan skips row groups by statistics; ``look_up`` prunes whole files.

    ``station`` names the station id column or struct field, and ``day`` is an expression for the row's date.
    """

    def __init__(
        self, spark: SparkSession, path: str, station: str, day: Column
    ) -> None:
        super().__init__(spark, path, partition_by=["stripe"])
        self._station = station
        self._day = day

    @property
    def is_clustered(self) -> bool:
        return "zones" in self._manifest

    def replace(self, df: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
        """Overwrite the table with ``df`` in a single range shuffle, recording hot station-days during the write."""
        # Safe to collect: there is only one row per calendar day.
        daily_counts = dict(df.groupBy(self._day).count().collect())
        num_files = max(1, ceil(sum(daily_counts.values()) / rows_per_file))
        daily_counts.pop(None, None)
        boundaries = _stripe_starts(daily_counts, ceil(sqrt(num_files)))
        # Salt duplicate keys with the input partition id, so even a hot station-day can be split across files.
        salted_df = df.withColumns(
            {
                "stripe": _stripe_index(self._day, boundaries),
                "_origin": spark_partition_id(),
            }
        )
        sort_cols = "stripe", self._station, self._day
        clustered_df = (
            salted_df.repartitionByRange(num_files, *sort_cols, "_origin")
            .drop("_origin")
            .sortWithinPartitions(*sort_cols)
        )

        version_dir = self._new_folder()
        sketch = DaySketch(self._station, self._day)
        (data_dir,) = self._write(sketch.watching(clustered_df), f"{version_dir}/rows")
        written_df = (
            self.spark.read.options(**self._options)
            .schema(df.schema)
            .parquet(f"{self._files.root}/{data_dir}")
        )
        self._zones_of(written_df).write.options(**self._options).parquet(
            f"{self._files.root}/{version_dir}/zones"
        )
        self._commit(
            [data_dir], sketch.noted_on(df).schema, zones=f"{version_dir}/zones"
        )
        return self.read()

    def zones(self) -> DataFrame:
        """Read the zone map: each ``file`` with its ``row_count`` and min/max station and date."""
        return self.spark.read.options(**self._options).parquet(
            f"{self._files.root}/{self._manifest['zones']}"
        )

    def look_up(
        self, stations: Collection[str] | None = None, days: Days | None = None
    ) -> DataFrame:
        """Read the files that may match a small set of ``stations`` on ``days``. Callers must still filter the rows."""
        zones_df = self.zones()
        if stations is not None:
            zone_min, zone_max = col("first_station"), col("last_station")
            zones_df = zones_df.filter(
                exists(
                    text_array(stations),
                    lambda station: station.between(zone_min, zone_max),
                )
            )
        if days is not None:
            zone_min, zone_max = col("first_day"), col("last_day")
            overlaps = [
                (zone_max >= (day_range.start or zone_min))
                & (zone_min <= (day_range.end or zone_max))
                for day_range in days.ranges
            ]
            zones_df = zones_df.filter(
                array_contains(array(lit(False), *overlaps), True)
            )
        # Safe to collect: a full table scan would list at least as many file names on the driver.
        return self._read(
            [
                f"{self._folders[0]}/{file}"
                for (file,) in zones_df.select("file").collect()
            ]
        )

    def _zones_of(self, written_df: DataFrame) -> DataFrame:
        return written_df.groupBy(
            substring_index("_metadata.file_path", "/", -2).alias("file")
        ).agg(
            F.count("*").alias("row_count"),
            F.min(self._station).alias("first_station"),
            F.max(self._station).alias("last_station"),
            F.min(self._day).alias("first_day"),
            F.max(self._day).alias("last_day"),
        )


def _stripe_starts(daily_counts: dict[date, int], num_stripes: int) -> list[date]:
    """Return the start date of every stripe but the first, chosen to roughly balance row counts."""
    start_by_stripe = {}
    cumulative_rows = 0
    total_rows = sum(daily_counts.values())
    for day, count in sorted(daily_counts.items()):
        start_by_stripe.setdefault(cumulative_rows * num_stripes // total_rows, day)
        cumulative_rows += count
    return list(start_by_stripe.values())[1:]


def _stripe_index(day: Column, boundaries: list[date], offset: int = 0) -> Column:
    """Build a binary search expression that counts the ``boundaries`` on or before ``day``; 0 for null."""
    if not boundaries:
        return lit(offset)
    mid = len(boundaries) // 2
    right_branch = _stripe_index(day, boundaries[mid + 1 :], offset + mid + 1)
    return when(day >= boundaries[mid], right_branch).otherwise(
        _stripe_index(day, boundaries[:mid], offset)
    )
