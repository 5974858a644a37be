"""Filter large tables to a sparse set of station-days, in three increasingly selective stages.

1. A few date ranges are pushed down to the scan to skip partitions, row groups and pages.
2. A size-bounded Bloom filter drops most rows of other stations before the shuffle.
3. An exact semi join removes the rest. Only rows that passed the filter are shuffled.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

from obsync.operators.bloom import BLOOM_FILTER_CAPACITY, might_be_among
from obsync.operators.changes import classify_days, clean_incoming
from obsync.operators.keyed import lookup_join
from obsync.operators.skew import MAX_BROADCAST_KEYS
from obsync.operators.stored import with_record_keys
from obsync.runs import DayRange, Days, DaySet
from obsync.schemas import DAY_KEY
from obsync.session import run_concurrently
from obsync.sinks.scratch import materialise, avoid_broadcast_unless_small
from obsync.sinks.sketches import materialise_with_sketch
from obsync.specs import Source, Tables


@dataclass(frozen=True, eq=False)
class StationDays:
    """A set of ``size`` station-day ``keys``, their ``days``, and a prefilter (``screen``) with no false negatives."""

    keys: DataFrame
    size: int
    days: DaySet
    screen: Column

    @classmethod
    def of(
        cls,
        keys: DataFrame,
        broadcast_keys: int = MAX_BROADCAST_KEYS,
        screen_keys: int = BLOOM_FILTER_CAPACITY,
    ) -> "StationDays":
        """Build the set from distinct keys, dropping those with a null station or day.

        Sets of up to ``broadcast_keys`` keys are broadcast, which avoids a shuffle. Larger sets use a Bloom filter of
        at most ``screen_keys`` keys, taken from the days with the fewest keys. It is most selective there, and would
        drop little on a day that includes nearly every station.
        """
        keys = materialise(keys.select(DAY_KEY).dropna())
        # Safe to collect: there is at most one row per calendar day.
        day_counts = sorted(
            (count, day) for day, count in keys.groupBy("obs_day").count().collect()
        )
        running_totals = [0, *accumulate(count for count, _ in day_counts)]
        days = DaySet.of(day for _, day in day_counts)
        if running_totals[-1] <= broadcast_keys:
            return cls(broadcast(keys), running_totals[-1], days, lit(True))
        num_bloom_days = sum(total <= screen_keys for total in running_totals[1:])
        is_dense_day = col("obs_day").isin(
            [day for _, day in day_counts[num_bloom_days:]]
        )
        prefilter = is_dense_day | might_be_among(
            keys.filter(~is_dense_day), running_totals[num_bloom_days], DAY_KEY
        )
        # Force a sort-merge join: at about a byte per key in Parquet, Spark would broadcast millions for every join.
        return cls(keys.hint("merge"), running_totals[-1], days, prefilter)

    def select(self, df: DataFrame) -> DataFrame:
        """Filter keyed rows to these station-days."""
        return lookup_join(df.filter(self.screen), self.keys, DAY_KEY, "semi")

    def observations(self, tables: Tables, source: Source) -> list[DataFrame]:
        """Return each of the source's observation tables, filtered to these station-days."""
        return [self.select(df) for df in source.observations(tables, self.days)]

    def records(self, tables: Tables, source: Source) -> DataFrame:
        """Return the keyed records for these station-days from the source's stored table."""
        return self.select(with_record_keys(tables[source.stored_table], self.days))

    def classify(self, tables: Tables, source: Source) -> tuple[DataFrame, DataFrame]:
        """Return the classified daily rows and stored records for these station-days, scanning each table once."""
        filtered_dfs = [
            self.records(tables, source),
            *self.observations(tables, source),
        ]
        jobs = [lambda df=df: materialise_with_sketch(df) for df in filtered_dfs]
        records, *observations = run_concurrently(self.keys.sparkSession, jobs)
        incoming = clean_incoming(
            source.as_days(observations), source.stations(tables), source
        )
        return materialise(
            classify_days(incoming, records, source, observations)
        ), avoid_broadcast_unless_small(records)


@dataclass(frozen=True, eq=False)
class Coverage:
    """A date ``window`` covering all stations, plus any additional station-days (``further``) outside it."""

    window: DayRange
    further: StationDays | None = None

    @classmethod
    def of(cls, window: DayRange, keys: DataFrame) -> "Coverage":
        outside_window = StationDays.of(keys.filter(~window.covers("obs_day")))
        return cls(window, outside_window if outside_window.size else None)

    @property
    def days(self) -> Days:
        """The days that a scan must read for this coverage."""
        return (
            DaySet((self.window, *self.further.days.ranges))
            if self.further
            else self.window
        )

    def select(self, df: DataFrame) -> DataFrame:
        """Filter keyed rows to this coverage. Rows inside the window bypass the join."""
        in_window_df = df.filter(self.window.covers("obs_day"))
        return (
            in_window_df.unionByName(self.further.select(self._outside(df)))
            if self.further
            else in_window_df
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``select`` excludes."""
        return (
            lookup_join(self._outside(df), self.further.keys, DAY_KEY, "anti")
            if self.further
            else self._outside(df)
        )

    def _outside(self, df: DataFrame) -> DataFrame:
        return df.filter(~self.window.covers("obs_day"))


def collect_days(df: DataFrame, day_col: str = "obs_day") -> DaySet:
    """Collect the distinct non-null days in a column. The driver receives at most one row per calendar day."""
    return DaySet.of(day for (day,) in df.select(day_col).dropna().distinct().collect())
