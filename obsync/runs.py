"""The run date and the date ranges that a run processes."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from heapq import nlargest
from itertools import batched, chain, pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from obsync.functions.dates import timestamp_ntz_literal

LOOKBACK_DAYS = 31

# Limits predicate size: a scan evaluates each range of a ``DaySet`` against every row group and row that it reads.
MAX_RANGES = 128

# Jobs never read the system clock, so reruns are deterministic. The CLI passes in today's date.
DEFAULT_RUN_DATE = date(2024, 3, 31)
DEFAULT_CUT_OFF = datetime.combine(DEFAULT_RUN_DATE + timedelta(days=1), time.min)
DEFAULT_WATERMARK = DEFAULT_CUT_OFF - timedelta(days=4)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``start`` to ``end``; a missing bound leaves that side unbounded.

    The inclusive wall-clock bounds ``start_time`` and ``end_time`` narrow the first and last day for timestamped
    observations. Daily rows and stored records always match on whole days.
    """

    start: date | None = None
    end: date | None = None
    start_time: time | None = None
    end_time: time | None = None

    @classmethod
    def between(
        cls, start: date | datetime | None, end: date | datetime | None
    ) -> DayRange:
        """Build a range from two bounds, each either a date or a datetime."""
        lower, upper = (
            (dt.date(), dt.time()) if isinstance(dt, datetime) else (dt, None)
            for dt in (start, end)
        )
        return cls(lower[0], upper[0], lower[1], upper[1])

    def __post_init__(self) -> None:
        if (self.start or date.min, self.start_time or time.min) > (
            self.end or date.max,
            self.end_time or time.max,
        ):
            raise ValueError(f"the range {self} starts after its end")

    def __str__(self) -> str:
        start_suffix, end_suffix = (
            f"T{t:%H%M%S.%f}" if t else "" for t in (self.start_time, self.end_time)
        )
        return f"{self.start or 'earliest'}{start_suffix}_{self.end or 'latest'}{end_suffix}"

    @property
    def ranges(self) -> tuple[DayRange, ...]:
        return (self,)

    def whole_months(self) -> DayRange:
        """Return the range expanded to full calendar months."""
        month_end = self.end and self.end.replace(
            day=monthrange(self.end.year, self.end.month)[1]
        )
        return DayRange(self.start and self.start.replace(day=1), month_end)

    def widened(self) -> DayRange:
        """Pad both ends by one day: the service filters by instant, and UTC offsets can shift a record by a day."""
        one_day = timedelta(days=1)
        return DayRange(
            self.start and self.start - one_day, self.end and self.end + one_day
        )

    def dates(self) -> list[date]:
        """List every date in the range. Both bounds must be set."""
        return [
            self.start + timedelta(days=offset)
            for offset in range((self.end - self.start).days + 1)
        ]

    def covers(self, column: str | Column, data_type: str = "date") -> Column:
        """Build a range predicate for a date, ``timestamp_ntz`` or ISO ``string`` column; false for null.

        The bounds are cast to the column's type, never the reverse, to allow predicate pushdown.
        """
        value = col(column) if isinstance(column, str) else column
        condition = value.isNotNull()
        if self.start:
            condition &= value >= lit(self.start.isoformat()).cast(data_type)
        if self.end and self.end < date.max:
            condition &= value < lit((self.end + timedelta(days=1)).isoformat()).cast(
                data_type
            )
        if self.start_time and data_type == "timestamp_ntz":
            condition &= value >= timestamp_ntz_literal(
                datetime.combine(self.start, self.start_time)
            )
        if self.end_time and data_type == "timestamp_ntz":
            condition &= value <= timestamp_ntz_literal(
                datetime.combine(self.end, self.end_time)
            )
        return condition


ALL_DAYS = DayRange()


@dataclass(frozen=True)
class DaySet:
    """Sparse dates stored as a few closed ranges, so an outlier adds one day to a scan, not every day in between."""

    ranges: tuple[DayRange, ...]

    @classmethod
    def of(cls, days: Iterable[date], max_ranges: int = MAX_RANGES) -> DaySet:
        """Group dates into contiguous ranges, merging across the smallest gaps to stay within ``max_ranges``."""
        sorted_days = sorted(set(days))
        gaps = [
            (prev_day, next_day)
            for prev_day, next_day in pairwise(sorted_days)
            if (next_day - prev_day).days > 1
        ]
        largest_gaps = sorted(
            nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
        )
        return cls(
            tuple(
                DayRange(*bounds)
                for bounds in batched(
                    chain(sorted_days[:1], *largest_gaps, sorted_days[-1:]), 2
                )
            )
        )

    def covers(self, column: str | Column, data_type: str = "date") -> Column:
        """Combine ``DayRange.covers`` over all ranges. An empty set gives a literal false, so Spark prunes the scan."""
        if len(self.ranges) < 2:
            return (
                self.ranges[0].covers(column, data_type) if self.ranges else lit(False)
            )
        mid = len(self.ranges) // 2
        left = DaySet(self.ranges[:mid])
        right = DaySet(self.ranges[mid:])
        return left.covers(column, data_type) | right.covers(column, data_type)


Days = DayRange | DaySet


@dataclass(frozen=True)
class Run:
    """A single sync run. By default it covers the run date and the preceding 31 days."""

    run_date: date = DEFAULT_RUN_DATE
    start: date | datetime | None = None
    end: date | datetime | None = None

    @property
    def days(self) -> DayRange:
        return DayRange.between(
            self.start or self.run_date - timedelta(days=LOOKBACK_DAYS),
            self.end or self.run_date,
        )

    @property
    def end_of_day(self) -> datetime:
        """The exclusive end of the run date: midnight at the start of the next day."""
        return datetime.combine(self.run_date + timedelta(days=1), time.min)

    @property
    def folder(self) -> str:
        """The name of the ``run_date`` partition directory for this run's outputs."""
        return f"run_date={self.run_date}"

    def __str__(self) -> str:
        return f"{self.run_date}_{self.days}"


DEFAULT_RUN = Run()
