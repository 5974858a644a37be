"""A wide table with one column per measure, whose schema evolves as loggers start sending new parameters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    count,
    explode,
    from_json,
    get,
    inline,
    lit,
    map_from_entries,
    posexplode,
    struct,
    to_date,
    to_json,
    transform,
)
from pyspark.sql.types import StructField, StructType

from obsync.functions.values import quoted, text_array
from obsync.operators.keyed import union_all
from obsync.runs import ALL_DAYS, DayRange
from obsync.schemas import DOUBLE
from obsync.sinks.tables import DatePartitionedTable

MAX_COLUMNS = 2_000

# Measure names never contain spaces, so they cannot collide with this column.
OVERFLOW_COLUMN = "other readings"


class WideTable(DatePartitionedTable):
    """A table partitioned by month, whose columns are the ``keys`` followed by the persisted list of ``measures``.

    New measures are appended to the list and read as null in older partitions, which are not rewritten. Columns are
    never dropped. Once ``max_columns`` is reached, readings of any further measures go into ``OVERFLOW_COLUMN``.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], time_col: str
    ) -> None:
        super().__init__(spark, path, to_date(time_col))
        self._keys = list(keys)

    @property
    def measures(self) -> list[str]:
        return self._manifest.get("measures", [])

    def column_of(self, measure: str) -> str:
        """Return a measure's column name, adding a suffix if it is empty or collides with a key or partition column."""
        return (
            f"{measure} reading"
            if measure in (*self._keys, self._unit, "")
            else measure
        )

    def put(
        self, df: DataFrame, days: DayRange = ALL_DAYS, max_columns: int = MAX_COLUMNS
    ) -> None:
        """Overwrite ``days`` with ``df``, which holds the keys and a ``readings`` array of (measure, reading).

        ``df`` is read twice, so it should be materialised. ``ALL_DAYS`` also covers undated rows.
        """
        known = self.measures
        has_overflowed = self._manifest.get("has_overflowed", False)
        # A measure that has overflowed cannot get its own column later, as that column would be null in older rows.
        capacity = 0 if has_overflowed else max(0, max_columns - len(known))
        incoming = df.select(explode("readings.measure").alias("measure")).distinct()
        new = (
            incoming.filter(~array_contains(text_array(known), col("measure")))
            .orderBy("measure")
            .take(capacity + 1)
        )
        measures = [*known, *(row.measure for row in new[:capacity])]
        has_overflowed = has_overflowed or len(new) > capacity

        affected = self._folders if days == ALL_DAYS else self._overlapping(days)
        wide_dfs = [self._in_columns(df, measures, has_overflowed)]
        if affected and days != ALL_DAYS:
            wide_dfs.append(self._read(affected).filter(~days.covers(self._day)))
        self._exchange(
            affected,
            union_all(wide_dfs),
            None,
            measures=measures,
            has_overflowed=has_overflowed,
        )

    def value_counts(self, days: DayRange) -> DataFrame:
        """Return each ``measure`` with its 1-based ``position`` and its non-null ``value_count`` over ``days``."""
        counts = array(
            *[count(quoted(self.column_of(measure))) for measure in self.measures]
        ).cast("array<long>")
        counts_df = (
            self.read_days(days)
            .agg(count("*"), counts.alias("counts"))
            .select(posexplode("counts"))
        )
        measure = get(text_array(self.measures), "pos")
        position = col("pos") + 1
        return counts_df.select(measure, position, "col").toDF(
            "measure", "position", "value_count"
        )

    def _in_columns(
        self, df: DataFrame, measures: list[str], has_overflowed: bool
    ) -> DataFrame:
        # Pivot via JSON: the parser assigns each reading directly to its column, avoiding an array scan per column.
        # Prefix every name so that it cannot collide with one that the parser treats specially.
        prefixed = transform(
            "readings",
            lambda entry: struct(concat(lit("="), entry.measure), entry.reading),
        )
        schema = StructType(
            [StructField(f"={measure}", DOUBLE) for measure in measures]
        )
        pivoted = (
            [inline(array(from_json(to_json(map_from_entries(prefixed)), schema)))]
            if measures
            else []
        )
        overflow = F.filter(
            "readings",
            lambda entry: ~array_contains(text_array(measures), entry.measure),
        )
        wide_df = df.select(*self._keys, *pivoted, overflow).toDF(
            *self._keys, *map(self.column_of, measures), OVERFLOW_COLUMN
        )
        return wide_df if has_overflowed else wide_df.drop(OVERFLOW_COLUMN)
