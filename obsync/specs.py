"""Specifications of the three sources. All source-specific configuration lives here, so the jobs stay generic."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from obsync.operators import station_lists
from obsync.operators.cleaning import nan_to_null
from obsync.operators.reshape import combine_flow_level, logger_days
from obsync.operators.stored import with_record_keys
from obsync.runs import Days
from obsync.schemas import CLIMATE_FIELDS, CLIMATE_MEASURES, GAUGE_FIELDS, LOGGER_FIELDS

Tables = Mapping[str, DataFrame]

# The province that new stations are registered in.
PROVINCE = "BC"


@dataclass(frozen=True, eq=False)
class Source:
    """A station network whose station list and daily observations are synced to the service.

    Attributes:
        owner_code, monitoring_type: how the service categorises the source's stations and records.
        station_table, listed_id: the station list table and its id column.
        observation_tables, observed_id, observed_at: the observation tables and their station id and time columns.
        observed_values: the measurement columns of the observation tables.
        stored_table: the table of service records that the source is compared with.
        fields: maps each compared daily column to its service field.
        leading_fields: maps the first fields of a new record, in order, to the daily columns that populate them.
        prepare_stations, describe_stations: see ``operators.station_lists``.
        shape_days: converts the observation tables, passed in order, to daily rows; None if they are already daily.
        load_times: the load timestamp columns used to select the latest daily row per station and day.
    """

    name: str
    owner_code: int
    monitoring_type: str
    station_table: str
    listed_id: str
    observation_tables: tuple[str, ...]
    observed_id: str
    observed_at: str
    observed_values: tuple[str, ...]
    stored_table: str
    fields: Mapping[str, str]
    leading_fields: Mapping[str, str]
    prepare_stations: Callable[[DataFrame], DataFrame]
    describe_stations: Callable[[DataFrame, int], DataFrame]
    shape_days: Callable[..., DataFrame] | None
    load_times: tuple[str, ...] = ("loaded_at",)

    def __str__(self) -> str:
        return self.name

    @property
    def sends_names(self) -> bool:
        """Whether new records include the station name. Names are never compared."""
        return "location_name" in self.leading_fields

    def keyed(self, df: DataFrame, days: Days | None = None) -> DataFrame:
        """Rename the observations' id column to ``station_id`` and derive ``obs_day``.

        If ``days`` is given, filter to that date range. Otherwise keep all rows, including those with a null date.
        """
        if days and "obs_day" in df.columns:
            df = df.filter(days.covers("obs_day"))
        if days:
            df = df.filter(days.covers(self.observed_at, "timestamp_ntz"))
        return df.withColumnRenamed(self.observed_id, "station_id").withColumn(
            "obs_day", to_date(self.observed_at)
        )

    def with_own_id(self, df: DataFrame) -> DataFrame:
        """Rename ``station_id`` back to the id column used by the source's observations."""
        return df.withColumnRenamed("station_id", self.observed_id)

    def stations(self, tables: Tables) -> DataFrame:
        """Return the prepared station list."""
        return self.prepare_stations(tables[self.station_table])

    def observations(self, tables: Tables, days: Days | None = None) -> list[DataFrame]:
        """Return each observation table with ``keyed`` applied."""
        return [self.keyed(tables[name], days) for name in self.observation_tables]

    def daily_rows(self, tables: Tables, days: Days) -> DataFrame:
        """Return unrounded daily rows for a date range, including stations missing from the station list."""
        return self.as_days(self.observations(tables, days))

    def as_days(self, observations: list[DataFrame]) -> DataFrame:
        """Convert ``observations`` to daily rows."""
        return (self.shape_days or nan_to_null)(*observations)


LOGGER = Source(
    name="logger",
    owner_code=9,
    monitoring_type="SURFACE_WATER",
    station_table="logger_stations",
    listed_id="station_id",
    observation_tables=("logger_readings",),
    observed_id="station_number",
    observed_at="obs_date",
    observed_values=("obs_value",),
    stored_table="stored_water",
    fields=LOGGER_FIELDS,
    leading_fields={
        "station_id": "station_id",
        "location_name": "station_name",
        "datetime": "obs_day",
    },
    prepare_stations=station_lists.prepare_loggers,
    describe_stations=station_lists.describe_loggers,
    shape_days=logger_days,
)

CLIMATE = Source(
    name="climate",
    owner_code=8,
    monitoring_type="CLIMATE",
    station_table="climate_stations",
    listed_id="station_id",
    observation_tables=("climate_daily",),
    observed_id="ec_station_id",
    observed_at="datetime",
    observed_values=tuple(CLIMATE_MEASURES),
    stored_table="stored_climate",
    fields=CLIMATE_FIELDS,
    leading_fields={
        "station_id": "station_id",
        "datetime": "obs_day",
        "location_name": "station_name",
    },
    prepare_stations=station_lists.prepare_climate_stations,
    describe_stations=station_lists.describe_climate_stations,
    shape_days=None,
)

GAUGE = Source(
    name="gauge",
    owner_code=7,
    monitoring_type="SURFACE_WATER",
    station_table="gauge_stations",
    listed_id="station_number",
    observation_tables=("gauge_flow", "gauge_level"),
    observed_id="station_number",
    observed_at="obs_date",
    observed_values=("obs_value",),
    stored_table="stored_water",
    fields=GAUGE_FIELDS,
    leading_fields={"station_id": "station_id", "datetime": "obs_day"},
    prepare_stations=station_lists.prepare_gauges,
    describe_stations=station_lists.describe_gauges,
    shape_days=combine_flow_level,
    load_times=("flow_loaded_at", "level_loaded_at"),
)

# Listed in nightly run order.
SOURCES = (LOGGER, CLIMATE, GAUGE)

# Maps each observation table to its source.
OBSERVATION_TABLES = {
    table: source for source in SOURCES for table in source.observation_tables
}
STORED_TABLES = ("stored_water", "stored_climate")


def get_keyed_table(tables: Tables, name: str) -> DataFrame:
    """Return all rows of an observation or stored table, with the key columns ``station_id`` and ``obs_day``."""
    return (
        with_record_keys(tables[name])
        if name in STORED_TABLES
        else OBSERVATION_TABLES[name].keyed(tables[name])
    )
