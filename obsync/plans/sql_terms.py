"""DuckDB SQL expressions and subqueries shared by the ``expected_sql`` modules."""

from collections.abc import Iterable

from obsync.schemas import CLIMATE_FIELDS, GAUGE_FIELDS, LOGGER_FIELDS

NIGHTLY_RANGE = "BETWEEN DATE '2024-02-29' AND DATE '2024-03-31'"
WIDENED_RANGE = "BETWEEN DATE '2024-02-28' AND DATE '2024-04-01'"
ANY_DAY = "IS NOT NULL"

FIELDS = {"logger": LOGGER_FIELDS, "climate": CLIMATE_FIELDS, "gauge": GAUGE_FIELDS}


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def union(queries: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


def is_number(value: str) -> str:
    """Build a not-NaN predicate using a string comparison.

    DuckDB optimises ``isnan`` away based on Parquet statistics, which exclude NaN.
    """
    return f"{value}::VARCHAR NOT LIKE '%nan'"


def number(value: str) -> str:
    return f"CASE WHEN {is_number(value)} THEN {value} END"


def round_half_even(value: str) -> str:
    return f"CASE WHEN abs({value} - trunc({value})) = 0.5 THEN 2 * round({value} / 2) ELSE round({value}) END"


def rounded(value: str) -> str:
    return f"CASE WHEN {is_number(value)} THEN {round_half_even(f'({value} * 100000)')} / 100000 END"


def text(value: str) -> str:
    return f"CASE WHEN {value} NOT IN ('', 'nan', 'None') THEN {value} END"


def nan_to_null(column: str) -> str:
    """Convert NaN to null in a measure column, leaving flag and publication status columns unchanged."""
    return (
        column
        if column.endswith(("_flag", "published", "pub_status"))
        else number(column)
    )


def cleaned(column: str) -> str:
    """Normalise a measure, flag or publication status column for comparison."""
    if column.endswith(("published", "pub_status")):
        return column
    return text(column) if column.endswith("_flag") else rounded(column)


def null_flag_to_empty(column: str) -> str:
    return f"coalesce({column}, '')" if column.endswith("_flag") else column


def written_day(value: str) -> str:
    date_prefix = f"regexp_extract({value}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return (
        f"CASE WHEN {value} NOT LIKE '0000%' THEN try_cast({date_prefix} AS DATE) END"
    )


def month(day: str = "obs_day") -> str:
    return f"date_trunc('month', {day})::DATE"


def distance(left: str, right: str) -> str:
    """Build an expression for the haversine distance in metres between two tables' coordinates."""
    haversine = f"""pow(sin(radians({right}.latitude - {left}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
          * pow(sin(radians({right}.longitude - {left}.longitude) / 2), 2)"""
    return f"(2 * 6371000 * asin(sqrt(least(1, {haversine}))))"


def first_by(keys: str, order: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1"


def latest_by(keys: str, order: Iterable[str]) -> str:
    return first_by(keys, expand_template("@ DESC NULLS LAST", order))


def _series(table: str) -> str:
    return f"""(SELECT *, station_number AS station_id, obs_date::DATE AS obs_day, {number("obs_value")} AS reading,
                       replace(lower(param), ' ', '_') AS measure FROM {table})"""


def _records(table: str) -> str:
    return f"""(SELECT *, station.station_id AS station_id, station.location_name AS location_name,
                       {written_day("datetime")} AS obs_day FROM {table})"""


READINGS = _series("logger_readings")
FLOWS = _series("gauge_flow")
LEVELS = _series("gauge_level")
CLIMATE_ROWS = "(SELECT *, ec_station_id AS station_id, datetime::DATE AS obs_day FROM climate_daily)"
WATER_RECORDS = _records("stored_water")
CLIMATE_RECORDS = _records("stored_climate")

OBSERVATIONS_BY_TABLE = {
    "logger_readings": READINGS,
    "climate_daily": CLIMATE_ROWS,
    "gauge_flow": FLOWS,
    "gauge_level": LEVELS,
}
RECORDS_BY_TABLE = {"stored_water": WATER_RECORDS, "stored_climate": CLIMATE_RECORDS}
ROWS_BY_SOURCE = {
    "logger": READINGS,
    "climate": CLIMATE_ROWS,
    "gauge": f"({FLOWS} UNION ALL {LEVELS})",
}
RECORDS_BY_SOURCE = {
    "logger": WATER_RECORDS,
    "climate": CLIMATE_RECORDS,
    "gauge": WATER_RECORDS,
}

CLIMATE_ID = "CASE WHEN station_id = trunc(station_id) THEN try_cast(station_id AS BIGINT)::VARCHAR END"
GAUGE_STATUS = (
    "CASE hyd_status WHEN 'ACTIVE-REALTIME' THEN 'ACTIVE' ELSE hyd_status END"
)

STATION_ENTRIES = {
    "logger": f"""(SELECT row_id, station_id, 9 AS owner_code, 'SURFACE_WATER' AS monitoring_type, station_name,
                         CASE WHEN year(end_date) >= 2023 THEN 'ACTIVE' ELSE 'DISCONTINUED' END AS status, lat, lon
                  FROM logger_stations WHERE {is_number("lat")} AND {is_number("lon")})""",
    "climate": f"""(SELECT row_id, {CLIMATE_ID} AS station_id, 8 AS owner_code, 'CLIMATE' AS monitoring_type,
                           station_name, latitude_dd AS lat, longitude_dd AS lon,
                           CASE WHEN {number("dly_last_year")} >= 2023 OR {number("hly_last_year")} >= 2023
                                THEN 'ACTIVE' ELSE 'DISCONTINUED' END AS status
                    FROM climate_stations)""",
    "gauge": f"""(SELECT row_id, station_number AS station_id, 7 AS owner_code, 'SURFACE_WATER' AS monitoring_type,
                         station_name, {GAUGE_STATUS} AS status, latitude AS lat, longitude AS lon
                  FROM gauge_stations)""",
}


def is_listed(source: str) -> str:
    return f"station_id IN (SELECT station_id FROM {STATION_ENTRIES[source]} WHERE station_id <> '')"


def stations(source: str) -> str:
    return f"""(SELECT '{source}' AS source, station_id, owner_code, monitoring_type, station_name, status,
                       {rounded("lat")} AS latitude, {rounded("lon")} AS longitude
                FROM {STATION_ENTRIES[source]} WHERE station_id <> '' {first_by("station_id", "row_id")})"""


CATALOGUE = f"({union(map(stations, FIELDS))})"


def first_records(records: str) -> str:
    return f"(SELECT * FROM {records} {first_by('station_id, obs_day', 'id')})"


def latest_loads(series: str) -> str:
    return f"""(SELECT * FROM {series} WHERE station_id IS NOT NULL AND obs_day IS NOT NULL
                {latest_by("station_id, obs_day", ["loaded_at", "reading", "pub_status"])})"""


def gauge_pairs(flows: str, levels: str) -> str:
    return f"""(SELECT coalesce(f.station_id, l.station_id) AS station_id, coalesce(f.obs_day, l.obs_day) AS obs_day,
                       f.reading AS flow, l.reading AS level,
                       coalesce(coalesce(f.pub_status, l.pub_status) = 'Published', false) AS pub_status
                FROM {flows} f FULL JOIN {levels} l
                  ON f.station_id IS NOT DISTINCT FROM l.station_id AND f.obs_day = l.obs_day)"""


def logger_days(keys: str, extra_columns: str = "") -> str:
    return f"""(SELECT {keys}, {expand_template("max(reading) FILTER (measure = '@') AS @", LOGGER_FIELDS)} {extra_columns}
                FROM {READINGS} WHERE measure IN ({expand_template("'@'", LOGGER_FIELDS)}) GROUP BY {keys})"""


CURRENT_GAUGE_DAYS = gauge_pairs(latest_loads(FLOWS), latest_loads(LEVELS))

LATEST_CLIMATE_ROWS = f"""(
    SELECT * FROM (SELECT station_id, obs_day, loaded_at, {", ".join(f"{cleaned(c)} AS {c}" for c in CLIMATE_FIELDS)}
                   FROM {CLIMATE_ROWS})
    {latest_by("station_id, obs_day", ["loaded_at", *CLIMATE_FIELDS])})"""

DAILY_ROWS = {
    "logger": logger_days("station_id, station_name, obs_day"),
    "climate": CLIMATE_ROWS,
    "gauge": gauge_pairs(FLOWS, LEVELS),
}


def compared(incoming: str, records: str, fields: dict[str, str]) -> str:
    """Clean incoming rows and derive ``op`` and ``record_id`` by comparing each with all records sharing its key."""
    match_condition = " AND ".join(
        f"i.{column} IS NOT DISTINCT FROM {cleaned(f'r.{field}')}"
        for column, field in fields.items()
    )
    return f"""(
        WITH numbered AS MATERIALIZED (
            SELECT row_number() OVER () AS row_no, * REPLACE ({", ".join(f"{cleaned(c)} AS {c}" for c in fields)})
            FROM {incoming}),
        matches AS (
            SELECT row_no, min(r.id) AS lowest_id, bool_or({match_condition}) AS any_equal
            FROM numbered i JOIN {records} r
              ON i.station_id IS NOT DISTINCT FROM r.station_id AND i.obs_day IS NOT DISTINCT FROM r.obs_day
            GROUP BY row_no)
        SELECT numbered.*, CASE WHEN any_equal THEN 'unchanged' WHEN NOT any_equal THEN 'update' ELSE 'add' END AS op,
               CASE WHEN NOT any_equal THEN lowest_id END AS record_id
        FROM numbered LEFT JOIN matches USING (row_no))"""


def synced(
    source: str, date_filter: str = NIGHTLY_RANGE, daily: str | None = None
) -> str:
    incoming = f"(SELECT * FROM {daily or DAILY_ROWS[source]} WHERE obs_day {date_filter} AND {is_listed(source)})"
    return compared(incoming, RECORDS_BY_SOURCE[source], FIELDS[source])


def latest_synced(source: str) -> str:
    """Apply ``synced`` to the latest row per station-day across all dates, including the day's latest ``loaded_at``."""
    logger_rows = logger_days(
        "station_id, station_name, obs_day", ", max(loaded_at) AS loaded_at"
    )
    load_times = f"(SELECT station_id, obs_day, max(loaded_at) AS loaded_at FROM {ROWS_BY_SOURCE['gauge']} GROUP BY ALL)"
    daily = {
        "logger": f"(FROM {logger_rows} {latest_by('station_id, obs_day', ['loaded_at', *map(rounded, LOGGER_FIELDS)])})",
        "climate": LATEST_CLIMATE_ROWS,
        "gauge": f"""(FROM {gauge_pairs(*map(_latest_rows, (FLOWS, LEVELS)))} JOIN {load_times} USING (station_id, obs_day)
                      {latest_by("station_id, obs_day", map(cleaned, GAUGE_FIELDS))})""",
    }
    return synced(source, ANY_DAY, daily[source])


def _latest_rows(series: str) -> str:
    return f"(FROM {series} QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY station_id, obs_day))"


def filter_observations(condition: str) -> str:
    """Build CTEs that shadow the observation tables and keep only rows matching ``condition``."""
    return expand_template(
        f"@ AS (FROM main.@ WHERE {condition})", OBSERVATIONS_BY_TABLE
    )


def all_synced(date_filter: str = NIGHTLY_RANGE) -> str:
    queries = (
        f"SELECT '{source}' AS source, station_id, obs_day, op FROM {synced(source, date_filter)}"
        for source in FIELDS
    )
    return f"({union(queries)})"


ADDS_AND_UPDATES = (
    "count(*) FILTER (op = 'add') AS adds, count(*) FILTER (op = 'update') AS updates"
)
OP_COUNTS = f"{ADDS_AND_UPDATES}, count(*) FILTER (op = 'unchanged') AS unchanged"
DAY_SPAN = "min(obs_day) AS first_day, max(obs_day) AS last_day"
