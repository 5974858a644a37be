"""Reference DuckDB SQL for tests, giving the expected result of each exact audit with its default arguments."""

from obsync.plans import sql_terms as t
from obsync.schemas import CLIMATE_FIELDS, CLIMATE_MEASURES, LOGGER_FIELDS, WATER_FIELDS

_KEYED = "station_id IS NOT NULL AND obs_day IS NOT NULL"

DUPLICATE_OBSERVATION_KEYS = t.union(
    f"""SELECT '{table}' AS table_name, station_id, obs_day, key_param AS param, count(*) AS row_count,
               count(DISTINCT content) AS version_count
        FROM (SELECT station_id, obs_day, {param}::VARCHAR AS key_param, row({", ".join(value_exprs)}) AS content
              FROM {(t.OBSERVATIONS_BY_TABLE | t.RECORDS_BY_TABLE)[table]})
        GROUP BY station_id, obs_day, key_param HAVING count(*) > 1"""
    for table, param, value_exprs in [
        ("logger_readings", "param", [t.rounded("obs_value")]),
        ("climate_daily", "NULL", map(t.cleaned, CLIMATE_FIELDS)),
        ("gauge_flow", "NULL", [t.rounded("obs_value"), "pub_status"]),
        ("gauge_level", "NULL", [t.rounded("obs_value"), "pub_status"]),
        ("stored_water", "NULL", map(t.cleaned, [*WATER_FIELDS, "published"])),
        ("stored_climate", "NULL", map(t.cleaned, CLIMATE_FIELDS.values())),
    ]
)

DUPLICATE_STATION_ENTRIES = t.union(
    f"""SELECT '{table}' AS table_name, entry_key AS station_id, entry_type AS monitoring_type, count(*) AS entry_count,
               min({order_col}) AS first_entry, count(DISTINCT row({t.rounded(lat)}, {t.rounded(lon)})) AS location_count
        FROM (SELECT *, {key_expr} AS entry_key, {type_expr}::VARCHAR AS entry_type FROM {table})
        WHERE entry_key IS NOT NULL GROUP BY entry_key, entry_type HAVING count(*) > 1"""
    for table, key_expr, type_expr, order_col, lat, lon in [
        ("logger_stations", "station_id", "NULL", "row_id", "lat", "lon"),
        (
            "climate_stations",
            t.CLIMATE_ID,
            "NULL",
            "row_id",
            "latitude_dd",
            "longitude_dd",
        ),
        ("gauge_stations", "station_number", "NULL", "row_id", "latitude", "longitude"),
        (
            "stored_stations",
            "station_id",
            "monitoring_type",
            "id",
            "latitude",
            "longitude",
        ),
    ]
)

UNKNOWN_STATION_ROWS = t.union(
    f"""SELECT '{table}' AS table_name, u.station_id, row_count, first_day, last_day,
               CASE WHEN count(k.station_id) = 1 THEN min(k.station_id) END AS suggested_id
        FROM (SELECT station_id, count(*) AS row_count, {t.DAY_SPAN} FROM {rows}
              WHERE NOT coalesce({t.is_listed(table.split("_")[0])}, false) GROUP BY station_id) u
        LEFT JOIN {t.stations(table.split("_")[0])} k
          ON upper(ltrim(trim(u.station_id, ' '), '0')) = upper(ltrim(trim(k.station_id, ' '), '0'))
        GROUP BY u.station_id, row_count, first_day, last_day"""
    for table, rows in t.OBSERVATIONS_BY_TABLE.items()
)

STORED_RECORDS_WITHOUT_SOURCE = t.union(
    f"""SELECT '{source}' AS source, id, station_id, obs_day,
               CASE WHEN NOT ({_KEYED}) THEN 'no_key'
                    WHEN station_id IN (SELECT station_id FROM {t.ROWS_BY_SOURCE[source]}) THEN 'no_day'
                    ELSE 'no_station' END AS reason
        FROM {t.RECORDS_BY_SOURCE[source]} r ANTI JOIN {t.ROWS_BY_SOURCE[source]} o USING (station_id, obs_day)
        WHERE owner_code = {owner_code}"""
    for source, owner_code in [("logger", 9), ("climate", 8), ("gauge", 7)]
)

COMPACT_STORED_WATER = f"""
SELECT id, min(id) OVER (PARTITION BY station_id, obs_day, owner_code, published,
                         {", ".join(map(t.rounded, WATER_FIELDS))}) AS kept_id, station_id, obs_day
FROM {t.WATER_RECORDS} WHERE {_KEYED} QUALIFY id <> kept_id"""

STATION_METADATA_DRIFT = f"""
SELECT source, station_id, id, station_name, location_name,
       CASE WHEN station_name IS NOT DISTINCT FROM location_name THEN 'same'
            WHEN lower(trim(station_name, ' ')) = lower(trim(location_name, ' ')) THEN 'cosmetic'
            ELSE 'renamed' END AS name_change,
       CASE WHEN isfinite(s.latitude + s.longitude + m.latitude + m.longitude)
            THEN {t.distance("s", "m")} END AS moved_m
FROM {t.CATALOGUE} s
JOIN (SELECT * REPLACE ({t.expand_template(t.rounded("@") + " AS @", ["latitude", "longitude"])}) FROM stored_stations
      {t.first_by("station_id, monitoring_type", "id")}) m USING (station_id, monitoring_type)
WHERE station_name IS DISTINCT FROM location_name
   OR s.latitude IS DISTINCT FROM m.latitude OR s.longitude IS DISTINCT FROM m.longitude"""

_LAST_DAYS = t.union(
    f"""SELECT '{source}' AS source, station_id, max(obs_day) AS last_day FROM {t.ROWS_BY_SOURCE[source]}
        WHERE obs_day <= DATE '2024-03-31' AND ({t.expand_template(t.is_number("@"), value_cols, " OR ")}) GROUP BY station_id"""
    for source, value_cols in [
        ("logger", ["obs_value"]),
        ("climate", CLIMATE_MEASURES),
        ("gauge", ["obs_value"]),
    ]
)

STATION_FRESHNESS = f"""
SELECT source, station_id, status, last_day, (DATE '2024-03-31' - last_day)::INT AS days_silent,
       CASE WHEN status = 'ACTIVE' AND (days_silent IS NULL OR days_silent > 31) THEN 'silent'
            WHEN status IS DISTINCT FROM 'ACTIVE' AND days_silent <= 31 THEN 'unexpected'
            ELSE 'ok' END AS verdict
FROM {t.CATALOGUE} LEFT JOIN ({_LAST_DAYS}) USING (source, station_id)"""

SENSOR_LIST_MISMATCHES = f"""
SELECT station_id, sensor, declared, count(DISTINCT obs_day) AS reported_days, max(obs_day) AS last_day
FROM (SELECT station_id, unnest(['water_temperature', 'staff_gauge', 'voltage', 'barometric_pressure']) AS sensor,
             unnest([water_temperature, staff_gauge, voltage, barometric_pressure]) AS declared,
             unnest(['water_temperature', 'water_level', 'voltage', 'pressure']) AS measure
      FROM (SELECT * FROM logger_stations WHERE station_id IS NOT NULL {t.first_by("station_id", "row_id")}))
LEFT JOIN (SELECT * FROM {t.READINGS} WHERE reading IS NOT NULL) USING (station_id, measure)
GROUP BY station_id, sensor, declared HAVING coalesce(declared, false) <> (reported_days > 0)"""

_LOCATED = f"(SELECT * FROM {t.CATALOGUE} WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"

NEAREST_CLIMATE_STATION = f"""
WITH located AS MATERIALIZED {_LOCATED},
nearest AS (
    SELECT w.source, w.station_id, c.station_id AS climate_station_id, {t.distance("w", "c")} AS distance_m
    FROM located w JOIN located c ON c.latitude BETWEEN w.latitude - 0.25 AND w.latitude + 0.25
    WHERE c.source = 'climate' AND c.status = 'ACTIVE' AND distance_m <= 25000
    {t.first_by("w.source, w.station_id", "round(distance_m, 6), c.station_id")})
SELECT source, station_id, climate_station_id, distance_m
FROM {t.CATALOGUE} LEFT JOIN nearest USING (source, station_id) WHERE source <> 'climate'"""

COLOCATED_STATION_GROUPS = f"""
WITH RECURSIVE located AS MATERIALIZED (SELECT *, [source, station_id] AS member FROM {_LOCATED}),
links AS MATERIALIZED (
    SELECT a.member AS member, b.member AS other
    FROM located a JOIN located b ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001
    WHERE {t.distance("a", "b")} <= 100),
reached AS (
    SELECT * FROM links UNION SELECT r.member, l.other FROM reached r JOIN links l ON l.member = r.other)
SELECT member[1] AS source, member[2] AS station_id, min(other)[1] AS site_source, min(other)[2] AS site_station_id,
       count(*) AS site_size
FROM reached GROUP BY member"""

DISCOVER_PARAMETERS = f"""
SELECT param, measure,
       CASE WHEN param IS NULL THEN 'missing' WHEN param = 'Air Temperature' THEN 'excluded'
            WHEN measure IN {tuple(LOGGER_FIELDS)} THEN 'synced' ELSE 'unmapped' END AS handling,
       count(*) AS row_count, count(reading) AS value_count, count(DISTINCT station_id) AS station_count, {t.DAY_SPAN}
FROM {t.READINGS} GROUP BY param, measure"""

REPORTING_GAPS = f"""
SELECT station_number, measure, obs_day + 1 AS gap_start,
       lead(obs_day) OVER (PARTITION BY station_number, measure ORDER BY obs_day) - 1 AS gap_end,
       (gap_end - gap_start + 1)::INT AS gap_days
FROM {t.READINGS} WHERE {_KEYED} AND reading IS NOT NULL AND measure IN {tuple(LOGGER_FIELDS)} QUALIFY gap_days > 0"""

LOGGER_OUTLIERS = f"""
SELECT station_number, measure, obs_date, obs_value, series_median, series_mad,
       0.6745::DOUBLE * (obs_value - series_median) / series_mad AS score
FROM (SELECT *, median(abs(obs_value - series_median)) OVER (PARTITION BY station_id, measure) AS series_mad
      FROM (SELECT *, median(obs_value) OVER series AS series_median, count(*) OVER series AS size
            FROM {t.READINGS} WHERE station_id IS NOT NULL AND measure IS NOT NULL AND isfinite(obs_value)
            WINDOW series AS (PARTITION BY station_id, measure)))
WHERE size >= 10 AND series_mad > 0 AND abs(score) > 3.5"""

CLIMATE_COMPLETENESS = t.union(
    f"""SELECT ec_station_id, {t.month()} AS month_start, '{measure}' AS measure, count(*) AS reported_days,
               count(*) FILTER (valued) AS value_days, count(*) FILTER (flagged AND NOT valued) AS flagged_days,
               count(*) FILTER (NOT flagged AND NOT valued) AS blank_days,
               value_days / day(last_day(min(obs_day))) AS completeness
        FROM (SELECT ec_station_id, obs_day, count({t.number(measure)}) > 0 AS valued,
                     count({t.text(f"{measure}_flag")}) > 0 AS flagged
              FROM {t.CLIMATE_ROWS} WHERE {_KEYED} GROUP BY ALL)
        GROUP BY ec_station_id, month_start"""
    for measure in CLIMATE_MEASURES
)

_AMOUNTS = [*CLIMATE_MEASURES[3:9], "spd_of_max_gust"]

CLIMATE_CONSISTENCY_CHECKS = t.union(
    f"""SELECT ec_station_id, obs_day, '{rule}' AS rule_name, count(*) AS row_count
        FROM (SELECT * REPLACE ({t.expand_template(t.number("@") + " AS @", CLIMATE_MEASURES)}) FROM {t.CLIMATE_ROWS})
        WHERE {condition} GROUP BY ALL"""
    for rule, condition in [
        ("min_above_max", "min_temp > max_temp"),
        ("mean_outside_range", "mean_temp < min_temp OR mean_temp > max_temp"),
        ("negative_amount", t.expand_template("@ < 0", _AMOUNTS, " OR ")),
        ("bad_direction", "dir_of_max_gust < 0 OR dir_of_max_gust > 36"),
    ]
)

_FIELD_DIFFERENCES = t.union(
    f"""SELECT i.station_id, i.obs_day, '{column}', record_id,
               {("@, NULL, NULL" if column in CLIMATE_MEASURES else "NULL, NULL, @").replace("@", f"old, i.{column}")}
        FROM newest i JOIN (SELECT id, {t.cleaned(field)} AS old FROM stored_climate) ON id = record_id
        WHERE old IS DISTINCT FROM i.{column}"""
    for column, field in CLIMATE_FIELDS.items()
)

_NEWEST_KEYED = f"(SELECT * FROM {t.LATEST_CLIMATE_ROWS} WHERE {_KEYED})"

CLIMATE_FIELD_CHANGES = f"""
WITH newest AS MATERIALIZED {t.compared(_NEWEST_KEYED, t.CLIMATE_RECORDS, CLIMATE_FIELDS)}
SELECT * FROM ({_FIELD_DIFFERENCES})
    differences(ec_station_id, obs_day, field_name, record_id, old_number, new_number, old_flag, new_flag)"""

FLOW_REVISION_HISTORY = f"""
WITH loads AS (
    SELECT * FROM {t.FLOWS} WHERE {_KEYED} {t.latest_by("station_id, obs_day, loaded_at", ["reading", "pub_status"])}),
versions AS (
    SELECT * FROM loads WINDOW by_load AS (PARTITION BY station_id, obs_day ORDER BY loaded_at)
    QUALIFY row_number() OVER by_load = 1 OR reading IS DISTINCT FROM lag(reading) OVER by_load
         OR pub_status IS DISTINCT FROM lag(pub_status) OVER by_load)
SELECT station_number, obs_day, (row_number() OVER by_version)::INT AS version_no, reading AS flow, pub_status,
       loaded_at AS valid_from, lead(loaded_at) OVER by_version AS valid_to
FROM versions WINDOW by_version AS (PARTITION BY station_id, obs_day ORDER BY loaded_at)"""

PUBLICATION_CHANGES = f"""
SELECT station_id AS station_number, {t.month()} AS month_start, count(*) AS source_days,
       count(*) FILTER (pub_status) AS published_days, count(*) FILTER (id IS NULL) AS unstored_days,
       count(id) FILTER (pub_status AND NOT coalesce(published, false)) AS to_publish,
       count(id) FILTER (published AND NOT pub_status) AS to_withdraw
FROM {t.CURRENT_GAUGE_DAYS} LEFT JOIN {t.first_records(t.WATER_RECORDS)} USING (station_id, obs_day) GROUP BY ALL"""

SHARED_STATION_CONFLICTS = f"""
SELECT station_id AS station_number, obs_day, logger_level, gauge_level, id AS record_id, owner_code
FROM (SELECT station_id, obs_day, max({t.rounded("reading")}) AS logger_level
      FROM {t.READINGS} WHERE measure = 'water_level' GROUP BY ALL)
JOIN (SELECT station_id, obs_day, max({t.rounded("reading")}) AS gauge_level FROM {t.LEVELS} GROUP BY ALL)
     USING (station_id, obs_day)
LEFT JOIN {t.first_records(t.WATER_RECORDS)} USING (station_id, obs_day)
WHERE logger_level IS DISTINCT FROM gauge_level"""

_PRECISIONS = t.union(
    f"""SELECT {decimals} AS decimals, count(*) AS compared_rows, count(*) FILTER (changed) AS changed_rows,
               count(DISTINCT station_id) FILTER (changed) AS changed_stations
        FROM (SELECT station_id, bool_and({t.round_half_even(f"(reading * {10**decimals})")}
                                          IS DISTINCT FROM {t.round_half_even(f"(stored * {10**decimals})")}) AS changed
              FROM pairs GROUP BY row_no, station_id)"""
    for decimals in range(9)
)

ROUNDING_SENSITIVITY = f"""
WITH pairs AS MATERIALIZED (
    SELECT row_no, station_id, reading, {t.number("water_level_staff_gauge_calibrated")} AS stored
    FROM (SELECT *, row_number() OVER () AS row_no FROM {t.LEVELS}) JOIN {t.WATER_RECORDS} USING (station_id, obs_day))
SELECT * FROM ({_PRECISIONS})"""

MONTHLY_RECONCILIATION = t.union(
    f"""SELECT station_id, {t.month()} AS month_start, '{measure}' AS measure, count(own) AS source_days,
               count(stored) AS stored_days, coalesce(sum(own), 0) AS source_total,
               coalesce(sum(stored), 0) AS stored_total, count(*) FILTER (own IS DISTINCT FROM stored) AS differing_days
        FROM (SELECT station_id, obs_day, max({t.rounded("reading")}) AS own FROM {t.READINGS}
              WHERE {_KEYED} AND measure = '{measure}' AND isfinite(reading) GROUP BY ALL)
        FULL JOIN (SELECT station_id, obs_day, max({t.rounded(field)}) AS stored FROM {t.WATER_RECORDS}
                   WHERE {_KEYED} AND owner_code = 9 AND isfinite({field}) GROUP BY ALL) USING (station_id, obs_day)
        GROUP BY ALL"""
    for measure, field in LOGGER_FIELDS.items()
)

LOOKBACK_COVERAGE = t.union(
    f"""SELECT '{table}' AS table_name, {days} AS lookback_days, count(*) AS dated_rows,
               count(*) FILTER (loaded_at::DATE - obs_day <= {days}) AS caught_rows,
               caught_rows / nullif(dated_rows, 0) AS caught_share,
               count(DISTINCT station_id) FILTER (loaded_at::DATE - obs_day > {days}) AS stations_missed
        FROM {rows} WHERE obs_day IS NOT NULL"""
    for table, rows in t.OBSERVATIONS_BY_TABLE.items()
    for days in (1, 7, 14, 31, 62, 93)
)

_TIME_AND_ZONE = "T([01][0-9]|2[0-3])(:[0-5][0-9]){2}(Z|[+-][0-9]{2}:[0-5][0-9])"

OFFSET_DAY_SHIFTS = t.union(
    f"""SELECT '{table}' AS table_name, coalesce(zone, if(obs_day IS NULL, 'invalid', 'no_offset')) AS form,
               count(*) AS record_count, count(*) FILTER (utc_day < obs_day) AS day_earlier,
               count(*) FILTER (utc_day > obs_day) AS day_later,
               count(DISTINCT station_id) FILTER (utc_day <> obs_day) AS stations_shifted
        FROM (SELECT *, if(zone = 'Z', 0, zone[2:3]::INT * 60 + zone[5:6]::INT) * if(zone[1] = '-', -1, 1) AS minutes,
                     (try_cast(datetime[1:19] AS TIMESTAMP) - to_minutes(minutes))::DATE AS utc_day
              FROM (SELECT *, CASE WHEN obs_day IS NOT NULL AND datetime[21:] <= '18:00'
                                        AND regexp_full_match(datetime[11:], '{_TIME_AND_ZONE}')
                                   THEN datetime[20:] END AS zone
                    FROM {records}))
        GROUP BY ALL"""
    for table, records in t.RECORDS_BY_TABLE.items()
)

HEAVY_STATIONS = t.union(
    f"""SELECT '{table}' AS table_name, station_id, count(*) AS estimated_rows,
               (sum(count(*)) OVER ())::BIGINT AS table_rows
        FROM {rows} WHERE station_id IS NOT NULL GROUP BY station_id QUALIFY estimated_rows * 100 >= table_rows"""
    for table, rows in (t.OBSERVATIONS_BY_TABLE | t.RECORDS_BY_TABLE).items()
)


def _nullified_values(source: str) -> str:
    fields = t.union(
        f"""SELECT i.station_id, '{column}' AS field_name, id, i.obs_day
            FROM updates i JOIN {t.RECORDS_BY_SOURCE[source]} r ON id = record_id
            WHERE i.{column} IS NULL AND {t.cleaned(f"r.{field}")} IS NOT NULL"""
        for column, field in t.FIELDS[source].items()
    )
    return f"""WITH updates AS MATERIALIZED {t.synced(source)}
               SELECT '{source}' AS source, station_id, field_name, count(DISTINCT id) AS record_count, {t.DAY_SPAN}
               FROM ({fields}) GROUP BY station_id, field_name"""


VALUES_ERASED_BY_UPDATES = t.union(map(_nullified_values, t.FIELDS))

MISDATED_ROWS = t.union(
    f"""SELECT '{table}' AS table_name, station_id, if(obs_day > loaded_at::DATE, 'future', 'too_old') AS fault,
               count(*) AS row_count, {t.DAY_SPAN}, max(loaded_at) AS last_loaded_at
        FROM {rows} WHERE loaded_at::DATE - obs_day NOT BETWEEN 0 AND 366 GROUP BY ALL"""
    for table, rows in t.OBSERVATIONS_BY_TABLE.items()
)

RECORDS_WITHOUT_STATION = t.union(
    f"""SELECT '{table}' AS table_name, station_id, '{monitoring_type}' AS monitoring_type, count(*) AS record_count, {t.DAY_SPAN}
        FROM {t.RECORDS_BY_TABLE[table]} ANTI JOIN (FROM stored_stations WHERE monitoring_type = '{monitoring_type}') USING (station_id)
        GROUP BY station_id"""
    for table, monitoring_type in [
        ("stored_water", "SURFACE_WATER"),
        ("stored_climate", "CLIMATE"),
    ]
)

RENAMED_LOGGERS = f"""
SELECT station_number, station_name, count(*) AS day_count, count(*) FILTER (names > 1) AS shared_days, {t.DAY_SPAN}
FROM (SELECT *, count(*) OVER (PARTITION BY station_number, obs_day) AS names
      FROM (SELECT DISTINCT station_number, station_name, obs_day FROM {t.READINGS} WHERE {_KEYED}))
GROUP BY station_number, station_name QUALIFY count(*) OVER (PARTITION BY station_number) > 1"""

AIR_TEMPERATURE_CROSS_CHECK = f"""
SELECT station_id AS station_number, climate_station_id, distance_m, count(*) AS day_count, avg(own - official) AS bias,
       CASE WHEN least(stddev_pop(own), stddev_pop(official)) >= 0.01 THEN corr(own, official) END AS correlation
FROM ({NEAREST_CLIMATE_STATION})
JOIN (SELECT station_id, obs_day, avg(reading) AS own FROM {t.READINGS}
      WHERE measure = 'air_temperature' AND abs(reading) <= 60 GROUP BY ALL) USING (station_id)
JOIN (SELECT station_id AS climate_station_id, obs_day, avg(mean_temp) AS official FROM {t.CLIMATE_ROWS}
      WHERE abs({t.number("mean_temp")}) <= 60 GROUP BY ALL) USING (climate_station_id, obs_day)
WHERE source = 'logger' GROUP BY station_id, climate_station_id, distance_m"""
