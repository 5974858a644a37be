"""DuckDB reference queries for the tests, giving the expected output of each job in this package with default dates."""

from obsync.functions.csv_fields import NULL_MARKERS
from obsync.plans import sql_terms as t
from obsync.schemas import (
    CLIMATE_FIELDS,
    CLIMATE_MEASURES,
    DOUBLE,
    LOGGER_FIELDS,
    STRING,
    TABLES,
    WATER_FIELDS,
)

_LOGGER_MEASURES = ", ".join(LOGGER_FIELDS)


def _csv_round_trip(table: str, **overrides: str | None) -> str:
    """Select a table's columns as after a CSV round trip. ``overrides`` replaces a column's expression; None drops it."""
    templates = {STRING: "nullif(@, '') AS @", DOUBLE: f"{t.number('@')} AS @"}
    columns = (
        overrides.get(f.name, templates.get(f.dataType, "@").replace("@", f.name))
        for f in TABLES[table]
    )
    return f"SELECT {', '.join(filter(None, columns))} FROM {table}"


EXPORT_LOGGER_STATIONS = f"SELECT * FROM ({_csv_round_trip('logger_stations')}) WHERE lat IS NOT NULL AND lon IS NOT NULL"

EXPORT_CLIMATE_STATIONS = _csv_round_trip(
    "climate_stations", station_id=f"{t.CLIMATE_ID} AS station_id"
)

EXPORT_GAUGE_STATIONS = _csv_round_trip(
    "gauge_stations",
    prov_terr_state_loc=None,
    hyd_status=f"nullif({t.GAUGE_STATUS}, '') AS station_status",
)

EXPORT_LOGGER_DAILY = f"""
SELECT station_id AS station_number, station_name, obs_day, {_LOGGER_MEASURES}
FROM {t.DAILY_ROWS["logger"]} WHERE obs_day {t.NIGHTLY_RANGE}"""

EXPORT_CLIMATE_DAILY = f"""
SELECT * REPLACE ({t.expand_template(t.number("@") + " AS @", CLIMATE_MEASURES)})
FROM climate_daily WHERE datetime::DATE {t.NIGHTLY_RANGE}"""

EXPORT_GAUGE_DAILY = f"""
SELECT station_id AS station_number, obs_day, flow, level, pub_status
FROM {t.DAILY_ROWS["gauge"]} WHERE obs_day {t.NIGHTLY_RANGE}"""

GATHER_ALL_SOURCES = t.union(
    f"""SELECT '{name}' AS export_name, {step_no} AS step_no, count(*) AS row_count,
               count(DISTINCT nullif({station_col}, '')) AS station_count,
               min({date_col}::DATE) AS first_day, max({date_col}::DATE) AS last_day FROM ({query})"""
    for step_no, name, query, station_col, date_col in [
        (1, "export_logger_stations", EXPORT_LOGGER_STATIONS, "station_id", "NULL"),
        (2, "export_climate_stations", EXPORT_CLIMATE_STATIONS, "station_id", "NULL"),
        (3, "export_gauge_stations", EXPORT_GAUGE_STATIONS, "station_number", "NULL"),
        (4, "export_gauge_daily", EXPORT_GAUGE_DAILY, "station_number", "obs_day"),
        (5, "export_logger_daily", EXPORT_LOGGER_DAILY, "station_number", "obs_day"),
        (6, "export_climate_daily", EXPORT_CLIMATE_DAILY, "ec_station_id", "datetime"),
    ]
)

STATION_CATALOGUE = f"SELECT * FROM {t.CATALOGUE}"


def _station_decisions(source: str, table: str) -> str:
    return f"""
    SELECT s.station_id,
           CASE WHEN m.station_id IS NULL THEN 'create'
                WHEN s.status = m.monitoring_status AND s.longitude = {t.rounded("m.longitude")}
                     AND s.latitude = {t.rounded("m.latitude")} THEN 'unchanged'
                ELSE 'update' END AS op,
           m.id,
           if(m.station_id IS NULL, s.owner_code, m.owner_code) AS owner_code,
           if(m.station_id IS NULL, s.station_name, m.location_name) AS location_name,
           if(m.station_id IS NULL, NULL, s.status) AS monitoring_status,
           s.longitude, s.latitude,
           if(m.station_id IS NULL, 'BC', m.prov_terr_state_lc) AS prov_terr_state_lc,
           s.monitoring_type
    FROM {t.stations(source)} s
    LEFT JOIN (SELECT * FROM {table} {t.first_by("station_id, monitoring_type", "id")}) m
      ON s.station_id = m.station_id AND s.monitoring_type = m.monitoring_type"""


SYNC_LOGGER_STATIONS = f"SELECT * EXCLUDE (monitoring_type) FROM ({_station_decisions('logger', 'stored_stations')})"
SYNC_CLIMATE_STATIONS = f"SELECT * EXCLUDE (monitoring_type) FROM ({_station_decisions('climate', 'stored_stations')})"
SYNC_GAUGE_STATIONS = f"SELECT * EXCLUDE (monitoring_type) FROM ({_station_decisions('gauge', 'stored_stations')})"


def _station_syncs(sources: list[str]) -> str:
    """Build CTEs: ``table_0`` for the stored stations, then ``decisions_n`` and ``table_n`` for the n-th sync."""
    ctes = [
        f"""table_0 AS (SELECT * REPLACE ({t.expand_template(t.number("@") + " AS @", ["longitude", "latitude"])}), 'kept' AS op
                        FROM stored_stations)"""
    ]
    for n, source in enumerate(sources, start=1):
        ctes.append(
            f"decisions_{n} AS MATERIALIZED ({_station_decisions(source, f'table_{n - 1}')})"
        )
        ctes.append(
            f"""table_{n} AS MATERIALIZED (
            SELECT r.* REPLACE (
                {t.expand_template("if(d.op IS NULL, r.@, d.@) AS @", ["monitoring_status", "longitude", "latitude"])},
                if(d.op IS NOT NULL AND r.op = 'kept', 'updated', r.op) AS op)
            FROM table_{n - 1} r LEFT JOIN (SELECT * FROM decisions_{n} WHERE op = 'update') d
              ON r.station_id = d.station_id AND r.monitoring_type = d.monitoring_type
                 AND r.id IS NOT DISTINCT FROM d.id
            UNION ALL BY NAME
            SELECT * REPLACE ('created' AS op) FROM (SELECT * FROM decisions_{n} WHERE op = 'create'))"""
        )
    return ", ".join(ctes)


UPSERT_STORED_STATIONS = f"WITH {_station_syncs(list(t.FIELDS))} SELECT * FROM table_3"

# A record is created on the first night and completed on the second, so the third never changes the table.
_THREE_NIGHTS = list(t.FIELDS) * 3
_NIGHTLY_DECISIONS = t.union(
    f"SELECT {n // 3 + 1} AS night, '{source}' AS source, station_id, op FROM decisions_{n + 1}"
    for n, source in enumerate(_THREE_NIGHTS)
)

STATION_SYNC_ROUNDS = f"""
WITH {_station_syncs(_THREE_NIGHTS)}
SELECT source, station_id, string_agg(op, ',' ORDER BY night) AS ops, arg_max(op, night) = 'unchanged' AS settled
FROM ({_NIGHTLY_DECISIONS})
WHERE night <= 1 + (EXISTS (SELECT * EXCLUDE (op) FROM table_3 EXCEPT SELECT * EXCLUDE (op) FROM table_0))::INT
                 + (EXISTS (SELECT * EXCLUDE (op) FROM table_6 EXCEPT SELECT * EXCLUDE (op) FROM table_3))::INT
GROUP BY source, station_id"""

SYNC_LOGGER_OBSERVATIONS = f"""
SELECT station_id AS station_number, station_name, obs_day, {_LOGGER_MEASURES}, op, record_id
FROM {t.synced("logger")}"""

SYNC_CLIMATE_OBSERVATIONS = f"""
SELECT ec_station_id, obs_day, {", ".join(CLIMATE_FIELDS)}, op, record_id FROM {t.synced("climate")}"""

SYNC_GAUGE_OBSERVATIONS = f"""
SELECT station_id AS station_number, obs_day, flow, level, pub_status, op, record_id FROM {t.synced("gauge")}"""

_STATION_DECISIONS = t.union(
    f"SELECT '{source}' AS source, 'station' AS kind, op FROM ({_station_decisions(source, 'stored_stations')})"
    for source in t.FIELDS
)

SYNC_ALL_SOURCES = f"""
WITH gauge_stations AS (SELECT * REPLACE (nullif(hyd_status, '') AS hyd_status) FROM main.gauge_stations)
SELECT source, kind, op, count(d.op) AS row_count
FROM (SELECT unnest(['logger', 'climate', 'gauge']) AS source, kind, op
      FROM (VALUES ('station', 'create'), ('station', 'update'), ('station', 'unchanged'),
                   ('observation', 'add'), ('observation', 'update'), ('observation', 'unchanged')) kinds(kind, op))
LEFT JOIN ({_STATION_DECISIONS} UNION ALL SELECT source, 'observation', op FROM {t.all_synced()}) d
     USING (source, kind, op)
GROUP BY source, kind, op"""

BACKFILL_ALL_HISTORY = f"""
SELECT source, station_id, {t.month()} AS month_start, {t.OP_COUNTS} FROM {t.all_synced(t.ANY_DAY)} GROUP BY ALL"""

_TOUCHED_DAYS = t.union(
    f"""SELECT '{source}' AS source, station_id, obs_day, {t.OP_COUNTS}, min(record_id) AS record_id
        FROM {t.synced(source, t.ANY_DAY)}
        SEMI JOIN (FROM {rows} WHERE loaded_at >= TIMESTAMP '2024-03-28') USING (station_id, obs_day) GROUP BY ALL"""
    for source, rows in t.ROWS_BY_SOURCE.items()
)

SYNC_NEW_LOADS = f"""WITH {t.filter_observations("loaded_at < TIMESTAMP '2024-04-01'")} FROM ({_TOUCHED_DAYS})"""


def _adds_by_day(source: str, cut_off: str, watermark: str = "-infinity") -> str:
    """Count adds and their non-null measures for each station-day with rows loaded in ``[watermark, cut_off)``."""
    measures = [
        name for name in t.FIELDS[source] if not name.endswith(("_flag", "_status"))
    ]
    return f"""(WITH {t.filter_observations(f"loaded_at < TIMESTAMP '{cut_off}'")}
        SELECT station_id, obs_day, count(*) AS n, {t.expand_template("count(@)", measures, " + ")} AS numbers
        FROM {t.synced(source, t.ANY_DAY)}
        SEMI JOIN (FROM {t.ROWS_BY_SOURCE[source]} WHERE loaded_at >= TIMESTAMP '{watermark}') USING (station_id, obs_day)
        WHERE op = 'add' GROUP BY ALL)"""


DELIVER_LATE_ADDS = t.union(
    f"""SELECT '{source}' AS source, station_id, obs_day, if(later.n IS NULL, 'backfill', 'new_loads') AS staged_by,
               coalesce(later.n, earlier.n) AS delivered_rows, coalesce(later.numbers, earlier.numbers) AS value_count,
               if(later.n IS NULL, 0, coalesce(earlier.n, 0)) AS superseded_rows
        FROM {_adds_by_day(source, "2024-03-28")} earlier
        FULL JOIN {_adds_by_day(source, "2024-04-06", "2024-03-28")} later USING (station_id, obs_day)"""
    for source in t.FIELDS
)


def _latest_before(source: str, cut_off: str) -> str:
    return f"""(WITH {t.filter_observations(f"loaded_at < TIMESTAMP '{cut_off}'")} FROM {t.latest_synced(source)})"""


QUEUE_LATE_UPDATES = t.union(
    f"""SELECT '{source}' AS source, station_id, obs_day, coalesce(later.record_id, earlier.record_id) AS record_id,
               later.loaded_at, if(later.op = 'update', 'waiting', 'withdrawn') AS state
        FROM {_latest_before(source, "2024-04-06")} later
        LEFT JOIN {_latest_before(source, "2024-03-28")} earlier USING (station_id, obs_day)
        WHERE later.op = 'update' OR earlier.op = 'update'"""
    for source in t.FIELDS
)

SYNC_FROM_BUCKETS = t.union(
    f"""SELECT '{source}' AS source, station_id, obs_day, {t.OP_COUNTS}, min(record_id) AS record_id
        FROM {t.synced(source)} GROUP BY ALL"""
    for source in t.FIELDS
)

SYNC_AND_DELIVER = f"""WITH {t.filter_observations("loaded_at < TIMESTAMP '2024-04-01'")} FROM ({SYNC_FROM_BUCKETS})"""


def _first_uploads(source: str) -> str:
    fields = ", ".join(
        f"{column} AS {field}" for column, field in t.FIELDS[source].items()
    )
    return f"""{source}_uploads AS MATERIALIZED (WITH {t.filter_observations("loaded_at < TIMESTAMP '2024-04-01'")}
        SELECT station_id, obs_day, {fields} {"" if source == "gauge" else ", true AS published"}
        FROM {t.synced(source)} WHERE op = 'add')"""


def _second_run(source: str) -> str:
    uploads = [
        f"FROM {other}_uploads"
        for other in t.FIELDS
        if t.RECORDS_BY_SOURCE[other] == t.RECORDS_BY_SOURCE[source]
    ]
    records = f"({' UNION ALL BY NAME '.join([f'FROM {t.RECORDS_BY_SOURCE[source]}', *uploads])})"
    rows = f"(FROM {t.DAILY_ROWS[source]} WHERE obs_day BETWEEN '2024-03-05' AND '2024-04-05' AND {t.is_listed(source)})"
    return f"""(WITH {t.filter_observations("loaded_at < TIMESTAMP '2024-04-06'")}
        SELECT station_id, obs_day, op FROM {t.compared(rows, records, t.FIELDS[source])})"""


_BOTH_RUNS = t.union(
    f"""SELECT '{source}' AS source, station_id, obs_day, count(*) FILTER (op = 'first') AS first_adds, {t.OP_COUNTS}
        FROM ({_second_run(source)} UNION ALL SELECT station_id, obs_day, 'first' FROM {source}_uploads)
        ANTI JOIN {t.RECORDS_BY_SOURCE[source]} USING (station_id, obs_day) GROUP BY ALL"""
    for source in t.FIELDS
)

RESYNC_DELIVERED_DAYS = (
    f"WITH {', '.join(map(_first_uploads, t.FIELDS))} FROM ({_BOTH_RUNS})"
)


def _versions(source: str) -> str:
    """Select the distinct cleaned values of each listed station-day, for both the source and the stored side."""
    sides = {
        "source": (t.DAILY_ROWS[source], t.FIELDS[source]),
        "stored": (t.RECORDS_BY_SOURCE[source], t.FIELDS[source].values()),
    }
    queries = (
        f"""SELECT DISTINCT '{side}' AS side, station_id, obs_day,
                   {", ".join(f"{t.cleaned(column)} AS value_{n}" for n, column in enumerate(columns))}
            FROM {rows} WHERE obs_day IS NOT NULL AND {t.is_listed(source)}"""
        for side, (rows, columns) in sides.items()
    )
    return f"({t.union(queries)})"


SUMMARISE_HISTORY = t.union(
    f"""SELECT '{source}' AS source, side, {t.month()} AS month_start, count(DISTINCT station_id) AS stations,
               count(DISTINCT (station_id, obs_day)) AS station_days
        FROM {_versions(source)} GROUP BY ALL"""
    for source in t.FIELDS
)

_PLACED_VERSIONS = t.union(
    f"""SELECT '{source}' AS source, station_id, obs_day, if(count(*) = 2, 'both', min(side)) AS place
        FROM {_versions(source)} GROUP BY station_id, obs_day, {", ".join(f"value_{n}" for n in range(len(fields)))}"""
    for source, fields in t.FIELDS.items()
)

DIFF_HISTORY_BOTH_WAYS = f"""
SELECT source, station_id, obs_day,
       CASE WHEN bool_and(place = 'source') THEN 'not_stored' WHEN bool_and(place = 'stored') THEN 'not_in_source'
            ELSE 'differs' END AS finding,
       count(*) FILTER (place = 'source') AS source_only, count(*) FILTER (place = 'stored') AS stored_only,
       count(*) FILTER (place = 'both') AS on_both
FROM ({_PLACED_VERSIONS}) GROUP BY source, station_id, obs_day HAVING source_only + stored_only > 0"""

BACKFILL_DIFFERING_DAYS = f"SELECT * EXCLUDE (unchanged) FROM ({BACKFILL_ALL_HISTORY}) WHERE adds + updates > 0"

CLUSTER_TABLES = t.union(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, min(station_id) AS first_station,
               max(station_id) AS last_station, {t.DAY_SPAN} FROM {rows}"""
    for name, rows in {
        **t.OBSERVATIONS_BY_TABLE,
        **t.RECORDS_BY_TABLE,
        "stored_stations": "(SELECT *, NULL::DATE AS obs_day FROM stored_stations)",
    }.items()
)

_STORED_DAYS = t.union(
    f"""SELECT station_id, '{monitoring_type}' AS monitoring_type, obs_day, count(*) AS record_count, min(id) AS record_id
        FROM {records} WHERE obs_day {t.NIGHTLY_RANGE} AND station_id IS NOT NULL GROUP BY ALL"""
    for monitoring_type, records in [
        ("SURFACE_WATER", t.WATER_RECORDS),
        ("CLIMATE", t.CLIMATE_RECORDS),
    ]
)

LOOK_UP_STORED_RECORDS = f"""
SELECT days.*, id AS station_record_id, monitoring_status
FROM ({_STORED_DAYS}) days
LEFT JOIN (FROM stored_stations {t.first_by("station_id, monitoring_type", "id")})
USING (station_id, monitoring_type)"""

EXTEND_LOGGER_WIDE = f"""
SELECT measure, row_number() OVER (ORDER BY is_new, measure)::INT AS position, value_count, is_new
FROM (SELECT measure, min(obs_day) {t.NIGHTLY_RANGE} AS is_new,
             count(DISTINCT (station_id, station_name, obs_date))
                 FILTER (reading IS NOT NULL AND obs_day {t.NIGHTLY_RANGE}) AS value_count
      FROM {t.READINGS} WHERE param <> 'Air Temperature' AND obs_day <= DATE '2024-03-31' GROUP BY measure)"""

PLAN_BACKFILL_RANGES = f"""
SELECT source, station_id, min(obs_day) AS start_day, max(obs_day) AS end_day, {t.ADDS_AND_UPDATES}
FROM (SELECT *, obs_day - (dense_rank() OVER (PARTITION BY source, station_id ORDER BY obs_day))::INT AS island
      FROM {t.all_synced("< DATE '2024-02-29'")} WHERE op <> 'unchanged')
GROUP BY source, station_id, island"""

_STORED_COUNTS = t.union(
    f"""SELECT '{source}' AS source, station_id, count(*) AS records
        FROM {records} WHERE obs_day {t.WIDENED_RANGE} GROUP BY ALL"""
    for source, records in t.RECORDS_BY_SOURCE.items()
)

STATION_CHANGE_COUNTS = f"""
SELECT source, station_id, {t.OP_COUNTS}, coalesce(min(records), 0) AS stored_records
FROM {t.all_synced()} LEFT JOIN ({_STORED_COUNTS}) USING (source, station_id) GROUP BY source, station_id"""

STAGED_FILE_MANIFEST = f"""
SELECT source, station_id, station_id || '_2024-03-31' AS file_label, count(*) AS row_count, {t.DAY_SPAN}
FROM {t.all_synced()} WHERE op = 'add' GROUP BY source, station_id"""


def _posted_rows(source: str, leading_columns: str, constants: str) -> str:
    values = ", ".join(
        f"{t.null_flag_to_empty(column)} AS {field}"
        for column, field in t.FIELDS[source].items()
    )
    return f"""SELECT station_id || '_2024-03-31' AS file_label, station_id, {leading_columns}, {values}, {constants}
               FROM {t.synced(source)} WHERE op = 'add'"""


_NAME = f"coalesce({t.text('station_name')}, '') AS location_name"
_PUBLISHED = "'' AS comments, true AS published"
POST_LOGGER_ADDS = _posted_rows(
    "logger", f"{_NAME}, obs_day AS datetime", f"9 AS owner_code, {_PUBLISHED}"
)
POST_CLIMATE_ADDS = _posted_rows(
    "climate", f"obs_day AS datetime, {_NAME}", f"8 AS owner_code, {_PUBLISHED}"
)
POST_GAUGE_ADDS = _posted_rows(
    "gauge", "obs_day AS datetime", "7 AS owner_code, '' AS comments"
)


def _stored_values(source: str) -> list[tuple[str, str, str | None]]:
    """Return each field of the source's stored table with its expressions for record ``r`` and incoming row ``i``."""
    incoming = {
        field: t.null_flag_to_empty(f"i.{column}")
        for column, field in t.FIELDS[source].items()
    }
    fields = CLIMATE_FIELDS.values() if source == "climate" else WATER_FIELDS
    return [
        (field, t.nan_to_null(f"r.{field}"), incoming.get(field))
        for field in (*fields, "published")
    ]


def _updates(source: str) -> str:
    values = ", ".join(
        f"{new or old} AS {field}" for field, old, new in _stored_values(source)
    )
    return f"""SELECT r.id, r.station_id, r.location_name, r.datetime, {values}, r.owner_code, r.comments
               FROM {t.synced(source)} i JOIN {t.RECORDS_BY_SOURCE[source]} r ON r.id = i.record_id"""


BUILD_LOGGER_UPDATES = _updates("logger")
BUILD_CLIMATE_UPDATES = _updates("climate")
BUILD_GAUGE_UPDATES = _updates("gauge")


def _upserted(source: str, daily: str, owner_code: int) -> str:
    merge_exprs = [
        f"if(i.op IS NULL, {old}, {new or old}) AS {field}"
        for field, old, new in _stored_values(source)
    ]
    insert_exprs = [
        new or ("true" if field == "published" else "NULL")
        for field, _, new in _stored_values(source)
    ]
    return f"""
    WITH incoming AS MATERIALIZED {t.synced(source, daily=daily)}
    SELECT r.id, r.station_id, r.obs_day, {", ".join(merge_exprs)}, r.owner_code, r.comments,
           if(i.op IS NULL, 'kept', 'updated') AS op
    FROM {t.RECORDS_BY_SOURCE[source]} r LEFT JOIN incoming i ON r.id = i.record_id
    UNION ALL
    SELECT NULL, station_id, obs_day, {", ".join(insert_exprs)}, {owner_code}, '', 'added' FROM incoming i WHERE op = 'add'"""


UPSERT_LOGGER_RECORDS = _upserted("logger", t.logger_days("station_id, obs_day"), 9)
UPSERT_CLIMATE_RECORDS = _upserted("climate", t.LATEST_CLIMATE_ROWS, 8)
UPSERT_GAUGE_RECORDS = _upserted("gauge", t.CURRENT_GAUGE_DAYS, 7)

CATCH_UP_MISSED_RUNS = f"""
WITH nights AS (SELECT DATE '2024-03-28' + n::INT AS run_date FROM range(7) offsets(n)),
taken AS (
    SELECT run_date, station_id, obs_day, {t.rounded("reading")} AS flow
    FROM nights JOIN {t.FLOWS} ON loaded_at::DATE <= run_date AND obs_day BETWEEN run_date - 31 AND run_date
    WHERE {t.is_listed("gauge")} {t.latest_by("run_date, station_id, obs_day", ["loaded_at", "reading"])}),
states AS (
    SELECT *, row_number() OVER by_night AS position, lag(flow) OVER by_night AS flow_before
    FROM (SELECT * FROM taken UNION ALL
          SELECT NULL, station_id, obs_day, {t.rounded("water_flow_calibrated_mps")}
          FROM {t.first_records(t.WATER_RECORDS)})
    WINDOW by_night AS (PARTITION BY station_id, obs_day ORDER BY run_date NULLS FIRST))
SELECT run_date, station_id AS station_number, {t.OP_COUNTS}
FROM (SELECT *, CASE WHEN position = 1 THEN 'add' WHEN flow IS DISTINCT FROM flow_before THEN 'update'
                     ELSE 'unchanged' END AS op FROM states)
WHERE run_date IS NOT NULL GROUP BY ALL"""

NORMALISE_STORED_WATER = f"""
SELECT id, station_id AS station_number, {t.text("location_name")} AS station_name, obs_day,
       {t.number("water_flow_calibrated_mps")} AS flow,
       {", ".join(f"{t.number(field)} AS {column}" for column, field in LOGGER_FIELDS.items())}, published AS pub_status
FROM {t.WATER_RECORDS} WHERE obs_day {t.WIDENED_RANGE}"""

NORMALISE_STORED_CLIMATE = f"""
SELECT id, station_id AS ec_station_id, {t.text("location_name")} AS station_name, obs_day,
       {", ".join(f"{(t.number if c in CLIMATE_MEASURES else t.text)(f)} AS {c}" for c, f in CLIMATE_FIELDS.items())}
FROM {t.CLIMATE_RECORDS} WHERE obs_day {t.WIDENED_RANGE}"""

_RAW_LEVELS = f"(SELECT *, obs_value AS water_level FROM {t.READINGS} WHERE param = 'Water Level')"

CLASSIFY_ROWS_BY_KEY = f"""
SELECT station_number, obs_date, loaded_at, water_level, op
FROM {t.compared(_RAW_LEVELS, t.WATER_RECORDS, {"water_level": "water_level_staff_gauge_calibrated"})}"""

WIDEN_ALL_PARAMETERS = f"""
SELECT station_number, station_name, obs_date, list(struct_pack(measure, reading) ORDER BY measure) AS readings
FROM (SELECT station_number, station_name, obs_date, measure, max(reading) AS reading
      FROM {t.READINGS} WHERE param <> 'Air Temperature' GROUP BY ALL)
GROUP BY ALL"""

_ALL_VALUES = t.union(
    f"""SELECT '{source}' AS source, station_id, obs_day, {measure} AS measure, {value} AS reading,
               {qualifier}::VARCHAR AS qualifier, loaded_at FROM {rows}"""
    for source, rows, measure, value, qualifier in [
        ("logger", t.READINGS, "measure", "reading", "NULL"),
        *[
            ("climate", t.CLIMATE_ROWS, f"'{m}'", t.number(m), t.text(f"{m}_flag"))
            for m in CLIMATE_MEASURES
        ],
        ("gauge", t.FLOWS, "'flow'", "reading", "pub_status"),
        ("gauge", t.LEVELS, "'level'", "reading", "pub_status"),
    ]
)

UNIFIED_OBSERVATIONS = f"""
SELECT * FROM (SELECT * FROM ({_ALL_VALUES})
               {t.latest_by("source, station_id, obs_day, measure", ["loaded_at", "reading", "qualifier"])})
WHERE {t.expand_template("@ IS NOT NULL", ["station_id", "obs_day", "measure", "reading"], " AND ")}"""

_DECLARED = ["station_number", "station_name", "datetime", *LOGGER_FIELDS]
_CSV_FIELD = '("([^"]|"")*"([^",][^,]*)?|[^",][^,]*|)'
_QUOTED_PART = """regexp_extract(field, '(?s)^"((?:[^"]|"")*)"(.*)', {})"""
_NOT_A_NUMBER = (
    "NOT regexp_full_match(@, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
)

_SPLIT_LINES = f"""(
    SELECT file_name, line_no, CASE WHEN regexp_full_match(line_text || ',', '({_CSV_FIELD},)+') THEN
           [if(field LIKE '"%', replace({_QUOTED_PART.format(1)}, '""', '"') || {_QUOTED_PART.format(2)}, field)
            FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD},', 1)] END AS fields
    FROM inbox_lines)"""

_CHECKED_LINES = f"""(
    SELECT *, {t.written_day("datetime")} AS obs_day,
           CASE WHEN line_no = 1 THEN 'header'
                WHEN NOT coalesce(len(fields) = len(names), false) THEN 'bad_shape'
                WHEN obs_day IS NULL THEN 'bad_date'
                WHEN {t.expand_template(_NOT_A_NUMBER, LOGGER_FIELDS, " OR ")} THEN 'bad_number'
                ELSE 'good_lines' END AS verdict
    FROM (SELECT *, {t.expand_template("present[list_position(names, '@')] AS @", _DECLARED)}
          FROM (SELECT *, [if(field IN {NULL_MARKERS}, NULL, field) FOR field IN fields] AS present FROM {_SPLIT_LINES})
          LEFT JOIN (SELECT file_name, fields AS names FROM {_SPLIT_LINES} WHERE line_no = 1) USING (file_name)))"""

LOAD_DAILY_CSV = f"""
SELECT file_name, line_no, station_number, station_name, obs_day, {t.expand_template("try_cast(@ AS DOUBLE) AS @", LOGGER_FIELDS)}
FROM (SELECT *, station_number AS station_id FROM {_CHECKED_LINES})
WHERE verdict = 'good_lines' AND {t.is_listed("logger")}"""

VALIDATE_DAILY_CSV = f"""
SELECT file_name,
       coalesce(array_to_string(list_sort([c FOR c IN {_DECLARED} IF c NOT IN names]), ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort([c FOR c IN names IF c NOT IN {_DECLARED}]), ','), '') AS extra_columns,
       data_lines, bad_shape, bad_date, bad_number, good_lines,
       missing_columns = '' AND good_lines = data_lines AS is_valid
FROM (SELECT file_name, list_distinct(coalesce(any_value(names), [])) AS names,
             count(*) FILTER (verdict <> 'header') AS data_lines,
             {t.expand_template("count(*) FILTER (verdict = '@') AS @", ["bad_shape", "bad_date", "bad_number", "good_lines"])}
      FROM {_CHECKED_LINES} GROUP BY file_name)"""


def _json_field(path: str, sql_type: str, json_col: str = "element") -> str:
    integer_types = "'BIGINT', 'UBIGINT'"
    accepted_types = {
        "BIGINT": integer_types,
        "DOUBLE": f"{integer_types}, 'DOUBLE'",
    }.get(sql_type, f"'{sql_type}'")
    value = f"try_cast(json_extract_string({json_col}, '$.{path}') AS {sql_type})"
    return f"CASE WHEN json_type({json_col}, '$.{path}') IN ({accepted_types}) THEN {value} END"


READABLE_PAGES = """(
    SELECT * FROM (SELECT page_id, page_url, CASE WHEN json_valid(body) THEN body END AS page FROM service_pages)
    WHERE json_type(page, '$.results') = 'ARRAY')"""

_LATEST_PAGES = (
    f"(SELECT * FROM {READABLE_PAGES} {t.latest_by('page_url', ['page_id'])})"
)


def page_records(pages: str) -> str:
    return f"""(
    SELECT page_id, page_url, result_no::INT AS result_no, {_json_field("id", "BIGINT")} AS id,
           {t.expand_template(_json_field("station.@", "VARCHAR") + " AS @", ["station_id", "location_name"])},
           {t.written_day(_json_field("datetime", "VARCHAR"))} AS obs_day,
           {t.expand_template(_json_field("@", "DOUBLE") + " AS @", WATER_FIELDS)},
           {_json_field("published", "BOOLEAN")} AS published
    FROM (SELECT page_id, page_url, unnest(results) AS element, generate_subscripts(results, 1) AS result_no
          FROM (SELECT *, json_extract(page, '$.results[*]') AS results FROM {pages})))"""


READ_SAVED_PAGES = f"SELECT * EXCLUDE (page_id) FROM {page_records(_LATEST_PAGES)}"

_FILE_ROWS = f"(SELECT *, station_number AS station_id FROM ({LOAD_DAILY_CSV}))"
_PAGE_RECORDS = f"(SELECT * FROM ({READ_SAVED_PAGES}) WHERE obs_day BETWEEN DATE '2023-10-29' AND DATE '2023-12-01')"

SYNC_FROM_FILES = f"""
SELECT file_name, line_no, station_number, obs_day, {_LOGGER_MEASURES}, op, record_id
FROM {t.compared(_FILE_ROWS, _PAGE_RECORDS, LOGGER_FIELDS)}"""

FOLLOW_PAGE_CHAINS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT page_url, {_json_field("next", "VARCHAR", "page")} AS next_url,
           json_array_length(page, '$.results')::BIGINT AS records
    FROM {_LATEST_PAGES}),
walk AS (
    SELECT DISTINCT page_url AS first_url, page_url AS ahead, []::VARCHAR[] AS visited, 0::BIGINT AS record_count
    FROM service_pages WHERE first_page
    UNION ALL
    SELECT first_url, next_url, list_append(visited, page_url), record_count + records
    FROM walk JOIN links ON page_url = ahead WHERE NOT list_contains(visited, ahead))
SELECT first_url,
       CASE WHEN ahead IS NULL THEN 'complete' WHEN list_contains(visited, ahead) THEN 'loop'
            ELSE 'broken' END AS outcome,
       len(visited) AS page_count, record_count, visited[-1] AS last_url
FROM walk {t.latest_by("first_url", ["len(visited)"])}"""
