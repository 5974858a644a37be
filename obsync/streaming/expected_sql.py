"""DuckDB reference queries for tests, giving each stream's expected output after it has processed all its input."""

from obsync.plans import sql_terms as t
from obsync.plans.expected_sql import LOAD_DAILY_CSV, READABLE_PAGES, page_records
from obsync.schemas import LOGGER_FIELDS, WATER_FIELDS

STREAM_LOGGER_DAILY = f"""
SELECT *
FROM {t.logger_days("station_number, obs_day", ", count(*) AS reading_count, max(loaded_at) AS last_loaded_at")}
WHERE station_number IS NOT NULL AND obs_day IS NOT NULL"""

STREAM_REPORTING_SPELLS = """
SELECT station_number, min(obs_date) AS first_seen, max(obs_date) AS last_seen, count(*) AS reading_count
FROM (SELECT *, count(*) FILTER (after_a_pause) OVER (PARTITION BY station_number ORDER BY obs_date) AS spell
      FROM (SELECT *, obs_date - INTERVAL 48 HOUR > lag(obs_date) OVER (PARTITION BY station_number ORDER BY obs_date)
                      AS after_a_pause
            FROM logger_readings WHERE station_number IS NOT NULL AND obs_date IS NOT NULL))
GROUP BY station_number, spell"""

STREAM_DISTINCT_READINGS = f"SELECT DISTINCT station_number, obs_date, param, reading AS obs_value FROM {t.READINGS}"

STREAM_GAUGE_DAILY = f"""
SELECT station_id AS station_number, obs_day, flow, level, pub_status FROM {t.CURRENT_GAUGE_DAYS}"""

STREAM_FLOW_UPSERT = f"""
SELECT station_id AS station_number, obs_day, id AS record_id,
       if(loaded_at IS NULL, {t.number("water_flow_calibrated_mps")}, reading) AS flow,
       if(loaded_at IS NULL, r.published, coalesce(pub_status = 'Published', false)) AS published, loaded_at
FROM {t.first_records(f"(FROM {t.WATER_RECORDS} WHERE owner_code = 7)")} r
FULL JOIN {t.latest_loads(t.FLOWS)} USING (station_id, obs_day)
WHERE station_id IS NOT NULL AND obs_day IS NOT NULL"""

STREAM_CLIMATE_CHANGES = f"""
SELECT ec_station_id, obs_day, loaded_at, op, record_id FROM {t.synced("climate", t.ANY_DAY)} WHERE op <> 'unchanged'"""

STREAM_ARRIVAL_COUNTS = t.union(
    f"""SELECT '{table}' AS table_name, date_trunc('hour', loaded_at) AS hour_start, count(*) AS row_count,
               count(*) FILTER (station_id IS NULL OR obs_day IS NULL) AS keyless_rows,
               count(*) FILTER (loaded_at::DATE - obs_day > 31) AS late_rows,
               min(obs_day) AS oldest_day, max(obs_day) AS newest_day
        FROM {relation} GROUP BY ALL"""
    for table, relation in t.OBSERVATIONS_BY_TABLE.items()
)

STREAM_INBOX_FILES = f"""
SELECT station_number, count(*) AS line_count, count(DISTINCT file_name) AS file_count,
       count(DISTINCT obs_day) AS day_count, {t.DAY_SPAN}, {t.expand_template("count(@)", LOGGER_FIELDS, " + ")} AS value_count
FROM ({LOAD_DAILY_CSV}) GROUP BY station_number"""

STREAM_PAGE_INGEST = f"""
SELECT id, page_id, station_id, obs_day, {", ".join(WATER_FIELDS)}, published
FROM {page_records(READABLE_PAGES)} WHERE id IS NOT NULL {t.latest_by("id", ["page_id", "result_no"])}"""
