"""DuckDB reference queries for testing the model outputs that can be computed exactly."""

from obsync.plans import sql_terms as t

FIT_RATING_CURVES = f"""
SELECT station_id AS station_number, count(*) AS day_count, exp(regr_intercept(ln(flow), ln(level))) AS coefficient,
       regr_slope(ln(flow), ln(level)) AS exponent, regr_r2(ln(flow), ln(level)) AS r_squared
FROM {t.CURRENT_GAUGE_DAYS} WHERE flow > 0 AND level > 0 AND isfinite(flow) AND isfinite(level)
GROUP BY station_id HAVING day_count >= 20 AND count(DISTINCT flow) > 1 AND count(DISTINCT level) > 1"""

# The days to estimate, each with the naive baseline prediction that the model must outperform.
DAYS_TO_ESTIMATE_FLOW = f"""
SELECT station_id AS station_number, obs_day, held_out, observed_flow,
       median(observed_flow) FILTER (trains) OVER station AS guess
FROM (SELECT *, day(obs_day) % 5 = 0 AS held_out, if(isfinite(flow), flow, NULL) AS observed_flow,
             NOT held_out AND observed_flow > 0 AS trains
      FROM {t.CURRENT_GAUGE_DAYS} WHERE level > 0 AND isfinite(level))
WINDOW station AS (PARTITION BY station_id)
QUALIFY count(*) FILTER (trains) OVER station >= 20 AND (held_out OR observed_flow IS NULL)"""

DAYS_TO_ESTIMATE_TEMPERATURE = f"""
SELECT station_number, obs_day, held_out, observed_temp, avg(observed_temp) FILTER (NOT held_out) OVER station AS guess
FROM (SELECT station_number, obs_day, day(obs_day) % 5 = 0 AS held_out,
             max(reading) FILTER (measure = 'water_temperature') AS observed_temp
      FROM {t.READINGS} WHERE reading BETWEEN -60 AND 60 AND station_id IS NOT NULL AND obs_day IS NOT NULL
      GROUP BY station_number, obs_day HAVING bool_or(measure = 'air_temperature'))
WINDOW station AS (PARTITION BY station_number)
QUALIFY count(observed_temp) FILTER (NOT held_out) OVER station >= 20 AND (held_out OR observed_temp IS NULL)"""

HELD_OUT_REVISIONS = f"""
SELECT f.station_number, obs_day, bool_or(o.loaded_at > f.loaded_at AND o.reading IS DISTINCT FROM f.reading) AS revised
FROM (SELECT * FROM {t.FLOWS}
      {t.first_by("station_id, obs_day", t.expand_template("@ NULLS FIRST", ["loaded_at", "reading", "pub_status", "symbol"]))}) f
JOIN {t.FLOWS} o USING (station_id, obs_day)
WHERE day(obs_day) % 5 = 0 GROUP BY ALL"""

CLIMATE_STATION_MEANS = f"""
SELECT ec_station_id, count(*) AS day_count, avg(max_temp) AS avg_max_temp, avg(min_temp) AS avg_min_temp,
       avg(total_precip) AS avg_precip
FROM (SELECT ec_station_id, obs_day,
             {t.expand_template("max(@) FILTER (isfinite(@)) AS @", ["max_temp", "min_temp", "total_precip"])}
      FROM {t.CLIMATE_ROWS} GROUP BY ALL)
WHERE COLUMNS(*) IS NOT NULL GROUP BY ec_station_id HAVING day_count >= 20"""

# Baseline drift estimate: the median slope of depth minus level over all pairs of days at least a week apart.
DEPTH_OFFSET_SLOPES = f"""
WITH offsets AS (
    SELECT station_number, obs_day, sensor_depth - water_level AS depth_offset
    FROM {t.logger_days("station_number, obs_day")} WHERE abs(sensor_depth - water_level) < 10)
SELECT station_number, median((b.depth_offset - a.depth_offset) / (b.obs_day - a.obs_day)) AS m_per_day
FROM offsets a JOIN offsets b USING (station_number) WHERE b.obs_day - a.obs_day >= 7 GROUP BY station_number"""
