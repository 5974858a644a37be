"""Tests that compare job output with hand-written columns and rows, independent of the library's mappings."""

import math
from datetime import date, datetime

import pytest

from obsync.cli import find_jobs
from obsync.plans.views import widen_all_parameters
from tests.support import (
    LOADED_AT,
    NAN,
    at,
    logger,
    march,
    reading,
    record,
    collect_sorted_rows,
    write_tables,
)

JOBS = find_jobs()
FLOW = "water_flow_calibrated_mps"
LEVEL = "water_level_staff_gauge_calibrated"
LOGGER_FIELDS = f"{LEVEL} water_level_compensated_m temperature_c barometric_pressure_m"

# Source column names and service field names for the 22 climate values, in column order.
CLIMATE_COLUMNS = """max_temp max_temp_flag min_temp min_temp_flag mean_temp mean_temp_flag
    heat_deg_days heat_deg_days_flag cool_deg_days cool_deg_days_flag total_rain total_rain_flag
    total_snow total_snow_flag total_precip total_precip_flag snow_on_grnd snow_on_grnd_flag
    dir_of_max_gust dir_of_max_gust_flag spd_of_max_gust spd_of_max_gust_flag"""
CLIMATE_FIELDS = """max_temperature_c max_temp_flag min_temperature_c min_temperature_flag
    mean_temperature_c mean_temperature_flag heat_degree_days_c heat_degree_days_flag
    cool_degree_days_c cool_degree_days_flag total_rain_mm total_rain_flag total_snow_cm total_snow_flag
    total_precipitation_mm total_precipitation_flag snow_on_ground_cm snow_on_ground_flag
    direction_max_gust_tens_degree direction_max_gust_flag speed_max_gust_kmh speed_max_gust_flag"""
CLIMATE_VALUES = [value for n in range(11) for value in (float(n), f"flag {n}")]
TENTH_OF_A_DEGREE_M = pytest.approx(6_371_000 * math.radians(0.1))


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input tables and returns a function to check a job's output columns and rows."""

    def make_checker(**tables):
        data_dir = write_tables(tmp_path, **tables)

        def check(job_name: str, columns: str, *expected_rows: tuple) -> None:
            df = JOBS[job_name](spark, data_dir)
            assert (job_name, df.columns, collect_sorted_rows(df)) == (
                job_name,
                columns.split(),
                list(expected_rows),
            )

        return check

    return make_checker


def climate(day: date, **columns) -> dict:
    return {"ec_station_id": "12", "datetime": at(day), **columns}


def test_climate_columns_map_to_service_fields(given):
    incoming, stored = (
        dict(zip(names.split(), CLIMATE_VALUES))
        for names in (CLIMATE_COLUMNS, CLIMATE_FIELDS)
    )
    check = given(
        climate_stations=[{"station_id": 12.0}],
        climate_daily=[climate(march(day), **incoming) for day in (1, 2, 3)],
        stored_climate=[
            record("12", march(1)) | stored,
            record("12", "2024-03-02") | stored | {"total_snow_cm": 9.5},
        ],
    )
    check(
        "post_climate_adds",
        f"file_label station_id datetime location_name {CLIMATE_FIELDS} owner_code comments published",
        ("12_2024-03-31", "12", march(3), "", *CLIMATE_VALUES, 8, "", True),
    )
    check(
        "build_climate_updates",
        f"id station_id location_name datetime {CLIMATE_FIELDS} published owner_code comments",
        (2, "12", None, "2024-03-02", *CLIMATE_VALUES, None, None, None),
    )
    check(
        "normalise_stored_climate",
        f"id ec_station_id station_name obs_day {CLIMATE_COLUMNS}",
        (1, "12", None, march(1), *CLIMATE_VALUES),
        (2, "12", None, march(2), *CLIMATE_VALUES[:12], 9.5, *CLIMATE_VALUES[13:]),
    )
    check(
        "climate_field_changes",
        "ec_station_id obs_day field_name record_id old_number new_number old_flag new_flag",
        ("12", march(2), "total_snow", 2, 9.5, 6.0, None, None),
    )
    check(
        "stream_climate_changes",
        "ec_station_id obs_day loaded_at op record_id",
        ("12", march(2), LOADED_AT, "update", 2),
        ("12", march(3), LOADED_AT, "add", None),
    )


def test_logger_measures_map_to_service_fields(given):
    params = {
        "Water Level": 1.0,
        "SENSOR DEPTH": 2.0,
        "water_temperature": 3.0,
        "Pressure": 4.000004,
    }
    stored = dict(zip([FLOW, *LOGGER_FIELDS.split()], range(5, 10)))
    check = given(
        logger_stations=[logger("007")],
        logger_readings=[
            reading("007", march(day), value, name)
            for day in (1, 2)
            for name, value in params.items()
        ],
        stored_water=[record("007", "2024-03-01", owner_code=9, **stored)],
    )
    check(
        "post_logger_adds",
        f"file_label station_id location_name datetime {LOGGER_FIELDS} owner_code comments published",
        ("007_2024-03-31", "007", "", march(2), 1.0, 2.0, 3.0, 4.0, 9, "", True),
    )
    check(
        "build_logger_updates",
        f"id station_id location_name datetime {FLOW} {LOGGER_FIELDS} published owner_code comments",
        (1, "007", None, "2024-03-01", 5.0, 1.0, 2.0, 3.0, 4.0, None, 9, None),
    )
    check(
        "normalise_stored_water",
        "id station_number station_name obs_day flow water_level sensor_depth water_temperature pressure pub_status",
        (1, "007", None, march(1), 5.0, 6.0, 7.0, 8.0, 9.0, None),
    )
    check(
        "monthly_reconciliation",
        "station_id month_start measure source_days stored_days source_total stored_total differing_days",
        ("007", march(1), "pressure", 2, 1, 8.0, 9.0, 2),
        ("007", march(1), "sensor_depth", 2, 1, 4.0, 7.0, 2),
        ("007", march(1), "water_level", 2, 1, 2.0, 6.0, 2),
        ("007", march(1), "water_temperature", 2, 1, 6.0, 8.0, 2),
    )


def test_gauge_reports_cover_new_changed_and_historical_observations(given):
    january_days = [date(2024, 1, day) for day in (1, 2, 4)]
    check = given(
        gauge_stations=[{"station_number": "G"}],
        gauge_flow=[
            reading("G", d, 1.5, pub_status="Published")
            for d in (march(1), march(2), march(2), *january_days)
        ],
        gauge_level=[reading("G", march(2), 2.5)],
        stored_water=[
            record("G", march(1), **{FLOW: 1.5, LEVEL: 0.5}),
            record("G", date(2024, 4, 1), owner_code=7),
        ],
    )
    check(
        "sync_gauge_observations",
        "station_number obs_day flow level pub_status op record_id",
        ("G", march(1), 1.5, None, True, "update", 1),
        *[("G", march(2), 1.5, 2.5, True, "add", None)] * 2,
    )
    expected_counts = ("gauge", "G", 2, 1, 0, 2)
    check(
        "station_change_counts",
        "source station_id adds updates unchanged stored_records",
        expected_counts,
    )
    check(
        "staged_file_manifest",
        "source station_id file_label row_count first_day last_day",
        ("gauge", "G", "G_2024-03-31", 2, march(2), march(2)),
    )
    check(
        "values_erased_by_updates",
        "source station_id field_name record_count first_day last_day",
        ("gauge", "G", "level", 1, march(1), march(1)),
    )
    check(
        "plan_backfill_ranges",
        "source station_id start_day end_day adds updates",
        ("gauge", "G", january_days[0], january_days[1], 2, 0),
        ("gauge", "G", january_days[2], january_days[2], 1, 0),
    )
    check(
        "publication_changes",
        "station_number month_start source_days published_days unstored_days to_publish to_withdraw",
        ("G", january_days[0], 3, 3, 3, 0, 0),
        ("G", march(1), 2, 2, 1, 1, 0),
    )
    expected_orphan = ("gauge", 2, "G", date(2024, 4, 1), "no_day")
    check(
        "stored_records_without_source",
        "source id station_id obs_day reason",
        expected_orphan,
    )
    check(
        "records_without_station",
        "table_name station_id monitoring_type record_count first_day last_day",
        ("stored_water", "G", "SURFACE_WATER", 2, march(1), date(2024, 4, 1)),
    )
    check(
        "duplicate_observation_keys",
        "table_name station_id obs_day param row_count version_count",
        ("gauge_flow", "G", march(2), None, 2, 1),
    )
    check(
        "heavy_stations",
        "table_name station_id estimated_rows table_rows",
        ("gauge_flow", "G", 6, 6),
        ("gauge_level", "G", 1, 1),
        ("stored_water", "G", 2, 2),
    )


def test_station_audits_cover_nearby_and_distant_stations(given):
    incoming = {
        "latitude": 10.0,
        "longitude": 20.000004,
        "station_name": "River",
        "hyd_status": "ACTIVE-REALTIME",
    }
    stored = {
        "latitude": 10.1,
        "longitude": 20.0,
        "location_name": " RIVER",
        "monitoring_type": "SURFACE_WATER",
    }
    check = given(
        logger_stations=[logger("L", voltage=True), logger("L", lat=51.0)],
        climate_stations=[
            {
                "station_id": 12.0,
                "latitude_dd": 50.1,
                "longitude_dd": -120.0,
                "dly_last_year": 2023.0,
            }
        ],
        gauge_stations=[{"station_number": "G", **incoming}],
        stored_stations=[{"station_id": "G", "owner_code": 3, **stored}],
        logger_readings=[
            reading("L", march(day), 2.0 * day, "Air Temperature") for day in (1, 2, 3)
        ],
        climate_daily=[climate(march(day), mean_temp=float(day)) for day in (1, 2, 3)],
    )
    check(
        "station_catalogue",
        "source station_id owner_code monitoring_type station_name status latitude longitude",
        ("climate", "12", 8, "CLIMATE", None, "ACTIVE", 50.1, -120.0),
        ("gauge", "G", 7, "SURFACE_WATER", "River", "ACTIVE", 10.0, 20.0),
        ("logger", "L", 9, "SURFACE_WATER", None, "ACTIVE", 50.0, -120.0),
    )
    check(
        "sync_gauge_stations",
        "station_id op id owner_code location_name monitoring_status longitude latitude prov_terr_state_lc",
        ("G", "update", 1, 3, " RIVER", "ACTIVE", 20.0, 10.0, None),
    )
    check(
        "station_metadata_drift",
        "source station_id id station_name location_name name_change moved_m",
        ("gauge", "G", 1, "River", " RIVER", "cosmetic", TENTH_OF_A_DEGREE_M),
    )
    check(
        "station_freshness",
        "source station_id status last_day days_silent verdict",
        ("climate", "12", "ACTIVE", march(3), 28, "ok"),
        ("gauge", "G", "ACTIVE", None, None, "silent"),
        ("logger", "L", "ACTIVE", march(3), 28, "ok"),
    )
    check(
        "duplicate_station_entries",
        "table_name station_id monitoring_type entry_count first_entry location_count",
        ("logger_stations", "L", None, 2, 1, 2),
    )
    expected_mismatch = ("L", "voltage", True, 0, None)
    check(
        "sensor_list_mismatches",
        "station_id sensor declared reported_days last_day",
        expected_mismatch,
    )
    check(
        "nearest_climate_station",
        "source station_id climate_station_id distance_m",
        ("gauge", "G", None, None),
        ("logger", "L", "12", TENTH_OF_A_DEGREE_M),
    )
    check(
        "air_temperature_cross_check",
        "station_number climate_station_id distance_m day_count bias correlation",
        ("L", "12", TENTH_OF_A_DEGREE_M, 3, 2.0, pytest.approx(1.0)),
    )


def test_logger_audits_detect_rename_outlier_and_clock_reset(given):
    reset_date = date(2000, 1, 1)
    check = given(
        logger_readings=[
            *(
                reading("L", march(day), float(day), station_name="Old")
                for day in range(1, 11)
            ),
            reading("L", march(10), NAN, "Voltage ", station_name="New"),
            reading("L", march(13), 6999.0, station_name="New"),
            reading("M", reset_date, 1.0, None),
        ]
    )
    check(
        "renamed_loggers",
        "station_number station_name day_count shared_days first_day last_day",
        ("L", "New", 2, 1, march(10), march(13)),
        ("L", "Old", 10, 1, march(1), march(10)),
    )
    check(
        "misdated_rows",
        "table_name station_id fault row_count first_day last_day last_loaded_at",
        ("logger_readings", "M", "too_old", 1, reset_date, reset_date, LOADED_AT),
    )
    check(
        "discover_parameters",
        "param measure handling row_count value_count station_count first_day last_day",
        (None, None, "missing", 1, 1, 1, reset_date, reset_date),
        ("Voltage ", "voltage_", "unmapped", 1, 0, 1, march(10), march(10)),
        ("Water Level", "water_level", "synced", 11, 11, 1, march(1), march(13)),
    )
    expected_gap = ("L", "water_level", march(11), march(12), 2)
    check(
        "reporting_gaps",
        "station_number measure gap_start gap_end gap_days",
        expected_gap,
    )
    check(
        "logger_outliers",
        "station_number measure obs_date obs_value series_median series_mad score",
        (
            "L",
            "water_level",
            at(march(13)),
            6999.0,
            6.0,
            3.0,
            pytest.approx(0.6745 * 6993 / 3),
        ),
    )
    lookbacks = (1, 7, 14, 31, 62, 93)
    empty_tables = ("climate_daily", "gauge_flow", "gauge_level")
    check(
        "lookback_coverage",
        "table_name lookback_days dated_rows caught_rows caught_share stations_missed",
        *((table, days, 0, 0, None, 0) for table in empty_tables for days in lookbacks),
        *(("logger_readings", days, 13, 0, 0.0, 2) for days in lookbacks[:3]),
        *(("logger_readings", days, 13, 12, 12 / 13, 1) for days in lookbacks[3:]),
    )


def test_audits_detect_revisions_source_conflicts_and_timezone_shifts(given):
    load_times = [datetime(2024, 3, day) for day in (2, 3, 4, 5)]
    check = given(
        gauge_flow=[
            reading("S", march(1), flow, loaded_at=ts)
            for flow, ts in zip((1.0, 1.0, 2.0, 1.0), load_times)
        ],
        gauge_level=[reading("S", march(1), 1.0012)],
        logger_readings=[reading("S", march(1), 3.0)],
        stored_water=[
            record("S", "2024-03-01T23:30:00-08:00", owner_code=7, **{LEVEL: 1.0}),
            record("S", "None"),
        ],
    )
    check(
        "flow_revision_history",
        "station_number obs_day version_no flow pub_status valid_from valid_to",
        ("S", march(1), 1, 1.0, None, load_times[0], load_times[2]),
        ("S", march(1), 2, 2.0, None, load_times[2], load_times[3]),
        ("S", march(1), 3, 1.0, None, load_times[3], None),
    )
    check(
        "shared_station_conflicts",
        "station_number obs_day logger_level gauge_level record_id owner_code",
        ("S", march(1), 3.0, 1.0012, 1, 7),
    )
    check(
        "rounding_sensitivity",
        "decimals compared_rows changed_rows changed_stations",
        *(
            (decimals, 1, int(decimals >= 3), int(decimals >= 3))
            for decimals in range(9)
        ),
    )
    check(
        "offset_day_shifts",
        "table_name form record_count day_earlier day_later stations_shifted",
        ("stored_water", "-08:00", 1, 0, 1, 1),
        ("stored_water", "invalid", 1, 0, 0, 0),
    )


def test_key_matching_is_null_safe(given):
    given(
        logger_readings=[
            reading(station, march(1), 1.000004) for station in (None, "A", "B", "B")
        ],
        stored_water=[
            record(None, march(1), **{LEVEL: 1.0}),
            record("B", march(1)),
            record("B", march(1)),
        ],
    )(
        "classify_rows_by_key",
        "station_number obs_date loaded_at water_level op",
        (None, at(march(1)), LOADED_AT, 1.0, "unchanged"),
        ("A", at(march(1)), LOADED_AT, 1.0, "add"),
        *[("B", at(march(1)), LOADED_AT, 1.0, "update")] * 2,
    )


def test_completeness_distinguishes_values_flags_and_blanks(given):
    rows = [
        climate(march(1), max_temp=1.0),
        climate(march(1)),
        climate(march(2), max_temp_flag="M"),
        climate(march(3)),
    ]
    given(climate_daily=rows)(
        "climate_completeness",
        "ec_station_id month_start measure reported_days value_days flagged_days blank_days completeness",
        *(
            (
                "12",
                march(1),
                measure,
                3,
                *((1, 1, 1, 1 / 31) if measure == "max_temp" else (0, 0, 3, 0.0)),
            )
            for measure in sorted(CLIMATE_COLUMNS.split()[::2])
        ),
    )


def test_csv_validation_counts_only_first_error_per_line(given):
    # These malformed lines are synthetic test data.
    lines = [
        "station_number,station_name,datetime,pressure,voltage",
        'L,"Upper" Creek,2024-03-01,#N/A,anything',
        'L,"Upper Creek,2024-03-01,1,1',
        "L,Creek,2024-02-30,none,1",
        "L,Creek,2024-03-01,none,1",
    ]
    given(
        inbox_lines=[
            {"file_name": "f", "line_no": n, "line_text": line}
            for n, line in enumerate(lines, start=1)
        ]
    )(
        "validate_daily_csv",
        "file_name missing_columns extra_columns data_lines bad_shape bad_date bad_number good_lines is_valid",
        (
            "f",
            "sensor_depth,water_level,water_temperature",
            "voltage",
            4,
            1,
            1,
            1,
            1,
            False,
        ),
    )


def test_station_exports_write_ids_as_strings(given):
    check = given(
        logger_stations=[
            logger("007", site_info='a,"b"\n', station_name=""),
            logger("nowhere", lon=NAN),
        ],
        climate_stations=[{"station_id": 100012.0, "wmo_id": "01", "elevation_m": NAN}],
    )
    check(
        "export_logger_stations",
        """row_id station_id station_name station_url_name start_date end_date water_temperature staff_gauge voltage
           barometric_pressure lat lon site_info""",
        (
            1,
            "007",
            None,
            None,
            None,
            at(march(1)),
            None,
            None,
            None,
            None,
            50.0,
            -120.0,
            'a,"b"\n',
        ),
    )
    check(
        "export_climate_stations",
        """row_id station_name province climate_id station_id wmo_id tc_id latitude_dd longitude_dd latitude longitude
           elevation_m first_year last_year hly_first_year hly_last_year dly_first_year dly_last_year mly_first_year
           mly_last_year""",
        (1, None, None, None, "100012", "01", *[None] * 14),
    )


def test_pivot_handles_many_measures_and_edge_case_names(spark, tmp_path, out):
    edge_cases = {"Version": 0.1, "Obs Date": math.inf, "": -0.0, 'a.b`"': NAN}
    readings = [
        reading("L", march(1), value, param) for param, value in edge_cases.items()
    ]
    readings += [reading("M", march(1), float(n), f"p{n:03d}") for n in range(1000)]
    result = collect_sorted_rows(
        widen_all_parameters(
            spark, write_tables(tmp_path, logger_readings=readings), out.root
        )
    )
    assert [list(map(tuple, row[3])) for row in result] == [
        [("", -0.0), ('a.b`"', None), ("obs_date", math.inf), ("version", 0.1)],
        [(f"p{n:03d}", float(n)) for n in range(1000)],
    ]
    first, second = sorted(
        out.table("logger_wide").read().collect(), key=lambda row: row.station_number
    )
    assert (
        first["version"],
        first["obs_date reading"],
        first[" reading"],
        first["p007"],
    ) == (0.1, math.inf, 0, None)
    assert (len(second), second["version"], second["p007"]) == (1007, None, 7.0)
