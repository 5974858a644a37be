"""Tests for row and station change classification."""

import math
from datetime import datetime

from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from obsync.operators.changes import classify_rows, get_rows_to_add, get_rows_to_update
from obsync.operators.cleaning import normalise_for_comparison
from obsync.operators.keyed import union_with_label
from obsync.operators.stations import classify_stations
from obsync.plans.observation_sync import (
    build_gauge_updates,
    sync_climate_observations,
    sync_logger_observations,
)
from obsync.plans.station_sync import (
    station_changes_table,
    station_sync_rounds,
    sync_climate_stations,
    sync_logger_stations,
    upsert_stored_stations,
)
from obsync.runs import DEFAULT_RUN
from obsync.sources.tables import InputTables
from obsync.specs import GAUGE, LOGGER
from tests.support import (
    NAN,
    at,
    logger,
    march,
    reading,
    record,
    collect_sorted_rows,
    stopped_at,
    write_tables,
)

LEVEL = LOGGER.fields["water_level"]

KEYED_VALUES = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "", None]),
        st.sampled_from([1.0, 1.0000001, 2.0, 0.0, -0.0, NAN, None]),
    ),
    max_size=12,
)


def stored_station(station_id: str, **columns) -> dict:
    defaults = {
        "monitoring_type": "SURFACE_WATER",
        "monitoring_status": "ACTIVE",
        "latitude": 50.0,
        "longitude": -120.0,
    }
    return {"station_id": station_id, **defaults, **columns}


@given(incoming=KEYED_VALUES, stored=KEYED_VALUES)
@hypothesis_settings(max_examples=12, deadline=None, database=None, derandomize=True)
def test_classification_matches_brute_force_comparison(spark, incoming, stored):
    def normalise(value):
        return None if value is None or math.isnan(value) else round(value, 5)

    def make_normalised_df(rows, id_column):
        numbered_rows = [(n, *row) for n, row in enumerate(rows)]
        return normalise_for_comparison(
            spark.createDataFrame(
                numbered_rows, f"{id_column} long, key string, value double"
            ),
            ["value"],
        )

    expected = []
    for n, (key, value) in enumerate(incoming):
        matches = {
            record_id: normalise(stored_value)
            for record_id, (stored_key, stored_value) in enumerate(stored)
            if stored_key == key
        }
        op = (
            "add"
            if not matches
            else "unchanged" if normalise(value) in matches.values() else "update"
        )
        expected.append((n, op, min(matches) if op == "update" else None))

    join_args = (
        make_normalised_df(incoming, "n"),
        make_normalised_df(stored, "id"),
        ["key"],
    )
    results = {
        "all": classify_rows(*join_args, ["value"]),
        "split": classify_rows(*join_args, ["value"], hot_key_rows=3),
        "add": get_rows_to_add(*join_args),
        "update": get_rows_to_update(*join_args, ["value"]),
    }
    actual = collect_sorted_rows(
        union_with_label("result", results), "result", "n", "op", "record_id"
    )
    assert [row[1:] for row in actual if row[0] == "all"] == expected
    assert [row[1:] for row in actual if row[0] == "split"] == expected
    changed = {row[:2] for row in actual if row[0] in ("add", "update")}
    assert changed == {(op, n) for n, op, _ in expected if op != "unchanged"}


def test_classifies_logger_observations(spark, tmp_path):
    # (day, incoming level, stored levels, expected op)
    cases = [
        (1, 1.0, [], "add"),
        (2, 1.0, [1.0], "unchanged"),
        (3, 1.0, [1.001], "update"),
        (4, 1.0, [1.0000001], "unchanged"),
        (5, NAN, [None], "unchanged"),
        (6, 1.0, [None], "update"),
        (7, None, [1.0], "update"),
        (8, 1.0, [2.0, 1.0], "unchanged"),
        (9, 1.0, [2.0, 3.0], "update"),
    ]
    data_dir = write_tables(
        tmp_path,
        logger_stations=[logger("007"), logger("007"), logger("nowhere", lat=NAN)],
        logger_readings=[
            *(
                reading("007", march(day), value, station_name="new name")
                for day, value, _, _ in cases
            ),
            reading("007", march(10), 1.0, "Air Temperature"),
            *(reading(station, march(1), 1.0) for station in ("7", "nowhere", None)),
        ],
        stored_water=[
            record("007", f"{march(day)}T23:30:00-08:00", **{LEVEL: level})
            for day, _, stored_levels, _ in cases
            for level in stored_levels
        ],
    )
    result_df = sync_logger_observations(spark, data_dir)
    assert collect_sorted_rows(result_df, "station_number", "obs_day", "op") == [
        ("007", march(day), op) for day, _, _, op in cases
    ]
    assert collect_sorted_rows(
        result_df.filter("record_id IS NOT NULL"), "record_id"
    ) == [(2,), (5,), (6,), (9,)]


def test_climate_sync_normalises_missing_flags_and_keeps_duplicates(spark, tmp_path):
    def make_row(day: int, flag: str | None) -> dict:
        return {
            "ec_station_id": "12",
            "datetime": at(march(day)),
            "max_temp_flag": flag,
        }

    data_dir = write_tables(
        tmp_path,
        climate_stations=[{"station_id": 12.0}],
        climate_daily=[
            make_row(1, ""),
            make_row(1, None),
            make_row(1, "nan"),
            make_row(2, "e"),
            make_row(3, "M"),
            make_row(3, "M"),
        ],
        stored_climate=[
            record("12", march(1), max_temp_flag="None"),
            record("12", march(2), max_temp_flag="E"),
        ],
    )
    ops = [
        op
        for _, op in collect_sorted_rows(
            sync_climate_observations(spark, data_dir), "obs_day", "op"
        )
    ]
    assert ops == ["unchanged", "unchanged", "unchanged", "update", "add", "add"]


def test_update_overwrites_source_fields_even_with_null_and_preserves_others(
    spark, tmp_path
):
    stored_record = record(
        "G",
        "2024-03-01T23:30:00Z",
        temperature_c=1.2345678,
        owner_code=3,
        comments="by hand",
    )
    data_dir = write_tables(
        tmp_path,
        gauge_stations=[{"station_number": "G"}],
        gauge_flow=[reading("G", march(1), 2.0000049, pub_status="Published")],
        stored_water=[stored_record | {LEVEL: 9.0}],
    )
    assert collect_sorted_rows(build_gauge_updates(spark, data_dir)) == [
        (
            1,
            "G",
            None,
            "2024-03-01T23:30:00Z",
            2.0,
            None,
            None,
            1.2345678,
            None,
            True,
            3,
            "by hand",
        )
    ]


def test_classifies_logger_stations(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path,
        logger_stations=[
            logger("new", station_name="first entry"),
            logger("new", station_name="second entry"),
            logger(
                "equal",
                lat=50.000001,
                station_name="renamed",
                end_date=datetime(2023, 1, 1),
            ),
            logger("moved", lon=-120.00001),
            logger("ended", end_date=datetime(2022, 12, 31)),
            logger("undated", end_date=None),
            logger("unplaced"),
        ],
        stored_stations=[
            stored_station("new", monitoring_type="CLIMATE"),
            *map(stored_station, ["equal", "moved", "ended", "undated"]),
            stored_station("unplaced", latitude=NAN),
            stored_station("equal", monitoring_status="DISCONTINUED"),
        ],
    )
    assert collect_sorted_rows(
        sync_logger_stations(spark, data_dir, out.root),
        "station_id",
        "op",
        "monitoring_status",
    ) == [
        ("ended", "update", "DISCONTINUED"),
        ("equal", "unchanged", "ACTIVE"),
        ("moved", "update", "ACTIVE"),
        ("new", "create", None),
        ("undated", "update", "DISCONTINUED"),
        ("unplaced", "update", "ACTIVE"),
    ]
    creates_df, updates_df = (
        station_changes_table(out, LOGGER, DEFAULT_RUN, op).read()
        for op in ("create", "update")
    )
    assert collect_sorted_rows(
        creates_df, "location_name", "owner_code", "prov_terr_state_lc"
    ) == [("first entry", 9, "BC")]
    assert collect_sorted_rows(updates_df, "id") == [(3,), (4,), (5,), (6,)]


def test_coordinate_missing_on_both_sides_triggers_update_unless_null_safe(
    spark, tmp_path
):
    gauges = [
        {
            "station_number": "G",
            "hyd_status": "ACTIVE",
            "latitude": NAN,
            "longitude": -120.0,
        }
    ]
    data_dir = write_tables(
        tmp_path,
        gauge_stations=gauges,
        stored_stations=[stored_station("G", latitude=None)],
    )
    tables = InputTables(spark, data_dir)
    for null_safe, op in [(False, "update"), (True, "unchanged")]:
        classified_df = classify_stations(
            GAUGE.stations(tables), tables["stored_stations"], GAUGE, 2024, null_safe
        )
        assert collect_sorted_rows(classified_df, "op") == [(op,)]


def test_nan_year_does_not_mark_climate_station_active(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        climate_stations=[
            {"station_id": 1.0, "dly_last_year": NAN, "hly_last_year": 2023.0},
            {"station_id": 2.0, "dly_last_year": NAN, "hly_last_year": NAN},
        ],
        stored_stations=[
            stored_station(station, monitoring_type="CLIMATE") for station in "12"
        ],
    )
    statuses = collect_sorted_rows(
        sync_climate_stations(spark, data_dir), "station_id", "monitoring_status"
    )
    assert statuses == [("1", "ACTIVE"), ("2", "DISCONTINUED")]


def test_upsert_applies_gauge_update_to_new_logger_station_without_duplicates(
    spark, tmp_path, out, monkeypatch
):
    gauge = {
        "station_number": "shared",
        "hyd_status": "ACTIVE-REALTIME",
        "latitude": 51.0,
        "longitude": -121.0,
    }
    data_dir = write_tables(
        tmp_path,
        logger_stations=[logger("shared"), logger("alone")],
        gauge_stations=[gauge],
    )
    columns = "station_id", "owner_code", "monitoring_status", "latitude", "op"
    with stopped_at(monkeypatch, "stored_stations"):
        upsert_stored_stations(spark, data_dir, out.root)
    assert collect_sorted_rows(
        upsert_stored_stations(spark, data_dir, out.root), *columns
    ) == [
        ("alone", 9, None, 50.0, "created"),
        ("shared", 9, "ACTIVE", 51.0, "created"),
    ]
    assert collect_sorted_rows(
        upsert_stored_stations(spark, data_dir, out.root), *columns
    ) == [
        ("alone", 9, "ACTIVE", 50.0, "updated"),
        ("shared", 9, "ACTIVE", 51.0, "updated"),
    ]
    assert collect_sorted_rows(station_sync_rounds(spark, data_dir, out.root)) == [
        ("gauge", "shared", "update,update,update", False),
        ("logger", "alone", "create,update,unchanged", True),
        ("logger", "shared", "create,update,update", False),
    ]
    assert collect_sorted_rows(
        out.table("settled_stations").read()
    ) == collect_sorted_rows(out.table("stored_stations").read().drop("op"))
