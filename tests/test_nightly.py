"""Source exports and the nightly sync: date ranges, reruns and restarts."""

import logging
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from obsync.plans import expected_sql
from obsync.plans.gather import (
    daily_export_table,
    export_climate_daily,
    export_gauge_daily,
    export_gauge_stations,
    export_logger_daily,
    gather_all_sources,
    station_export_table,
)
from obsync.plans.nightly import sync_all_sources, sync_source_from_exports
from obsync.plans.observation_sync import record_updates_table, sync_logger_observations
from obsync.plans.station_sync import station_changes_table
from obsync.runs import DEFAULT_RUN, Run
from obsync.sinks.staging import StagingArea
from obsync.specs import CLIMATE, GAUGE, LOGGER, SOURCES
from tests.support import (
    as_arrow,
    assert_same_rows,
    at,
    march,
    reading,
    record,
    collect_sorted_rows,
    run_sql,
    stopped_at,
    write_tables,
)


def test_union_of_adjacent_range_exports_equals_full_export(spark, small_dir):
    early_df = export_climate_daily(spark, small_dir, run=Run(end=march(10)))
    late_df = export_climate_daily(spark, small_dir, run=Run(start=march(11)))
    assert_same_rows(early_df.union(late_df), export_climate_daily(spark, small_dir))


def test_empty_range_is_logged_and_overwrites_only_its_run_date(
    spark, small_dir, out, caplog
):
    previous_run = Run(march(30))
    empty_run = Run(start=date(1990, 1, 1), end=date(1990, 1, 2))
    previous_count = export_climate_daily(
        spark, small_dir, out.root, previous_run
    ).count()
    export_climate_daily(spark, small_dir, out.root)
    assert "the export is empty" not in caplog.text
    export_climate_daily(spark, small_dir, out.root, empty_run)
    assert "no climate rows from 1990-01-01 to 1990-01-02" in caplog.text
    assert daily_export_table(out, CLIMATE, DEFAULT_RUN).read().count() == 0
    assert (
        daily_export_table(out, CLIMATE, previous_run).read().count()
        == previous_count
        > 0
    )


def test_readings_with_null_param_are_counted_and_dropped(spark, tmp_path, caplog):
    readings = [
        reading("L", march(1), 1.0, None),
        reading("L", date(2020, 1, 1), 1.0, None),
    ]
    with caplog.at_level(logging.WARNING):
        assert (
            export_logger_daily(
                spark, write_tables(tmp_path, logger_readings=readings)
            ).collect()
            == []
        )
    assert "1 logger readings in the range have no param" in caplog.text


def test_pub_status_uses_flow_status_and_falls_back_to_level_status(spark, tmp_path):
    def make_readings(statuses: dict) -> list[dict]:
        return [
            reading("G", march(day), float(day), pub_status=status)
            for day, status in statuses.items()
        ]

    flows = make_readings({1: "Published", 3: None, 4: "Provisional"})
    levels = make_readings({2: None, 3: "Published", 4: "Published"})
    result_df = export_gauge_daily(
        spark, write_tables(tmp_path, gauge_flow=flows, gauge_level=levels)
    )
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        (1.0, None, True),
        (None, 2.0, False),
        (3.0, 3.0, True),
        (4.0, 4.0, False),
    ]


def test_reshaped_export_csv_headers_match_exported_columns(spark, small_dir, out):
    logger_header = "station_number,station_name,obs_day,water_level,sensor_depth,water_temperature,pressure"
    gauge_header = "station_number,obs_day,flow,level,pub_status"
    exports = [
        (LOGGER, export_logger_daily, logger_header),
        (GAUGE, export_gauge_daily, gauge_header),
    ]
    for source, export, header in exports:
        export(spark, small_dir, out.root)
        (folder,) = daily_export_table(out, source, DEFAULT_RUN).paths()
        assert {
            path.read_text().partition("\n")[0] for path in Path(folder).glob("*.csv")
        } == {header}


def test_gather_resumes_without_rerunning_completed_exports(
    spark, small_dir, out, monkeypatch
):
    with stopped_at(monkeypatch, "logger_daily"):
        gather_all_sources(spark, small_dir, out.root)
    assert not daily_export_table(out, LOGGER, DEFAULT_RUN).exists()
    committed_paths = station_export_table(out, LOGGER).paths()
    manifest_df = gather_all_sources(spark, small_dir, out.root)
    assert_same_rows(manifest_df, run_sql(small_dir, expected_sql.GATHER_ALL_SOURCES))
    assert station_export_table(out, LOGGER).paths() == committed_paths


def test_restarted_nightly_sync_output_matches_summary_counts(
    spark, small_dir, out, monkeypatch
):
    with stopped_at(monkeypatch, "staged/climate"):
        sync_all_sources(spark, small_dir, out.root)
    committed_paths = record_updates_table(out, LOGGER, DEFAULT_RUN).paths()
    summary_df = sync_all_sources(spark, small_dir, out.root)

    assert record_updates_table(out, LOGGER, DEFAULT_RUN).paths() == committed_paths
    assert_same_rows(summary_df, run_sql(small_dir, expected_sql.SYNC_ALL_SOURCES))
    counts = {row[:3]: row[3] for row in collect_sorted_rows(summary_df)}
    for source in SOURCES:
        assert (
            StagingArea(out, source, DEFAULT_RUN).read().count()
            == counts[source.name, "observation", "add"]
        )
        updates_sql = getattr(expected_sql, f"BUILD_{source.name.upper()}_UPDATES")
        assert_same_rows(
            record_updates_table(out, source, DEFAULT_RUN).read(),
            run_sql(small_dir, updates_sql),
        )
        for op in ("create", "update"):
            assert (
                station_changes_table(out, source, DEFAULT_RUN, op).read().count()
                == counts[source.name, "station", op]
            )


def write_only_tables(folder: Path, **tables: list[dict]) -> str:
    folder.mkdir()
    for name, rows in tables.items():
        pq.write_table(as_arrow(name, rows), folder / f"{name}.parquet")
    return str(folder)


def test_missing_observation_table_produces_no_changes(spark, tmp_path, caplog):
    data_dir = write_only_tables(
        tmp_path / "data", logger_stations=[], stored_water=[record("L", march(1))]
    )
    assert sync_logger_observations(spark, data_dir).collect() == []
    assert "there is no logger_readings" in caplog.text


def test_single_source_sync_requires_only_exports_and_stored_tables(
    spark, tmp_path, out
):
    coordinates = {"latitude": 50.0, "longitude": -120.0}
    statuses = {"007": "ACTIVE", "blank": ""}
    source_dir = write_tables(
        tmp_path / "sources",
        gauge_stations=[
            {"station_number": s, "hyd_status": statuses.get(s), **coordinates}
            for s in ("007", "blank", "new")
        ],
        gauge_flow=[
            reading("007", march(d), 1.0, obs_date=at(march(d), hour))
            for d in (1, 2, 3)
            for hour in (0, 9)
        ],
    )
    stored_dir = write_only_tables(
        tmp_path / "stored",
        stored_stations=[
            {
                "station_id": station,
                "monitoring_type": "SURFACE_WATER",
                "monitoring_status": status,
                **coordinates,
            }
            for station, status in statuses.items()
        ],
        stored_water=[record("007", f"{march(3)}T23:00:00Z")],
    )
    export_dir = str(tmp_path / "exports")
    run = Run(march(31), at(march(1), 9), at(march(3)))

    def run_sync() -> list[tuple]:
        return collect_sorted_rows(
            sync_source_from_exports(
                spark, stored_dir, export_dir, GAUGE, run, out.root
            )
        )

    with pytest.raises(FileNotFoundError):
        run_sync()
    export_gauge_stations(spark, source_dir, export_dir)
    # The export converts an empty status to null, which always counts as a change.
    other_rows = [("blank", "update", 0, 0, 0, None), ("new", "create", 0, 0, 0, None)]
    assert run_sync() == [("007", "unchanged", 0, 0, 0, None), *other_rows]
    export_gauge_daily(spark, source_dir, export_dir, run)
    assert run_sync() == [("007", "unchanged", 3, 1, 0, "007_2024-03-31"), *other_rows]
    assert StagingArea(out, GAUGE, run).read().count() == 3
