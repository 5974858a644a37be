"""Tests for batched backfills and catching up on missed nightly runs."""

import math
from collections import Counter
from contextlib import suppress
from datetime import date, timedelta

import pyarrow.parquet as pq

from obsync.plans import backfill, expected_sql
from obsync.plans.backfill import (
    DEFAULT_MISSED_NIGHTS,
    backfill_all_history,
    backfill_table,
    catch_up_missed_runs,
)
from obsync.runs import DayRange
from obsync.specs import LOGGER, SOURCES
from tests.support import (
    assert_same_rows,
    logger,
    march,
    reading,
    record,
    collect_sorted_rows,
    run_sql,
    settings,
    stopped_at,
    write_tables,
)


def test_split_and_resumed_backfill_matches_full_backfill(
    spark, small_dir, out, monkeypatch
):
    early_range = DayRange(end=date(2024, 1, 20))
    late_range = DayRange(start=date(2024, 1, 21))
    with stopped_at(monkeypatch, "gauge/updates"):
        backfill_all_history(spark, small_dir, out.root, early_range)
    committed_paths = backfill_table(out, LOGGER, "counts").paths()
    early_df = backfill_all_history(spark, small_dir, out.root, early_range)
    assert backfill_table(out, LOGGER, "counts").paths() == committed_paths
    late_df = backfill_all_history(spark, small_dir, out.root, late_range)
    other_month_paths = {
        path for path in committed_paths if "month=2024-01" not in path
    }
    assert other_month_paths < set(backfill_table(out, LOGGER, "counts").paths())

    expected = run_sql(small_dir, expected_sql.BACKFILL_ALL_HISTORY)
    assert_same_rows(
        early_df.union(late_df)
        .groupBy(early_df.columns[:3])
        .sum()
        .toDF(*early_df.columns),
        expected,
    )
    for source in SOURCES:
        for name in ("adds", "updates"):
            expected_count = sum(
                row[name]
                for row in expected.to_pylist()
                if row["source"] == source.name
            )
            assert backfill_table(out, source, name).read().count() == expected_count


def test_large_backfill_prefilters_stored_records_before_update_join(
    spark, tmp_path, out, monkeypatch
):
    station_days = [
        (f"S{number}", march(day)) for number in range(30) for day in range(1, 21)
    ]
    data_dir = write_tables(
        tmp_path,
        logger_stations=[logger(f"S{number}") for number in range(30)],
        logger_readings=[
            reading(station, day, 2.0 if day == march(7) else 1.0)
            for station, day in station_days
        ],
        stored_water=[
            record(*key, water_level_staff_gauge_calibrated=1.0, comments="kept")
            for key in station_days
        ],
    )
    original_build_updates = backfill.build_updates
    join_input_counts = {}

    def spy_build_updates(classified_df, records_df, source):
        join_input_counts[source] = records_df.count()
        return original_build_updates(classified_df, records_df, source)

    monkeypatch.setattr(backfill, "build_updates", spy_build_updates)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        backfill_all_history(spark, data_dir, out.root)
    updates_df = backfill_table(out, LOGGER, "updates").read()
    expected = [(7 + 20 * number, 2.0, "kept") for number in range(30)]
    assert (
        sorted(
            collect_sorted_rows(
                updates_df, "id", "water_level_staff_gauge_calibrated", "comments"
            )
        )
        == expected
    )
    assert 30 <= join_input_counts[LOGGER] <= sum(join_input_counts.values()) < 40


def reference_backfill(data_dir: str) -> tuple[Counter, dict]:
    """Replay the missed nightly runs in order in plain Python, returning operation counts and the final state."""

    def read_rows(name: str) -> list[dict]:
        return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()

    def is_missing(flow: float | None) -> bool:
        return flow is None or math.isnan(flow)

    def round_flow(flow: float | None) -> float | None:
        return None if is_missing(flow) else round(flow * 1e5, 0) / 1e5

    state, counts = {}, Counter()
    for row in sorted(read_rows("stored_water"), key=lambda row: row["id"]):
        if row["station"] and row["station"]["station_id"] is not None:
            with suppress(ValueError):
                key = row["station"]["station_id"], date.fromisoformat(
                    (row["datetime"] or "")[:10]
                )
                state.setdefault(key, round_flow(row["water_flow_calibrated_mps"]))
    known_stations = {row["station_number"] for row in read_rows("gauge_stations")} - {
        None,
        "",
    }
    flow_rows = [
        row
        for row in read_rows("gauge_flow")
        if row["station_number"] in known_stations and row["obs_date"]
    ]
    flow_rows.sort(
        key=lambda row: (
            row["loaded_at"],
            -math.inf if is_missing(row["obs_value"]) else row["obs_value"],
        )
    )
    for run_date in DEFAULT_MISSED_NIGHTS.dates():
        latest_flows = {
            (row["station_number"], row["obs_date"].date()): round_flow(
                row["obs_value"]
            )
            for row in flow_rows
            if row["loaded_at"].date() <= run_date
            and run_date - timedelta(days=31) <= row["obs_date"].date() <= run_date
        }
        for key, flow in latest_flows.items():
            counts[
                run_date,
                key[0],
                (
                    "adds"
                    if key not in state
                    else "unchanged" if state[key] == flow else "updates"
                ),
            ] += 1
        state |= latest_flows
    return counts, state


def test_catch_up_resumes_from_first_incomplete_run(
    spark, awkward_dir, out, monkeypatch
):
    def get_table(name: str):
        return out.table("catch_up", str(DEFAULT_MISSED_NIGHTS), name)

    with stopped_at(monkeypatch, "counts", after=1):
        catch_up_missed_runs(spark, awkward_dir, out.root, nights_per_pass=2)
    committed_paths = get_table("counts").paths()
    result_df = catch_up_missed_runs(spark, awkward_dir, out.root, nights_per_pass=4)
    assert len(committed_paths) == 2 and set(committed_paths) < set(
        get_table("counts").paths()
    )

    expected_counts, expected_state = reference_backfill(awkward_dir)
    assert (
        Counter(
            {
                (*row[:2], op): row[op]
                for row in result_df.collect()
                for op in result_df.columns[2:]
            }
        )
        == expected_counts
    )
    assert get_table("changes").read().count() == sum(
        n for (_, _, op), n in expected_counts.items() if op != "unchanged"
    )
    assert {
        (station, day): flow
        for station, day, flow in collect_sorted_rows(get_table("state").read())
    } == expected_state


def test_interrupted_backfill_resumes_from_first_incomplete_month(
    spark, tmp_path, out, monkeypatch
):
    readings = [reading("L", date(2024, month, 9), 1.0) for month in (1, 3, 4)]
    data_dir = write_tables(
        tmp_path, logger_stations=[logger("L")], logger_readings=readings
    )
    with stopped_at(monkeypatch, "logger/counts", after=1):
        backfill_all_history(spark, data_dir, out.root, rows_per_step=1)
    (january_path,) = backfill_table(out, LOGGER, "counts").paths()
    result_df = backfill_all_history(spark, data_dir, out.root, rows_per_step=1)
    assert collect_sorted_rows(result_df) == [
        ("logger", "L", date(2024, month, 1), 1, 0, 0) for month in (1, 3, 4)
    ]
    assert january_path in backfill_table(out, LOGGER, "counts").paths()
    assert backfill_table(out, LOGGER, "adds").read().count() == 3
