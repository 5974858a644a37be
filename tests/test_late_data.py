"""Tests for per-day delivery: the ledger, backfill and incremental adds, and days that change after upload."""

from datetime import date, datetime

import pytest

from obsync.plans.backfill import backfill_all_history
from obsync.plans.late_data import (
    deliver_late_adds,
    resync_delivered_days,
    sync_and_deliver,
    upload_updates_table,
)
from obsync.plans.observation_sync import record_updates_table
from obsync.plans.posting import deliver, post_logger_adds
from obsync.runs import DEFAULT_RUN, Run
from obsync.sinks.delivery import delivered_rows
from obsync.sinks.staging import StagingArea
from obsync.specs import GAUGE, LOGGER
from tests.support import (
    at,
    make_dataframe,
    logger,
    march,
    reading,
    record,
    collect_sorted_rows,
    stopped_at,
    write_tables,
)
from tests.test_posting import HEADER, staged_files

FLOW = GAUGE.fields["flow"]
LEVEL = GAUGE.fields["level"]
APRIL_RUN = Run(date(2024, 4, 5))


def stage(
    out, run_day: int, flows: list[tuple[int, float]], job: str = ""
) -> StagingArea:
    staging = StagingArea(out, GAUGE, Run(march(run_day)), job)
    staging.stage(
        make_dataframe(
            out.spark,
            [("G", march(day), flow, None, True) for day, flow in flows],
            staging.schema,
        )
    )
    return staging


def deliver_flows(out) -> list[tuple[int, float]]:
    return [
        (day.day, flow)
        for day, flow in collect_sorted_rows(
            deliver(GAUGE, out).rows.read(), "datetime", FLOW
        )
    ]


def outcomes_by_day(out, source=GAUGE) -> dict[int, str]:
    days_df = out.table("delivery", source.name, "days").read()
    return {
        day.day: outcome
        for day, outcome in collect_sorted_rows(days_df, "datetime", "outcome")
    }


def test_day_digest_ignores_row_order_and_formatting_but_not_duplicates_or_column_position(
    spark, out
):
    def build_ledger(job: str, rows: list[tuple]) -> list[tuple]:
        staging = StagingArea(out, LOGGER, DEFAULT_RUN, job)
        adds = [
            ("L", name, march(day), *values, None, None) for day, name, *values in rows
        ]
        staging.stage(make_dataframe(spark, adds, staging.schema))
        return collect_sorted_rows(staging.ledger(), "obs_day", "row_count", "digest")

    first = build_ledger(
        "one",
        [
            (1, "a", 0.0, None),
            (1, None, 2.0, 1.0),
            (2, "a", 1.0, None),
            *[(3, "a", 1.0, 1.0)] * 2,
        ],
    )
    second = build_ledger(
        "two",
        [
            (1, "nan", 2.0, 1.0),
            (1, "a", -0.0, None),
            (2, "a", None, 1.0),
            *[(3, "a", 2.0, 2.0)] * 2,
        ],
    )
    assert (
        [row[:2] for row in first]
        == [row[:2] for row in second]
        == [(march(1), 2), (march(2), 1), (march(3), 2)]
    )
    assert [a == b for a, b in zip(first, second, strict=True)] == [True, False, False]


# Synthetic file corruption cases.
CORRUPTIONS = {
    "cut after its header": lambda text: f"{HEADER}\n",
    "emptied": lambda text: "",
    "one digit altered": lambda text: text.replace("2.0", "7.0"),
}


@pytest.mark.parametrize("damage", CORRUPTIONS)
def test_day_with_corrupt_latest_file_is_held_without_fallback_to_older_files(
    out, damage
):
    stage(out, 30, [(1, 5.0), (2, 1.0)])
    (path,) = staged_files(stage(out, 31, [(2, 1.0), (2, 2.0)]))["G"]
    original_text = path.read_text()
    path.write_text(CORRUPTIONS[damage](original_text))
    assert deliver_flows(out) == [(1, 5.0)] and outcomes_by_day(out) == {
        1: "new",
        2: "held",
    }
    assert collect_sorted_rows(
        out.table("delivery", "gauge", "failed_files").read(), "file_label"
    ) == [("G_2024-03-31",)]
    path.write_text(original_text)
    assert deliver_flows(out) == deliver_flows(out) == [(1, 5.0), (2, 1.0), (2, 2.0)]


def test_restaged_day_delivers_new_rows_unless_a_delivered_row_was_removed(out, caplog):
    stage(out, 30, [(1, 1.0), (2, 1.0), (3, 1.0), (4, 1.0)])
    before = deliver_flows(out)
    stage(
        out,
        30,
        [
            (1, 1.0),
            (2, 1.0),
            (2, 1.0),
            (2, 2.0),
            (3, 2.0),
            (4, 2.0),
            (4, 3.0),
            (5, 1.0),
        ],
    )
    after = sorted([*before, (2, 1.0), (2, 2.0), (5, 1.0)])
    assert deliver_flows(out) == after and outcomes_by_day(out) == {
        1: "sent",
        2: "grown",
        3: "changed",
        4: "changed",
        5: "new",
    }
    assert "2 gauge days have changed" in caplog.text
    stage(out, 31, [(1, 1.0), (1, 2.0), (5, 1.0)])
    assert deliver_flows(out) == after and outcomes_by_day(out) == {
        1: "changed",
        5: "sent",
    }


def test_same_date_runs_keep_separate_files_and_identical_rerun_preserves_precedence(
    out,
):
    stage(out, 31, [(1, 1.0), (2, 1.0)], "z-first")
    stage(out, 31, [(2, 2.0)], "a-second")
    stage(out, 31, [(2, 1.0), (1, 1.0)], "z-first")
    stage(out, 30, [(2, 3.0), (3, 3.0)])
    assert deliver_flows(out) == [(1, 1.0), (2, 2.0), (3, 3.0)]


def test_late_temperature_does_not_duplicate_delivered_day(spark, tmp_path, out):
    readings = [
        reading("L", march(1), 1.0),
        reading("L", march(1), 8.0, "Water Temperature"),
    ]
    for count in (1, 2):
        data_dir = write_tables(
            tmp_path / str(count),
            logger_stations=[logger("L")],
            logger_readings=readings[:count],
        )
        result_df = post_logger_adds(spark, data_dir, out.root)
    assert collect_sorted_rows(result_df, LEVEL, "temperature_c") == [(1.0, 8.0)]
    assert collect_sorted_rows(
        delivered_rows(out, LOGGER).read(), LEVEL, "temperature_c"
    ) == [(1.0, None)]
    assert outcomes_by_day(out, LOGGER) == {1: "changed"}


def test_historical_days_are_delivered_once_from_most_complete_run(
    spark, tmp_path, out, monkeypatch
):
    backfill_day, overlap_day, late_day, stored_day, after_cutoff_day = (
        date(2019, 5, day) for day in range(1, 6)
    )
    loads = [
        (backfill_day, 1.0, 27),
        (overlap_day, 2.0, 1),
        (overlap_day, 2.0, 2),
        (late_day, None, 28),
        (stored_day, 3.0, 29),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        gauge_stations=[{"station_number": "007_x"}],
        gauge_flow=[
            reading("007_x", day, flow, loaded_at=at(march(load_day)))
            for day, flow, load_day in loads
        ],
        gauge_level=[
            reading("007_x", overlap_day, 9.0),
            reading("007_x", after_cutoff_day, 9.0, loaded_at=datetime(2024, 4, 6)),
        ],
        stored_water=[record("007_x", stored_day)],
    )
    with stopped_at(monkeypatch, "delivery/gauge/rows", once_committed=True):
        deliver_late_adds(spark, data_dir, out.root)
    assert collect_sorted_rows(deliver_late_adds(spark, data_dir, out.root)) == [
        ("gauge", "007_x", backfill_day, "backfill", 1, 1, 0),
        ("gauge", "007_x", overlap_day, "new_loads", 2, 4, 2),
        ("gauge", "007_x", late_day, "new_loads", 1, 0, 0),
    ]


def test_disjoint_backfills_with_same_run_date_are_both_delivered(spark, tmp_path, out):
    flows = [reading("G", march(day), 1.0) for day in (1, 20)]
    data_dir = write_tables(
        tmp_path / "data", gauge_stations=[{"station_number": "G"}], gauge_flow=flows
    )
    for run in (Run(end=march(10)), Run(start=march(11))):
        backfill_all_history(spark, data_dir, out.root, run.days)
    assert deliver_flows(out) == [(1, 1.0), (20, 1.0)]


def test_delivered_day_is_updated_not_duplicated_across_sources(
    spark, tmp_path, out, monkeypatch
):
    late_load = {"loaded_at": datetime(2024, 4, 5, 23, 59)}
    tables = {
        "logger_stations": [logger("S")],
        "gauge_stations": [{"station_number": "S"}],
        "logger_readings": [
            *(
                reading("S", march(day), 1.0, station_name="Creek")
                for day in (1, 10, 11, 12, 14)
            ),
            reading(
                "S",
                march(11),
                8.0,
                "Water Temperature",
                station_name="Creek",
                **late_load,
            ),
            reading("S", march(13), 1.0, **late_load),
        ],
        "gauge_flow": [reading("S", march(day), 4.0, **late_load) for day in (12, 13)],
        "stored_water": [record("S", march(14), id=70)],
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    # Interrupt the second run after the logger adds are delivered but before the gauge adds.
    with stopped_at(monkeypatch, "delivery/gauge/rows", after=1):
        resync_delivered_days(spark, data_dir, out.root)
    assert collect_sorted_rows(resync_delivered_days(spark, data_dir, out.root)) == [
        ("gauge", "S", march(12), 0, 0, 1, 0),
        ("gauge", "S", march(13), 0, 1, 0, 0),
        ("logger", "S", march(1), 1, 0, 0, 0),
        ("logger", "S", march(10), 1, 0, 0, 1),
        ("logger", "S", march(11), 1, 0, 1, 0),
        ("logger", "S", march(12), 1, 0, 0, 1),
        ("logger", "S", march(13), 0, 1, 0, 0),
    ]
    columns = (
        "replaces",
        "id",
        "location_name",
        "datetime",
        FLOW,
        LEVEL,
        "temperature_c",
        "published",
        "owner_code",
    )
    assert [
        collect_sorted_rows(
            upload_updates_table(out, source, APRIL_RUN).read(), *columns
        )
        for source in (LOGGER, GAUGE)
    ] == [
        [
            (
                "logger/S_2024-03-31/2024-03-11/1",
                None,
                "Creek",
                "2024-03-11",
                None,
                1.0,
                8.0,
                True,
                9,
            )
        ],
        [
            (
                "logger/S_2024-03-31/2024-03-12/1",
                None,
                "Creek",
                "2024-03-12",
                4.0,
                None,
                None,
                False,
                9,
            )
        ],
    ]
    assert collect_sorted_rows(
        record_updates_table(out, LOGGER, APRIL_RUN).read(), "id"
    ) == [(70,)]

    # Once a delivered day is in the stored table, that record takes precedence, even if it has since been edited.
    tables["stored_water"].append(record("S", march(10), id=71, **{LEVEL: 2.0}))
    rerun_df = sync_and_deliver(
        spark, write_tables(tmp_path / "later", **tables), out.root, APRIL_RUN
    )
    assert rerun_df.filter("adds > 0").isEmpty() and collect_sorted_rows(
        rerun_df.dropna(), "record_id"
    ) == [(70,), (71,)]
    assert [
        delivered_rows(out, source).read().count() for source in (LOGGER, GAUGE)
    ] == [5, 1]
