"""Reconciliation of deliveries against later service snapshots, and redelivery of lost days."""

from uuid import uuid4

import pytest
from pyspark.sql.functions import lit

from obsync.plans import receipts
from obsync.plans.posting import deliver, post_climate_adds
from obsync.plans.receipts import confirm_deliveries, restage_lost_days
from obsync.runs import Run
from obsync.sinks.delivery import delivered_rows
from obsync.specs import CLIMATE, GAUGE
from tests.support import (
    at,
    final_plan,
    march,
    record,
    collect_sorted_rows,
    stopped_at,
    write_tables,
)
from tests.test_late_data import FLOW, deliver_flows, stage


@pytest.fixture
def snapshot(tmp_path):
    """Return a function that writes a new snapshot with the given (day, flow) records for gauge G."""

    def write_snapshot(*flows: tuple[int, float], listed_station: str = "G") -> str:
        records = [
            record("G", march(day), published=True, **{FLOW: flow})
            for day, flow in flows
        ]
        return write_tables(
            tmp_path / uuid4().hex,
            gauge_stations=[{"station_number": listed_station}],
            stored_water=records,
        )

    return write_snapshot


def states_by_day(data_dir: str, workspace, **options) -> dict[int, str]:
    receipts_df = confirm_deliveries(
        workspace.spark, data_dir, workspace.root, **options
    )
    return {
        day.day: state
        for day, state in collect_sorted_rows(receipts_df, "obs_day", "state")
    }


def test_delivered_rows_and_stored_records_are_matched_one_to_one(spark, out, snapshot):
    stage(
        out,
        30,
        [
            (1, 1.0),
            (1, 1.0),
            (2, 0.0),
            (3, 1.0),
            (4, 1.0),
            (4, 1.0),
            (5, 1.0),
            (6, 1.0),
        ],
    )
    deliver(GAUGE, out)
    stored_flows = [
        (1, 1.0),
        (1, 1.000001),
        (2, -0.0),
        (2, 9.0),
        *[(3, 1.0)] * 3,
        (4, 1.0),
        (5, 2.0),
        (7, 1.0),
    ]
    receipts_df = confirm_deliveries(spark, snapshot(*stored_flows), out.root)
    assert collect_sorted_rows(
        receipts_df,
        "obs_day",
        "delivered_rows",
        "stored_records",
        "matched_rows",
        "extra_copies",
        "state",
    ) == [
        (march(1), 2, 2, 2, 0, "confirmed"),
        (march(2), 1, 2, 1, 0, "confirmed"),
        (march(3), 1, 3, 1, 2, "doubled"),
        (march(4), 2, 1, 1, 0, "altered"),
        (march(5), 1, 1, 0, 0, "altered"),
        (march(6), 1, 0, 0, 0, "awaited"),
    ]
    assert (
        states_by_day(snapshot(listed_station="another"), out)
        == states_by_day(snapshot(), out, destination="uploaded")
        == {}
    )


def test_day_is_marked_lost_only_if_same_upload_is_missing_from_two_snapshots(
    out, snapshot, caplog
):
    stage(out, 30, [(1, 1.0), (2, 2.0), (3, 3.0)])
    deliver(GAUGE, out)
    first_snapshot = snapshot()
    assert (
        states_by_day(first_snapshot, out)
        == states_by_day(first_snapshot, out)
        == dict.fromkeys([1, 2, 3], "awaited")
    )
    stage(out, 30, [(1, 1.0), (2, 2.0), (3, 3.0), (3, 3.5), (4, 4.0)])
    deliver(GAUGE, out)
    assert states_by_day(snapshot((1, 1.0)), out) == {
        1: "confirmed",
        2: "lost",
        3: "awaited",
        4: "awaited",
    }
    assert "the service has lost 1 delivered gauge days" in caplog.text


def test_lost_days_are_redelivered_once_preferring_newer_pending_files(
    spark, out, snapshot
):
    stage(out, 29, [(1, 1.0), (2, 2.0), (2, 2.0), (3, 3.0), (9, 9.0)])
    deliver(GAUGE, out)
    states_by_day(snapshot(), out)
    stage(out, 30, [(3, 3.5)])
    second_snapshot = snapshot((1, 1.0))
    run = Run(march(31), end=march(8))
    assert collect_sorted_rows(
        restage_lost_days(spark, second_snapshot, out.root, run)
    ) == [("gauge", "G", 2, 3, march(2), march(3))]
    assert collect_sorted_rows(deliver(GAUGE, out).rows.read(), FLOW, "file_label") == [
        (1.0, "G_2024-03-29"),
        *[(2.0, "G_2024-03-31_resend-1")] * 2,
        (3.5, "G_2024-03-30"),
        (9.0, "G_2024-03-29"),
    ]
    assert restage_lost_days(spark, second_snapshot, out.root, run).isEmpty()


@pytest.mark.parametrize(
    "table, once_committed",
    [("resend-1", True), ("gauge/rows", False), ("gauge/rows", True)],
)
def test_interrupted_restaging_causes_no_data_loss_or_duplicates(
    spark, out, snapshot, monkeypatch, table, once_committed
):
    stage(out, 30, [(1, 1.0)])
    deliver(GAUGE, out)
    states_by_day(snapshot(), out)
    with stopped_at(monkeypatch, table, once_committed=once_committed):
        restage_lost_days(spark, snapshot(), out.root)
    for _ in range(2):
        restage_lost_days(spark, snapshot(), out.root)
    assert deliver_flows(out) == [(1, 1.0)]
    assert collect_sorted_rows(delivered_rows(out, GAUGE).read(), "file_label") == [
        ("G_2024-03-31_resend-1",)
    ]


def test_redelivery_preserves_station_names_and_flags(spark, tmp_path, out):
    row = {
        "ec_station_id": "7",
        "datetime": at(march(1)),
        "station_name": 'A, "B"',
        "max_temp_flag": "E",
    }
    tables = {
        "climate_stations": [{"station_id": 7.0}],
        "climate_daily": [row, row | {"datetime": at(march(2))}],
    }
    before_dir = write_tables(tmp_path / "before", **tables)
    uploads = collect_sorted_rows(
        post_climate_adds(spark, before_dir, out.root).drop("file_label")
    )
    states_by_day(before_dir, out)
    after_dir = write_tables(
        tmp_path / "after",
        **tables,
        stored_climate=[record("7", march(1), max_temp_flag="E")]
    )
    assert states_by_day(after_dir, out) == {1: "confirmed", 2: "lost"}
    restage_lost_days(spark, after_dir, out.root)
    assert delivered_rows(out, CLIMATE).read().count() == 1
    assert (
        collect_sorted_rows(deliver(CLIMATE, out).rows.read().drop("file_label"))
        == uploads
    )


def test_matching_uses_no_join_and_ignores_prefilter_false_positives(
    spark, out, tmp_path, monkeypatch
):
    stage(out, 30, [(1, 1.0), (2, 1.0)])
    deliver(GAUGE, out)
    records = [
        record(station, march(1), published=True, **{FLOW: 1.0})
        for station in ("G", "H", None)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        gauge_stations=[{"station_number": "G"}],
        stored_water=records,
    )
    original_match = receipts._matched_by_day
    captured_dfs = []
    monkeypatch.setattr(
        receipts,
        "_matched_by_day",
        lambda *args: captured_dfs.append(original_match(*args))
        or original_match(*args),
    )
    monkeypatch.setattr(receipts, "might_be_among", lambda *_: lit(True))
    receipts_df = confirm_deliveries(spark, data_dir, out.root)
    expected = [("G", march(1), "confirmed"), ("G", march(2), "awaited")]
    assert (
        collect_sorted_rows(receipts_df, "station_id", "obs_day", "state") == expected
    )
    assert captured_dfs and not any(
        "Join" in final_plan(counts_df) for counts_df in captured_dfs
    )
