"""Tests for the incremental sync based on load timestamps."""

from datetime import date, datetime
from pathlib import Path

import pytest

from obsync.plans.new_loads import sync_new_loads
from tests.support import (
    at,
    march,
    reading,
    record,
    collect_sorted_rows,
    stopped_at,
    write_tables,
)


def test_syncs_only_days_with_new_loads_and_restart_is_idempotent(
    spark, tmp_path, out, monkeypatch
):
    first_batch_day, unchanged_day, second_batch_day = (
        date(2020, 1, day) for day in (1, 2, 3)
    )
    data_dir = write_tables(
        tmp_path / "data",
        gauge_stations=[{"station_number": "G"}],
        gauge_flow=[
            reading("G", day, 1.0, loaded_at=datetime(2020, 1, 4))
            for day in (first_batch_day, first_batch_day, unchanged_day)
        ],
        gauge_level=[
            reading("G", day, 2.0, loaded_at=at(march(load_day)))
            for day, load_day in [(first_batch_day, 10), (second_batch_day, 20)]
        ],
        stored_water=[record("G", second_batch_day, id=7)],
    )

    def sync(cutoff_day: int) -> list[tuple]:
        return collect_sorted_rows(
            sync_new_loads(
                spark,
                data_dir,
                out.root,
                at(march(cutoff_day)),
                first_mark=at(march(10)),
            )
        )

    with stopped_at(monkeypatch, "/updates"):
        sync(15)
    assert sync(20) == [("gauge", "G", first_batch_day, 2, 0, 0, None)]
    assert sync(21) == [("gauge", "G", second_batch_day, 0, 1, 0, 7)]
    runs = sorted(
        run_dir.name for run_dir in Path(out.path("new_loads", "gauge")).iterdir()
    )
    adds = [
        collect_sorted_rows(
            out.table("new_loads", "gauge", run, "adds").read(), "flow", "level"
        )
        for run in runs
    ]
    assert adds == [[(1.0, 2.0), (1.0, 2.0)], []]
    with pytest.raises(ValueError, match="synced already"):
        sync(20)
