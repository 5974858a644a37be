"""Syncing a list of stations and date ranges."""

from datetime import date
from pathlib import Path

import pytest

from obsync.plans.backfill import plan_backfill_ranges
from obsync.plans.posting import deliver
from obsync.plans.repairs import sync_station_ranges
from obsync.sinks.tables import Table
from obsync.specs import GAUGE
from tests.support import reading, record, collect_sorted_rows, write_tables

FLOW = GAUGE.fields["flow"]


def may(day: int) -> date:
    return date(1965, 5, day)


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "data",
        gauge_stations=[{"station_number": "007"}, {"station_number": "7"}],
        gauge_flow=[
            reading(station, may(day), float(day))
            for station in ("007", "7", "unlisted")
            for day in range(1, 6)
        ],
        stored_water=[
            record("007", may(day), published=False, **{FLOW: 2.0}) for day in (2, 3)
        ],
    )


def write_list(path: Path, *lines: str) -> str:
    path.write_text("\n".join(["source,station_id,start_day,end_day", *lines]))
    return str(path)


def test_syncs_only_listed_days_once_and_keeps_separate_files_per_list(
    spark, data_dir, tmp_path, out
):
    lines = [
        f"gauge,007,{may(2)},{may(4)}",
        f"gauge,007,{may(3)},{may(4)}",
        f"gauge,unlisted,{may(1)},{may(5)}",
    ]
    lines += [f"logger,7,{may(1)},{may(5)}"]
    for range_lines in (lines, [*reversed(lines), lines[0]]):
        result_df = sync_station_ranges(
            spark, data_dir, write_list(tmp_path / "a.csv", *range_lines), out.root
        )
        assert collect_sorted_rows(
            result_df,
            "station_id",
            "obs_day",
            "adds",
            "updates",
            "unchanged",
            "record_id",
        ) == [
            ("007", may(2), 0, 0, 1, None),
            ("007", may(3), 0, 1, 0, 2),
            ("007", may(4), 1, 0, 0, None),
        ]
    (updates_path,) = Path(out.root).glob("repairs/gauge/*/*/updates")
    assert collect_sorted_rows(Table(spark, str(updates_path)).read(), "id", FLOW) == [
        (2, 3.0)
    ]
    sync_station_ranges(
        spark,
        data_dir,
        write_list(tmp_path / "b.csv", f"gauge,7,{may(5)},1970-01-01"),
        out.root,
    )
    assert collect_sorted_rows(deliver(GAUGE, out).rows.read(), "station_id", FLOW) == [
        ("007", 4.0),
        ("7", 5.0),
    ]


def test_backfill_ranges_cover_exactly_the_changed_days(spark, data_dir, tmp_path, out):
    plan_backfill_ranges(spark, data_dir).write.parquet(
        ranges_path := str(tmp_path / "planned")
    )
    result_df = sync_station_ranges(spark, data_dir, ranges_path, out.root)
    assert collect_sorted_rows(
        result_df.groupBy("station_id").sum("adds", "updates", "unchanged")
    ) == [
        ("007", 3, 1, 0),
        ("7", 5, 0, 0),
    ]


# The invalid ranges are synthetic.
@pytest.mark.parametrize(
    "line",
    [
        "river,7,1965-05-01,1965-05-02",
        "gauge,,1965-05-01,1965-05-02",
        "gauge,7,1965-05-02,1965-05-01",
        ",7,,",
    ],
)
def test_invalid_range_raises_before_writing_output(
    spark, data_dir, tmp_path, out, line
):
    with pytest.raises(ValueError, match="no range of a source's station"):
        sync_station_ranges(
            spark, data_dir, write_list(tmp_path / "a.csv", line), out.root
        )
    assert not Path(out.root).exists()
