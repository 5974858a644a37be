"""Staging and delivery of new rows."""

from datetime import date
from pathlib import Path

import pytest

from obsync.plans.posting import (
    deliver,
    deliver_staged_backlog,
    post_gauge_adds,
    stage_adds,
)
from obsync.runs import DEFAULT_RUN, Run
from obsync.sinks.scratch import materialise
from obsync.sinks.staging import StagingArea
from obsync.sources.tables import InputTables
from obsync.specs import GAUGE
from tests.support import (
    march,
    reading,
    record,
    collect_sorted_rows,
    stopped_at,
    write_tables,
)

STATIONS = ["007", "A", "B", "C", "D"]
HEADER = "station_id,obs_day,flow,level,pub_status"


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "data",
        gauge_stations=[
            {"station_number": station} for station in (*STATIONS, "in step")
        ],
        gauge_flow=[
            reading(station, march(day), 1.5)
            for station in (*STATIONS, "in step")
            for day in (2, 1)
        ],
        stored_water=[record("in step", march(day)) for day in (1, 2)],
    )


def staged_files(staging: StagingArea) -> dict[str, list[Path]]:
    (root,) = staging.paths()
    return {
        folder.name.removeprefix("station="): [*folder.glob("*.csv")]
        for folder in Path(root).glob("*/station=*")
    }


def test_staging_writes_one_file_with_header_per_station_with_new_rows(
    spark, data_dir, out
):
    files = staged_files(
        stage_adds(InputTables(spark, data_dir), GAUGE, out, DEFAULT_RUN)
    )
    assert {station: len(paths) for station, paths in files.items()} == dict.fromkeys(
        STATIONS, 1
    )
    assert (
        files["007"][0].read_text()
        == f"{HEADER}\n007,2024-03-01,1.5,,false\n007,2024-03-02,1.5,,false\n"
    )


def test_restaging_overwrites_only_its_run_date(spark, data_dir, out):
    earlier_run = Run(march(1))
    for run in (earlier_run, DEFAULT_RUN, DEFAULT_RUN):
        stage_adds(InputTables(spark, data_dir), GAUGE, out, run)
    assert collect_sorted_rows(
        StagingArea(out, GAUGE, earlier_run).read(), "file_label"
    ) == [(f"{s}_2024-03-01",) for s in STATIONS]
    assert StagingArea(out, GAUGE, DEFAULT_RUN).read().count() == 10


def test_station_exceeding_shard_size_is_staged_as_one_file(spark, out):
    staging = StagingArea(out, GAUGE, DEFAULT_RUN)
    exprs = (
        "if(id < 250000, 'hot', 'cold')",
        "DATE '2024-03-01'",
        "double(id % 7)",
        "double(NULL)",
        "true",
    )
    adds_df = materialise(
        spark.range(250_020).selectExpr(*exprs).toDF(*staging.schema.names)
    )
    staging.stage(adds_df, rows_per_shard=100_000)
    line_counts = {
        station: path.read_text().count("\n")
        for station, (path,) in staged_files(staging).items()
    }
    assert line_counts == {"hot": 250_001, "cold": 21}
    assert collect_sorted_rows(
        staging.read().groupBy(adds_df.columns).count()
    ) == collect_sorted_rows(adds_df.groupBy(adds_df.columns).count())


def test_staging_tasks_scale_with_station_count_and_shards_are_read_in_batches(
    spark, out, monkeypatch
):
    staging = StagingArea(out, GAUGE, DEFAULT_RUN)
    num_shards = spark.sparkContext.defaultParallelism + 6
    adds_df = spark.createDataFrame(
        [(f"S{n}", march(1), 1.0, None, True) for n in range(5 * num_shards)],
        staging.schema,
    )
    staging.stage(adds_df, files_per_shard=5)
    assert (
        len({path.name.split("-")[1] for (path,) in staged_files(staging).values()})
        > num_shards - 3
    )
    monkeypatch.setattr("obsync.sinks.staging._SHARDS_PER_SCAN", num_shards // 2)
    assert collect_sorted_rows(staging.read(), *adds_df.columns) == collect_sorted_rows(
        adds_df
    )


def test_corrupt_files_are_reported_and_stay_staged_while_valid_files_are_delivered(
    spark, data_dir, out
):
    staging = stage_adds(InputTables(spark, data_dir), GAUGE, out, DEFAULT_RUN)
    files = {station: path for station, (path,) in staged_files(staging).items()}
    original_contents = {station: path.read_text() for station, path in files.items()}
    # Synthetic corruption: an invalid number, swapped columns and a truncated file.
    files["A"].write_text(original_contents["A"].replace("1.5", "ERR", 1))
    files["B"].write_text(original_contents["B"].replace("flow,level", "level,flow"))
    files["C"].write_text(original_contents["C"][:-9])
    files["D"].with_name("notes.txt").write_text("not a staged file")

    assert collect_sorted_rows(deliver(GAUGE, out).rows.read(), "station_id") == [
        ("007",),
        ("007",),
        ("D",),
        ("D",),
    ]
    failed_df = out.table("delivery", "gauge", "failed_files").read()
    assert sorted(
        Path(path).parent.name[-1]
        for (path,) in collect_sorted_rows(failed_df, "file_path")
    ) == ["A", "B", "C"]

    for station, text in original_contents.items():
        files[station].write_text(text)
    delivered = collect_sorted_rows(
        deliver(GAUGE, out).rows.read(), "station_id", "datetime"
    )
    assert delivered == [
        (station, march(day)) for station in STATIONS for day in (1, 2)
    ]


def test_delivery_is_idempotent_after_restart(spark, data_dir, out, monkeypatch):
    with stopped_at(monkeypatch, "/rows"):
        post_gauge_adds(spark, data_dir, out.root)
    assert [post_gauge_adds(spark, data_dir, out.root).count() for _ in range(2)] == [
        10,
        10,
    ]


def test_rerun_with_wider_range_and_late_data_delivers_only_new_rows(
    spark, tmp_path, out
):
    def post_flows(flows: list[tuple[int, float]], run: Run) -> list[tuple]:
        rows = [reading("G", march(day), flow) for day, flow in flows]
        data_dir = write_tables(
            tmp_path / str(len(flows)),
            gauge_stations=[{"station_number": "G"}],
            gauge_flow=rows,
        )
        post_gauge_adds(spark, data_dir, out.root, run)
        delivered = collect_sorted_rows(
            out.table("delivery", "gauge", "rows").read(),
            "datetime",
            "water_flow_calibrated_mps",
        )
        return [(day.day, flow) for day, flow in delivered]

    assert post_flows([(1, 1.0), (20, 2.0)], Run(start=march(15))) == [(20, 2.0)]
    assert post_flows([(1, 1.0), (20, 2.0), (20, 2.0), (20, 3.0)], DEFAULT_RUN) == [
        (1, 1.0),
        (20, 2.0),
        (20, 2.0),
        (20, 3.0),
    ]


def test_backlog_delivery_uses_latest_file_per_day_and_defers_truncated_file(
    spark, tmp_path, out
):
    february_day = date(2024, 2, 28)
    flows = [
        reading(station, day, 1.0)
        for station in "AB"
        for day in (february_day, march(5), march(5), march(31))
    ]
    data_dir = write_tables(
        tmp_path / "data",
        gauge_stations=[{"station_number": s} for s in "AB"],
        gauge_flow=flows,
    )
    earlier_staging, _ = (
        stage_adds(InputTables(spark, data_dir), GAUGE, out, Run(march(day)))
        for day in (30, 31)
    )
    # Synthetic corruption: drop the file's last line.
    (path,) = staged_files(earlier_staging)["B"]
    original_text = path.read_text()
    path.write_text("".join(original_text.splitlines(keepends=True)[:-1]))
    assert deliver(GAUGE, out).rows.read().count() == 7

    path.write_text(original_text)
    expected = [
        row
        for station in "AB"
        for row in [
            ("gauge", station, march(30), 3, 1, february_day, february_day),
            ("gauge", station, march(31), 3, 3, march(5), march(31)),
        ]
    ]
    assert collect_sorted_rows(deliver_staged_backlog(spark, out.root)) == expected
    rerun = deliver(GAUGE, out)
    assert rerun.waiting == [] and rerun.rows.read().count() == 8
