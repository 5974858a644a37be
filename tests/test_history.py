"""Tests that history hash trees detect every difference without reading matching data."""

from datetime import date
from pathlib import Path

from pyspark.sql.functions import col, expr

from obsync.operators.hash_tree import HashTree
from obsync.plans.backfill import backfill_all_history, backfill_table
from obsync.plans.history import (
    backfill_differing_days,
    diff_history_both_ways,
    summarise_history,
    summary_tree,
)
from obsync.plans.posting import deliver
from obsync.runs import ALL_DAYS, DayRange
from obsync.session import map_concurrently
from obsync.sinks.workspace import Workspace
from obsync.specs import GAUGE, SOURCES
from tests.support import (
    NAN,
    assert_same_rows,
    make_station_day_grid,
    march,
    reading,
    record,
    collect_sorted_rows,
    write_tables,
)
from tests.test_nightly import write_only_tables

FLOW = GAUGE.fields["flow"]
LEVEL = GAUGE.fields["level"]
GAUGES = [{"station_number": "G"}, {"station_number": "mute"}]
STATION_TABLES = {
    "logger_stations": [],
    "climate_stations": [],
    "gauge_stations": GAUGES,
}


def stored(
    day: date, flow: float | None, level: float | None = None, station: str = "G"
) -> dict:
    return record(station, day, published=False, **{FLOW: flow, LEVEL: level})


def test_diff_is_bidirectional_and_ignores_duplicates(spark, tmp_path, out):
    source_flows = {
        1: [1.0, 1.0, 2.0],
        2: [-0.0, NAN],
        3: [3.000001],
        4: [4.0],
        5: [5.0],
        6: [6.0],
        7: [7.0, 7.5],
        8: [8.0],
    }
    stored_flows = {
        1: [2.0, 2.0, 1.0],
        2: [0.0, None],
        3: [3.0],
        4: [5.0],
        5: [4.0],
        7: [7.0, 7.6, 7.7],
        9: [9.0, 9.0],
    }
    data_dir = write_tables(
        tmp_path,
        **STATION_TABLES,
        gauge_flow=[
            *(
                reading("G", march(day), flow)
                for day, flows in source_flows.items()
                for flow in flows
            ),
            reading("G", date(1965, 1, 31), 1.0),
            reading("unlisted", march(1), 1.0),
        ],
        stored_water=[
            *(
                stored(march(day), flow)
                for day, flows in stored_flows.items()
                for flow in flows
            ),
            *(
                stored(march(31), 1.0, station=station)
                for station in ("mute", "foreign")
            ),
            stored(march(6), None, 6.0),
            stored(date(1965, 1, 31), 1.0),
        ],
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            diff_history_both_ways(spark, data_dir, out.root)
        )
    ] == [
        *(("G", march(day), "differs", 1, 1, 0) for day in (4, 5, 6)),
        ("G", march(7), "differs", 1, 2, 1),
        ("G", march(8), "not_stored", 1, 0, 0),
        ("G", march(9), "not_in_source", 0, 1, 0),
        ("mute", march(31), "not_in_source", 0, 1, 0),
    ]
    metrics_df = out.table("history", "gauge", "effort").read()
    assert collect_sorted_rows(
        metrics_df, "skipped_days", "skipped_by_bucket", "compared_days"
    ) == [(4, 1, 7)]
    versions_df = (
        out.table("history", "gauge", "versions")
        .read()
        .filter(col("obs_day") == march(6))
    )
    actual = collect_sorted_rows(versions_df, "flow", "level", "in_source", "in_stored")
    assert actual == [(None, 6.0, False, True), (6.0, None, True, False)]


def test_summaries_refresh_independently_per_side_and_month(spark, tmp_path, out):
    def collect_findings() -> list[tuple]:
        data_dir = write_tables(
            tmp_path / "both", **STATION_TABLES, gauge_flow=flows, stored_water=records
        )
        return collect_sorted_rows(
            diff_history_both_ways(spark, data_dir, out.root, renew=False),
            "obs_day",
            "finding",
        )

    def refresh_stored_summary(name: str, days: DayRange) -> None:
        stored_dir = write_only_tables(
            tmp_path / name, **STATION_TABLES, stored_water=records, stored_climate=[]
        )
        summarise_history(spark, stored_dir, out.root, days, side="stored")

    january = date(2024, 1, 9)
    flows = [reading("G", day, 1.0) for day in (january, march(2))]
    records = [stored(january, 1.0), stored(march(2), 2.0)]
    empty_tables = dict.fromkeys(
        ["logger_readings", "climate_daily", "gauge_level"], []
    )
    source_dir = write_only_tables(
        tmp_path / "own", **STATION_TABLES, **empty_tables, gauge_flow=flows
    )
    sizes_df = summarise_history(spark, source_dir, out.root, side="source")
    assert collect_sorted_rows(sizes_df) == [
        ("gauge", "source", date(2024, month, 1), 1, 1) for month in (1, 3)
    ]
    refresh_stored_summary("before", ALL_DAYS)
    assert collect_findings() == [(march(2), "differs")]

    january_path, _ = summary_tree(out, GAUGE, "stored").stations.paths()
    records[1] = stored(march(2), 1.0)
    refresh_stored_summary("after", DayRange(march(20), march(21)))
    assert (
        collect_findings() == []
        and january_path in summary_tree(out, GAUGE, "stored").stations.paths()
    )


def test_summary_is_smaller_than_input_and_diff_prunes_matching_months(
    spark, tmp_path, out
):
    def get_parquet_size(directory: str) -> int:
        return sum(path.stat().st_size for path in Path(directory).rglob("*.parquet"))

    flows_df = GAUGE.keyed(make_station_day_grid(spark, 500, 121, date(2024, 1, 1))[0])
    flows_df.selectExpr(
        "station_id", "obs_day", "rand(1) AS flow", "rand(2) AS level"
    ).write.parquet(f"{tmp_path}/rows")
    original_df, (original_tree, edited_tree) = spark.read.parquet(
        f"{tmp_path}/rows"
    ), (HashTree(out, name) for name in ("own", "other"))
    edited_df = original_df.withColumn(
        "flow", expr("if(station_id = 'S0123' AND obs_day = '2024-02-29', 7, flow)")
    )
    stations_df = original_df.select("station_id").distinct()
    original_tree.renew(original_df, ["flow", "level"], stations_df, ALL_DAYS)
    edited_tree.renew(
        edited_df.union(edited_df).repartition(3),
        ["flow", "level"],
        stations_df,
        ALL_DAYS,
    )
    assert original_tree.stations.read().count() == 4 * 500 and get_parquet_size(
        out.path("own")
    ) < 0.7 * get_parquet_size(f"{tmp_path}/rows")

    # Deliberately corrupt the matching partitions so that reading any of them would fail.
    for path in Path(out.root).glob("*/stations/*/month=2024-0[134]/*.parquet"):
        path.write_bytes(b"not Parquet")
    diff = original_tree.differences(edited_tree, ALL_DAYS)
    assert collect_sorted_rows(diff.keys) == [("S0123", date(2024, 2, 29))]
    assert (
        diff.skipped_days == 500 * 121 - 1
        and diff.skipped_by_bucket >= 500 * 121 - 3 * 29
    )


def test_differential_backfill_matches_full_backfill_and_can_be_delivered(
    spark, awkward_dir, tmp_path, out
):
    full_out = Workspace(spark, str(tmp_path / "full"))
    jobs = {full_out.root: backfill_all_history, out.root: backfill_differing_days}
    map_concurrently(
        spark, jobs, lambda out_dir: jobs[out_dir](spark, awkward_dir, out_dir)
    )
    for source in SOURCES:
        for name in ("adds", "updates"):
            expected = backfill_table(full_out, source, name).read().toArrow()
            assert expected.num_rows > 0
            assert_same_rows(backfill_table(out, source, name).read(), expected)
    assert (
        deliver(GAUGE, out).rows.read().count()
        == backfill_table(full_out, GAUGE, "adds").read().count()
    )
