"""Tests for sparse date and station-day lookups, covering results, scan pruning and shuffle cost."""

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from obsync.operators.bloom import might_be_among
from obsync.operators.station_days import StationDays
from obsync.runs import DayRange, DaySet
from obsync.schemas import DAY_KEY
from obsync.sources.tables import InputTables
from obsync.specs import GAUGE
from tests.support import (
    final_plan,
    make_dataframe,
    make_station_day_grid,
    march,
    collect_sorted_rows,
    get_scan_metric,
)

KEY_SCHEMA = "station_id string, obs_day date"
START_DATE = date(2000, 1, 1)
STATIONS, DAYS = 50, 40


@given(offsets=st.sets(st.integers(0, 60)), max_ranges=st.integers(1, 8))
@settings(deadline=None, database=None, derandomize=True)
def test_day_set_is_minimal_cover_within_max_ranges(offsets, max_ranges):
    day_set = DaySet.of(
        [START_DATE + timedelta(offset) for offset in offsets], max_ranges
    )
    covered_offsets = [
        (day - START_DATE).days
        for day_range in day_set.ranges
        for day in day_range.dates()
    ]
    gaps = sorted(
        (b - a - 1 for a, b in zip(sorted(offsets), sorted(offsets)[1:])), reverse=True
    )
    assert len(day_set.ranges) <= max_ranges and covered_offsets == sorted(
        {*covered_offsets, *offsets}
    )
    assert len(covered_offsets) == len(offsets) + sum(gaps[max_ranges - 1 :])


@pytest.mark.parametrize("data_type", ["date", "timestamp_ntz", "string"])
def test_day_set_filter_handles_each_data_type_and_boundary_dates(spark, data_type):
    days = [date.min, march(1), march(2), march(9), date.max]
    df = make_dataframe(
        spark, [(day,) for day in (*days, march(3), march(8), None)], "day date"
    )
    df = df.selectExpr("day", f"cast(day || 'T23:59:59' AS {data_type}) AS time")
    assert collect_sorted_rows(
        df.filter(DaySet.of(days).covers("time", data_type)), "day"
    ) == [(day,) for day in days]


@pytest.fixture(scope="module")
def by_day(spark, tmp_path_factory) -> InputTables:
    """Write observations partitioned by day and unpartitioned records with one file per day, from 2000 to 2024."""
    data_dir = tmp_path_factory.mktemp("by_day")
    flows_df, records_df = make_station_day_grid(
        spark, STATIONS, DAYS, START_DATE, step=225
    )
    flows_df = flows_df.selectExpr("*", "date(obs_date) AS obs_day")
    for table_name in GAUGE.observation_tables:
        flows_df.write.partitionBy("obs_day").parquet(
            f"{data_dir}/{table_name}.parquet"
        )
    records_df.write.option("maxRecordsPerFile", STATIONS).parquet(
        f"{data_dir}/stored_water.parquet"
    )
    return InputTables(spark, str(data_dir))


def test_outlier_date_adds_only_one_day_to_each_scan(spark, by_day):
    recent = [(f"S{n:04d}", START_DATE + timedelta(225 * (DAYS - 1))) for n in range(5)]
    for keys, days in [
        (recent, 1),
        ([*recent, ("S0007", START_DATE), (None, march(1)), ("S0001", None)], 2),
    ]:
        lookup = StationDays.of(make_dataframe(spark, keys, KEY_SCHEMA))
        flows_df = lookup.observations(by_day, GAUGE)[0]
        records_df = lookup.records(by_day, GAUGE)
        assert (
            get_scan_metric(flows_df, "gauge_flow")
            == get_scan_metric(records_df, "stored_water")
            == days * STATIONS
        )
        assert get_scan_metric(flows_df, "gauge_flow", "numFiles") == days
        assert (
            collect_sorted_rows(flows_df, *DAY_KEY)
            == collect_sorted_rows(records_df, *DAY_KEY)
            == sorted(filter(all, keys))
        )


def test_empty_key_set_skips_scan(spark, by_day):
    assert "FileScan" not in final_plan(
        StationDays.of(make_dataframe(spark, [], KEY_SCHEMA)).records(by_day, GAUGE)
    )


def test_large_key_set_uses_bloom_filter_on_sparse_days(spark, by_day):
    dense = [(f"S{n:04d}", START_DATE) for n in range(45)]
    sparse = [(f"S{n:04d}", START_DATE + timedelta(225 * n)) for n in range(1, DAYS)]
    lookup = StationDays.of(
        make_dataframe(spark, [*dense, *sparse], KEY_SCHEMA),
        broadcast_keys=0,
        screen_keys=len(sparse),
    )
    assert collect_sorted_rows(
        lookup.records(by_day, GAUGE), "station_id", "obs_day"
    ) == sorted([*dense, *sparse])
    assert GAUGE.keyed(by_day["gauge_flow"]).filter(
        lookup.screen
    ).count() == STATIONS + len(sparse)


def test_large_key_set_is_not_broadcast_despite_small_file_size(spark, by_day):
    keys = [(f"S{n:04d}", START_DATE) for n in range(45)]
    lookup = StationDays.of(
        make_dataframe(spark, keys, KEY_SCHEMA), broadcast_keys=len(keys) - 1
    )
    for df in (lookup.records(by_day, GAUGE), *lookup.observations(by_day, GAUGE)):
        assert (
            "Broadcast" not in final_plan(df)
            and collect_sorted_rows(df, *DAY_KEY) == keys
        )


def test_bloom_filter_has_no_false_negatives_few_false_positives_and_no_shuffle(spark):
    keys_df = spark.range(40_000).selectExpr("nullif(id * 3, 0) AS key")
    result_df = (
        spark.range(120_000)
        .selectExpr("nullif(id, 0) AS key")
        .filter(might_be_among(keys_df, 40_000, ["key"]))
    )
    assert (
        keys_df.subtract(result_df).isEmpty()
        and result_df.count() < 40_000 + 0.01 * 80_000
    )
    assert "Exchange" not in final_plan(result_df)


def test_bloom_filter_evaluates_derived_key_only_twice(spark):
    keys_df, df = (
        spark.range(count).selectExpr("reverse(string(id)) AS key")
        for count in (100, 200)
    )
    result_df = df.filter(might_be_among(keys_df, 100, ["key"]))
    (condition,) = (
        line for line in final_plan(result_df).splitlines() if " Filter " in line
    )
    assert condition.count("reverse(") == 2 and collect_sorted_rows(
        result_df
    ) == collect_sorted_rows(keys_df)


def test_whole_months_preserves_unbounded_endpoints():
    assert DayRange(date(2024, 1, 9), date(2024, 2, 3)).whole_months() == DayRange(
        date(2024, 1, 1), date(2024, 2, 29)
    )
    assert DayRange(end=march(31)).whole_months() == DayRange(end=march(31))
