"""Tests that clustered tables enable data skipping without changing results."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_date

from obsync.cli import find_jobs
from obsync.operators.stored import with_record_keys
from obsync.plans.layout import cluster_tables, clustered_table, look_up_stored_records
from obsync.runs import DaySet, Run
from obsync.schemas import TABLES
from obsync.session import map_concurrently
from obsync.sinks.tables import empty_dataframe
from obsync.sinks.workspace import Workspace
from obsync.sources.tables import read_table
from obsync.specs import GAUGE
from tests.support import (
    as_arrow,
    assert_same_rows,
    make_station_day_grid,
    march,
    collect_sorted_rows,
    run_sql,
    get_scan_metric,
)
from tests.test_results_match_sql import EXPECTED

START_DATE = date(2024, 1, 1)
STATIONS, DAYS, FILES = 400, 100, 100
ROW_COUNT = STATIONS * DAYS


@pytest.fixture(scope="module")
def tiled(spark, tmp_path_factory) -> Workspace:
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("tiled")))
    flows_df, records_df = (
        df.repartition(4)
        for df in make_station_day_grid(spark, STATIONS, DAYS, START_DATE)
    )
    monitoring_types = "CLIMATE", "SURFACE_WATER", "SURFACE_WATER"
    stations = [
        {"station_id": "S0007", "monitoring_type": monitoring_type}
        for monitoring_type in monitoring_types
    ]
    tables = {
        "gauge_flow": flows_df.withColumn("obs_day", to_date("obs_date")),
        "stored_water": records_df,
        "stored_climate": empty_dataframe(spark, TABLES["stored_climate"]),
        "stored_stations": spark.createDataFrame(as_arrow("stored_stations", stations)),
    }
    map_concurrently(
        spark,
        tables,
        lambda name: clustered_table(workspace, name).replace(
            tables[name], ROW_COUNT // FILES
        ),
    )
    return workspace


def test_station_lookup_skips_most_row_groups(spark, tiled):
    (root,) = clustered_table(tiled, "stored_water").paths()
    row_group_counts = [
        pq.read_metadata(path).num_row_groups for path in Path(root).rglob("*.parquet")
    ]
    assert (
        set(row_group_counts) == {1} and FILES <= len(row_group_counts) <= 1.1 * FILES
    )

    stations = ["S0007", "S0300", "it's ${absent}"]
    result_df = look_up_stored_records(
        spark, tiled.root, stations, Run(start=march(1), end=march(3))
    )
    assert collect_sorted_rows(result_df) == [
        (
            f"S{n:04d}",
            "SURFACE_WATER",
            march(day),
            1,
            (march(day) - START_DATE).days * STATIONS + n,
            station_record_id,
            None,
        )
        for n, station_record_id in [(7, 2), (300, None)]
        for day in (1, 2, 3)
    ]
    assert get_scan_metric(result_df, "stored_water", "numFiles") <= 0.06 * FILES
    full_history_df = look_up_stored_records(
        spark, tiled.root, ["S0200"], Run(start=START_DATE, end=date(2025, 1, 1))
    )
    assert (
        full_history_df.count() == DAYS
        and get_scan_metric(full_history_df, "stored_water", "numFiles") <= 0.2 * FILES
    )


def test_scan_filtered_by_station_or_sparse_days_skips_most_row_groups(spark, tiled):
    stored_df, flows_df = (
        read_table(spark, tiled.root, name) for name in ("stored_water", "gauge_flow")
    )
    days = DaySet.of([START_DATE, march(31)])
    cases = [
        (
            with_record_keys(stored_df).filter("station_id = 'S0123'"),
            "stored_water",
            DAYS,
        ),
        (with_record_keys(stored_df, days), "stored_water", 2 * STATIONS),
        (GAUGE.keyed(flows_df, days), "gauge_flow", 2 * STATIONS),
    ]
    for df, table_name, expected_count in cases:
        assert (
            df.count() == expected_count
            and get_scan_metric(df, table_name) <= 0.2 * ROW_COUNT
        )


def test_skewed_key_is_split_across_files(spark, out):
    skewed_df = spark.range(30_000, numPartitions=20).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS station_number"
    )
    table = clustered_table(out, "gauge_flow")
    table.replace(skewed_df.withColumn("obs_day", lit(march(1))), rows_per_file=2000)
    assert table.zones().agg(F.max("row_count")).first()[0] < 4000
    assert table.look_up(["hot"]).filter("station_number = 'hot'").count() == 10_000
    assert table.look_up([]).isEmpty() and table.look_up(days=DaySet.of([])).isEmpty()


def test_clustering_preserves_job_results(spark, awkward_dir, out):
    cluster_tables(spark, awkward_dir, out.root, rows_per_file=100)
    job_names = [
        "look_up_stored_records",
        "export_climate_daily",
        "sync_gauge_observations",
        "sync_new_loads",
    ]
    job_names += ["unknown_station_rows"]
    results = map_concurrently(
        spark, job_names, lambda name: find_jobs()[name](spark, out.root).toArrow()
    )
    for name, result in results.items():
        assert_same_rows(result, run_sql(awkward_dir, EXPECTED[name]))
