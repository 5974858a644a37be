"""Tests for write-time frequency sketches, which let downstream jobs find hot keys without sampling."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from obsync.operators.changes import classify_rows
from obsync.operators.skew import find_hot_keys
from obsync.plans.gather import (
    daily_export_table,
    export_gauge_daily,
    export_gauge_stations,
)
from obsync.plans.nightly import sync_source_from_exports
from obsync.runs import DEFAULT_RUN
from obsync.schemas import DAY_KEY
from obsync.sinks.sketches import FrequentDays, materialise_with_sketch
from obsync.specs import GAUGE
from tests.support import (
    march,
    reading,
    record,
    collect_sorted_rows,
    settings,
    write_tables,
)
from tests.test_scaling import LARGE_DATA_CONF, max_partition_fraction


@pytest.fixture
def samples(spark, monkeypatch) -> list:
    """Spy on ``DataFrame.sample`` and return a list that records each sampled DataFrame."""
    sampled_dfs = []
    dataframe_class = type(spark.range(0))
    original_sample = dataframe_class.sample

    def spy_sample(df, *args, **kwargs):
        sampled_dfs.append(df)
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(dataframe_class, "sample", spy_sample)
    return sampled_dfs


def test_sketch_finds_edge_case_hot_keys_when_cardinality_exceeds_capacity(
    spark, samples
):
    station = "CASE id % 20 WHEN 0 THEN NULL WHEN 1 THEN '' WHEN 2 THEN ' it\\'s hot' ELSE string(id) END AS station_id"
    day = "if(id % 20 = 1, NULL, DATE '2024-03-01') AS obs_day"
    df = materialise_with_sketch(
        spark.range(200_000, numPartitions=7).selectExpr(station, day)
    )
    sketch = FrequentDays.noted_in(df.filter("obs_day IS NOT NULL"))
    assert (
        all(10_000 <= count <= 10_000 + sketch.unseen for count in sketch.counts)
        and sketch.unseen < 400
    )
    assert collect_sorted_rows(find_hot_keys([(df, 5000)], DAY_KEY)) == [
        (None, march(1)),
        ("", None),
        (" it's hot", march(1)),
    ]
    assert find_hot_keys([(df, 20_000)], DAY_KEY) is None and samples == []
    # A threshold far below the sketch's error bound falls back to sampling.
    assert find_hot_keys([(df, 10)], DAY_KEY).count() == 3 and len(samples) == 1


def test_classification_uses_sketch_to_spread_hot_key_without_sampling(spark, samples):
    columns = (
        "xxhash64(id) AS id",
        "if(id % 3 = 0, 'hot', string(id)) AS station_id",
        "DATE '2024-03-01' AS obs_day",
    )
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.files.maxPartitionBytes": "1m"}):
        df = materialise_with_sketch(
            spark.range(90_000, numPartitions=16).selectExpr(*columns, "0D AS value")
        )
        assert (
            max_partition_fraction(classify_rows(df, df, DAY_KEY, ["value"])) < 0.1
            and samples == []
        )


def test_sync_from_exports_scans_each_input_once_without_sampling(
    spark, tmp_path, out, samples, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data",
        gauge_stations=[{"station_number": station} for station in "GH"],
        gauge_flow=[
            *[reading("G", march(1), 1.0)] * 25_000,
            reading("H", march(1), 1.0),
            reading("H", march(2), 1.0),
        ],
        stored_water=[record("G", march(1)), *[record("H", march(1))] * 25_000],
    )
    export_gauge_stations(spark, data_dir, out.root)
    export_gauge_daily(spark, data_dir, out.root)
    samples.clear()
    (export_path,), scan_counts = (
        daily_export_table(out, GAUGE, DEFAULT_RUN).paths(),
        Counter(),
    )
    input_paths = {"stored": "stored_water.parquet", "export": export_path}

    def spy_write(df) -> DataFrameWriter:
        scan_counts.update(
            name
            for name, path in input_paths.items()
            if any(path in file for file in df.inputFiles())
        )
        return DataFrameWriter(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(spy_write))
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "4"}):
        report_df = sync_source_from_exports(
            spark, data_dir, out.root, GAUGE, DEFAULT_RUN, out.root
        )
    assert collect_sorted_rows(report_df, "station_id", "adds", "updates") == [
        ("G", 0, 25_000),
        ("H", 1, 1),
    ]
    assert samples == [] and scan_counts == {"stored": 1, "export": 1}
