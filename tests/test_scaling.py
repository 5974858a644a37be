"""Tests for the physical plan properties that let the sync scale to large and skewed data."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from obsync.operators.changes import classify_rows, classify_source
from obsync.operators.skew import skew_full_join
from obsync.operators.stations import keep_known_stations
from obsync.runs import DEFAULT_RUN
from obsync.sinks.scratch import materialise, avoid_broadcast_unless_small
from obsync.sources.tables import InputTables
from obsync.specs import LOGGER, SOURCES
from tests.support import final_plan, settings

# Simulate large inputs by disabling automatic broadcast joins and scaling AQE thresholds down to the test data.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = (
        df.withColumn("task", spark_partition_id())
        .toArrow()
        .group_by("task")
        .aggregate([([], "count_all")])
    )
    counts = sizes["count_all"].to_pylist()
    return max(counts) / sum(counts)


@pytest.fixture
def a_third_alike(spark):
    is_hot = "id % 3 = 0"
    columns = (
        f"if({is_hot}, 'hot', string(id)) AS station_id",
        f"if({is_hot}, 0D, double(id)) AS value",
    )
    return spark.range(90_000, numPartitions=16).selectExpr(
        "xxhash64(id) AS id", *columns
    )


def test_classification_spreads_hot_key_across_partitions(spark, a_third_alike):
    with settings(spark, LARGE_DATA_CONF):
        assert (
            max_partition_fraction(
                classify_rows(a_third_alike, a_third_alike, ["station_id"], ["value"])
            )
            < 0.1
        )


def test_classification_without_skew_uses_one_scan_per_side_and_one_shuffle(spark):
    incoming, stored = (
        materialise(spark.range(500).selectExpr("id", "id % 90 AS key", "id AS value"))
        for _ in "ab"
    )
    with settings(spark, LARGE_DATA_CONF):
        plan = final_plan(classify_rows(incoming, stored, ["key"], ["value"]))
    assert (plan.count("FileScan"), plan.count("Exchange "), plan.count("Join")) == (
        2,
        1,
        0,
    )


def test_hot_key_is_isolated_only_when_it_exceeds_per_task_share(spark):
    columns = (
        "xxhash64(id) AS id",
        "if(id < 60000, 0, id) AS key",
        "xxhash64(id, 1) AS value",
    )
    incoming_df = materialise(spark.range(70_000).selectExpr(*columns))
    scan_counts = []
    parallelism = spark.sparkContext.defaultParallelism
    stored_df = materialise(
        spark.range(60_000, 200_000 * parallelism).selectExpr(*columns)
    )
    coalesce_conf = LARGE_DATA_CONF | {
        "spark.sql.adaptive.coalescePartitions.enabled": "true"
    }
    for num_partitions in (parallelism, 20 * parallelism):
        with settings(
            spark, coalesce_conf | {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            classified_df = classify_rows(incoming_df, stored_df, ["key"], ["value"])
            scan_counts.append(
                classified_df._jdf.queryExecution()
                .executedPlan()
                .toString()
                .count("FileScan")
            )
    assert scan_counts[0] == 2 < scan_counts[1]


@pytest.mark.parametrize(("source", "shuffles"), list(zip(SOURCES, (5, 4, 6))), ids=str)
def test_sync_without_broadcast_scans_stored_table_once(
    spark, small_dir, source, shuffles
):
    """Allow one shuffle for the comparison, three for the station filter and the rest for building daily rows."""
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "4"}):
        plan = final_plan(
            classify_source(InputTables(spark, small_dir), source, DEFAULT_RUN.days)
        )
    assert plan.count("FileScan") == len(source.observation_tables) + 2
    assert plan.count("Exchange ") <= shuffles


def test_station_filter_spreads_hot_key_across_partitions(spark, a_third_alike):
    with settings(spark, LARGE_DATA_CONF):
        assert (
            max_partition_fraction(
                keep_known_stations(a_third_alike, a_third_alike, LOGGER)
            )
            < 0.1
        )


def test_large_table_is_not_broadcast_despite_small_file_size(spark):
    large_df, small_df = (materialise(spark.range(count)) for count in (1_000_000, 10))
    plans = [
        final_plan(small_df.join(avoid_broadcast_unless_small(df), "id", "semi"))
        for df in (large_df, small_df)
    ]
    assert ["Broadcast" in plan for plan in plans] == [False, True]


def test_skew_full_join_spreads_single_key_across_partitions(spark):
    left_df, right_df = (
        materialise(spark.range(300).selectExpr("0 AS key", f"1 AS {name}"))
        for name in "ab"
    )
    with settings(spark, LARGE_DATA_CONF):
        assert (
            max_partition_fraction(
                skew_full_join(left_df, right_df, ["key"], block_rows=20)
            )
            < 0.15
        )


@pytest.mark.parametrize("source", SOURCES, ids=str)
def test_sync_pushes_down_filters_prunes_columns_and_avoids_python_udfs(
    spark, small_dir, source
):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        },
    ):
        plan = final_plan(
            classify_source(InputTables(spark, small_dir), source, DEFAULT_RUN.days)
        )
    assert f"GreaterThanOrEqual({source.observed_at},2024-02-29T00:00)" in plan
    assert (
        "GreaterThanOrEqual(datetime,2024-02-29)" in plan
        and "LessThan(datetime,2024-04-01)" in plan
    )
    assert not re.search(
        "comments|location_name|site_info|num_observations|symbol", plan
    )
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)
