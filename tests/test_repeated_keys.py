"""Counting duplicate keys in a large table using fixed-size partitions."""

import pytest

from obsync.audits.keys import duplicate_observation_keys
from obsync.operators.keyed import find_duplicate_keys
from obsync.operators.skew import find_duplicate_keys_partitioned
from obsync.sinks.scratch import materialise
from obsync.sinks.workspace import Workspace
from tests.support import (
    assert_same_rows,
    make_station_day_grid,
    march,
    settings,
    write_tables,
)
from tests.test_scaling import max_partition_fraction


def test_duplicate_count_is_distributed_even_with_one_shuffle_partition(
    spark, tmp_path
):
    flows_df, _ = make_station_day_grid(spark, 10_000, 30, march(1))
    Workspace(spark, write_tables(tmp_path)).table("gauge_flow").replace(
        flows_df.union(flows_df)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert (
            max_partition_fraction(duplicate_observation_keys(spark, str(tmp_path)))
            < 0.4
        )


@pytest.mark.parametrize(
    "key",
    ["nullif(id % 5000, 7)", "if(id % 3 = 0, NULL, id % 5000)"],
    ids=["even", "hot"],
)
def test_partitioned_duplicate_counts_match_unpartitioned_counts(spark, key):
    df = materialise(
        spark.range(9_000).selectExpr(
            f"{key} AS key", "nullif(id % 7 div 4, 0) AS value"
        )
    )
    assert_same_rows(
        find_duplicate_keys_partitioned(df, ["key"], ["value"], 1_000),
        find_duplicate_keys(df, ["key"], ["value"]),
    )
