"""Tests that the bucketed index classifies rows like the unindexed comparison, without shuffling stored records."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, input_file_name, xxhash64

from obsync.operators.changes import build_updates, classify_days, read_incoming_rows
from obsync.operators.stored import with_record_keys
from obsync.operators.stored_index import StoredIndex
from obsync.plans.layout import sync_from_buckets
from obsync.plans.observation_sync import record_updates_table
from obsync.runs import ALL_DAYS, DEFAULT_RUN, DayRange, Run
from obsync.sinks.scratch import materialise
from obsync.sinks.staging import StagingArea
from obsync.sinks.workspace import Workspace
from obsync.sources.tables import InputTables
from obsync.specs import CLIMATE, GAUGE, LOGGER
from tests.support import (
    assert_same_rows,
    make_station_day_grid,
    march,
    reading,
    record,
    collect_sorted_rows,
    get_scan_metric,
    find_file_scans,
    settings,
    write_tables,
)
from tests.test_scaling import LARGE_DATA_CONF, max_partition_fraction


@pytest.mark.parametrize(
    ("source", "limit"), [(LOGGER, 1000), (CLIMATE, 1000), (GAUGE, 2)], ids=str
)
def test_classification_and_updates_match_unindexed_comparison_including_skewed_keys(
    spark, awkward_dir, tmp_path, source, limit
):
    tables = InputTables(spark, awkward_dir)
    records = with_record_keys(tables[source.stored_table], ALL_DAYS)
    incoming = read_incoming_rows(tables, source, ALL_DAYS)
    out = Workspace(spark, f"{tmp_path}/it's 100%")
    incoming = materialise(incoming)
    index = StoredIndex(out, source.stored_table, 3)
    index.refresh(records, ALL_DAYS, "edition", crowded_records=limit)
    assert index.table.read().filter("is_crowded").isEmpty() == (limit > 2)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        classified = materialise(
            index.classify(incoming, source, ALL_DAYS, hot_key_rows=3 * limit)
        )
    assert_same_rows(classified, classify_days(incoming, records, source))
    updates = build_updates(
        classified, index.updated_records(classified, ALL_DAYS), source
    )
    assert_same_rows(updates, build_updates(classified, records, source))
    assert {op for (op,) in collect_sorted_rows(classified, "op")} == {
        "add",
        "update",
        "unchanged",
    }


def test_index_scan_avoids_shuffle_and_prunes_month_partitions(spark, sample_dir, out):
    tables = InputTables(spark, sample_dir)
    days = DayRange(march(1), march(31))
    StoredIndex(out, "stored_water", 5).refresh(
        with_record_keys(tables["stored_water"], ALL_DAYS), ALL_DAYS, "edition"
    )
    index = StoredIndex(out, "stored_water", 99)
    incoming = materialise(read_incoming_rows(tables, LOGGER, days))
    with settings(spark, LARGE_DATA_CONF):
        classified = index.classify(incoming, LOGGER, days)
        for result in (
            classified,
            index.updated_records(materialise(classified), days),
        ):
            ((scan, ancestors),) = find_file_scans(result, "indexes/stored_water")
            assert scan.bucketedScan() and any("Join" in name for name in ancestors)
            assert [
                name
                for name in ancestors
                if re.search("Exchange|ShuffleQueryStage|ShuffleRead", name)
            ] == []
        assert get_scan_metric(classified, "indexes/stored_water", "numFiles") == 5
        ((scan, _),) = find_file_scans(classified, "indexes/stored_water")
        assert not re.search("comments|gauge:", scan.requiredSchema().simpleString())


def test_key_skewed_on_both_join_sides_is_spread_across_buckets_and_tasks(spark, out):
    flows, stored = make_station_day_grid(spark, 90_000, 1, march(1))
    skewed_id = expr("if(xxhash64(station_id) % 3 = 0, 'hot', station_id)")
    incoming = GAUGE.keyed(flows).selectExpr(
        "station_id", "obs_day", "1D AS flow", "1D AS level", "true AS pub_status"
    )
    index = StoredIndex(out, "stored_water", 16)
    index.refresh(
        with_record_keys(stored).withColumn("station_id", skewed_id),
        ALL_DAYS,
        "edition",
    )
    assert (
        index.table.read()
        .groupBy(input_file_name())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 9000
    )
    with settings(spark, LARGE_DATA_CONF):
        incoming = (
            incoming.withColumn("serial", xxhash64("station_id"))
            .repartition(16)
            .withColumn("station_id", skewed_id)
        )
        assert (
            max_partition_fraction(
                index.classify(incoming, GAUGE, ALL_DAYS, hot_key_rows=5000)
            )
            < 0.1
        )


def test_index_is_reused_and_extended_with_missing_days_until_stored_table_changes(
    spark, tmp_path, out
):
    def write_snapshot(flow: float) -> str:
        fields = {
            "published": False,
            "comments": "kept",
            "water_flow_calibrated_mps": flow,
        }
        stored = [record("G", day, **fields) for day in days[:2]]
        flows = [reading("G", day, 1.0) for day in days]
        return write_tables(
            tmp_path,
            gauge_stations=[{"station_number": "G"}],
            gauge_flow=flows,
            stored_water=stored,
        )

    def sync(run: Run) -> tuple[list[tuple], list[str]]:
        outcomes = collect_sorted_rows(
            sync_from_buckets(spark, data_dir, out.root, run, buckets=2)
        )
        return [row[2:] for row in outcomes], StoredIndex(
            out, "stored_water", 2
        ).table.paths()

    days = [date(2024, 1, 5), march(5), march(6)]
    data_dir = write_snapshot(1.0)
    unchanged = (0, 0, 1, None)
    added = (march(6), 1, 0, 0, None)
    outcomes, initial_paths = sync(DEFAULT_RUN)
    assert outcomes == [(march(5), *unchanged), added]
    outcomes, extended_paths = sync(Run(start=date(2024, 1, 1)))
    assert outcomes == [(days[0], *unchanged), (march(5), *unchanged), added] and set(
        initial_paths
    ) < set(extended_paths)

    write_snapshot(2.0)
    assert sync(DEFAULT_RUN)[0] == [(march(5), 0, 1, 0, 2), added]
    updates = record_updates_table(out, GAUGE, DEFAULT_RUN).read()
    assert collect_sorted_rows(
        updates, "id", "water_flow_calibrated_mps", "comments"
    ) == [(2, 1.0, "kept")]
    assert collect_sorted_rows(
        StagingArea(out, GAUGE, DEFAULT_RUN).read(), "obs_day"
    ) == [(march(6),)]
