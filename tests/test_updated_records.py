"""Tests that stored records are prefiltered, so building updates shuffles few records beyond those being updated."""

import pytest

from obsync.operators.changes import read_incoming_rows
from obsync.operators.stored import with_record_keys, prefilter_updated_records
from obsync.plans import new_loads, observation_sync
from obsync.plans.layout import refresh_index
from obsync.runs import DEFAULT_RUN
from obsync.sinks.scratch import input_bytes, materialise
from obsync.sinks.update_queue import UpdateQueue
from obsync.sources.tables import InputTables
from obsync.specs import LOGGER
from tests.support import (
    iter_executed_operators,
    make_dataframe,
    logger,
    march,
    reading,
    record,
    collect_sorted_rows,
    settings,
    write_tables,
)

LEVEL = "water_level_staff_gauge_calibrated"
PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
UPDATES = [(7 + 20 * number, 2.0, "kept") for number in range(30)]


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write input tables for 30 loggers, each with 20 stored days and a corrected reading on day 7."""
    station_days = [
        (f"S{number}", march(day)) for number in range(30) for day in range(1, 21)
    ]
    return write_tables(
        tmp_path / "data",
        logger_stations=[logger(f"S{number}") for number in range(30)],
        logger_readings=[
            reading(station, day, 2.0 if day == march(7) else 1.0)
            for station, day in station_days
        ],
        stored_water=[
            record(*key, comments="kept", **{LEVEL: 1.0}) for key in station_days
        ],
    )


def spy_on_record_counts(module, monkeypatch) -> list[int]:
    """Patch `module.build_updates` and return a list that collects the stored record count of each LOGGER call."""
    original_build_updates = module.build_updates
    record_counts = []

    def build_updates_spy(classified, records, source):
        if source is LOGGER:
            record_counts.append(records.count())
        return original_build_updates(classified, records, source)

    monkeypatch.setattr(module, "build_updates", build_updates_spy)
    return record_counts


def test_sync_prefilters_stored_records_before_update_join(
    spark, data_dir, out, monkeypatch
):
    record_counts = spy_on_record_counts(observation_sync, monkeypatch)
    with settings(spark, {PARTITION_SIZE: "1k"}):
        observation_sync.sync_logger_observations(spark, data_dir, out.root)
    updates = observation_sync.record_updates_table(out, LOGGER, DEFAULT_RUN).read()
    assert collect_sorted_rows(updates, "id", LEVEL, "comments") == UPDATES
    assert 30 <= sum(record_counts) < 40


def test_index_prefilters_stored_records_before_sort(spark, data_dir, out):
    tables = InputTables(spark, data_dir)
    days = DEFAULT_RUN.days
    index = refresh_index(tables, "stored_water", out, days, buckets=2)
    classified = materialise(
        index.classify(read_incoming_rows(tables, LOGGER, days), LOGGER, days)
    )
    threshold_keys = (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold",
    )
    with settings(spark, dict.fromkeys(threshold_keys, "0") | {PARTITION_SIZE: "1k"}):
        records = index.updated_records(classified, days)
        sort_descendants = (
            node
            for node, plan_path in iter_executed_operators(records)
            if "SortExec" in plan_path[:-1]
        )
        sort_input = next(
            node
            for node in sort_descendants
            if node.metrics().contains("numOutputRows")
        )
    assert 30 <= sort_input.metrics().apply("numOutputRows").value() < 40
    assert collect_sorted_rows(records, "id") == [update[:1] for update in UPDATES]


def test_incremental_sync_prefilters_stored_records_before_update_join(
    spark, data_dir, out, monkeypatch
):
    record_counts = spy_on_record_counts(new_loads, monkeypatch)
    with settings(spark, {PARTITION_SIZE: "1k"}):
        new_loads.sync_new_loads(spark, data_dir, out.root)
    assert (
        collect_sorted_rows(UpdateQueue(out, LOGGER).waiting(), "id", LEVEL, "comments")
        == UPDATES
    )
    assert 30 <= sum(record_counts) < 40


def test_materialised_records_are_prefiltered_even_if_files_fit_one_partition(
    spark, data_dir
):
    records = with_record_keys(
        InputTables(spark, data_dir)["stored_water"], DEFAULT_RUN.days
    )
    records = materialise(records.replace(1, None, "id"))
    classified = make_dataframe(
        spark,
        [("update", 7), ("update", None), ("add", None)],
        "op STRING, record_id LONG",
    )
    with settings(spark, {PARTITION_SIZE: str(2 * input_bytes(records))}):
        assert collect_sorted_rows(
            prefilter_updated_records(records, classified), "id"
        ) == [(None,), (7,)]
    assert prefilter_updated_records(records, classified) is records
