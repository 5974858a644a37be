"""Tests for upserting records into the workspace's own stored tables."""

from pathlib import Path

import pytest

from obsync.plans.upsert import (
    upsert_climate_records,
    upsert_gauge_records,
    upsert_logger_records,
)
from obsync.runs import Run
from obsync.specs import LOGGER
from tests.support import (
    assert_same_rows,
    logger,
    march,
    reading,
    record,
    collect_sorted_rows,
    stopped_at,
    write_tables,
)

LEVEL = LOGGER.fields["water_level"]


@pytest.mark.parametrize(
    ("upsert", "table"),
    [
        (upsert_logger_records, "stored_water"),
        (upsert_climate_records, "stored_climate"),
        (upsert_gauge_records, "stored_water"),
    ],
)
def test_upsert_is_idempotent_and_rewrites_only_partitions_in_range(
    spark, awkward_dir, out, upsert, table
):
    first_result = upsert(spark, awkward_dir, out.root)
    initial_paths = set(out.table(table).paths())
    second_result = upsert(spark, awkward_dir, out.root)
    assert collect_sorted_rows(first_result.select("op").distinct()) == [
        ("added",),
        ("kept",),
        ("updated",),
    ]
    assert collect_sorted_rows(second_result.select("op").distinct()) == [("kept",)]
    assert_same_rows(second_result.drop("op"), first_result.drop("op"))
    assert {
        Path(path).name for path in set(out.table(table).paths()) - initial_paths
    } == {"month=2024-02", "month=2024-03"}


def test_inserted_record_can_be_updated_and_interrupted_upsert_has_no_effect(
    spark, tmp_path, out, monkeypatch
):
    def write_inputs(level: float) -> str:
        return write_tables(
            tmp_path / str(level),
            logger_stations=[logger("L")],
            logger_readings=[reading("L", march(day), level) for day in (1, 2, 3)],
            stored_water=[record("L", march(3))],
        )

    upsert_logger_records(spark, write_inputs(1.0), out.root)
    with stopped_at(monkeypatch, "stored_water"):
        upsert_logger_records(spark, write_inputs(2.0), out.root)
    assert collect_sorted_rows(out.table("stored_water").read(), LEVEL) == [(1.0,)] * 3
    corrected = upsert_logger_records(
        spark, write_inputs(3.0), out.root, Run(start=march(2))
    )
    assert collect_sorted_rows(corrected, "obs_day", "id", LEVEL, "op") == [
        (march(1), None, 1.0, "kept"),
        (march(2), None, 3.0, "updated"),
        (march(3), 1, 3.0, "updated"),
    ]
