"""Tests that compare staging on a mounted disk with Spark's built-in CSV writer and reader."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from obsync.runs import DEFAULT_RUN
from obsync.sinks.files import Files
from obsync.sinks.mounted import _iter_csv_files
from obsync.sinks.staging import StagingArea
from obsync.sinks.workspace import Workspace
from obsync.specs import LOGGER
from tests.support import make_dataframe, march, collect_sorted_rows, settings
from tests.test_posting import staged_files

# Synthetic names covering values that need CSV quoting or might not survive a round trip.
NAMES = [
    None,
    "",
    " a ",
    "a,b",
    '"',
    'a""b',
    "a\nb",
    "\n\n",
    "a\r\nb",
    "\r",
    "\\",
    '\\"',
    "#",
    "é😀",
    "\0",
    " ",
]
NAMES += ["\uffff", 'a,"\uffff', "a\uffffb", "x" * 5000]
VALUES = [1e-7, -0.0, float("inf"), None]


@contextmanager
def through_hadoop(monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(Files, "mounted_path", lambda files: None)
        patch.setattr("obsync.sinks.staging._SHARDS_PER_SCAN", 3)
        yield


def staged(out: Workspace, rows: list[tuple], job: str = "") -> StagingArea:
    staging = StagingArea(out, LOGGER, DEFAULT_RUN, job)
    staging.stage(
        make_dataframe(out.spark, [(*row, *VALUES) for row in rows], staging.schema)
    )
    return staging


def test_mounted_and_hadoop_staging_produce_identical_files_and_rows(
    spark, tmp_path, monkeypatch
):
    out = Workspace(spark, str(tmp_path / "with space"))
    rows = [
        (station, name, march(1))
        for station in ("007", *filter(None, NAMES))
        for name in NAMES
    ]
    rows += [("long", f"line\n{number}", march(2)) for number in range(300)]

    def read_staged_contents(staging: StagingArea) -> tuple:
        lines_df = staging.read_lines()
        headers = collect_sorted_rows(
            lines_df.localCheckpoint().filter("is_header"), "file_path", "bad_text"
        )
        return (
            collect_sorted_rows(staging.read()),
            [line for line in collect_sorted_rows(lines_df) if not line[-1]],
            headers,
        )

    mounted_staging = staged(out, rows)
    with through_hadoop(monkeypatch):
        hadoop_staging = staged(out, rows, "other")
        expected = read_staged_contents(mounted_staging)
    mounted_files, hadoop_files = (
        {name: path.read_bytes() for name, (path,) in staged_files(s).items()}
        for s in (mounted_staging, hadoop_staging)
    )
    assert mounted_files == hadoop_files
    assert read_staged_contents(mounted_staging) == expected and len(
        expected[0]
    ) == len(rows)


def test_reading_many_files_uses_few_partitions_and_avoids_driver_listing(spark, out):
    cores = spark.sparkContext.defaultParallelism
    lines_df = staged(
        out, [(f"S{number}", "name", march(1)) for number in range(40 * cores)]
    ).read_lines()
    assert lines_df.inputFiles() == [] and lines_df.rdd.getNumPartitions() <= cores
    assert lines_df.count() == 2 * 40 * cores


def test_read_ignores_temp_files_and_raises_on_missing_header(out):
    staging = staged(out, [("A", "name", march(1)), ("A", "name", march(2))])
    (path,) = staged_files(staging)["A"]
    # Simulate partial files left by an interrupted task, then a missing header line.
    for name in ("_7", "_draft.csv", ".hidden.csv"):
        Path(path.parent, name).write_text("station_id,sta")
    assert staging.read().count() == 2
    path.write_text(path.read_text().partition("\n")[2])
    with pytest.raises(SparkRuntimeException, match="does not start with station_id"):
        staging.read().collect()


def test_small_files_are_written_by_few_tasks_and_can_span_arrow_batches(spark, out):
    cores = spark.sparkContext.defaultParallelism
    staging = StagingArea(out, LOGGER, DEFAULT_RUN)
    rows = [
        (f"S{number}", "name", march(day), *VALUES)
        for number in range(800 * cores)
        for day in range(1, 4)
    ]
    adds_df = make_dataframe(spark, rows, staging.schema)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        staging.stage(adds_df)
    paths = [path for (path,) in staged_files(staging).values()]
    assert (
        len(paths) == 800 * cores
        and len({path.name.split("-")[1] for path in paths}) <= cores
    )
    assert collect_sorted_rows(staging.read(), *adds_df.columns) == collect_sorted_rows(
        adds_df
    )


def test_shard_listing_avoids_per_entry_stat_calls(tmp_path, monkeypatch):
    paths = [tmp_path / f"station=S{number}" / "part.csv" for number in range(10)]
    for path in paths:
        path.parent.mkdir()
        for name in (path.name, "notes.txt", "_draft.csv"):
            path.with_name(name).touch()
    original_stat, stat_calls = os.stat, []
    with monkeypatch.context() as patch:
        patch.setattr(
            os,
            "stat",
            lambda path, **kwargs: stat_calls.append(path)
            or original_stat(path, **kwargs),
        )
        listed_paths = list(_iter_csv_files(str(tmp_path)))
    assert listed_paths == list(map(str, paths)) and len(stat_calls) <= 1
