"""Tests that streaming results are independent of input order, batching and restarts."""

import json
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from obsync.cli import find_jobs
from obsync.plans.expected_sql import LOAD_DAILY_CSV, VALIDATE_DAILY_CSV
from obsync.schemas import TABLES
from obsync.specs import OBSERVATION_TABLES
from obsync.streaming import expected_sql
from obsync.streaming.loggers import stream_distinct_readings
from obsync.streaming.raw_files import stream_inbox_files
from obsync.streaming.runner import Pace
from tests.support import (
    NAN,
    as_arrow,
    assert_same_rows,
    at,
    march,
    reading,
    collect_sorted_rows,
    run_sql,
    stopped_at,
    write_csv_files,
)

STREAMS = {name: job for name, job in find_jobs().items() if name.startswith("stream_")}
STREAMED_TABLES = [*OBSERVATION_TABLES, "service_pages", "inbox_lines"]
NUM_SPLITS = 3


def get_random_split(name: str, rows: pa.Table, split: int) -> pa.Table:
    """Return one seeded random split of the rows; inbox lines are split by file name to keep CSV files whole."""
    if name == "inbox_lines":
        return rows.filter(
            pc.field("file_name").isin(
                sorted(set(rows["file_name"].to_pylist()))[split::NUM_SPLITS]
            )
        )
    return rows.take(
        random.Random(name).sample(range(rows.num_rows), rows.num_rows)[
            split::NUM_SPLITS
        ]
    )


@pytest.fixture
def landing(awkward_dir, tmp_path) -> Path:
    """Create a landing directory with the static tables populated and the streamed tables empty."""
    for name in TABLES:
        (tmp_path / f"{name}.parquet").mkdir()
        if name not in STREAMED_TABLES:
            pq.write_table(
                pq.read_table(f"{awkward_dir}/{name}.parquet"),
                tmp_path / f"{name}.parquet" / "all.parquet",
            )
    return tmp_path


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_batches_match_sql_after_restart_and_replay(
    spark, awkward_dir, landing, out, monkeypatch, name
):
    def write_split(split: int) -> None:
        for table in STREAMED_TABLES:
            rows = get_random_split(
                table, pq.read_table(f"{awkward_dir}/{table}.parquet"), split
            )
            pq.write_table(rows, landing / f"{table}.parquet" / f"{split}.parquet")

    def run_stream():
        return STREAMS[name](spark, str(landing), out.root, Pace(files_per_batch=1))

    expected = run_sql(awkward_dir, getattr(expected_sql, name.upper()))
    assert run_stream().columns == expected.column_names
    write_split(0)
    write_split(1)
    # The first batch is committed to the table but not to the stream checkpoint, so Spark replays it on restart.
    with stopped_at(monkeypatch, out.root, once_committed=True):
        run_stream()
    write_split(2)
    assert_same_rows(run_stream(), expected)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_logger_daily", "logger_daily"),
        ("stream_reporting_spells", "reporting_spells"),
        ("stream_gauge_daily", "gauge_daily"),
        ("stream_flow_upsert", "stored_flow"),
        ("stream_arrival_counts", "arrival_counts"),
        ("stream_page_ingest", "record_snapshot"),
    ],
)
def test_table_keeps_one_row_per_key_and_untouched_partitions_between_batches(
    spark, landing, out, monkeypatch, name, table
):
    pq.write_table(
        as_arrow("stored_water", []), landing / "stored_water.parquet" / "all.parquet"
    )
    for batch_id, keys in enumerate([(1, 2), (1,), (1,)]):
        readings = [
            reading(f"S{key}", march(key), 1.0, loaded_at=at(march(key)))
            for key in keys
        ]
        pages = [
            {"page_url": "/", "body": json.dumps({"results": [{"id": key * 5000}]})}
            for key in keys
        ]
        readings_table = (
            "gauge_flow" if "gauge" in name or "flow" in name else "logger_readings"
        )
        for source, rows in {readings_table: readings, "service_pages": pages}.items():
            pq.write_table(
                as_arrow(source, rows),
                path := landing / f"{source}.parquet" / f"{batch_id}.parquet",
            )
            os.utime(path, (1e9 + batch_id, 1e9 + batch_id))
    # The flow table has one extra commit, which seeds it with the stored records.
    with stopped_at(
        monkeypatch,
        out.path(table),
        after=1 + (table == "stored_flow"),
        once_committed=True,
    ):
        STREAMS[name](spark, str(landing), out.root, Pace(files_per_batch=1))
    assert out.table(table).last_batch == 1 and out.table(table).read().count() == 2
    assert (
        len({Path(path).parent for path in out.table(table).paths()})
        == len(out.table(table).paths())
        == 2
    )


@pytest.mark.parametrize(
    "once_committed", [False, True], ids=["stop before the commit", "stop after it"]
)
def test_batches_are_deduplicated_against_checkpointed_state(
    spark, landing, out, monkeypatch, once_committed
):
    def ingest_batch(batch_id: int, values: list[float | None]) -> None:
        rows = [
            reading(
                "L",
                date(2000, 1, 1),
                value,
                loaded_at=datetime(2000 + 9 * batch_id, 1, 2),
            )
            for value in values
        ]
        pq.write_table(
            as_arrow("logger_readings", rows),
            landing / "logger_readings.parquet" / f"{batch_id}.parquet",
        )
        stream_distinct_readings(spark, str(landing), out.root)

    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    ingest_batch(0, [0.0, 0.0, None])
    (first_path,) = out.table("distinct_readings").paths()
    with stopped_at(monkeypatch, "distinct_readings", once_committed=once_committed):
        ingest_batch(1, [-0.0, NAN, 1.0])
    ingest_batch(2, [0.0, 1.0, 2.0])
    table = out.table("distinct_readings")
    by_batch = [
        [
            value
            for (value,) in collect_sorted_rows(spark.read.parquet(path), "obs_value")
        ]
        for path in table.paths()
    ]
    assert (
        by_batch == [[None, 0.0], [1.0], [2.0]]
        and table.paths()[0] == first_path
        and table.last_batch == 2
    )
    assert any(
        Path(out.path("checkpoints", "distinct_readings", "state")).rglob("*.changelog")
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider


def test_csv_files_are_ingested_exactly_once_as_they_arrive(
    spark, sample_dir, tmp_path, out
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for file_slice in (slice(0, 5), slice(5, None)):
        write_csv_files(sample_dir, inbox, file_slice)
        summary = stream_inbox_files(spark, sample_dir, out.root, csv_dir=str(inbox))
    assert_same_rows(summary, run_sql(sample_dir, expected_sql.STREAM_INBOX_FILES))
    assert_same_rows(
        out.table("inbox_rows").read(), run_sql(sample_dir, LOAD_DAILY_CSV)
    )
    rejected = sum(
        row["data_lines"] - row["good_lines"]
        for row in run_sql(sample_dir, VALIDATE_DAILY_CSV).to_pylist()
    )
    assert out.table("quarantine", "inbox_lines").read().count() == rejected > 0


def test_polling_stream_keeps_running_and_picks_up_new_files(spark, landing, out):
    def wait_for_rows(min_rows: int) -> None:
        deadline = time.monotonic() + 120
        while (
            not (table := out.table("distinct_readings")).exists()
            or table.read().count() < min_rows
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_distinct_readings,
            spark,
            str(landing),
            out.root,
            Pace(poll_seconds=0.2),
        )
        try:
            for count in (1, 2):
                tmp_file = landing / "logger_readings.parquet" / "_draft"
                pq.write_table(
                    as_arrow(
                        "logger_readings",
                        [reading("L", march(1), n) for n in range(count)],
                    ),
                    tmp_file,
                )
                tmp_file.rename(tmp_file.with_name(f"{count}.parquet"))
                wait_for_rows(count)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result(), "obs_value") == [(0.0,), (1.0,)]
