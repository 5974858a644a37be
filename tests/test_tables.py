"""Tests for input readers and crash-safe table writes."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from obsync.runs import ALL_DAYS, DayRange
from obsync.schemas import TABLES
from obsync.sinks.scratch import materialise, scratch_folder
from obsync.sinks.tables import DatePartitionedTable, MergedTable
from obsync.sinks.workspace import ProgressTracker
from obsync.sources.tables import SchemaError, read_or_empty, read_table, stream_table
from tests.support import as_arrow, march, collect_sorted_rows, stopped_at


def test_missing_input_column_raises_schema_error(spark, tmp_path):
    pq.write_table(
        as_arrow("gauge_flow", []).drop_columns("pub_status"),
        tmp_path / "gauge_flow.parquet",
    )
    for reader in (read_table, read_or_empty, stream_table):
        with pytest.raises(SchemaError, match="pub_status"):
            reader(spark, str(tmp_path), "gauge_flow")


def test_input_is_conformed_to_schema_but_string_to_numeric_cast_is_rejected(
    spark, tmp_path
):
    columns = {
        "extra": [0],
        "line_text": ["a"],
        "line_no": pa.array([1], pa.int32()),
        "file_name": ["f"],
    }
    pq.write_table(pa.table(columns), tmp_path / "inbox_lines.parquet")
    assert (
        read_table(spark, str(tmp_path), "inbox_lines").schema == TABLES["inbox_lines"]
    )
    pq.write_table(
        pa.table(columns | {"line_no": ["1"]}), tmp_path / "inbox_lines.parquet"
    )
    with pytest.raises(AnalysisException, match="line_no"):
        read_table(spark, str(tmp_path), "inbox_lines")


def test_csv_input_is_read_by_column_name_with_declared_types(spark, tmp_path):
    def parse_csv(*lines: str):
        (tmp_path / "gauge_flow.csv").write_bytes("\r\n".join(lines).encode())
        return collect_sorted_rows(read_table(spark, str(tmp_path), "gauge_flow"))

    header = "obs_value,station_number,extra,obs_date,param,symbol,loaded_at,pub_status"
    assert parse_csv(
        header, 'NA,007,x,2024-03-01T23:30:00-08:00,"a,b",None,2024-03-02,Published', ""
    ) == [
        (
            "007",
            datetime(2024, 3, 1, 23, 30),
            "a,b",
            None,
            None,
            "Published",
            datetime(2024, 3, 2),
        )
    ]
    with pytest.raises(SparkRuntimeException, match="obs_value is not a double: ERR"):
        parse_csv(header, "ERR,,,,,,,")
    with pytest.raises(SchemaError, match="pub_status"):
        parse_csv(header.removesuffix(",pub_status"))


def test_missing_input_is_empty_in_read_or_empty_but_raises_in_read_table(
    spark, tmp_path
):
    assert read_or_empty(spark, str(tmp_path), "inbox_lines").collect() == []
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path), "inbox_lines")


def test_csv_round_trip_preserves_strings_doubles_and_timestamps(spark, out):
    texts = [
        "007",
        " a ",
        "a,b",
        '"',
        '""',
        '"a" ',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#c",
        "NA",
        "é😀",
        "\0",
        None,
    ]
    rows = [
        (text, n / 3, datetime(2024, 3, 10, 2, 30, 0, n))
        for n, text in enumerate([*texts, "x" * 30_000])
    ]
    df = spark.createDataFrame(rows, "text string, number double, time timestamp_ntz")
    out.csv("t").replace(df)
    assert collect_sorted_rows(out.csv("t").read()) == collect_sorted_rows(df)


def test_table_can_be_overwritten_from_itself(spark, out):
    out.table("t").replace(spark.range(2))
    out.table("t").replace(out.table("t").read().selectExpr("id + 10 AS id"))
    table = out.table("t")
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(*table.paths()))
        == [(10,), (11,)]
    )
    assert collect_sorted_rows(spark.read.parquet(*table.superseded())) == [(0,), (1,)]


def test_interrupted_write_leaves_table_unchanged(spark, out, monkeypatch):
    with stopped_at(monkeypatch, "t"):
        out.table("t").replace(spark.range(5))
    with pytest.raises(FileNotFoundError):
        out.table("t").read()
    out.table("t").replace(spark.range(1))
    with stopped_at(monkeypatch, "t"):
        out.table("t").append(spark.range(5))
    assert collect_sorted_rows(out.table("t").read()) == [(0,)]


def test_stale_writer_fails_instead_of_overwriting_concurrent_commit(spark, out):
    stale_writer = out.table("t")
    out.table("t").append(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.append(spark.range(5))
    assert collect_sorted_rows(out.table("t").read()) == [(0,)]


def test_append_is_idempotent_per_batch_id(spark, out):
    for batch_id in (0, 0, 1, 0, 1):
        out.table("t").append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_rows(out.table("t").read()) == [(0,), (1,)]


def test_replace_days_preserves_other_days_and_rewrites_only_affected_partitions(
    spark, out
):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "day date, value int")

    january = date(2024, 1, 5)
    february = date(2024, 2, 5)
    table = DatePartitionedTable(spark, out.path("t"), col("day"))
    table.replace_days(
        make_df((None, 0), (january, 1), (february, 2), (march(1), 3), (march(2), 4)),
        ALL_DAYS,
    )
    initial_paths = set(table.paths())
    table.replace_days(make_df((march(1), 30)), DayRange(february, march(1)))
    assert collect_sorted_rows(table.read()) == [
        (None, 0),
        (january, 1),
        (march(1), 30),
        (march(2), 4),
    ]
    assert {Path(path).name for path in initial_paths & set(table.paths())} == {
        "month=2024-01",
        "month=undated",
    }
    assert collect_sorted_rows(table.read_days(DayRange(start=march(2)))) == [
        (march(2), 4)
    ]
    assert collect_sorted_rows(table.read_days(DayRange(february, february))) == []


def test_merge_keeps_one_row_per_key_and_rewrites_only_affected_partitions(spark, out):
    def merge(
        keys: list[int], batch_id: int, partition_expr: str = "string(id)"
    ) -> set[str]:
        table = MergedTable(
            spark,
            out.path("t"),
            lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
            partition_expr,
        )
        table.merge(
            spark.createDataFrame([(key, 1) for key in keys], "id int, n long"),
            batch_id,
        )
        return set(table.paths())

    initial_paths = merge([0, 0, 1, 2], 0)
    assert merge([0], 1) == merge([0], 1)
    assert {Path(path).name for path in initial_paths & merge([0, 3], 2)} == {
        "part=1",
        "part=2",
    }
    assert collect_sorted_rows(out.table("t").read()) == [
        (0, 4),
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert len(merge([1], 3, "string(id % 2)")) == 2
    assert collect_sorted_rows(spark.read.parquet(*out.table("t").paths())) == [
        (0, 4),
        (1, 2),
        (2, 1),
        (3, 1),
    ]


def test_repeated_appends_are_compacted(spark, out, monkeypatch):
    monkeypatch.setattr("obsync.sinks.tables._APPENDS_PER_FOLDER", 3)
    folder_counts = []
    for batch_id in range(10):
        out.table("t").append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
        folder_counts.append(len(out.table("t").paths()))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_sorted_rows(out.table("t").read()) == [
        (batch_id,) for batch_id in range(10)
    ]


@pytest.mark.parametrize("partition_by", [[], ["kind"]])
def test_column_named_version_is_supported(spark, out, partition_by):
    for version in (1.5, 2.5):
        out.table("t", partition_by=partition_by).append(
            spark.createDataFrame([("007", version)], ["kind", "version"])
        )
    assert collect_sorted_rows(out.table("t").read()) == [("007", 1.5), ("007", 2.5)]


def test_only_latest_unfinished_run_with_same_label_is_resumed(out):
    executed_labels = []

    def start_run(label: str) -> ProgressTracker:
        progress = ProgressTracker(out, "job", label)
        progress.once("step", executed_labels.append, label)
        return progress

    start_run("a")
    start_run("a").finish()
    assert executed_labels == ["a"]
    start_run("a")
    start_run("b")
    start_run("a")
    assert executed_labels == ["a", "a", "b", "a"]


def test_materialise_writes_to_shared_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialise(spark.range(1)).inputFiles()
    )


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
