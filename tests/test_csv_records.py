"""Tests comparing split CSV reads with Python's ``csv`` module. The malformed inputs are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import substring_index
from obsync.sources.csv_records import UnclosedQuoteError, read_csv_records
from obsync.sources.tables import read_table
from tests.support import collect_sorted_rows, settings

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "4000",
    "spark.sql.files.openCostInBytes": "0",
}
TEXT_FRAGMENTS = [*'aé ,,,"""\n\n\r\\', '""', "\r\n", ',"', '"\n', " "]


def parse_with_stdlib_csv(text: str) -> list[list[str]]:
    return [fields for fields in csv.reader(io.StringIO(text, newline="")) if fields]


def append_closing_record(text: str) -> str:
    """Close any open quote in the text and append a final record."""
    return next(
        candidate
        for suffix in ("", '"')
        if parse_with_stdlib_csv(candidate := f"{text}{suffix}\nend")[-1] == ["end"]
    )


@pytest.mark.parametrize("block_lines", [3, 1_000_000])
def test_files_split_across_tasks_match_stdlib_csv(spark, tmp_path, block_lines):
    rng = random.Random(block_lines)
    valid_csv = io.StringIO()
    long_field = 'a,"b""\n' * 2000
    short_rows = [[n, "".join(rng.choices(TEXT_FRAGMENTS, k=9))] for n in range(900)]
    csv.writer(valid_csv).writerows([["id", "text"], [0, long_field], *short_rows])
    file_contents = {
        "tidy.csv": valid_csv.getvalue(),
        "wild.csv": append_closing_record(
            "x" + "".join(rng.choices(TEXT_FRAGMENTS, k=15_000))
        ),
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(f"﻿{text}".encode())
    with settings(spark, SMALL_SPLIT_CONF):
        records_df = read_csv_records(spark, str(tmp_path), block_lines)
    records_df = records_df.withColumn(
        "file_name", substring_index("file_name", "/", -1)
    )
    actual = collect_sorted_rows(records_df, "file_name", "is_header", "fields")
    expected = [
        (name, index == 0, fields)
        for name in file_contents
        for index, fields in enumerate(parse_with_stdlib_csv(file_contents[name]))
    ]
    assert sorted(actual) == sorted(expected)
    # Each read task writes its numbered lines to one file, so the file count reflects the number of tasks.
    assert len(records_df.inputFiles()) > sum(map(len, file_contents.values())) // 4000


def test_reports_record_start_line_and_raises_on_unclosed_quote(spark, tmp_path):
    (path := tmp_path / "file.csv").write_text('a\n\n"b\n\nc",5" pipe\nd\n')
    actual = collect_sorted_rows(
        read_csv_records(spark, str(path)), "line_no", "fields"
    )
    assert actual == [(1, ["a"]), (3, ["b\n\nc", '5" pipe']), (6, ["d"])]
    path.write_text('a\n"b\nc"\n"d\ne')
    with pytest.raises(UnclosedQuoteError, match="line 4 of .*file.csv"):
        read_csv_records(spark, str(path))
