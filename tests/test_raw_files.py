"""Ingestion of CSV files and JSON pages from directories, including handling of malformed input."""

import json
import os
from urllib.parse import quote

import pyarrow.parquet as pq

from obsync.plans import expected_sql
from obsync.plans.observation_sync import record_updates_table
from obsync.plans.raw_files import (
    DEFAULT_FILE_RUN,
    follow_page_chains,
    load_daily_csv,
    read_saved_pages,
    sync_from_files,
)
from obsync.sinks.staging import StagingArea
from obsync.sources.inbox import read_csv_lines
from obsync.specs import LOGGER
from obsync.streaming.raw_files import stream_page_ingest
from tests.support import (
    assert_same_rows,
    logger,
    collect_sorted_rows,
    run_sql,
    settings,
    write_csv_files,
    write_tables,
)


def test_loading_csv_directory_matches_loading_lines_table(spark, sample_dir, tmp_path):
    write_csv_files(sample_dir, tmp_path)
    (tmp_path / "notes.txt").write_text("not a daily file")
    loaded_df = load_daily_csv(spark, sample_dir, csv_dir=str(tmp_path))
    assert_same_rows(loaded_df, run_sql(sample_dir, expected_sql.LOAD_DAILY_CSV))


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = ["" if n % 7 == 0 else f"line {n}" for n in range(1, 2001)]
    (tmp_path / "a b+c%20.csv").write_bytes(
        "".join(f"{line}\r\n" for line in lines).encode()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        numbered_lines = collect_sorted_rows(read_csv_lines(spark, str(tmp_path)))
    assert numbered_lines == [
        ("a b+c%20.csv", n, line) for n, line in enumerate(lines, start=1)
    ]


def test_rejected_lines_are_quarantined_with_first_validation_error(
    spark, tmp_path, out
):
    # The malformed lines are synthetic.
    lines = [
        "﻿station_number,datetime,pressure",
        "L,2024-03-01,NA",
        "L,03/01/2024,ERR",
        "L,2024-03-01,ERR",
        "",
        'L,"',
    ]
    data_dir = write_tables(tmp_path / "data", logger_stations=[logger("L")])
    (tmp_path / "day.csv").write_text("\n".join(lines), encoding="utf-8")
    assert collect_sorted_rows(
        load_daily_csv(spark, data_dir, out.root, str(tmp_path)), "line_no", "pressure"
    ) == [(2, None)]
    assert collect_sorted_rows(out.table("quarantine", "lines").read()) == [
        ("day.csv", n, reason, lines[n - 1])
        for n, reason in [
            (3, "bad_date"),
            (4, "bad_number"),
            (5, "bad_shape"),
            (6, "bad_shape"),
        ]
    ]


def test_missing_csv_directory_produces_no_changes(spark, small_dir, tmp_path):
    assert (
        sync_from_files(spark, small_dir, csv_dir=str(tmp_path / "absent")).collect()
        == []
    )


def test_reading_pages_directory_matches_reading_pages_table(
    spark, awkward_dir, tmp_path, out
):
    saved_pages = pq.read_table(f"{awkward_dir}/service_pages.parquet").to_pylist()
    for page in saved_pages:
        path = (
            tmp_path
            / "pages"
            / str(page["page_id"])
            / f"{quote(page['page_url'], safe='')}.json"
        )
        path.parent.mkdir(parents=True)
        path.write_text(page["body"] or " ")
        os.utime(path, (1e9 - page["page_id"], 1e9 - page["page_id"]))
    records_df = read_saved_pages(spark, awkward_dir, out.root, str(tmp_path / "pages"))
    assert_same_rows(records_df, run_sql(awkward_dir, expected_sql.READ_SAVED_PAGES))
    readable_count = run_sql(
        awkward_dir, f"SELECT page_id FROM {expected_sql.READABLE_PAGES}"
    ).num_rows
    assert (
        out.table("quarantine", "pages").read().count()
        == len(saved_pages) - readable_count
    )


def test_page_directories_use_natural_sort_order(spark, empty_dir, tmp_path):
    for record_id, folder in enumerate(
        ["", "2023/12/31", "2024/3/31", "2024/4/1", "2024/4/1/try 2"]
    ):
        (tmp_path / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / folder / "page.json").write_text(
            json.dumps({"results": [{"id": record_id}]})
        )
        assert collect_sorted_rows(
            read_saved_pages(spark, empty_dir, pages_dir=str(tmp_path)), "id"
        ) == [(record_id,)]


def test_record_duplicated_across_pages_produces_one_update(spark, tmp_path, out):
    stored_record = {
        "id": 5,
        "station": {"station_id": "L"},
        "datetime": "2023-11-01",
        "owner": 9,
        "comments": "kept",
    }
    lines = ["station_number,datetime,pressure", "L,2023-11-01,1.5", "L,2023-11-02,2.5"]
    data_dir = write_tables(
        tmp_path,
        logger_stations=[logger("L")],
        service_pages=[
            {"page_url": url, "body": json.dumps({"results": [stored_record]})}
            for url in ("/1", "/2")
        ],
        inbox_lines=[
            {"file_name": "f", "line_no": n, "line_text": line}
            for n, line in enumerate(lines, start=1)
        ],
    )
    assert collect_sorted_rows(
        sync_from_files(spark, data_dir, out.root), "op", "record_id"
    ) == [("add", None), ("update", 5)]
    updates_df = record_updates_table(out, LOGGER, DEFAULT_FILE_RUN).read()
    assert collect_sorted_rows(
        updates_df, "id", "barometric_pressure_m", "owner_code", "comments"
    ) == [(5, 1.5, 9, "kept")]
    staged_df = StagingArea(out, LOGGER, DEFAULT_FILE_RUN).read()
    assert collect_sorted_rows(staged_df, "file_label", "pressure") == [
        ("L_2023-11-30", 2.5)
    ]


def test_page_parsing_rejects_trailing_data_and_bare_nan_but_allows_duplicate_keys(
    spark, tmp_path
):
    def make_record_json(day: int, extra_fields: str = "") -> str:
        return f'{{"id": {day}, "station": {{"station_id": "L"}}, "datetime": "2023-11-0{day}"{extra_fields}}}'

    # The malformed pages are synthetic.
    duplicate_fields = (
        ', "temperature_c": 1, "temperature_c": 2, "published": {"a": 1, "a": 2}'
    )
    bodies = {
        "/trailing": f'{{"results": [{make_record_json(1)}]}},"x":1',
        "/closing": f'{{"results": [{make_record_json(1)}]}},{{"end":true}}]}}',
        "/nan": f'{{"results": [{make_record_json(2, ", \"temperature_c\": NaN")}]}}',
        "/repeated": f'{{"results": [{make_record_json(3, duplicate_fields)}, {make_record_json(4)}, {json.dumps(make_record_json(5))}]}}',
    }
    lines = ["station_number,datetime", *(f"L,2023-11-0{day}" for day in range(1, 6))]
    data_dir = write_tables(
        tmp_path,
        logger_stations=[logger("L")],
        service_pages=[
            {"page_url": url, "first_page": True, "body": body}
            for url, body in bodies.items()
        ],
        inbox_lines=[
            {"file_name": "f", "line_no": n, "line_text": line}
            for n, line in enumerate(lines, start=1)
        ],
    )
    assert collect_sorted_rows(
        read_saved_pages(spark, data_dir),
        "page_url",
        "result_no",
        "id",
        "temperature_c",
        "published",
    ) == [
        ("/repeated", 1, 3, 2.0, None),
        ("/repeated", 2, 4, None, None),
        ("/repeated", 3, None, None, None),
    ]
    assert collect_sorted_rows(
        follow_page_chains(spark, data_dir), "first_url", "outcome", "record_count"
    ) == [
        ("/closing", "broken", 0),
        ("/nan", "broken", 0),
        ("/repeated", "complete", 3),
        ("/trailing", "broken", 0),
    ]
    ops = [
        op
        for _, op in collect_sorted_rows(
            sync_from_files(spark, data_dir), "obs_day", "op"
        )
    ]
    assert ops == ["add", "add", "update", "unchanged", "add"]
    assert collect_sorted_rows(
        stream_page_ingest(spark, data_dir), "id", "temperature_c"
    ) == [(3, 2.0), (4, None)]
