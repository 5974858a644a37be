"""Tests for the failure report and execution cost of staged file validation."""

from obsync.runs import DEFAULT_RUN
from obsync.sinks.delivery import Delivery
from obsync.sinks.scratch import materialise
from obsync.sinks.staging import StagingArea
from obsync.specs import GAUGE
from tests.support import iter_executed_operators, collect_sorted_rows
from tests.test_posting import staged_files


def test_counts_duplicate_bad_lines_and_aggregates_valid_lines_before_sorting(
    spark, out, monkeypatch
):
    staging = StagingArea(out, GAUGE, DEFAULT_RUN)
    column_exprs = (
        "if(id < 300, 'A', 'B')",
        "DATE '2020-01-01' + int(id)",
        "double(id)",
        "double(NULL)",
        "true",
    )
    staging.stage(
        materialise(
            spark.range(1000).selectExpr(*column_exprs).toDF(*staging.schema.names)
        )
    )
    (path,) = staged_files(staging)["A"]
    # Inject synthetic corruption: a duplicate header and unparseable lines.
    path.write_text(path.read_text() + ",".join(staging.schema.names) + "\ny\nx\ny\n")

    delivery = Delivery(out, GAUGE)
    validation_dfs = []
    original_replace = delivery.failed_files.replace
    monkeypatch.setattr(
        delivery.failed_files,
        "replace",
        lambda df: validation_dfs.append(df) or original_replace(df),
    )
    assert delivery.due_rows().count() == 700
    report = collect_sorted_rows(
        delivery.failed_files.read(),
        "station_id",
        "has_header",
        "rows_found",
        "bad_lines",
        "example",
    )
    assert report == [("A", True, 303, 3, "x")]
    scans = [
        node_types
        for _, node_types in iter_executed_operators(validation_dfs[0])
        if node_types[-1] == "FileSourceScanExec"
    ]
    assert [
        [node_type for node_type in node_types if "Aggregate" in node_type][-1]
        for node_types in scans
    ] == ["HashAggregateExec"] * 2
