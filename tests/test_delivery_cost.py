"""Tests for how much data a delivery processes and writes when computing its due rows."""

from obsync.plans.posting import deliver
from obsync.sinks import delivery
from obsync.sinks.staging import StagingArea
from obsync.specs import GAUGE
from tests.support import iter_executed_operators, march, collect_sorted_rows
from tests.test_late_data import FLOW, stage
from tests.test_posting import staged_files


def test_delivered_days_are_filtered_out_before_join(out, monkeypatch):
    stage(out, 30, [(day, 1.0) for day in range(1, 29)])
    deliver(GAUGE, out)
    stage(out, 31, [(1, 5.0), *((day, 1.0) for day in range(2, 31)), (30, 1.0)])
    original_of_days = delivery._of_days
    join_input_counts = []
    monkeypatch.setattr(
        delivery,
        "_of_days",
        lambda df, *args: join_input_counts.append(df.count())
        or original_of_days(df, *args),
    )
    monkeypatch.setattr(delivery, "_DAYS_WORTH_A_SCREEN", 10)
    due_df = delivery.Delivery(out, GAUGE).due_rows()
    assert collect_sorted_rows(due_df, "datetime", FLOW) == [
        (march(29), 1.0),
        (march(30), 1.0),
        (march(30), 1.0),
    ]
    assert join_input_counts == [3]


def test_folder_name_is_computed_after_aggregation(out, monkeypatch):
    stage(out, 30, [(day, 1.0) for day in range(1, 29)])
    original_damaged_files = delivery._damaged_files
    validation_dfs = []
    monkeypatch.setattr(
        delivery,
        "_damaged_files",
        lambda *args: validation_dfs.append(original_damaged_files(*args))
        or validation_dfs[-1],
    )
    assert delivery.Delivery(out, GAUGE).due_rows().count() == 28
    (path_from_root,) = (
        node_types
        for node, node_types in iter_executed_operators(validation_dfs[0])
        if "sha2(" in node.expressions().toString()
    )
    assert not any("Aggregate" in node_type for node_type in path_from_root[:-1])


def test_path_is_materialised_once_per_file_and_reported_when_header_is_missing(
    out, monkeypatch
):
    stage(out, 30, [(1, float(number)) for number in range(300)])
    (staging,) = StagingArea.of_all_runs(out, GAUGE)
    (path,) = staged_files(staging)["G"]
    # Inject synthetic corruption by removing the header.
    path.write_text(path.read_text().partition("\n")[2])
    original_materialise = delivery.materialise
    materialised_dfs = []
    monkeypatch.setattr(
        delivery,
        "materialise",
        lambda df: materialised_dfs.append(original_materialise(df))
        or materialised_dfs[-1],
    )
    failed_df = deliver(GAUGE, out).failed_files.read()
    assert collect_sorted_rows(
        failed_df, "folder", "file_path", "has_header", "rows_found"
    ) == [("G", f"file:{path}", False, 300)]
    (lines_df,) = materialised_dfs
    assert (lines_df.count(), lines_df.filter("file_path IS NOT NULL").count()) == (
        300,
        1,
    )
