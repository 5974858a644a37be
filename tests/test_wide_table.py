"""Tests for schema evolution of the wide logger table as measures are added."""

from datetime import date

from obsync.plans.views import extend_logger_wide, logger_wide, widen_all_parameters
from obsync.runs import DayRange, Run
from obsync.sinks.wide import OVERFLOW_COLUMN, WideTable
from tests.support import (
    at,
    make_dataframe,
    march,
    reading,
    collect_sorted_rows,
    stopped_at,
    write_tables,
)


def test_new_parameter_adds_column_and_old_partitions_read_as_null_without_rewrite(
    spark, tmp_path, out, monkeypatch
):
    january = date(2024, 1, 5)
    late_march_run = Run(start=march(15))
    readings = [reading("L", day, 1.0) for day in (january, march(1), march(20))]
    extend_logger_wide(
        spark, write_tables(tmp_path / "before", logger_readings=readings), out.root
    )
    january_path, _ = logger_wide(out).paths()

    readings[2] = reading("L", march(20), 7.0, "Acidity")
    data_dir = write_tables(tmp_path / "after", logger_readings=readings)
    with stopped_at(monkeypatch, "logger_wide"):
        extend_logger_wide(spark, data_dir, out.root, late_march_run)
    assert (
        logger_wide(out).measures
        == ["water_level"]
        == logger_wide(out).read().columns[3:]
    )
    column_summary = extend_logger_wide(spark, data_dir, out.root, late_march_run)
    assert collect_sorted_rows(column_summary) == [
        ("acidity", 2, 1, True),
        ("water_level", 1, 0, False),
    ]
    assert [
        row[2:] for row in collect_sorted_rows(out.table("logger_wide").read())
    ] == [
        (at(january), 1.0, None),
        (at(march(1)), 1.0, None),
        (at(march(20)), None, 7.0),
    ]
    assert (
        january_path in logger_wide(out).paths()
        and "acidity" not in spark.read.parquet(january_path).columns
    )


def test_any_parameter_name_maps_to_column_and_rerun_does_not_duplicate_undated_rows(
    spark, tmp_path, out
):
    values = {
        " Corrupt Record": 1.0,
        "Month": 2.0,
        "it's ${x}\\": 3.0,
        " metadata": 4.0,
    }
    readings = [
        reading("L", march(1), value, param, obs_date=None)
        for param, value in values.items()
    ]
    for _ in range(2):
        widen_all_parameters(
            spark, write_tables(tmp_path, logger_readings=readings), out.root
        )
    (row,) = out.table("logger_wide").read().collect()
    expected = [
        ("_corrupt_record", 1.0),
        ("_metadata", 4.0),
        ("it's_${x}\\", 3.0),
        ("month reading", 2.0),
    ]
    assert list(row.asDict().items())[3:] == expected


def test_measures_beyond_column_limit_are_preserved_in_overflow_column(spark, out):
    def write_day(day: date, measures: str, max_columns: int) -> None:
        schema = "day date, readings array<struct<measure: string, reading: double>>"
        df = make_dataframe(spark, [(day, [(name, 1.0) for name in measures])], schema)
        table.put(df, DayRange(day, day), max_columns)

    table = WideTable(spark, out.path("wide"), ["day"], "day")
    days = [date(2024, month, 1) for month in (1, 2, 3)]
    for day, measures, max_columns in zip(
        days, ["c", "abc", "bd"], [2, 2, 9], strict=True
    ):
        write_day(day, measures, max_columns)
    assert table.read().columns == ["day", "c", "a", OVERFLOW_COLUMN]
    assert collect_sorted_rows(table.read()) == [
        (days[0], 1.0, None, None),
        (days[1], 1.0, 1.0, [("b", 1.0)]),
        (days[2], None, None, [("b", 1.0), ("d", 1.0)]),
    ]
