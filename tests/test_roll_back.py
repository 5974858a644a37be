"""Rolling back a merge."""

from obsync.plans.upsert import (
    roll_back_logger_merge,
    upsert_gauge_records,
    upsert_logger_records,
)
from tests.support import (
    logger,
    march,
    reading,
    record,
    collect_sorted_rows,
    stopped_at,
    write_tables,
)


def test_logger_rollback_skips_rows_modified_by_later_gauge_upsert(
    spark, tmp_path, out, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data",
        logger_stations=[logger("S")],
        gauge_stations=[{"station_number": "S"}],
        logger_readings=[
            reading("S", march(day), 9.0, "Water Temperature") for day in (1, 2, 3, 4)
        ],
        gauge_flow=[reading("S", march(day), 5.0) for day in (3, 4, 5)],
        stored_water=[
            record("S", march(day), barometric_pressure_m=1.2345678, published=True)
            for day in (1, 3, 6)
        ],
    )
    for upsert in (upsert_logger_records, upsert_logger_records, upsert_gauge_records):
        upsert(spark, data_dir, out.root)
    with stopped_at(monkeypatch, out.path("stored_water")):
        roll_back_logger_merge(spark, out.root)
    assert out.table("stored_water").read().count() == 6

    for _ in range(2):
        assert collect_sorted_rows(roll_back_logger_merge(spark, out.root)) == [
            ("S", march(1), 1, "restored", None, None, None, None, 1.2345678, True),
            ("S", march(2), None, "removed", None, None, None, None, None, None),
            ("S", march(3), 2, "conflict", 5.0, None, None, 9.0, None, False),
            ("S", march(4), None, "conflict", 5.0, None, None, 9.0, None, False),
        ]
        stored_df = (
            out.table("stored_water")
            .read()
            .selectExpr("int(substr(datetime, 9, 2))", "temperature_c")
        )
        assert collect_sorted_rows(stored_df) == [
            (1, None),
            (3, 9.0),
            (4, 9.0),
            (5, None),
            (6, None),
        ]
