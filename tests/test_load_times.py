"""Tests for the load timestamp lookup when pushing decisions computed from an export."""

import pytest

from obsync.plans.push import _prepare_queue_decisions
from obsync.specs import LOGGER
from tests.support import at, make_dataframe, march, collect_sorted_rows

DAILY_SCHEMA = ", ".join(
    ["station_id STRING", "obs_day DATE", *(f"{name} DOUBLE" for name in LOGGER.fields)]
)


@pytest.mark.parametrize(
    ("entry_loaded", "is_seen"), [(2, True), (20, True), (21, False)]
)
def test_only_updated_or_queued_days_get_load_times_but_watermark_covers_all_decisions(
    spark, out, entry_loaded, is_seen
):
    rows = {day: ("A", march(day), *[1.0] * len(LOGGER.fields)) for day in range(1, 26)}
    load_rows = [(*row, at(march(day))) for day, row in rows.items()]
    loads_table = out.table("loads")
    loads_table.replace(
        make_dataframe(spark, load_rows, f"{DAILY_SCHEMA}, loaded_at TIMESTAMP_NTZ")
    )
    # The last five loads have no corresponding decision.
    decision_rows = [
        (*rows[day], "update" if day == 3 else "unchanged") for day in range(1, 21)
    ]
    queue_entry = "A", march(1), at(march(entry_loaded))
    queue_df = make_dataframe(
        spark, [queue_entry], "station_id STRING, obs_day DATE, loaded_at TIMESTAMP_NTZ"
    )
    timestamped_df, watermark = _prepare_queue_decisions(
        make_dataframe(spark, decision_rows, f"{DAILY_SCHEMA}, op STRING"),
        loads_table,
        queue_df,
        LOGGER,
    )
    assert collect_sorted_rows(timestamped_df, "op", "loaded_at") == [
        ("unchanged", at(march(1))),
        ("update", at(march(3))),
    ]
    assert (at(march(entry_loaded)) <= watermark) == is_seen
