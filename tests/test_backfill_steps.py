"""Tests for splitting a backfill into batches."""

from datetime import date

from obsync.plans.backfill import _split_into_monthly_batches
from obsync.runs import ALL_DAYS, DayRange
from tests.support import march


def test_skips_monthly_counts_when_history_fits_one_batch(spark):
    failing_date_df = spark.range(40).selectExpr(
        "date(raise_error('a day was worked out')) AS obs_day"
    )
    assert _split_into_monthly_batches([failing_date_df], ALL_DAYS, 40) == [ALL_DAYS]
    df = spark.range(40).selectExpr("DATE '2024-02-01' + int(id) AS obs_day")
    assert _split_into_monthly_batches([df], ALL_DAYS, 29) == [
        DayRange(end=date(2024, 2, 29)),
        DayRange(march(1)),
    ]
