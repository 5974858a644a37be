"""Track station-days outside the nightly window that have not yet been confirmed in the service.

A nightly snapshot covers only its own window, but backfills and late loads can deliver days of any age.
``plan_open_ranges`` lists the days that still need checking, so the next nightly run can extract, fetch and confirm
them as well.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from obsync.operators.keyed import union_with_label
from obsync.operators.series import find_consecutive_ranges
from obsync.plans.receipts import unconfirmed_days
from obsync.runs import DEFAULT_RUN, Run
from obsync.schemas import DAY_KEY
from obsync.session import map_concurrently
from obsync.sinks.delivery import Delivery
from obsync.sinks.update_queue import UpdateQueue
from obsync.sinks.workspace import Workspace
from obsync.sources.tables import InputTables
from obsync.specs import SOURCES, Source


def plan_open_ranges(
    spark: SparkSession,
    out_dir: str,
    run: Run = DEFAULT_RUN,
    destination: str = "delivery",
) -> DataFrame:
    """List each station's consecutive date ranges outside the run that are not yet confirmed correct in the service.

    Each range has counts of ``unconfirmed_days`` (delivered but not seen in a snapshot since), ``changed_days``
    (changed after delivery) and ``waiting_updates``. A day can count towards more than one. The result can be used as
    the ``ranges`` input for extraction, fetching and confirmation. This job is read-only.
    """
    out = Workspace(spark, out_dir)

    def find_open_ranges(source: Source) -> DataFrame:
        reasons = {
            "unconfirmed_days": unconfirmed_days(out, source, destination),
            "changed_days": Delivery(out, source, destination).changed_days(),
            "waiting_updates": UpdateQueue(out, source).waiting().select(DAY_KEY),
        }
        out_of_window = union_with_label("reason", reasons).filter(
            ~run.days.covers("obs_day")
        )
        daily_counts = out_of_window.groupBy(DAY_KEY).agg(
            *[count_if(col("reason") == name).alias(name) for name in reasons]
        )
        return find_consecutive_ranges(daily_counts, ["station_id"], list(reasons))

    return union_with_label(
        "source", map_concurrently(spark, SOURCES, find_open_ranges)
    )


def refresh_queued_updates(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """Rebase pending updates on a newer snapshot so they do not overwrite edits made in the service.

    Each update is a full record. It keeps the values synced by its source and takes all other fields from the snapshot
    in ``data_dir``, which is scanned only for days with pending updates. Each entry's ``outcome`` is 'current',
    'refreshed' (see ``changed_fields``), 'moved' (retargeted to the day's first record because the original no longer
    exists) or 'unseen' (the snapshot has no record for the day). All entries remain pending, and the job is idempotent.
    """
    tables = InputTables(spark, data_dir)
    out = Workspace(spark, out_dir)
    return union_with_label(
        "source",
        map_concurrently(
            spark, SOURCES, lambda source: UpdateQueue(out, source).refresh(tables)
        ),
    )
