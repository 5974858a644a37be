"""Streaming jobs for the gauge tables. The latest load takes precedence regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from obsync.functions.values import number
from obsync.operators.reshape import (
    flatten_gauge_loads,
    union_gauge_loads,
    is_published,
    newest_gauge_loads,
)
from obsync.operators.stored import first_records, with_record_keys
from obsync.schemas import DAY_KEY
from obsync.sinks.tables import MergedTable, by_day
from obsync.sinks.workspace import Workspace
from obsync.sources.tables import read_table, stream_table
from obsync.specs import GAUGE
from obsync.streaming.runner import AVAILABLE_NOW, Pace, merge_stream


def stream_gauge_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
    buckets: int = 1,
) -> DataFrame:
    """Maintain ``gauge_daily`` with the latest flow and level per gauge and day, regardless of which arrives first.

    The two streams are merged rather than joined, so no row has to wait for a match that may never arrive.
    """
    flow = GAUGE.keyed(stream_table(spark, data_dir, "gauge_flow", **trigger.options))
    level = GAUGE.keyed(stream_table(spark, data_dir, "gauge_level", **trigger.options))
    workspace = Workspace(spark, out_dir)
    partitioning = by_day(buckets=buckets)
    loads = merge_stream(
        union_gauge_loads(flow, level),
        newest_gauge_loads,
        partitioning,
        workspace,
        "gauge_daily",
        trigger,
    )
    return GAUGE.with_own_id(flatten_gauge_loads(loads))


def stream_flow_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
    buckets: int = 1,
) -> DataFrame:
    """Upsert incoming flows and corrections into ``stored_flow``, which is seeded from the stored gauge records."""
    workspace = Workspace(spark, out_dir)
    partitioning = by_day(buckets=buckets)
    flows = GAUGE.keyed(
        stream_table(spark, data_dir, "gauge_flow", **trigger.options)
    ).dropna(subset=DAY_KEY)
    updates = flows.select(
        *DAY_KEY,
        lit(None).cast("bigint").alias("record_id"),
        "loaded_at",
        number("obs_value").alias("flow"),
        "pub_status",
        is_published("pub_status").alias("published"),
    )
    target = MergedTable(
        spark, workspace.path("stored_flow"), _get_latest_flows, partitioning
    )
    if not target.exists():
        target.merge(
            _get_stored_flows(read_table(spark, data_dir, "stored_water")).to(
                updates.schema.toNullable()
            )
        )
    merged = merge_stream(
        updates, _get_latest_flows, partitioning, workspace, "stored_flow", trigger
    )
    return GAUGE.with_own_id(
        merged.select(*DAY_KEY, "record_id", "flow", "published", "loaded_at")
    )


def _get_stored_flows(stored_df: DataFrame) -> DataFrame:
    field = GAUGE.fields["flow"]
    records = first_records(
        with_record_keys(stored_df.filter(col("owner_code") == GAUGE.owner_code)),
        field,
        "published",
    )
    return records.select(
        *DAY_KEY, col("id").alias("record_id"), number(field).alias("flow"), "published"
    )


def _get_latest_flows(rows: DataFrame) -> DataFrame:
    """Return the latest flow per station and day.

    A stored record has a null ``loaded_at``, so any load supersedes it, but its ``record_id`` is preserved.
    """
    latest = F.max(struct("loaded_at", "flow", "pub_status", "published")).alias(
        "newest"
    )
    merged = rows.groupBy(*DAY_KEY).agg(F.max("record_id").alias("record_id"), latest)
    return merged.select(*DAY_KEY, "record_id", "newest.*")
