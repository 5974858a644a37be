"""Build version histories (SCD Type 2) from repeated loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    max_by,
    row_number,
    struct,
)

from obsync.operators.keyed import last_per_key
from obsync.sinks.scratch import materialise


def build_version_history(
    loads: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return one row per change in a key's values, with ``version_no``, ``valid_from`` and ``valid_to``.

    Loads are ordered by ``loaded_at``; on a tie, the row with the greatest values is kept. Keys must not be null.

    No window partition contains all of a key's loads. Changes are detected within one-minute buckets, then one summary
    row per bucket is used to number versions across buckets.
    """
    minute = expr(
        "struct(to_date(loaded_at) AS day, hour(loaded_at) * 60 + minute(loaded_at) AS of_day) AS minute"
    )
    rows = loads.select(*keys, "loaded_at", struct(*values).alias("content"))
    rows = last_per_key(rows, [*keys, "loaded_at"], ["content"]).select("*", minute)

    minute_window = Window.partitionBy(*keys, "minute").orderBy("loaded_at")
    changes = rows.withColumn(
        "repeats", col("content").eqNullSafe(lag("content").over(minute_window))
    )
    changes = changes.filter("NOT repeats").withColumns(
        {
            "position": row_number().over(minute_window),
            "next_change": lead("loaded_at").over(minute_window),
        }
    )
    changes = materialise(changes)
    return (
        changes.join(_link_minute_buckets(changes, keys), [*keys, "minute"])
        .filter("position > carried_over")
        .select(
            *keys,
            expr("int(earlier_versions + position - carried_over) AS version_no"),
            "content.*",
            col("loaded_at").alias("valid_from"),
            coalesce("next_change", "later_change").alias("valid_to"),
        )
    )


def _link_minute_buckets(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the version offsets and boundaries that link each key's one-minute buckets.

    ``carried_over`` is 1 if the bucket's first load duplicates the previous load. ``earlier_versions`` counts the
    versions in earlier buckets, and ``later_change`` is the start time of the first version in a later bucket.
    """
    buckets = changes.groupBy(*keys, "minute").agg(
        count("*").alias("changes"),
        F.min(struct("loaded_at", "next_change", "content")).alias("first"),
        max_by("content", "loaded_at").alias("last_content"),
    )
    ascending_window = Window.partitionBy(*keys).orderBy("minute")
    later_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("minute"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matches_previous = col("first.content").eqNullSafe(
        lag("last_content").over(ascending_window)
    )
    version_count = col("changes") - col("carried_over")
    return buckets.withColumn("carried_over", matches_previous.cast("int")).select(
        *keys,
        "minute",
        "carried_over",
        (F.sum(version_count).over(ascending_window) - version_count).alias(
            "earlier_versions"
        ),
        F.min(expr("if(carried_over = 1, first.next_change, first.loaded_at)"))
        .over(later_buckets_window)
        .alias("later_change"),
    )
