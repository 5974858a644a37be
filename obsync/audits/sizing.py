"""Low-cost checks before an expensive run: data volume, pending changes, and samples for manual review.

Estimates use theta sketches, which retain the smallest key hashes. Results are therefore unaffected by row order or
duplicates, and are exact while the number of distinct keys is below the sketch capacity.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from obsync.functions.dates import month_start
from obsync.operators.bloom import mark_absent, build_bloom_filter
from obsync.operators.changes import classify_all_sources
from obsync.operators.keyed import union_with_label, lookup_join, union_all
from obsync.runs import DEFAULT_RUN, Run
from obsync.schemas import DAY_KEY, UNCHANGED
from obsync.session import map_concurrently
from obsync.sinks.scratch import materialise
from obsync.sinks.workspace import Workspace
from obsync.sources.tables import InputTables
from obsync.specs import (
    LOGGER,
    OBSERVATION_TABLES,
    SOURCES,
    STORED_TABLES,
    Tables,
    get_keyed_table,
)

# Log2 of the sketch sizes. The standard errors are 0.8% and 0.4%, respectively.
_COUNT_SKETCH_LG_K = 14
_DIFFERENCE_SKETCH_LG_K = 16

_ALL_TABLES = (*OBSERVATION_TABLES, *STORED_TABLES)


def approx_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct stations and station-days in each table, by month and overall (null month)."""
    tables = InputTables(spark, data_dir)
    keys = union_with_label(
        "table_name",
        map_concurrently(spark, OBSERVATION_TABLES, partial(_keys, tables)),
    ).dropna()
    monthly = keys.groupBy(
        "table_name", month_start("obs_day").alias("month_start")
    ).agg(
        count("*").alias("row_count"),
        theta_sketch_agg(xxhash64("station_id"), _COUNT_SKETCH_LG_K).alias("stations"),
        theta_sketch_agg(xxhash64(*DAY_KEY), _COUNT_SKETCH_LG_K).alias("station_days"),
    )
    rollup = monthly.groupingSets(
        [["table_name", "month_start"], ["table_name"]], "table_name", "month_start"
    )
    return rollup.agg(
        F.sum("row_count").alias("row_count"),
        *[
            theta_sketch_estimate(theta_union_agg(c, _COUNT_SKETCH_LG_K)).alias(c)
            for c in ("stations", "station_days")
        ],
    )


def approx_pending_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many station-days of each source are not stored yet, in one scan per table and without a join."""
    tables = InputTables(spark, data_dir)

    def build_sketch(name: str) -> DataFrame:
        source_names = [
            source.name
            for source in SOURCES
            if name in (*source.observation_tables, source.stored_table)
        ]
        sketch = theta_sketch_agg(xxhash64(*DAY_KEY), _DIFFERENCE_SKETCH_LG_K).alias(
            "sketch"
        )
        labels = [
            explode(lit(source_names)).alias("source"),
            lit(name in STORED_TABLES).alias("is_stored"),
        ]
        return _keys(tables, name).dropna().agg(sketch).select(*labels, "sketch")

    def merge_sketches(condition: Column) -> Column:
        return theta_union_agg(when(condition, col("sketch")), _DIFFERENCE_SKETCH_LG_K)

    sketches = union_all(
        map_concurrently(spark, _ALL_TABLES, build_sketch).values()
    ).groupBy("source")
    merged = sketches.agg(
        merge_sketches(~col("is_stored")).alias("own"),
        merge_sketches(col("is_stored")).alias("stored"),
    )
    return merged.selectExpr(
        "source",
        "theta_sketch_estimate(own) AS source_keys",
        "theta_sketch_estimate(stored) AS stored_keys",
        "least(theta_sketch_estimate(theta_difference(own, stored)), theta_sketch_estimate(own)) AS pending_keys",
    )


def flag_new_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag logger station-days that are definitely not stored, using a persisted Bloom filter of the stored keys.

    Flagged keys can skip change detection. Stored keys are never flagged; about 0.1% of new keys are missed.
    """
    tables = InputTables(spark, data_dir)
    bloom_filter = build_bloom_filter(_keys(tables, "stored_water").dropna(), DAY_KEY)
    saved_filter = (
        Workspace(spark, out_dir).table("stored_key_summary").replace(bloom_filter)
    )
    logger_keys = _keys(tables, "logger_readings").dropna().distinct()
    return LOGGER.with_own_id(
        mark_absent(logger_keys, saved_filter, DAY_KEY, "certainly_new")
    )


def heavy_stations(spark: SparkSession, data_dir: str, percent: int = 1) -> DataFrame:
    """Detect data skew by finding stations that account for at least a given percentage of a table's rows.

    Counts are exact. With partial aggregation, only one count per station and task is shuffled.
    """
    tables = InputTables(spark, data_dir)
    keys = union_with_label(
        "table_name", map_concurrently(spark, _ALL_TABLES, partial(_keys, tables))
    )
    counts = materialise(
        keys.filter("station_id IS NOT NULL")
        .groupBy("table_name", "station_id")
        .count()
    )
    totals = counts.groupBy("table_name").agg(F.sum("count").alias("table_rows"))
    # The totals have one row per table, so they are safe to broadcast.
    counts_with_totals = counts.withColumnRenamed("count", "estimated_rows").join(
        broadcast(totals), "table_name"
    )
    return counts_with_totals.filter(
        col("estimated_rows") * 100 >= col("table_rows") * percent
    )


def sample_changes_for_review(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    sample_size: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Draw a deterministic uniform sample of pending changes for manual review, stratified by source and operation.

    Selects the station-days with the lowest hashes, so each task only shuffles its local top-k per group.
    """
    group_cols = ["source", "op"]
    changes = classify_all_sources(
        spark, InputTables(spark, data_dir), run.days
    ).filter(col("op") != UNCHANGED)
    population = materialise(changes.select(*group_cols, *DAY_KEY).distinct())
    hash_window = Window.partitionBy(*group_cols).orderBy(
        xxhash64(*group_cols, *DAY_KEY, lit(seed)), *DAY_KEY
    )
    sample = (
        population.withColumn("draw", row_number().over(hash_window))
        .filter(col("draw") <= sample_size)
        .drop("draw")
    )
    return lookup_join(
        sample,
        population.groupBy(*group_cols).agg(count("*").alias("population")),
        group_cols,
        "inner",
    )


def _keys(tables: Tables, name: str) -> DataFrame:
    return get_keyed_table(tables, name).select(DAY_KEY)
