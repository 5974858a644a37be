"""Predict the probability that a newly loaded flow value will be revised.

The model is a table of revision rates by publication status, symbol and kind of value. Rates for rare combinations are
smoothed towards the rate for their status and symbol, which is in turn smoothed towards the overall rate.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, floor, lit

from obsync.functions.values import number
from obsync.models.fitting import is_held_out
from obsync.operators.keyed import first_per_key, lookup_join, union_all
from obsync.schemas import DAY_KEY
from obsync.sinks.scratch import materialise
from obsync.sinks.workspace import Workspace
from obsync.sources.tables import read_table
from obsync.specs import GAUGE

# Smoothing weight: the number of pseudo-observations at the parent group's rate added to each group.
_PRIOR_DAYS = 10

# Number of bins used to rank risk scores when computing AUC.
_RISK_STEPS = 10_000

_FLAG_COLUMNS = ["pub_status", "symbol"]


def predict_flow_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the predicted revision risk and actual outcome for the first flow value of each held-out gauge day.

    High-risk days are worth rechecking after they leave the nightly date range. The rates are saved to
    ``models/flow_revisions`` and the held-out AUC to ``reports/flow_revisions``.
    """
    workspace = Workspace(spark, out_dir)
    features = materialise(
        extract_first_load_features(
            GAUGE.keyed(read_table(spark, data_dir, "gauge_flow"))
        )
    )
    model = workspace.table("models", "flow_revisions").replace(
        fit_revision_rates(features.filter(~is_held_out()))
    )
    scored = with_revision_risk(features.filter(is_held_out()), model).select(
        *DAY_KEY, "revised", "risk"
    )
    workspace.table("reports", "flow_revisions").replace(compute_auc(scored))
    return GAUGE.with_own_id(scored)


def extract_first_load_features(flows: DataFrame) -> DataFrame:
    """Return the features of each gauge day's first load, labelled ``revised`` if a later load changed its value."""
    loads = flows.dropna(subset=DAY_KEY).select(
        *DAY_KEY, "loaded_at", number("obs_value").alias("flow"), *_FLAG_COLUMNS
    )
    first_loads = first_per_key(loads, DAY_KEY, ["loaded_at", "flow", *_FLAG_COLUMNS])
    later_loads = loads.selectExpr(
        *DAY_KEY, "loaded_at AS later_at", "flow AS later_flow"
    )
    kind = expr(
        "CASE WHEN flow IS NULL THEN 'missing' WHEN flow = 0 THEN 'dry' ELSE 'flowing' END AS kind"
    )
    loads_by_day = lookup_join(later_loads, first_loads, DAY_KEY, "inner").groupBy(
        *DAY_KEY, *_FLAG_COLUMNS, kind
    )
    return loads_by_day.agg(
        expr("bool_or(later_at > loaded_at AND NOT later_flow <=> flow) AS revised")
    )


def fit_revision_rates(training: DataFrame) -> DataFrame:
    """Compute ``risk`` at three levels of ``detail``: 0 overall, 1 by status and symbol, 2 also by kind of value."""
    counts = [count("*").alias("days"), count_if("revised").alias("hits")]
    group_counts = materialise(training.groupBy(*_FLAG_COLUMNS, "kind").agg(*counts))
    overall = group_counts.selectExpr(
        "(coalesce(sum(hits), 0) + 1) / (coalesce(sum(days), 0) + 2) AS risk"
    )
    by_flags = group_counts.groupBy(*_FLAG_COLUMNS).agg(
        _smoothed_rate(F.sum("hits"), F.sum("days"), lit(overall.first().risk))
    )
    group_rate = _smoothed_rate(col("hits"), col("days"), col("risk"))
    by_kind = lookup_join(group_counts, by_flags, _FLAG_COLUMNS).select(
        *_FLAG_COLUMNS, "kind", group_rate
    )
    return union_all(
        rates.withColumn("detail", lit(level))
        for level, rates in enumerate([overall, by_flags, by_kind])
    )


def _smoothed_rate(revised_days: Column, total_days: Column, prior: Column) -> Column:
    return ((revised_days + _PRIOR_DAYS * prior) / (total_days + _PRIOR_DAYS)).alias(
        "risk"
    )


def with_revision_risk(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``risk`` to the output of ``extract_first_load_features``, using the model's most specific matching group."""
    by_kind = model.filter("detail = 2").selectExpr(
        *_FLAG_COLUMNS, "kind", "risk AS by_kind"
    )
    by_flags = model.filter("detail = 1").selectExpr(*_FLAG_COLUMNS, "risk AS by_marks")
    risk = coalesce("by_kind", "by_marks", lit(model.filter("detail = 0").first().risk))
    return lookup_join(
        lookup_join(features, by_kind, [*_FLAG_COLUMNS, "kind"]),
        by_flags,
        _FLAG_COLUMNS,
    ).select(*features.columns, risk.alias("risk"))


def compute_auc(scored: DataFrame) -> DataFrame:
    """Return one row with ``auc``, the probability that a revised day outranks an unrevised one (ties count half)."""
    bins = scored.groupBy(floor(col("risk") * _RISK_STEPS).alias("step")).agg(
        count_if("revised").alias("revised"),
        count_if(~col("revised")).alias("unrevised"),
    )
    # The collected list has one entry per bin, so its size is bounded regardless of the row count.
    concordant_pairs = """reduce(
        sort_array(collect_list(struct(step, revised, unrevised))),
        struct(0D AS below, 0D AS won),
        (so_far, s) -> struct(so_far.below + s.unrevised, so_far.won + s.revised * (so_far.below + s.unrevised / 2))
    ).won"""
    return bins.selectExpr(
        "sum(revised) AS revised_days",
        "sum(unrevised) AS unrevised_days",
        f"try_divide({concordant_pairs}, double(sum(revised)) * sum(unrevised)) AS auc",
    )
