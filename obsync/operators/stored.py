"""Map the service's stored records to the source schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from obsync.functions.dates import parse_date_prefix
from obsync.operators.bloom import might_be_among
from obsync.operators.cleaning import normalise_for_comparison
from obsync.operators.skew import fits_in_one_task
from obsync.runs import Days
from obsync.schemas import DAY_KEY, UPDATE
from obsync.sinks.sketches import copy_hot_key_metadata

# Columns added by ``with_record_keys``.
DERIVED_COLUMNS = ["station_id", "location_name", "obs_day"]

# Records appended by a merge have a null id and sort last.
FIRST_RECORD_ORDER = f"coalesce(id, {2**63 - 1})"

# Approximate ratio of a full record's size during a sort to its size in Parquet.
_COMPRESSION_RATIO = 16


def with_record_keys(stored_df: DataFrame, days: Days | None = None) -> DataFrame:
    """Add the station id and name as top-level columns, and parse the date prefix of ``datetime`` as ``obs_day``.

    If ``days`` is given, keep only records with a valid date in it. ISO strings sort chronologically, so the
    filter is applied to the raw string and pushed down to the scan.
    """
    keyed_df = stored_df.withColumns(
        {
            "station_id": col("station.station_id"),
            "location_name": col("station.location_name"),
            "obs_day": parse_date_prefix("datetime"),
        }
    )
    keyed_df = copy_hot_key_metadata(keyed_df, "station_id", "station")
    return (
        keyed_df.filter(days.covers("datetime", "string") & col("obs_day").isNotNull())
        if days
        else keyed_df
    )


def prefilter_updated_records(
    records: DataFrame, classified_df: DataFrame
) -> DataFrame:
    """Bloom-filter large inputs to the records being updated, to avoid shuffling the rest again.

    ``classified_df`` should be materialised. The result may include a few false positives.
    """
    if fits_in_one_task(records, times=_COMPRESSION_RATIO):
        return records
    updated_ids = classified_df.filter(col("op") == UPDATE).select("record_id")
    return records.filter(might_be_among(updated_ids, updated_ids.count(), ["id"]))


def to_source_columns(
    records: DataFrame, field_mapping: Mapping[str, str], *passthrough_cols: str
) -> DataFrame:
    """Select ``passthrough_cols``, followed by the service's fields renamed to their source column names."""
    return records.select(*passthrough_cols, *field_mapping.values()).toDF(
        *passthrough_cols, *field_mapping
    )


def normalise_records(
    records: DataFrame, field_mapping: Mapping[str, str]
) -> DataFrame:
    """Select the ``id``, key and compared values of keyed records, renamed and normalised to match incoming rows."""
    return normalise_for_comparison(
        to_source_columns(records, field_mapping, "id", *DAY_KEY), field_mapping
    )


def first_records(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the lowest-id record per station and day, which is the target of updates."""
    # Ids are unique, so ``min_by`` can be applied per column, which lets Spark aggregate without sorting.
    agg_exprs = [
        expr(f"min_by({name}, {FIRST_RECORD_ORDER}) AS {name}") for name in columns
    ]
    return (
        records.dropna(subset=DAY_KEY)
        .groupBy(*DAY_KEY)
        .agg(F.min("id").alias("id"), *agg_exprs)
    )
