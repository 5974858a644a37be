"""Column expressions for input file names."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, replace, try_url_decode


def percent_decode(value: Column) -> Column:
    """Decode %XX escapes, preserving plus signs. Return the input unchanged if an escape is malformed."""
    return coalesce(try_url_decode(replace(value, lit("+"), lit("%2B"))), value)


def file_name() -> Column:
    """Return the decoded name of a row's input file, which Spark reports percent-encoded."""
    return percent_decode(col("_metadata.file_name"))
