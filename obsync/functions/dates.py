"""Wall-clock date and time expressions, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    nullif,
    regexp_extract,
    substring,
    to_date,
    trunc,
    when,
)

from obsync.functions.values import quoted

_TIME_WITH_OFFSET = r"^.{10}T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))\z"


def parse_date_prefix(col_name: str) -> Column:
    """Parse a string's leading YYYY-MM-DD, ignoring any time or offset. Return null if the date is invalid."""
    col_sql = quoted(col_name)
    # The cast would also accept '2024-3-1'. Checking three characters rejects that at half the cost of a regex.
    # Dates are ASCII, so index by byte to avoid scanning for character offsets from the start of the string.
    fifth, eighth, tenth = (
        f"substr(binary({col_sql}), {position}, 1)" for position in (5, 8, 10)
    )
    has_dashes = f"{fifth} = binary('-') AND {eighth} = binary('-')"
    is_padded = f"{has_dashes} AND {tenth} >= binary('0') AND {tenth} <= binary('9')"
    date_sql = f"try_cast(string(substr(binary({col_sql}), 1, 10)) AS DATE)"
    return expr(f"if({is_padded} AND {col_sql} >= '0001', {date_sql}, NULL)")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Passing a datetime to ``lit`` would apply the system time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def month_start(date_col: str | Column) -> Column:
    return trunc(date_col, "month")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would apply the session time zone and its DST gaps."""
    return to_date(timestamp_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp_col)
    )


def extract_utc_offset(timestamp_col: str) -> Column:
    """Extract the trailing 'Z', '+HH:MM' or '-HH:MM' from a full ISO timestamp. Return null for other formats."""
    return nullif(regexp_extract(timestamp_col, _TIME_WITH_OFFSET, 1), lit(""))


def utc_day_shift(timestamp_col: str, offset_col: str) -> Column:
    """Return an ISO timestamp's date shift in UTC (-1, 0 or 1 days), given its offset from ``extract_utc_offset``."""
    sign = when(col(offset_col).startswith("-"), -1).otherwise(1)
    utc_minute = _minute_of_day(timestamp_col, 12) - sign * _minute_of_day(
        offset_col, 2
    )
    return when(col(offset_col) != "Z", floor(utc_minute / (24 * 60))).otherwise(0)


def _minute_of_day(col_name: str, position: int) -> Column:
    return substring(col_name, position, 2).try_cast("int") * 60 + substring(
        col_name, position + 3, 2
    ).try_cast("int")


def day_span(min_alias: str = "first_day", max_alias: str = "last_day") -> list[Column]:
    """Return aggregate expressions for the earliest and latest ``obs_day``."""
    return [F.min("obs_day").alias(min_alias), F.max("obs_day").alias(max_alias)]


def load_lag_days() -> Column:
    """Return the number of calendar days from a row's ``obs_day`` to its load date."""
    return datediff(to_date("loaded_at"), "obs_day")
