"""Consistent null normalisation and rounding for both sides of a comparison.

The functions take column names. Each builds a single SQL expression, which keeps plan construction fast even with
dozens of cleaned columns.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, rint, when

# Decimal places used when comparing and sending numbers.
DECIMALS = 5

# Blank markers that represent a missing flag or name.
BLANK_TEXTS = ("", "nan", "None")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote a string as a SQL literal. Dollar signs are escaped to prevent Spark's ``${...}`` variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def number(name: str) -> Column:
    """Replace NaN with null. Apply this before any comparison, since Spark orders NaN above all other values."""
    return expr(f"nanvl({quoted(name)}, NULL)")


def finite(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"if(abs({quoted(name)}) < double('Infinity'), {quoted(name)}, NULL)")


def is_plausible_temperature(name: str) -> Column:
    """Check that a Celsius temperature is in a plausible range, rejecting NaN and sensor fault codes."""
    return col(name).between(-60, 60)


def rounded(name: str, decimals: int = DECIMALS) -> Column:
    """Round to ``decimals`` places by scaling the double, rounding half to even and scaling back. NaN becomes null.

    ``round`` and ``bround`` use the decimal representation instead and disagree with values stored in the service.
    """
    return expr(f"rint(nanvl({quoted(name)}, NULL) * 1e{decimals}D) / 1e{decimals}D")


def text(name: str) -> Column:
    """Replace blank markers with null."""
    return expr(f"if({quoted(name)} IN {BLANK_TEXTS}, NULL, {quoted(name)})")


def text_or_empty(name: str) -> Column:
    """Replace null and blank markers with '', which the service expects for missing strings."""
    return expr(f"if({quoted(name)} NOT IN {BLANK_TEXTS}, {quoted(name)}, '')")


def text_array(values: Iterable[str]) -> Column:
    """Build a string array literal in one call to Spark. ``lit`` would make one call per element."""
    return expr(f"cast(array({', '.join(map(literal, values))}) AS array<string>)")


def whole_number_text(name: str) -> Column:
    """Format a whole number as a string (12.0 becomes '12'). Return null unless it is a signed 64-bit integer value."""
    value = col(name)
    is_int64 = (value == rint(value)) & (value >= -(2.0**63)) & (value < 2.0**63)
    return when(is_int64, value.try_cast("bigint").cast("string"))


def measure_name(name: str = "param") -> Column:
    """Convert a logger parameter to a snake_case column name, e.g. 'Water Level' to 'water_level'."""
    return expr(f"replace(lower({quoted(name)}), ' ', '_')")
