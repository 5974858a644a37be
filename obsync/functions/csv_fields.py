"""Field parsing for CSV lines whose column order varies by file.

Spark's CSV reader applies one column order to a whole scan and does not report where or why a record failed to parse.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# Null markers written by spreadsheets and DataFrame libraries.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# An opening quote is only recognised at the start of a field. Possessive quantifiers prevent backtracking on long lines.
_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"'
_FIELD = rf'(?:{_QUOTED}|(?!"))[^,]*+'
# Matches a field in a string that may contain multiple records separated by unquoted carriage returns.
_RECORD_FIELD = rf'(?:{_QUOTED}|(?!"))[^,\r]*+'
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if a quote is unterminated."""
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), fields
    )


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field."""
    text = concat(lit('"'), line) if starts_in_quotes else line
    return ~text.rlike(rf"\A{_RECORD_FIELD}(?:[,\r]{_RECORD_FIELD})*+\z")


def split_records(text: Column) -> Column:
    """Split a string into records on unquoted carriage returns. All quoted fields must be terminated."""
    records = regexp_extract_all(
        concat(lit("\r"), text), lit(rf"\r({_RECORD_FIELD}(?:,{_RECORD_FIELD})*+)"), 1
    )
    return when(text.contains("\r"), records).otherwise(array(text))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Text after the closing quote is preserved."""
    unescaped = replace(regexp_extract(field, rf"\A{_QUOTED}", 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'),
        concat(unescaped, regexp_replace(field, rf"\A{_QUOTED}", "")),
    ).otherwise(field)


def nullify_markers(field: Column) -> Column:
    return when(~field.isin(*NULL_MARKERS), field)


def parse_decimal(field: Column) -> Column:
    """Parse a plain decimal as a double, or return null. A cast alone would accept ' 1', '1d' and 'inf'."""
    return when(field.rlike(_DECIMAL), field.try_cast("double"))
