"""Strictly typed parsing of JSON fields.

``from_json`` coerces numbers to strings and some strings to numbers, and one invalid field can null out a whole array.
VARIANT preserves types but rejects any document with a duplicate key. To avoid both, every string (including keys) is
prefixed with a marker and values are read as raw text: marked values were strings, and all others are raw JSON.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

_STRING_MARKER = "s"
# The optional closing quote and possessive quantifiers keep matching linear-time, even on truncated input.
_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def mark_strings(document: Column | str) -> Column:
    """Prefix every string in a JSON document with the marker that ``parse_typed_value`` expects."""
    return regexp_replace(document, _STRING, f'"{_STRING_MARKER}$1')


def parse_json_object(
    document: Column | str, values: Sequence[str], arrays: Sequence[str]
) -> Column:
    """Parse a JSON object into a struct, with ``values`` fields as raw values and ``arrays`` fields as arrays of them.

    Return null unless the input is exactly one JSON object whose ``arrays`` fields are arrays, null or absent. Spark
    ignores content after the first value, so the input is wrapped in an array and followed by a sentinel object that
    cannot occur in marked text.
    """
    field_types = {
        **dict.fromkeys(values, StringType()),
        **dict.fromkeys(arrays, ArrayType(StringType())),
    }
    item_schema = StructType(
        [
            StructField(_STRING_MARKER + name, data_type)
            for name, data_type in field_types.items()
        ]
    ).add("end", "boolean")
    wrapped = concat(lit('{"items":['), mark_strings(document), lit(',{"end":true}]}'))
    parsed = from_json(
        wrapped,
        StructType().add("items", ArrayType(item_schema)).add("error", "string"),
        _STRICT_OPTIONS,
    )

    def extract_fields(wrapper: Column) -> Column:
        is_valid = wrapper["error"].isNull() & get(wrapper["items"], 1)["end"]
        return when(
            is_valid,
            struct(
                *[
                    get(wrapper["items"], 0)[_STRING_MARKER + name].alias(name)
                    for name in field_types
                ]
            ),
        )

    return _evaluate_once(parsed, extract_fields)


def parse_typed_value(raw: Column, data_type: DataType) -> Column:
    """Parse a raw value as ``data_type``. Return null if it is missing or has a different JSON type.

    Struct fields are validated independently. For duplicate keys, the last value is used.
    """
    if isinstance(data_type, StructType):
        parsed = from_json(
            raw,
            StructType(
                [
                    StructField(_STRING_MARKER + name, StringType())
                    for name in data_type.names
                ]
            ),
        )

        def parse_fields(values: Column) -> Column:
            return struct(
                *[
                    parse_typed_value(
                        values[_STRING_MARKER + f.name], f.dataType
                    ).alias(f.name)
                    for f in data_type
                ]
            )

        return _evaluate_once(parsed, parse_fields)
    if isinstance(data_type, StringType):
        return when(raw.startswith(_STRING_MARKER), substr(raw, lit(2)))
    if isinstance(data_type, BooleanType):
        return when(raw.isin("true", "false"), raw == "true")
    return raw.try_cast(data_type)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return get(transform(array(value), func), 0)
