"""Clean multiple columns at once based on their data types."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame

from obsync.functions.values import DECIMALS, number, rounded, text, text_or_empty


def nan_to_null(rows: DataFrame) -> DataFrame:
    return _transform_by_type(rows, rows.columns, double=number)


def blank_to_null(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    return _transform_by_type(rows, columns, string=text)


def missing_to_empty(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace missing strings with '', the representation sent to the service."""
    return _transform_by_type(rows, columns, string=text_or_empty)


def normalise_for_comparison(
    rows: DataFrame, columns: Iterable[str], decimals: int = DECIMALS
) -> DataFrame:
    """Round numbers and convert all missing values to null so incoming and stored rows can be compared."""
    return _transform_by_type(
        rows, columns, double=partial(rounded, decimals=decimals), string=text
    )


def _transform_by_type(
    rows: DataFrame, columns: Iterable[str], **transforms: Callable[[str], Column]
) -> DataFrame:
    dtypes = dict(rows.dtypes)
    return rows.withColumns(
        {
            name: transforms[dtypes[name]](name)
            for name in columns
            if dtypes[name] in transforms
        }
    )
