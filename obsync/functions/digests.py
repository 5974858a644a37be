"""Digests for checking row equality without a direct comparison.

The hashes are 64-bit and non-cryptographic: they detect accidental changes but do not resist crafted collisions.
"""

from collections.abc import Container, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from obsync.functions.values import BLANK_TEXTS, quoted


def row_digest(columns: Iterable[str], texts: Container[str] = ()) -> Column:
    """Compute a position-sensitive row hash, treating -0.0 as 0.0 and blank markers in ``texts`` columns as null."""
    values = [
        (
            f"if({quoted(c)} IN {BLANK_TEXTS}, NULL, {quoted(c)})"
            if c in texts
            else quoted(c)
        )
        for c in columns
    ]
    # Spark's hash skips nulls, so include null flags to detect a value moving to an adjacent null column.
    return expr(
        f"xxhash64({', '.join(f'isnull({value}), {value}' for value in values)})"
    )


def multiset_digest(digest: Column | str) -> Column:
    """Sum digests into an order-independent checksum that counts duplicates. Partial results can be re-aggregated."""
    return F.sum(
        (col(digest) if isinstance(digest, str) else digest).cast("decimal(38)")
    )
