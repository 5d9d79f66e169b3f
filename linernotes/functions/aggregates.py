"""Aggregate expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_count() -> Column:
    return F.count(F.lit(1))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def mean(column: str) -> Column:
    """Return the arithmetic mean of any numeric column as a double."""
    return F.avg(F.col(column).cast("double"))


def has_multiple_values(column: str) -> Column:
    """Check whether a column has more than one distinct value, counting null as a value."""
    partly_null = F.count(column).between(1, row_count() - 1)
    return partly_null | ~F.min(column).eqNullSafe(F.max(column))


def set_fingerprint(column: Column | str) -> Column:
    """Aggregate distinct values into an order-independent fingerprint string: a 128-bit hash and the set size.

    This allows sets of any size to be compared without collecting them. The input must already be deduplicated.
    """
    hash_parts = [F.hex(F.bit_xor(F.xxhash64(F.lit(seed), column))) for seed in (1, 2)]
    return F.concat_ws("-", *hash_parts, row_count())
