"""Helpers for column expressions that process full document text in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Catalyst inlines an expression wherever it is used and re-evaluates it for every element inside a lambda,
    which is quadratic in the text length. Binding the value to a lambda argument avoids both problems.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def split_lines(text: Column) -> Column:
    """Split text into lines. Null or empty text yields a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")
