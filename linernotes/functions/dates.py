"""Parsing for release dates, which may be partial or invalid and are therefore never stored as `DateType`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linernotes.functions.text import WHITE_SPACE_PATTERN, first_match

ONLY_DIGITS = rf"\A{WHITE_SPACE_PATTERN}*+([0-9]++){WHITE_SPACE_PATTERN}*+\z"


def extract_date_part(date: Column, index: int) -> Column:
    """Return the raw year (0), month (1) or day (2) of a dash-separated date, or null if that part is missing."""
    return F.get(F.split(date, "-"), index)


def date_numbers(date: Column) -> Column:
    """Parse each trimmed date part as a smallint. Parts that are not all digits or that overflow become null."""
    return F.transform(
        F.split(date, "-"),
        lambda part: first_match(part, ONLY_DIGITS).try_cast("smallint"),
    )


def decade(year: Column) -> Column:
    """Round a year down to a multiple of ten."""
    return (year - F.pmod(year, F.lit(10))).cast("int")
