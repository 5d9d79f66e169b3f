"""Lenient number parsing: read a cell's numeric prefix and ignore the rest.

Nearly all cells are plain numbers, which a cast parses three times faster than a regex. The cast is used as a fast
path, but only where it is guaranteed to agree with the regex, because it also accepts control characters, `inf`
and hexadecimal notation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linernotes.functions.text import WHITE_SPACE_PATTERN, first_match

LEADING_INTEGER = rf"\A{WHITE_SPACE_PATTERN}*+([+-]?[0-9]++)"
LEADING_NUMBER = rf"\A{WHITE_SPACE_PATTERN}*+([+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|Infinity))"

# Danceability label thresholds. The Medium range includes both bounds.
MEDIUM_FROM = 0.5
HIGH_ABOVE = 0.6
DANCEABILITY_LABELS = ("Low", "Medium", "High")


def _starts_with_digits(text: Column) -> Column:
    # ":" follows "9" in ASCII order.
    return text.between("0", ":") | text.between("-0", "-:")


def leading_integer(text: Column, as_type: str = "bigint") -> Column:
    """Parse the leading integer ('12.9' -> 12, '1e3' -> 1). Return null if it is missing or overflows `as_type`."""
    fast_path = F.when(
        _starts_with_digits(text), F.substring_index(text, ".", 1).try_cast("int")
    )
    return F.coalesce(
        fast_path.cast(as_type), first_match(text, LEADING_INTEGER).try_cast(as_type)
    )


def leading_number(text: Column) -> Column:
    """Parse the leading number ('-5.5 dB' -> -5.5, '6e-1' -> 0.6). May be infinite; null (never NaN) if missing."""
    fast_path = F.when(
        _starts_with_digits(text) & ~text.contains("x") & ~text.contains("X"),
        text.try_cast("double"),
    )
    return F.coalesce(fast_path, first_match(text, LEADING_NUMBER).cast("double"))


def finite_or_null(number: Column) -> Column:
    """Return the number if it is finite, otherwise null."""
    return F.when(F.abs(number) < float("inf"), number)


def clip(number: Column, low: float, high: float) -> Column:
    """Cast the number to a double and clip it to the range [low, high]."""
    return F.least(
        F.greatest(number.cast("double"), F.lit(float(low))), F.lit(float(high))
    )


def danceability_label(score: Column) -> Column:
    """Label a danceability score as High, Medium or Low. A null score maps to Low."""
    low, medium, high = DANCEABILITY_LABELS
    return (
        F.when(score > HIGH_ABOVE, high)
        .when(score >= MEDIUM_FROM, medium)
        .otherwise(low)
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the precision loss of floating-point division."""
    return F.call_function("div", dividend, F.lit(divisor))
