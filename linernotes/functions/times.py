"""Timestamp arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from linernotes.functions.numbers import integer_divide


def microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def from_microseconds(epoch_micros: int | None) -> Column:
    """Build a timestamp literal, avoiding the local time zone conversion applied to a Python datetime."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("bigint"))


def shift_timestamp(timestamp: Column, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp. Adding an interval would use local calendar days instead."""
    return F.timestamp_micros(F.unix_micros(timestamp) + microseconds(duration))


def period_number(timestamp: Column, period: timedelta) -> Column:
    """Return the number of periods since the Unix epoch, rounded down. Negative before the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return integer_divide(
        epoch_micros - F.pmod(epoch_micros, F.lit(microseconds(period))),
        microseconds(period),
    )


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        period_number(timestamp, timedelta(days=1)).cast("int")
    )


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    day = utc_date(timestamp)
    return F.date_sub(day, F.weekday(day))
