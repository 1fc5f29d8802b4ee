"""UTC date and time helpers, computed from epoch time to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    trunc,
    unix_micros,
)

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(_period_number(timestamp, _SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(_period_number(timestamp, _SECONDS_PER_HOUR), lit(24)).cast("int")


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_SECOND


def _period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    epoch_micros = unix_micros(timestamp)
    period_micros = lit(period_seconds * _MICROS_PER_SECOND)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )
