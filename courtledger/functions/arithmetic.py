"""Exact arithmetic on integers that avoids floating-point error and time zone dependence."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    count,
    lit,
    pmod,
    timestamp_seconds,
    try_divide,
    unix_micros,
)

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_HOUR = 3600


def _floor_div(value: Column, divisor: int) -> Column:
    return call_function("div", value - pmod(value, divisor), lit(divisor))


def mean_to_tenths(value: Column) -> Column:
    """Aggregate integers to their exact mean, rounded half to even to one decimal place."""
    mean = try_divide(F.sum(value).cast("decimal(20, 0)"), count(value))
    return bround(mean, 1).cast("double")


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate `timestamp` to the start of its UTC hour, regardless of the session time zone."""
    hours = _floor_div(unix_micros(timestamp), _SECONDS_PER_HOUR * _MICROS_PER_SECOND)
    return timestamp_seconds(hours * _SECONDS_PER_HOUR)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from `start` to `end`, rounded toward negative infinity."""
    return _floor_div(unix_micros(end) - unix_micros(start), _MICROS_PER_SECOND)
