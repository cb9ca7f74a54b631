"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _floor_to_unit(micros: Column, unit: int) -> Column:
    return micros - F.pmod(micros, F.lit(unit))


def _floor_divide(micros: Column, unit: int) -> Column:
    return F.call_function("div", _floor_to_unit(micros, unit), F.lit(unit))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date. Apply ``dayofmonth``, ``month`` or ``year`` to the result to extract its parts."""
    return F.date_from_unix_date(
        _floor_divide(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_month_start(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(_floor_divide(F.unix_micros(timestamp), MICROS_PER_HOUR), F.lit(24))


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_floor_to_unit(F.unix_micros(timestamp), MICROS_PER_HOUR))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Count complete 24-hour periods. From 23:00 to 01:00 the next day is 0, whereas ``datediff`` returns 1."""
    return _floor_divide(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_DAY)
