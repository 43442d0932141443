"""Arithmetic on ``timestamp_ntz`` columns that hold UTC values.

``date_trunc``, ``date_format`` and ``unix_micros`` interpret a ``timestamp_ntz`` in the session
time zone, which shifts any time that falls in that zone's daylight-saving gap. These expressions
avoid that implicit conversion.
"""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)
SECOND = timedelta(seconds=1)
MICROSECOND = timedelta(microseconds=1)
EPOCH = datetime(1970, 1, 1)


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day``."""
    return datetime.combine(day, time.min)


def utc_literal(value: datetime) -> Column:
    """Create a UTC ``timestamp_ntz`` literal. A naive ``value`` is assumed to be in UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def instant_to_utc(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``."""
    return utc_literal(EPOCH) + F.unix_micros(instant) * F.lit(MICROSECOND)


def to_epoch_seconds(timestamp: Column) -> Column:
    """Return the seconds from the Unix epoch to ``timestamp``, rounded down."""
    # The cast truncates towards zero, so measure from datetime.min to keep the interval non-negative.
    return (timestamp - utc_literal(datetime.min)).cast("long") - (
        EPOCH - datetime.min
    ) // SECOND


def day_number(date_or_timestamp: Column) -> Column:
    """Return the days from the Unix epoch to a date, or to the date of a timestamp."""
    return F.unix_date(date_or_timestamp.cast("date"))


def to_epoch_hours(timestamp: Column) -> Column:
    """Return the hours from the Unix epoch to ``timestamp``, rounded down."""
    return day_number(timestamp).cast("long") * 24 + F.hour(timestamp)


def from_epoch_hours(epoch_hours: Column) -> Column:
    """Convert a ``to_epoch_hours`` value to the timestamp at the start of that hour."""
    return utc_literal(EPOCH) + epoch_hours * F.lit(HOUR)


def start_of_month(date_or_timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_or_timestamp.cast("date"), "month")


def whole_units_between(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole ``unit`` intervals between ``start`` and ``end``."""
    return F.call_function("div", end - start, F.lit(unit))


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours between ``start`` and ``end``."""
    return whole_units_between(start, end, MICROSECOND) / (HOUR // MICROSECOND)
