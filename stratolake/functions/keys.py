"""Surrogate keys: the MD5 hex digest of a city and a timestamp or date, joined by ``|``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SURROGATE_KEY = "surrogate_key"


def reading_key(city: Column, timestamp: Column) -> Column:
    """Return the surrogate key for a reading, or null if the city or timestamp is null.

    The timestamp is formatted as ``yyyy-MM-dd HH:mm:ss``. A decimal point and exactly six digits
    are appended only if the fractional seconds are non-zero.
    """
    timestamp_str = timestamp.cast("string")
    dot_position = F.instr(timestamp_str, ".")
    return _hash_city_key(
        city,
        F.when(
            dot_position > 0, F.rpad(timestamp_str, dot_position + 6, "0")
        ).otherwise(timestamp_str),
    )


def daily_key(city: Column, day: Column) -> Column:
    """Return the surrogate key for a city and day, or null if either is null. Excludes country."""
    return _hash_city_key(city, day.cast("string"))


def _hash_city_key(city: Column, time_str: Column) -> Column:
    return F.md5(F.concat(city, F.lit("|"), time_str))
