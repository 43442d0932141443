"""Row filters for merges and for per-place time series analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions.numeric import is_finite
from stratolake.functions.rules import (
    PLAUSIBLE_RANGES,
    UNUSUAL_TEMPERATURE,
    is_within_limits,
)
from stratolake.sources.days import Days, is_on_days
from stratolake.sources.schemas import PLACE_KEY, PLACE_DAY_KEY


def select_rows_to_merge(df: DataFrame, column: str, days: Days) -> DataFrame:
    """Select the rows on ``days``, plus rows with a null key, which every merge appends."""
    return df.filter(is_on_days(column, days | {None}) | F.isnull("city"))


def filter_keyed_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null city and timestamp. A null country is a valid key value."""
    return readings.filter("city is not null and timestamp is not null")


def select_trusted_temperatures(readings: DataFrame) -> DataFrame:
    """Select id, place, timestamp and temperature of keyed readings within the temperature limits."""
    trusted_df = filter_keyed_readings(readings).filter(
        is_within_limits(UNUSUAL_TEMPERATURE)
    )
    return trusted_df.select("id", *PLACE_KEY, "timestamp", "temperature")


def filter_keyed_days(daily_df: DataFrame) -> DataFrame:
    """Keep daily rows with a non-null city and reporting day."""
    return daily_df.filter("city is not null and reporting_day is not null")


def select_daily_series(daily_df: DataFrame, *measures: str) -> DataFrame:
    """Select place, day and ``measures`` from the keyed daily rows where every measure is finite.

    Daily tables hold one row per place and day. A place therefore has at most 366 rows a year,
    however many readings it sent, so a window partitioned by place is safe at any scale.
    """
    series_df = filter_keyed_days(daily_df).select(*PLACE_DAY_KEY, *measures)
    for measure in measures:
        series_df = series_df.filter(is_finite(F.col(measure)))
    return series_df


def filter_plausible_days(daily_df: DataFrame) -> DataFrame:
    """Keep daily rows with a physically plausible mean temperature; others would distort a fit."""
    return daily_df.filter(
        F.col("avg_temperature").between(*PLAUSIBLE_RANGES["temperature"])
    )
