"""Gold layer: daily metrics per place, aggregated from valid hourly readings."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions.keys import SURROGATE_KEY, daily_key
from stratolake.functions.local_days import DEFAULT_CALENDAR, ReportingCalendar
from stratolake.functions.numeric import rounded_mean
from stratolake.functions.timestamps import utc_literal
from stratolake.layers.silver import filter_valid
from stratolake.sources.schemas import PLACE_DAY_KEY

# Daily metric columns, named <statistic>_<measure>.
DAILY_METRICS = (
    "avg_temperature",
    "max_temperature",
    "min_temperature",
    "avg_feels_like",
    "avg_humidity",
    "avg_wind_speed",
    "avg_pressure",
)


def add_daily_key(daily_df: DataFrame) -> DataFrame:
    """Add ``surrogate_key`` as the first column of the daily rows."""
    return daily_df.select(
        daily_key(F.col("city"), F.col("reporting_day")).alias(SURROGATE_KEY), "*"
    )


def aggregate_daily_metrics(
    readings: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Aggregate valid readings to one keyed row per place and ``reporting_day``.

    Readings are filtered upstream, so ``valid_readings`` always equals ``total_readings``.
    ``attributes`` are columns that depend only on the place; they are appended after the metrics.
    """
    daily_df = readings.groupBy(*PLACE_DAY_KEY, *attributes).agg(
        rounded_mean("temperature").alias("avg_temperature"),
        F.round(F.max("temperature"), 2).alias("max_temperature"),
        F.round(F.min("temperature"), 2).alias("min_temperature"),
        rounded_mean("feels_like").alias("avg_feels_like"),
        rounded_mean("humidity").alias("avg_humidity"),
        rounded_mean("wind_speed").alias("avg_wind_speed"),
        rounded_mean("pressure").alias("avg_pressure"),
        F.count("*").alias("total_readings"),
    )
    count_columns = ["total_readings", F.col("total_readings").alias("valid_readings")]
    return add_daily_key(
        daily_df.select(*PLACE_DAY_KEY, *DAILY_METRICS, *count_columns, *attributes)
    )


def to_gold(
    silver: DataFrame,
    run_time: datetime,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Build one gold row per city, country and local reporting day, including null key values."""
    reporting_day = calendar.day_in_city(F.col("timestamp"), F.col("city"))
    daily_df = aggregate_daily_metrics(
        filter_valid(silver).withColumn("reporting_day", reporting_day)
    )
    return daily_df.withColumn("aggregated_at", utc_literal(run_time))
