"""Named time-series queries that run against the full export in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stratolake.functions.timestamps import start_of_day
from stratolake.layers.silver import deduplicate_and_flag
from stratolake.series import completeness, resampling, trends, weather
from stratolake.sources.datasets import RAW_DATE, raw_readings


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reporting gaps longer than six hours, including those still open on the run date."""
    return completeness.detect_outages(
        raw_readings(spark, data_dir), start_of_day(RAW_DATE)
    )


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly coverage per city and reporting day, including days without readings."""
    return completeness.coverage(raw_readings(spark, data_dir))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an hourly temperature series per city, with short gaps interpolated."""
    return resampling.interpolate_hourly_gaps(
        deduplicate_and_flag(raw_readings(spark, data_dir))
    )


def time_weighted_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-weighted daily mean temperature, without hourly deduplication."""
    return resampling.compute_time_weighted_means(raw_readings(spark, data_dir))


def trailing_day_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 24-hour min, max and mean temperature at each reading."""
    return trends.compute_trailing_temperatures(raw_readings(spark, data_dir))


def pressure_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-hour pressure change at each reading."""
    return trends.compute_pressure_changes(raw_readings(spark, data_dir))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature and humidity statistics per place, local month and local hour."""
    return weather.compute_diurnal_profile(
        deduplicate_and_flag(raw_readings(spark, data_dir))
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wind frequency and speed per place and compass sector."""
    return weather.compute_wind_rose(raw_readings(spark, data_dir))


def daily_dominant_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent weather category per place and reporting day."""
    return weather.find_dominant_categories(
        deduplicate_and_flag(raw_readings(spark, data_dir))
    )


def weather_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive readings with the same weather category into episodes."""
    return weather.find_episodes(raw_readings(spark, data_dir))
