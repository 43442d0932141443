"""Named queries over the daily archive in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stratolake.climate import extremes, normals, rollups, smoothing
from stratolake.sources.datasets import daily_archive


def period_rollup_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up temperature at five levels, weighting by reading count to avoid a mean of means."""
    return rollups.compute_weighted_rollup(daily_archive(spark, data_dir))


def band_days_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days in each temperature and humidity band per place and month."""
    return rollups.count_days_by_band(daily_archive(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month with the same month a year earlier, using matching days only."""
    return rollups.compare_year_over_year(daily_archive(spark, data_dir))


def rolling_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day and 30-day mean temperatures and the day-over-day change."""
    return smoothing.compute_rolling_means(daily_archive(spark, data_dir))


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially smoothed daily temperature per place."""
    return smoothing.compute_exponential_means(daily_archive(spark, data_dir))


def monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute climate normals per place and calendar month."""
    return normals.compute_monthly_normals(daily_archive(spark, data_dir))


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day with the same time of year in the place's other years."""
    return normals.compute_seasonal_anomalies(daily_archive(spark, data_dir))


def hot_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more days with a maximum at or above the place's 90th percentile."""
    return extremes.find_heatwaves(daily_archive(spark, data_dir))


def record_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a place broke its own record high or low."""
    return extremes.find_record_breaking_days(daily_archive(spark, data_dir))


def hottest_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hottest cities per country and day."""
    return extremes.rank_hottest_cities(daily_archive(spark, data_dir))
