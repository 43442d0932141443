"""Named queries that train and apply the models on a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stratolake.models import climates, forecast, imputation, seasons
from stratolake.sources.datasets import daily_archive, raw_readings

# Data on or after these cutoffs is held out of training.
FORECAST_TEST_FROM = date(2023, 1, 1)
CATEGORY_TEST_FROM = datetime(2024, 10, 1)


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily mean temperature for the held-out year and log the forecast error."""
    forecasts = forecast.forecast_next_day(
        daily_archive(spark, data_dir), FORECAST_TEST_FROM
    )
    forecast.evaluate_forecasts(forecasts)
    return forecasts


def weather_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for held-out and uncategorized readings and log the accuracy."""
    predictions = imputation.impute_categories(
        raw_readings(spark, data_dir), CATEGORY_TEST_FROM
    )
    imputation.evaluate_category_accuracy(predictions)
    return predictions


def feels_like_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the feels-like temperature for readings where it is missing."""
    return imputation.impute_feels_like(raw_readings(spark, data_dir))


def seasonal_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each place's base temperature, trend and seasonal amplitude."""
    return seasons.fit_seasonal_trends(daily_archive(spark, data_dir))


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster places into five climate types."""
    return climates.cluster_climates(daily_archive(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with an unlikely combination of temperature, humidity, wind and pressure."""
    return climates.detect_anomalous_days(daily_archive(spark, data_dir))
