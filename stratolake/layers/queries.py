"""Named queries that run each layer transformation on a data directory without writing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.functions.local_days import DEFAULT_CALENDAR, year_week
from stratolake.functions.rules import quality_columns
from stratolake.functions.timestamps import start_of_day
from stratolake.layers.bi import to_bi
from stratolake.layers.bronze import bronze_key, to_bronze
from stratolake.layers.gold import to_gold, add_daily_key
from stratolake.layers.reports import build_iso_weekly_rollup
from stratolake.layers.silver import deduplicate_hourly, to_silver
from stratolake.sources import datasets
from stratolake.sources.schemas import PLACE_DAY_KEY, READING_COLUMNS

CLOCK = start_of_day(datasets.RAW_DATE)


def reading_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported row's bronze key, for tracing a stored reading back to its source id."""
    return datasets.raw_readings(spark, data_dir).select(
        "id", "city", "timestamp", bronze_key()
    )


def daily_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold key of each row in the daily archive."""
    return add_daily_key(datasets.daily_archive(spark, data_dir).select(*PLACE_DAY_KEY))


def quality_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's data quality flag and note, along with the validated measures."""
    readings = datasets.raw_readings(spark, data_dir)
    measures_df = readings.select(
        "id", "city", "timestamp", "temperature", "humidity", "wind_speed"
    )
    return measures_df.withColumns(quality_columns())


def hourly_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first reading per city and UTC hour."""
    return deduplicate_hourly(
        datasets.raw_readings(spark, data_dir).select(*READING_COLUMNS)
    )


def local_reporting_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's time zone, local time, reporting day and week for report drill-down."""
    timestamp = F.col("timestamp")
    city = F.col("city")
    return (
        datasets.raw_readings(spark, data_dir)
        .select("id", city, timestamp, DEFAULT_CALENDAR.zone(city).alias("city_tz"))
        .withColumn("local_ts", DEFAULT_CALENDAR.time_in_city(timestamp, city))
        .withColumn("reporting_day", DEFAULT_CALENDAR.day_of(F.col("local_ts")))
        .withColumn("year_week", year_week(F.col("reporting_day")))
    )


def gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics directly from a raw export in a single query plan."""
    bronze = to_bronze(datasets.raw_readings(spark, data_dir), CLOCK)
    return to_gold(to_silver(bronze, CLOCK), CLOCK)


def bi_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard rows directly from a raw export in a single query plan."""
    return to_bi(gold_daily(spark, data_dir), CLOCK)


def weekly_rollup_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily archive by ISO year and week."""
    return build_iso_weekly_rollup(datasets.daily_archive(spark, data_dir))
