"""Readers for the exports, archive and lookup tables that the named queries use.

Each table is one Parquet file or directory named ``<name>.parquet`` in the data directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.sources import schemas
from stratolake.sources.snapshots import union_exports

# Run dates for the exports that have no run_date column.
RAW_DATE = date(2025, 1, 6)
NEXT_DATE = date(2025, 1, 7)
RESHAPED_DATE = date(2025, 1, 13)


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the initial full export."""
    return spark.read.schema(schemas.READINGS_SCHEMA).parquet(
        f"{data_dir}/raw_readings.parquet"
    )


def next_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the next day's export of new, late-arriving, resent and corrected readings."""
    return spark.read.schema(schemas.READINGS_SCHEMA).parquet(
        f"{data_dir}/next_readings.parquet"
    )


def backlog_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the backlog of later exports, each identified by ``run_date``."""
    return spark.read.schema(schemas.DATED_READINGS_SCHEMA).parquet(
        f"{data_dir}/backlog_readings.parquet"
    )


def all_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the initial, next-day and backlog exports, in that order, with ``union_exports``."""
    return union_exports(
        raw_readings(spark, data_dir).withColumn("run_date", F.lit(RAW_DATE)),
        next_readings(spark, data_dir).withColumn("run_date", F.lit(NEXT_DATE)),
        backlog_readings(spark, data_dir),
    )


def reshaped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export made after a source schema change, inferring the schema from its files."""
    return spark.read.parquet(f"{data_dir}/reshaped_readings.parquet")


def daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily aggregates of earlier years, one row per place and reporting day."""
    return spark.read.schema(schemas.DAILY_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/daily_archive.parquet"
    )


def city_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the known places with their time zones and coordinates, one row per ``city_id``."""
    return spark.read.schema(schemas.CITY_REGISTER_SCHEMA).parquet(
        f"{data_dir}/city_register.parquet"
    )


def quality_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the range rules maintained by the data team, one row per ``rule_id``."""
    return spark.read.schema(schemas.QUALITY_LIMITS_SCHEMA).parquet(
        f"{data_dir}/quality_limits.parquet"
    )
