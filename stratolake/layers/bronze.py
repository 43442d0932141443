"""Bronze layer: all ingested readings in a fixed schema, keyed by city and timestamp."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratolake.functions.keys import SURROGATE_KEY, reading_key
from stratolake.functions.timestamps import utc_literal
from stratolake.sources.schemas import READING_COLUMNS

# Identifies the collector whose exports are ingested.
SOURCE_SYSTEM = "weather_api_sql"


def bronze_key() -> Column:
    """Return the ``surrogate_key`` column for a reading."""
    return reading_key(F.col("city"), F.col("timestamp")).alias(SURROGATE_KEY)


def to_bronze(
    readings: DataFrame, run_time: datetime, source_system: str = SOURCE_SYSTEM
) -> DataFrame:
    """Map readings to bronze rows, keeping duplicates and dropping the source id and extra columns."""
    return readings.select(
        bronze_key(),
        *READING_COLUMNS,
        utc_literal(run_time).alias("ingested_at"),
        F.lit(source_system).alias("source_system"),
    )
