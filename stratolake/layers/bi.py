"""BI layer: the gold table plus derived columns for filtering and colouring dashboard charts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions.bands import HUMIDITY_BANDS, TEMPERATURE_BANDS, Bands
from stratolake.functions.timestamps import utc_literal


def to_bi(
    gold: DataFrame,
    run_time: datetime,
    temperature_bands: Bands = TEMPERATURE_BANDS,
    humidity_bands: Bands = HUMIDITY_BANDS,
) -> DataFrame:
    """Add temperature range, temperature and humidity bands, and freshness as of ``run_time``."""
    now = utc_literal(run_time)
    return gold.select(
        "*",
        F.expr("round(max_temperature - min_temperature, 2)").alias(
            "temperature_range"
        ),
        temperature_bands.label().alias("temperature_band"),
        humidity_bands.label().alias("humidity_band"),
        F.datediff(now.cast("date"), "reporting_day").alias("data_freshness_days"),
        now.alias("created_at"),
    )
