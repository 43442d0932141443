"""Trailing-window statistics and as-of comparisons for each reading."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions.rules import is_plausible
from stratolake.functions.timestamps import HOUR
from stratolake.operators.lookback import with_asof_row, with_trailing_24h_stats
from stratolake.sources.schemas import PLACE_KEY
from stratolake.sources.selections import (
    filter_keyed_readings,
    select_trusted_temperatures,
)


def compute_trailing_temperatures(readings: DataFrame) -> DataFrame:
    """Compute the place's trailing 24-hour min, max and mean temperature at each reading."""
    temperatures = select_trusted_temperatures(readings)
    return with_trailing_24h_stats(temperatures, PLACE_KEY, "temperature").select(
        *temperatures.columns,
        F.col("trailing.count").alias("readings_24h"),
        *(
            F.col(f"trailing.{stat}").alias(f"{stat}_24h")
            for stat in ("min", "max", "mean")
        ),
    )


def compute_pressure_changes(
    readings: DataFrame, min_age: timedelta = 3 * HOUR, max_age: timedelta = 4 * HOUR
) -> DataFrame:
    """Compute the pressure change since the latest reading ``min_age`` to ``max_age`` earlier."""
    pressures = (
        filter_keyed_readings(readings)
        .filter(is_plausible("pressure"))
        .select("id", *PLACE_KEY, "timestamp", "pressure")
    )
    return with_asof_row(pressures, PLACE_KEY, min_age, max_age).selectExpr(
        *pressures.columns,
        "earlier.id as earlier_id",
        "round(pressure - earlier.pressure, 2) as pressure_change",
    )
