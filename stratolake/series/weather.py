"""Weather patterns per place: diurnal profiles, wind roses, dominant categories and episodes."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratolake.functions.local_days import DEFAULT_CALENDAR, ReportingCalendar
from stratolake.functions.numeric import is_finite
from stratolake.functions.text import clean_category
from stratolake.functions.timestamps import HOUR
from stratolake.layers.silver import filter_valid
from stratolake.operators.ranking import deduplicate
from stratolake.operators.sequences import find_runs
from stratolake.sources.schemas import PLACE_KEY, PLACE_DAY_KEY
from stratolake.sources.selections import filter_keyed_readings

COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def compute_diurnal_profile(
    silver: DataFrame, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Aggregate temperature and humidity by place, local month and local hour across all years."""
    wall_time = calendar.time_in_city(F.col("timestamp"), F.col("city"))
    return (
        filter_keyed_readings(filter_valid(silver))
        .withColumn("wall_time", wall_time)
        .groupBy(
            *PLACE_KEY,
            F.month(F.col("wall_time").cast("date")).alias("local_month"),
            F.hour("wall_time").alias("local_hour"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.avg("temperature").alias("mean_temperature"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.avg("humidity").alias("mean_humidity"),
        )
    )


def compute_wind_rose(readings: DataFrame, calm_threshold: float = 0.5) -> DataFrame:
    """Compute wind frequency and speed per place and compass sector, with a ``calm`` bucket."""
    speed = F.col("wind_speed")
    direction = F.col("wind_direction")
    sector_width = 360 / len(COMPASS_SECTORS)
    sector = F.when(speed < calm_threshold, "calm").when(
        ~direction.between(0, 360), None
    )
    for index, name in enumerate((*COMPASS_SECTORS, COMPASS_SECTORS[0])):
        sector = sector.when(direction < (index + 0.5) * sector_width, name)

    wind_readings = (
        readings.filter(F.isnotnull("city") & is_finite(speed) & (speed >= 0))
        .select("id", *PLACE_KEY, "wind_speed", sector.alias("sector"))
        .filter(F.isnotnull("sector"))
    )
    reading_count = F.count("*")
    return (
        deduplicate(wind_readings)
        .groupBy(*PLACE_KEY, "sector")
        .agg(
            reading_count.alias("readings"),
            (
                reading_count
                / F.sum(reading_count).over(Window.partitionBy(*PLACE_KEY))
            ).alias("share"),
            F.avg(speed).alias("mean_speed"),
            F.max(speed).alias("max_speed"),
        )
    )


def find_dominant_categories(
    silver: DataFrame, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the category with the most hours per place and reporting day.

    Ties are broken by earliest occurrence.
    """
    hours_per_category = (
        _categorize_readings(filter_valid(silver))
        .withColumn(
            "reporting_day", calendar.day_in_city(F.col("timestamp"), F.col("city"))
        )
        .groupBy(*PLACE_DAY_KEY, "category")
        .agg(F.count("*").alias("hours"), F.min("timestamp").alias("first_seen"))
    )
    return hours_per_category.groupBy(*PLACE_DAY_KEY).agg(
        F.min_by("category", F.struct(-F.col("hours"), "first_seen")).alias(
            "dominant_category"
        ),
        F.max("hours").alias("dominant_hours"),
        F.sum("hours").alias("observed_hours"),
        F.count("*").alias("category_count"),
    )


def find_episodes(readings: DataFrame, max_gap: timedelta = 4 * HOUR) -> DataFrame:
    """Return contiguous runs of one category, plus the next category if within ``max_gap``."""
    next_is_contiguous = F.col("next.run_start") <= F.col("run_end") + F.lit(max_gap)
    return find_runs(
        _categorize_readings(readings), PLACE_KEY, "category", max_gap
    ).select(
        "first_id",
        *PLACE_KEY,
        "category",
        F.col("run_start").alias("episode_start"),
        F.col("run_end").alias("episode_end"),
        F.col("length").alias("readings"),
        F.when(next_is_contiguous, F.col("next.category")).alias("next_category"),
    )


def _categorize_readings(readings: DataFrame) -> DataFrame:
    category = clean_category(F.col("weather_category"))
    return (
        filter_keyed_readings(readings)
        .withColumn("category", category)
        .filter("category is not null")
    )
