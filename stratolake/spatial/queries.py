"""Named queries that use the city register in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stratolake.layers.silver import deduplicate_and_flag
from stratolake.sources.datasets import city_register, daily_archive, raw_readings
from stratolake.spatial.comparison import find_spatial_outliers, estimate_missing_days
from stratolake.spatial.heat_events import detect_heat_events
from stratolake.spatial.homogenisation import (
    homogenise,
    detect_level_shifts,
    compute_neighbour_differences,
)
from stratolake.spatial.patterns import compute_anomaly_patterns
from stratolake.spatial.register import find_nearest_neighbours
from stratolake.spatial.upkeep import find_register_faults
from stratolake.spatial.zones import aggregate_daily_by_register_zone, propose_zones


def register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return faulty register entries and unregistered places, with affected reading counts."""
    return find_register_faults(
        city_register(spark, data_dir), raw_readings(spark, data_dir)
    )


def nearest_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered place's five nearest neighbours within 500 km."""
    return find_nearest_neighbours(city_register(spark, data_dir))


def zone_fill_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose time zones for registered places that are missing one."""
    return propose_zones(city_register(spark, data_dir))


def gold_by_zone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily metrics using each place's time zone from the register."""
    silver = deduplicate_and_flag(raw_readings(spark, data_dir))
    return aggregate_daily_by_register_zone(silver, city_register(spark, data_dir))


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived days on which a place deviates from its neighbours by over five degrees."""
    return find_spatial_outliers(
        daily_archive(spark, data_dir), city_register(spark, data_dir)
    )


def missing_day_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute temperatures for days missing from the archive, using each place's neighbours."""
    return estimate_missing_days(
        daily_archive(spark, data_dir), city_register(spark, data_dir)
    )


def regional_heat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group archived days of 35 degrees or more into regional heat events."""
    return detect_heat_events(
        daily_archive(spark, data_dir), city_register(spark, data_dir)
    )


def station_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected station relocations, to be verified against the station's own records."""
    daily_df = daily_archive(spark, data_dir)
    return detect_level_shifts(
        compute_neighbour_differences(daily_df, city_register(spark, data_dir))
    )


def homogenised_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived temperatures corrected for level shifts caused by station relocations."""
    daily_df = daily_archive(spark, data_dir)
    return homogenise(
        daily_df,
        compute_neighbour_differences(daily_df, city_register(spark, data_dir)),
    )


def temperature_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four leading temperature anomaly patterns, by place and by day."""
    return compute_anomaly_patterns(
        daily_archive(spark, data_dir), city_register(spark, data_dir)
    )
