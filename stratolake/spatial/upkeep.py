"""Data quality checks that report city register faults for its maintainers to fix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratolake.functions.geo import is_valid_coordinate
from stratolake.operators.joins import skew_aware_join
from stratolake.sources.schemas import PLACE_KEY
from stratolake.spatial.zones import with_validated_zones


def find_register_faults(register: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row per entry and ``fault``, plus one per ``not_registered`` place with readings.

    ``delivered_rows`` counts the place's readings, including duplicates, to help prioritise fixes.
    """
    reading_counts = readings.filter("city is not null").groupBy(*PLACE_KEY).count()
    entries = _join_first_entry(with_validated_zones(register)).withColumn(
        "faults", _build_faults_column()
    )
    return skew_aware_join(entries, reading_counts, PLACE_KEY, "full").select(
        "city_id",
        *PLACE_KEY,
        F.explode(F.coalesce("faults", F.lit(["not_registered"]))).alias("fault"),
        F.zeroifnull("count").alias("delivered_rows"),
    )


def _join_first_entry(entries: DataFrame) -> DataFrame:
    first_entries = entries.groupBy(*PLACE_KEY).agg(
        F.min(F.struct("city_id", "time_zone")).alias("first")
    )
    return skew_aware_join(entries, first_entries, PLACE_KEY)


def _build_faults_column() -> Column:
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    is_invalid = ~is_valid_coordinate(latitude, longitude).eqNullSafe(True)
    is_valid_if_swapped = is_valid_coordinate(longitude, latitude).eqNullSafe(True)
    checks = {
        "no_country": F.isnull("country"),
        "unusable_zone": F.isnull("time_zone"),
        "swapped_coordinates": is_invalid & is_valid_if_swapped,
        "unusable_coordinates": is_invalid & ~is_valid_if_swapped,
        "repeated_entry": F.expr("city_id != first.city_id"),
        "conflicting_zone": F.expr("time_zone != first.time_zone"),
    }
    return F.array_compact(
        F.array(*(F.when(condition, fault) for fault, condition in checks.items()))
    )
