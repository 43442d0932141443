"""Lookups against the city register, which may contain duplicate entries for a place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions.geo import is_valid_coordinate
from stratolake.operators.nearest import nearest_neighbours
from stratolake.operators.ranking import first_per_group
from stratolake.sources.schemas import PLACE_KEY


def deduplicate_register(register: DataFrame) -> DataFrame:
    """Keep the entry with the lowest ``city_id`` per place, dropping those with a null country."""
    return first_per_group(
        register.filter("country is not null"), PLACE_KEY, ["city_id"]
    )


def filter_valid_coordinates(register: DataFrame) -> DataFrame:
    """Return the entries with valid coordinates."""
    return register.filter(is_valid_coordinate(F.col("latitude"), F.col("longitude")))


def join_coordinates(df: DataFrame, register: DataFrame) -> DataFrame:
    """Add ``city_id`` and coordinates, dropping rows whose place has no valid coordinates."""
    coordinates = filter_valid_coordinates(deduplicate_register(register))
    return df.join(
        coordinates.select(*PLACE_KEY, "city_id", "latitude", "longitude"),
        list(PLACE_KEY),
    )


def find_nearest_neighbours(
    register: DataFrame, k: int = 5, max_km: float = 500
) -> DataFrame:
    """Return each entry's ``k`` nearest neighbours, ranked by distance rounded to the metre."""
    valid_entries = filter_valid_coordinates(register)
    return nearest_neighbours(valid_entries, "city_id", k, max_km, decimals=3)
