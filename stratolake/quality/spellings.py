"""Detection of city name variants, which fragment keys and break time zone lookups."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratolake.functions.text import normalize_whitespace
from stratolake.operators.joins import skew_aware_join
from stratolake.sources.scratch import materialize


def find_spelling_variants(readings: DataFrame) -> DataFrame:
    """For cities with multiple spellings, map each spelling to the most frequent one.

    Readings are counted by distinct ``id`` if that column exists, and by row otherwise.
    """
    reading_count = F.count_distinct("id") if "id" in readings.columns else F.count("*")
    spellings = (
        readings.where(F.isnotnull("city"))
        .groupBy("city")
        .agg(reading_count.alias("readings"))
        .withColumn("normal_name", _normalize_name(F.col("city")))
    )
    # Materialize to prevent predicate pushdown, which would run the Python UDF on every reading.
    spellings = materialize(spellings, "spellings")
    canonical_names = (
        spellings.groupBy("normal_name")
        .agg(
            F.count("*").alias("spellings"),
            F.min_by("city", F.struct(-F.col("readings"), "city")).alias("usual_city"),
        )
        .where("spellings > 1 and normal_name != ''")
    )
    return skew_aware_join(spellings, canonical_names, ["normal_name"]).selectExpr(
        "city", "normal_name", "readings", "usual_city", "city = usual_city as is_usual"
    )


def _normalize_name(city: Column) -> Column:
    """Normalize a name to lowercase Unicode NFKC and collapse whitespace, preserving accents.

    Spark has no built-in Unicode normalization, so a pandas UDF processes each distinct spelling.
    """

    @F.pandas_udf("string")
    def normalize_and_lowercase(names: pd.Series) -> pd.Series:
        return names.map(
            lambda name: unicodedata.normalize("NFKC", name).lower(), "ignore"
        )

    return normalize_whitespace(normalize_and_lowercase(city))
