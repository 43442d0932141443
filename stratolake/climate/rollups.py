"""Rollups of daily data by month, year and country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratolake.functions.bands import HUMIDITY_BANDS, TEMPERATURE_BANDS
from stratolake.functions.numeric import finite_or_null, is_finite
from stratolake.functions.timestamps import start_of_month
from stratolake.sources.schemas import PLACE_KEY
from stratolake.sources.selections import select_daily_series, filter_keyed_days

# Indexed by the number of grouping columns that have been rolled up.
_ROLLUP_LEVELS = ["month", "year", "place", "country", "all"]


def compute_weighted_rollup(daily_df: DataFrame) -> DataFrame:
    """Roll up temperature by month, year, place, country and overall, weighted by reading count."""
    temperature = F.col("avg_temperature")
    weight = F.col("total_readings")
    hierarchy = ("country", "city", "calendar_year", "calendar_month")
    monthly_df = (
        filter_keyed_days(daily_df)
        .filter(is_finite(temperature) & (weight > 0))
        .withColumn("calendar_year", F.year("reporting_day"))
        .withColumn("calendar_month", F.month("reporting_day"))
        .groupBy(*hierarchy)
        .agg(
            F.count("*").alias("days"),
            F.sum(weight).alias("weight"),
            F.sum(temperature * weight).alias("weighted_sum"),
            F.max(finite_or_null(F.col("max_temperature"))).alias("highest"),
            F.min(finite_or_null(F.col("min_temperature"))).alias("lowest"),
        )
    )
    rollup_df = monthly_df.rollup(*hierarchy).agg(
        F.sum("days").alias("day_count"),
        F.sum("weight").alias("readings"),
        (F.sum("weighted_sum") / F.sum("weight")).alias("mean_temperature"),
        F.max("highest").alias("max_temperature"),
        F.min("lowest").alias("min_temperature"),
        F.bit_count(F.grouping_id()).alias("_depth"),
    )
    return rollup_df.select(
        F.lit(_ROLLUP_LEVELS)[F.col("_depth")].alias("rollup_level"), "*"
    ).drop("_depth")


def count_days_by_band(daily_df: DataFrame) -> DataFrame:
    """Count the days in each dashboard band per place and month.

    Days with a null or NaN average fall into the last band, so ``unmeasured_days`` counts them too.
    """
    band_counts = [
        F.count_if(F.col(column) == label).alias(f"{label}_days")
        for column, bands in (
            ("warmth", TEMPERATURE_BANDS),
            ("dampness", HUMIDITY_BANDS),
        )
        for label in bands.labels
    ]
    is_unmeasured = F.expr(
        "nanvl(avg_temperature, null) is null or nanvl(avg_humidity, null) is null"
    )
    return (
        filter_keyed_days(daily_df)
        .withColumns(
            {"warmth": TEMPERATURE_BANDS.label(), "dampness": HUMIDITY_BANDS.label()}
        )
        .groupBy(
            *PLACE_KEY, start_of_month(F.col("reporting_day")).alias("month_start")
        )
        .agg(
            F.count("*").alias("day_count"),
            *band_counts,
            F.count_if(is_unmeasured).alias("unmeasured_days"),
        )
    )


def compare_year_over_year(daily_df: DataFrame) -> DataFrame:
    """Compare each month's mean temperature with the prior year's, using dates present in both."""
    day = F.col("reporting_day")
    prior_year_window = (
        Window.partitionBy(F.dayofmonth(day), F.month(day), *PLACE_KEY)
        .orderBy(F.year(day))
        .rangeBetween(-1, -1)
    )
    return (
        select_daily_series(daily_df, "avg_temperature")
        .withColumn("partner", F.max("avg_temperature").over(prior_year_window))
        .groupBy(*PLACE_KEY, start_of_month(day).alias("month_start"))
        .agg(
            F.count("*").alias("day_count"),
            F.count("partner").alias("matched_days"),
            F.avg(F.when(F.isnotnull("partner"), F.col("avg_temperature"))).alias(
                "mean_this_year"
            ),
            F.avg("partner").alias("mean_last_year"),
        )
        .withColumn("mean_change", F.expr("mean_this_year - mean_last_year"))
    )
