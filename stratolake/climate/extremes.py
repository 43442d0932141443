"""Heatwaves, temperature records and city rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratolake.functions.numeric import finite_or_null, is_finite
from stratolake.operators.ranking import top_n_with_group_size
from stratolake.sources.schemas import PLACE_KEY, PLACE_DAY_KEY
from stratolake.sources.selections import select_daily_series, filter_keyed_days


def find_heatwaves(
    daily_df: DataFrame, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days with a maximum at or above the place's ``percentile``."""
    day = F.col("reporting_day")
    temperature = F.col("max_temperature")
    place_window = Window.partitionBy(*PLACE_KEY)
    rank = F.row_number().over(place_window.orderBy(temperature))
    meets_percentile = (
        rank.cast("long") * 100 >= F.count("*").over(place_window) * percentile
    )
    hot_days_df = (
        select_daily_series(daily_df, "max_temperature")
        .withColumn("candidate", F.when(meets_percentile, temperature))
        .withColumn("threshold", F.min("candidate").over(place_window))
        .filter(temperature >= F.col("threshold"))
    )
    # Gaps and islands: the date minus the row number is constant across consecutive hot days.
    island_id = F.unix_date(day) - F.row_number().over(place_window.orderBy(day))
    return (
        hot_days_df.withColumn("spell", island_id)
        .groupBy(*PLACE_KEY, "spell")
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.count("*").alias("day_count"),
            F.min("threshold").alias("threshold"),
            F.max(temperature).alias("peak_temperature"),
            F.min_by(day, F.struct(-temperature, day)).alias("peak_day"),
        )
        .filter(F.col("day_count") >= min_days)
        .drop("spell")
    )


def find_record_breaking_days(daily_df: DataFrame, min_history: int = 30) -> DataFrame:
    """Find days that set a place's record high or low, after at least ``min_history`` values."""
    extreme_columns = [
        F.col("max_temperature").alias("high"),
        F.col("min_temperature").alias("low"),
    ]
    temperature = F.col("temperature")
    unpivoted_df = (
        filter_keyed_days(daily_df)
        .unpivot(list(PLACE_DAY_KEY), extreme_columns, "record_type", "temperature")
        .filter(is_finite(temperature))
        .withColumn(
            "mildness", F.expr("if(record_type = 'high', -temperature, temperature)")
        )
    )
    preceding_window = (
        Window.partitionBy(*PLACE_KEY, "record_type")
        .orderBy("reporting_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_record = F.min(F.struct("mildness", "reporting_day", "temperature")).over(
        preceding_window
    )
    return (
        unpivoted_df.withColumns(
            {"record": previous_record, "history": F.count("*").over(preceding_window)}
        )
        .filter(
            (F.col("history") >= min_history)
            & (F.col("mildness") < F.col("record.mildness"))
        )
        .selectExpr(
            *PLACE_DAY_KEY,
            "record_type",
            "temperature",
            "record.temperature as previous_record",
            "record.reporting_day as previous_day",
        )
    )


def compute_monthly_records(daily_df: DataFrame) -> DataFrame:
    """Compute the all-time ``record_high`` and ``record_low`` per place and calendar month."""
    return (
        filter_keyed_days(daily_df)
        .groupBy(*PLACE_KEY, F.month("reporting_day").alias("calendar_month"))
        .agg(
            F.max(finite_or_null(F.col("max_temperature"))).alias("record_high"),
            F.min(finite_or_null(F.col("min_temperature"))).alias("record_low"),
        )
    )


def rank_hottest_cities(daily_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` hottest cities per country and day, breaking ties by city name."""
    ranked_df = top_n_with_group_size(
        select_daily_series(daily_df, "max_temperature"),
        group=["reporting_day", "country"],
        order=[F.desc("max_temperature"), "city"],
        count=top_n,
        rank="heat_rank",
        size="cities_reporting",
    )
    return ranked_df.select(
        "country",
        "reporting_day",
        "heat_rank",
        "city",
        "max_temperature",
        "cities_reporting",
    )
