"""Climate normals and daily temperature anomalies by place and time of year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratolake.operators.sizing import spread
from stratolake.sources.schemas import PLACE_KEY, PLACE_DAY_KEY
from stratolake.sources.selections import select_daily_series

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

_LEAP_YEAR, _LEAP_YEAR_DAYS = 2000, 366


def compute_monthly_normals(daily_df: DataFrame) -> DataFrame:
    """Compute the temperature mean, stddev and exact percentiles per place and calendar month.

    Exact percentiles buffer each group in memory, but a group has at most 31 values per year.
    """
    normals_df = (
        select_daily_series(daily_df, "avg_temperature")
        .groupBy(*PLACE_KEY, F.month("reporting_day").alias("calendar_month"))
        .agg(
            F.count("*").alias("day_count"),
            F.size(F.collect_set(F.year("reporting_day")))
            .cast("long")
            .alias("year_count"),
            F.avg("avg_temperature").alias("mean_temperature"),
            F.std("avg_temperature").alias("stddev_temperature"),
            F.percentile("avg_temperature", list(PERCENTILES.values())).alias(
                "_percentiles"
            ),
        )
    )
    percentile_columns = {
        name: F.col("_percentiles")[index] for index, name in enumerate(PERCENTILES)
    }
    return normals_df.withColumns(percentile_columns).drop("_percentiles")


def compute_monthly_anomalies(daily_df: DataFrame) -> DataFrame:
    """Compute each day's ``anomaly`` relative to the place's mean for that calendar ``month``."""
    series_df = select_daily_series(daily_df, "avg_temperature").withColumn(
        "month", F.month("reporting_day")
    )
    monthly_mean = F.avg("avg_temperature").over(
        Window.partitionBy("month", *PLACE_KEY)
    )
    return series_df.withColumn("anomaly", F.col("avg_temperature") - monthly_mean)


def compute_seasonal_anomalies(
    daily_df: DataFrame, radius_days: int = 7, min_baseline_days: int = 10
) -> DataFrame:
    """Compare each day with a baseline of dates within ``radius_days`` in the place's other years.

    Dates are indexed on a leap-year calendar, and the index is continuous across year boundaries.
    To avoid a self-join, each year's window around a date is aggregated once, and the statistics
    of earlier and later years are then pooled.
    """
    window_stats_df = _summarize_day_windows(
        select_daily_series(daily_df, "avg_temperature"), radius_days
    )
    pooled_df = _add_other_year_stats(
        _add_other_year_stats(window_stats_df, "past", F.asc), "future", F.desc
    )

    past, future = F.col("past"), F.col("future")
    count = past["count"] + future["count"]
    mean = (past["count"] * past["mean"] + future["count"] * future["mean"]) / count
    between_group_squares = (
        past["count"] * future["count"] * (past["mean"] - future["mean"]) ** 2 / count
    )
    stddev = F.sqrt(
        (past["squares"] + future["squares"] + between_group_squares) / (count - 1)
    )
    has_variance = F.least(past["low"], future["low"]) < F.greatest(
        past["high"], future["high"]
    )
    has_baseline = count >= min_baseline_days
    anomaly = F.col("avg_temperature") - mean
    return pooled_df.filter(F.isnotnull("reporting_day")).select(
        *PLACE_DAY_KEY,
        "avg_temperature",
        count.alias("baseline_days"),
        F.when(has_baseline, mean).alias("baseline_mean"),
        F.when(has_baseline, anomaly).alias("anomaly"),
        F.when(has_baseline & has_variance, F.try_divide(anomaly, stddev)).alias(
            "z_score"
        ),
    )


def _summarize_day_windows(series_df: DataFrame, radius_days: int) -> DataFrame:
    """Aggregate the window around each ``centre``, keeping that day's date and value if present."""
    day = F.col("reporting_day")
    value = F.col("avg_temperature")
    day_of_leap_year = F.dayofyear(
        F.make_date(F.lit(_LEAP_YEAR), F.month(day), F.dayofmonth(day))
    )
    is_centre = F.col("step") == 0
    return (
        spread(series_df, PLACE_KEY)
        .withColumn("position", F.year(day) * _LEAP_YEAR_DAYS + day_of_leap_year)
        .withColumn(
            "step", F.explode(F.sequence(F.lit(-radius_days), F.lit(radius_days)))
        )
        .groupBy(*PLACE_KEY, F.expr("position + step").alias("centre"))
        .agg(
            F.max(F.when(is_centre, day)).alias("reporting_day"),
            F.max(F.when(is_centre, value)).alias("avg_temperature"),
            F.count("*").alias("count"),
            F.avg(value).alias("mean"),
            (F.var_pop(value) * F.count("*")).alias("squares"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .withColumn("time_of_year", F.pmod("centre", F.lit(_LEAP_YEAR_DAYS)))
    )


def _add_other_year_stats(
    window_stats_df: DataFrame, output_column: str, sort_order
) -> DataFrame:
    """Add pooled statistics for the same window in all earlier or later years, per ``sort_order``.

    Means are shifted by the first such year's mean to keep the sums of squares numerically stable.
    """
    year_window = Window.partitionBy("time_of_year", *PLACE_KEY).orderBy(
        sort_order("centre")
    )
    preceding_window = year_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(term: Column) -> Column:
        return F.coalesce(F.sum(term).over(preceding_window), F.lit(0))

    weight, origin = F.col("count"), F.col("_origin")
    offset = F.col("mean") - origin
    count = sum_preceding(weight)
    mean_offset = sum_preceding(weight * offset) / F.greatest(count, F.lit(1))
    sum_of_squares = (
        sum_preceding(F.col("squares") + weight * offset**2) - count * mean_offset**2
    )
    pooled_stats = F.struct(
        count.alias("count"),
        (origin + mean_offset).alias("mean"),
        sum_of_squares.alias("squares"),
        F.min("low").over(preceding_window).alias("low"),
        F.max("high").over(preceding_window).alias("high"),
    )
    return window_stats_df.withColumn(
        "_origin", F.first("mean").over(year_window)
    ).withColumn(output_column, pooled_stats)
