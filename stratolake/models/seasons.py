"""Harmonic regression of annual seasonality and a linear trend for each place."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.operators.regression import fit_least_squares
from stratolake.sources.schemas import PLACE_KEY
from stratolake.sources.selections import select_daily_series

ORIGIN_DATE = date(2020, 1, 1)
DAYS_PER_YEAR = 365.25


def with_time_terms(daily_df: DataFrame) -> DataFrame:
    """Add ``years`` since ``ORIGIN_DATE`` and the annual harmonic terms ``cosine`` and ``sine``."""
    years = F.datediff("reporting_day", F.lit(ORIGIN_DATE)) / DAYS_PER_YEAR
    angle = years * math.tau
    return daily_df.withColumns(
        {"years": years, "cosine": F.cos(angle), "sine": F.sin(angle)}
    )


def fit_seasonal_trends(
    daily_df: DataFrame, min_days: int = 100, min_years: int = 2, min_months: int = 4
) -> DataFrame:
    """Fit a least-squares model per place with enough data to separate seasonality from trend."""
    fits = fit_least_squares(
        with_time_terms(select_daily_series(daily_df, "avg_temperature")),
        PLACE_KEY,
        ("years", "cosine", "sine"),
        "avg_temperature",
        year_count=F.size(F.collect_set(F.year("reporting_day"))),
        month_count=F.size(F.collect_set(F.month("reporting_day"))),
    )
    return (
        fits.filter(F.col("size") >= min_days)
        .filter(
            (F.col("year_count") >= min_years) & (F.col("month_count") >= min_months)
        )
        .selectExpr(
            *PLACE_KEY,
            "size as day_count",
            "intercept as base_temperature",
            "weights[0] as trend_per_year",
            "hypot(weights[1], weights[2]) as seasonal_amplitude",
            "rmse",
        )
    )
