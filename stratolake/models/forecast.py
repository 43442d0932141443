"""Next-day mean temperature forecasts from the latest value, seasonality and recent history."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from stratolake.functions.numeric import finite_or_null
from stratolake.models.seasons import with_time_terms
from stratolake.operators.joins import skew_aware_join
from stratolake.operators.regression import fitted_value, fit_least_squares
from stratolake.sources.schemas import PLACE_KEY, PLACE_DAY_KEY
from stratolake.sources.scratch import materialize
from stratolake.sources.selections import select_daily_series, filter_plausible_days

log = logging.getLogger(__name__)

_SEASONAL_TERMS = ("cosine", "sine")
_FEATURES = ("to_normal", "to_recent_level", "last_change")
_MIN_CYCLE_MONTHS = 4
_RECENT_DAYS = 90
# Larger differences, in degrees, indicate bad records and are excluded from training.
_MAX_DIFFERENCE = 25


def forecast_next_day(daily_df: DataFrame, test_from: date) -> DataFrame:
    """Train on days before ``test_from`` and forecast each remaining day that has prior-day data.

    Anomalies are mean-reverting, so the day-over-day change is regressed, across all places, on the
    gap to the place's seasonal normal, the gap to its recent level (which tracks station moves)
    and the previous change. A forecast uses only its date and data from earlier days.
    """
    is_test = F.col("reporting_day") >= test_from
    examples = materialize(
        _build_examples(daily_df, _fit_yearly_cycles(daily_df.filter(~is_test))),
        "forecast",
    )
    max_abs_difference = F.greatest(*(F.abs(name) for name in (*_FEATURES, "change")))
    train_df = examples.filter(~is_test & (max_abs_difference <= _MAX_DIFFERENCE))
    fit = fit_least_squares(train_df, (), _FEATURES, "change").first()

    previous = F.col("previous_temperature")
    predicted = F.coalesce(
        finite_or_null(previous + fitted_value(_FEATURES, fit)), previous
    )
    return examples.filter(is_test).select(
        *PLACE_DAY_KEY,
        "actual_temperature",
        previous,
        predicted.alias("predicted_temperature"),
    )


def evaluate_forecasts(forecasts: DataFrame) -> Row:
    """Log and return the forecast ``rmse`` and the previous-day baseline's ``persistence_rmse``."""
    metrics = forecasts.selectExpr(
        "count(*) as days",
        "sqrt(avg(pow(predicted_temperature - actual_temperature, 2))) as rmse",
        "sqrt(avg(pow(previous_temperature - actual_temperature, 2))) as persistence_rmse",
    ).first()
    log.info(
        "on %s test days the forecast errs by %s and repeating the day before by %s",
        *metrics,
    )
    return metrics


def _fit_yearly_cycles(daily_df: DataFrame) -> DataFrame:
    series = with_time_terms(
        select_daily_series(filter_plausible_days(daily_df), "avg_temperature")
    )
    num_months = F.size(F.collect_set(F.month("reporting_day")))
    cycles = fit_least_squares(
        series, PLACE_KEY, _SEASONAL_TERMS, "avg_temperature", months=num_months
    )
    return cycles.filter(F.col("months") >= _MIN_CYCLE_MONTHS).select(
        *PLACE_KEY, "intercept", "weights"
    )


def _build_examples(daily_df: DataFrame, cycles: DataFrame) -> DataFrame:
    """Build the features and the ``change`` target for each day that has prior-day data."""
    window = Window.partitionBy(*PLACE_KEY).orderBy("day")
    temperature = F.col("avg_temperature")
    previous = F.col("previous_temperature")
    normal = F.col("normal")
    # For a place without a fitted yearly cycle, the recent level reduces to its recent mean.
    seasonal_baseline = F.coalesce(normal, F.lit(0.0))
    recent_anomaly = F.avg(temperature - seasonal_baseline).over(
        window.rangeBetween(-_RECENT_DAYS, -1)
    )
    two_days_ago = F.max(temperature).over(window.rangeBetween(-2, -2))
    return (
        skew_aware_join(
            with_time_terms(select_daily_series(daily_df, "avg_temperature")),
            cycles,
            PLACE_KEY,
            "left",
        )
        .withColumns(
            {
                "day": F.unix_date("reporting_day"),
                "normal": fitted_value(_SEASONAL_TERMS),
            }
        )
        .withColumn(
            "previous_temperature", F.max(temperature).over(window.rangeBetween(-1, -1))
        )
        .select(
            *PLACE_DAY_KEY,
            temperature.alias("actual_temperature"),
            previous,
            (temperature - previous).alias("change"),
            (normal - previous).alias("to_normal"),
            (seasonal_baseline + recent_anomaly - previous).alias("to_recent_level"),
            (previous - two_days_ago).alias("last_change"),
        )
        .filter(previous.isNotNull())
        .fillna(0.0, list(_FEATURES))
    )
