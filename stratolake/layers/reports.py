"""Report tables. Averages are unweighted means of the daily means, so every day counts equally."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions.local_days import week_start, year_week
from stratolake.functions.numeric import rounded_mean
from stratolake.functions.timestamps import utc_literal
from stratolake.sources.schemas import PLACE_KEY

# Aggregations for each report, as (output column, aggregate function, gold source column).
_CITY_SUMMARY_AGGS = (
    ("overall_avg_temp", rounded_mean, "avg_temperature"),
    ("period_max_temp", F.max, "max_temperature"),
    ("period_min_temp", F.min, "min_temperature"),
    ("overall_avg_humidity", rounded_mean, "avg_humidity"),
    ("overall_avg_wind", rounded_mean, "avg_wind_speed"),
    ("total_readings", F.sum, "total_readings"),
    ("period_start", F.min, "reporting_day"),
    ("period_end", F.max, "reporting_day"),
    ("days_of_data", F.count, "*"),
)
_WEEKLY_ROLLUP_AGGS = (
    ("weekly_avg_temp", rounded_mean, "avg_temperature"),
    ("weekly_max_temp", F.max, "max_temperature"),
    ("weekly_min_temp", F.min, "min_temperature"),
    ("weekly_avg_humidity", rounded_mean, "avg_humidity"),
    ("weekly_readings", F.sum, "total_readings"),
    ("days_in_week", F.count, "*"),
)


def city_summary(gold_df: DataFrame, clock: datetime) -> DataFrame:
    """Aggregate gold to one row per place over its full date range."""
    return _add_report_metadata(
        _aggregate_by_place(gold_df, _CITY_SUMMARY_AGGS), "city_summary", clock
    )


def weekly_rollup(gold_df: DataFrame, clock: datetime) -> DataFrame:
    """Aggregate gold to one row per place and week label.

    Around New Year, days that are a year apart can share the same label.
    """
    week_label = year_week(F.col("reporting_day")).alias("year_week")
    return _add_report_metadata(
        _aggregate_by_place(gold_df, _WEEKLY_ROLLUP_AGGS, week_label),
        "weekly_rollup",
        clock,
    )


def build_iso_weekly_rollup(gold_df: DataFrame) -> DataFrame:
    """Aggregate weekly metrics by ISO week, with each week's Monday as ``week_start``."""
    day = F.col("reporting_day")
    week_cols = (
        year_week(day, iso=True).alias("year_week"),
        week_start(day).alias("week_start"),
    )
    return _aggregate_by_place(gold_df, _WEEKLY_ROLLUP_AGGS, *week_cols)


def _aggregate_by_place(gold_df: DataFrame, agg_specs, *period_cols) -> DataFrame:
    agg_exprs = [
        agg_func(source_col).alias(name) for name, agg_func, source_col in agg_specs
    ]
    return gold_df.groupBy(*PLACE_KEY, *period_cols).agg(*agg_exprs)


def _add_report_metadata(
    report_df: DataFrame, report_type: str, clock: datetime
) -> DataFrame:
    metadata_cols = {
        "report_type": F.lit(report_type),
        "generated_at": utc_literal(clock),
    }
    return report_df.withColumns(metadata_cols)
