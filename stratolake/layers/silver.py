"""Silver layer: deduplicate to the first reading per city and UTC hour and flag data quality."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratolake.functions.rules import DEFAULT_RULES, VALID, RangeRule, quality_columns
from stratolake.functions.timestamps import to_epoch_hours, utc_literal
from stratolake.operators.ranking import first_per_group
from stratolake.sources.schemas import READING_COLUMNS
from stratolake.sources.selections import filter_keyed_readings

_TIE_BREAKERS = (
    *(name for name in READING_COLUMNS if name not in ("city", "timestamp")),
    "ingested_at",
    "source_system",
)


def deduplicate_hourly(readings: DataFrame) -> DataFrame:
    """Keep the earliest reading per city and UTC hour, regardless of country or data quality.

    A null city or timestamp is grouped like any other value. Timestamp ties are broken by the other
    columns, ascending with nulls last, so the result never depends on input order.
    """
    dedup_keys = [to_epoch_hours(F.col("timestamp")), "city"]
    return first_per_group(readings, dedup_keys, hourly_dedup_order(readings))


def hourly_dedup_order(readings: DataFrame) -> list[str | Column]:
    """Return the sort order that ranks the reading to keep first within each hour."""
    tie_breakers = [
        F.asc_nulls_last(name) for name in _TIE_BREAKERS if name in readings.columns
    ]
    return ["timestamp", *tie_breakers]


def hourly_dedup_sort_key(readings: DataFrame) -> Column:
    """Return a sort key that is lowest for the reading that ``deduplicate_hourly`` keeps."""
    tie_breakers = [name for name in _TIE_BREAKERS if name in readings.columns]
    return F.struct(
        "timestamp",
        *(field for name in tie_breakers for field in (F.isnull(name), name))
    )


def get_first_hourly_timestamps(readings: DataFrame) -> DataFrame:
    """Return ``city`` and the earliest ``timestamp`` per city and hour, skipping null keys.

    Only these two columns are read.
    """
    hourly_groups = filter_keyed_readings(readings).groupBy(
        to_epoch_hours(F.col("timestamp")), "city"
    )
    return hourly_groups.agg(F.min("timestamp").alias("timestamp")).select(
        "timestamp", "city"
    )


def deduplicate_and_flag(
    readings: DataFrame, rules: Sequence[RangeRule] = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate by city and hour, then add ``data_quality_flag`` and ``data_quality_notes``."""
    return deduplicate_hourly(readings).withColumns(quality_columns(rules))


def to_silver(
    bronze: DataFrame, clock: datetime, rules: Sequence[RangeRule] = DEFAULT_RULES
) -> DataFrame:
    """Build silver by deduplicating bronze by city and hour and adding the silver columns."""
    return add_silver_columns(deduplicate_hourly(bronze), clock, rules)


def add_silver_columns(
    df: DataFrame, clock: datetime, rules: Sequence[RangeRule]
) -> DataFrame:
    """Add ``processed_at`` and the data quality columns to bronze rows."""
    return df.withColumns(
        {"processed_at": utc_literal(clock), **quality_columns(rules)}
    )


def filter_valid(silver_df: DataFrame) -> DataFrame:
    """Return the silver rows flagged as valid, which feed the daily aggregates."""
    return silver_df.filter(F.col("data_quality_flag") == VALID)
