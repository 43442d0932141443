"""Build silver from a stored bronze table, shuffling readings only where necessary."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions.rules import RangeRule
from stratolake.functions.timestamps import day_number, to_epoch_hours
from stratolake.layers.bundles import strip_derived_keys, restore_derived_keys
from stratolake.layers.silver import (
    hourly_dedup_order,
    deduplicate_hourly,
    to_silver,
    get_first_hourly_timestamps,
    add_silver_columns,
)
from stratolake.operators.merge import replace_scope, filter_to_scope
from stratolake.operators.ranking import drop_consecutive_duplicates
from stratolake.operators.sizing import max_group_rows, small_tasks
from stratolake.sources.days import Days, collect_distinct_days, is_on_days
from stratolake.sources.schemas import IN_PLACE_COLUMN, require_same_columns
from stratolake.sources.scratch import materialize
from stratolake.sources.selections import filter_keyed_readings
from stratolake.sources.table import mark_prepartitioned


@contextmanager
def silver_from_files(
    bronze: DataFrame, clock: datetime, rules: Sequence[RangeRule]
) -> Iterator[DataFrame]:
    """Yield the rows of ``to_silver``, ready to write, for readings scanned directly from files.

    Days on which each city's readings sit in a single file split are deduplicated by the scan task,
    without a shuffle. Consume the result inside the ``with`` block, which keeps the splits stable.
    """
    spark = bronze.sparkSession
    if bronze.count() <= max_group_rows(spark):
        yield to_silver(bronze, clock, rules)
        return
    with small_tasks(spark):
        fragmented_days = _find_fragmented_days(bronze)
        is_fragmented = is_on_days("timestamp", fragmented_days)
        deduped_df = mark_prepartitioned(
            _deduplicate_within_partitions(bronze.filter(~is_fragmented))
        )
        if fragmented_days:
            shuffled_df = restore_derived_keys(
                deduplicate_hourly(strip_derived_keys(bronze.filter(is_fragmented)))
            )
            deduped_df = deduped_df.unionByName(shuffled_df, allowMissingColumns=True)
        yield add_silver_columns(deduped_df, clock, rules)


def merge_winners(
    stored: DataFrame, winners: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Upsert ``winners``, the deduplicated rows of ``bronze``, into the ``stored`` silver rows.

    Few rows of a large table are retained, so those are identified first, using only timestamps.
    """
    require_same_columns(stored.schema, winners.drop(IN_PLACE_COLUMN).schema)
    if IN_PLACE_COLUMN not in winners.columns:
        return replace_scope(stored, winners, get_first_hourly_timestamps(bronze))
    superseded_keys = materialize(
        _find_superseded_timestamps(stored, bronze), "former-winners"
    )
    candidates_df = stored.filter(
        is_on_days("timestamp", collect_distinct_days(superseded_keys, "timestamp"))
    )
    null_key_df = stored.filter("city is null or timestamp is null")
    retained_df = filter_to_scope(candidates_df, superseded_keys).union(null_key_df)
    return retained_df.unionByName(winners, allowMissingColumns=True)


def _find_fragmented_days(bronze: DataFrame) -> Days:
    """Return the days on which any city's readings span multiple files or splits."""
    day = day_number(F.col("timestamp")).alias("day")
    splits_df = bronze.select(
        day, "city", "_metadata.file_path", "_metadata.file_block_start"
    )
    fragmented_df = (
        splits_df.distinct().groupBy("day", "city").count().filter("count > 1")
    )
    return {row["day"] for row in fragmented_df.select("day").distinct().collect()}


def _deduplicate_within_partitions(readings: DataFrame) -> DataFrame:
    with_hour_df = readings.withColumn("_hour", to_epoch_hours(F.col("timestamp")))
    sorted_df = with_hour_df.sortWithinPartitions("city", *hourly_dedup_order(readings))
    return drop_consecutive_duplicates(sorted_df, ["city", "_hour"]).drop("_hour")


def _find_superseded_timestamps(stored: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the non-null silver keys (``city``, ``timestamp``) that are not first in their bronze hour."""
    group_keys = day_number(F.col("timestamp")).alias("day"), "city"
    hourly_min_sql = ", ".join(
        f"min(if(_hour = {hour}, timestamp, null))" for hour in range(24)
    )
    with_hour_df = filter_keyed_readings(bronze).withColumn(
        "_hour", F.hour("timestamp")
    )
    earliest_df = with_hour_df.groupBy(*group_keys).agg(
        F.expr(f"array({hourly_min_sql}) as winning")
    )
    existing_df = (
        filter_keyed_readings(stored)
        .groupBy(*group_keys)
        .agg(F.expr("collect_set(timestamp) as held"))
    )
    return existing_df.join(
        earliest_df.hint("merge"), ["day", "city"], "left"
    ).selectExpr("city", "explode(nvl(array_except(held, winning), held)) as timestamp")
