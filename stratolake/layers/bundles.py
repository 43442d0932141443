"""Bucketing of large inputs so that one shuffle serves the merge, the write and later reads.

A bucket holds a subset of the cities for one UTC day and is written as a single file. Each file
therefore contains complete city-days, so hourly deduplication needs no further shuffle.
Daily rows are bucketed the same way, by reporting day.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratolake.functions.keys import SURROGATE_KEY, daily_key
from stratolake.functions.timestamps import day_number
from stratolake.layers.bronze import bronze_key
from stratolake.operators.parcels import repartition_packed
from stratolake.operators.sizing import (
    estimate_group_sizes,
    max_group_rows,
    target_rows_per_task,
    estimate_task_count,
)
from stratolake.sources.table import mark_prepartitioned

BUCKET_COLUMN = "_bundle"

_HAS_DERIVED_KEY = "_has_usual_key"


@dataclass(frozen=True)
class BucketSpec:
    """The number of shuffle partitions (``tasks``) and of buckets per large day (``parts``)."""

    tasks: int
    parts: dict[int | None, int]

    @classmethod
    def plan(cls, *dfs: DataFrame) -> BucketSpec | None:
        """Plan buckets for all inputs; return None if they are small or a city-day exceeds a task."""
        day = day_number(_get_time_column(dfs[0])).alias("day")
        city_days = reduce(DataFrame.union, (df.select(day, "city") for df in dfs))
        group_sizes = estimate_group_sizes(city_days, ["day", "city"])
        day_stats = (
            group_sizes.groupBy("day").agg(F.sum("_rows"), F.max("_rows")).collect()
        )

        spark = city_days.sparkSession
        total_rows = sum(row_count for _, row_count, _ in day_stats)
        max_rows = max_group_rows(spark)
        target_rows = target_rows_per_task(spark)
        if total_rows <= max_rows or any(
            largest_group > max_rows for _, _, largest_group in day_stats
        ):
            return None
        buckets_per_day = {
            day: math.ceil(row_count / target_rows)
            for day, row_count, _ in day_stats
            if row_count > target_rows
        }
        return cls(estimate_task_count(spark, total_rows), buckets_per_day)

    def gather(self, df: DataFrame) -> DataFrame:
        """Add ``BUCKET_COLUMN`` and repartition by it."""
        return restore_derived_keys(
            self._labelled(df).repartition(self.tasks, BUCKET_COLUMN)
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition rows into their buckets for writing, compressing them for the shuffle."""
        repartitioned_df = repartition_packed(
            self._labelled(df), self.tasks, BUCKET_COLUMN
        )
        return mark_prepartitioned(
            restore_derived_keys(repartitioned_df).drop(BUCKET_COLUMN)
        )

    def _labelled(self, df: DataFrame) -> DataFrame:
        day = day_number(_get_time_column(df))
        map_args = [
            item for entry in self.parts.items() if None not in entry for item in entry
        ]
        buckets_per_day = F.expr(
            f"cast(map({', '.join(map(str, map_args))}) as map<int, int>)"
        )
        num_buckets = F.when(day.isNull(), self.parts.get(None)).otherwise(
            F.try_element_at(buckets_per_day, day)
        )
        bucket_id = F.xxhash64(
            day, F.pmod(F.xxhash64("city"), F.coalesce(num_buckets, F.lit(1)))
        )
        return strip_derived_keys(df).withColumn(BUCKET_COLUMN, bucket_id)


def bucket_for_write(df: DataFrame) -> DataFrame:
    """Bucket keyed rows for writing, or return them unchanged if bucketing does not apply."""
    bucket_spec = BucketSpec.plan(df)
    return bucket_spec.deal(df) if bucket_spec else df


def has_derived_key(df: DataFrame) -> Column:
    """Return whether a row's key matches the key derived from its city and time; never null."""
    return F.col(SURROGATE_KEY).eqNullSafe(_derive_key(df))


def strip_derived_keys(df: DataFrame) -> DataFrame:
    """Null out surrogate keys that can be recomputed, since hashes do not compress."""
    flagged_df = df.withColumn(_HAS_DERIVED_KEY, has_derived_key(df))
    return flagged_df.withColumn(
        SURROGATE_KEY, F.when(~F.col(_HAS_DERIVED_KEY), F.col(SURROGATE_KEY))
    )


def restore_derived_keys(df: DataFrame) -> DataFrame:
    """Recompute the surrogate keys removed by ``strip_derived_keys``."""
    key = F.when(F.col(_HAS_DERIVED_KEY), _derive_key(df)).otherwise(
        F.col(SURROGATE_KEY)
    )
    return df.withColumn(SURROGATE_KEY, key).drop(_HAS_DERIVED_KEY)


def _get_time_column(df: DataFrame) -> Column:
    return F.col("timestamp" if "timestamp" in df.columns else "reporting_day")


def _derive_key(df: DataFrame) -> Column:
    return (
        bronze_key()
        if "timestamp" in df.columns
        else daily_key(F.col("city"), _get_time_column(df))
    )
