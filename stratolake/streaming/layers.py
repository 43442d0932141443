"""Sinks that maintain the medallion layers, independent of batch boundaries and arrival order.

Each batch is deduplicated to one row per key, then compared with the existing rows for the same
days. Rows with a new key are appended, and a day is rewritten only if one of its rows is replaced.
A large batch is merged with existing silver rows in one shuffle, which also partitions the output.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratolake.functions.local_days import DEFAULT_CALENDAR, ReportingCalendar
from stratolake.functions.rules import DEFAULT_RULES, RangeRule
from stratolake.functions.timestamps import day_number, to_epoch_hours
from stratolake.layers.bronze import SOURCE_SYSTEM, bronze_key, to_bronze
from stratolake.layers.bundles import (
    BUCKET_COLUMN,
    BucketSpec,
    strip_derived_keys,
    restore_derived_keys,
)
from stratolake.layers.silver import (
    hourly_dedup_order,
    hourly_dedup_sort_key,
    to_silver,
    add_silver_columns,
)
from stratolake.operators.joins import skew_aware_join
from stratolake.operators.merge import replace_scope
from stratolake.operators.ranking import first_per_group
from stratolake.operators.sizing import small_tasks
from stratolake.plans.incremental import refresh_gold_days
from stratolake.plans.run import Run
from stratolake.sources.days import Delivery, is_on_days
from stratolake.sources.schemas import READING_COLUMNS, SET_ASIDE_COLUMN
from stratolake.sources.scratch import materialize, materialize_with_metrics
from stratolake.sources.selections import filter_keyed_readings
from stratolake.sources.table import Table, mark_prepartitioned
from stratolake.streaming.inbox import MicroBatch


@dataclass(frozen=True)
class LatestBronze:
    """Sink that upserts one row per city and timestamp, by latest ``run_date``, then highest id.

    A late-arriving old snapshot therefore never overwrites a newer one. Rows with a null key are
    quarantined in the same write.
    """

    bronze: Table
    source_system: str = SOURCE_SYSTEM

    def __call__(self, batch: MicroBatch) -> None:
        if batch.is_in(self.bronze):
            return
        source_col = F.lit(self.source_system).alias("source_system")
        readings = batch.rows.select(
            bronze_key(), *READING_COLUMNS, source_col, "id", "run_date"
        )
        merge_key = {"_time": F.col("timestamp"), "_city": F.col("city")}
        latest_first = F.expr(
            "struct(run_date is null, ~unix_date(run_date), id is null, ~id)"
        )
        latest_rows = first_per_group(
            filter_keyed_readings(readings), list(merge_key.values()), [latest_first]
        )
        null_key_rows = readings.filter("city is null or timestamp is null")
        _upsert_by_precedence(
            self.bronze, batch, latest_rows, merge_key, latest_first, null_key_rows
        )


@dataclass(frozen=True)
class HourlySilver:
    """Sink that keeps only the earliest reading per city and hour, even if it arrives late."""

    silver: Table
    rules: Sequence[RangeRule] = DEFAULT_RULES

    def __call__(self, batch: MicroBatch) -> None:
        self.apply(batch)

    def apply(self, batch: MicroBatch) -> DataFrame:
        """Upsert the batch into silver and return readings that cover every changed hour."""
        if batch.is_in(self.silver):
            return batch.rows
        now = Run().clock
        bronze = to_bronze(batch.rows, now)
        bucket_spec = BucketSpec.plan(bronze)
        if bucket_spec and self.silver.exists():
            bucket_spec = BucketSpec.plan(bronze, self.silver.read(batch.days))
        if bucket_spec:
            readings = add_silver_columns(bronze, now, self.rules)
            return _upsert_bundled_readings(self.silver, batch, readings, bucket_spec)
        deduplicated = to_silver(bronze, now, self.rules)
        merge_key = {
            "_hour": to_epoch_hours(F.col("timestamp")),
            "_city": F.col("city"),
        }
        return _upsert_by_precedence(
            self.silver,
            batch,
            deduplicated,
            merge_key,
            hourly_dedup_sort_key(deduplicated),
        )


@dataclass(frozen=True)
class DailyGold:
    """Sink that updates silver via ``HourlySilver`` and recomputes gold for the affected days."""

    silver: Table
    gold: Table
    rules: Sequence[RangeRule] = DEFAULT_RULES
    calendar: ReportingCalendar = DEFAULT_CALENDAR

    def __call__(self, batch: MicroBatch) -> None:
        changed_rows = HourlySilver(self.silver, self.rules).apply(batch)
        refresh_gold_days(
            self.silver, self.gold, Delivery(changed_rows), Run(calendar=self.calendar)
        )


def _upsert_bundled_readings(
    silver: Table, batch: MicroBatch, readings: DataFrame, bucket_spec: BucketSpec
) -> DataFrame:
    """Upsert the first reading per city and hour, and return readings that cover the changes."""
    dedup_key = [BUCKET_COLUMN, "city", to_epoch_hours(F.col("timestamp"))]
    order_by = hourly_dedup_order(readings)
    if not silver.exists():
        deduplicated = first_per_group(
            bucket_spec.gather(readings), dedup_key, order_by
        ).drop(BUCKET_COLUMN)
        silver.overwrite(mark_prepartitioned(deduplicated), batch.tags)
        return batch.rows

    existing_rows = silver.read(batch.days)
    is_new = F.col("_is_new")
    combined = existing_rows.withColumn("_is_new", F.lit(False)).unionByName(
        readings.withColumn("_is_new", F.lit(True))
    )
    with small_tasks(existing_rows.sparkSession):
        deduplicated = first_per_group(
            bucket_spec.gather(combined), dedup_key, [*order_by, is_new]
        ).drop(BUCKET_COLUMN)
        merged = restore_derived_keys(
            materialize(strip_derived_keys(deduplicated), "winners")
        )
        existing_counts = _count_rows_per_day(existing_rows)
        retained_counts = _count_rows_per_day(merged.filter(~is_new))
        rewrite_days = {
            day
            for day, count in existing_counts.items()
            if retained_counts.get(day) != count
        }
        rows_to_write = merged.filter(
            is_new | is_on_days("timestamp", rewrite_days)
        ).drop("_is_new")

        def replace_days(existing: DataFrame, new: DataFrame) -> DataFrame:
            # Monthly and yearly partitions also contain other days, which must be preserved.
            return mark_prepartitioned(
                existing.filter(~is_on_days("timestamp", rewrite_days)).unionByName(new)
            )

        silver.update(rows_to_write, replace_days, rewrite_days, batch.tags)
    return merged.filter(is_new).drop("_is_new")


def _count_rows_per_day(readings: DataFrame) -> dict[int | None, int]:
    return dict(readings.groupBy(day_number(F.col("timestamp"))).count().collect())


def _upsert_by_precedence(
    table: Table,
    batch: MicroBatch,
    incoming_rows: DataFrame,
    merge_key: dict[str, Column],
    precedence: Column,
    quarantined_rows: DataFrame | None = None,
) -> DataFrame:
    """Upsert the ``incoming_rows`` with a new ``merge_key`` or a lower ``precedence`` value.

    Returns the upserted rows, or all of the batch's rows on the initial load.
    """

    def union_quarantined(df: DataFrame) -> DataFrame:
        if quarantined_rows is None:
            return df
        flagged = quarantined_rows.withColumn(SET_ASIDE_COLUMN, F.lit(True))
        return df.unionByName(flagged, allowMissingColumns=True)

    if not table.exists():
        table.overwrite(union_quarantined(incoming_rows), batch.tags)
        return batch.rows

    # Materialize so Spark knows the batch size and can join a small one without shuffling the table.
    keyed_rows = materialize(incoming_rows.withColumns(merge_key), "challengers")
    existing_rows = (
        table.read(batch.days)
        .withColumns(merge_key)
        .select(*merge_key, precedence.alias("_held"))
    )
    matched_rows = skew_aware_join(
        existing_rows, keyed_rows.select(*merge_key), list(merge_key), "left_semi"
    )
    joined = skew_aware_join(keyed_rows, matched_rows, list(merge_key), "left")
    accepted_rows = joined.filter(F.isnull("_held") | (precedence < F.col("_held")))
    upserts, metrics = materialize_with_metrics(
        accepted_rows.withColumn("_displaces", F.isnotnull("_held")).drop("_held"),
        "winners",
        days=F.collect_set(
            F.when(F.col("_displaces"), F.array(day_number(F.col("timestamp"))))
        ),
    )

    replace_matched = partial(
        replace_scope,
        scope=upserts.filter("_displaces").select(*merge_key),
        grain=merge_key,
    )
    rows_to_write = upserts.select(*incoming_rows.columns)
    rewrite_days = {day for (day,) in metrics["days"]}
    table.update(
        rows_to_write,
        lambda existing, new: union_quarantined(replace_matched(existing, new)),
        rewrite_days,
        batch.tags,
    )
    return rows_to_write
