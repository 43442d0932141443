"""Data retention: delete expired readings while keeping their daily aggregates."""

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratolake.functions.local_days import DEFAULT_CALENDAR, ReportingCalendar
from stratolake.functions.timestamps import day_number
from stratolake.plans.lake import Lake
from stratolake.sources.table import mark_prepartitioned

log = logging.getLogger(__name__)


def close_days_before(
    lake: Lake, first_open_day: date, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> dict[str, int]:
    """Close all earlier reporting days and return the deleted row counts for bronze and silver.

    The cutoff is recorded first. Subsequent runs reject readings for closed days and leave their
    gold rows unchanged, so an interrupted call is safe to retry. Closed days cannot be reopened.
    The directories that held the deleted readings become obsolete.
    """
    current_cutoff = lake.open_days().first
    if current_cutoff and first_open_day < current_cutoff:
        raise ValueError(f"the days before {current_cutoff} are already closed")
    if first_open_day != current_cutoff:
        if lake.is_behind("silver") or lake.is_behind("gold"):
            raise RuntimeError(
                "finish the last run first: gold lacks some of bronze's readings"
            )
        cutoff_df = lake.spark.range(1).select(
            F.lit(first_open_day).alias("first_open_day")
        )
        lake.closings.append(cutoff_df, {"first_open_day": first_open_day.isoformat()})

    is_expired = lake.open_days().is_expired(calendar)
    deleted_counts = {
        name: _delete_expired(lake, name, is_expired) for name in ("bronze", "silver")
    }
    log.info(
        "closed the days before %s; rows deleted: %s", first_open_day, deleted_counts
    )
    return deleted_counts


def count_rows_per_city_day(
    lake: Lake, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return layer row counts, rejected row counts and gold totals per city and reporting day."""
    reporting_day = calendar.day_in_city(F.col("timestamp"), F.col("city")).alias(
        "reporting_day"
    )
    layer_dfs = [
        lake.table(name)
        .read()
        .select(F.lit(name).alias("layer"), "city", reporting_day)
        for name in ("bronze", "silver", "refused")
        if lake.table(name).exists()
    ]
    layer_dfs.append(lake.gold.read().withColumn("layer", F.lit("gold")))
    count_exprs = [
        F.count_if(F.col("layer") == name).alias(f"{name}_rows")
        for name in ("bronze", "silver", "gold", "refused")
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), layer_dfs
    )
    return combined_df.groupBy("city", "reporting_day").agg(
        *count_exprs,
        F.zeroifnull(F.sum("total_readings")).alias("gold_readings"),
        F.max("aggregated_at").alias("last_aggregated_at"),
    )


def _delete_expired(lake: Lake, name: str, is_expired: Column) -> int:
    """Delete expired readings by rewriting their day partitions, and return the deleted count.

    The table keeps its revision, since this write does not require a downstream refresh.
    """
    table = lake.table(name)
    if not table.exists():
        return 0
    expired_df = table.read().filter(is_expired)
    counts_by_day = dict(
        expired_df.groupBy(day_number(F.col("timestamp"))).count().collect()
    )
    if counts_by_day:
        tags = table.version().tags | {"revision": lake.revision(name)}
        days = counts_by_day.keys()
        table.update(
            expired_df,
            lambda stored, _: mark_prepartitioned(stored.filter(~is_expired)),
            days,
            tags,
        )
    return sum(counts_by_day.values())
