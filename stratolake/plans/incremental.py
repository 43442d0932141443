"""Incremental updates whose cost scales with the size of the delivery rather than the table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions.local_days import MAX_DAYS_FROM_UTC, ReportingCalendar
from stratolake.functions.timestamps import to_epoch_hours
from stratolake.layers.closing import OpenDays
from stratolake.layers.gold import to_gold
from stratolake.layers.silver import to_silver
from stratolake.operators.merge import Grain, replace_scope, filter_to_scope
from stratolake.plans.run import Run
from stratolake.sources.days import Delivery, collect_distinct_days, expand_days
from stratolake.sources.table import Table, Tags, WriteCounts


@dataclass(frozen=True)
class AffectedScope:
    """The groups that a delivery can affect, and the grain that maps a reading to its group."""

    groups: DataFrame
    grain: Grain

    def readings_in(self, readings: DataFrame) -> DataFrame:
        """Filter ``readings`` to the affected groups."""
        return filter_to_scope(readings, self.groups, self.grain)


def affected_hours(readings: DataFrame) -> AffectedScope:
    """Return the distinct city-hours in ``readings``."""
    hourly_grain = {"hour": to_epoch_hours(F.col("timestamp"))}
    return AffectedScope(
        readings.withColumns(hourly_grain).select("hour", "city").distinct(),
        hourly_grain,
    )


def affected_days(
    readings: DataFrame, calendar: ReportingCalendar, open_days: OpenDays
) -> AffectedScope:
    """Return the open city-days that ``readings`` can affect.

    The group key excludes country, because the reading newly selected for an hour may have a
    different one. The days at both the start and end of each hour are included, because the
    superseded reading may fall on the other day.
    """
    timestamp = F.col("timestamp")
    city = F.col("city")
    reporting_day = F.explode(calendar.days_of_hour(timestamp, city)).alias(
        "reporting_day"
    )
    city_days = (
        readings.select(reporting_day, city).filter(open_days.is_open()).distinct()
    )
    return AffectedScope(
        city_days, {"reporting_day": calendar.day_in_city(timestamp, city)}
    )


def refresh_silver_hours(
    bronze: Table, silver: Table, delivery: Delivery, run: Run, tags: Tags | None = None
) -> WriteCounts:
    """Reselect the silver reading for each city-hour in ``delivery``, replacing the previous one."""
    hour_scope = affected_hours(delivery.rows)

    def replace_hours(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return replace_scope(
            existing_df, updates_df, hour_scope.groups, hour_scope.grain
        )

    # Deduplicate before filtering to the scope, so that skewed hours shrink before the shuffle.
    updates_df = hour_scope.readings_in(
        to_silver(bronze.read(delivery.days), run.clock, run.rules)
    )
    return silver.update(updates_df, replace_hours, delivery.days, tags)


def refresh_gold_days(
    silver: Table,
    gold: Table,
    delivery: Delivery,
    run: Run,
    tags: Tags | None = None,
    open_days: OpenDays = OpenDays(),
) -> WriteCounts:
    """Recompute each city-day that ``delivery`` can affect, deleting those left with no readings.

    Only the partitions containing the affected days are rewritten.
    """
    day_scope = affected_days(delivery.rows, run.calendar, open_days)

    def replace_days(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return replace_scope(existing_df, updates_df, day_scope.groups)

    days = collect_distinct_days(day_scope.groups, "reporting_day")
    # Aggregate before filtering to the scope, to shuffle one row per city-day, not per reading.
    aggregated_df = to_gold(
        silver.read(expand_days(days, MAX_DAYS_FROM_UTC)), run.clock, run.calendar
    )
    return gold.update(
        filter_to_scope(aggregated_df, day_scope.groups.hint("merge")),
        replace_days,
        days,
        tags,
    )
