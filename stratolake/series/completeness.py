"""Reporting gaps and coverage, regardless of the quality of the readings."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratolake.functions.local_days import DEFAULT_CALENDAR, ReportingCalendar
from stratolake.functions.timestamps import (
    HOUR,
    hours_between,
    utc_literal,
    whole_units_between,
)
from stratolake.operators.spans import build_block_spans
from stratolake.sources.schemas import PLACE_KEY
from stratolake.sources.selections import filter_keyed_readings


def detect_outages(
    readings: DataFrame, as_of: datetime, longer_than_hours: int = 6
) -> DataFrame:
    """Return long reporting gaps per place, either between readings or still open at ``as_of``."""
    spans = build_block_spans(
        filter_keyed_readings(readings), PLACE_KEY, longer_than_hours
    )
    next_span_start = F.lead("span_start").over(
        Window.partitionBy(*PLACE_KEY).orderBy("span_start")
    )
    gap_start = F.col("span_end")
    gap_end = F.coalesce("resumed", utc_literal(as_of))
    return (
        spans.withColumn("resumed", next_span_start)
        .filter(gap_end - gap_start > F.lit(longer_than_hours * HOUR))
        .select(
            *PLACE_KEY,
            gap_start.alias("gap_start"),
            gap_end.alias("gap_end"),
            hours_between(gap_start, gap_end).alias("gap_hours"),
            F.isnull("resumed").alias("is_open"),
        )
    )


def coverage(
    readings: DataFrame, calendar: ReportingCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute the fraction of hours with a reading for each day from a city's first to its last.

    Hours are counted from the start of the reporting day, which has 23 or 25 on DST transitions.
    """
    city = F.col("city")
    day = F.col("reporting_day")
    timestamp = F.col("timestamp")
    day_start = calendar.day_start(day, city)
    reported_days = (
        filter_keyed_readings(readings)
        .withColumn("reporting_day", calendar.day_in_city(timestamp, city))
        .withColumn("slot", whole_units_between(day_start, timestamp, HOUR).cast("int"))
        .groupBy("city", "reporting_day")
        .agg(F.expr("bit_count(bit_or(shiftleft(1L, slot)))").alias("slots"))
    )

    # Explode each reported day to generate rows for the missing days before the next one.
    days_to_next = F.datediff(
        F.lead(day).over(Window.partitionBy("city").orderBy(day)), day
    )
    all_days = (
        reported_days.withColumn("days", F.coalesce(days_to_next, F.lit(1)))
        .withColumn("step", F.expr("explode(sequence(0, days - 1))"))
        .withColumn("reporting_day", F.date_add(day, "step"))
    )
    day_end = calendar.day_start(F.date_add(day, 1), city)
    return all_days.select(
        "city",
        "reporting_day",
        whole_units_between(day_start, day_end, HOUR)
        .cast("int")
        .alias("expected_hours"),
        F.expr("if(step = 0, slots, 0)").alias("covered_hours"),
    ).withColumn("coverage", F.expr("covered_hours / expected_hours"))
