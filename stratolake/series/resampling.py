"""Resampling of irregular temperature readings to hourly and daily series."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratolake.functions.local_days import DEFAULT_CALENDAR, ReportingCalendar
from stratolake.functions.timestamps import (
    HOUR,
    MICROSECOND,
    to_epoch_hours,
    from_epoch_hours,
    whole_units_between,
)
from stratolake.layers.silver import filter_valid
from stratolake.operators.sequences import ORDER_COLUMNS
from stratolake.operators.slices import SLICE_COLUMNS, slice_series
from stratolake.sources.schemas import PLACE_KEY, PLACE_DAY_KEY
from stratolake.sources.selections import (
    filter_keyed_readings,
    select_trusted_temperatures,
)


def interpolate_hourly_gaps(silver: DataFrame, max_missing: int = 6) -> DataFrame:
    """Return hourly temperatures per city, linearly filling gaps of up to ``max_missing`` hours.

    Each city's hours are partitioned into blocks that overlap the first hours of the next block,
    so a gap at a block boundary can be interpolated without a window over the city's full history.
    """
    max_distance = max_missing + 1
    block_hours = 100 * max_distance
    hour = F.col("hour")
    step = F.col("step")
    temperature = F.col("temperature")
    primary_block = F.floor(hour / block_hours)
    target_blocks = F.array_distinct(
        F.array(primary_block, F.floor((hour - max_distance) / block_hours))
    )
    block_window = Window.partitionBy("block", "city").orderBy("hour")
    with_deltas = (
        filter_keyed_readings(filter_valid(silver))
        .filter(temperature.isNotNull())
        .select("city", to_epoch_hours(F.col("timestamp")).alias("hour"), "temperature")
        .withColumn("block", F.explode(target_blocks))
        .withColumn("distance", F.lead(hour).over(block_window) - hour)
        .withColumn("rise", F.lead(temperature).over(block_window) - temperature)
        .filter(F.col("block") == primary_block)
    )

    distance = F.col("distance")
    hours_to_fill = F.when(distance <= max_distance, distance - 1).otherwise(0)
    interpolated = F.round(temperature + F.col("rise") * step / distance, 4)
    return with_deltas.withColumn(
        "step", F.explode(F.sequence(F.lit(0), hours_to_fill))
    ).select(
        "city",
        from_epoch_hours(hour + step).alias("hour_start"),
        F.when(step > 0, interpolated).otherwise(temperature).alias("temperature"),
        (step > 0).alias("is_filled"),
    )


def compute_time_weighted_means(
    readings: DataFrame,
    max_hold: timedelta = 3 * HOUR,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Compute daily mean temperatures, weighting each reading by its duration.

    A reading is carried forward until the place's next reading, for at most ``max_hold``. Among
    readings with the same timestamp, only the one with the highest id therefore has any weight.
    Time that extends into the next reporting day is attributed to that day.
    """
    if max_hold > 23 * HOUR:
        raise ValueError(
            "max_hold must not exceed the shortest reporting day, 23 hours"
        )
    slices = _aggregate_slice_durations(
        select_trusted_temperatures(readings), max_hold, calendar
    )

    # Add each slice's last reading, whose duration depends on the start of the next slice.
    city, day, start, end, split_time = map(
        F.col, ("city", "day", "last", "held_until", "cut")
    )
    next_slice_start = F.lead("first").over(
        Window.partitionBy(*PLACE_KEY).orderBy("last", "last_id")
    )
    segments = F.array(
        _duration_struct(day, F.col("micros"), "mean"),
        _duration_struct(
            day, whole_units_between(start, split_time, MICROSECOND), "last_temperature"
        ),
        _duration_struct(
            F.date_add(day, 1),
            whole_units_between(split_time, end, MICROSECOND),
            "last_temperature",
        ),
    )
    return (
        slices.withColumn(
            "held_until", F.least(next_slice_start, start + F.lit(max_hold))
        )
        .withColumn("cut", F.least(end, calendar.day_start(F.date_add(day, 1), city)))
        .select(*PLACE_KEY, F.inline(segments))
        .filter("micros > 0")
        .groupBy(*PLACE_DAY_KEY)
        .agg(
            F.expr("sum(micros) / 1e6").alias("covered_seconds"),
            F.expr("sum(temperature * micros) / sum(micros)").alias("mean_temperature"),
        )
    )


def _aggregate_slice_durations(
    temperatures: DataFrame, max_hold: timedelta, calendar: ReportingCalendar
) -> DataFrame:
    """Compute the total duration and time-weighted ``mean`` per slice of a reporting day.

    Both exclude the slice's last reading.
    """
    timestamp = F.col("timestamp")
    with_day = temperatures.withColumn(
        "day", calendar.day_in_city(timestamp, F.col("city"))
    )
    series = slice_series(with_day, PLACE_KEY, ORDER_COLUMNS, "day")
    next_timestamp = F.lead(timestamp).over(series.within_slice())
    max_hold_micros = max_hold // MICROSECOND
    return (
        series.rows.withColumn(
            "pause", whole_units_between(timestamp, next_timestamp, MICROSECOND)
        )
        .withColumn(
            "held", F.expr(f"if(pause > {max_hold_micros}, {max_hold_micros}, pause)")
        )
        .groupBy(*SLICE_COLUMNS, *PLACE_KEY, "day")
        .agg(
            F.min(timestamp).alias("first"),
            F.max(timestamp).alias("last"),
            F.sum("held").alias("micros"),
            F.expr("try_divide(sum(temperature * held), sum(held))").alias("mean"),
            F.expr("max(if(held is null, id, null))").alias("last_id"),
            F.expr("max(if(held is null, temperature, null))").alias(
                "last_temperature"
            ),
        )
    )


def _duration_struct(day: Column, micros: Column, temperature_col: str) -> Column:
    return F.struct(
        day.alias("reporting_day"),
        micros.alias("micros"),
        F.col(temperature_col).alias("temperature"),
    )
