"""Detection of temperature sensor faults that range rules do not catch."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions.numeric import is_finite
from stratolake.functions.rules import is_plausible
from stratolake.functions.timestamps import HOUR
from stratolake.operators.clipping import sigma_clip
from stratolake.operators.ranking import deduplicate
from stratolake.operators.sequences import filter_by_neighbours, find_runs
from stratolake.sources.schemas import PLACE_KEY
from stratolake.sources.selections import filter_keyed_readings


def detect_stuck_runs(
    readings: DataFrame, min_readings: int = 6, min_duration: timedelta = 3 * HOUR
) -> DataFrame:
    """Return runs of consecutive readings in which a place reports an identical temperature."""
    return (
        find_runs(
            _select_temperatures(readings),
            PLACE_KEY,
            "temperature",
            min_length=min_readings,
        )
        .filter(F.col("run_end") >= F.col("run_start") + F.lit(min_duration))
        .selectExpr(
            "first_id",
            *PLACE_KEY,
            "run_start",
            "run_end",
            "temperature",
            "length as readings",
        )
    )


def detect_spikes(
    readings: DataFrame, threshold: float = 8, max_gap: timedelta = 2 * HOUR
) -> DataFrame:
    """Return readings more than ``threshold`` degrees above or below both adjacent readings."""
    plausible = _select_temperatures(readings).filter(is_plausible("temperature"))
    gap = F.expr("greatest(timestamp - previous.timestamp, next.timestamp - timestamp)")
    diff_prev = F.expr("round(temperature - previous.temperature, 2)")
    diff_next = F.expr("round(temperature - next.temperature, 2)")
    is_spike = ((diff_prev > threshold) & (diff_next > threshold)) | (
        (diff_prev < -threshold) & (diff_next < -threshold)
    )
    spikes = filter_by_neighbours(
        plausible, PLACE_KEY, (gap <= F.lit(max_gap)) & is_spike
    )
    return spikes.select(
        *plausible.columns,
        diff_prev.alias("diff_previous"),
        diff_next.alias("diff_next"),
    )


def compute_plausible_limits(
    readings: DataFrame, num_stddevs: float = 3, min_readings: int = 20
) -> DataFrame:
    """Derive temperature limits per place and UTC calendar month by sigma-clipping its readings."""
    month = F.month(F.col("timestamp").cast("date")).alias("calendar_month")
    temperatures = deduplicate(
        _select_temperatures(readings).select("id", *PLACE_KEY, month, "temperature")
    )
    group_keys = [*PLACE_KEY, "calendar_month"]
    mean = F.col("mean")
    margin = F.col("stddev") * num_stddevs
    clipped = sigma_clip(temperatures, group_keys, "temperature", num_stddevs)
    return clipped.filter(F.col("size") >= min_readings).select(
        *group_keys,
        F.col("size").alias("readings"),
        F.col("kept").alias("kept_readings"),
        F.col("passes").alias("rounds"),
        mean.alias("mean_temperature"),
        F.col("stddev").alias("stddev_temperature"),
        (mean - margin).alias("lower_limit"),
        (mean + margin).alias("upper_limit"),
    )


def _select_temperatures(readings: DataFrame) -> DataFrame:
    finite_readings = filter_keyed_readings(readings).filter(
        is_finite(F.col("temperature"))
    )
    return finite_readings.select("id", *PLACE_KEY, "timestamp", "temperature")
