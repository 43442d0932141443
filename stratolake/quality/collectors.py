"""Detect errors caused by the collector rather than the sensor: unit mismatches and clock skew."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratolake.functions.numeric import median_of_sorted
from stratolake.functions.rules import PLAUSIBLE_RANGES
from stratolake.functions.timestamps import to_epoch_seconds
from stratolake.operators.ranking import deduplicate
from stratolake.operators.totals import with_exclusive_prefix_sums
from stratolake.sources.schemas import PLACE_KEY


@dataclass(frozen=True)
class UnitConversion:
    """A linear conversion from an incorrect unit to a measure's expected unit."""

    measure: str
    name: str
    factor: float = 1.0
    offset: float = 0.0

    def repair(self) -> Column:
        """Return a correction struct if the value is plausible only after conversion, else null."""
        raw_value = F.col(self.measure)
        plausible_range = PLAUSIBLE_RANGES[self.measure]
        converted = raw_value * self.factor + self.offset
        correction = F.struct(
            F.lit(self.measure).alias("measure"),
            raw_value.alias("sent_value"),
            F.lit(self.name).alias("sent_unit"),
            F.round(converted, 2).alias("repaired_value"),
        )
        return F.when(
            ~raw_value.between(*plausible_range) & converted.between(*plausible_range),
            correction,
        )


# Fahrenheit is excluded because its values are indistinguishable from those of a faulty sensor.
UNIT_CONVERSIONS = (
    UnitConversion("temperature", "K", offset=-273.15),
    UnitConversion("feels_like", "K", offset=-273.15),
    UnitConversion("pressure", "Pa", factor=0.01),
    UnitConversion("pressure", "kPa", factor=10.0),
    UnitConversion("pressure", "inHg", factor=33.8639),
)


def find_unit_mismatches(
    readings: DataFrame, conversions: Sequence[UnitConversion] = UNIT_CONVERSIONS
) -> DataFrame:
    """Return one row per id and measure reported in the wrong unit, with the converted value.

    The range rules reject a temperature in kelvin but let a pressure in pascals into the daily
    averages. Both can be recovered by converting them.
    """
    corrections = F.array(*(conversion.repair() for conversion in conversions))
    candidates_df = readings.select(
        "id", *PLACE_KEY, "timestamp", F.inline(corrections)
    )
    return deduplicate(candidates_df.filter("measure is not null"), ["id", "measure"])


def find_future_timestamps(
    readings: DataFrame, min_hours: float = 4, num_neighbors: int = 7
) -> DataFrame:
    """Find readings timestamped more than ``min_hours`` ahead of their neighbors in arrival order.

    A collector that sends local time as UTC assigns its readings to the wrong hours and days. Ids
    increase in arrival order and are used only for ordering. ``hours_ahead`` is measured from the
    rolling median timestamp of the reading and up to ``num_neighbors`` rows on each side, which is
    robust to a few late-arriving readings. The reading must also be later than most of the
    following rows, which avoids false positives right after a gap in the data.
    """
    timestamps_df = deduplicate(
        readings.filter("timestamp is not null").select("id", *PLACE_KEY, "timestamp")
    )
    indexed_df = with_exclusive_prefix_sums(
        timestamps_df.withColumn("one", F.lit(1)), ["id"], {"position": "one"}
    )

    # Partition the window by block. Rows near a boundary are replicated into the adjacent block
    # so that window frames are complete.
    def block_at(offset: int) -> Column:
        return F.floor((F.col("position") + offset) / (100 * num_neighbors))

    epoch_seconds = to_epoch_seconds(F.col("timestamp"))
    blocks = F.explode(
        F.array_distinct(F.array(block_at(-num_neighbors), block_at(num_neighbors)))
    )
    replicated_df = indexed_df.select(
        "*", epoch_seconds.alias("second"), blocks.alias("block")
    )

    def collect_sorted_seconds(frame_start: int) -> Column:
        window = (
            Window.partitionBy("block")
            .orderBy("position")
            .rowsBetween(frame_start, num_neighbors)
        )
        return F.sort_array(F.collect_list("second").over(window))

    hours_ahead = (F.col("second") - median_of_sorted(F.col("around"))) / 3600
    is_ahead_of_following = (F.size("after") == 0) | (
        F.col("second") > median_of_sorted(F.col("after"))
    )
    return (
        replicated_df.withColumns(
            {
                "around": collect_sorted_seconds(-num_neighbors),
                "after": collect_sorted_seconds(1),
            }
        )
        .filter(
            (F.col("block") == block_at(0))
            & (hours_ahead > min_hours)
            & is_ahead_of_following
        )
        .select("id", *PLACE_KEY, "timestamp", hours_ahead.alias("hours_ahead"))
    )
