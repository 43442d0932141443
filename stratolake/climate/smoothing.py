"""Moving averages of daily temperature, computed over calendar days to account for gaps."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stratolake.sources.schemas import PLACE_KEY, PLACE_DAY_KEY
from stratolake.sources.selections import select_daily_series

# Small enough to be negligible at double precision, while its inverse is still far from overflow.
_NEGLIGIBLE_WEIGHT = 1e-100


def build_indexed_series(daily_df: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Return daily temperatures with a ``day_number``, and a per-place window ordered by it."""
    series_df = select_daily_series(daily_df, "avg_temperature")
    indexed_df = series_df.withColumn("day_number", F.unix_date("reporting_day"))
    return indexed_df, Window.partitionBy(*PLACE_KEY).orderBy("day_number")


def compute_rolling_means(
    daily_df: DataFrame, window_sizes: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute the trailing mean and day count per window size, and the day-over-day change."""
    series_df, place_window = build_indexed_series(daily_df)
    rolling_columns = []
    for size in window_sizes:
        trailing_window = place_window.rangeBetween(1 - size, 0)
        rolling_columns.append(F.count("*").over(trailing_window).alias(f"days_{size}"))
        rolling_columns.append(
            F.avg("avg_temperature").over(trailing_window).alias(f"mean_{size}")
        )
    previous_day_temperature = F.max("avg_temperature").over(
        place_window.rangeBetween(-1, -1)
    )
    change = F.round(F.col("avg_temperature") - previous_day_temperature, 2)
    return series_df.select(
        *PLACE_DAY_KEY, "avg_temperature", *rolling_columns, change.alias("day_change")
    )


def compute_exponential_means(daily_df: DataFrame, decay: float = 0.8) -> DataFrame:
    """Compute an exponential moving average of temperature, applying ``decay`` per calendar day.

    The recurrence unrolls to a sum of daily contributions decayed by age, which becomes a
    cumulative sum once all terms are scaled to a common day. The scale factor grows without bound,
    so it is reset for each block of days. Blocks are long enough that only the immediately
    preceding block still has non-negligible weight.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    block_days = math.ceil(math.log(_NEGLIGIBLE_WEIGHT) / math.log(decay))
    series_df, place_window = build_indexed_series(daily_df)
    day = F.col("day_number")
    prior_weight = F.coalesce(
        F.pow(decay, day - F.lag(day).over(place_window)), F.lit(0.0)
    )
    decay_factor = F.pow(decay, F.pmod(day, F.lit(block_days)))
    terms_df = series_df.withColumns(
        {
            "block": F.floor(day / block_days),
            "term": (1 - prior_weight) * F.col("avg_temperature") / decay_factor,
        }
    )

    running_sum = F.sum("term").over(
        Window.partitionBy(*PLACE_KEY, "block").orderBy("day_number")
    )
    block_window = Window.partitionBy(*PLACE_KEY).orderBy("block")
    previous_block_sum = F.coalesce(
        F.sum("term").over(block_window.rangeBetween(-1, -1)), F.lit(0.0)
    )
    smoothed = (running_sum + previous_block_sum * decay**block_days) * decay_factor
    return terms_df.select(
        *PLACE_DAY_KEY, "avg_temperature", smoothed.alias("smoothed")
    )
