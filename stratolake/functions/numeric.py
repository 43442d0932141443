"""Numeric helpers, including a deterministic mean that is independent of partitioning."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return F.when(is_finite(value), value)


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    last_index = F.size(values) - 1
    return (
        F.get(values, F.floor(last_index / 2)) + F.get(values, F.ceil(last_index / 2))
    ) / 2


def trimmed_mean_of_sorted(values: Column) -> Column:
    """Return the mean of a sorted array without its first and last values; null if none remain."""
    count = F.size(values) - 2
    total = F.aggregate(F.slice(values, 2, count), F.lit(0.0), lambda acc, x: acc + x)
    return F.when(count > 0, total / count)


def rounded_mean(column: str) -> Column:
    """Aggregate a column to its decimal mean, rounded to two places with ties away from zero.

    Floating-point summation is order-dependent, and means of two-decimal values often fall exactly
    on a rounding tie, so ``round(avg(x), 2)`` can change between runs. To avoid this, each value
    is added to one of four partial sums:

    * values with at most two decimal places (nearly all) are summed as integer hundredths for speed;
    * values with more decimal places are summed as decimals with scale 20;
    * magnitudes of 1e10 and above, which have at most seven places, are summed as wider decimals;
    * NaN, infinities and magnitudes of 1e20 and above are summed as doubles and propagate to the
      mean with floating-point semantics.

    Nulls are ignored; the result is null if there are no non-null values.
    """
    value = f"`{column}`"
    is_small = f"abs({value}) < 1e10"
    is_low_scale = f"rint({value} * 100) / 100 = {value}"
    hundredths_sum = f"sum(if({is_small} and {is_low_scale}, cast(rint({value} * 100) as bigint), 0))"
    high_scale_sum = f"sum(if({is_small} and not ({is_low_scale}), cast({value} as decimal(30,20)), null))"
    fits_decimal = f"abs({value}) < 1e20"
    large_sum = f"sum(if(not {is_small} and {fits_decimal}, cast({value} as decimal(27,7)), null))"
    overflow_sum = f"sum(if({fits_decimal}, 0, {value}))"
    count = f"nullif(count({value}), 0)"

    # Truncating the total to a multiple of 0.005 never moves the mean across a rounding boundary.
    total = f"cast({high_scale_sum} as decimal(37,20)) + cast({hundredths_sum} * 0.01 as decimal(19,2))"
    half_hundredths = f"coalesce(({total}) div 0.005, 2 * {hundredths_sum})"
    small_sum = f"cast({hundredths_sum} * 0.01 as decimal(19,2)) + nvl(cast({high_scale_sum} as decimal(26,7)), 0)"
    mean = f"nvl(double(({large_sum} + ({small_sum})) / {count}), {half_hundredths} / (200 * {count}))"
    return F.expr(f"round({mean} + {overflow_sum} / {count}, 2)")
