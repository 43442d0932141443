"""Helpers for sets of days, which define the scope of an incremental update."""

from collections.abc import Set
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratolake.functions.timestamps import day_number

# Days since 1970-01-01; None represents rows with a null date.
Days = Set[int | None]

_MAX_RANGES = 32


@dataclass(frozen=True)
class Delivery:
    """A batch of incoming readings."""

    rows: DataFrame

    @cached_property
    def days(self) -> Days:
        """The distinct UTC days in the batch, cached for reuse by every table it updates."""
        return collect_distinct_days(self.rows, "timestamp")


def collect_distinct_days(df: DataFrame, column: str) -> Days:
    """Collect the distinct days in a date or timestamp column. The calendar bounds the result size."""
    return {row[0] for row in df.select(day_number(F.col(column))).distinct().collect()}


def expand_days(days: Days, margin_days: int) -> Days:
    """Return ``days`` plus every day within ``margin_days`` before or after any of them."""
    offsets = range(-margin_days, margin_days + 1)
    return {None if day is None else day + offset for day in days for offset in offsets}


def is_on_days(column: str, days: Days) -> Column:
    """Build a predicate that is true if a date or timestamp falls on one of ``days``; never null.

    Up to ``_MAX_RANGES`` runs of consecutive days are expressed as range filters, so that
    predicate pushdown can skip whole Parquet row groups.
    """
    quoted_column = f"`{column}`"
    sorted_days = sorted(days - {None})
    starts = [day for day in sorted_days if day - 1 not in days]
    ends = [day + 1 for day in sorted_days if day + 1 not in days]
    if len(starts) > _MAX_RANGES:
        predicate = f"unix_date(cast({quoted_column} as date)) in ({', '.join(map(str, sorted_days))})"
    else:
        predicate = " or ".join(
            f"{quoted_column} >= date_from_unix_date({start}) and {quoted_column} < date_from_unix_date({end})"
            for start, end in zip(starts, ends)
        )
    null_clause = "is null or" if None in days else "is not null and"
    return F.expr(f"{quoted_column} {null_clause} ({predicate or 'false'})")
