"""Retention for closed reporting days: their metrics are final, so their readings can expire."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratolake.functions.local_days import MAX_DAYS_FROM_UTC, ReportingCalendar
from stratolake.functions.timestamps import start_of_day, utc_literal


@dataclass(frozen=True)
class OpenDays:
    """The open reporting days, from ``first`` onwards. All days are open if ``first`` is None."""

    first: date | None = None

    def is_open(self) -> Column:
        """Return whether a daily row can be updated; never null. A null day is always open."""
        if self.first is None:
            return F.lit(True)
        return F.isnull("reporting_day") | (F.col("reporting_day") >= self.first)

    def is_expired(self, calendar: ReportingCalendar) -> Column:
        """Return whether a reading's entire UTC hour falls in its city's closed days; never null.

        An hour that overlaps an open day retains all its readings, since hourly deduplication may
        select any of them.
        """
        if self.first is None:
            return F.lit(False)
        timestamp = F.col("timestamp")
        # Implied by the exact check, but can be pushed down to Parquet to skip later files.
        upper_bound = utc_literal(
            start_of_day(self.first + timedelta(days=MAX_DAYS_FROM_UTC))
        )
        last_day = F.array_max(calendar.days_of_hour(timestamp, F.col("city")))
        return (
            timestamp.isNotNull() & (timestamp < upper_bound) & (last_day < self.first)
        )
