"""Time-based partitioning, so that an update reads and rewrites only the affected partitions."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stratolake.sources.days import Days

PERIODS = ("day", "month", "year")
PERIOD_SETTING = "spark.stratolake.partitionPeriod"
UNDATED = "undated"


@dataclass(frozen=True)
class Partitioning:
    """One partition per ``period`` of a date or timestamp column, labelled with its start date.

    Up to ``writers`` tasks write a partition in parallel, even if it is small in bytes.
    """

    column: str
    period: str = "day"
    writers: int = 1

    def __post_init__(self) -> None:
        if self.period not in PERIODS:
            raise ValueError(f"period must be one of {PERIODS}, not {self.period!r}")

    @classmethod
    def for_readings(
        cls, spark: SparkSession, column: str = "timestamp"
    ) -> Partitioning:
        """Partition by ``PERIOD_SETTING``; the daily default avoids rewriting unaffected days."""
        return cls(column, spark.conf.get(PERIOD_SETTING, "day"))

    def for_daily_rows(self) -> Partitioning:
        """Return the partitioning for daily aggregates of these readings."""
        return Partitioning("reporting_day", self.period)

    def for_copies(self) -> Partitioning:
        """Return the partitioning for a table that retains duplicate rows.

        Duplicates compress so well that a partition with many rows can be tiny in bytes, so this
        uses more writers.
        """
        return Partitioning(self.column, self.period, writers=16)

    def label(self) -> Column:
        """Build the expression for each row's partition label."""
        day = F.col(self.column).cast("date")
        period_start = day if self.period == "day" else F.trunc(day, self.period)
        return F.coalesce(period_start.cast("string"), F.lit(UNDATED))

    def holding(self, days: Days, labels: Collection[str]) -> set[str]:
        """Prune ``labels`` to the partitions that cover any of ``days``."""
        periods = {self._period_of(day) for day in days}
        return {label for label in labels if self._period_of(label) in periods}

    def reaching(self, day: int, labels: Collection[str]) -> set[str]:
        """Prune ``labels`` to the partitions that cover ``day`` or any later day."""
        start_period = self._period_of(day)
        return {
            label
            for label in labels
            if label != UNDATED and self._period_of(label) >= start_period
        }

    def _period_of(self, day: int | str | None) -> int | None:
        if day in (None, UNDATED):
            return None
        # Unlike Python's datetime, NumPy supports the extreme years that a faulty clock can report.
        period = np.datetime64(day, "D").astype(f"datetime64[{self.period[0].upper()}]")
        return int(period.astype(int))
