"""Run configuration and per-stage reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timezone

from stratolake.functions.local_days import DEFAULT_CALENDAR, ReportingCalendar
from stratolake.functions.rules import DEFAULT_RULES, RangeRule
from stratolake.functions.timestamps import start_of_day
from stratolake.layers.bronze import SOURCE_SYSTEM


def today_in_utc() -> date:
    """Return the current UTC date, which scheduled runs use as their run date."""
    return datetime.now(timezone.utc).date()


@dataclass(frozen=True)
class Run:
    """Configuration for one run of the daily job.

    * ``stamped_at`` is the timestamp written to the audit columns. By default each stage uses its
      own wall-clock start time.
    * ``strict`` fails the stage on a merge conflict instead of quarantining the conflicting rows.
    * ``incremental`` rebuilds only the hours and days affected by the snapshot and deletes
      superseded rows, instead of recomputing and upserting entire layers.
    """

    run_date: date = field(default_factory=today_in_utc)
    stamped_at: datetime | None = None
    strict: bool = False
    incremental: bool = False
    rules: Sequence[RangeRule] = DEFAULT_RULES
    calendar: ReportingCalendar = DEFAULT_CALENDAR
    source_system: str = SOURCE_SYSTEM

    @property
    def clock(self) -> datetime:
        """The audit timestamp. Each stage reads it once so that all its rows share one value."""
        return self.stamped_at or datetime.now(timezone.utc).replace(tzinfo=None)

    def pinned(self) -> Run:
        """Return a copy with the clock fixed at the start of the run date, for reproducibility."""
        return replace(self, stamped_at=start_of_day(self.run_date))


@dataclass(frozen=True)
class StageReport:
    """The result of a stage. For a merge, ``rows_written`` covers the rewritten partitions."""

    stage: str
    run_date: date
    rows_written: int
    rows_set_aside: int
    details: Mapping[str, object]

    def __str__(self) -> str:
        counts = f"{self.rows_written} rows written, {self.rows_set_aside} set aside"
        details = "".join(
            f"; {name}: {value}" for name, value in self.details.items() if value
        )
        return f"{self.run_date} {self.stage}: {counts}{details}"
