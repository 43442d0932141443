"""Backfill a range of missed run dates."""

import logging
from dataclasses import dataclass, replace
from datetime import date, timedelta

from stratolake.plans.daily import run_daily_job
from stratolake.plans.lake import REPORTS, Lake
from stratolake.plans.run import Run, StageReport

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillResult:
    """The outcome of a backfill."""

    loaded_dates: list[date]
    missing_dates: list[date]
    stages: list[StageReport]


def backfill(
    lake: Lake,
    start_date: date,
    end_date: date,
    config: Run | None = None,
    rerun: bool = False,
) -> BackfillResult:
    """Load the snapshots from ``start_date`` through ``end_date`` as if the job had run each day.

    Each run's clock is pinned to the start of its date. Dates without a snapshot are skipped and
    reported. A restarted backfill resumes from the date where it stopped. If an earlier date is
    missing from the layers, or ``rerun`` is set, it starts from ``start_date`` so that later
    corrections are still applied last.
    """
    if start_date > end_date:
        raise ValueError(
            f"the first date {start_date} lies after the last date {end_date}"
        )
    snapshot_dates = set(lake.snapshots.dates())
    date_range = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    missing_dates = [day for day in date_range if day not in snapshot_dates]
    if missing_dates:
        log.warning("no snapshot for %s", ", ".join(map(str, missing_dates)))

    pending_dates = [day for day in date_range if day in snapshot_dates]
    if not rerun:
        pending_dates = pending_dates[_count_completed_dates(lake, pending_dates) :]
    stage_reports = (
        _load_in_order(lake, pending_dates, config or Run(), rerun)
        if pending_dates
        else []
    )
    return BackfillResult(pending_dates, missing_dates, stage_reports)


def _load_in_order(
    lake: Lake, dates: list[date], config: Run, rerun: bool
) -> list[StageReport]:
    # Fully overwritten tables keep no history, so build them only once, on the last date.
    deferred_tables = ("bi", *REPORTS) if config.incremental else REPORTS
    stage_reports = []
    for run_date in dates:
        run = replace(config, run_date=run_date).pinned()
        stage_reports += run_daily_job(
            lake, run, rerun, () if run_date == dates[-1] else deferred_tables
        )
    return stage_reports


def _count_completed_dates(lake: Lake, dates: list[date]) -> int:
    """Count the completed ``dates``, or return 0 unless they start with the latest bronze loads.

    A date that was only staged doesn't count: the next snapshot overwrites staging, whereas every
    later run propagates bronze data to the downstream layers. The last date loaded into bronze is
    resumed, unless another date has been staged since and a later one is still pending.
    """
    loaded_dates = lake.run_dates("bronze", len(dates))
    if not loaded_dates or loaded_dates[-1] not in dates:
        return 0
    started_dates = dates[: dates.index(loaded_dates[-1]) + 1]
    if loaded_dates[-len(started_dates) :] != started_dates:
        return 0
    skip_last_started = (
        started_dates != dates and lake.run_dates("staging", 1) != started_dates[-1:]
    )
    return len(started_dates) if skip_last_started else len(started_dates) - 1
