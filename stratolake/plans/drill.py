"""Fault injection for recovery drills: crash a run just before a commit to test the restart."""

import copy
from contextlib import suppress

from stratolake.plans.daily import run_daily_job
from stratolake.plans.lake import Lake
from stratolake.plans.run import Run
from stratolake.sources.table import Table, TableVersion


class _SimulatedCrash(Exception):
    pass


class _CrashBeforePublishTable(Table):
    def _publish(self, version: TableVersion) -> None:
        raise _SimulatedCrash


def simulate_crash_during_write(lake: Lake, run: Run, table_name: str) -> None:
    """Run the job, aborting after the files of ``table_name`` are written but not yet published."""
    target_table = lake.table(table_name)
    crashing_lake = copy.copy(lake)
    setattr(
        crashing_lake,
        table_name,
        _CrashBeforePublishTable(target_table.location, target_table.partitioning),
    )
    with suppress(_SimulatedCrash):
        run_daily_job(crashing_lake, run)
