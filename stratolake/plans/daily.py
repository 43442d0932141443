"""Orchestrate the pipeline stages for a single run date."""

from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target

from stratolake.plans.export import export_dashboard
from stratolake.plans.lake import REPORTS, Lake
from stratolake.plans.run import Run, StageReport
from stratolake.plans.stages import STAGES, run_staging


def run_daily_job(
    lake: Lake,
    run: Run,
    rerun: bool = False,
    deferred_tables: Collection[str] = (),
    export_root: str | None = None,
) -> list[StageReport]:
    """Load the run date's snapshot through all layers and rebuild both reports.

    Each table records its input version in the same commit that publishes its rows. Restarting the
    job for the same date therefore resumes at the first incomplete stage and never applies a stage
    twice. ``rerun`` restages the snapshot, which causes all stages to run again. A failed stage
    raises, so its downstream stages don't run. If ``export_root`` is set, the job finishes by
    exporting the dashboard table and both reports for the run date.
    """
    is_staged = lake.run_dates("staging", 1) == [run.run_date]
    stage_reports = [] if is_staged and not rerun else [run_staging(lake, run)]
    stage_reports += run_pending_stages(lake, run, deferred_tables)
    if export_root:
        export_dashboard(lake, export_root, run.run_date)
    return stage_reports


def run_pending_stages(
    lake: Lake, run: Run, deferred_tables: Collection[str] = ()
) -> list[StageReport]:
    """Run each stage after staging whose table is stale, in dependency order.

    ``deferred_tables`` lists tables downstream of gold to leave for a later run.
    """
    stage_reports = []
    for name in ("bronze", "silver", "gold"):
        if lake.is_behind(name):
            stage_reports.append(STAGES[name](lake, run))
    downstream_tables = [
        name for name in ("bi", *REPORTS) if name not in deferred_tables
    ]
    return stage_reports + _run_concurrently(
        lake, run, list(filter(lake.is_behind, downstream_tables))
    )


def run_reports(lake: Lake, run: Run) -> list[StageReport]:
    """Rebuild both reports from the stored gold table."""
    return _run_concurrently(lake, run, REPORTS)


def _run_concurrently(
    lake: Lake, run: Run, stage_names: Sequence[str]
) -> list[StageReport]:
    """Run independent stages concurrently. A failure in one does not cancel the others."""
    wrap_thread_target = inheritable_thread_target(lake.spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(wrap_thread_target(STAGES[name]), lake, run)
            for name in stage_names
        ]
    return [future.result() for future in futures]
