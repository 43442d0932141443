"""The stages of the daily job.

Each stage reads its upstream table and can run independently. To load data from another source,
such as an archive, pass a DataFrame as the last argument; it is used instead of that table.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stratolake.functions.keys import SURROGATE_KEY
from stratolake.layers import reports
from stratolake.layers.bi import to_bi
from stratolake.layers.bronze import to_bronze
from stratolake.layers.bundles import BucketSpec, bucket_for_write, has_derived_key
from stratolake.layers.conform import conform_schema, to_quarantine
from stratolake.layers.gold import to_gold
from stratolake.layers.silver import to_silver
from stratolake.layers.staging import count_rows_per_file, to_staging
from stratolake.layers.stored_silver import merge_winners, silver_from_files
from stratolake.operators.merge import (
    require_no_conflicts,
    upsert,
    upsert_in_one_pass,
    upsert_within_partitions,
)
from stratolake.plans.incremental import refresh_gold_days, refresh_silver_hours
from stratolake.plans.lake import UPSTREAM_TABLES, Lake
from stratolake.plans.run import Run, StageReport
from stratolake.sources.days import Delivery, collect_distinct_days
from stratolake.sources.schemas import require_same_columns
from stratolake.sources.table import CombineFn, Tags, WriteCounts, mark_prepartitioned

log = logging.getLogger(__name__)


def run_staging(lake: Lake, run: Run, snapshot: DataFrame | None = None) -> StageReport:
    """Overwrite staging with the run date's snapshot; fail without writing if it is missing.

    Per-file row counts are written to ``staged_files``, and their totals are included in the report.
    """
    if snapshot is None:
        snapshot = lake.snapshots.read(run.run_date)
    loaded_at, observation = run.clock, Observation()
    per_file_df = count_rows_per_file(snapshot).observe(
        observation, F.expr("nvl(sum(row_count), 0) as rows")
    )
    file_counts = lake.staged_files.overwrite(
        per_file_df.withColumn("run_date", F.lit(run.run_date))
    )
    counts = lake.staging.overwrite(
        to_staging(snapshot, run.run_date, loaded_at),
        tags={"run_date": run.run_date.isoformat(), "loaded_at": loaded_at.isoformat()},
        allow_schema_change=True,
    )
    return report_stage(
        "staging",
        run,
        counts,
        rows_read=observation.get["rows"],
        files=file_counts.rows_written,
    )


def run_bronze(lake: Lake, run: Run, readings: DataFrame | None = None) -> StageReport:
    """Conform the staged rows and upsert them into bronze, quarantining those that fail to cast.

    The key determines the timestamp, so only the day partitions present in the batch are rewritten.
    Readings for closed days are written to the ``refused`` table.
    """
    is_staged = readings is None
    if is_staged:
        readings, details = _conform_staging(lake)
        tags = lake.lineage("bronze", snapshot_only=True)
    else:
        details, tags = {}, lake.present_lineage("bronze")
    bronze_df = to_bronze(readings, run.clock, run.source_system)
    if lake.closings.exists():
        is_expired = lake.open_days().is_expired(run.calendar)
        if not is_staged or lake.is_behind("refused"):
            lineage = (
                lake.lineage("refused")
                if is_staged
                else lake.present_lineage("refused")
            )
            details["rows_refused"] = lake.refused.append(
                bronze_df.filter(is_expired), lineage
            ).rows_written
        bronze_df = bronze_df.filter(~is_expired)
    if lake.bronze.exists():
        merge_fn = _make_merge_fn(_upsert_readings, run.strict)
        counts = lake.bronze.update(
            bronze_df, merge_fn, collect_distinct_days(bronze_df, "timestamp"), tags
        )
    else:
        counts = lake.bronze.append(bucket_for_write(bronze_df), tags)
    return report_stage("bronze", run, counts, **details)


def run_silver(lake: Lake, run: Run, bronze: DataFrame | None = None) -> StageReport:
    """Deduplicate bronze to one reading per city and hour, and load the result into silver."""
    if bronze is None and run.incremental and lake.lacks_only_the_snapshot("silver"):
        return _refresh_incrementally(lake, run, "silver", refresh_silver_hours)
    is_stored = bronze is None
    bronze, tags = _read_stage_input(lake, "silver", bronze)
    merge_fn = partial(merge_winners, bronze=bronze)
    if not is_stored:
        return _write_layer(
            lake, run, "silver", to_silver(bronze, run.clock, run.rules), merge_fn, tags
        )
    with silver_from_files(bronze, run.clock, run.rules) as silver_df:
        return _write_layer(lake, run, "silver", silver_df, merge_fn, tags)


def run_gold(lake: Lake, run: Run, silver: DataFrame | None = None) -> StageReport:
    """Load daily aggregates of silver into gold, leaving closed days unchanged."""
    open_days = lake.open_days()
    if silver is None and run.incremental and lake.lacks_only_the_snapshot("gold"):
        return _refresh_incrementally(
            lake, run, "gold", partial(refresh_gold_days, open_days=open_days)
        )
    silver, tags = _read_stage_input(lake, "gold", silver)
    gold_df = to_gold(silver, run.clock, run.calendar).filter(open_days.is_open())
    if run.incremental:
        gold_df = union_closed_days(lake, gold_df)
    return _write_daily_layer(lake, run, "gold", gold_df, tags)


def run_bi(lake: Lake, run: Run, gold: DataFrame | None = None) -> StageReport:
    """Load gold into the dashboard table. Every row is refreshed because its age has changed."""
    gold, tags = _read_stage_input(lake, "bi", gold)
    return _write_daily_layer(lake, run, "bi", to_bi(gold, run.clock), tags)


def run_city_summary(
    lake: Lake, run: Run, gold: DataFrame | None = None
) -> StageReport:
    """Rebuild the city summary from gold; schema changes are rejected."""
    gold, tags = _read_stage_input(lake, "city_summary", gold)
    counts = lake.city_summary.overwrite(reports.city_summary(gold, run.clock), tags)
    return report_stage("city_summary", run, counts)


def run_weekly_rollup(
    lake: Lake, run: Run, gold: DataFrame | None = None
) -> StageReport:
    """Rebuild the weekly rollup from gold; schema changes are rejected."""
    gold, tags = _read_stage_input(lake, "weekly_rollup", gold)
    counts = lake.weekly_rollup.overwrite(reports.weekly_rollup(gold, run.clock), tags)
    return report_stage("weekly_rollup", run, counts)


STAGES: dict[str, Callable[[Lake, Run], StageReport]] = {
    "staging": run_staging,
    "bronze": run_bronze,
    "silver": run_silver,
    "gold": run_gold,
    "bi": run_bi,
    "city_summary": run_city_summary,
    "weekly_rollup": run_weekly_rollup,
}


def union_closed_days(lake: Lake, open_days_df: DataFrame) -> DataFrame:
    """Union the open days' rows with the stored closed days' rows to form a complete gold table."""
    if not (lake.closings.exists() and lake.gold.exists()):
        return open_days_df
    return open_days_df.unionByName(
        lake.gold.read().filter(~lake.open_days().is_open())
    )


def report_stage(
    stage: str, run: Run, counts: WriteCounts, **details: object
) -> StageReport:
    """Log and return the report for a stage."""
    report = StageReport(
        stage, run.run_date, counts.rows_written, counts.rows_set_aside, details
    )
    log.log(logging.WARNING if counts.rows_set_aside else logging.INFO, "%s", report)
    return report


def _conform_staging(lake: Lake) -> tuple[DataFrame, dict[str, object]]:
    """Return the conformed staged readings and report details, quarantining rejected rows."""
    conformed = conform_schema(lake.staging.read())
    details = {
        "added_columns": conformed.added_columns,
        "retyped_columns": conformed.retyped_columns,
    }
    if conformed.rejected is not None and lake.is_behind("quarantine"):
        counts = lake.quarantine.append(
            to_quarantine(conformed.rejected), lake.lineage("quarantine")
        )
        details["rows_quarantined"] = counts.rows_written
    return conformed.readings, details


def _read_stage_input(
    lake: Lake, name: str, override_df: DataFrame | None
) -> tuple[DataFrame, Tags]:
    """Return the input DataFrame for table ``name`` and the lineage tags for its write."""
    if override_df is not None:
        return override_df, lake.present_lineage(name)
    return lake.table(UPSTREAM_TABLES[name]).read(), lake.lineage(name)


def _write_layer(
    lake: Lake, run: Run, name: str, df: DataFrame, merge_fn: CombineFn, tags: Tags
) -> StageReport:
    """Merge recomputed rows into a layer, or overwrite the layer in an incremental run."""
    if run.incremental:
        counts = lake.table(name).overwrite(df, tags)
    else:
        counts = lake.table(name).update(df, merge_fn, tags=tags)
    return report_stage(name, run, counts)


def _write_daily_layer(
    lake: Lake, run: Run, name: str, df: DataFrame, tags: Tags
) -> StageReport:
    """Write daily-grain rows with ``_write_layer``, bucketing large inputs."""
    if run.incremental or not lake.table(name).exists():
        df = bucket_for_write(df)
    return _write_layer(
        lake, run, name, df, _make_merge_fn(_upsert_days, run.strict), tags
    )


def _refresh_incrementally(
    lake: Lake, run: Run, name: str, refresh_fn: Callable[..., WriteCounts]
) -> StageReport:
    """Refresh only the part of a layer affected by the staged snapshot."""
    delivery = Delivery(conform_schema(lake.staging.read()).readings)
    tags = lake.lineage(name, snapshot_only=True)
    counts = refresh_fn(
        lake.table(UPSTREAM_TABLES[name]), lake.table(name), delivery, run, tags
    )
    return report_stage(name, run, counts)


def _upsert_readings(stored: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert readings within their storage buckets; use a join for small or skewed inputs."""
    if bucket_spec := BucketSpec.plan(stored, source):
        return mark_prepartitioned(
            upsert_within_partitions(stored, source, key, bucket_spec.deal)
        )
    return upsert(stored, source, key)


def _upsert_days(stored: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert daily rows, bucketing large inputs if every key is derived from its city and day."""
    require_same_columns(stored.schema, source.schema)
    bucket_spec = BucketSpec.plan(stored, source)
    if bucket_spec and not any(
        df.filter(~has_derived_key(df)).count() for df in (stored, source)
    ):
        return mark_prepartitioned(
            upsert_in_one_pass(stored, source, key, bucket_spec.gather)
        )
    return upsert_in_one_pass(stored, source, key)


def _make_merge_fn(
    upsert_fn: Callable[[DataFrame, DataFrame, str], DataFrame], strict: bool
) -> CombineFn:
    def merge(stored: DataFrame, source: DataFrame) -> DataFrame:
        if strict:
            require_no_conflicts(stored, source, SURROGATE_KEY)
        return upsert_fn(stored, source, SURROGATE_KEY)

    return merge
