"""Named queries that run pipeline stages on a data directory and return the stored results.

Each query uses an isolated lake in the shared scratch space, so it can run alongside production.
A single-layer query persists that layer and its input; layers further upstream stay lazy.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.layers.bronze import to_bronze
from stratolake.layers.gold import to_gold, add_daily_key
from stratolake.layers.silver import to_silver
from stratolake.layers.staging import count_rows_per_file, to_staging
from stratolake.plans import stages
from stratolake.plans.backfill import backfill
from stratolake.plans.daily import run_pending_stages, run_daily_job
from stratolake.plans.drill import simulate_crash_during_write
from stratolake.plans.export import export_dashboard, export_path
from stratolake.plans.incremental import refresh_gold_days, refresh_silver_hours
from stratolake.plans.lake import Lake, create_scratch_lake
from stratolake.plans.preview import LayerState, Preview
from stratolake.plans.repair import repair_lake
from stratolake.plans.retention import close_days_before, count_rows_per_city_day
from stratolake.plans.run import Run
from stratolake.sources import datasets
from stratolake.sources.days import Delivery
from stratolake.sources.schemas import READINGS_SCHEMA
from stratolake.sources.scratch import materialize, create_scratch_folder
from stratolake.sources.snapshots import with_source_file

FIRST_RUN = Run(datasets.RAW_DATE).pinned()
SECOND_RUN = Run(datasets.NEXT_DATE).pinned()
RESHAPED_RUN = Run(datasets.RESHAPED_DATE).pinned()
REPAIR_RUN = Run(date(2025, 1, 8)).pinned()
FIRST_OPEN_DAY = date(2024, 10, 6)


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all backlog snapshots, including the source file and run date of each row."""
    return _add_backlog(create_scratch_lake(spark), data_dir).snapshots.read_all(
        READINGS_SCHEMA
    )


def source_file_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each source file of the backlog snapshots."""
    return count_rows_per_file(snapshot_scan(spark, data_dir))


def staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging after the latest backlog snapshot overwrites the earliest one."""
    lake = _add_backlog(create_scratch_lake(spark), data_dir)
    dates = lake.snapshots.dates()
    if not dates:
        empty_df = lake.snapshots.read_all(READINGS_SCHEMA).drop("run_date")
        return to_staging(empty_df, FIRST_RUN.run_date, FIRST_RUN.clock)
    for run_date in (dates[0], dates[-1]):
        stages.run_staging(lake, Run(run_date).pinned())
    return lake.staging.read()


def staging_schema_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging after a snapshot with a different schema overwrites a regular one."""
    lake = create_scratch_lake(spark)
    lake.snapshots.publish(datasets.next_readings(spark, data_dir), SECOND_RUN.run_date)
    lake.snapshots.publish(
        datasets.reshaped_readings(spark, data_dir), RESHAPED_RUN.run_date
    )
    for run in (SECOND_RUN, RESHAPED_RUN):
        stages.run_staging(lake, run)
    return lake.staging.read()


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after its initial load from staging."""
    return _load_export_to_bronze(datasets.raw_readings(spark, data_dir), FIRST_RUN)


def bronze_conform_reshaped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after loading the reshaped snapshot; rows that fail to cast are quarantined."""
    return _load_export_to_bronze(
        datasets.reshaped_readings(spark, data_dir), RESHAPED_RUN
    )


def bronze_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after upserting the next snapshot."""
    return _lake_after_two_runs(spark, data_dir, later_stages=()).bronze.read()


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after its initial load from bronze."""
    return _lake_after_first_run(spark, data_dir, ["silver"]).silver.read()


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after a second upsert; rows superseded by late-arriving readings remain."""
    return _lake_after_two_runs(spark, data_dir, ["silver"]).silver.read()


def gold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after its initial load from silver."""
    lake = create_scratch_lake(spark)
    stages.run_silver(lake, FIRST_RUN, _first_bronze(spark, data_dir))
    stages.run_gold(lake, FIRST_RUN)
    return lake.gold.read()


def gold_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after a second upsert; days with no valid readings left keep their stale row."""
    return _lake_after_two_runs(spark, data_dir, ["silver", "gold"]).gold.read()


def bi_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard table after its initial load from the daily archive."""
    lake = create_scratch_lake(spark)
    stages.run_bi(
        lake, FIRST_RUN, add_daily_key(datasets.daily_archive(spark, data_dir))
    )
    return lake.bi.read()


def bi_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard table after a second upsert from gold."""
    return _lake_after_two_runs(spark, data_dir, ["silver", "gold", "bi"]).bi.read()


def report_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the city summary from the daily archive and read it back."""
    lake = create_scratch_lake(spark)
    stages.run_city_summary(lake, FIRST_RUN, datasets.daily_archive(spark, data_dir))
    return lake.city_summary.read()


def report_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly rollup from the daily archive and read it back."""
    lake = create_scratch_lake(spark)
    stages.run_weekly_rollup(lake, FIRST_RUN, datasets.daily_archive(spark, data_dir))
    return lake.weekly_rollup.read()


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly rollup after running the full job on two daily snapshots."""
    return _lake_after_two_jobs(
        spark, data_dir, FIRST_RUN, SECOND_RUN
    ).weekly_rollup.read()


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city summary after the second run crashes in the gold write and is restarted."""
    root = create_scratch_folder(spark, "lake").path
    lake = _add_two_snapshots(Lake(spark, root), data_dir)
    run_daily_job(lake, FIRST_RUN)
    simulate_crash_during_write(lake, SECOND_RUN, "gold")

    reopened_lake = Lake(spark, root)
    run_daily_job(reopened_lake, SECOND_RUN)
    return reopened_lake.city_summary.read()


def backfill_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after an initial run and a backfill of all backlog snapshots."""
    lake = _add_backlog(create_scratch_lake(spark), data_dir)
    stages.run_staging(
        lake, FIRST_RUN, with_source_file(datasets.raw_readings(spark, data_dir))
    )
    run_pending_stages(lake, FIRST_RUN)
    if dates := lake.snapshots.dates():
        backfill(lake, dates[0], dates[-1])
    return lake.gold.read()


def silver_replace_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after rebuilding only the hours affected by the next snapshot."""
    lake = _lake_after_first_run(spark, data_dir, ["silver"])
    _replace_hours(lake, _next_delivery(spark, data_dir))
    return lake.silver.read()


def gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after recomputing only the days the next snapshot can affect."""
    lake = _lake_after_first_run(spark, data_dir, ["silver", "gold"])
    delivery = _next_delivery(spark, data_dir)
    _replace_hours(lake, delivery)
    refresh_gold_days(lake.silver, lake.gold, delivery, SECOND_RUN)
    return lake.gold.read().drop("aggregated_at")


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold rows that the next snapshot would add, change or remove."""
    return _preview_second_load(spark, data_dir).restatements()


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that would make the second run's bronze and gold merges ambiguous."""
    return _preview_second_load(spark, data_dir).conflicts()


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard table in two runs and read both exports back as plain Parquet."""
    lake = _add_two_snapshots(create_scratch_lake(spark), data_dir)
    root = create_scratch_folder(spark, "exports").path
    runs = (FIRST_RUN, SECOND_RUN)
    for run in runs:
        run_daily_job(lake, run, export_root=root)
    export_dashboard(lake, root, SECOND_RUN.run_date)

    def read_export(run: Run) -> DataFrame:
        reader = spark.read.option("recursiveFileLookup", True)
        df = reader.parquet(export_path(root, run.run_date, "bi"))
        return df.select(F.lit(run.run_date).alias("run_date"), "*")

    return reduce(DataFrame.unionByName, map(read_export, runs))


def lake_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after two runs and a repair (normalize city names, rebuild from bronze)."""
    lake = _lake_after_two_jobs(spark, data_dir, FIRST_RUN, SECOND_RUN)
    repair_lake(lake, REPAIR_RUN)
    return lake.gold.read()


def reading_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each layer's rows per city and day after applying retention between two runs."""
    root = create_scratch_folder(spark, "lake").path
    lake = _add_two_snapshots(Lake(spark, root), data_dir)
    run_daily_job(lake, FIRST_RUN)
    close_days_before(lake, FIRST_OPEN_DAY)

    reopened_lake = Lake(spark, root)
    run_daily_job(reopened_lake, SECOND_RUN)
    return count_rows_per_city_day(reopened_lake)


def _next_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    return Delivery(datasets.next_readings(spark, data_dir))


def _first_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_bronze(datasets.raw_readings(spark, data_dir), FIRST_RUN.clock)


def _preview_second_load(spark: SparkSession, data_dir: str) -> Preview:
    bronze = materialize(_first_bronze(spark, data_dir), "bronze")
    silver = materialize(to_silver(bronze, FIRST_RUN.clock), "silver")
    initial_state = LayerState(bronze, silver, to_gold(silver, FIRST_RUN.clock))
    return Preview(initial_state, _next_delivery(spark, data_dir), SECOND_RUN)


def _load_readings(
    lake: Lake, run: Run, readings: DataFrame, later_stages: Sequence[str]
) -> Lake:
    stages.run_bronze(lake, run, readings)
    for name in later_stages:
        stages.STAGES[name](lake, run)
    return lake


def _lake_after_first_run(
    spark: SparkSession, data_dir: str, later_stages: Sequence[str]
) -> Lake:
    readings = datasets.raw_readings(spark, data_dir)
    return _load_readings(create_scratch_lake(spark), FIRST_RUN, readings, later_stages)


def _lake_after_two_runs(
    spark: SparkSession, data_dir: str, later_stages: Sequence[str]
) -> Lake:
    lake = _lake_after_first_run(spark, data_dir, later_stages)
    return _load_readings(
        lake, SECOND_RUN, datasets.next_readings(spark, data_dir), later_stages
    )


def _lake_after_two_jobs(
    spark: SparkSession, data_dir: str, first_run: Run, second_run: Run
) -> Lake:
    lake = _add_two_snapshots(create_scratch_lake(spark), data_dir)
    for run in (first_run, second_run):
        run_daily_job(lake, run)
    return lake


def _load_export_to_bronze(export_df: DataFrame, run: Run) -> DataFrame:
    lake = create_scratch_lake(export_df.sparkSession)
    stages.run_staging(lake, run, with_source_file(export_df))
    stages.run_bronze(lake, run)
    return lake.bronze.read()


def _add_backlog(lake: Lake, data_dir: str) -> Lake:
    lake.snapshots.publish_by_date(datasets.backlog_readings(lake.spark, data_dir))
    return lake


def _add_two_snapshots(lake: Lake, data_dir: str) -> Lake:
    lake.snapshots.publish(
        datasets.raw_readings(lake.spark, data_dir), FIRST_RUN.run_date
    )
    lake.snapshots.publish(
        datasets.next_readings(lake.spark, data_dir), SECOND_RUN.run_date
    )
    return lake


def _replace_hours(lake: Lake, delivery: Delivery) -> None:
    stages.run_bronze(lake, SECOND_RUN, delivery.rows)
    refresh_silver_hours(lake.bronze, lake.silver, delivery, SECOND_RUN)
