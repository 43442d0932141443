"""Named queries over the overlapping snapshots in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stratolake.functions.timestamps import start_of_day
from stratolake.history import cardinality, changes, current
from stratolake.sources.datasets import (
    NEXT_DATE,
    all_deliveries,
    next_readings,
    raw_readings,
)
from stratolake.sources.scratch import create_scratch_folder
from stratolake.sources.table import Table


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the latest row per city and timestamp; null-key rows are stored separately."""
    return _write_and_read_back(
        current.consolidate_snapshots(all_deliveries(spark, data_dir)), "latest"
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the next snapshot inserts or updates."""
    return changes.build_change_feed(
        raw_readings(spark, data_dir), next_readings(spark, data_dir)
    )


def reading_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the version history of every source row, which upserts would overwrite."""
    return _write_and_read_back(
        changes.build_version_history(all_deliveries(spark, data_dir)), "versions"
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving data to determine the lookback window for reprocessing."""
    return changes.profile_late_arrivals(all_deliveries(spark, data_dir))


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid reading per place as of the next snapshot's load time."""
    merged_df = current.apply_corrections(
        raw_readings(spark, data_dir), next_readings(spark, data_dir)
    )
    return current.get_latest_conditions(merged_df, start_of_day(NEXT_DATE))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct readings and city-hours across all snapshots from stored summaries only."""
    summaries = _write_and_read_back(
        cardinality.build_snapshot_sketches(all_deliveries(spark, data_dir)),
        "summaries",
    )
    return cardinality.estimate_cardinalities(summaries)


def _write_and_read_back(df: DataFrame, label: str) -> DataFrame:
    table = Table(create_scratch_folder(df.sparkSession, label))
    table.append(df)
    return table.read()
