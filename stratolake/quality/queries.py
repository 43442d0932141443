"""Named data quality queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stratolake.quality import accounting, collectors, profiles, screening, sensors
from stratolake.quality.inventory import build_inventory
from stratolake.quality.spellings import find_spelling_variants
from stratolake.sources.datasets import (
    all_deliveries,
    backlog_readings,
    quality_limits,
    raw_readings,
)
from stratolake.sources.schemas import MEASURES
from stratolake.sources.scratch import create_scratch_folder
from stratolake.sources.snapshots import SnapshotStore
from stratolake.sources.table import Table


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and file counts per backlog date, including dates with a missing export."""
    scratch_dir = create_scratch_folder(spark, "inventory")
    snapshots = SnapshotStore(scratch_dir / "raw")
    snapshots.publish_by_date(backlog_readings(spark, data_dir))
    return build_inventory(snapshots, Table(scratch_dir / "file_counts"))


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure in every snapshot to detect a bad export before it is loaded."""
    return profiles.profile_measures(all_deliveries(spark, data_dir))


def quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a snapshot against the built-in rules and return the quarantine table."""
    scratch_dir = create_scratch_folder(spark, "screening")
    accepted = Table(scratch_dir / "accepted")
    quarantine = Table(scratch_dir / "quarantine")
    screening.split_by_quality(raw_readings(spark, data_dir), accepted, quarantine)
    return quarantine.read()


def quality_by_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a quality flag to every reading using the data team's limits table."""
    limits = quality_limits(spark, data_dir)
    flagged = screening.flag_by_limits(raw_readings(spark, data_dir), limits)
    return flagged.drop(*MEASURES, "description", "weather_category")


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reading counts by quality outcome, per city and month."""
    return accounting.build_scorecard(raw_readings(spark, data_dir))


def lost_valid_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours in which deduplication kept a non-valid first reading over a valid one."""
    return accounting.find_lost_hours(raw_readings(spark, data_dir))


def quality_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 readings per city and quality flag for manual review."""
    return accounting.sample_for_review(raw_readings(spark, data_dir))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city's spelling variants to its most frequent spelling."""
    return find_spelling_variants(raw_readings(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of identical temperatures lasting at least six readings and three hours."""
    return sensors.detect_stuck_runs(raw_readings(spark, data_dir))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings more than eight degrees above or below both adjacent readings."""
    return sensors.detect_spikes(raw_readings(spark, data_dir))


def unit_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperatures and pressures reported in the wrong unit, with converted values."""
    return collectors.find_unit_mismatches(raw_readings(spark, data_dir))


def readings_stamped_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings timestamped hours ahead of their neighbours in arrival order."""
    return collectors.find_future_timestamps(raw_readings(spark, data_dir))


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plausible temperature limits per place and month, excluding outliers."""
    return sensors.compute_plausible_limits(raw_readings(spark, data_dir))


def approx_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentiles of the main measures per city and overall, for tuning limits."""
    return profiles.compute_percentiles(raw_readings(spark, data_dir))


def frequent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptions that make up at least 1% of all non-blank descriptions."""
    return profiles.find_frequent_texts(raw_readings(spark, data_dir), "description")
