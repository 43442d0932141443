"""Inventory of the snapshots in the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratolake.sources.schemas import READINGS_SCHEMA
from stratolake.sources.snapshots import SnapshotStore
from stratolake.sources.table import Table


def build_inventory(snapshots: SnapshotStore, file_counts: Table) -> DataFrame:
    """Return one row per date from the first snapshot to the last, including missing dates.

    Per-file row counts are written to ``file_counts``. Only ``id`` and ``timestamp`` are read, so
    schema drift in other columns does not affect the counts.
    """
    readings = snapshots.read_all(
        StructType([READINGS_SCHEMA["id"], READINGS_SCHEMA["timestamp"]])
    )
    file_counts.overwrite(
        readings.groupBy("run_date", "source_file").agg(F.count("*").alias("row_count"))
    )
    file_stats = (
        file_counts.read()
        .groupBy("run_date")
        .agg(F.sum("row_count").alias("row_count"), F.count("*").alias("file_count"))
    )
    reading_stats = readings.groupBy("run_date").agg(
        F.count_distinct("id").alias("distinct_ids"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    count_columns = ["row_count", "distinct_ids", "file_count"]
    return (
        _build_date_spine(snapshots)
        .join(file_stats, "run_date", "left")
        .join(reading_stats, "run_date", "left")
        .fillna(0, count_columns)
        .select(
            "run_date",
            "is_missing",
            *count_columns,
            "first_timestamp",
            "last_timestamp"
        )
    )


def _build_date_spine(snapshots: SnapshotStore) -> DataFrame:
    snapshot_dates = F.lit(snapshots.dates()).cast("array<date>")
    date_range = F.sequence(F.array_min(snapshot_dates), F.array_max(snapshot_dates))
    dates_df = snapshots.root.spark.range(1).select(
        F.explode(date_range).alias("run_date")
    )
    return dates_df.withColumn(
        "is_missing", ~F.array_contains(snapshot_dates, F.col("run_date"))
    )
