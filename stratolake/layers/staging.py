"""Staging layer: a single snapshot exactly as exported, plus load audit columns."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions.timestamps import utc_literal

AUDIT_COLUMNS = ("loaded_at", "source_file", "run_date", "load_status")


def to_staging(snapshot_df: DataFrame, run_date: date, clock: datetime) -> DataFrame:
    """Append the audit columns to a snapshot read by ``Snapshots.read``."""
    audit_cols = {
        "loaded_at": utc_literal(clock),
        "source_file": F.col("_file"),
        "run_date": F.lit(run_date.isoformat()),
        "load_status": F.lit("loaded"),
    }
    return (
        snapshot_df.withColumnRenamed("source_file", "_file")
        .withColumns(audit_cols)
        .drop("_file")
    )


def count_rows_per_file(snapshot_df: DataFrame) -> DataFrame:
    """Return ``source_file`` and ``row_count`` for each non-empty file."""
    return snapshot_df.groupBy("source_file").agg(F.count("*").alias("row_count"))
