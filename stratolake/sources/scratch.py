"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratolake.sources.locations import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> Location:
    """Create an empty directory that all executors can access, deleted on application exit."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = f"file://{tempfile.gettempdir()}"
    return Location(spark, checkpoint_dir).make_temporary_folder(f"stratolake-{label}")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, so they are computed once.

    This truncates the lineage in a way that survives executor loss, and it gives the
    optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = str(create_scratch_folder(spark, label) / "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute the named ``aggregates`` in the same pass."""
    observation = Observation()
    metric_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    materialized_df = materialize(rows.observe(observation, *metric_exprs), label)
    return materialized_df, observation.get


def materialize_with_count(
    rows: DataFrame, label: str, column: str = "*"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them, or the non-null values in ``column``, in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        rows, label, count=F.count(column)
    )
    return materialized_df, metrics["count"]
