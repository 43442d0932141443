"""Helpers for sizing tasks and detecting skewed groups."""

import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP_ROWS_SETTING = "spark.stratolake.maxGroupRows"
DEFAULT_GROUP_ROWS = 500_000

_SAMPLES_PER_MAX_GROUP = 1000

# Compressed input expands by 10x or more when a task sorts it.
_SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.files.openCostInBytes": 512 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_SETTINGS_LOCK = threading.RLock()


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that an operator may assign to a task."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def target_rows_per_task(spark: SparkSession) -> int:
    """Return the target row count per task, leaving headroom for uneven hash partitioning."""
    return math.ceil(max_group_rows(spark) / 2)


def estimate_task_count(spark: SparkSession, row_count: float) -> int:
    """Estimate the number of tasks needed for ``row_count`` rows, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / target_rows_per_task(spark)),
    )


def estimate_group_sizes(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group with its approximate row count in ``_rows``; small groups may be missing.

    Counts are estimated from a sample, which requires a scan but very little shuffling. They are
    accurate to about 10% at ``max_group_rows`` and affect only partitioning, never results.
    """
    fraction = min(1.0, _SAMPLES_PER_MAX_GROUP / max_group_rows(df.sparkSession))
    return (
        df.sample(fraction, seed=0)
        .groupBy(*group_cols)
        .agg((F.count("*") / fraction).alias("_rows"))
    )


def find_oversized_groups(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the groups that exceed ``max_group_rows`` according to ``estimate_group_sizes``."""
    max_rows = max_group_rows(df.sparkSession)
    return (
        estimate_group_sizes(df, group_cols)
        .filter(F.col("_rows") > max_rows)
        .drop("_rows")
    )


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap partition sizes so that tasks can sort in memory, restoring the settings on exit.

    Also ensures that all scans of the same files produce the same splits, even if executors are
    added or removed. To preserve this, a lock allows only one thread in the context at a time.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with _SETTINGS_LOCK:
        saved_conf = {
            key: spark.conf.get(key, None)
            for key in (*_SMALL_TASK_BYTES, _MIN_PARTITIONS_SETTING)
        }
        try:
            for key, max_bytes in _SMALL_TASK_BYTES.items():
                spark.conf.set(
                    key, min(max_bytes, parse_bytes(saved_conf[key] or str(max_bytes)))
                )
            parallelism = spark.sparkContext.defaultParallelism
            spark.conf.set(
                _MIN_PARTITIONS_SETTING,
                saved_conf[_MIN_PARTITIONS_SETTING] or parallelism,
            )
            yield
        finally:
            for key, value in saved_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` ahead of a step that multiplies the row count.

    The partition count is fixed because adaptive query execution (AQE) sizes tasks by their input
    and would create too few.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)
