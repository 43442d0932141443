"""Distributed prefix sums that avoid moving the whole table into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratolake.sources.scratch import materialize


def with_exclusive_prefix_sums(
    df: DataFrame, order_cols: Sequence[str], sum_cols: Mapping[str, str]
) -> DataFrame:
    """Add running sums over all preceding rows, ordered by ``order_cols``.

    ``sum_cols`` maps each output column to its source column. The input is range-partitioned and
    materialized so that retried tasks see the same boundaries. Each partition is then summed
    independently.
    """
    partitioned_df = df.repartitionByRange(*order_cols).withColumn(
        "_part", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = {
        target: F.sum(source).over(running_window) - F.col(source)
        for target, source in sum_cols.items()
    }
    return add_partition_offsets(
        partitioned_df.withColumns(local_sums), partitioned_df, "_part", sum_cols
    ).drop("_part")


def add_partition_offsets(
    df: DataFrame,
    amounts_df: DataFrame,
    partition_col: str,
    sum_cols: Mapping[str, str],
) -> DataFrame:
    """Convert running sums within numbered partitions into global running sums.

    ``sum_cols`` maps each running sum column in ``df`` to its source column in ``amounts_df``. Only
    one row per partition is shuffled to a single task and then broadcast.
    """
    partition_totals = amounts_df.groupBy(partition_col).agg(
        *(F.sum(source).alias(target) for target, source in sum_cols.items())
    )
    offsets = [
        (F.sum(target).over(Window.orderBy(partition_col)) - F.col(target)).alias(
            target
        )
        for target in sum_cols
    ]
    joined_df = df.join(
        F.broadcast(
            partition_totals.select(partition_col, F.struct(*offsets).alias("_earlier"))
        ),
        partition_col,
    )
    global_sums = {
        target: F.col(target) + F.col("_earlier")[target] for target in sum_cols
    }
    return joined_df.withColumns(global_sums).drop("_earlier")
