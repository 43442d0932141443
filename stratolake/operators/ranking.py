"""Top-N selection and deduplication within groups.

Spark applies a ``row_number`` limit both before and after the shuffle, so even a heavily skewed
group shuffles only a few rows per task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stratolake.operators.joins import skew_aware_join

Columns = Sequence[str | Column]


def top_n_per_group(
    df: DataFrame, group: Columns, order: Columns, count: int, rank: str
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in the column ``rank``."""
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= count)


def first_per_group(df: DataFrame, group: Columns, order: Columns) -> DataFrame:
    """Return the first row of each group, treating null as a regular grouping value."""
    return top_n_per_group(df, group, order, 1, "_rank").drop("_rank")


def drop_consecutive_duplicates(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Keep the first of consecutive rows with equal ``group`` in each partition; no shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_key = None
        for batch in filter(len, batches):
            keys = batch.select(list(group))
            is_run_start = np.zeros(len(batch), bool)
            is_run_start[0] = last_key is None or not keys[:1].equals(last_key)
            for column in keys.columns:
                is_run_start[1:] |= (
                    np.diff(column.dictionary_encode("encode").indices.to_numpy()) != 0
                )
            last_key = keys[-1:]
            yield batch.filter(is_run_start)

    return df.mapInArrow(deduplicate_batches, df.schema)


def top_n_with_group_size(
    df: DataFrame,
    group: Sequence[str],
    order: Columns,
    count: int,
    rank: str,
    size: str,
) -> DataFrame:
    """Return ``top_n_per_group`` with each group's total row count in the column ``size``.

    The count is a separate aggregation because a window would pull each whole group into one task.
    """
    group_sizes = df.groupBy(*group).agg(F.count("*").alias(size))
    top_df = top_n_per_group(df, group, order, count, rank)
    return skew_aware_join(top_df, group_sizes, group).select(*top_df.columns, size)


def deduplicate(df: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Deduplicate on ``keys``, assuming rows with the same key are identical in all columns.

    String columns are added to the grouping key. This cannot change the result, and it lets Spark
    use a hash aggregate instead of a sort aggregate.
    """
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.dropDuplicates(list(dict.fromkeys([*keys, *string_cols])))
