"""Sigma clipping: per-group mean and standard deviation after iterative outlier removal."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratolake.operators.joins import skew_aware_join
from stratolake.operators.sizing import find_oversized_groups
from stratolake.sources.scratch import materialize, materialize_with_count

_CLIP_RESULT_SCHEMA = "size long, passes int, kept long, mean double, stddev double"


def sigma_clip(
    df: DataFrame, group_cols: Sequence[str], value_col: str, sigma: float
) -> DataFrame:
    """Iteratively drop values more than ``sigma`` standard deviations from their group's mean.

    Values must be finite. Returns each group's original ``size``, the number of ``passes`` that
    dropped a value, and the count (``kept``), ``mean`` and ``stddev`` of the remaining values.
    Groups found to fit in one task are clipped in memory. Oversized groups stay distributed and
    require one scan per pass.
    """
    if sigma < 1:
        raise ValueError("less than one deviation could discard a whole group")
    values_df = materialize(
        df.select(*group_cols, F.col(value_col).alias("_value")), "clipping"
    )
    oversized, count = materialize_with_count(
        find_oversized_groups(values_df, group_cols), "clipping"
    )
    if count == 0:
        return _clip_in_memory(values_df, group_cols, sigma)
    small_df, large_df = (
        skew_aware_join(values_df, oversized, group_cols, how)
        for how in ("anti", "semi")
    )
    return _clip_in_memory(small_df, group_cols, sigma).unionByName(
        _clip_distributed(large_df, group_cols, sigma)
    )


def _clip_in_memory(
    values_df: DataFrame, group_cols: Sequence[str], sigma: float
) -> DataFrame:
    result_schema = StructType.fromDDL(_CLIP_RESULT_SCHEMA)
    result_type = pa.struct(to_arrow_schema(result_schema))

    def clip_group(values: np.ndarray) -> tuple:
        size, passes = len(values), 0
        while values.min() < values.max():
            mean, stddev = values.mean(), values.std(ddof=1)
            is_outlier = np.abs(values - mean) > sigma * stddev
            if not is_outlier.any():
                return size, passes, len(values), mean, stddev
            values, passes = values[~is_outlier], passes + 1
        return size, passes, len(values), values[0], 0.0

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                clip_group(np.sort(group.values.to_numpy()))
                for group in batch["_values"]
            ]
            yield batch.select(group_cols).append_column(
                "found", pa.array(results, result_type)
            )

    grouped = values_df.groupBy(*group_cols).agg(
        F.collect_list("_value").alias("_values")
    )
    schema = StructType([grouped.schema[name] for name in group_cols]).add(
        "found", result_schema
    )
    return grouped.mapInArrow(clip_batches, schema).select(*group_cols, "found.*")


def _clip_distributed(
    values_df: DataFrame, group_cols: Sequence[str], sigma: float
) -> DataFrame:
    """Clip oversized groups with one distributed aggregation per pass.

    A group's retained values always form a range, so only its bounds are carried between passes.
    """
    max_deviation = F.col("stddev") * sigma
    bounds = {
        "_from": F.greatest("_low", F.col("mean") - max_deviation),
        "_to": F.least("_high", F.col("mean") + max_deviation),
    }
    has_outliers = F.expr(
        "_low < _high and _from <= _to and (_low < _from or _to < _high)"
    )
    retained = values_df.withColumn("size", F.lit(None).cast("long"))
    converged = []
    while True:
        stats = retained.groupBy(*group_cols).agg(
            F.expr("coalesce(max(size), count(*))").alias("size"),
            F.lit(len(converged)).alias("passes"),
            F.count("*").alias("kept"),
            F.avg("_value").alias("mean"),
            F.std("_value").alias("stddev"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
        stats = materialize(stats.withColumns(bounds), "clipping")
        converged.append(stats.where(~has_outliers).drop("_low", "_high", *bounds))
        pending = stats.where(has_outliers).select(*group_cols, "size", *bounds)
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, converged)
        retained = skew_aware_join(values_df, pending, group_cols).where(
            "_value between _from and _to"
        )
