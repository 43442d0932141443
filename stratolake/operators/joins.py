"""Joins that are robust to skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratolake.operators.sizing import find_oversized_groups, shuffle_partitions
from stratolake.sources.scratch import materialize_with_count

MAX_BROADCAST_BYTES = 32 << 20

_RIGHT_PRESERVING_JOIN_TYPES = ("full", "right", "outer")


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size is within ``MAX_BROADCAST_BYTES``."""
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def skew_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but match null keys and let hot keys be split.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain join with a side that
    was just grouped by the same keys does not qualify, so one task processes the hot key. For a
    null-safe comparison Spark shuffles on derived expressions, so both conditions always hold.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " and ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    if how.startswith(_RIGHT_PRESERVING_JOIN_TYPES):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hint: str = "",
) -> DataFrame:
    """Run an inner or left ``skew_aware_join``, salting the hot keys of the left side.

    Use this when the left side may contain many duplicates. They compress so well that AQE, which
    measures skew in bytes, misses them, so hot keys are detected up front. Their left rows are
    salted by input partition, and their right rows are replicated for each salt value. ``hint`` is
    a Spark join strategy hint.
    """

    def apply_hint(df: DataFrame) -> DataFrame:
        return df.hint(hint) if hint else df

    if how.startswith(_RIGHT_PRESERVING_JOIN_TYPES):
        raise ValueError("a salted join would repeat unmatched right rows")
    key_hash = F.xxhash64(*keys)
    hot_keys, hot_key_count = materialize_with_count(
        find_oversized_groups(left, keys).select(key_hash.alias("_hot")).distinct(),
        "hot-keys",
    )
    if not hot_key_count:
        return skew_aware_join(left, apply_hint(right), keys, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        flagged = df.join(
            broadcast_if_small(hot_keys, 8 * hot_key_count),
            key_hash == F.col("_hot"),
            "left",
        )
        return flagged.withColumn("_salt", salt).drop("_hot")

    num_salts = F.when(F.isnull("_hot"), 1).otherwise(
        shuffle_partitions(left.sparkSession)
    )
    right = right.withColumns(
        {key: F.col(key).cast(left.schema[key].dataType) for key in keys}
    )
    return skew_aware_join(
        add_salt(left, F.spark_partition_id() % num_salts),
        apply_hint(add_salt(right, F.explode(F.sequence(F.lit(0), num_salts - 1)))),
        [*keys, "_salt"],
        how,
    ).drop("_salt")
