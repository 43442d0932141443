"""Hilbert curve sharding, so that each shard covers a compact region of the metadata dimensions.

A reader that filters on any dimension can then skip most files using Parquet min/max statistics; a
plain sort would only help filters on its leading column.

A document's size is its UTF-8 byte length plus one, so null and empty texts have size 1; their
checksum is 0. Nulls sort first in every dimension. Ties on the curve are broken by checksum and id,
which keeps identical texts adjacent. A shard boundary can still split them, so heavy duplication
cannot skew a shard. Duplicate rows and null ids get slots like any other row. A document larger than
a shard leaves neighbouring shards empty, and empty input produces empty output.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratolake.llm.frames import get_unique_column_name
from stratolake.operators.joins import broadcast_if_small
from stratolake.operators.totals import with_exclusive_prefix_sums
from stratolake.sources.scratch import materialize_with_metrics

BALANCE_COLUMNS = {"bytes": "size", "rows": "one"}
IDENTITY_COLUMNS = ("text_crc32", "size", "doc_id")


def text_size_bytes() -> Column:
    """Return the document size used to balance shards by bytes: its UTF-8 length plus one."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    dimensions: Sequence[Column | str],
    balance: str = "bytes",
    bits: int = 6,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``curve`` index, ``shard`` and ``slot`` per row.

    Each of the ``dimensions`` is split into ``2 ** bits`` quantile buckets. The Hilbert curve over
    these buckets is split into ranges of roughly equal ``bytes`` or ``rows``. A slot is a row's
    zero-based position in its shard, in curve order. Texts are read once and never shuffled.
    """
    if (
        balance not in BALANCE_COLUMNS
        or num_shards < 1
        or not 0 < bits * len(dimensions) < 64
    ):
        raise ValueError(
            f"needs shards, a balance among {list(BALANCE_COLUMNS)} and 1 to 63 curve bits"
        )
    axes = {
        f"axis_{i}": _to_column(dimension) for i, dimension in enumerate(dimensions)
    }
    keys = docs.select(
        *_doc_identity_columns(), *(column.alias(axis) for axis, column in axes.items())
    )
    keys, totals = materialize_with_metrics(
        keys, "shard-keys", rows=F.count("*"), bytes=F.sum("size")
    )

    def compute_curve_index(*buckets: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([bucket.to_numpy() for bucket in buckets], bits))

    curve = F.arrow_udf(compute_curve_index, "long")(
        *_quantile_bucket_columns(keys, list(axes), totals["rows"], bits)
    )
    indexed = keys.select(
        *IDENTITY_COLUMNS, curve.alias("curve"), F.lit(1).alias("one")
    )
    weight_col = BALANCE_COLUMNS[balance]
    ranked = with_exclusive_prefix_sums(
        indexed, ["curve", *IDENTITY_COLUMNS], {"row": "one", "before": weight_col}
    )
    doubled_midpoint = f"cast(2 * before + {weight_col} as decimal(20))"
    shard = F.expr(
        f"int({doubled_midpoint} * {num_shards} div {2 * (totals[balance] or 1)})"
    )
    sharded = ranked.withColumn("shard", shard)
    shard_offsets = sharded.groupBy("shard").agg(F.min("row").alias("first_row"))
    return sharded.join(
        broadcast_if_small(shard_offsets, 16 * num_shards), "shard"
    ).selectExpr(
        "doc_id", "size", "text_crc32", "curve", "shard", "row - first_row as slot"
    )


def write_shards(docs: DataFrame, assignment: DataFrame, folder: str) -> None:
    """Write all columns of ``docs`` as Parquet, partitioned by shard and sorted by slot.

    Partition directories are named ``shard=N``, with underscores added to the name if ``docs``
    already has a ``shard`` column. Rows with the same id and text are written together, at the
    first of their slots.
    """
    shard_col, key_col, position_col = (
        get_unique_column_name(docs, name) for name in ("shard", "key", "place")
    )
    positions = assignment.groupBy(F.struct(*IDENTITY_COLUMNS).alias(key_col)).agg(
        F.min(F.struct("shard", "slot")).alias(position_col)
    )
    joined = docs.join(
        positions, F.struct(*_doc_identity_columns()) == F.col(key_col)
    ).drop(key_col)
    partitioned = joined.withColumn(
        shard_col, F.col(position_col).shard
    ).repartitionByRange(position_col)
    partitioned.sortWithinPartitions(shard_col, position_col).drop(
        position_col
    ).write.partitionBy(shard_col).parquet(folder)


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of each point (Skilling, Programming the Hilbert curve, 2004)."""
    axes = [coordinate.astype(np.int64) for coordinate in coordinates]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits are the Gray code of the index, so decode while interleaving.
    index = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _doc_identity_columns() -> list[Column]:
    checksum = F.zeroifnull(F.crc32(F.col("text").cast("binary")))
    return [
        checksum.alias("text_crc32"),
        text_size_bytes().alias("size"),
        F.col("doc_id"),
    ]


def _quantile_bucket_columns(
    keys: DataFrame, axes: list[str], row_count: int, bits: int
) -> list[Column]:
    """Return one column per axis that maps each value to its bucket by exact quantile rank.

    Only each bucket's lower bound is collected to the driver: at most ``2 ** bits`` rows per axis.
    """
    if not row_count:
        return [F.lit(0) for _ in axes]
    axis_name = F.coalesce(*(F.when(F.grouping(axis) == 0, axis) for axis in axes))
    counts = keys.groupingSets([[axis] for axis in axes], *axes).agg(
        axis_name.alias("axis"), F.count("*").alias("count")
    )
    ranked = with_exclusive_prefix_sums(counts, ["axis", *axes], {"before": "count"})
    bucket = F.expr(
        f"(2 * (before % {row_count}) + count) * {1 << bits} div {2 * row_count}"
    ).alias("cell")
    lower_bounds = ranked.groupBy("axis", bucket).agg(
        *(F.min(axis).alias(axis) for axis in axes)
    )
    boundaries = sorted(lower_bounds.collect(), key=lambda row: row.cell)
    return [
        _binary_search_bucket(
            F.col(axis),
            [(row[axis], row.cell) for row in boundaries if row.axis == axis],
        )
        for axis in axes
    ]


def _binary_search_bucket(
    value: Column, boundaries: list[tuple[object, int]]
) -> Column:
    """Build a binary search for the bucket of ``value`` over sorted (lower bound, bucket) pairs."""
    if len(boundaries) == 1:
        return F.lit(boundaries[0][1])
    lower = boundaries[: len(boundaries) // 2]
    upper = boundaries[len(boundaries) // 2 :]
    return F.when(
        value >= F.lit(upper[0][0]), _binary_search_bucket(value, upper)
    ).otherwise(_binary_search_bucket(value, lower))
