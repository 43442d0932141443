"""Truncated SVD of a matrix with one row per series and one column per day.

The matrix stays distributed. Only a thin basis with one row per day moves between the driver and
executors. Its size depends on the date range, not the number of series: about 50 MB for a century.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.sources.scratch import materialize

_OVERSAMPLING_VECTORS = 12
_MAX_BASIS_BLOCKS = 4
_RANK_TOLERANCE = 1e-12


class NotConvergedError(ArithmeticError):
    """Raised when an iterative solver fails to converge to its tolerance."""


@dataclass(frozen=True)
class SVDResult:
    """Right singular vectors (as columns), their singular values and explained variance ratios."""

    days: np.ndarray
    vectors: np.ndarray
    singular_values: np.ndarray
    shares: np.ndarray


def compute_truncated_svd(
    entries: DataFrame,
    keys: Sequence[str],
    num_components: int,
    tolerance: float = 1e-6,
    max_passes: int = 200,
) -> SVDResult:
    """Compute the leading singular vectors using block Davidson iteration.

    ``entries`` must contain ``keys``, a ``day`` number and a ``value``. Missing entries are treated
    as zero. Each pass scans the materialized series once and shuffles only one partial sum per
    task. Signs are chosen so that each left singular vector has a positive sum. Returns fewer than
    ``num_components`` vectors if the matrix has a lower rank. Raises ``NotConvergedError`` if
    ``tolerance`` is not reached within ``max_passes``.
    """
    daily_stats = (
        entries.groupBy("day")
        .agg(F.sum("value"), F.expr("sum(value * value)"))
        .collect()
    )
    days, daily_sums, daily_sum_squares = (
        np.array(sorted(daily_stats), dtype=float).reshape(-1, 3).T
    )
    days = days.astype(int)
    total_variance = daily_sum_squares.sum()
    if total_variance == 0:
        return SVDResult(days, np.empty((len(days), 0)), np.empty(0), np.empty(0))

    grouped_df = entries.groupBy(*keys).agg(
        F.collect_list(F.struct("day", "value")).alias("entries")
    )
    series_df = materialize(grouped_df.select("entries.day", "entries.value"), "series")
    block_size = num_components + _OVERSAMPLING_VECTORS
    residuals = np.random.default_rng(0).standard_normal((len(days), block_size))
    basis = gram_product = np.empty((len(days), 0))
    for _ in range(max_passes):
        new_vectors = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, new_vectors])
        gram_product = np.hstack(
            [gram_product, _multiply_gram_matrix(series_df, days, new_vectors)]
        )
        variances, rotation = np.linalg.eigh(basis.T @ gram_product)
        top_indices = np.argsort(-variances)[: _MAX_BASIS_BLOCKS * block_size]
        basis = basis @ rotation[:, top_indices]
        gram_product = gram_product @ rotation[:, top_indices]
        residuals = (gram_product - basis * variances[top_indices])[:, :block_size]
        if np.linalg.norm(residuals[:, :num_components]) <= tolerance * variances.max():
            break
    else:
        raise NotConvergedError(
            f"the singular vectors are still moving after {max_passes} passes"
        )

    variances = variances[top_indices[:num_components]]
    vectors = basis[:, :num_components]
    is_nonzero = variances > _RANK_TOLERANCE * total_variance
    vectors = vectors * np.where(daily_sums @ vectors < 0, -1, 1)
    return SVDResult(
        days,
        vectors[:, is_nonzero],
        np.sqrt(variances[is_nonzero]),
        variances[is_nonzero] / total_variance,
    )


def _multiply_gram_matrix(
    series_df: DataFrame, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` by summing the contribution of each series."""

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partial_sum = np.zeros_like(basis)
        for batch in batches:
            for series_days, values in zip(batch["day"], batch["value"]):
                day_indices = np.searchsorted(days, series_days)
                partial_sum[day_indices] += np.outer(
                    values, values @ basis[day_indices]
                )
        yield pd.DataFrame({"row": range(len(partial_sum)), "sums": list(partial_sum)})

    sum_exprs = ", ".join(
        f"sum(sums[{col_index}])" for col_index in range(basis.shape[1])
    )
    partial_sums_df = series_df.mapInPandas(
        sum_partition, "row long, sums array<double>"
    )
    rows = partial_sums_df.groupBy("row").agg(F.expr(f"array({sum_exprs})")).collect()
    return np.array([values for _, values in sorted(rows)])
