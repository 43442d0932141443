"""Per-group linear models, fitted for all groups at once.

A single aggregation computes each group's means and covariances, and Gaussian elimination then runs
on those as column expressions. Input rows are neither shuffled nor collected to fit a model.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from math import prod

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stratolake.operators.joins import skew_aware_join

# A column is collinear with earlier ones if they leave at most this fraction of its variance.
_MIN_RESIDUAL_VARIANCE = 1e-12


def fit_least_squares(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    target: str,
    **extra_aggs: Column,
) -> DataFrame:
    """Regress ``target`` on an intercept and the non-null ``features`` within each group.

    Each fit has the row count ``size``, ``intercept``, the array ``weights``, ``rmse``,
    ``is_unique`` and any ``extra_aggs``. If the solution is not unique, redundant features get a
    weight of 0.
    """
    num_features = len(features)
    fits = _ldl_decompose(df, group_cols, [*features, target], extra_aggs)
    for i in reversed(range(num_features)):
        solved_terms = "".join(
            f" - _slope_{i}_{j} * _weight_{j}" for j in range(i + 1, num_features)
        )
        fits = fits.withColumn(
            f"_weight_{i}", F.expr(f"_slope_{i}_{num_features}{solved_terms}")
        )

    weighted_means = " + ".join(f"_weight_{i} * _mean_{i}" for i in range(num_features))
    is_full_rank = " and ".join(f"_own_{i} > 0" for i in range(num_features))
    return fits.select(
        *group_cols,
        "size",
        F.expr(f"_mean_{num_features} - ({weighted_means})").alias("intercept"),
        F.array(*(f"_weight_{i}" for i in range(num_features))).alias("weights"),
        F.expr(f"sqrt(greatest(_cov_{num_features}_{num_features}, 0))").alias("rmse"),
        F.expr(is_full_rank).alias("is_unique"),
        *extra_aggs,
    )


def fitted_value(features: Sequence[str], fit: Row | None = None) -> Column:
    """Return the prediction from a collected ``fit`` or, by default, the fit joined to each row."""
    intercept = (
        F.col("intercept") if fit is None else F.lit(fit["intercept"]).cast("double")
    )
    weights = F.col("weights") if fit is None else fit["weights"]
    return sum((F.col(name) * weights[i] for i, name in enumerate(features)), intercept)


def with_mahalanobis(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add each row's Mahalanobis ``squared_distance`` from its group's mean (sample covariance).

    Also adds the group's ``size`` and the ``determinant`` of its correlation matrix. The distance
    is null where the determinant is 0.
    """
    indexes = range(len(columns))
    scored = skew_aware_join(
        df, _ldl_decompose(df, group_cols, columns, {}), group_cols
    )
    for j, name in enumerate(columns):
        explained_terms = "".join(
            f" - _slope_{i}_{j} * _residual_{i}" for i in range(j)
        )
        scored = scored.withColumn(
            f"_residual_{j}", F.expr(f"`{name}` - _mean_{j}{explained_terms}")
        )

    sum_of_squares = " + ".join(
        f"try_divide(pow(_residual_{j}, 2), _own_{j})" for j in indexes
    )
    variance_ratios = (
        F.expr(f"coalesce(try_divide(_own_{j}, _variance_{j}), 0)") for j in indexes
    )
    return scored.select(
        *df.columns,
        F.expr(f"({sum_of_squares}) * (size - 1) / size").alias("squared_distance"),
        "size",
        prod(variance_ratios).alias("determinant"),
    )


def _ldl_decompose(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    """Compute the LDL' decomposition of each group's covariance matrix.

    ``_own_i`` is the residual variance of column i after regressing on the preceding columns, and
    ``_slope_i_j`` is the slope of column j on that residual. Constant columns are detected from
    their min and max, because rounding errors in merging partial aggregates give them a small
    nonzero variance.
    """
    num_cols = len(columns)
    moments = [f"avg(`{name}`) as _mean_{i}" for i, name in enumerate(columns)]
    moments += [
        f"covar_pop(`{name}`, `{name}`) as _variance_{i}"
        for i, name in enumerate(columns)
    ]
    moments += [
        f"min(`{name}`) < max(`{name}`) as _varies_{i}"
        for i, name in enumerate(columns)
    ]
    moments += [
        f"covar_pop(`{columns[i]}`, `{columns[j]}`) as _cov_{i}_{j}"
        for i, j in combinations_with_replacement(range(num_cols), 2)
    ]
    factors = df.groupBy(*group_cols).agg(
        F.count("*").alias("size"),
        *map(F.expr, moments),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    for i in range(num_cols):
        remaining = range(i + 1, num_cols)
        is_independent = (
            f"_varies_{i} and _cov_{i}_{i} > {_MIN_RESIDUAL_VARIANCE} * _variance_{i}"
        )
        pivot = f"if({is_independent}, _cov_{i}_{i}, 0)"
        slopes = {
            f"_slope_{i}_{j}": f"coalesce(try_divide(_cov_{i}_{j}, {pivot}), 0)"
            for j in remaining
        }
        residual_covariances = {
            f"_cov_{j}_{k}": f"_cov_{j}_{k} - _slope_{i}_{j} * _cov_{i}_{k}"
            for j, k in combinations_with_replacement(remaining, 2)
        }
        for updates in ({f"_own_{i}": pivot, **slopes}, residual_covariances):
            factors = factors.withColumns(
                {name: F.expr(sql) for name, sql in updates.items()}
            )
    return factors
