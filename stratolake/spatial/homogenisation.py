"""Detect and correct the level shifts that station relocations cause in a temperature series.

Nearby places share weather and climate, but a relocation affects only one. A persistent shift in
the difference between a place and the mean of its neighbours is therefore attributed to the place.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratolake.functions.numeric import trimmed_mean_of_sorted
from stratolake.sources.schemas import PLACE_KEY, PLACE_DAY_KEY
from stratolake.sources.scratch import materialize
from stratolake.sources.selections import select_daily_series, filter_plausible_days
from stratolake.spatial.comparison import with_neighbour_anomalies

# Pickle this module by value with the UDF closure, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SHIFTS_SCHEMA = (
    "city string, country string, reporting_day date, shift double, t_value double"
)
# Prevents division by zero on a perfect fit.
_MIN_SUM_OF_SQUARES = 1e-12


@dataclass(frozen=True)
class ShiftDetectionConfig:
    """Change point thresholds: minimum days on either side, shift in degrees and t-value."""

    min_days: int = 45
    min_shift: float = 0.8
    min_t_value: float = 5.0

    def steps(self, differences: np.ndarray, months: np.ndarray) -> pd.DataFrame:
        """Return the ``position``, ``shift`` and ``t_value`` of each change point in one series.

        Forward selection adds the best remaining change point while it is significant. Each
        position is then re-estimated given the others, all shifts are fitted jointly with an
        intercept per calendar month, and backward elimination drops any below the thresholds.
        """
        values = np.clip(differences, *np.quantile(differences, [0.01, 0.99]))
        positions = []
        while (candidate := self._further_step(values, months, positions)) is not None:
            if (
                abs(
                    _fit_shifts(values, months, [*positions, candidate])[
                        "t_value"
                    ].iloc[-1]
                )
                < self.min_t_value
            ):
                break
            positions.append(candidate)
        for _ in range(len(positions)):
            initial_position = positions.pop(0)
            positions.append(
                self._expected_position(values, months, positions, initial_position)
            )
        while True:
            fit = _fit_shifts(values, months, positions)
            abs_t_values = fit["t_value"].abs()
            below_threshold = abs_t_values[
                (fit["shift"].abs() < self.min_shift)
                | (abs_t_values < self.min_t_value)
            ]
            if below_threshold.empty:
                return fit
            del positions[below_threshold.idxmin()]

    def _further_step(
        self, values: np.ndarray, months: np.ndarray, known_positions: list[int]
    ) -> int | None:
        """Return the additional change point that minimises the residual sum of squares, if any."""
        candidates, rss = self._unexplained(values, months, known_positions)
        return int(candidates[rss.argmin()]) if len(candidates) else None

    def _expected_position(
        self,
        values: np.ndarray,
        months: np.ndarray,
        known_positions: list[int],
        initial_position: int,
    ) -> int:
        """Re-estimate a change point as the likelihood-weighted mean of nearby candidates.

        Noise often displaces the single best-fitting position.
        """
        candidates, rss = self._unexplained(values, months, known_positions)
        is_nearby = np.abs(candidates - initial_position) < self.min_days
        if not is_nearby.any():
            return initial_position
        likelihood = (rss[is_nearby].min() / rss[is_nearby]) ** (len(values) / 2)
        weighted_mean = np.average(candidates[is_nearby], weights=likelihood)
        return int(candidates[np.abs(candidates - weighted_mean).argmin()])

    def _unexplained(
        self, values: np.ndarray, months: np.ndarray, known_positions: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates for another change point and the residual sum of squares of each.

        Cumulative sums evaluate every position in linear time.
        """
        indices = np.arange(len(values))
        boundary_distance = np.abs(
            indices[:, None] - [0, *known_positions, len(values)]
        ).min(axis=1)
        basis = np.linalg.qr(_build_design_matrix(months, known_positions)).Q
        residuals = values - basis @ (basis.T @ values)
        orthogonal_norm_sq = indices - ((np.cumsum(basis, axis=0) - basis) ** 2).sum(
            axis=1
        )
        candidates = indices[
            (boundary_distance >= self.min_days) & (orthogonal_norm_sq > 1)
        ]
        rss_reduction = (np.cumsum(residuals) - residuals)[
            candidates
        ] ** 2 / orthogonal_norm_sq[candidates]
        return candidates, np.maximum(
            residuals @ residuals - rss_reduction, _MIN_SUM_OF_SQUARES
        )


def compute_neighbour_differences(
    daily_df: DataFrame, register: DataFrame, neighbours: int = 7
) -> DataFrame:
    """Compute the daily ``difference`` between a place's anomaly and its neighbours' trimmed mean.

    The highest and lowest neighbour anomalies are dropped each day, so one relocated neighbour
    has little effect. Days with fewer than three reporting neighbours are omitted.
    """
    difference = F.col("anomaly") - trimmed_mean_of_sorted(F.col("around"))
    anomalies = with_neighbour_anomalies(
        filter_plausible_days(daily_df), register, neighbours
    )
    differences = anomalies.select(*PLACE_DAY_KEY, difference.alias("difference"))
    return materialize(differences.where("difference is not null"), "differences")


def detect_level_shifts(
    differences: DataFrame, config: ShiftDetectionConfig = ShiftDetectionConfig()
) -> DataFrame:
    """Return one row per shift: the place, first day at the new level, size in degrees and t-value.

    Each place is processed in a single task, which is safe as it has at most one row per day.
    """

    def detect_place_shifts(place_pdf: pd.DataFrame) -> pd.DataFrame:
        place_pdf = place_pdf.sort_values("reporting_day", ignore_index=True)
        change_points = config.steps(
            place_pdf["difference"].to_numpy(), place_pdf["month"].to_numpy()
        )
        return place_pdf[list(PLACE_DAY_KEY)].join(
            change_points.set_index("position"), how="inner"
        )

    with_months = differences.withColumn("month", F.month("reporting_day"))
    return with_months.groupBy(*PLACE_KEY).applyInPandas(
        detect_place_shifts, _SHIFTS_SCHEMA
    )


def homogenise(
    daily_df: DataFrame,
    differences: DataFrame,
    config: ShiftDetectionConfig = ShiftDetectionConfig(),
) -> DataFrame:
    """Adjust every daily temperature to the level of its place's current station site.

    ``adjustment`` is the sum of the place's later shifts, so recent days stay as measured.
    ``shift`` is null except on the first day at a new level. ``is_examined`` is false for places
    with too few ``differences`` to detect a shift: these are unadjusted, but may still have shifts.
    """
    shifts = detect_level_shifts(differences, config)
    difference_counts = differences.groupBy(*PLACE_KEY).agg(
        F.count("*").alias("compared_days")
    )
    later_days_window = (
        Window.partitionBy(*PLACE_KEY)
        .orderBy(F.desc("reporting_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        select_daily_series(daily_df, "avg_temperature")
        .join(shifts.select(*PLACE_DAY_KEY, "shift"), list(PLACE_DAY_KEY), "left")
        .withColumn(
            "adjustment", F.coalesce(F.sum("shift").over(later_days_window), F.lit(0.0))
        )
        .withColumn("homogenised_temperature", F.expr("avg_temperature + adjustment"))
        .join(difference_counts, list(PLACE_KEY), "left")
        .withColumn("is_examined", F.zeroifnull("compared_days") >= 2 * config.min_days)
        .drop("compared_days")
    )


def _build_design_matrix(months: np.ndarray, positions: list[int]) -> np.ndarray:
    step_indicators = np.arange(len(months))[:, None] >= np.array(positions)
    return np.hstack([step_indicators, months[:, None] == np.unique(months)]).astype(
        float
    )


def _fit_shifts(
    values: np.ndarray, months: np.ndarray, positions: list[int]
) -> pd.DataFrame:
    """Fit shifts by least squares, inflating the standard errors for lag-1 autocorrelation."""
    design = _build_design_matrix(months, positions)
    gram_inverse = np.linalg.inv(design.T @ design)
    coefficients = gram_inverse @ (design.T @ values)
    residuals = values - design @ coefficients
    rss = max(residuals @ residuals, _MIN_SUM_OF_SQUARES)
    autocorrelation = np.clip(residuals[1:] @ residuals[:-1] / rss, 0, 0.99)
    variance = rss / len(values) * (1 + autocorrelation) / (1 - autocorrelation)
    shifts = coefficients[: len(positions)]
    standard_errors = np.sqrt(variance * gram_inverse.diagonal()[: len(positions)])
    return pd.DataFrame(
        {"position": positions, "shift": shifts, "t_value": shifts / standard_errors}
    )
