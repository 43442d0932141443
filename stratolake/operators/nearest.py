"""Exact k-nearest-neighbour search on the globe, without a cross join.

No single grid resolution suits both dense and sparse regions, so points are counted in cubic cells
at multiple resolutions, halving from the search limit down to a metre. The smallest cell around a
point that contains enough other points bounds the distance to its neighbours, and the point then
searches only cells of about that size. Few points search a cell that is large for the local
density, since they would otherwise be each other's neighbours, so the number of candidate pairs
grows linearly with the number of points.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions.geo import to_cartesian_km, great_circle_km
from stratolake.operators.joins import skew_aware_join, salted_join
from stratolake.operators.ranking import top_n_per_group
from stratolake.operators.sizing import small_tasks, spread
from stratolake.sources.scratch import materialize

_SPOT = ("latitude", "longitude")
_AXES = ("x", "y", "z")
_CELL = ["cell_x", "cell_y", "cell_z", "size"]
_SMALLEST_CELL_KM = 2.0**-10


def nearest_neighbours(
    points: DataFrame, key: str, count: int, max_km: float, decimals: int | None = None
) -> DataFrame:
    """Find each point's ``count`` nearest neighbours within ``max_km``; lower keys win ties.

    ``points`` must have a unique ``key`` and valid coordinates. If ``decimals`` is set, distances
    are rounded before they are compared. The result has ``key``, ``neighbour_rank``,
    ``neighbour_id`` and ``distance_km``.
    """
    latitude, longitude = map(F.col, _SPOT)
    longitude = F.when(F.abs(latitude) == 90, 0.0).otherwise(longitude)
    points = points.select(key, latitude, longitude.alias("longitude"))

    # Points at the same location share one search, so it needs ``count + 1`` results to allow for
    # the self-match. Only that many points per location, those with the lowest keys, can be
    # neighbours of any point.
    num_candidates = count + 1
    candidates = top_n_per_group(points, _SPOT, [key], num_candidates, "on_spot")
    candidates = materialize(
        candidates.withColumns(to_cartesian_km(*map(F.col, _SPOT))), "spots"
    )

    tolerance_km = 1e-6 if decimals is None else 10.0**-decimals
    with small_tasks(points.sparkSession):
        queries = materialize(
            _compute_search_radii(candidates, num_candidates, max_km, tolerance_km),
            "searches",
        )
    distance = great_circle_km(
        *map(F.col, (*_SPOT, "found.latitude", "found.longitude"))
    )
    pairs = _find_pairs_within_radius(queries, candidates, key).select(
        *_SPOT,
        (distance if decimals is None else F.round(distance, decimals)).alias(
            "distance_km"
        ),
        F.col("found")[key].alias("neighbour_id"),
    )
    order_cols = ("distance_km", "neighbour_id")
    nearest = (
        top_n_per_group(pairs, _SPOT, order_cols, num_candidates, "rank")
        .filter(F.col("distance_km") <= max_km)
        .groupBy(*_SPOT)
        .agg(F.sort_array(F.collect_list(F.struct(*order_cols))).alias("nearest"))
    )
    with small_tasks(points.sparkSession):
        nearest = materialize(nearest, "nearest")

    neighbours = F.filter(
        "nearest", lambda candidate: candidate["neighbour_id"] != F.col(key)
    )
    return (
        skew_aware_join(points, nearest, _SPOT)
        .select(key, F.posexplode(F.slice(neighbours, 1, count)))
        .selectExpr(
            key, "pos + 1 as neighbour_rank", "col.neighbour_id", "col.distance_km"
        )
    )


def _compute_search_radii(
    candidates: DataFrame, min_points: int, max_km: float, tolerance_km: float
) -> DataFrame:
    """Compute each location's cell ``size`` and a ``radius`` that bounds its nearest candidates."""
    max_level = max(0, math.ceil(math.log2(max_km / _SMALLEST_CELL_KM)))
    cell_sizes = [_SMALLEST_CELL_KM * 2**level for level in range(max_level + 1)]
    candidates = spread(candidates, _SPOT)
    bounds = [
        F.struct(F.min(axis).alias("low"), F.max(axis).alias("high")) for axis in _AXES
    ]
    dense_cells = (
        _assign_grid_cells(candidates, cell_sizes)
        .groupBy(*_CELL)
        .agg(F.count("*").alias("points"), F.array(*bounds).alias("box"))
        .filter(F.col("points") >= min_points)
    )
    max_offsets = [
        F.expr(f"greatest({axis} - box[{index}].low, box[{index}].high - {axis})")
        for index, axis in enumerate(_AXES)
    ]
    far_corner_km = F.sqrt(sum(offset * offset for offset in max_offsets))
    return (
        _join_cells(
            _assign_grid_cells(candidates.filter("on_spot = 1"), cell_sizes),
            dense_cells,
            "left",
        )
        .groupBy(*_SPOT, *_AXES)
        .agg(
            (F.least(F.min(far_corner_km), F.lit(max_km)) + 2 * tolerance_km).alias(
                "radius"
            )
        )
        .withColumn("size", F.pow(2.0, F.ceil(F.log2("radius"))))
    )


def _find_pairs_within_radius(
    queries: DataFrame, candidates: DataFrame, key: str
) -> DataFrame:
    """Pair each query point with every candidate (``found``) within its Euclidean radius."""
    # Safe to collect: at most a few dozen powers of two between a millimetre and the search limit.
    cell_sizes = [row["size"] for row in queries.select("size").distinct().collect()]
    queries = spread(queries, _SPOT)
    for axis in _AXES:
        cell_range = f"sequence(floor(({axis} - radius) / size), floor(({axis} + radius) / size))"
        queries = queries.withColumn(f"cell_{axis}", F.explode(F.expr(cell_range)))
    candidate = F.struct(key, *_SPOT, *_AXES).alias("found")
    candidate_cells = _assign_grid_cells(candidates, cell_sizes).select(
        *_CELL, candidate
    )
    squared_distance = " + ".join(f"pow({axis} - found.{axis}, 2)" for axis in _AXES)
    return _join_cells(candidate_cells, queries, "inner").filter(
        f"{squared_distance} <= radius * radius"
    )


def _join_cells(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    # Force a sort-merge join: Spark estimates each side's size from its points rather than their
    # exploded cells, and would otherwise broadcast it.
    return salted_join(left, right, _CELL, how, hint="merge")


def _assign_grid_cells(points: DataFrame, cell_sizes: list[float]) -> DataFrame:
    """Return one row per point and cell size, with the coordinates of the containing cell."""
    size = F.explode(F.lit(cell_sizes).cast("array<double>"))
    cell_coords = {f"cell_{axis}": F.expr(f"floor({axis} / size)") for axis in _AXES}
    return points.withColumn("size", size).withColumns(cell_coords)
