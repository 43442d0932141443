"""Lag/lead filters and run detection for series ordered by ``timestamp``, then ``id``.

Duplicates count once. Both operators apply the same step twice: first within each slice, then to
the rows at slice boundaries. Results that are already complete stay in their own slice for the
second step, so the window over a whole series processes only two rows per slice.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stratolake.operators.slices import SLICE_COLUMNS, SlicedSeries, slice_series

ORDER_COLUMNS = ("timestamp", "id")


def filter_by_neighbours(
    df: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Filter rows by a ``condition`` that may reference the ``previous`` and ``next`` rows.

    Both are structs of the non-key columns, and are null at the respective ends of a series.
    """
    row_struct = F.struct(*(name for name in df.columns if name not in keys))
    series = slice_series(df, keys, ORDER_COLUMNS)
    window = series.within_slice()
    neighbours = {
        "previous": F.lag(row_struct).over(window),
        "next": F.lead(row_struct).over(window),
    }
    with_neighbours = series.rows.withColumns(neighbours)

    is_boundary = F.expr("previous is null or next is null")
    resolved = _collect_boundary_rows(
        with_neighbours.filter(is_boundary | condition), is_boundary, series
    ).select(
        *df.columns,
        *(F.coalesce(name, expr).alias(name) for name, expr in neighbours.items()),
    )
    return resolved.filter(condition)


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_gap: timedelta | None = None,
    min_length: int = 1,
) -> DataFrame:
    """Find maximal runs of one non-null ``value_col`` value with no gap longer than ``max_gap``.

    Each run has the ``keys``, ``value_col``, ``first_id``, ``run_start``, ``run_end``, the row
    count ``length``, and ``next``, a struct with the following run's value and ``run_start``.
    """
    series = slice_series(
        df.select(*keys, *ORDER_COLUMNS, value_col), keys, ORDER_COLUMNS
    )
    single_row_runs = series.rows.withColumnsRenamed(
        {"id": "first_id", "timestamp": "run_start"}
    )
    null_next = F.lit(None).cast(
        single_row_runs.select(value_col, "run_start").schema.toNullable()
    )
    single_row_runs = single_row_runs.withColumns(
        {"run_end": F.col("run_start"), "length": F.lit(1), "next": null_next}
    )
    partial_runs = _merge_partial_runs(single_row_runs, keys, value_col, max_gap)

    is_boundary = F.expr("_is_first or next is null")
    is_long_enough = F.col("length") >= min_length
    candidates = _collect_boundary_rows(
        partial_runs.filter(is_boundary | is_long_enough), is_boundary, series
    )
    return (
        _merge_partial_runs(candidates, keys, value_col, max_gap)
        .filter(is_long_enough)
        .drop(*SLICE_COLUMNS, "_is_first")
    )


def _collect_boundary_rows(
    df: DataFrame, is_boundary: Column, series: SlicedSeries
) -> DataFrame:
    """Repartition so that each series' boundary rows share one dedicated slice."""
    reassigned = df.withColumns(
        {name: F.when(~is_boundary, F.col(name)) for name in SLICE_COLUMNS}
    )
    return reassigned.repartition(series.tasks, *SLICE_COLUMNS, *series.keys)


def _merge_partial_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_gap: timedelta | None,
) -> DataFrame:
    """Merge each partial run whose ``next`` is null with the following one, if that continues it.

    Each partial run records the cumulative row count and latest end time of those before it. Only
    those that start a run are kept, and each derives its run's length and end time from the
    cumulative values of the next run start.
    """
    window = Window.partitionBy(*SLICE_COLUMNS, *keys).orderBy("run_start", "first_id")
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def aggregate_frame(frame: WindowSpec) -> Column:
        row_count = F.coalesce(F.sum("length").over(frame), F.lit(0))
        return F.struct(
            row_count.alias("rows"), F.max("run_end").over(frame).alias("time")
        )

    # A partial run with a non-null ``next`` is closed, even if its successor isn't in this slice.
    is_continuation = F.expr(f"`{value_col}` <=> _last_value and _announced is null")
    if max_gap is not None:
        is_continuation &= F.col("run_start") <= F.col("_before.time") + F.lit(max_gap)
    run_starts = partial_runs.withColumns(
        {
            "_last_value": F.lag(value_col).over(window),
            "_announced": F.lag("next").over(window),
            "_before": aggregate_frame(preceding_frame),
            "_at_end": aggregate_frame(full_frame),
        }
    ).filter(~is_continuation)

    next_run = F.struct(value_col, "run_start")
    merged_runs = run_starts.withColumns(
        {
            "_after": F.coalesce(F.lead("_before").over(window), "_at_end"),
            "_next": F.lead(F.coalesce("_announced", next_run)).over(window),
        }
    )
    return merged_runs.selectExpr(
        *partial_runs.drop("run_end", "length", "next", "_is_first").columns,
        "_after.time as run_end",
        "_after.rows - _before.rows as length",
        "coalesce(next, _next) as next",
        "_before.rows = 0 as _is_first",
    )
