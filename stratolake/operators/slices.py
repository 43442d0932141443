"""Split ordered series into slices small enough for a single task.

A window over an entire series runs in one task, and a single series can account for a third of
the input. To avoid this skew, operators built on this module process each slice separately and
handle slice boundaries using one or two rows per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stratolake.functions.timestamps import day_number
from stratolake.operators.ranking import deduplicate
from stratolake.operators.sizing import (
    estimate_group_sizes,
    max_group_rows,
    estimate_task_count,
)
from stratolake.sources.scratch import materialize

_DAY, _PART = "_day", "_part"
SLICE_COLUMNS = (_PART, _DAY)


@dataclass(frozen=True)
class SlicedSeries:
    """Series partitioned by ``SLICE_COLUMNS`` into contiguous slices, each within a single day."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    days_are_split: bool
    tasks: int

    def within_slice(self) -> WindowSpec:
        """Return an ordered window partitioned by slice and series."""
        return Window.partitionBy(*SLICE_COLUMNS, *self.keys).orderBy(*self.order)

    def with_columns(self, columns: dict[str, Column]) -> SlicedSeries:
        """Add columns after slicing, which keeps them out of the shuffle."""
        return replace(self, rows=self.rows.withColumns(columns))

    def accumulate_by_day(
        self, aggregates: Mapping[str, Callable[[str], Column]], reverse: bool = False
    ) -> SlicedSeries:
        """Replace columns with their running aggregates within each day.

        Aggregates run from the start of the day, or from its end if ``reverse`` is set. Each must
        be able to merge its own partial results, as ``sum``, ``min`` and ``max`` can.
        """
        sort_order = F.desc_nulls_first if reverse else F.asc_nulls_first

        def with_running_aggregates(
            df: DataFrame, window: WindowSpec, frame_end: int
        ) -> DataFrame:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return df.withColumns(
                {name: agg_fn(name).over(frame) for name, agg_fn in aggregates.items()}
            )

        df = self.rows
        if self.days_are_split:
            # Prepend a carry-over row to each slice with the aggregate of the day's preceding slices.
            slice_totals = df.groupBy(*SLICE_COLUMNS, *self.keys).agg(
                *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
            )
            day_window = Window.partitionBy(_DAY, *self.keys).orderBy(sort_order(_PART))
            carryover_df = with_running_aggregates(slice_totals, day_window, -1)
            df = df.unionByName(carryover_df, allowMissingColumns=True)
        slice_window = self.within_slice().orderBy(*map(sort_order, self.order))
        return replace(
            self,
            rows=with_running_aggregates(df, slice_window, 0).filter(
                F.isnotnull(self.order[0])
            ),
        )


def slice_series(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    day_col: str | None = None,
) -> SlicedSeries:
    """Slice the series identified by ``keys``, deduplicating on ``keys`` and ``order_cols``.

    The first of ``order_cols`` must be a non-null timestamp. Its date determines the day unless
    ``day_col`` is given. Normally each day of a series is one slice, and a single shuffle serves
    both deduplication and the subsequent windows. If any day is oversized, whether from a
    high-volume series, a stuck clock or heavy duplication, the rows are instead sorted globally
    and split by position, which bounds the size of every slice. The task count is derived from the
    row count, because AQE uses compressed size and would give each task millions of rows to sort.
    """
    max_rows = max_group_rows(df.sparkSession)
    dated_df = df.withColumn(_DAY, day_number(F.col(day_col or order_cols[0])))
    dedup_keys = [_DAY, *keys, *order_cols]

    total_rows, max_day_rows = (
        estimate_group_sizes(dated_df, [_DAY, *keys])
        .agg(F.sum("_rows"), F.max("_rows"))
        .first()
    )
    num_tasks = estimate_task_count(df.sparkSession, total_rows or 0)
    if (max_day_rows or 0) <= max_rows:
        deduped_df = deduplicate(
            dated_df.repartition(num_tasks, _DAY, *keys), dedup_keys
        )
        # Sorting by a numeric hash first lets the windows skip most key comparisons.
        sliced_df = deduped_df.withColumn(_PART, F.xxhash64(_DAY, *keys))
        return SlicedSeries(
            sliced_df, keys, order_cols, days_are_split=False, tasks=num_tasks
        )

    partitioned_df = deduplicate(dated_df, dedup_keys).repartitionByRange(
        num_tasks, *dedup_keys
    )
    slice_id = F.expr(f"monotonically_increasing_id() div {max_rows}")
    sliced_df = partitioned_df.sortWithinPartitions(*dedup_keys).withColumn(
        _PART, slice_id
    )
    # Slice IDs depend on how the sort was partitioned, so materialize them before use.
    materialized_df = materialize(sliced_df, "slices")
    return SlicedSeries(
        materialized_df, keys, order_cols, days_are_split=True, tasks=num_tasks
    )
