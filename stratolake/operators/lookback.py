"""As-of lookups and trailing windows over time series, without self-joins.

Rows need a non-null ``timestamp`` and an ``id``; duplicates count once. Each row is expanded into a
few timeline events, and cumulative aggregates over each day's events produce the results for all
rows at once. The cost is linear in the number of rows, regardless of how dense a series is.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratolake.functions.timestamps import DAY
from stratolake.operators.slices import SlicedSeries, slice_series

# Event roles (window entry, carry-over to the next day, query), in processing order for ties.
_ENTERS, _CARRIES_OVER, _ASKS = range(3)


def with_asof_row(
    df: DataFrame, keys: Sequence[str], min_age: timedelta, max_age: timedelta
) -> DataFrame:
    """Perform an as-of join of each series with itself.

    Adds ``earlier``, a struct of the non-key columns of the latest row that is between ``min_age``
    and ``max_age`` older, or null if there is none. Timestamp ties resolve to the highest ``id``.
    """
    if not timedelta(0) <= max_age - min_age <= DAY:
        raise ValueError("max_age must exceed min_age by at most a day")
    timestamp = F.col("timestamp")
    eligible_at = timestamp + F.lit(min_age)
    last_midnight = (timestamp + F.lit(max_age)).cast("date").cast("timestamp_ntz")
    events = _build_events(
        df, keys, eligible_at, F.when(last_midnight > eligible_at, last_midnight)
    )

    value_cols = [name for name in df.columns if name not in (*keys, "timestamp", "id")]
    candidate = F.when(
        F.col("_role") != _ASKS, F.struct("timestamp", "id", *value_cols)
    )
    latest = events.with_columns({"earlier": candidate}).accumulate_by_day(
        {"earlier": F.max}
    )

    is_recent = F.col("earlier.timestamp") >= timestamp - F.lit(max_age)
    return _filter_query_events(latest).select(
        *df.columns, F.when(is_recent, F.col("earlier")).alias("earlier")
    )


def with_trailing_24h_stats(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add a ``trailing`` struct with the 24-hour ``count``, ``min``, ``max`` and ``mean``.

    The window excludes its start and includes its end. It consists of the current day so far and
    the previous day's unexpired rows, so one forward pass and one backward pass cover it.
    """
    timestamp = F.col("timestamp")
    agg_funcs = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}
    agg_inputs = {
        f"_{period}_{name}": F.when(
            F.col("_role") == role, 1 if name == "count" else F.col(value_col)
        )
        for period, role in (("today", _ENTERS), ("before", _CARRIES_OVER))
        for name in agg_funcs
    }
    totals = (
        _build_events(df, keys, timestamp, timestamp + F.lit(DAY))
        .with_columns(agg_inputs)
        .accumulate_by_day({f"_today_{name}": func for name, func in agg_funcs.items()})
        .accumulate_by_day(
            {f"_before_{name}": func for name, func in agg_funcs.items()}, True
        )
    )

    count = F.col("_today_count") + F.zeroifnull("_before_count")
    trailing = F.struct(
        count.alias("count"),
        F.least("_today_min", "_before_min").alias("min"),
        F.greatest("_today_max", "_before_max").alias("max"),
        ((F.col("_today_sum") + F.zeroifnull("_before_sum")) / count).alias("mean"),
    )
    return _filter_query_events(totals).select(*df.columns, trailing.alias("trailing"))


def _build_events(
    df: DataFrame, keys: Sequence[str], entry_time: Column, carryover_time: Column
) -> SlicedSeries:
    """Explode each row into up to three events, each with a ``_role`` and an event time ``_at``."""
    event_times = F.posexplode(F.array(entry_time, carryover_time, "timestamp")).alias(
        "_role", "_at"
    )
    events = df.select("*", event_times).filter(F.isnotnull("_at"))
    return slice_series(events, keys, ("_at", "_role", "id"))


def _filter_query_events(events: SlicedSeries) -> DataFrame:
    return events.rows.filter(F.col("_role") == _ASKS)
