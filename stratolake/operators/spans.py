"""Build and merge spans, the time intervals in which a series reports continuously.

A span consists of the series keys, ``span_start``, ``span_end`` and ``length`` (its row count).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratolake.functions.timestamps import HOUR, to_epoch_hours


def build_block_spans(
    df: DataFrame, keys: Sequence[str], block_hours: int
) -> DataFrame:
    """Return one span per series and fixed-size time block in which it has a ``timestamp``.

    Any gap within a block is shorter than the block, so longer gaps can be detected from the spans
    alone. The number of spans per series is bounded by the time range, regardless of row count.
    """
    block_id = F.floor(to_epoch_hours(F.col("timestamp")) / block_hours).alias("_block")
    spans = df.groupBy(*keys, block_id).agg(
        F.min("timestamp").alias("span_start"),
        F.max("timestamp").alias("span_end"),
        F.count("*").alias("length"),
    )
    return spans.drop("_block")


def merge_spans(spans: DataFrame, keys: Sequence[str], max_gap_hours: int) -> DataFrame:
    """Merge the spans of each series that overlap or are at most ``max_gap_hours`` apart."""
    series_window = Window.partitionBy(*keys).orderBy("span_start")
    prev_max_end = F.max("span_end").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_starts", F.col("span_start") > prev_max_end + F.lit(max_gap_hours * HOUR)
        )
        .withColumn("_span", F.count_if("_starts").over(series_window))
        .groupBy(*keys, "_span")
        .agg(
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
            F.sum("length").alias("length"),
        )
        .drop("_span")
    )
