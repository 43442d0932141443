"""Estimate bronze and silver row counts from per-snapshot HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions.timestamps import to_epoch_hours, start_of_month
from stratolake.sources.selections import filter_keyed_readings

# A HyperLogLog sketch with 2^15 registers uses at most 32 KB and has a relative error of about 0.6%.
LOG_REGISTERS = 15


def build_snapshot_sketches(snapshots: DataFrame) -> DataFrame:
    """Compute a row count and two HLL sketches per ``run_date`` and UTC month of the readings.

    The summaries are mergeable, so those of different snapshots can be appended to one table.
    """
    timestamp = F.col("timestamp")
    grains = {"readings": timestamp, "city_hours": to_epoch_hours(timestamp)}
    sketches = [
        F.hll_sketch_agg(F.xxhash64("city", time_key), LOG_REGISTERS).alias(name)
        for name, time_key in grains.items()
    ]
    return (
        filter_keyed_readings(snapshots)
        .groupBy("run_date", start_of_month(timestamp).alias("month_start"))
        .agg(F.count("*").alias("delivered_rows"), *sketches)
    )


def estimate_cardinalities(summaries: DataFrame) -> DataFrame:
    """Sum delivered rows and estimate distinct readings and city-hours.

    Returns one row per month, plus a grand total labelled ``all``.
    """
    aggregations = [F.zeroifnull(F.sum("delivered_rows")).alias("delivered_rows")] + [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"distinct_{name}")
        for name in ("readings", "city_hours")
    ]
    month_label = F.substring_index(F.col("month_start").cast("string"), "-", 2)
    monthly_df = summaries.groupBy(month_label.alias("month_label")).agg(*aggregations)
    return monthly_df.unionByName(
        summaries.select(F.lit("all").alias("month_label"), *aggregations)
    )
