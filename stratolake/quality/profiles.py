"""Data profiling statistics for validating snapshot exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions.numeric import finite_or_null, is_finite
from stratolake.sources.schemas import MEASURES

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def profile_measures(snapshots: DataFrame) -> DataFrame:
    """Compute counts, range, mean and stddev per measure and ``run_date``, without filtering rows."""
    value = F.col("value")
    return (
        snapshots.unpivot("run_date", list(MEASURES), "measure", "value")
        .withColumn("finite", finite_or_null(value))
        .groupBy("run_date", "measure")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(~is_finite(value)).alias("non_finite_count"),
            F.count_distinct("finite").alias("distinct_values"),
            F.min("finite").alias("min_value"),
            F.max("finite").alias("max_value"),
            F.avg("finite").alias("mean_value"),
            F.std("finite").alias("stddev_value"),
        )
    )


def compute_percentiles(
    readings: DataFrame,
    measures: Sequence[str] = ("temperature", "humidity", "wind_speed", "pressure"),
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate percentiles of the finite values, per city and overall.

    The relative rank error is at most 1/``accuracy``. Each task builds bounded-size quantile
    sketches, and only the sketches are shuffled.
    """
    summaries = []
    for measure in measures:
        value = finite_or_null(F.col(measure))
        quantiles = F.percentile_approx(value, list(QUANTILES.values()), accuracy)
        summary = F.struct(
            F.count(value).alias("readings"), quantiles.alias("quantiles")
        )
        summaries.append(summary.alias(measure))
    scope = F.when(F.grouping("city") == 1, "all").otherwise("city").alias("scope")
    quantile_cols = [
        F.col("summary.quantiles")[index].alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return (
        readings.filter(F.isnotnull("city"))
        .rollup("city")
        .agg(scope, *summaries)
        .unpivot(["scope", "city"], list(measures), "measure", "summary")
        .filter("summary.readings > 0")
        .select("scope", "city", "measure", "summary.readings", *quantile_cols)
    )


def find_frequent_texts(
    df: DataFrame, column: str, min_share: float = 0.01
) -> DataFrame:
    """Return exact counts of the texts that make up at least ``min_share`` of non-blank values.

    Texts can be long and most are rare, so the first pass counts only their hashes. At most
    1/``min_share`` hashes meet the threshold, and the second pass counts the matching texts.
    """
    texts = df.filter(F.trim(column) != "").select(
        column, F.xxhash64(column).alias("_hash")
    )
    total_rows = texts.count()
    is_frequent = F.col("estimated_rows") / max(total_rows, 1) >= min_share
    row_count = F.count("*").alias("estimated_rows")
    frequent_hashes = texts.groupBy("_hash").agg(row_count).filter(is_frequent)
    return (
        texts.join(F.broadcast(frequent_hashes), "_hash", "left_semi")
        .groupBy(column)
        .agg(row_count)
        .filter(is_frequent)
        .withColumn("total_rows", F.lit(total_rows).cast("long"))
    )
