"""Leading spatial patterns of temperature anomalies (empirical orthogonal functions)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.climate.normals import compute_monthly_anomalies
from stratolake.operators.svd import SVDResult, compute_truncated_svd
from stratolake.sources.schemas import PLACE_KEY
from stratolake.sources.scratch import materialize
from stratolake.sources.selections import filter_plausible_days
from stratolake.spatial.register import deduplicate_register, filter_valid_coordinates


def compute_anomaly_patterns(
    daily_df: DataFrame, register: DataFrame, num_patterns: int = 4
) -> DataFrame:
    """Return the top ``num_patterns`` anomaly patterns, numbered by descending explained share.

    Each ``pattern`` has one ``loading`` row per place, with coordinates for mapping where the
    register has them, and one ``strength`` row per day. A pattern's loadings have unit norm, and
    loading times strength is its contribution, in degrees, to that place's anomaly on that day.
    ``explained_share`` is its share of the sum of squared anomalies. Missing days are treated as
    having zero anomaly.
    """
    anomalies = compute_monthly_anomalies(filter_plausible_days(daily_df)).selectExpr(
        *PLACE_KEY, "unix_date(reporting_day) as day", "anomaly as value"
    )
    anomalies = materialize(anomalies, "anomalies")
    weights = _build_daily_weights(
        daily_df.sparkSession, compute_truncated_svd(anomalies, PLACE_KEY, num_patterns)
    )

    coordinates = filter_valid_coordinates(deduplicate_register(register))
    loadings = (
        anomalies.join(weights, "day")
        .groupBy(
            "pattern", "explained_share", F.lit("loading").alias("kind"), *PLACE_KEY
        )
        .agg(F.expr("sum(value * weight / singular_value)").alias("value"))
        .join(
            coordinates.select(*PLACE_KEY, "latitude", "longitude"),
            list(PLACE_KEY),
            "left",
        )
    )
    strengths = weights.selectExpr(
        "pattern",
        "explained_share",
        "'strength' as kind",
        "weight * singular_value as value",
        "date_from_unix_date(day) as reporting_day",
    )
    return strengths.unionByName(loadings, allowMissingColumns=True)


def _build_daily_weights(spark: SparkSession, svd: SVDResult) -> DataFrame:
    day_idx, pattern_idx = (index.ravel() for index in np.indices(svd.vectors.shape))
    columns = {
        "day": svd.days[day_idx].astype(np.int32),
        "pattern": (pattern_idx + 1).astype(np.int32),
        "weight": svd.vectors[day_idx, pattern_idx],
        "singular_value": svd.singular_values[pattern_idx],
        "explained_share": svd.shares[pattern_idx],
    }
    return spark.createDataFrame(pa.table(columns))
