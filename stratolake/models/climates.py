"""Climate clustering of places and per-place detection of anomalous days."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.operators.regression import with_mahalanobis
from stratolake.sources.schemas import PLACE_KEY, PLACE_DAY_KEY
from stratolake.sources.scratch import materialize_with_count
from stratolake.sources.selections import select_daily_series

ANOMALY_FEATURES = ("avg_temperature", "avg_humidity", "avg_wind_speed", "avg_pressure")

# The 99th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 13.28
_MIN_DETERMINANT = 1e-9


def cluster_climates(
    daily_df: DataFrame, num_clusters: int = 5, min_days: int = 30, num_runs: int = 2
) -> DataFrame:
    """Cluster places by standardised mean temperature, temperature stddev and mean humidity.

    K-means can converge to a poor local optimum, so it is run with several seeds. The model with
    the most non-empty clusters is selected, with ties broken by the lowest training cost.
    """
    feature_aggs = {
        "mean_temperature": F.avg("avg_temperature"),
        "stddev_temperature": F.std("avg_temperature"),
        "mean_humidity": F.avg("avg_humidity"),
    }
    places, num_places = materialize_with_count(
        select_daily_series(daily_df, "avg_temperature", "avg_humidity")
        .groupBy(*PLACE_KEY)
        .agg(
            F.count("*").alias("days"),
            *(agg.alias(name) for name, agg in feature_aggs.items())
        )
        .filter(F.col("days") >= min_days)
        .drop("days"),
        "climates",
    )
    if num_places == 0:
        return places.withColumn("cluster_id", F.lit(0))

    # Without rounding, scaling would amplify floating-point noise in a constant feature.
    vector = array_to_vector(F.array(*(F.round(name, 9) for name in feature_aggs)))
    features_df = places.withColumn("traits", vector)
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True)
    features_df = scaler.fit(features_df).transform(features_df)

    k_means = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=200,
        tol=1e-6,
        predictionCol="cluster_id",
    )
    models = [k_means.setSeed(seed).fit(features_df) for seed in range(num_runs)]
    best_model = min(
        models,
        key=lambda model: (
            -_count_nonempty_clusters(model),
            model.summary.trainingCost,
        ),
    )
    return best_model.transform(features_df).select(*places.columns, "cluster_id")


def detect_anomalous_days(daily_df: DataFrame, min_days: int = 60) -> DataFrame:
    """Return days that are multivariate outliers for their place, even if each measure is normal."""
    return (
        with_mahalanobis(
            select_daily_series(daily_df, *ANOMALY_FEATURES),
            PLACE_KEY,
            ANOMALY_FEATURES,
        )
        .filter(
            (F.col("size") >= min_days) & (F.col("determinant") >= _MIN_DETERMINANT)
        )
        .filter(F.col("squared_distance") > ANOMALY_THRESHOLD)
        .selectExpr(*PLACE_DAY_KEY, "squared_distance as score", "size as day_count")
    )


def _count_nonempty_clusters(model) -> int:
    return sum(size > 0 for size in model.summary.clusterSizes)
