"""Imputation of missing values in readings from the available measures."""

import logging
from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratolake.functions.rules import (
    IMPOSSIBLE_HUMIDITY,
    UNUSUAL_TEMPERATURE,
    is_plausible,
    is_within_limits,
)
from stratolake.functions.text import clean_category
from stratolake.functions.timestamps import utc_literal
from stratolake.operators.ranking import deduplicate
from stratolake.operators.regression import fitted_value, fit_least_squares
from stratolake.sources.schemas import MEASURES
from stratolake.sources.scratch import materialize

log = logging.getLogger(__name__)

# Replaces missing or extreme measures. It is below all other values, so a tree split can isolate it.
_MISSING_SENTINEL = -1e9


def impute_feels_like(readings: DataFrame) -> DataFrame:
    """Predict ``feels_like`` for valid readings that lack it, or null if the fit isn't unique.

    A single least-squares fit across all cities uses temperature, humidity, their interaction term
    and wind speed.
    """
    features = ("temperature", "humidity", "wind_speed", "mugginess")
    valid_df = readings.filter(
        is_within_limits(UNUSUAL_TEMPERATURE)
        & is_within_limits(IMPOSSIBLE_HUMIDITY)
        & is_plausible("wind_speed")
    ).withColumn("mugginess", F.expr("temperature * humidity"))

    train_df = valid_df.filter(is_plausible("feels_like"))
    train_df = deduplicate(train_df.select("id", *features, "feels_like"))
    fit = fit_least_squares(train_df, (), features, "feels_like").first()

    missing_df = valid_df.filter("feels_like is null").select(
        "id", "city", "timestamp", *features
    )
    return deduplicate(missing_df).select(
        "id",
        "city",
        "timestamp",
        F.when(F.lit(fit["is_unique"]), fitted_value(features, fit)).alias(
            "predicted_feels_like"
        ),
        F.lit(fit["size"]).cast("long").alias("training_rows"),
    )


def impute_categories(
    readings: DataFrame, test_from: datetime, depth: int = 8
) -> DataFrame:
    """Return ``predicted_category`` for readings from ``test_from`` on and those with no category.

    A decision tree is trained on the measures of all other readings, whatever their category. Its
    maximum depth is ``depth``, or more if that is too shallow to separate all categories.
    """
    category = F.col("actual_category")
    examples = readings.filter("timestamp is not null").select(
        "id",
        *MEASURES,
        clean_category(F.col("weather_category")).alias("actual_category"),
        (F.col("timestamp") < utc_literal(test_from)).alias("is_early"),
    )
    examples = materialize(deduplicate(examples), "categories").withColumn(
        "features", _feature_vector()
    )
    is_train = F.col("is_early") & category.isNotNull()
    train_df = examples.filter(is_train)
    inference_df = examples.filter(~is_train)

    class_names = sorted(
        name for (name,) in train_df.select(category).distinct().collect()
    )
    classes = F.lit(class_names).cast("array<string>")
    if len(class_names) < 2:
        return inference_df.select(
            "id", category, F.get(classes, 0).alias("predicted_category")
        )

    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(class_names)}}
    label = (F.array_position(classes, category) - 1).alias(
        "label", metadata=label_metadata
    )
    tree = DecisionTreeClassifier(
        impurity="entropy",
        maxDepth=max(depth, 2 * len(class_names).bit_length()),
        maxBins=max(64, 8 * len(class_names)),
        minInstancesPerNode=5,
        seed=1,
    )
    predicted = classes[F.col("prediction").cast("int")].alias("predicted_category")
    model = tree.fit(train_df.select("features", label))
    return model.transform(inference_df).select("id", category, predicted)


def evaluate_category_accuracy(predictions: DataFrame) -> float | None:
    """Log and return the prediction accuracy over the readings that have a category."""
    is_correct = F.expr("cast(actual_category = predicted_category as int)")
    num_evaluated, accuracy = predictions.select(
        F.count(is_correct), F.avg(is_correct)
    ).first()
    log.info(
        "the category is right for a share of %s of %d test readings",
        accuracy,
        num_evaluated,
    )
    return accuracy


def _feature_vector() -> Column:
    values = (
        F.expr(f"if(abs({name}) < {-_MISSING_SENTINEL}, {name}, {_MISSING_SENTINEL})")
        for name in MEASURES
    )
    return array_to_vector(F.array(*values))
