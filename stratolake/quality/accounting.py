"""Audit how deduplication and validation affect readings before daily aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions import rules
from stratolake.functions.timestamps import (
    to_epoch_hours,
    from_epoch_hours,
    start_of_month,
)
from stratolake.layers.silver import deduplicate_and_flag
from stratolake.operators.joins import skew_aware_join, salted_join
from stratolake.operators.ranking import deduplicate, top_n_with_group_size
from stratolake.sources.selections import filter_keyed_readings


def build_scorecard(readings: DataFrame) -> DataFrame:
    """Count dropped hourly duplicates and the retained rows' quality flags per city and UTC month."""
    month = start_of_month(F.col("timestamp")).alias("month_start")
    flag = F.col("data_quality_flag")
    note = F.col("data_quality_notes")
    metric_conditions = {
        "invalid_temperature": note == rules.IMPOSSIBLE_TEMPERATURE.note,
        "invalid_humidity": note == rules.IMPOSSIBLE_HUMIDITY.note,
        "invalid_wind": note == rules.NEGATIVE_WIND.note,
        "suspect_readings": flag == rules.SUSPECT,
        "valid_readings": flag == rules.VALID,
    }
    input_counts = readings.groupBy("city", month).agg(F.count("*").alias("readings"))
    deduplicated_counts = (
        deduplicate_and_flag(readings)
        .groupBy("city", month)
        .agg(
            F.count("*").alias("winners"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            ),
        )
    )
    return skew_aware_join(
        input_counts, deduplicated_counts, ["city", "month_start"]
    ).selectExpr(
        "city",
        "month_start",
        "readings",
        "readings - winners as dropped_in_hour",
        *metric_conditions,
        "valid_readings / winners as valid_share",
    )


def find_lost_hours(readings: DataFrame) -> DataFrame:
    """Find city hours missing from gold because deduplication kept a bad reading over a valid one."""
    keyed_df = filter_keyed_readings(readings)
    hour = to_epoch_hours(F.col("timestamp")).alias("hour")
    flagged_df = (
        deduplicate_and_flag(keyed_df)
        .filter(F.col("data_quality_flag") != rules.VALID)
        .select(
            "city",
            hour,
            F.col("timestamp").alias("winner_timestamp"),
            F.col("data_quality_flag").alias("winner_flag"),
        )
    )
    valid_df = keyed_df.filter(rules.is_valid()).select("city", hour, "id", "timestamp")
    hour_start = from_epoch_hours(F.col("hour")).alias("hour_start")
    return (
        salted_join(valid_df, flagged_df, ["hour", "city"])
        .groupBy("city", hour_start, "winner_timestamp", "winner_flag")
        .agg(
            F.count_distinct("id").alias("valid_readings"),
            F.min("timestamp").alias("first_valid_timestamp"),
        )
    )


def sample_for_review(readings: DataFrame, per_stratum: int = 20) -> DataFrame:
    """Return a sample stratified by city and quality flag, made deterministic by hashing the id."""
    projected_df = readings.select(
        "id", "city", "timestamp", "temperature", "humidity", "wind_speed"
    )
    # With the timestamp in the key, ranking and counting need the same columns and share a shuffle.
    deduplicated_df = deduplicate(projected_df, ["id", "timestamp"])
    return top_n_with_group_size(
        deduplicated_df.withColumn("data_quality_flag", rules.quality_flag()),
        group=["city", "data_quality_flag"],
        order=[F.md5(F.col("id").cast("string")), "id"],
        count=per_stratum,
        rank="sample_rank",
        size="stratum_size",
    )
