"""Current-state views of the readings after applying all snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions.keys import SURROGATE_KEY
from stratolake.functions.rules import is_valid
from stratolake.functions.timestamps import MINUTE, utc_literal, whole_units_between
from stratolake.layers.bronze import bronze_key
from stratolake.operators.joins import salted_join
from stratolake.operators.ranking import first_per_group
from stratolake.sources.schemas import (
    DATED_READINGS_SCHEMA,
    PLACE_KEY,
    SET_ASIDE_COLUMN,
)
from stratolake.sources.selections import filter_keyed_readings
from stratolake.sources.snapshots import SNAPSHOT_KEY


def consolidate_snapshots(deliveries: DataFrame) -> DataFrame:
    """Keep the latest snapshot's row for each city and timestamp, breaking ties by highest id.

    Unlike the bronze upsert, this cannot produce conflicts. ``snapshot_count`` is the number of
    snapshots containing the key. Rows with a null key are returned with ``SET_ASIDE_COLUMN`` true.
    """
    latest_df = (
        filter_keyed_readings(deliveries)
        .groupBy("timestamp", "city")
        .agg(
            F.max_by(
                F.struct(*DATED_READINGS_SCHEMA.names), F.struct(*SNAPSHOT_KEY, "id")
            ).alias("row"),
            F.size(F.collect_set(F.struct(*SNAPSHOT_KEY)))
            .cast("long")
            .alias("snapshot_count"),
        )
        .select("row.*", "snapshot_count")
    )
    null_key_df = deliveries.filter("city is null or timestamp is null").select(
        *DATED_READINGS_SCHEMA.names
    )
    return (
        latest_df.unionByName(null_key_df, allowMissingColumns=True)
        .select(bronze_key(), "*")
        .withColumn(SET_ASIDE_COLUMN, F.isnull(SURROGATE_KEY))
    )


def apply_corrections(readings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert ``corrections`` into ``readings``, replacing all existing rows with a matching id."""
    corrected_ids = corrections.select("id").distinct()
    return salted_join(readings, corrected_ids, ["id"], "left_anti").unionByName(
        corrections
    )


def get_latest_conditions(
    readings: DataFrame, as_of: datetime, stale_after_minutes: int = 180
) -> DataFrame:
    """Return each place's latest valid reading up to ``as_of``, with its age in whole minutes."""
    now = utc_literal(as_of)
    timestamp = F.col("timestamp")
    valid_df = filter_keyed_readings(readings).filter(is_valid() & (timestamp <= now))
    return (
        first_per_group(valid_df, PLACE_KEY, [F.desc("timestamp"), F.desc("id")])
        .withColumn("age_minutes", whole_units_between(timestamp, now, MINUTE))
        .withColumn("is_stale", F.col("age_minutes") > stale_after_minutes)
    )
