"""Change data capture between snapshots, keyed by source row id.

Rows are compared on all columns: null equals null, NaN equals NaN, and strings must match exactly.
A row missing from a snapshot is not treated as a delete.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratolake.operators.joins import salted_join
from stratolake.operators.ranking import deduplicate
from stratolake.sources.schemas import READING_COLUMNS
from stratolake.sources.snapshots import SNAPSHOT_KEY


def build_change_feed(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the ids that ``new_df`` inserts or updates, with the names of the changed columns."""
    matched_df = deduplicate(
        salted_join(old_df, new_df.select("id").distinct(), ["id"], "left_semi")
    )
    before = F.col("before")
    changed_columns = [
        F.when(~F.col(name).eqNullSafe(before[name]), name) for name in READING_COLUMNS
    ]
    return (
        deduplicate(new_df)
        .join(
            matched_df.select("id", F.struct(*READING_COLUMNS).alias("before")),
            "id",
            "left",
        )
        .filter(~before.eqNullSafe(F.struct(*READING_COLUMNS)))
        .select(
            "id",
            F.when(before.isNull(), "insert").otherwise("update").alias("change_type"),
            "city",
            "timestamp",
            F.when(before.isNotNull(), F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            before["temperature"].alias("old_temperature"),
            F.col("temperature").alias("new_temperature"),
        )
    )


def classify_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return one row per id and snapshot, with ``kind`` set to ``new``, ``corrected`` or ``resent``.

    Rows are deduplicated first, so each id's window partition has at most one row per snapshot.
    """
    row = F.struct(*READING_COLUMNS)
    before = F.col("_before")
    kind = (
        F.when(before.isNull(), "new")
        .when(before == row, "resent")
        .otherwise("corrected")
    )
    return (
        deduplicate(deliveries, ["id", *SNAPSHOT_KEY])
        .withColumn(
            "_before", F.lag(row).over(Window.partitionBy("id").orderBy(*SNAPSHOT_KEY))
        )
        .withColumn("kind", kind)
        .drop("_before")
    )


def build_version_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the source rows, with validity ranges based on run dates."""
    version_window = Window.partitionBy("id").orderBy(*SNAPSHOT_KEY)
    return (
        classify_deliveries(deliveries)
        .filter("kind != 'resent'")
        .select(
            "id",
            F.row_number().over(version_window).alias("version_number"),
            *READING_COLUMNS,
            F.col("run_date").alias("valid_from"),
            F.lead("run_date").over(version_window).alias("valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )


def profile_late_arrivals(deliveries: DataFrame) -> DataFrame:
    """Count readings and cities by run date, kind and days late, excluding the first export."""
    days_back = F.datediff("run_date", F.col("timestamp").cast("date")).alias(
        "days_back"
    )
    return (
        classify_deliveries(deliveries)
        .filter("export > 0")
        .groupBy("run_date", "kind", days_back)
        .agg(F.count("*").alias("readings"), F.count_distinct("city").alias("cities"))
    )
