"""Compare each place's weather with that of its nearest neighbours."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratolake.climate.normals import compute_monthly_anomalies
from stratolake.functions.numeric import median_of_sorted
from stratolake.operators.joins import skew_aware_join
from stratolake.operators.nearest import nearest_neighbours
from stratolake.sources.schemas import PLACE_KEY, PLACE_DAY_KEY
from stratolake.sources.scratch import materialize
from stratolake.sources.selections import select_daily_series, filter_plausible_days
from stratolake.spatial.register import join_coordinates

# Salting limits join skew: a neighbour's daily rows get one replica per this many places using it.
_PLACES_PER_REPLICA = 100


def with_neighbour_anomalies(
    daily_df: DataFrame, register: DataFrame, neighbours: int = 5, max_km: float = 1000
) -> DataFrame:
    """Return each daily temperature ``anomaly``, with the neighbours' sorted ascending in ``around``.

    A place's neighbours are the nearest other places with daily rows, and are fixed for all days.
    A place gets a row for each day on which it or a neighbour reported; ``anomaly`` is null if
    the place itself didn't.
    """
    reporting_places = (
        select_daily_series(daily_df, "avg_temperature").select(*PLACE_KEY).distinct()
    )
    places = materialize(join_coordinates(reporting_places, register), "places")
    place_lookup = places.select("city_id", *PLACE_KEY)
    # Add each place as its own rank-0 neighbour, so a single aggregation pivots all anomalies.
    edges = (
        nearest_neighbours(places, "city_id", neighbours, max_km)
        .select("city_id", "neighbour_rank", "neighbour_id")
        .union(places.selectExpr("city_id", "0", "city_id"))
        .join(place_lookup.withColumnRenamed("city_id", "neighbour_id"), "neighbour_id")
    )
    edges = materialize(edges, "links")
    replica_counts = edges.groupBy(*PLACE_KEY).agg(
        F.ceil(F.count("*") / _PLACES_PER_REPLICA).alias("copies")
    )
    salt = F.expr("pmod(xxhash64(city_id), copies)")
    edges = (
        skew_aware_join(edges, replica_counts, PLACE_KEY)
        .withColumn("copy", salt)
        .drop("copies")
    )
    own_anomaly, *neighbour_anomalies = (
        F.expr(f"max(if(neighbour_rank = {rank}, anomaly, null))")
        for rank in range(neighbours + 1)
    )
    return (
        compute_monthly_anomalies(daily_df)
        .join(replica_counts, list(PLACE_KEY))
        .withColumn("copy", F.expr("explode(sequence(0, copies - 1))"))
        .join(edges, [*PLACE_KEY, "copy"])
        .groupBy("city_id", "reporting_day")
        .agg(
            own_anomaly.alias("anomaly"),
            F.sort_array(F.array_compact(F.array(*neighbour_anomalies))).alias(
                "around"
            ),
        )
        .join(place_lookup, "city_id")
        .select(*PLACE_DAY_KEY, "anomaly", "around")
    )


def find_spatial_outliers(
    daily_df: DataFrame,
    register: DataFrame,
    threshold_degrees: float = 5,
    min_neighbours: int = 2,
) -> DataFrame:
    """Find days when a place's anomaly is over ``threshold_degrees`` from its neighbours' median."""
    return (
        _with_neighbour_median(daily_df, register)
        .filter(F.col("neighbour_count") >= min_neighbours)
        .filter(F.expr("abs(anomaly - neighbour_anomaly)") > threshold_degrees)
    )


def estimate_missing_days(
    daily_df: DataFrame,
    register: DataFrame,
    min_neighbours: int = 2,
    min_normal_days: int = 10,
) -> DataFrame:
    """Impute a mean temperature for each missing day between a place's first and last day.

    The estimate is the place's own mean for the calendar month plus its neighbours' median anomaly
    on that day, so it tracks the weather through an outage of any length. It is null if the
    month has fewer than ``min_normal_days`` days, or fewer than ``min_neighbours`` reported.
    """
    plausible_df = filter_plausible_days(daily_df)
    observed_df = select_daily_series(plausible_df, "avg_temperature")
    month = F.month("reporting_day").alias("month")
    normals = observed_df.groupBy(*PLACE_KEY, month).agg(
        F.when(F.count("*") >= min_normal_days, F.avg("avg_temperature")).alias(
            "normal"
        )
    )
    next_day = F.lead("reporting_day").over(
        Window.partitionBy(*PLACE_KEY).orderBy("reporting_day")
    )
    missing_days = (
        observed_df.withColumn("next_day", next_day)
        .filter("next_day > reporting_day + 1")
        .selectExpr(
            *PLACE_KEY,
            "explode(sequence(reporting_day + 1, next_day - 1)) as reporting_day",
        )
        .select("*", month)
    )
    with_normals = skew_aware_join(missing_days, normals, [*PLACE_KEY, "month"], "left")
    with_neighbours = skew_aware_join(
        with_normals,
        _with_neighbour_median(plausible_df, register),
        PLACE_DAY_KEY,
        "left",
    )
    neighbour_count = F.zeroifnull("neighbour_count")
    estimate = F.when(
        neighbour_count >= min_neighbours, F.expr("normal + neighbour_anomaly")
    )
    return with_neighbours.select(
        *PLACE_DAY_KEY,
        estimate.alias("estimated_temperature"),
        neighbour_count.alias("neighbour_count"),
    )


def _with_neighbour_median(daily_df: DataFrame, register: DataFrame) -> DataFrame:
    return with_neighbour_anomalies(daily_df, register).select(
        *PLACE_DAY_KEY,
        "anomaly",
        median_of_sorted(F.col("around")).alias("neighbour_anomaly"),
        F.size("around").cast("long").alias("neighbour_count"),
    )
