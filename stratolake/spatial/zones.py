"""Time zones from the register, for places beyond the built-in cities."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions.local_days import (
    DEFAULT_CALENDAR,
    ReportingCalendar,
    to_local_time,
)
from stratolake.layers.gold import aggregate_daily_metrics
from stratolake.layers.silver import filter_valid
from stratolake.sources.schemas import PLACE_KEY
from stratolake.sources.scratch import materialize, materialize_with_count
from stratolake.spatial.register import deduplicate_register, find_nearest_neighbours


def with_validated_zones(register: DataFrame) -> DataFrame:
    """The register with null for each ``time_zone`` that isn't an exact IANA Area/Location name.

    The names come from the JVM, so every zone that passes can also be converted to.
    """
    known = register.sparkSession._jvm.java.time.ZoneId.getAvailableZoneIds().toString()
    names = known.strip("[]").split(", ")
    areas = [name for name in names if "/" in name and not name.startswith("SystemV/")]
    zone = F.col("time_zone")
    return register.withColumn("time_zone", F.when(zone.isin(areas), zone))


def aggregate_daily_by_register_zone(
    silver: DataFrame,
    register: DataFrame,
    calendar: ReportingCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Gold's figures with each place's zone from the register, or else the default zone."""
    zones = with_validated_zones(deduplicate_register(register)).select(
        *PLACE_KEY, "time_zone"
    )
    wall_time = to_local_time(F.col("timestamp"), F.col("time_zone"))
    readings = (
        filter_valid(silver)
        .join(zones, list(PLACE_KEY), "left")
        .withColumn(
            "zone_source", F.expr("if(time_zone is null, 'default', 'register')")
        )
        .fillna({"time_zone": calendar.default_zone})
        .withColumn("reporting_day", calendar.day_of(wall_time))
    )
    return aggregate_daily_metrics(readings, attributes=("time_zone", "zone_source"))


def propose_zones(register: DataFrame) -> DataFrame:
    """Spread known zones, step by step, to the entries that lack one.

    In each step an entry takes the zone of the nearest of its neighbours in the same country that
    already has one. ``fill_round`` counts the steps from a known zone, and ``donor_id`` names that
    neighbour. Only entries filled in the previous step can be new donors, so only they are joined.
    """
    entries = with_validated_zones(register)
    known = entries.filter("time_zone is not null").selectExpr(
        "city_id", "time_zone", "0 as fill_round", "cast(null as bigint) as donor_id"
    )
    filled = [known]
    waiting = materialize(_find_candidate_donors(entries), "donors")
    while True:
        step, found = materialize_with_count(
            _assign_nearest_donor_zone(waiting, filled[-1]), "zones", "time_zone"
        )
        if not found:
            break
        takers = step.filter("time_zone is not null").withColumn(
            "fill_round", F.lit(len(filled))
        )
        filled.append(takers.select(*known.columns))
        waiting = step.filter("time_zone is null").selectExpr(
            "city_id", "inline(links)"
        )
    zones = reduce(DataFrame.unionByName, filled)
    return register.select("city_id", *PLACE_KEY).join(zones, "city_id", "left")


def _assign_nearest_donor_zone(waiting: DataFrame, donors: DataFrame) -> DataFrame:
    """Each waiting entry with its few ``links`` and the nearest of the ``donors`` among them."""
    offers = waiting.join(
        donors.selectExpr("city_id as donor_id", "time_zone"), "donor_id", "left"
    )
    rank = F.when(F.isnotnull("time_zone"), F.col("neighbour_rank"))
    return offers.groupBy("city_id").agg(
        F.collect_list(F.struct("neighbour_rank", "donor_id")).alias("links"),
        *(F.min_by(name, rank).alias(name) for name in ("time_zone", "donor_id")),
    )


def _find_candidate_donors(entries: DataFrame) -> DataFrame:
    """Links from each entry without a zone to its nearest neighbours in the same country."""
    lacking = entries.filter("time_zone is null").select("city_id", "country")
    countries = entries.selectExpr("city_id as neighbour_id", "country")
    return (
        find_nearest_neighbours(entries)
        .join(lacking, "city_id")
        .join(countries, ["neighbour_id", "country"])
        .selectExpr("city_id", "neighbour_rank", "neighbour_id as donor_id")
    )
