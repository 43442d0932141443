"""Cluster very hot days that are adjacent in space and time into regional heat events."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratolake.operators.components import with_component
from stratolake.sources.scratch import materialize
from stratolake.sources.selections import select_daily_series
from stratolake.spatial.register import join_coordinates

_CELL_DAY = ["north", "east", "day"]

# Edges are undirected, so checking four of the eight adjacent cells finds all of them.
_ADJACENT_CELL_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def detect_heat_events(
    daily_df: DataFrame, register: DataFrame, min_temperature: float = 35
) -> DataFrame:
    """Return one row per event: hot place-days connected through adjacent one-degree cells and days.

    Events are connected components, found without a pairwise join of places. Each graph node is a
    run of consecutive hot days (a spell) in one grid cell, so the graph's size is bounded by the
    grid and the date range, regardless of place density.
    """
    hot_days = select_daily_series(daily_df, "max_temperature").filter(
        F.col("max_temperature") >= min_temperature
    )
    hot_days = join_coordinates(hot_days, register).withColumns(
        {
            "north": F.floor("latitude") + 90,
            "east": F.pmod(F.floor("longitude"), F.lit(360)),
            "day": F.unix_date("reporting_day").cast("long"),
        }
    )
    cell_days = materialize(
        _with_spell_id(hot_days.select(_CELL_DAY).distinct()), "hot-cells"
    )
    components = with_component(cell_days, _find_adjacent_spells(cell_days), "spell")
    place_stats = (
        hot_days.join(components, _CELL_DAY)
        .groupBy("component", "city_id")
        .agg(
            F.min("reporting_day").alias("since"),
            F.max("reporting_day").alias("until"),
            F.count("*").alias("days"),
            F.max("max_temperature").alias("peak"),
        )
    )
    event_stats = place_stats.groupBy("component").agg(
        F.min("since").alias("first_day"),
        F.min_by("city_id", F.struct("since", "city_id")).alias("first_city_id"),
        F.max("until").alias("last_day"),
        F.count("*").alias("place_count"),
        F.sum("days").alias("place_days"),
        F.max("peak").alias("peak_temperature"),
    )
    return event_stats.drop("component")


def _with_spell_id(cell_days: DataFrame) -> DataFrame:
    """Assign a globally unique id to each run of consecutive days in a cell (gaps and islands)."""
    run_id = F.col("day") - F.row_number().over(
        Window.partitionBy("north", "east").orderBy("day")
    )
    return cell_days.withColumn(
        "spell", (run_id * 181 + F.col("north")) * 360 + F.col("east")
    )


def _find_adjacent_spells(cell_days: DataFrame) -> DataFrame:
    offsets = [
        [*cell_offset, day_offset]
        for cell_offset, day_offset in product(_ADJACENT_CELL_OFFSETS, (-1, 0, 1))
    ]
    adjacent_cell_days = cell_days.withColumn(
        "step", F.explode(F.lit(offsets))
    ).selectExpr(
        "north + step[0] as north",
        "pmod(east + step[1], 360) as east",
        "day + step[2] as day",
        "spell as other_spell",
    )
    return adjacent_cell_days.join(cell_days, _CELL_DAY).select("spell", "other_spell")
