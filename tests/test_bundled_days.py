"""Tests for gold and BI tables that are large enough, relative to task size, to be bucketed."""

from datetime import date

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.layers.bi import to_bi
from stratolake.layers.bronze import to_bronze
from stratolake.layers.gold import to_gold
from stratolake.layers.silver import add_silver_columns
from stratolake.operators.merge import upsert_in_one_pass
from stratolake.operators.sizing import GROUP_ROWS_SETTING
from stratolake.plans.run import Run
from stratolake.plans.stages import run_bi, run_gold
from stratolake.sources import table
from stratolake.sources.files import compact_writer
from stratolake.sources.schemas import SET_ASIDE_COLUMN
from tests.support import (
    assert_same_rows,
    make_df,
    get_plan,
    make_reading,
    collect_rows,
    settings,
    collect_values,
)

FIRST, SECOND = (Run(date(2025, 1, day)).pinned() for day in (6, 7))


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Record the leading key of each shuffle per write, with bucketing enabled above four rows."""
    shuffle_keys = []

    def recording_writer(df):
        plan_fragments = get_plan(df).split("hashpartitioning(")[1:]
        shuffle_keys.append([fragment.partition("#")[0] for fragment in plan_fragments])
        return compact_writer(df)

    monkeypatch.setattr(table, "compact_writer", recording_writer)
    with settings(spark, {GROUP_ROWS_SETTING: 4}):
        yield shuffle_keys


def make_silver(spark: SparkSession, run: Run) -> DataFrame:
    """Build the silver rows for a run.

    The second run updates Sydney, omits Hobart, adds Darwin and has Perth in two countries.
    """
    locations = [("Sydney", "AU"), ("Perth", "AU"), (None, "AU")]
    locations += (
        [("Hobart", "AU")] if run is FIRST else [("Darwin", "AU"), ("Perth", "GB")]
    )
    rows = [
        make_reading(
            1,
            city,
            "2025-01-02 03:00",
            country=country,
            temperature=run.run_date.day / 2,
        )
        for city, country in locations
    ]
    bronze = to_bronze(
        make_df(spark, [*rows, make_reading(2, "Sydney", None)]), run.clock
    )
    return add_silver_columns(bronze, run.clock, run.rules)


def make_gold(spark: SparkSession, run: Run) -> DataFrame:
    gold = to_gold(make_silver(spark, run), run.clock)
    return make_df(spark, collect_rows(gold), gold.schema)


def assert_merged(
    target: table.Table, existing_df: DataFrame, updates_df: DataFrame
) -> None:
    merged = upsert_in_one_pass(existing_df, updates_df, "surrogate_key")
    assert_same_rows(
        target.read(), merged.filter(~F.col(SET_ASIDE_COLUMN)).drop(SET_ASIDE_COLUMN)
    )
    assert collect_values(target.read_set_aside(), "city") == ["Perth", "Perth"]


def test_gold_is_aggregated_then_shuffled_once_by_bucket(spark, lake, shuffles):
    for run in (FIRST, SECOND):
        run_gold(lake, run, make_silver(spark, run))
    assert shuffles == [["city", "_bundle"]] * 2
    assert_merged(lake.gold, make_gold(spark, FIRST), make_gold(spark, SECOND))


def test_upsert_matches_surrogate_keys_not_derivable_from_row(spark, lake, shuffles):
    existing_df = make_gold(spark, FIRST).withColumn(
        "reporting_day", F.date_add("reporting_day", 9)
    )
    lake.gold.overwrite(existing_df)
    run_gold(lake, SECOND, make_silver(spark, SECOND))
    assert_merged(lake.gold, existing_df, make_gold(spark, SECOND))


def test_bi_rows_are_shuffled_once(spark, lake, shuffles):
    for run in (FIRST, SECOND):
        run_bi(lake, run, make_gold(spark, run))
    assert shuffles == [["_bundle"]] * 2
    assert_merged(
        lake.bi, *(to_bi(make_gold(spark, run), run.clock) for run in (FIRST, SECOND))
    )
