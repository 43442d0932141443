"""Tests for repair, retention and audit operations on a lake with bucketed readings."""

from datetime import date

from pyspark.sql import functions as F

from stratolake.layers.silver import to_silver
from stratolake.layers.stored_silver import silver_from_files
from stratolake.operators.sizing import GROUP_ROWS_SETTING
from stratolake.plans.lake import Lake
from stratolake.plans.repair import repair_lake
from stratolake.plans.retention import close_days_before
from stratolake.plans.run import Run
from stratolake.plans.stages import STAGES, run_bronze
from stratolake.sources import table
from stratolake.sources.datasets import raw_readings
from stratolake.sources.files import compact_writer
from tests.support import (
    assert_same_rows,
    make_df,
    get_plan,
    make_reading,
    settings,
    collect_values,
)

RUN = Run(date(2025, 1, 6)).pinned()


def test_repair_preserves_bronze_bucketing(spark, awkward, lake, bundling):
    run_bronze(lake, RUN, raw_readings(spark, awkward.path))
    with settings(spark, {GROUP_ROWS_SETTING: 2 * bundling}):
        assert repair_lake(lake, RUN)[0].details["rows_respelt"] > 0
    assert_same_rows(lake.silver.read(), to_silver(lake.bronze.read(), RUN.clock))
    with silver_from_files(lake.bronze.read(), RUN.clock, RUN.rules) as silver:
        assert "Exchange" not in get_plan(silver)


def load_two_readings(lake: Lake, *downstream_stages: str) -> None:
    rows = [
        make_reading(1, "Perth", "2025-01-02 03:30"),
        make_reading(2, "Perth", "2025-01-02 23:30"),
    ]
    run_bronze(lake, RUN, make_df(lake.spark, rows))
    for name in downstream_stages:
        STAGES[name](lake, RUN)


def test_retention_rewrites_readings_without_shuffle(lake, monkeypatch):
    plans = []

    def recording_writer(df):
        plans.append(get_plan(df))
        return compact_writer(df)

    load_two_readings(lake, "silver", "gold")
    monkeypatch.setattr(table, "compact_writer", recording_writer)
    assert close_days_before(lake, date(2025, 1, 3)) == {"bronze": 1, "silver": 1}
    assert ["Exchange" in plan for plan in plans] == [False] * 3
    assert collect_values(lake.bronze.read(), F.hour("timestamp")) == [23]
