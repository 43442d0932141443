"""Tests for streams whose micro-batches are large relative to task size."""

import pytest
from pyspark.sql import functions as F

from stratolake.layers.bronze import to_bronze
from stratolake.layers.silver import to_silver
from stratolake.plans.run import Run
from stratolake.sources import table
from stratolake.sources.datasets import raw_readings
from stratolake.sources.files import compact_writer
from stratolake.sources.partitioning import PERIOD_SETTING
from stratolake.streaming import jobs
from stratolake.streaming.inbox import MicroBatch
from tests.support import (
    assert_same_rows,
    list_files_by_partition,
    make_df,
    get_plan,
    make_reading,
    settings,
)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    plans = []

    def recording_writer(df):
        plans.append(get_plan(df))
        return compact_writer(df)

    monkeypatch.setattr(table, "compact_writer", recording_writer)
    return plans


@pytest.mark.parametrize("period", ["day", "month"])
def test_large_batches_are_written_without_extra_shuffle(
    spark, awkward, folder, bundling, written_plans, period
):
    readings = raw_readings(spark, awkward.path)
    audit_columns = ("ingested_at", "processed_at")
    is_late = F.col("id") % 3 == 0
    with settings(spark, {PERIOD_SETTING: period}):
        sink = jobs.silver(folder)
    sink(MicroBatch(readings.filter(~is_late), "first"))
    sink(MicroBatch(readings.filter(is_late), "late"))
    assert [plan.count("hashpartitioning") for plan in written_plans] == [1, 0]
    expected = to_silver(to_bronze(readings, Run().clock), Run().clock)
    assert_same_rows(
        sink.silver.read().drop(*audit_columns), expected.drop(*audit_columns)
    )

    files_before = list_files_by_partition(sink.silver)
    sink(MicroBatch(readings.filter(is_late), "again"))
    assert list_files_by_partition(sink.silver) == files_before


def test_gold_aggregates_readings_before_join(spark, folder, written_plans):
    jobs.gold(folder)(
        MicroBatch(
            make_df(spark, [make_reading(1, "Perth", "2025-01-02 03:30")]), "first"
        )
    )
    join_lines = [
        line for line in written_plans[-1].splitlines() if line.startswith("Left keys")
    ]
    assert join_lines
    plan_details = written_plans[-1].split("\n\n", 1)[1]
    assert plan_details.index("partial_max") < plan_details.index(join_lines[0])
