"""Tests for the physical plan properties that determine performance at scale."""

import re
from datetime import date

import pytest

from stratolake.layers.bi import to_bi
from stratolake.layers.bronze import to_bronze
from stratolake.layers.gold import to_gold
from stratolake.layers.silver import to_silver
from stratolake.operators.merge import upsert
from stratolake.operators.sizing import GROUP_ROWS_SETTING
from stratolake.plans import queries as plans
from stratolake.plans.run import Run
from stratolake.quality import queries as quality
from stratolake.series import queries as series
from stratolake.sources.datasets import next_readings, raw_readings
from tests.support import get_plan, settings

CLOCK = Run(date(2025, 1, 6)).pinned().clock


def find_plan_line(marker: str, plan: str) -> str:
    (line,) = (line for line in plan.splitlines() if marker in line)
    return line


def test_layers_use_two_shuffles_with_map_side_hourly_deduplication(spark, awkward):
    silver = to_silver(to_bronze(raw_readings(spark, awkward.path), CLOCK), CLOCK)
    plan = get_plan(to_bi(to_gold(silver, CLOCK), CLOCK))
    assert plan.count("hashpartitioning") == 2
    assert "row_number(), 1, Partial" in plan
    assert "Python" not in plan


def test_gold_pushes_down_filters_and_prunes_partitions_and_columns(
    spark, awkward, lake
):
    lake.silver.overwrite(
        to_silver(to_bronze(raw_readings(spark, awkward.path), CLOCK), CLOCK)
    )
    first_day_df = lake.silver.read({0})
    assert all("=1970-01-01/" in file for file in first_day_df.inputFiles())
    plan = get_plan(to_gold(first_day_df, CLOCK))
    assert "EqualTo(data_quality_flag,valid)" in find_plan_line("PushedFilters", plan)
    assert "LessThan(timestamp,1970-01-02" in find_plan_line("PushedFilters", plan)
    assert "description" not in find_plan_line("ReadSchema", plan)


def test_bronze_upsert_scans_full_target_rows_once(spark, awkward, lake):
    lake.bronze.overwrite(to_bronze(raw_readings(spark, awkward.path), CLOCK))
    incoming_df = to_bronze(next_readings(spark, awkward.path), CLOCK)
    nodes = get_plan(upsert(lake.bronze.read(), incoming_df, "surrogate_key")).split(
        "\n\n"
    )
    full_scan, *key_scans = (
        find_plan_line("Output", node) for node in nodes if "/bronze/data/" in node
    )
    assert "description" in full_scan
    assert [output[:10] for output in key_scans] == ["Output [1]"]

    target_keys = re.findall(r"surrogate_key#\d+\b", " ".join([full_scan, *key_scans]))
    sort_aggregates = [node for node in nodes[1:] if "SortAggregate" in node]
    assert not any(key in node for key in target_keys for node in sort_aggregates)


@pytest.mark.parametrize("query", [plans.merge_conflicts, plans.gold_restatements])
def test_previews_read_from_materialised_layers(spark, awkward, query):
    assert "raw_readings" not in get_plan(query(spark, awkward.path))


@pytest.mark.parametrize(
    "query",
    [
        quality.stuck_sensor_runs,
        quality.temperature_spikes,
        series.weather_episodes,
        series.time_weighted_daily_mean,
        series.trailing_day_extremes,
        series.pressure_tendency,
    ],
)
def test_time_series_queries_scan_once_without_joins(spark, awkward, query):
    plan = get_plan(query(spark, awkward.path))
    assert plan.count("ReadSchema") == 1
    assert "Join" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "query",
    [
        quality.stuck_sensor_runs,
        series.weather_episodes,
        quality.temperature_spikes,
    ],
)
def test_time_series_shuffle_partitions_scale_with_row_count(spark, tmp_path, query):
    row_count = 50 * (spark.sparkContext.defaultParallelism + 20)
    readings = spark.range(row_count).selectExpr(
        "id",
        "string(id) as city",
        "localtimestamp() as timestamp",
        "20d as temperature",
    )
    path = str(tmp_path / "raw_readings.parquet")
    readings.selectExpr("*", "'Rain' as weather_category").write.parquet(path)
    with settings(spark, {GROUP_ROWS_SETTING: 100}):
        plan = get_plan(query(spark, str(tmp_path)))
    shuffles = re.findall(r"hashpartitioning\(.*, (\d+)\), (\w+)", plan)
    assert shuffles == [(str(row_count // 50), "REPARTITION_BY_NUM")] * 2
