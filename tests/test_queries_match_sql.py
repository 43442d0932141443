"""Check each query against the reference SQL in its package's ``sql`` module, if there is any."""

import importlib
import importlib.util
import re

import pytest

from stratolake.catalog import get_named_queries
from stratolake.operators.sizing import GROUP_ROWS_SETTING
from tests.support import DataFolder, assert_same_rows, get_plan, settings

QUERIES = get_named_queries()


def get_reference_sql(name: str) -> str | None:
    module_name = QUERIES[name].__module__.replace(".queries", ".sql")
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


def assert_matches_sql(spark, data: DataFolder, name: str) -> None:
    result = QUERIES[name](spark, data.path)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_plan(result)
    )
    actual = result.toArrow()
    expected = data.table(get_reference_sql(name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert expected.num_rows > 0
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_sql(spark, data, name):
    assert_matches_sql(spark, data, name)


@pytest.mark.parametrize("slice_rows", [1, 7])
@pytest.mark.parametrize(
    "name",
    [
        "stuck_sensor_runs",
        "temperature_spikes",
        "weather_episodes",
        "time_weighted_daily_mean",
        "trailing_day_extremes",
        "pressure_tendency",
    ],
)
def test_splitting_skewed_days_preserves_results(spark, awkward, name, slice_rows):
    with settings(spark, {GROUP_ROWS_SETTING: slice_rows}):
        assert_matches_sql(spark, awkward, name)


@pytest.mark.parametrize(
    "name",
    [
        "bronze_merge",
        "snapshot_changes",
        "current_conditions",
        "lost_valid_hours",
        "nearest_places",
        "stream_record_alerts",
    ],
)
def test_salting_hot_keys_preserves_results(spark, awkward, name):
    with settings(spark, {GROUP_ROWS_SETTING: 1}):
        assert_matches_sql(spark, awkward, name)
