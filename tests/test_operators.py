import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratolake.operators import nearest
from stratolake.operators.components import with_component
from stratolake.operators.joins import salted_join
from stratolake.operators.lookback import with_asof_row
from stratolake.operators.merge import (
    MergeConflictError,
    require_no_conflicts,
    upsert,
    upsert_in_one_pass,
)
from stratolake.operators.nearest import nearest_neighbours
from stratolake.operators.regression import fit_least_squares
from stratolake.operators.sizing import GROUP_ROWS_SETTING
from stratolake.operators.svd import NotConvergedError, compute_truncated_svd
from stratolake.operators.totals import with_exclusive_prefix_sums
from stratolake.sources.schemas import SchemaMismatchError
from stratolake.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    make_df,
    grouped,
    get_plan,
    collect_rows,
    settings,
    collect_values,
)

KEY_VALUE_SCHEMA = "key string, value int"
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.mark.parametrize("merge", [upsert, upsert_in_one_pass])
def test_upsert_handles_all_combinations_of_duplicate_keys(spark, merge):
    cases = [(n_target, n_source) for n_target in range(3) for n_source in range(3)]
    target_rows = [
        (f"{n_target}{n_source}", i)
        for n_target, n_source in cases
        for i in range(n_target)
    ]
    source_rows = [
        (f"{n_target}{n_source}", None)
        for n_target, n_source in cases
        for _ in range(n_source)
    ]
    target_rows, source_rows = [*target_rows, (None, 1)], [
        *source_rows,
        (None, 1),
        (None, 1),
    ]

    target_keys = {key for key, _ in target_rows} - {None}
    source_counts = Counter(key for key, _ in source_rows)
    expected = [
        (key, None if key and source_counts[key] == 1 else value, False)
        for key, value in target_rows
    ]
    expected += [
        (key, value, key in target_keys)
        for key, value in source_rows
        if key not in target_keys or source_counts[key] > 1
    ]
    merged_df = merge(
        make_df(spark, target_rows, KEY_VALUE_SCHEMA),
        make_df(spark, source_rows, KEY_VALUE_SCHEMA),
        "key",
    )
    assert_same_rows(merged_df, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_keys_and_matches_unsalted_join(spark, how):
    key_expr = (
        "case id % 4 when 0 then 0 when 1 then 1 when 2 then null else id end as key"
    )
    left_df = spark.range(0, 4000, numPartitions=8).selectExpr(
        key_expr, "'copy' as text"
    )
    right_df = make_df(
        spark, [(0, 1), (0, 2), (None, 3), (7, 4), (-1, 5)], "key int, value int"
    )
    expected_df = left_df.join(
        right_df, left_df["key"].eqNullSafe(right_df["key"]), how
    ).drop(right_df["key"])
    with settings(spark, SHUFFLE_JOIN_CONF | {GROUP_ROWS_SETTING: 100}):
        salted_df = salted_join(left_df, right_df, ["key"], how)
        assert_same_rows(salted_df, expected_df)
        key_partition_counts = Counter(
            collect_values(salted_df, "key", F.spark_partition_id())
        )
    hot_key = 1 if how == "left_anti" else 0
    assert sum(key == hot_key for key, _ in key_partition_counts) >= 4


def test_salted_join_distributes_each_of_many_hot_keys(spark):
    left_df = spark.range(0, 24_000, numPartitions=8).selectExpr("id % 1500 as key")
    with settings(spark, SHUFFLE_JOIN_CONF | {GROUP_ROWS_SETTING: 10}):
        joined_df = salted_join(left_df, spark.range(1500).toDF("key"), ["key"])
        partitions_per_key = Counter(
            key
            for key, _ in set(collect_values(joined_df, "key", F.spark_partition_id()))
        )
    assert len(partitions_per_key) == 1500
    assert min(partitions_per_key.values()) > 1


def test_prefix_sums_accumulate_across_partitions(spark):
    df = spark.range(200).selectExpr("id * 37 % 200 as place", "id % 5 as amount")
    with settings(spark, SHUFFLE_JOIN_CONF):
        result_df = with_exclusive_prefix_sums(
            df, ["place"], {"before": "amount"}
        ).orderBy("place")
        amounts, prefix_sums = zip(*collect_values(result_df, "amount", "before"))
    assert list(prefix_sums) == [sum(amounts[:i]) for i in range(200)]


def test_truncated_svd_converges_or_raises_on_flat_spectrum(spark):
    noise = np.random.default_rng(1).standard_normal((150, 150))
    entries = [(row, day, value) for (row, day), value in np.ndenumerate(noise)]
    entries_df = make_df(spark, entries, "series int, day int, value double")
    result = compute_truncated_svd(entries_df, ["series"], 4)
    assert result.singular_values == pytest.approx(
        np.linalg.svdvals(noise)[:4], rel=1e-9
    )
    with pytest.raises(NotConvergedError):
        compute_truncated_svd(entries_df, ["series"], 4, max_passes=2)


def test_conflict_check_rejects_only_duplicates_of_existing_keys(spark):
    target_df = make_df(spark, [("a", 1), (None, 1)], KEY_VALUE_SCHEMA)
    conflict_free_df = make_df(
        spark, [("a", 2), ("b", 1), ("b", 2), (None, 1), (None, 1)], KEY_VALUE_SCHEMA
    )
    require_no_conflicts(target_df, conflict_free_df, "key")
    assert upsert(target_df, conflict_free_df, "key").count() == 6
    with pytest.raises(MergeConflictError, match="'a'"):
        require_no_conflicts(
            target_df, make_df(spark, [("a", 2), ("a", 2)], KEY_VALUE_SCHEMA), "key"
        )


@pytest.mark.parametrize("merge", [upsert, upsert_in_one_pass])
def test_upsert_matches_columns_by_name_and_rejects_schema_mismatch(spark, merge):
    target_df = make_df(spark, [("a", 1), ("b", 1)], KEY_VALUE_SCHEMA)
    reordered_df = make_df(spark, [(2, "a")], "value int, key string")
    assert_same_rows(
        merge(target_df, reordered_df, "key").select("key", "value"),
        [("a", 2), ("b", 1)],
    )
    for source_df in (
        target_df.withColumn("more", F.lit(1)),
        target_df.withColumn("value", F.lit(1.5)),
    ):
        with pytest.raises(SchemaMismatchError):
            merge(target_df, source_df, "key")


def test_asof_join_rejects_tolerance_over_one_day(spark):
    with pytest.raises(ValueError, match="at most a day"):
        with_asof_row(make_df(spark, []), ["city"], timedelta(0), timedelta(days=2))


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain_edges = [(node, node + 1) for node in range(299)]
    star_edges = [(leaf, -1) for leaf in range(-100, -1)]
    edges_df = make_df(
        spark, [*chain_edges, *star_edges, *star_edges, (500, 500)], "a long, b long"
    )
    nodes_df = make_df(
        spark, [(node,) for node in [*range(-100, 300), 500, 501]], "node long"
    )
    components = grouped(
        collect_rows(with_component(nodes_df, edges_df, "node")),
        lambda row: row["component"],
    )
    members = sorted(
        sorted(row["node"] for row in rows) for rows in components.values()
    )
    assert members == [list(range(-100, 0)), list(range(300)), [500], [501]]


def haversine(a, b) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = map(np.radians, (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


@pytest.mark.parametrize("decimals", [None, 1])
def test_nearest_neighbours_match_brute_force_search(spark, decimals):
    rng = random.Random(3)
    coords = [(10.0, 20.0)] * 100
    coords += [(rng.gauss(10, sigma), rng.gauss(20, sigma)) for sigma in [1e-3, 2] * 50]
    coords += [(rng.uniform(85, 90), rng.uniform(-180, 180)) for _ in range(30)]
    coords += [(rng.uniform(-3, 3), rng.choice([-179.9, 179.8])) for _ in range(30)]
    coords += [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(60)]

    expected = []
    for point_id, coord in enumerate(coords):
        distances = [haversine(coord, other_coord) for other_coord in coords]
        ranked = sorted(
            (distance if decimals is None else round(distance, decimals), neighbour_id)
            for neighbour_id, distance in enumerate(distances)
            if neighbour_id != point_id
        )
        expected += [
            (point_id, rank, neighbour_id, distance)
            for rank, (distance, neighbour_id) in enumerate(ranked[:3], start=1)
            if distance <= 1500
        ]
    rows = [(point_id, *coord) for point_id, coord in enumerate(coords)]
    points_df = make_df(spark, rows, "point long, latitude double, longitude double")
    assert_same_rows(
        nearest_neighbours(points_df, "point", 3, 1500, decimals), expected
    )


def test_nearest_neighbours_does_not_broadcast_grid_cells(spark, monkeypatch):
    plans = []

    def materialize_spy(df, label):
        plans.append(get_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(nearest, "materialize", materialize_spy)
    points_df = spark.range(20).selectExpr(
        "id", "id / 10 as latitude", "id / 5 as longitude"
    )
    assert nearest_neighbours(points_df, "id", 3, 500).count() == 60
    join_plans = [plan for plan in plans if "Join" in plan]
    assert len(join_plans) == 2
    assert not any("Broadcast" in plan for plan in join_plans)


def test_least_squares_distinguishes_unique_from_rank_deficient_fits(spark):
    rows = [("plane", x, x * x, 5 + 2 * x - 3 * x * x) for x in np.arange(9.0)]
    rows += [("collinear", x, 0.1 * x + 7, 1 + x) for x in np.arange(9.0)]
    rows += [(None, 0.3, x, x) for x in np.arange(9.0)]
    points_df = make_df(spark, rows, "name string, a double, b double, y double")
    fits_df = fit_least_squares(points_df, ["name"], ["a", "b"], "y")
    assert_same_rows(
        fits_df.selectExpr(
            "name", "is_unique", "intercept", "weights[0]", "weights[1]", "rmse"
        ),
        [
            ("plane", True, 5.0, 2.0, -3.0, 0.0),
            ("collinear", False, 1.0, 1.0, 0.0, 0.0),
            (None, False, 0.0, 0.0, 1.0, 0.0),
        ],
        tolerance=1e-5,
    )
