from collections import Counter
from dataclasses import replace

import pytest

from stratolake.llm.mixing import MixConfig, allocate_copies, find_thresholds, mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    split_words,
)
from tests.support import (
    assert_same_rows,
    grouped,
    get_plan,
    collect_rows,
    collect_values,
)

MULTI_EPOCH_RECIPE = MixConfig((5, 2, 1), budget=1.5, max_epochs=2)


def compute_reference_targets(sizes: dict, config: MixConfig) -> dict:
    """Compute source targets by repeatedly capping at ``max_epochs`` and redistributing the rest."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        name: config.weights[n % len(config.weights)] for n, name in enumerate(sources)
    }
    capped = {}
    while True:
        remaining = config.budget * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        over_cap = [
            name for name in shares if shares[name] > config.max_epochs * sizes[name]
        ]
        if not over_cap:
            return capped | shares
        capped |= {name: config.max_epochs * sizes[name] for name in over_cap}


def assert_meets_targets(rows: list[dict], config: MixConfig) -> None:
    rows_by_source = grouped(rows, lambda row: row["source"])
    sizes = {
        name: sum(row["size"] for row in group)
        for name, group in rows_by_source.items()
    }
    for name, target in compute_reference_targets(sizes, config).items():
        group = rows_by_source[name]
        assert {row["source_size"] for row in group} == {sizes[name]}
        assert all(row["target"] == pytest.approx(target) for row in group[:20])
        assert all(
            row["taken"] == row["copies"] * row["size"] <= 2 * row["size"]
            for row in group
        )
        assert (
            abs(sum(row["taken"] for row in group) - target)
            <= max(r["size"] for r in group) / 2
        )


@pytest.fixture(scope="module")
def crowd(spark):
    """A skewed corpus with one source large enough that its boundary bucket needs refinement."""
    return spark.range(0, 30_000, numPartitions=4).selectExpr(
        "id as doc_id",
        "repeat('word ', int(id % 9)) as text",
        "if(id % 2 = 0, 'hot', nullif(string(id % 11), '0')) as source",
    )


def test_allocation_is_within_half_a_document_of_each_source_target(crowd):
    allocation_df = allocate_copies(crowd, MULTI_EPOCH_RECIPE)
    rows = collect_rows(allocation_df)
    assert_meets_targets(rows, MULTI_EPOCH_RECIPE)
    assert_same_rows(allocate_copies(crowd.repartition(3), MULTI_EPOCH_RECIPE), rows)
    assert not any(
        node in get_plan(allocation_df) for node in ("Python", "Sort", "partitioning")
    )


def test_smaller_budget_selects_subset_of_larger_budget(crowd):
    plans = collect_rows(
        find_thresholds(crowd, MULTI_EPOCH_RECIPE, [0.1, 0.5, 0.51, 1.5, 3]).orderBy(
            "budget"
        )
    )
    for source_plans in grouped(plans, lambda plan: plan["source"]).values():
        cutoffs = [(plan["epochs"], plan["threshold"]) for plan in source_plans]
        assert cutoffs == sorted(cutoffs)
        assert cutoffs[0] > (0, 0)
        assert cutoffs[-1] == (2, 0)


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [(n, "one two", None, ["a", "b", None][n % 3]) for n in range(60)]
    config = replace(MULTI_EPOCH_RECIPE, weights={"a": 3, None: 1}, budget=2 / 3)
    assert Counter(collect_values(mix(documents(spark, rows), config), "source")) == {
        "a": 30,
        None: 10,
    }


def test_mix_matches_allocation_for_edge_case_rows(odd_docs, no_docs):
    rows = collect_rows(allocate_copies(odd_docs, MULTI_EPOCH_RECIPE))
    sizes = [(row[0], len(split_words(row[1]))) for row in EDGE_CASE_ROWS]
    assert_same_rows([(row["doc_id"], row["size"]) for row in rows], sizes)
    assert_meets_targets(rows, MULTI_EPOCH_RECIPE)

    mixed_df = mix(odd_docs, MULTI_EPOCH_RECIPE)
    expected = [
        (row["doc_id"], row["source"]) for row in rows for _ in range(row["copies"])
    ]
    assert_same_rows(mixed_df.select("doc_id", "source"), expected)
    assert_preserves_columns(mixed_df, odd_docs)
    assert mix(no_docs, MULTI_EPOCH_RECIPE).isEmpty()
