import random
import re
from itertools import combinations

import numpy as np
import pytest

from stratolake.llm.batches import Ragged, sizes_to_offsets
from stratolake.llm.near_duplicates import (
    MinHashConfig,
    find_duplicate_groups,
    deduplicate_documents,
)
from stratolake.llm.prefix_filter import find_candidate_pairs
from stratolake.llm.superminhash import FRACTION_BITS, compute_signatures
from stratolake.llm.union_find import find_roots
from stratolake.llm.words import GOLDEN_RATIO_64, mix64
from stratolake.operators.sizing import GROUP_ROWS_SETTING
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, make_df, settings, collect_values


def get_shingles(text: str) -> set[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def is_near_duplicate(left: set, right: set) -> bool:
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def brute_force_clusters(texts: list[str]) -> list[tuple]:
    shingles, groups = [get_shingles(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if groups[a] != groups[b] and is_near_duplicate(shingles[a], shingles[b]):
            min_group, max_group = sorted((groups[a], groups[b]))
            groups = [min_group if group == max_group else group for group in groups]
    return [(n, len(shingles[n]), group, group == n) for n, group in enumerate(groups)]


def to_ragged(sets: list[np.ndarray]) -> Ragged:
    return Ragged(
        np.concatenate(sets),
        sizes_to_offsets(np.array([len(elements) for elements in sets])),
    )


def test_early_termination_matches_full_permutation_signatures():
    num_slots = 16
    sets = [mix64(np.arange(size) + 100 * size) for size in (1, 2, 7, 90)]
    expected = np.full((len(sets), num_slots), np.iinfo(np.uint64).max)
    for row, elements in enumerate(sets):
        for element in elements:
            permutation = list(range(num_slots))
            hashes = mix64(
                element + GOLDEN_RATIO_64 * np.arange(1, num_slots + 1, dtype=np.uint64)
            ).tolist()
            for rank, hash_value in enumerate(hashes):
                swap_index = rank + ((hash_value >> 32) * (num_slots - rank) >> 32)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                candidate = (rank << FRACTION_BITS) + hash_value % (1 << FRACTION_BITS)
                expected[row, permutation[rank]] = min(
                    candidate, expected[row, permutation[rank]]
                )
    assert np.array_equal(compute_signatures(to_ragged(sets), num_slots), expected)


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = mix64(np.arange(2000 * 40)).reshape(2000, 40)
    left, right = (
        compute_signatures(to_ragged(list(s)), 64)
        for s in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 64


def test_union_find_merges_chain_and_star_graphs_across_tasks(spark):
    edges = [(node, node + 1) for node in range(600)] + [
        (-1, -leaf) for leaf in range(2, 300)
    ]
    with settings(spark, {GROUP_ROWS_SETTING: 250}):
        roots_df = find_roots(
            make_df(spark, [*edges, *edges[::7], (999, 999)], "a long, b long")
        )
    expected = [(node, 0 if node >= 0 else -299) for node in range(-299, 601)]
    assert_same_rows(roots_df, [*expected, (999, 999)])


def test_prefix_filter_keeps_true_pairs_and_ignores_shared_boilerplate(spark):
    rng = random.Random(0)
    sets = [set(rng.sample(range(14), rng.randint(5, 12))) for _ in range(120)]
    sets += [
        set(range(100, 180)) | set(range(1000 * n, 1000 * n + 15))
        for n in range(1, 200)
    ]
    rows = [(node, node // 2, sorted(shingles)) for node, shingles in enumerate(sets)]
    nodes_df = make_df(spark, rows, "node long, root long, shingles array<long>")
    candidates_df = find_candidate_pairs(nodes_df, MinHashConfig().is_reached)
    candidate_pairs = {tuple(sorted(pair)) for pair in candidates_df.collect()}
    cross_root_pairs = [
        (a, b) for a, b in combinations(range(len(sets)), 2) if a // 2 != b // 2
    ]
    true_pairs = {
        (a, b) for a, b in cross_root_pairs if is_near_duplicate(sets[a], sets[b])
    }
    assert len(true_pairs) > 100
    assert (
        true_pairs
        <= candidate_pairs
        <= {(a, b) for a, b in cross_root_pairs if b < 120}
    )


@pytest.mark.parametrize("group_rows", [500_000, 100])
def test_duplicate_groups_match_brute_force(spark, group_rows):
    rng = random.Random(group_rows)
    base, boilerplate, long_text = (
        split_words(generate_text(*args)) for args in ((1, 150), (2, 60), (3, 600))
    )

    def make_variant(num_edits: int) -> list[str]:
        edit_positions = set(rng.sample(range(len(base)), num_edits))
        return [
            f"w{rng.random()}" if n in edit_positions else word
            for n, word in enumerate(base)
        ]

    texts = [make_variant(rng.randrange(9)) for _ in range(150)]
    texts += [
        boilerplate + split_words(generate_text(10 + n, rng.randint(3, 40)))
        for n in range(120)
    ]
    texts += [long_text[start : start + 74] for start in (0, 10, 20, 30, 41, 51, 400)]
    texts += [
        ["Tiny", "TEXT"],
        ["tiny\t", "text"],
        ["text", "tiny"],
        ["É"],
        ["é"],
        [],
        [],
    ]
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]
    with settings(spark, {GROUP_ROWS_SETTING: group_rows}):
        assert_same_rows(
            find_duplicate_groups(documents(spark, enumerate(texts))),
            brute_force_clusters(texts),
        )


def test_duplicate_groups_for_edge_case_rows(odd_docs):
    min_long = -(2**63)
    assert_same_rows(
        find_duplicate_groups(odd_docs),
        [
            *[(1, 56, 1, True)] * 2,
            (2, 56, 1, False),
            *[(doc_id, 0, doc_id, True) for doc_id in (3, 4, 5, None)],
            (6, 199_996, 6, True),
            (7, 1, 7, True),
            (8, 31, 8, True),
            *[(9, 36, 9, True)] * 2,
            (None, 36, None, True),
            (None, 36, 9, False),
            (min_long, 1, min_long, True),
        ],
    )


def test_deduplicate_keeps_one_row_per_group(odd_docs):
    deduplicated_df = deduplicate_documents(odd_docs)
    ids = collect_values(deduplicated_df.orderBy("doc_id"), "doc_id")
    assert ids == [None, None, -(2**63), 1, 3, 4, 5, 6, 7, 8, 9, 9]
    assert_preserves_columns(deduplicated_df, odd_docs)
