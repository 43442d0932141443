import numpy as np
import pyarrow as pa
import pytest

from stratolake.llm.top_k import quantize, search_block, top_k
from tests.llm.corpus import with_conflicting_columns
from tests.support import INF, NAN, assert_same_rows, make_df

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    expected = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        expected += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return expected


@pytest.mark.parametrize(
    "spread",
    [
        np.full(40, 1),
        np.full(64, 30),
        3000 * 0.8 ** np.arange(70)[::-1],
        np.full(33, 2**26),
    ],
    ids=["ties", "even", "decaying", "beyond doubles"],
)
def test_pruning_preserves_exact_nearest_neighbours(spread):
    matrix = np.round(
        np.random.default_rng(0).normal(size=(3000, len(spread))) * spread
    )
    rows = list(enumerate(matrix.astype(np.int64).tolist()))
    table = pa.table(
        {"vec_id": range(len(rows)), "vector": [vector for _, vector in rows]}
    )
    expected = [
        (query_id, *hit) for query_id, _, *hit in brute_force_top_k(rows[:9], rows, 5)
    ]
    assert_same_rows(search_block(table[:9], table, 5).to_pylist(), expected)


def test_multi_block_search_with_duplicates_matches_brute_force(spark):
    matrix = np.random.default_rng(1).integers(-99, 99, (600, 20))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist(), -300))
    vectors = make_df(spark, rows, VECTORS_SCHEMA)
    actual = top_k(vectors.filter("vec_id % 5 = 0"), vectors, 4, block_components=2000)
    assert_same_rows(actual, brute_force_top_k(rows[::5], rows, 4))


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 1.0, 9.0]),
        (1, [0.5, 1.0, 9.0]),
        (1, [0.75]),
        (2, []),
        (3, None),
        (4, [1.0, None]),
        (5, [NAN, 1.0]),
        (6, [INF, 1.0]),
        (7, [1e30, 1.0]),
        (8, [1e9, 1.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings = with_conflicting_columns(
        make_df(spark, rows, "vec_id long, embedding array<float>")
    )
    vectors = with_conflicting_columns(quantize(embeddings))
    valid_rows = [(0, [256, -1]), (1, [128, 256, 2304]), (2, [])]
    assert_same_rows(
        top_k(vectors, vectors, 5), brute_force_top_k(valid_rows, valid_rows, 5)
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = make_df(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    assert top_k(vectors_df, empty_df, 5).isEmpty()
    assert top_k(empty_df, vectors_df, 5).isEmpty()
