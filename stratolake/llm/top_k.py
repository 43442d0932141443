"""Exact top-k search by inner product: columnar branch and bound over blocks of vectors.

Queries and candidates are hash-partitioned into blocks of bounded size, and each task searches one
candidate block for one query block. Candidates are stored by dimension, and scores are accumulated
a few dimensions at a time. The contribution of the remaining dimensions is bounded by the product
of the two residual norms, so pairs that can't beat the query's current k-th score are pruned and
the rest are compacted. Only k rows per query and candidate block are shuffled to the final ranking.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.llm.batches import sizes_to_offsets, offsets_to_row_indices, ranges
from stratolake.operators.ranking import top_n_per_group
from stratolake.operators.sizing import spread
from stratolake.sources.scratch import materialize_with_metrics

DIMENSIONS_PER_STEP = 16
QUERIES_PER_TILE = 128
CANDIDATES_PER_TILE = 2048
# Scoring a pair with an indexed gather costs far more than within a dense matrix product.
COMPACTION_THRESHOLD = 1 / 16

# Below these squared norms, scores are exact as doubles, and their differences fit in 64 bits.
MAX_FLOAT64_SQUARED_NORM = 2.0**51
MAX_SQUARED_NORM = 2.0**61
NO_SCORE = -(2**62)

HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)`` per x in ``embedding``.

    Components that are null, non-finite or overflow 64 bits become null.
    """
    component = (
        f"if(abs(double(x)) * {scale} < {2.0**63}, floor(double(x) * {scale}), null)"
    )
    return embeddings.selectExpr(
        "vec_id", f"transform(embedding, x -> {component}) as vector"
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_components: int = 1 << 20
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Self-matches are excluded and ties are
    broken by the smaller id. A query with fewer than ``k`` candidates returns all of them, and one
    with none returns no rows. Shorter vectors are zero-padded. Rows are dropped if the id, the
    vector or a component is null, or if the squared norm reaches ``MAX_SQUARED_NORM``. Rows are
    deduplicated by id, keeping the smallest vector. A block holds about ``block_components`` values.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, num_query_blocks = _assign_blocks(queries, "query_block", block_components)
    candidates, num_candidate_blocks = _assign_blocks(
        candidates, "candidate_block", block_components
    )
    block_keys = ["query_block", "candidate_block"]

    def replicate_across_blocks(
        df: DataFrame, block_col: str, num_blocks: int
    ) -> DataFrame:
        return spread(
            df.withColumn(block_col, F.expr(f"explode(sequence(0, {num_blocks - 1}))")),
            block_keys,
        )

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return search_block(query_rows, candidate_rows.sort_by("vec_id"), k)

    hits = (
        replicate_across_blocks(queries, "candidate_block", num_candidate_blocks)
        .groupBy(*block_keys)
        .cogroup(
            replicate_across_blocks(
                candidates, "query_block", num_query_blocks
            ).groupBy(*block_keys)
        )
        .applyInArrow(search, HITS_SCHEMA)
    )
    ranked = top_n_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_components: int
) -> tuple[DataFrame, int]:
    squared_norm = F.expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    valid_df = (
        vectors.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        .filter(F.isnotnull("vec_id") & (squared_norm < MAX_SQUARED_NORM))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    valid_df, metrics = materialize_with_metrics(
        valid_df, "vectors", rows=F.count("*"), dimensions=F.max(F.size("vector"))
    )
    num_blocks = max(
        1, math.ceil(metrics["rows"] * (metrics["dimensions"] or 1) / block_components)
    )
    return (
        valid_df.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), num_blocks).cast("int")
        ),
        num_blocks,
    )


class _ColumnarVectors:
    """Vectors stored as one row per dimension, with the residual norm after each step."""

    def __init__(self, ids: pa.ChunkedArray, by_dimension: np.ndarray):
        self.ids = ids.to_numpy()
        self.steps = by_dimension.reshape(-1, DIMENSIONS_PER_STEP, len(self.ids))
        squared_norms = np.square(self.steps, dtype=np.float64).sum(axis=1)
        self.remaining = np.zeros_like(squared_norms)
        # Round up so that floating-point error never prunes a valid pair.
        self.remaining[:-1] = np.sqrt(np.cumsum(squared_norms[:0:-1], axis=0)[::-1]) * (
            1 + 1e-9
        )


def search_block(query_rows: pa.Table, candidate_rows: pa.Table, k: int) -> pa.Table:
    """Return each query's top hits. Candidates must be sorted by id, as earlier ones win ties."""
    hits = [np.zeros((3, 0), np.int64)]
    if len(query_rows) and len(candidate_rows):
        queries, candidates = _to_columnar(query_rows, candidate_rows)
        for start in range(0, len(queries.ids), QUERIES_PER_TILE):
            query_tile = slice(start, start + QUERIES_PER_TILE)
            shape = len(queries.ids[query_tile]), min(k, len(candidates.ids))
            scores = np.full(shape, NO_SCORE)
            ids = np.zeros(shape, np.int64)
            for candidate_tile in _iter_growing_tiles(len(candidates.ids)):
                new_hits = _score_tile(
                    queries, query_tile, candidates, candidate_tile, scores[:, -1]
                )
                scores, ids = _merge_top_k(scores, ids, *new_hits)
            has_score = scores > NO_SCORE
            hits.append(
                [
                    queries.ids[query_tile][has_score.nonzero()[0]],
                    ids[has_score],
                    scores[has_score],
                ]
            )
    return pa.table(
        list(np.concatenate(hits, axis=1)), names=["query_id", "vec_id", "score"]
    )


def _to_columnar(*tables: pa.Table) -> list[_ColumnarVectors]:
    """Convert tables to columnar vectors, with the highest-contributing dimensions first."""
    sizes = [pc.list_value_length(table["vector"]).to_numpy() for table in tables]
    num_steps = max(
        1, math.ceil(max(size.max() for size in sizes) / DIMENSIONS_PER_STEP)
    )
    matrices = [
        np.zeros((num_steps * DIMENSIONS_PER_STEP, len(table)), np.int64)
        for table in tables
    ]
    for matrix, table, size in zip(matrices, tables, sizes):
        matrix[ranges(0, size), offsets_to_row_indices(sizes_to_offsets(size))] = (
            pc.list_flatten(table["vector"])
        )
    squares = [np.square(matrix, dtype=np.float64) for matrix in matrices]
    order = np.argsort(-math.prod(square.mean(axis=1) for square in squares))
    fits_float64 = all(
        square.sum(axis=0).max() < MAX_FLOAT64_SQUARED_NORM for square in squares
    )
    return [
        _ColumnarVectors(
            table["vec_id"],
            matrix[order].astype(np.float64 if fits_float64 else np.int64),
        )
        for table, matrix in zip(tables, matrices)
    ]


def _iter_growing_tiles(count: int) -> Iterator[slice]:
    """Yield tiles of increasing size, starting small while the pruning thresholds are still low."""
    start = 0
    while start < count:
        stop = start + min(max(start, 32), CANDIDATES_PER_TILE)
        yield slice(start, stop)
        start = stop


def _score_tile(
    queries: _ColumnarVectors,
    query_tile: slice,
    candidates: _ColumnarVectors,
    candidate_tile: slice,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, score and candidate id of each pair above its query's threshold."""
    steps = zip(
        queries.steps[:, :, query_tile],
        queries.remaining[:, query_tile],
        candidates.steps[:, :, candidate_tile],
        candidates.remaining[:, candidate_tile],
    )
    partial_scores = 0
    for query_dims, query_residual, candidate_dims, candidate_residual in steps:
        partial_scores = partial_scores + query_dims.T @ candidate_dims
        active = (
            np.outer(query_residual, candidate_residual)
            > thresholds[:, None] - partial_scores
        )
        if np.count_nonzero(active) < COMPACTION_THRESHOLD * active.size:
            break

    rows, columns = active.nonzero()
    scores = partial_scores[rows, columns]
    for query_dims, query_residual, candidate_dims, candidate_residual in steps:
        scores += np.einsum("dp,dp->p", query_dims[:, rows], candidate_dims[:, columns])
        active = (
            query_residual[rows] * candidate_residual[columns]
            > thresholds[rows] - scores
        )
        rows = rows[active]
        columns = columns[active]
        scores = scores[active]

    ids = candidates.ids[candidate_tile][columns]
    not_self = ids != queries.ids[query_tile][rows]
    return rows[not_self], scores[not_self].astype(np.int64), ids[not_self]


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``new_scores`` for the queries in ``rows`` and return the top scores and ids per query."""
    num_queries, k = scores.shape
    rows = np.concatenate([np.repeat(np.arange(num_queries), k), rows])
    scores = np.append(scores, new_scores)
    ids = np.append(ids, new_ids)
    order = np.lexsort((ids, -scores, rows))
    top_indices = order[
        np.searchsorted(rows[order], np.arange(num_queries))[:, None] + np.arange(k)
    ]
    return scores[top_indices], ids[top_indices]
