import zlib
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stratolake.llm.sharding import (
    assign_shards,
    hilbert_index,
    text_size_bytes,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_same_rows, grouped, collect_rows, settings


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (5, 2), (4, 1)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(list(cells.T), bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def assert_shards_follow_curve(rows: list[dict]) -> dict[int, list[dict]]:
    rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    assert [row["curve"] for row in rows] == sorted(row["curve"] for row in rows)
    shards = grouped(rows, lambda row: row["shard"])
    for shard_rows in shards.values():
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
    return shards


@pytest.mark.parametrize("balance", ["bytes", "rows"])
def test_shards_are_balanced_despite_skew(spark, balance):
    docs = spark.range(1001).selectExpr(
        "id as doc_id",
        "repeat('é', if(id % 3 = 0, 5, id % 50)) as text",
        "if(id % 3 = 0, 'hot', string(id % 7)) as source",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        rows = collect_rows(
            assign_shards(docs, 16, ["source", text_size_bytes()], balance)
        )
    shards = assert_shards_follow_curve(rows)
    assert sorted(row["doc_id"] for row in rows) == list(range(1001))
    assert sorted(shards) == list(range(16))
    if balance == "rows":
        assert {len(shard_rows) for shard_rows in shards.values()} == {62, 63}
    else:
        sizes = np.array(
            [sum(row["size"] for row in shard_rows) for shard_rows in shards.values()]
        )
        assert np.abs(sizes - sizes.mean()).max() < max(row["size"] for row in rows)


def test_clustering_enables_file_skipping_on_either_dimension(spark, tmp_path):
    docs = spark.range(1024).selectExpr(
        "id as doc_id", "'same' as text", "exp(id % 32) as quality", "id div 32 as year"
    )
    write_shards(
        docs, assign_shards(docs, 16, ["quality", "year"]), str(tmp_path / "shards")
    )
    tables = [
        pq.read_table(file) for file in (tmp_path / "shards").glob("shard=*/*.parquet")
    ]
    assert [len(table) for table in tables] == [64] * 16
    for table in tables:
        assert len(table["quality"].unique()) == len(table["year"].unique()) == 8
        assert set(np.abs(np.diff(table["doc_id"]))) == {1, 32}


def test_edge_case_rows_are_all_assigned_and_written(
    spark, odd_docs, no_docs, tmp_path
):
    dimensions = [
        "lang",
        "source",
        F.when(F.col("doc_id") > 5, float("nan")).otherwise(0.5),
    ]
    assignment = assign_shards(odd_docs, 4, dimensions)
    rows = collect_rows(assignment)
    assert set(assert_shards_follow_curve(rows)) <= set(range(4))
    texts = [(row[0], (row[1] or "").encode()) for row in EDGE_CASE_ROWS]
    assert_same_rows(
        [(row["doc_id"], row["size"], row["text_crc32"]) for row in rows],
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts],
    )
    write_shards(odd_docs, assignment, str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).drop("shard_"), odd_docs
    )
    assert assign_shards(no_docs, 4, dimensions).isEmpty()
