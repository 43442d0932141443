"""Connected components by recursive union-find within partitions of bounded size."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.operators.joins import skew_aware_join
from stratolake.operators.sizing import max_group_rows
from stratolake.sources.scratch import materialize, materialize_with_count


def find_roots(edges: DataFrame, level: int = 0) -> DataFrame:
    """Map each ``node`` in the two long columns of ``edges`` to its component's minimum ``root``.

    Each task runs union-find on about ``max_group_rows`` edges. A node that occurs in several
    partitions connects their local roots, and this much smaller edge set is the next level's input.
    Edges are partitioned by the endpoint with the lower hash, which co-locates adjacent edges
    regardless of their ids, while range partitioning splits up the edges of a high-degree node.
    """
    edges, num_edges = materialize_with_count(edges.toDF("a", "b"), "links")
    num_partitions = math.ceil(num_edges / max_group_rows(edges.sparkSession))
    if num_partitions <= 1:
        return materialize(
            edges.coalesce(1).mapInArrow(_union_batches, "node long, root long"),
            "roots",
        )

    endpoint_hashes = [F.xxhash64(F.lit(level), endpoint) for endpoint in edges.columns]
    partitioned = edges.repartitionByRange(
        num_partitions, F.least(*endpoint_hashes), F.greatest(*endpoint_hashes)
    )
    local_roots = materialize(
        partitioned.mapInArrow(_union_batches, "node long, root long"), "roots"
    )
    min_roots = local_roots.groupBy("node").agg(F.min("root").alias("lowest"))
    root_edges = (
        local_roots.join(min_roots, "node")
        .filter("root != lowest")
        .select("root", "lowest")
    )
    global_roots = find_roots(root_edges.distinct(), level + 1).toDF("lowest", "root")
    resolved = skew_aware_join(min_roots, global_roots, ["lowest"], "left")
    return materialize(
        resolved.selectExpr("node", "coalesce(root, lowest) as root"), "roots"
    )


def _union_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted((find(a), find(b)))
            parents[max_root] = min_root
    if parents:
        nodes = list(parents)
        yield pa.record_batch({"node": nodes, "root": [find(node) for node in nodes]})
