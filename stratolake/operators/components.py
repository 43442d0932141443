"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.sources.scratch import materialize_with_count


def with_component(df: DataFrame, edges: DataFrame, node_col: str) -> DataFrame:
    """Add a ``component`` column that identifies the connected component of ``node_col``.

    ``edges`` has two columns of integer node IDs and is treated as undirected. Each iteration maps
    every node to the member of its neighbourhood with the lowest hash. This shrinks the graph by a
    constant factor, so even a long chain takes only a logarithmic number of iterations. The lowest
    hash is an aggregate, so no adjacency list has to fit in a single task.
    """
    graph, edge_count = materialize_with_count(
        _symmetrize_edges(edges.toDF("a", "b")), "components"
    )
    mappings = []
    while edge_count:
        mapping = _build_contraction_map(graph, seed=len(mappings))
        mappings.append(mapping)
        contracted = _relabel_nodes(
            _relabel_nodes(graph.filter("a < b"), "a", mapping), "b", mapping
        )
        graph, edge_count = materialize_with_count(
            _symmetrize_edges(contracted), "components"
        )

    labelled = df.withColumn("component", F.col(node_col))
    if not mappings:
        return labelled
    composed_mapping = mappings.pop()
    while mappings:
        composed_mapping = _relabel_nodes(mappings.pop(), "_to", composed_mapping)
    return _relabel_nodes(labelled, "component", composed_mapping)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = "inline(array(struct(a, b), struct(b as a, a as b)))"
    return edges.filter("a != b").selectExpr(both_directions).distinct()


def _build_contraction_map(graph: DataFrame, seed: int) -> DataFrame:
    candidates = graph.select(
        F.col("a").alias("_from"), F.explode(F.array("a", "b")).alias("option")
    )
    representative = F.min_by("option", F.xxhash64(F.lit(seed), "option"))
    return candidates.groupBy("_from").agg(representative.alias("_to"))


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Apply ``mapping`` to the node IDs in ``node_col``, leaving unmapped nodes unchanged."""
    joined = df.join(
        mapping.select("_from", "_to").toDF(node_col, "_moved"), node_col, "left"
    )
    return joined.withColumn(node_col, F.coalesce("_moved", node_col)).select(
        *df.columns
    )
