"""Near-duplicate detection using SuperMinHash, LSH banding, verification and union-find.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. Nodes whose signatures match in any band share a bucket.
3. Each bucket member is verified against one pivot, and union-find merges the matches into
   connected components. This resolves a near-duplicate group of any size in linear work.
4. Buckets that still span several components, typically because of a shared passage, are neither
   capped nor expanded into all pairs. An exact prefix filter finds the few remaining candidate
   pairs among their members, which are then verified and merged too.

Every match is verified on the full shingle sets, with shingles stored as 64-bit hashes.

Null texts and texts without words have no shingles and match nothing. Texts are never truncated.
Rows that share an id are each evaluated on their own text. Null ids sort last, so a row with a null
id is kept only if its group has no non-null id. Empty input gives empty output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratolake.llm.frames import get_unique_column_name
from stratolake.llm.prefix_filter import find_candidate_pairs
from stratolake.llm.superminhash import shingles_column, minhash_sketch_column
from stratolake.llm.union_find import find_roots
from stratolake.operators.joins import skew_aware_join, broadcast_if_small, salted_join
from stratolake.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)


@dataclass(frozen=True)
class MinHashConfig:
    """The similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent`` percent.

    With ``bands`` bands of ``rows`` slots each, a pair with similarity s shares no band with
    probability at most ``(1 - s ** rows) ** bands``: by default 3e-7 at 75% and 7e-10 at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 4

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets of these sizes sharing ``overlap`` shingles meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def find_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's lowest id) and ``kept``.
    """
    return _assign_groups(docs, config).selectExpr(
        "doc_id", "n_shingles", "keeper.doc_id as component_id", "kept"
    )


def deduplicate_documents(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the row with the lowest id in each group, unchanged and once even if it repeats."""
    decisions = (
        _assign_groups(docs, config).groupBy("doc_id", "text_hash", "kept").count()
    )
    temp_col = get_unique_column_name(docs, "verdict")
    duplicates, metrics = materialize_with_metrics(
        decisions.filter("not kept or count > 1").select(F.struct("*").alias(temp_col)),
        "duplicates",
        rows=F.count("*"),
        repeated=F.count_if(F.col(temp_col).kept),
    )
    duplicates = broadcast_if_small(duplicates, 32 * metrics["rows"])
    unique_docs = docs.join(
        duplicates, _document_join_condition(F.col(temp_col)), "left_anti"
    )
    if not metrics["repeated"]:
        return unique_docs

    repeated_docs = docs.join(
        duplicates.filter(F.col(temp_col).kept),
        _document_join_condition(F.col(temp_col)),
        "left_semi",
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "text").orderBy("doc_id")
    )
    return unique_docs.union(
        repeated_docs.withColumn(temp_col, row_number)
        .filter(F.col(temp_col) == 1)
        .drop(temp_col)
    )


def _document_join_condition(doc_key: Column) -> Column:
    """Match documents to ``doc_key`` on id and text hash, to handle null and duplicate ids."""
    return F.col("doc_id").eqNullSafe(doc_key.doc_id) & (
        F.xxhash64("text") == doc_key.text_hash
    )


def _assign_groups(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    sketches = _compute_sketches(docs, config)
    nodes = _build_nodes(sketches)
    roots = _find_components(docs, nodes, config)
    connected_nodes = nodes.join(roots, "node")
    canonical_by_root = connected_nodes.groupBy("root").agg(
        F.min("first").alias("keeper")
    )
    canonical_by_node = skew_aware_join(roots, canonical_by_root, ["root"])
    canonical_by_digest = nodes.join(canonical_by_node, "node", "left").selectExpr(
        "digest", "coalesce(keeper, first) as keeper"
    )
    assignments = salted_join(
        sketches.drop("band_keys"), canonical_by_digest, ["digest"]
    )
    is_canonical = F.expr("doc_id <=> keeper.doc_id and text_hash = keeper.text_hash")
    return assignments.withColumn("kept", is_canonical)


def _compute_sketches(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    sketch = minhash_sketch_column(config.shingle_words, config.bands, config.rows)
    sketched = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), sketch.alias("sketch")
    )
    fallback_digest = "binary(concat_ws(' ', doc_id, text_hash))"
    sketches = sketched.selectExpr(
        "doc_id",
        "text_hash",
        "sketch.n_shingles",
        f"if(sketch.n_shingles > 0, sketch.digest, {fallback_digest}) as digest",
        "if(sketch.n_shingles > 0, sketch.band_keys, array()) as band_keys",
    )
    return materialize(sketches, "sketches")


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Build one numbered node per distinct shingle set, with its lowest-id document (``first``)."""
    doc_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_hash")
    distinct_sets = sketches.groupBy("digest", "n_shingles").agg(
        F.min(doc_key).alias("first"), F.any_value("band_keys").alias("band_keys")
    )
    return materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the connected component ``root`` of each ``node`` that has a verified match."""
    members = _get_bucket_members(nodes)
    shingle_sets = _compute_shingle_sets(docs, nodes, members, config)
    roots = find_roots(
        _verify_candidate_pairs(members.select("node", "pivot"), shingle_sets, config)
    )
    pairs = find_candidate_pairs(
        _find_unresolved_members(members, roots).join(shingle_sets, "node"),
        config.is_reached,
    )
    return find_roots(
        roots.filter("node != root").union(
            _verify_candidate_pairs(pairs, shingle_sets, config)
        )
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``pivot`` of each ``bucket`` it shares, excluding self-pairs.

    The pivot is the member with the most collisions across all its buckets. It is the most central
    text, so it matches most of the other members and tends to be the pivot of all their buckets.
    """
    banded = nodes.select("node", F.explode("band_keys").alias("bucket"))
    colliding = salted_join(
        banded, banded.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    )
    collision_count = F.sum("count").over(Window.partitionBy("node")).alias("meetings")
    members = materialize(
        colliding.select("node", "bucket", collision_count), "buckets"
    )
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("meetings", "node")).node.alias("pivot")
    )
    with_pivot = skew_aware_join(members.drop("meetings"), pivots, ["bucket"])
    return materialize(with_pivot.filter("node != pivot"), "buckets")


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, members: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Compute the full set of ``shingles`` for each ``node`` that shares a bucket."""
    candidates, num_candidates = materialize_with_count(
        nodes.select("node", "first").join(
            _get_distinct_endpoints(members.select("node", "pivot")), "node"
        ),
        "wanted",
    )
    texts = docs.select("doc_id", "text").join(
        broadcast_if_small(candidates, 32 * num_candidates),
        _document_join_condition(F.col("first")),
    )
    node_texts = texts.select("node", "text").dropDuplicates(["node"])
    shingles = shingles_column(config.shingle_words)
    return materialize(node_texts.select("node", shingles.alias("shingles")), "sets")


def _get_distinct_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array(*pairs.columns)).alias("node")).distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Keep the node pairs whose full sets meet the threshold. Either join key may be skewed."""
    with_a = skew_aware_join(
        pairs.toDF("a", "b").distinct(), shingle_sets.toDF("a", "of_a"), ["a"]
    )
    with_both = skew_aware_join(with_a, shingle_sets.toDF("b", "of_b"), ["b"])
    sizes = [
        F.size(col).cast("long")
        for col in (F.array_intersect("of_a", "of_b"), "of_a", "of_b")
    ]
    return with_both.filter(config.is_reached(*sizes)).select("a", "b")


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for the members of buckets that span several components."""
    with_root = members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    mixed_buckets = (
        with_root.groupBy("bucket")
        .agg(F.expr("min(root) < max(root) as mixed"))
        .filter("mixed")
    )
    return (
        skew_aware_join(with_root, mixed_buckets, ["bucket"])
        .select("node", "root")
        .distinct()
    )
