"""An exact prefix filter for set similarity joins (Xiao, Wang, Lin and Yu, 2008).

Shingles that occur in exactly the same sets are grouped into a passage, and each set orders its
passages by ascending frequency. The overlap of two sets is bounded by the number of shingles either
has from their first common passage onwards. A frequent passage that makes up too little of its sets
therefore generates no candidate pairs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratolake.operators.joins import skew_aware_join, salted_join
from stratolake.sources.scratch import materialize


def find_candidate_pairs(
    shingle_sets: DataFrame, meets_threshold: Callable[..., Column]
) -> DataFrame:
    """Find ``node`` pairs with different ``root`` whose ``shingles`` could meet the threshold.

    ``meets_threshold`` takes an overlap and two set sizes and returns whether the sets are similar
    enough. The result may contain duplicate pairs.
    """
    df = shingle_sets.select(
        "node", "root", F.size("shingles").cast("long").alias("size"), "shingles"
    )
    df = df.select("node", "root", "size", F.explode("shingles").alias("shingle"))
    shingle_stats = df.groupBy("shingle").agg(
        F.count("*").alias("frequency"),
        F.bit_xor(F.xxhash64("node")).alias("passage"),
        F.expr("min(root) < max(root) as mixed"),
    )
    passages = (
        salted_join(df, shingle_stats.filter("mixed"), ["shingle"])
        .groupBy("node", "root", "size", "frequency", "passage")
        .count()
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("frequency"), F.desc("passage")
    )
    size, remaining = F.col("size"), F.col("left")
    prefixes = passages.withColumn("left", F.sum("count").over(frequency_window))
    prefixes = materialize(
        prefixes.filter(meets_threshold(remaining, size, remaining)), "prefixes"
    )

    # The smaller set of a pair must share a larger fraction of its shingles, so its prefix is
    # shorter. Join with the distinct roots first to avoid generating pairs within a component.
    short_prefixes = prefixes.filter(meets_threshold(remaining, size, size)).selectExpr(
        "passage",
        "root as other_root",
        "node as other",
        "size as other_size",
        "left as other_left",
    )
    other_roots = short_prefixes.select("passage", "other_root").distinct()
    cross_component = skew_aware_join(prefixes, other_roots, ["passage"]).filter(
        "root != other_root"
    )
    pairs = skew_aware_join(cross_component, short_prefixes, ["passage", "other_root"])
    can_match = meets_threshold(
        F.least(remaining, "other_left"), size, F.col("other_size")
    )
    is_larger = F.expr("size > other_size or size = other_size and node > other")
    return pairs.filter(is_larger & can_match).select("node", "other")
