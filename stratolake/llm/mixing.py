"""Mix sources to target weights with hash-based sampling, using only built-in functions.

Each document gets a sample hash (the ``draw`` column). A source is repeated for as many full epochs
as its target allows, and documents whose hash is below a threshold get one extra copy. The
threshold is found from histograms of word counts by hash prefix, refining only the bucket that
contains the boundary. Documents are never sorted or shuffled, results are deterministic, and the
mix for a smaller budget is a subset of the mix for a larger one. The only data collected into a
single task is one row per source.

A source's size is its word count; null and empty texts count as zero. A null source is treated as a
separate source. Documents are never truncated, so a source deviates from its target by at most half
the size of the document at its threshold. Duplicate rows have the same hash and get the same number
of copies. Rows with a null id are hashed by their text. Empty input gives empty output.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratolake.llm.frames import get_unique_column_name
from stratolake.llm.words import WORD_PATTERN
from stratolake.operators.joins import broadcast_if_small
from stratolake.sources.scratch import materialize, materialize_with_metrics

SAMPLE_HASH_BITS = 60
BUCKET_BITS = 10


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source to weight, which excludes unlisted sources, or a
    sequence assigned round-robin to the sources in code point order (nulls last). The sources share
    a total of ``budget`` times the corpus word count. Each target is capped at ``max_epochs`` times
    the source's size, and the excess is redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def weight(self) -> Column:
        """Return the weight column for a DataFrame with one row per source."""
        if isinstance(self.weights, Mapping):
            cases = [
                F.when(F.col("source").eqNullSafe(source), float(weight))
                for source, weight in self.weights.items()
            ]
            return F.coalesce(*cases, F.lit(0.0))
        position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        return F.lit([float(weight) for weight in self.weights])[
            position % len(self.weights)
        ]

    def draw(self) -> Column:
        """Return each document's sample hash, in the range ``[0, 2 ** SAMPLE_HASH_BITS)``."""
        hashed = F.xxhash64(
            F.lit(self.seed), "doc_id", F.when(F.isnull("doc_id"), F.col("text"))
        )
        return F.shiftrightunsigned(hashed, 64 - SAMPLE_HASH_BITS)


def allocate_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each row the mix contains.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words across all copies),
    ``copies`` and ``source`` for each input row.
    """
    hashes = _compute_sample_hashes(docs, config)
    plan = _search_thresholds(hashes, config, [config.budget]).withColumnRenamed(
        "source", "planned"
    )
    copies = _copies(F.struct("epochs", "threshold"), F.col("draw"))
    return hashes.join(plan, F.expr("source <=> planned")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as ``allocate_copies`` specifies."""
    plan_col = get_unique_column_name(docs, "plan")
    plan = find_thresholds(docs, config, [config.budget]).select(
        F.struct("*").alias(plan_col)
    )
    joined = docs.join(
        plan, F.col("source").cast("string").eqNullSafe(F.col(plan_col).source)
    )
    copies = F.array_repeat(F.lit(0), _copies(F.col(plan_col), config.draw()))
    return joined.withColumn(plan_col, F.explode(copies)).drop(plan_col)


def find_thresholds(
    docs: DataFrame, config: MixConfig, budgets: Sequence[float]
) -> DataFrame:
    """Find the sampling threshold for each ``source`` and ``budget``.

    Each row also has ``source_size``, ``target``, ``epochs`` and the ``threshold`` itself. All
    budgets share the same passes over the document sizes.
    """
    return _search_thresholds(_compute_sample_hashes(docs, config), config, budgets)


def _copies(plan: Column, sample_hash: Column) -> Column:
    return plan.epochs + (sample_hash < plan.threshold).cast("int")


def _compute_sample_hashes(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("long")
    source = F.col("source").cast("string")
    return materialize(
        docs.select(
            "doc_id", source, word_count.alias("size"), config.draw().alias("draw")
        ),
        "draws",
    )


def _allocate_source_targets(
    sizes: DataFrame, config: MixConfig, budgets: Sequence[float]
) -> DataFrame:
    """Allocate each budget by weight, up to each source's cap. ``sizes`` has one row per source.

    Sources reach their caps in order of ``cap / weight``. For each source, assuming that all
    earlier ones are capped gives a candidate rate, in words per unit of weight, for the rest. The
    highest candidate is the actual rate.
    """
    weighted = sizes.withColumns(
        {"weight": config.weight(), "cap": F.col("source_size") * config.max_epochs}
    ).withColumn(
        "budget", F.explode(F.lit(sorted({float(budget) for budget in budgets})))
    )
    budget_window = Window.partitionBy("budget")
    cap_window = budget_window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "source"
    )
    preceding_window = cap_window.rowsBetween(Window.unboundedPreceding, -1)
    rate = F.try_divide(
        F.col("budget") * F.sum("source_size").over(budget_window)
        - F.zeroifnull(F.sum("cap").over(preceding_window)),
        F.sum("weight").over(budget_window)
        - F.zeroifnull(F.sum("weight").over(preceding_window)),
    )
    with_rate = weighted.withColumn(
        "rate", F.when(F.col("weight") > 0, rate).otherwise(0)
    )
    target = F.least("cap", F.max("rate").over(budget_window) * F.col("weight"))
    return with_rate.select("source", "budget", "source_size", target.alias("target"))


def _search_thresholds(
    hashes: DataFrame, config: MixConfig, budgets: Sequence[float]
) -> DataFrame:
    """Find each threshold by extending its hash ``prefix`` until only one hash value matches."""
    sizes = hashes.groupBy("source").agg(F.sum("size").alias("source_size"))
    searches = (
        _allocate_source_targets(sizes, config, budgets)
        .withColumn(
            "epochs", F.expr("int(zeroifnull(floor(try_divide(target, source_size))))")
        )
        .withColumn("wanted", F.expr("target - epochs * source_size"))
        .withColumns(
            {"prefix": F.expr("0L"), "threshold": F.expr("if(wanted <= 0, 0L, null)")}
        )
    )
    for shift in range(SAMPLE_HASH_BITS, -1, -BUCKET_BITS):
        searches, metrics = materialize_with_metrics(
            searches,
            "thresholds",
            open=F.count_if(F.isnull("threshold")),
            bytes=F.zeroifnull(F.sum(F.zeroifnull(F.octet_length("source")) + 64)),
        )
        if not metrics["open"]:
            break
        searches = _refine_search(searches, metrics["bytes"], hashes, shift)
    return broadcast_if_small(searches.drop("wanted", "prefix"), metrics["bytes"])


def _refine_search(
    searches: DataFrame, size_bytes: int, hashes: DataFrame, shift: int
) -> DataFrame:
    unresolved = searches.filter("threshold is null")
    prefixes = unresolved.selectExpr("source as sought", "prefix").distinct()
    hash_matches_prefix = F.expr(
        f"source <=> sought and shiftright(draw, {shift}) = prefix"
    )
    histogram = (
        hashes.filter("size > 0")
        .join(broadcast_if_small(prefixes, size_bytes), hash_matches_prefix)
        .groupBy("sought", F.shiftright("draw", shift - BUCKET_BITS).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
    )
    window = Window.partitionBy("source", "budget").orderBy("bucket")
    bucket_matches_prefix = F.expr(
        f"source <=> sought and shiftright(bucket, {BUCKET_BITS}) = prefix"
    )
    refined = (
        unresolved.join(histogram, bucket_matches_prefix)
        .withColumn(
            "wanted", F.col("wanted") - (F.sum("words").over(window) - F.col("words"))
        )
        .filter("wanted > 0 and wanted <= words")
        .withColumn("prefix", F.col("bucket"))
        .withColumn(
            "threshold", F.expr("if(low = high, low + int(2 * wanted >= words), null)")
        )
    )
    return refined.select(*searches.columns).unionByName(
        searches.filter("threshold is not null")
    )
