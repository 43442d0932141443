"""Rule-based quality filtering: compute text metrics once, then apply policies to a bitmask.

The metrics table has one row per document, with its text metrics and one bit set for each rule it
fails. A policy is a mask over those bits, so evaluating another policy or running a rule ablation
never rescans the texts.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratolake.llm.text_measures import text_metrics_column

# Each rule's failure condition, given a document's metrics. A rule's position determines its bit
# in stored metrics tables, so new rules must be appended at the end.
RULES = {
    "too_few_words": lambda m: m.n_words < 20,
    "repeated_windows": lambda m: 100 * m.n_repeat_words > 30 * m.n_words,
    "symbols": lambda m: 100 * m.n_symbols > 20 * m.n_words,
    "word_length": lambda m: ~m.word_chars.between(2 * m.n_words, 20 * m.n_words),
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 50 * m.n_lines,
    "capitals": lambda m: 100 * m.n_capitals > 60 * m.n_letters,
    "few_lettered_words": lambda m: 100 * m.n_lettered_words < 60 * m.n_words,
    "stutter": lambda m: 100 * m.n_stutters > 30 * m.n_words,
    "control_characters": lambda m: 100 * m.n_controls > 2 * m.word_chars,
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document that fails any of them is rejected."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum({RULE_BITS[name] for name in self.rules})

    def accepts(self, failed_bits: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        return failed_bits.bitwiseAND(self.mask) == 0


MINIMAL_POLICY = QualityPolicy(1, ("too_few_words", "repeated_windows"))
STANDARD_POLICY = QualityPolicy(2, tuple(RULES))
POLICIES = {policy.version: policy for policy in (MINIMAL_POLICY, STANDARD_POLICY)}


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``TEXT_METRICS`` columns and ``failed_bits`` for each row of ``docs``.

    Texts are never truncated. A null text is treated as empty and fails ``too_few_words``. Rows
    with null or duplicate ids are evaluated like any other. Empty input gives empty output.
    """
    metrics = docs.select("doc_id", text_metrics_column().alias("measures"))
    failed_bits = _compute_failure_bitmask(F.col("measures")).alias("failed_bits")
    return metrics.select("doc_id", "measures.*", failed_bits)


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the policy's decision (``kept``) and ``policy_version`` to the metrics table."""
    is_accepted = policy.accepts(F.col("failed_bits"))
    return metrics.withColumns(
        {"kept": is_accepted, "policy_version": F.lit(policy.version)}
    )


def filter_accepted(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that ``apply_policy`` would keep, unchanged and without a shuffle."""
    return docs.filter(policy.accepts(_compute_failure_bitmask(text_metrics_column())))


def run_rule_ablation(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Report the effect of adding or removing each rule that at least one document fails.

    ``n_failing`` is the number of documents that fail the rule. ``n_decided`` counts those that
    fail no other rule in the policy, so this rule alone determines whether they are kept, and
    ``decided_words`` is their total word count. ``always_with`` is the bitmask of the other rules
    that every failing document also fails.
    """
    bitmask_counts = metrics.groupBy("failed_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = [
        F.struct(F.lit(name).alias("rule"), F.lit(bit).cast("long").alias("bit"))
        for name, bit in RULE_BITS.items()
    ]
    failures = bitmask_counts.select("*", F.inline(F.array(*rules))).filter(
        "failed_bits & bit != 0"
    )
    other_failed_bits = F.expr("failed_bits & ~bit")
    passes_other_rules = policy.accepts(other_failed_bits)
    return failures.groupBy(
        "rule", (~policy.accepts(F.col("bit"))).alias("in_policy")
    ).agg(
        F.sum("documents").alias("n_failing"),
        F.sum(F.when(passes_other_rules, F.col("documents")).otherwise(0)).alias(
            "n_decided"
        ),
        F.sum(F.when(passes_other_rules, F.col("words")).otherwise(0)).alias(
            "decided_words"
        ),
        F.bit_and(other_failed_bits).alias("always_with"),
    )


def _compute_failure_bitmask(metrics: Column) -> Column:
    bits = (
        F.when(fails(metrics), RULE_BITS[name]).otherwise(0)
        for name, fails in RULES.items()
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits).cast("long")
