"""Validation of readings against built-in or table-driven range rules."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratolake.functions.rules import (
    DEFAULT_RULES,
    VALID,
    RangeRule,
    is_valid,
    quality_columns,
    rules_broken,
)
from stratolake.sources.schemas import MEASURES, QUALITY_LIMITS_SCHEMA
from stratolake.sources.table import Table

log = logging.getLogger(__name__)

# Rules are hand-written configuration, so a table larger than this is treated as an error.
MAX_RULES = 10_000


def split_by_quality(
    readings: DataFrame,
    accepted: Table,
    quarantine: Table,
    rules: Sequence[RangeRule] = DEFAULT_RULES,
) -> tuple[int, int]:
    """Write each reading to the accepted or quarantine table and return both row counts.

    Quarantined rows include the flag and note of the first violated rule, plus ``rules_broken``.
    """
    passes_rules = is_valid(rules)
    quality_cols = {**quality_columns(rules), "rules_broken": rules_broken(rules)}
    accepted_count = accepted.overwrite(readings.filter(passes_rules)).rows_written
    quarantined_count = quarantine.overwrite(
        readings.filter(~passes_rules).withColumns(quality_cols)
    ).rows_written
    log.info(
        "accepted %d readings and quarantined %d", accepted_count, quarantined_count
    )
    return accepted_count, quarantined_count


def flag_by_limits(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Add the ``rule_id``, flag and note of the first violated rule, plus ``rules_broken``.

    Lower rule ids take precedence, and rules on non-measure columns are ignored. The rules are
    compiled into a single row-level expression, so evaluating them needs no shuffle.
    """
    measure_limits = limits.filter(F.col("measure").isin(*MEASURES)).select(
        *QUALITY_LIMITS_SCHEMA.names
    )
    rule_rows = measure_limits.orderBy("rule_id").take(MAX_RULES + 1)
    if len(rule_rows) > MAX_RULES:
        raise ValueError(f"the table of limits has more than {MAX_RULES} rules")
    return _apply_rules(readings, [RangeRule(**row.asDict()) for row in rule_rows])


def _apply_rules(readings: DataFrame, rules: Sequence[RangeRule]) -> DataFrame:
    """Evaluate each rule once and look up the first violated rule by its index."""
    index_exprs = [F.when(rule.is_broken(), index) for index, rule in enumerate(rules)]
    violated_indexes = F.array_compact(F.array(*index_exprs).cast("array<int>"))

    def lookup_first_violation(values: list, data_type: str) -> Column:
        return F.get(F.lit(values).cast(f"array<{data_type}>"), F.get("_broken", 0))

    flag = lookup_first_violation([rule.flag for rule in rules], "string")
    return readings.withColumn("_broken", violated_indexes).select(
        *readings.columns,
        lookup_first_violation([rule.rule_id for rule in rules], "long").alias(
            "rule_id"
        ),
        F.coalesce(flag, F.lit(VALID)).alias("data_quality_flag"),
        lookup_first_violation([rule.note for rule in rules], "string").alias(
            "data_quality_notes"
        ),
        F.size("_broken").alias("rules_broken"),
    )
