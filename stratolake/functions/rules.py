"""Data quality range rules. Flags and notes derive from one ordered list, so they always agree."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID = "valid"
SUSPECT = "suspect"
INVALID = "invalid"


@dataclass(frozen=True)
class RangeRule:
    """A range check on one measure, scoped to ``country`` or global if ``country`` is None."""

    measure: str
    lower_limit: float | None
    upper_limit: float | None
    flag: str
    note: str
    country: str | None = None
    rule_id: int | None = None

    def is_broken(self) -> Column:
        """Return true if the measure is strictly outside the limits, otherwise false or null.

        A null value or limit never causes a violation. NaN compares greater than every number.
        """
        lower, upper = (
            "null" if limit is None else f"double('{float(limit)}')"
            for limit in (self.lower_limit, self.upper_limit)
        )
        out_of_range = F.expr(
            f"`{self.measure}` < {lower} or `{self.measure}` > {upper}"
        )
        return (
            out_of_range
            if self.country is None
            else out_of_range & (F.col("country") == self.country)
        )


# Built-in rules, in order of precedence.
IMPOSSIBLE_TEMPERATURE = RangeRule(
    "temperature", -50, 60, INVALID, "Temperature out of physical range"
)
IMPOSSIBLE_HUMIDITY = RangeRule("humidity", 0, 100, INVALID, "Humidity out of range")
NEGATIVE_WIND = RangeRule("wind_speed", 0, None, INVALID, "Negative wind speed")
UNUSUAL_TEMPERATURE = RangeRule(
    "temperature", -20, 50, SUSPECT, "Temperature suspect for Australian conditions"
)
DEFAULT_RULES = (
    IMPOSSIBLE_TEMPERATURE,
    IMPOSSIBLE_HUMIDITY,
    NEGATIVE_WIND,
    UNUSUAL_TEMPERATURE,
)

# Value ranges that analyses accept as plausible. Unlike the rules above, they do not flag readings.
PLAUSIBLE_RANGES = {
    "temperature": (
        IMPOSSIBLE_TEMPERATURE.lower_limit,
        IMPOSSIBLE_TEMPERATURE.upper_limit,
    ),
    "feels_like": (-60, 65),
    "wind_speed": (0, 60),
    "pressure": (850, 1090),
}


def is_plausible(measure: str) -> Column:
    """Return true if a measure is non-null and within its range in ``PLAUSIBLE_RANGES``."""
    return F.col(measure).between(*PLAUSIBLE_RANGES[measure])


def is_within_limits(rule: RangeRule) -> Column:
    """Return true if the measure of a two-sided rule is non-null and within its limits."""
    return F.col(rule.measure).between(rule.lower_limit, rule.upper_limit)


def _get_first_violation_value(
    rules: Sequence[RangeRule], get_value: Callable[[RangeRule], object]
) -> Column:
    """Return ``get_value(rule)`` for the first rule a reading violates, or null if there is none."""
    if not rules:
        return F.lit(None)
    result = F.when(rules[0].is_broken(), get_value(rules[0]))
    for rule in rules[1:]:
        result = result.when(rule.is_broken(), get_value(rule))
    return result


def quality_flag(rules: Sequence[RangeRule] = DEFAULT_RULES) -> Column:
    """Return the flag of the first violated rule, or ``valid`` if there is none."""
    return F.coalesce(
        _get_first_violation_value(rules, lambda rule: rule.flag), F.lit(VALID)
    )


def quality_columns(rules: Sequence[RangeRule] = DEFAULT_RULES) -> dict[str, Column]:
    """Return the ``data_quality_flag`` and ``data_quality_notes`` columns for ``withColumns``."""
    return {
        "data_quality_flag": quality_flag(rules),
        "data_quality_notes": _get_first_violation_value(
            rules, lambda rule: rule.note
        ).cast("string"),
    }


def is_valid(rules: Sequence[RangeRule] = DEFAULT_RULES) -> Column:
    """Return whether a reading passes every rule; never null."""
    return quality_flag(rules) == VALID


def rules_broken(rules: Sequence[RangeRule] = DEFAULT_RULES) -> Column:
    """Count the rules a reading violates."""
    return sum((F.when(rule.is_broken(), 1).otherwise(0) for rule in rules), F.lit(0))
