"""Signal rule definitions, with thresholds and weights loaded from the versioned catalog.

The code defines which features each rule uses. All numeric settings come from the catalog, so a new
version changes the results without a code change.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starsift.errors import InvalidCatalogError
from starsift.sources.frames import collect_catalog_rows

IS_ACTIVE_VERSION = "upper(version_status) = 'ACTIVE'"
WEIGHT_TOLERANCE = Decimal("0.0001")
# A review's verdicts are packed into a signed 64-bit bitmask.
MAX_RULES_PER_RUN = 63


@dataclass(frozen=True)
class RuleThreshold:
    """A threshold on a feature: ``feature >= value``, or ``0 <= feature <= value`` if ``is_ceiling`` is set.

    A parameter without a feature is hardcoded in the feature computation, so it must keep its default.
    """

    parameter: str
    feature: str | None
    default: float | None = None
    is_ceiling: bool = False


# Primary and optional secondary threshold for each rule. A rule fires when all of its thresholds are met.
RULE_THRESHOLDS = {
    "R001": (
        RuleThreshold("min_reviews", "user_reviews_30m"),
        RuleThreshold("window_minutes", None, 30),
    ),
    "R002": (RuleThreshold("rating_difference", "rating_deviation"),),
    "R003": (
        RuleThreshold("min_repetitions", "text_repeat_count"),
        RuleThreshold("min_text_length", "text_length", 40),
    ),
    "R004": (
        RuleThreshold("min_reviews", "user_review_count"),
        RuleThreshold("account_age_days", "account_age_days", 30, True),
    ),
    "R005": (
        RuleThreshold("concentration", "user_business_concentration"),
        RuleThreshold("min_business_reviews", "user_business_review_count", 3),
    ),
    "R006": (
        RuleThreshold("spike_ratio", "business_spike_ratio"),
        RuleThreshold("min_daily_reviews", "business_reviews_day", 10),
    ),
}


@dataclass(frozen=True)
class Rule:
    """A rule configured with the weight and thresholds of a specific version."""

    rule_id: str
    rule_version_id: str
    weight: float
    main_limit: float
    second_limit: float | None = None

    @property
    def features(self) -> list[str]:
        return [threshold.feature for threshold, _ in self._comparisons()]

    def verdict(self) -> Column:
        """Return a column that is true if the rule fires, false if not, and null if a required feature is null."""
        conditions = [
            (
                f"{threshold.feature} BETWEEN 0 AND {value!r}D"
                if threshold.is_ceiling
                else f"{threshold.feature} >= {value!r}D"
            )
            for threshold, value in self._comparisons()
        ]
        not_null_checks = [f"{feature} IS NOT NULL" for feature in self.features]
        return F.expr(
            f"CASE WHEN {' AND '.join(not_null_checks)} THEN {' AND '.join(conditions)} END"
        )

    def reason(self) -> Column:
        """Describe the feature values and their thresholds, e.g. ``user_reviews_30m is 9 (signal from 8)``."""
        return F.expr(self.reason_sql())

    def reason_sql(self) -> str:
        """Return :meth:`reason` as a SQL expression for use in a computed column."""
        fragments = [
            f"'{threshold.feature} is ', nvl(string({threshold.feature}), 'missing'), "
            f"' (signal from {'0 to ' if threshold.is_ceiling else ''}{value:g})'"
            for threshold, value in self._comparisons()
        ]
        return "concat(" + ", '; ', ".join(fragments) + ")"

    def _comparisons(self) -> list[tuple[RuleThreshold, float]]:
        thresholds = zip(
            RULE_THRESHOLDS[self.rule_id], (self.main_limit, self.second_limit)
        )
        return [
            (threshold, float(value))
            for threshold, value in thresholds
            if threshold.feature
        ]


def load_active_rules(rules_df: DataFrame, versions_df: DataFrame) -> list[Rule]:
    """Load the active version of each active rule, sorted by rule ID. Raise if the catalog is invalid."""
    active_df = (
        rules_df.filter("active_flag")
        .select("rule_id")
        .join(versions_df.filter(IS_ACTIVE_VERSION), "rule_id", "left")
    )
    columns = ("rule_id", "rule_version_id", "parameters_json", "threshold", "weight")
    versions_by_rule = defaultdict(list)
    for version in collect_catalog_rows(
        "active rule versions", active_df.select(*columns)
    ):
        versions_by_rule[version.rule_id].append(version)
    validate_rule_count(len(versions_by_rule))
    active_rules = [
        _resolve_rule(rule_id, versions)
        for rule_id, versions in sorted(versions_by_rule.items())
    ]
    total_weight = sum(Decimal(repr(rule.weight)) for rule in active_rules)
    if not math.isfinite(total_weight) or abs(total_weight - 1) > WEIGHT_TOLERANCE:
        raise InvalidCatalogError(
            f"the weights of the active rules add up to {total_weight}, not to 1"
        )
    return active_rules


def validate_rule_count(version_count: int) -> None:
    """Raise if a run would have more rule versions than fit in the verdict bitmask."""
    if version_count > MAX_RULES_PER_RUN:
        raise InvalidCatalogError(
            f"a run can have at most {MAX_RULES_PER_RUN} rule versions, not {version_count}"
        )


def _resolve_rule(rule_id: str, versions: list[Row]) -> Rule:
    if rule_id not in RULE_THRESHOLDS:
        raise InvalidCatalogError(f"{rule_id} is active, but there is no logic for it")
    version = versions[0]
    if len(versions) > 1 or version.rule_version_id is None:
        raise InvalidCatalogError(f"{rule_id} must have exactly one active version")
    parameters = _parse_parameters(version)
    values = [
        _resolve_threshold_value(
            version, threshold, parameters.get(threshold.parameter)
        )
        for threshold in RULE_THRESHOLDS[rule_id]
    ]
    return Rule(rule_id, version.rule_version_id, version.weight or 0.0, *values)


def _parse_parameters(version: Row) -> dict:
    try:
        parameters = json.loads(version.parameters_json or "{}")
    except ValueError:
        parameters = None
    if not isinstance(parameters, dict):
        raise InvalidCatalogError(
            f"the parameters of {version.rule_version_id} aren't a JSON object"
        )
    return parameters


def _resolve_threshold_value(
    version: Row, threshold: RuleThreshold, configured_value: object
) -> float:
    """Return the configured value, falling back to the default or, for a primary threshold, ``version.threshold``."""
    fallback = version.threshold if threshold.default is None else threshold.default
    try:
        value = float(str(fallback if configured_value is None else configured_value))
    except ValueError:
        value = math.nan
    if not math.isfinite(value):
        raise InvalidCatalogError(
            f"{version.rule_version_id} has no number for {threshold.parameter}"
        )
    if threshold.feature is None and value != threshold.default:
        raise InvalidCatalogError(
            f"{version.rule_version_id} sets {threshold.parameter} to {value:g}; features use {threshold.default}"
        )
    return value
