"""Seed signal rules for a new installation. After seeding, the catalog tables are the source of truth."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starsift.signals.rules import RULE_THRESHOLDS
from starsift.sources.frames import create_local_dataframe
from starsift.sources.schemas import CONTROL_TABLE_SCHEMAS, to_ddl

OWNER = "review_integrity"

# Rule ID -> (name, type, description, primary threshold, weight). The weights sum to 1.
_RULES = {
    "R001": (
        "Burst",
        "behavioral",
        "An author posts many reviews within half an hour.",
        8,
        0.20,
    ),
    "R002": (
        "Extreme rating",
        "behavioral_content",
        "The stars lie far from the business's rating.",
        3,
        0.15,
    ),
    "R003": (
        "Repeated wording",
        "content",
        "Several reviews share a text that isn't short.",
        3,
        0.20,
    ),
    "R004": (
        "Busy new account",
        "behavioral",
        "A prolific author posts soon after signing up.",
        5,
        0.15,
    ),
    "R005": (
        "One-business author",
        "behavioral",
        "Most of an author's reviews go to one business.",
        0.8,
        0.15,
    ),
    "R006": (
        "Crowded day",
        "temporal",
        "A business gets several times its usual reviews in a day.",
        3,
        0.15,
    ),
}


def build_default_catalog(
    spark: SparkSession, released_at: datetime
) -> tuple[DataFrame, DataFrame]:
    """Build DataFrames for the six default rules and their initial active versions."""
    rules, versions = [], []
    for rule_id, (
        name,
        rule_type,
        description,
        primary_value,
        weight,
    ) in _RULES.items():
        primary, *secondary = RULE_THRESHOLDS[rule_id]
        parameters_json = json.dumps(
            {primary.parameter: primary_value}
            | {threshold.parameter: threshold.default for threshold in secondary}
        )
        rules.append((rule_id, name, rule_type, description, OWNER, True, released_at))
        settings = (parameters_json, primary_value, weight)
        versions.append(
            (
                f"{rule_id}-v1.0",
                rule_id,
                "1.0",
                description,
                *settings,
                released_at,
                "ACTIVE",
            )
        )
    return (
        create_local_dataframe(
            spark, rules, to_ddl(CONTROL_TABLE_SCHEMAS["signal_rules"])
        ),
        create_local_dataframe(
            spark, versions, to_ddl(CONTROL_TABLE_SCHEMAS["signal_rule_versions"])
        ),
    )
