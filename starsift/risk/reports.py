"""Exploratory reports on a run's risk assessments: distributions and top-N samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import exact_mean
from starsift.operators.combine import union_with_label
from starsift.operators.ranking import top
from starsift.risk.scoring import LEVELS, PRIORITIES, SCORE_DIGITS

SAMPLE_SIZE = 100
SAMPLE_INPUTS = (
    "review_id",
    "user_reviews_30m",
    "signal_rules",
    "signal_count",
    "weighted_risk_score",
    "requires_investigation",
    "investigation_priority",
)


def compute_risk_distribution(risk_df: DataFrame) -> DataFrame:
    """Compute the review count and mean score per signal level and per priority.

    ``band_order`` sorts the most severe band first.
    """
    unpivot_sql = "stack(2, 'signal_level', signal_level, 'investigation_priority', investigation_priority)"
    band_ranks = {
        band: rank
        for bands in (LEVELS, PRIORITIES)
        for rank, band in enumerate([*bands, "NONE"], 1)
    }
    band_order_cases = " ".join(
        f"WHEN '{band}' THEN {rank}" for band, rank in band_ranks.items()
    )
    return (
        risk_df.selectExpr("weighted_risk_score", f"{unpivot_sql} AS (breakdown, band)")
        .groupBy("breakdown", "band")
        .agg(
            F.expr(f"CASE band {band_order_cases} END AS band_order"),
            F.expr("count(*) AS reviews"),
            exact_mean("weighted_risk_score", SCORE_DIGITS, 4).alias("avg_score"),
        )
    )


def select_evidence_samples(
    risk_df: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Select the top bursts, individual signals, candidates and multi-signal reviews for spot-checking a run."""
    by_score = F.desc("weighted_risk_score")
    by_signals = F.desc("signal_count")
    sample_specs = {
        "bursts": (risk_df, [F.desc("user_reviews_30m")]),
        "signals": (
            risk_df.withColumn("rule_id", F.explode("signal_rules")),
            ["rule_id"],
        ),
        "candidates": (
            risk_df.filter("requires_investigation"),
            ["investigation_priority", by_score, by_signals],
        ),
        "multi_signal": (risk_df.filter("signal_count >= 2"), [by_signals, by_score]),
    }
    samples = {
        name: top(df, [*order_by, "review_id"], sample_size, "sample_rank")
        for name, (df, order_by) in sample_specs.items()
    }
    columns = (
        "sample_name",
        "sample_rank",
        "review_id",
        "rule_id",
        "signal_count",
        "weighted_risk_score",
    )
    return union_with_label("sample_name", samples).select(*columns)
