"""Lineage checks that verify all published data belongs to the same run.

Acceptance checks compare row counts, which can match even if gold still holds an older run or the
features were rebuilt after evaluation. These checks trace IDs across layers instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.features.build import FEATURE_TABLE
from starsift.functions.text import literal
from starsift.gold.acceptance import Check
from starsift.gold.publish import MANIFEST_TABLE
from starsift.risk.consolidate import RISK_TABLE
from starsift.session import map_concurrently
from starsift.signals.ledger import RunLedger
from starsift.sources.frames import collect_catalog_rows
from starsift.sources.lakehouse import Lakehouse


def check_lineage(lake: Lakehouse, run_id: str) -> list[Check]:
    """Compare each table's lineage, grain and ownership counts with its row count. The run must have succeeded."""
    _, feature_execution_id = RunLedger(lake).latest_successful([run_id])
    run_match_sql = f"count_if(evaluation_run_id = {literal(run_id)})"
    build_match_sql = (
        f"count_if(feature_execution_id = {literal(feature_execution_id or '')})"
    )
    distinct_reviews_sql = "count(DISTINCT review_id)"
    metrics_by_table = {
        ("silver", FEATURE_TABLE): {
            "features_of_build": build_match_sql,
            "feature_grain": distinct_reviews_sql,
        },
        ("silver", RISK_TABLE): {
            "risk_of_build": build_match_sql,
            "risk_grain": distinct_reviews_sql,
        },
        ("gold", "gold_review_risk"): {
            "gold_risk_of_run": run_match_sql,
            "gold_risk_grain": distinct_reviews_sql,
        },
        ("gold", "fact_review_evaluation"): {
            "facts_of_run": f"count_if(evaluation_run_sk = sha2({literal(run_id)}, 256))",
            "fact_grain": _count_distinct_facts,
        },
        ("gold", "investigation_queue"): {"queue_grain": distinct_reviews_sql},
        ("gold", "kpi_overview"): {"overview_of_run": run_match_sql},
        ("gov", MANIFEST_TABLE): {
            "products_of_run": run_match_sql,
            "products_with_owner": "count(owners['business_owner'], owners['data_steward'], classification)",
        },
    }

    def check_table(table: tuple[str, str]) -> list[Check]:
        layer, name = table
        df = lake.table(layer, name).read(part=run_id if name == RISK_TABLE else None)
        metric_columns = [
            F.lit(metric(df)) if callable(metric) else F.expr(metric)
            for metric in metrics_by_table[table].values()
        ]
        row_count, *actual_counts = df.select(F.count("*"), *metric_columns).first()
        return [
            Check(layer, check_name, actual, row_count)
            for check_name, actual in zip(metrics_by_table[table], actual_counts)
        ]

    return [
        check
        for checks in map_concurrently(
            lake.spark, metrics_by_table, check_table
        ).values()
        for check in checks
    ]


def _count_distinct_facts(facts: DataFrame) -> int:
    """Count distinct non-null (review, rule) pairs. Each review's rules are packed into bitmasks to reduce shuffle."""
    non_null_facts = facts.filter("review_id IS NOT NULL AND rule_id IS NOT NULL")
    rule_ids_sql = ", ".join(
        literal(rule_id)
        for (rule_id,) in collect_catalog_rows(
            "rules", non_null_facts.select("rule_id").distinct()
        )
    )
    indexed_facts = non_null_facts.selectExpr(
        "review_id",
        f"array_position(array({rule_ids_sql})::array<string>, rule_id) AS place",
    )
    bitmask = F.expr("bit_or(shiftleft(1L, int(place % 63))) AS bits")
    review_bitmasks = indexed_facts.groupBy("review_id", F.expr("place div 63")).agg(
        bitmask
    )
    return review_bitmasks.selectExpr("nvl(sum(bit_count(bits)), 0)").first()[0]
