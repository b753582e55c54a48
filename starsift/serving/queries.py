"""Dashboard views over a directory of source tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starsift.gold import kpis, star
from starsift.gold.queries import investigation_queue, kpi_business, kpi_daily
from starsift.operators.combine import union_with_label
from starsift.plans.derived import DerivedTables
from starsift.run import CURRENT_RUN
from starsift.serving import access, provenance, rankings, trends
from starsift.serving.certification import (
    build_certification_report,
    export_certification,
)
from starsift.serving.dashboard import CONTROL_INPUTS, export_dashboard
from starsift.session import map_concurrently
from starsift.sources.json_export import JsonExport
from starsift.sources.scratch import checkpoint, materialize

# (search term, priority) pairs. A priority of None matches any priority.
SEARCHES = ((" CAFÉ ", "P2"), ("r001", None))
VIEWER_GROUPS = ("data_stewards", "analysts")


def kpi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily KPIs by month to show the long-term trend."""
    return trends.roll_up_monthly(kpi_daily(spark, data_dir))


def kpi_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly platform-wide volumes and rates, the baseline for comparing individual businesses."""
    return trends.roll_up_yearly(kpi_daily(spark, data_dir))


def kpi_last_90_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily KPIs for the last 90 days of data, including days with no reviews."""
    return trends.get_recent_days(kpi_daily(spark, data_dir))


def top_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 businesses by investigation count and the top 50 by signal rate."""
    return rankings.top_businesses(checkpoint(kpi_business(spark, data_dir)))


def business_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 businesses for each metric that analysts can sort by."""
    business_kpis_df = checkpoint(kpi_business(spark, data_dir))
    return union_with_label(
        "metric",
        {
            metric: rankings.rank_businesses_by_metric(business_kpis_df, metric)
            for metric in rankings.RANKING_METRICS
        },
    )


def business_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top business's yearly signal rate alongside the platform-wide rate."""
    tables = DerivedTables(spark, data_dir)
    risk_df = materialize(tables.risk.select(*kpis.RISK_INPUT_COLUMNS))
    top_businesses_df = rankings.top_businesses(
        kpis.by_business(risk_df, tables.businesses(*star.BUSINESS_LABELS))
    )
    return trends.business_year_trend(risk_df, top_businesses_df, kpis.by_day(risk_df))


def business_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's signal rate change between its last two full years with at least 10 reviews."""
    return trends.compute_business_year_change(DerivedTables(spark, data_dir).risk)


def rule_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overlap metrics for each pair of rules that fire on the same reviews."""
    return rankings.rule_cooccurrence(DerivedTables(spark, data_dir).risk)


def rule_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent exact combinations of fired rules."""
    return rankings.rule_combinations(DerivedTables(spark, data_dir).risk)


def public_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 highest-risk queue entries with pseudonymized user IDs and truncated review text."""
    return access.public_queue(investigation_queue(spark, data_dir))


def queue_search(
    spark: SparkSession, data_dir: str, searches: Sequence[tuple] = SEARCHES
) -> DataFrame:
    """Return the first page and total match count for each search over the full investigation queue."""
    queue_df = checkpoint(
        investigation_queue(spark, data_dir).select(*access.SEARCH_INPUTS)
    )
    return union_with_label(
        "search_no",
        {
            search_no: access.search_queue(queue_df, *search)
            for search_no, search in enumerate(searches, 1)
        },
    )


def masked_users(
    spark: SparkSession, data_dir: str, viewer_groups: Sequence[str] = VIEWER_GROUPS
) -> DataFrame:
    """Return the user profiles for each viewer group. Only data stewards see unmasked names."""
    users_df = DerivedTables(spark, data_dir).users("user_name", "review_count", "fans")
    return union_with_label(
        "viewer_group",
        {
            group: access.get_masked_user_profiles(users_df, group)
            for group in viewer_groups
        },
    )


def component_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the run, rule versions, risk model and DQ executions behind the published metrics."""
    tables = DerivedTables(spark, data_dir)
    rule_counts_df = checkpoint(
        tables.rule_figures.select(
            "rule_version_id", "version_label", "reviews_evaluated"
        )
    )
    return provenance.component_versions(
        tables.run, rule_counts_df, tables.risk, tables.table("dq_results")
    )


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard datasets as JSON and return an inventory of each dataset's records and keys."""
    tables = DerivedTables(spark, data_dir, store_features=True)
    target = JsonExport.temporary(spark)
    gold_tables = {
        "investigation_queue": tables.queue,
        "kpi_overview": kpis.overview(tables.risk, tables.run.run_id),
        "kpi_daily": tables.daily_figures,
        "kpi_business": tables.business_figures,
        "kpi_rule": tables.rule_figures,
    }
    checkpointed_tables = map_concurrently(
        spark, gold_tables, lambda name: checkpoint(gold_tables[name])
    )
    control_tables = {name: tables.table(name) for name in CONTROL_INPUTS}
    export_dashboard(
        target,
        checkpointed_tables | control_tables | {"gold_review_risk": tables.risk},
        tables.run,
    )
    return target.inventory()
