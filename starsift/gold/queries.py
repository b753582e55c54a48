"""Queries that build gold products from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.gold import kpis, star, traceability
from starsift.gold.publish import MANIFEST_TABLE
from starsift.plans.derived import DerivedTables
from starsift.run import CURRENT_RUN
from starsift.signals.ledger import is_latest_successful
from starsift.silver import entities
from starsift.sources.frames import read_table
from starsift.sources.lakehouse import Lakehouse


def dim_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all businesses, including those without reviews, with a stable surrogate key."""
    return star.dim_business(
        DerivedTables(spark, data_dir).businesses(
            *star.BUSINESS_LABELS, *star.BUSINESS_FACTS
        )
    )


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all authors of valid reviews, with profile data where available."""
    tables = DerivedTables(spark, data_dir)
    return star.dim_user(
        tables.reviews,
        tables.users(
            "user_name", "member_since", "review_count", "fans", "average_stars"
        ),
    )


def dim_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of each signal rule."""
    return DerivedTables(spark, data_dir).rule_versions


def dim_evaluation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all recorded runs, flagging the latest successful one."""
    runs = read_table(spark, data_dir, "evaluation_runs")
    return star.dim_evaluation_run(runs, is_latest_successful(runs))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous calendar from the first to the last valid review date."""
    return star.dim_date(DerivedTables(spark, data_dir).reviews)


def fact_review_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one result per review and rule, with keys to the user, business, rule and run dimensions."""
    tables = DerivedTables(spark, data_dir)
    return star.fact_review_evaluation(tables.evaluations, tables.run.run_id)


def gold_review_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyst-facing view of each review's risk, text and business attributes."""
    return DerivedTables(spark, data_dir).review_risk.selectExpr(
        *star.REVIEW_RISK_COLUMNS
    )


def investigation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews that require manual investigation, with supporting evidence."""
    return DerivedTables(spark, data_dir).queue


def checkins_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily check-in counts per known business."""
    tables = DerivedTables(spark, data_dir)
    return star.checkins_daily(
        entities.checkin_events(tables.table("raw_checkins")),
        tables.businesses("review_count"),
    )


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run's volumes, priority counts, scores and rates in one row."""
    tables = DerivedTables(spark, data_dir)
    return kpis.overview(tables.risk, tables.run.run_id)


def kpi_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signal, investigation and risk score KPIs per reviewed business."""
    return DerivedTables(spark, data_dir).business_figures


def kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signal and investigation KPIs and the mean risk score for each date that has reviews."""
    return DerivedTables(spark, data_dir).daily_figures


def kpi_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signal rates and evaluation coverage per active rule version."""
    return DerivedTables(spark, data_dir).rule_figures


def kpi_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signal and investigation KPIs by the state of the reviewed business."""
    return kpis.by_state(kpi_business(spark, data_dir))


def kpi_business_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the review count, mean rating and distinct user count per business and month."""
    return (
        Lakehouse.temporary(spark)
        .gold("kpi_business_month")
        .replace(_compute_business_monthly_kpis(spark, data_dir))
    )


def kpi_rating_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the platform-wide review count and mean business rating per month."""
    return kpis.rating_by_month(_compute_business_monthly_kpis(spark, data_dir))


def _compute_business_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = DerivedTables(spark, data_dir)
    return kpis.by_business_month(
        tables.reviews, tables.businesses("business_name", "city")
    )
