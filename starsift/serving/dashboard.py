"""Dashboard dataset export job. It reads only gold and control tables, and its output may be made public."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from starsift.errors import GateClosed, JobError, MissingInput
from starsift.gold.kpis import MEAN_SCORE, PRIORITY_COUNTS, RATE_COLUMNS, VOLUME_COLUMNS
from starsift.quality.history import get_open_findings
from starsift.run import Run
from starsift.serving import access, rankings, trends
from starsift.serving.provenance import component_versions
from starsift.session import map_concurrently
from starsift.signals.ledger import JOB_VERSION
from starsift.sources.json_export import JsonExport
from starsift.sources.schemas import CONTROL_TABLE_SCHEMAS, validate_required_columns

log = logging.getLogger(__name__)

GOLD_INPUTS = {
    "kpi_overview": (
        "evaluation_run_id",
        *VOLUME_COLUMNS,
        *PRIORITY_COUNTS,
        *RATE_COLUMNS,
        MEAN_SCORE,
    ),
    "kpi_daily": (
        "review_date",
        *VOLUME_COLUMNS,
        *PRIORITY_COUNTS,
        *RATE_COLUMNS,
        MEAN_SCORE,
    ),
    "kpi_business": (
        "business_id",
        "business_name",
        *VOLUME_COLUMNS,
        *RATE_COLUMNS,
        MEAN_SCORE,
    ),
    "kpi_rule": (
        "rule_id",
        "rule_version_id",
        "version_label",
        "reviews_evaluated",
        "signals",
    ),
    "gold_review_risk": ("risk_model_version",),
    "investigation_queue": (
        *access.SEARCH_INPUTS,
        "user_id",
        "city",
        "review_date",
        "stars",
        "review_text",
    ),
}
CONTROL_INPUTS = {
    "dq_results": tuple(CONTROL_TABLE_SCHEMAS["dq_results"]),
    "dq_rules": ("rule_id", "description"),
}

# The dashboard works without these datasets, so any that fail during planning or execution are skipped.
OPTIONAL_PRODUCTS = frozenset(
    {"business_year_trend", "rule_cooccurrence", "rule_combinations"}
)
PRIVATE_COLUMNS = frozenset({"user_id", "user_name", "review_text"})


def export_dashboard(
    target: JsonExport,
    tables: Mapping[str, DataFrame],
    run: Run,
    job_version: str = JOB_VERSION,
    secret: str = "",
) -> None:
    """Overwrite the export with the datasets for the run published in gold. ``secret`` salts the user ID hashes."""
    for name, columns in (GOLD_INPUTS | CONTROL_INPUTS).items():
        if name not in tables:
            raise MissingInput(f"the export needs the table {name}")
        validate_required_columns(name, tables[name], columns)

    risk_df = tables["gold_review_risk"]
    daily_df = tables["kpi_daily"]
    dq_results_df = tables["dq_results"]
    top_businesses_df = rankings.top_businesses(tables["kpi_business"])
    builders: dict[str, Callable[[], DataFrame]] = {
        "business_year_trend": lambda: trends.business_year_trend(
            risk_df, top_businesses_df, daily_df
        ),
        "kpi_overview": lambda: tables["kpi_overview"],
        "kpi_monthly": lambda: trends.roll_up_monthly(daily_df),
        "kpi_last_90_days": lambda: trends.get_recent_days(daily_df),
        "kpi_rule": lambda: tables["kpi_rule"],
        "top_businesses": lambda: top_businesses_df,
        "rule_cooccurrence": lambda: rankings.rule_cooccurrence(risk_df),
        "rule_combinations": lambda: rankings.rule_combinations(risk_df),
        "public_queue": lambda: access.public_queue(
            tables["investigation_queue"], secret=secret
        ),
        "dq_open_findings": lambda: get_open_findings(
            dq_results_df, tables["dq_rules"]
        ),
        "component_versions": lambda: component_versions(
            run, tables["kpi_rule"], risk_df, dq_results_df, job_version
        ),
    }
    target.replace(
        map_concurrently(
            target.spark, builders, lambda name: _build_dataset(name, builders[name])
        ),
        OPTIONAL_PRODUCTS,
    )


def _build_dataset(name: str, builder: Callable[[], DataFrame]) -> DataFrame | None:
    try:
        df = builder()
    except (AnalysisException, JobError) as error:
        if name not in OPTIONAL_PRODUCTS:
            raise
        log.warning("%s is left out of the export: %s", name, error)
        return None
    if private_columns := PRIVATE_COLUMNS.intersection(df.columns):
        raise GateClosed(f"{name} would publish {', '.join(sorted(private_columns))}")
    return df
