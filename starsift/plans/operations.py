"""Operational jobs on a persisted lakehouse: setup before a pipeline run, and modelling and exports after it."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from starsift.anomalies.clustering import cluster_profile, run_clustering
from starsift.anomalies.summary import export_summary
from starsift.enrichment.labels import Labeller, KeywordLabeller
from starsift.enrichment.sample import enrich, inconsistency_report
from starsift.errors import GateClosed, MissingInput
from starsift.gold import acceptance, kpis, star
from starsift.gold.products import DOMAIN, PRODUCTS
from starsift.gold.publish import get_published_run_id
from starsift.gold.scorecard import check_all_stages, build_scorecard
from starsift.gold.traceability import check_lineage
from starsift.governance import classes, comments, master, tags
from starsift.governance.setup import set_up
from starsift.plans.end_to_end import SKIPPED, StageResult, run_stage
from starsift.quality import catalog as quality_catalog
from starsift.quality.starter import build_default_rules
from starsift.risk.consolidate import RISK_TABLE
from starsift.run import Run
from starsift.serving.certification import (
    build_certification_report,
    export_certification,
)
from starsift.serving.dashboard import CONTROL_INPUTS, GOLD_INPUTS, export_dashboard
from starsift.session import map_concurrently
from starsift.signals import catalog as signal_catalog
from starsift.signals.ledger import FAILED, RunLedger
from starsift.signals.starter import build_default_catalog
from starsift.silver.build import SOURCE_BY_TABLE
from starsift.sources.frames import create_local_dataframe, read_existing_tables
from starsift.sources.json_export import JsonExport
from starsift.sources.lakehouse import Lakehouse
from starsift.sources.landing import Landing
from starsift.sources.schemas import RAW_TABLES


def install(landing: Landing, lake: Lakehouse, run: Run) -> DataFrame:
    """Initialize the lakehouse and seed each empty rule catalog with its default rules.

    Returns the status, table or rule count, and duration of each step. Steps after a failure
    are skipped, and rerunning the installation resumes from there.
    """

    def seed_quality_rules(layer: str) -> int:
        table = lake.gov("dq_rules")
        rules_df = quality_catalog.filter_by_layers(
            build_default_rules(lake.spark), layer
        )
        if not quality_catalog.filter_by_layers(table.read(), layer).isEmpty():
            return 0
        quality_catalog.publish_release(table, rules_df)
        return rules_df.count()

    def seed_signal_rules() -> int:
        if not lake.gov("signal_rules").read().isEmpty():
            return 0
        rules_df, versions_df = build_default_catalog(lake.spark, run.started_at)
        signal_catalog.publish_release(lake, rules_df, versions_df)
        return rules_df.count()

    steps: dict[str, Callable[[], int]] = {
        "control_tables": lambda: len(set_up(lake, landing)),
        **{
            f"{layer}_rules": partial(seed_quality_rules, layer)
            for layer in quality_catalog.LAYERS
        },
        "signal_rules": seed_signal_rules,
    }
    results = dict.fromkeys(steps, StageResult(SKIPPED))
    for name, step in steps.items():
        results[name] = run_stage(name, step)
        if results[name].stage_status == FAILED:
            break
    rows = [(name, *result) for name, result in results.items()]
    return create_local_dataframe(
        lake.spark,
        rows,
        "step string, step_status string, items bigint, seconds double, error string",
    )


def release(lake: Lakehouse, data_dir: str) -> list[str]:
    """Publish the catalog tables in ``data_dir`` and return their names. Only rules are merged with existing rows."""
    names = [
        "dq_rules",
        *signal_catalog.CATALOG_TABLES,
        "data_dictionary",
        *master.MASTER_TABLES,
    ]
    if not (source_tables := read_existing_tables(lake.spark, data_dir, names)):
        raise MissingInput(f"{data_dir} has none of the tables {', '.join(names)}")
    if "dq_rules" in source_tables:
        quality_catalog.publish_release(lake.gov("dq_rules"), source_tables["dq_rules"])
    if not source_tables.keys().isdisjoint(signal_catalog.CATALOG_TABLES):
        updates = [
            source_tables.get(name, lake.gov(name).read().limit(0))
            for name in signal_catalog.CATALOG_TABLES
        ]
        signal_catalog.publish_release(lake, *updates)
    if "data_dictionary" in source_tables:
        lake.gov("data_dictionary").replace(source_tables["data_dictionary"])
    for name in source_tables.keys() & master.MASTER_TABLES.keys():
        master.load(lake, name, source_tables[name])
    return list(source_tables)


def audit(lake: Lakehouse) -> DataFrame:
    """Run all acceptance and lineage checks on the published run. Raises an error listing any failed checks."""
    run_id = get_published_run_id(lake)
    checks = acceptance.check_run(lake, run_id) + check_lineage(lake, run_id)
    acceptance.require_accepted(checks)
    return acceptance.report(lake.spark, checks)


def accept(lake: Lakehouse) -> DataFrame:
    """Validate all stages of the published run, including tags. A rejection fails the job and blocks exports."""
    run_id = get_published_run_id(lake)
    checks = check_all_stages(lake, run_id)
    acceptance.decide(lake, run_id, checks)
    return build_scorecard(lake.spark, checks)


def publish_marts(lake: Lakehouse) -> list[str]:
    """Overwrite the gold marts for platform activity, which don't depend on any rule, and return their names."""
    inputs = lake.read_all(
        "silver", ["silver_review", "silver_business", "silver_checkin_event"]
    )
    reviews_df, businesses_df, checkin_events_df = inputs.values()
    marts = {
        "dim_date": star.dim_date(reviews_df),
        "checkins_daily": star.checkins_daily(checkin_events_df, businesses_df),
        "kpi_business_month": kpis.by_business_month(reviews_df, businesses_df),
    }
    return list(
        map_concurrently(
            lake.spark, marts, lambda name: lake.gold(name).replace(marts[name])
        )
    )


def register(lake: Lakehouse, prefix: str) -> DataFrame:
    """Enable Spark catalog registration for all layers and return an inventory of their columns and comments."""
    comments.register_lakehouse(lake, prefix)
    return comments.lakehouse_inventory(lake)


def export(lake: Lakehouse, target: JsonExport, secret: str = "") -> DataFrame:
    """Export the dashboard datasets and return the export inventory. Rejects failed, unaccepted or mixed runs."""
    run_id = acceptance.servable_run_id(lake)
    ledger = RunLedger(lake)
    tables = lake.read_all("gold", GOLD_INPUTS) | lake.read_all("gov", CONTROL_INPUTS)
    export_dashboard(
        target,
        tables,
        ledger.find(run_id),
        ledger.entry(run_id).first().job_version,
        secret,
    )
    return target.inventory()


def certify(lake: Lakehouse, target: JsonExport) -> DataFrame:
    """Export the published run's certification and return its quality metrics by dimension with the verdict."""
    return build_certification_report(export_certification(lake, target))


def cluster(lake: Lakehouse, run: Run) -> DataFrame:
    """Fit, register and apply the k-means model on the published reviews, and return the cluster profile."""
    return cluster_profile(*run_clustering(lake, _read_published_risk(lake), run))


def isolate(lake: Lakehouse, run: Run, target: JsonExport) -> DataFrame:
    """Publish isolation forest scores for the gold reviews, export a summary and return agreement with the rules."""
    risk_df = lake.silver(RISK_TABLE).read(part=acceptance.servable_run_id(lake))
    return export_summary(lake, risk_df, lake.gold("dim_business").read(), run, target)[
        "agreement"
    ]


def label(
    lake: Lakehouse, run: Run, labeller: Labeller = KeywordLabeller()
) -> DataFrame:
    """Label a deterministic sample of the published reviews and report how often rating and text disagree."""
    review_risk_df = lake.gold("gold_review_risk").read()
    return inconsistency_report(
        enrich(lake, review_risk_df, review_risk_df, labeller, run)
    )


def govern(lake: Lakehouse) -> DataFrame:
    """Apply ownership tags to all layers, classify columns and return a report on the analyst-facing ones."""
    domains = {
        ownership.table_name: ownership.domain for ownership in tags.BRONZE_OWNERSHIP
    }
    silver_ownership = [
        tags.Ownership(
            "silver",
            table.name,
            table.name,
            domains.get(SOURCE_BY_TABLE.get(table.name), DOMAIN),
        )
        for table in lake.tables("silver")
    ]
    gold_ownership = [product.ownership for product in PRODUCTS.values()]
    _, is_complete = tags.apply_ownership(
        lake, [*tags.BRONZE_OWNERSHIP, *silver_ownership, *gold_ownership]
    )
    if not is_complete:
        raise GateClosed("the stored ownership tags differ from the matrix")
    tags.apply_classification(
        lake,
        "bronze",
        lake.read_all("bronze", RAW_TABLES),
        lake.gov("data_dictionary").read(),
    )
    return classes.classify_products(lake)


def _read_published_risk(lake: Lakehouse) -> DataFrame:
    return lake.silver(RISK_TABLE).read(part=get_published_run_id(lake))
