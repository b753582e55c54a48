"""Job that publishes the gold products for the current run."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.errors import GateClosed, MissingInput, reconcile
from starsift.gold import kpis, star
from starsift.gold.products import PRODUCTS
from starsift.operators.combine import count_table_rows, union_by_name
from starsift.operators.sieve import among
from starsift.operators.skew import HotKeys
from starsift.risk.consolidate import RISK_TABLE
from starsift.run import Run
from starsift.session import map_concurrently, run_concurrently
from starsift.signals.catalog import CATALOG_TABLES
from starsift.signals.evaluation import EVALUATION_TABLE
from starsift.signals.ledger import RunLedger
from starsift.silver.reviews import BY_BUSINESS
from starsift.sources.computed import NO_COMPUTED_COLUMNS
from starsift.sources.frames import create_local_dataframe
from starsift.sources.lakehouse import StagedWrite, Lakehouse

ProductBuilders = dict[str, Callable[[], DataFrame]]

MANIFEST_TABLE = "product_manifest"
SILVER_INPUTS = ("silver_review", "silver_business", "silver_user")

_MANIFEST_SCHEMA = """product string, product_type string, classification string, human_review_required boolean, grain string,
    row_count bigint, evaluation_run_id string, description string, sources array<string>, owners map<string, string>"""


def publish_gold(
    lake: Lakehouse, run: Run, product_names: Collection[str] = PRODUCTS
) -> dict[str, int]:
    """Replace the given products (all by default), upsert their manifest rows and return their row counts.

    The current run is the latest successful run with risk rows. All products are staged and
    reconciled with their sources before any of them is replaced.
    """
    run_id = _get_current_run_id(lake)
    risk = lake.silver(RISK_TABLE).read(part=run_id)
    evaluations = lake.silver(EVALUATION_TABLE).read(part=run_id)
    expected_counts, staged_writes = run_concurrently(
        lake.spark,
        lambda: _get_expected_row_counts(risk, evaluations),
        lambda: _write(
            lake, _get_product_builders(lake, run_id, risk, evaluations), product_names
        ),
    )
    row_counts = count_table_rows(
        {name: staged_write.rows for name, staged_write in staged_writes.items()}
    )
    for name in expected_counts.keys() & row_counts.keys():
        reconcile(f"rows of {name}", row_counts[name], expected_counts[name])
    for staged_write in staged_writes.values():
        staged_write.publish(run_id=run_id)
    lake.gov(MANIFEST_TABLE).upsert(
        run.stamp(_build_manifest(lake, run_id, row_counts), "gold", "gold"),
        ["product"],
    )
    return row_counts


def get_published_run_id(lake: Lakehouse) -> str:
    """Return the run ID published to gold. Raise if there is none or a partial publish left mixed runs."""
    run_ids = {
        table.run_id() for name in PRODUCTS if (table := lake.gold(name)).exists()
    } - {None}
    if not run_ids:
        raise MissingInput("no run is published")
    if len(run_ids) > 1:
        raise GateClosed(
            f"the gold products mix the runs {', '.join(sorted(run_ids))}; publish again"
        )
    return run_ids.pop()


def _write(
    lake: Lakehouse, builders: ProductBuilders, product_names: Collection[str]
) -> dict[str, StagedWrite]:
    """Stage the given products concurrently. The queue is derived from the staged review risk when available."""
    queue_table = "investigation_queue"
    review_risk_table = "gold_review_risk"
    reuse_staged_risk = (
        queue_table in product_names and review_risk_table in product_names
    )
    independent_products = [
        name
        for name in builders
        if name in product_names and not (name == queue_table and reuse_staged_risk)
    ]

    def stage_product(name: str) -> StagedWrite:
        return lake.gold(name).draft(
            builders[name](), computed=star.COMPUTED_KEYS.get(name, NO_COMPUTED_COLUMNS)
        )

    staged_writes = map_concurrently(lake.spark, independent_products, stage_product)
    if reuse_staged_risk:
        staged_writes[queue_table] = lake.gold(queue_table).draft(
            star.investigation_queue(staged_writes[review_risk_table].rows)
        )
    return staged_writes


def _get_current_run_id(lake: Lakehouse) -> str:
    risk_table = lake.silver(RISK_TABLE)
    candidate_run_ids = set(risk_table.parts())
    while candidate_run_ids:
        run_id, _ = RunLedger(lake).latest_successful(candidate_run_ids)
        if not risk_table.read(part=run_id).isEmpty():
            return run_id
        candidate_run_ids.remove(run_id)
    raise MissingInput("no run has risk rows")


def _get_product_builders(
    lake: Lakehouse, run_id: str, risk: DataFrame, evaluations: DataFrame
) -> ProductBuilders:
    """Return a builder for each product, largest first. Stored scores and priorities are not recomputed."""
    reviews, businesses, users = lake.read_all("silver", SILVER_INPUTS).values()
    rule_versions = star.dim_rule(*lake.read_all("gov", CATALOG_TABLES).values())
    risk_with_lineage = risk.withColumnRenamed("execution_id", "risk_consolidation_id")
    hot_keys = HotKeys.find(risk, [BY_BUSINESS], "review_id")
    flagged_risk = risk_with_lineage.filter("requires_investigation")
    is_current = F.col("evaluation_run_id") == run_id

    def enrich_risk(risk_rows: DataFrame, review_texts: DataFrame) -> DataFrame:
        return star.review_risk(
            risk_rows, review_texts.hint("merge"), businesses, hot_keys
        )

    return {
        "fact_review_evaluation": lambda: star.fact_review_evaluation(
            evaluations, run_id, *star.FACT_KEY_INPUTS
        ),
        "gold_review_risk": lambda: enrich_risk(risk_with_lineage, reviews),
        "investigation_queue": lambda: star.investigation_queue(
            enrich_risk(flagged_risk, among(reviews, flagged_risk, "review_id"))
        ),
        "dim_user": lambda: star.dim_user(reviews, users),
        "kpi_rule": lambda: kpis.by_rule(evaluations, rule_versions),
        "kpi_business": lambda: kpis.by_business(risk, businesses),
        "kpi_daily": lambda: kpis.by_day(risk),
        "kpi_overview": lambda: kpis.overview(risk, run_id),
        "dim_business": lambda: star.dim_business(businesses),
        "dim_rule": lambda: rule_versions,
        "dim_evaluation_run": lambda: star.dim_evaluation_run(
            RunLedger(lake).runs(), is_current
        ),
    }


def _get_expected_row_counts(risk: DataFrame, evaluations: DataFrame) -> dict[str, int]:
    """Return the expected product row counts. Raise unless there is exactly one risk row per evaluated review."""
    combined = union_by_name(
        [
            risk.select("review_id", "requires_investigation"),
            evaluations.select("review_id", "rule_id"),
        ]
    )
    counts_per_review = combined.groupBy("review_id").agg(
        F.expr("count(rule_id) AS evaluations"),
        F.expr("count_if(rule_id IS NULL) AS risk_rows"),
        F.expr("count_if(requires_investigation) AS queued"),
    )
    mismatch_count, fact_count, review_count, queue_count = (
        counts_per_review.selectExpr(
            "count_if(risk_rows != 1 OR evaluations = 0)",
            "sum(evaluations)",
            "count(*)",
            "sum(queued)",
        ).first()
    )
    reconcile(
        "reviews that lack evaluations or exactly one risk row", mismatch_count, 0
    )
    return {
        "fact_review_evaluation": fact_count,
        "gold_review_risk": review_count,
        "investigation_queue": queue_count,
    }


def _build_manifest(
    lake: Lakehouse, run_id: str, row_counts: dict[str, int]
) -> DataFrame:
    entries = [
        (
            name,
            product.product_type,
            product.classification,
            product.human_review_required,
            product.grain,
            row_counts[name],
        )
        + (
            run_id,
            product.description,
            list(product.sources),
            list(product.ownership.owners().items()),
        )
        for name, product in PRODUCTS.items()
        if name in row_counts
    ]
    return create_local_dataframe(lake.spark, entries, _MANIFEST_SCHEMA)
