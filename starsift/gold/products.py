"""Gold data product definitions, including grain, access classification and source tables."""

from __future__ import annotations

from dataclasses import dataclass

from starsift.governance.tags import Ownership

DOMAIN = "review_integrity"


@dataclass(frozen=True)
class Product:
    """Metadata for a gold data product.

    ``human_review_required`` marks products that flag suspicious reviews, which must be verified before any action.
    """

    name: str
    product_type: str
    grain: str
    description: str
    sources: tuple[str, ...]
    classification: str = "internal"
    human_review_required: bool = False

    @property
    def ownership(self) -> Ownership:
        return Ownership("gold", self.name, self.name, DOMAIN)


PRODUCTS = {
    product.name: product
    for product in (
        Product(
            "dim_business",
            "dimension",
            "one row per business",
            "Businesses with their place, categories and published rating.",
            ("silver_business",),
        ),
        Product(
            "dim_user",
            "dimension",
            "one row per author of a valid review",
            "Authors, with profile data where it was delivered.",
            ("silver_review", "silver_user"),
            "restricted",
        ),
        Product(
            "dim_rule",
            "dimension",
            "one row per rule version",
            "All versions of the signal rules with their limits and weights.",
            ("signal_rules", "signal_rule_versions"),
        ),
        Product(
            "dim_evaluation_run",
            "dimension",
            "one row per evaluation run",
            "All runs, with a flag on the one that gold shows.",
            ("evaluation_runs",),
        ),
        Product(
            "fact_review_evaluation",
            "fact",
            "one row per review and rule version of the current run",
            "Rule results with keys to all four dimensions.",
            ("rule_evaluation", "risk_consolidation"),
        ),
        Product(
            "gold_review_risk",
            "analytical_product",
            "one row per review of the current run",
            "Each review's score and signals beside its text and business.",
            ("risk_consolidation", "silver_review", "silver_business"),
            "restricted",
            human_review_required=True,
        ),
        Product(
            "investigation_queue",
            "operational_product",
            "one row per review that needs investigation",
            "The P1 and P2 reviews with their evidence. They are candidates, not confirmed fraud.",
            ("gold_review_risk",),
            "restricted",
            human_review_required=True,
        ),
        Product(
            "kpi_overview",
            "kpi",
            "one row for the current run",
            "The run's totals.",
            ("risk_consolidation",),
        ),
        Product(
            "kpi_business",
            "kpi",
            "one row per reviewed business",
            "Signals and investigations per business.",
            ("risk_consolidation", "silver_business"),
        ),
        Product(
            "kpi_daily",
            "kpi",
            "one row per day with reviews",
            "Signals and investigations per day.",
            ("risk_consolidation",),
        ),
        Product(
            "kpi_rule",
            "kpi",
            "one row per rule version of the current run",
            "How often each rule fires and can be judged.",
            ("rule_evaluation", "dim_rule"),
        ),
    )
}
