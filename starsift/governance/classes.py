"""Column classification for analyst-facing silver and gold tables, and the gate that enforces it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.governance.dictionary import physical_columns
from starsift.governance.tags import CLASS_TAG, set_tags, read_tags
from starsift.sources.frames import create_local_dataframe
from starsift.sources.lakehouse import Lakehouse
from starsift.sources.schemas import BUSINESS, REVIEW, validate_required_columns

COLUMN_KEY = ["layer", "table_name", "column_name"]

_SIGNAL_COLUMN_CLASSES = dict.fromkeys(
    (
        "review_text",
        "signal_rules_csv",
        "weighted_risk_score",
        "investigation_priority",
    ),
    "confidential",
)
# Required column classifications, keyed by layer and table.
REQUIRED_PRODUCT_CLASSES = {
    ("silver", "silver_review"): {
        "user_id": "restricted",
        "review_text": "confidential",
        "review_id": "internal",
        "business_id": "internal",
    },
    ("gold", "gold_review_risk"): {
        "user_id": "restricted",
        "user_sk": "restricted",
        "risk_classification": "confidential",
        **_SIGNAL_COLUMN_CLASSES,
    },
    ("gold", "investigation_queue"): {
        "user_id": "restricted",
        **_SIGNAL_COLUMN_CLASSES,
    },
}

# Bronze source column overrides. Other columns map to the same-named column in the review table.
_SOURCE_COLUMNS = {
    **{
        name: (BUSINESS.table, name) for name in ("business_name", "city", "state_code")
    },
    **dict.fromkeys(("review_ts", "review_date"), (REVIEW.table, "posted_at")),
}


def classify_products(lake: Lakehouse) -> DataFrame:
    """Propagate column classifications from bronze, then apply the required ones, and report on both passes.

    Raise before setting any tags if a table or a column that requires classification is missing.
    """
    columns = _get_product_columns(lake)
    mapping_rows = [(name, *source) for name, source in _SOURCE_COLUMNS.items()]
    source_mapping = create_local_dataframe(
        lake.spark,
        mapping_rows,
        "column_name string, origin_table string, origin_column string",
    )
    column_lineage = columns.join(source_mapping, "column_name", "left").selectExpr(
        *COLUMN_KEY,
        f"nvl(origin_table, '{REVIEW.table}') AS origin_table",
        "nvl(origin_column, column_name) AS origin_column",
    )
    bronze_classes = (
        _read_classes(lake)
        .filter("layer = 'bronze'")
        .drop("layer")
        .toDF("origin_table", "origin_column", "class")
    )
    _set_classes(
        lake,
        column_lineage.join(bronze_classes, ["origin_table", "origin_column"]),
        "class",
    )
    first_pass_results = _evaluate_classes(columns, _read_classes(lake), "before")
    _set_classes(lake, columns.filter("required_class IS NOT NULL"), "required_class")
    return _evaluate_classes(first_pass_results, _read_classes(lake), "after").select(
        "table_name",
        "column_name",
        "required_class",
        *(
            f"{prefix}_{phase}"
            for prefix in ("class", "passed", "gate")
            for phase in ("before", "after")
        ),
    )


def count_unclassified_columns(lake: Lakehouse) -> int:
    """Count columns whose stored tags lack the required classification. The gate passes when the count is 0."""
    return (
        _evaluate_classes(_get_required_classes(lake), _read_classes(lake), "now")
        .filter("NOT passed_now")
        .count()
    )


def _get_required_classes(lake: Lakehouse) -> DataFrame:
    requirements = [
        (*table, *requirement)
        for table, classes in REQUIRED_PRODUCT_CLASSES.items()
        for requirement in classes.items()
    ]
    return create_local_dataframe(
        lake.spark,
        requirements,
        ", ".join(f"{name} string" for name in (*COLUMN_KEY, "required_class")),
    )


def _get_product_columns(lake: Lakehouse) -> DataFrame:
    tables_by_layer: dict[str, dict[str, DataFrame]] = {}
    for (layer, name), classes in REQUIRED_PRODUCT_CLASSES.items():
        df = tables_by_layer.setdefault(layer, {})[name] = lake.table(
            layer, name
        ).read()
        validate_required_columns(name, df, classes)
    return physical_columns(lake.spark, tables_by_layer).join(
        _get_required_classes(lake), COLUMN_KEY, "left"
    )


def _read_classes(lake: Lakehouse) -> DataFrame:
    tags = read_tags(lake).filter(F.col("tag_name") == CLASS_TAG)
    return tags.select(*COLUMN_KEY, F.col("tag_value").alias("class"))


def _set_classes(lake: Lakehouse, columns: DataFrame, class_column: str) -> None:
    set_tags(
        lake,
        columns.withColumns(
            {"tag_name": F.lit(CLASS_TAG), "tag_value": F.col(class_column)}
        ),
    )


def _evaluate_classes(columns: DataFrame, classes: DataFrame, phase: str) -> DataFrame:
    pass_condition = f"required_class IS NULL OR required_class <=> class_{phase}"
    return columns.join(
        classes.withColumnRenamed("class", f"class_{phase}"), COLUMN_KEY, "left"
    ).selectExpr(
        "*",
        f"{pass_condition} AS passed_{phase}",
        f"every({pass_condition}) OVER () AS gate_{phase}",
    )
