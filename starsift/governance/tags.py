"""Ownership and classification tags, stored in a registry table because Spark's catalog does not support tags."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.errors import MissingInput
from starsift.functions.text import has_content
from starsift.governance.dictionary import latest_value, physical_columns
from starsift.sources.frames import create_local_dataframe
from starsift.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)

REGISTRY_TABLE = "tags"
TAG_KEY = ("layer", "table_name", "column_name", "tag_name")
WHOLE_TABLE = "*"
CLASS_TAG = "classification"


class Ownership(NamedTuple):
    """An ownership matrix entry. A table's owners are derived from its domain."""

    layer: str
    table_name: str
    product: str
    domain: str

    def owners(self) -> dict[str, str]:
        return {
            "business_owner": f"product_{self.domain}",
            "data_steward": f"{self.domain}_steward",
            "technical_owner": "data_engineering",
        }

    def tags(self) -> dict[str, str]:
        return {
            "data_domain": self.domain,
            "data_layer": self.layer,
            "data_product": self.product,
        } | self.owners()


BRONZE_OWNERSHIP = (
    Ownership("bronze", "raw_businesses", "business_raw", "business"),
    Ownership("bronze", "raw_users", "user_raw", "identity"),
    Ownership("bronze", "raw_reviews", "review_raw", "content"),
    Ownership("bronze", "raw_tips", "tip_raw", "interaction"),
    Ownership("bronze", "raw_checkins", "checkin_raw", "interaction"),
)

# Required classifications for bronze columns, keyed by (table, column).
REQUIRED_CLASSES = {
    ("raw_reviews", "user_id"): "restricted",
    ("raw_reviews", "review_text"): "confidential",
    ("raw_reviews", "review_id"): "internal",
    ("raw_reviews", "business_id"): "internal",
}


def read_tags(lake: Lakehouse) -> DataFrame:
    """Return the current tag registry snapshot, or an empty DataFrame if no tags have been set."""
    registry = lake.gov(REGISTRY_TABLE)
    return (
        registry.read() if registry.exists() else build_ownership_tags(lake.spark, [])
    )


def set_tags(lake: Lakehouse, tags_df: DataFrame) -> DataFrame:
    """Upsert ``tag_value`` on :data:`TAG_KEY`, leaving other tags unchanged, and return the updated registry."""
    return lake.gov(REGISTRY_TABLE).upsert(
        tags_df.select(*TAG_KEY, "tag_value"), TAG_KEY
    )


def build_ownership_tags(
    spark: SparkSession, ownership: Sequence[Ownership]
) -> DataFrame:
    """Build the table-level tags for an ownership matrix."""
    rows = [
        (entry.layer, entry.table_name, WHOLE_TABLE, *tag)
        for entry in ownership
        for tag in entry.tags().items()
    ]
    return create_local_dataframe(
        spark, rows, ", ".join(f"{name} string" for name in (*TAG_KEY, "tag_value"))
    )


def apply_ownership(
    lake: Lakehouse, ownership: Sequence[Ownership] = BRONZE_OWNERSHIP
) -> tuple[DataFrame, bool]:
    """Tag the governed tables. Return a before/after report and whether all tags now have their expected values."""
    if missing := [
        entry.table_name
        for entry in ownership
        if not lake.table(entry.layer, entry.table_name).exists()
    ]:
        raise MissingInput(f"governed tables don't exist: {', '.join(missing)}")
    expected_df = build_ownership_tags(lake.spark, ownership)
    before_df = read_tags(lake)
    after_df = set_tags(lake, expected_df)
    report_df = (
        expected_df.withColumnRenamed("tag_value", "expected_value")
        .join(
            before_df.withColumnRenamed("tag_value", "value_before"),
            list(TAG_KEY),
            "left",
        )
        .join(
            after_df.withColumnRenamed("tag_value", "value_after"),
            list(TAG_KEY),
            "left",
        )
        .selectExpr(
            "table_name",
            "tag_name",
            "expected_value",
            "value_before",
            "value_after",
            *(
                f"value_{phase} <=> expected_value AS passed_{phase}"
                for phase in ("before", "after")
            ),
        )
    )
    rows = report_df.collect()
    return create_local_dataframe(lake.spark, rows, report_df.schema), all(
        row.passed_after for row in rows
    )


def apply_classification(
    lake: Lakehouse,
    layer: str,
    tables: Mapping[str, DataFrame],
    dictionary_df: DataFrame,
) -> int:
    """Tag each column with the first word of its sensitivity note, and return the number of skipped entries."""
    columns_df = physical_columns(lake.spark, {layer: tables})
    classes_df = latest_value(
        dictionary_df,
        "sensitivity",
        "lower(substring_index(trim(sensitivity), ' ', 1))",
    )
    classified_df = columns_df.join(classes_df, "physical_name")
    set_tags(
        lake,
        classified_df.selectExpr(
            "*", f"'{CLASS_TAG}' AS tag_name", "value AS tag_value"
        ),
    )
    entries_df = dictionary_df.join(columns_df, "physical_name", "left")
    skipped_count = entries_df.filter(
        F.col("column_name").isNull() | ~has_content("sensitivity")
    ).count()
    log.info(
        "%d dictionary entries name no %s column or no sensitivity and were skipped",
        skipped_count,
        layer,
    )
    return skipped_count


def classification_report(
    lake: Lakehouse,
    layer: str,
    required_classes: Mapping[tuple[str, str], str] = REQUIRED_CLASSES,
) -> DataFrame:
    """Compare observed and required column classifications in a layer, and report whether all requirements are met."""
    observed_df = (
        lake.gov(REGISTRY_TABLE)
        .read()
        .filter((F.col("layer") == layer) & (F.col("tag_name") == CLASS_TAG))
    )
    rows = [
        (*column_key, required_class)
        for column_key, required_class in required_classes.items()
    ]
    required_df = create_local_dataframe(
        lake.spark, rows, "table_name string, column_name string, required_class string"
    )
    passed_sql = "required_class IS NULL OR required_class <=> tag_value"
    return observed_df.join(
        required_df, ["table_name", "column_name"], "full"
    ).selectExpr(
        "table_name",
        "column_name",
        "tag_value AS observed_class",
        "required_class",
        f"{passed_sql} AS passed",
        f"every({passed_sql}) OVER () AS gate_open",
    )
