"""Business glossary and RACI matrix: manually maintained control tables that are preserved across resets."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.errors import SchemaMismatchError
from starsift.governance.dictionary import glossary_checks
from starsift.governance.tags import BRONZE_OWNERSHIP, Ownership
from starsift.operators.combine import union_with_label
from starsift.sources.frames import create_local_dataframe
from starsift.sources.lakehouse import Lakehouse
from starsift.sources.schemas import ENTITIES, validate_required_columns

log = logging.getLogger(__name__)

GLOSSARY = "business_glossary"
MATRIX = "raci_matrix"

# Table name -> (table comment, column comments). The first column identifies the entry; non-date columns are strings.
MASTER_TABLES = {
    GLOSSARY: (
        "What the business means by its terms, and who decides that.",
        {
            "business_term": "The term as the business uses it.",
            "business_description": "What it means, in plain words.",
            "data_domain": "The domain that it belongs to.",
            "data_owner": "Who answers for the definition.",
            "related_terms": "Other terms to read with it.",
            "synonyms": "Other names for the same thing.",
            "technical_definition": "How it is computed from stored columns.",
            "context": "Where the term applies.",
            "category": "The kind of term, such as entity or metric.",
            "example": "A case that illustrates it.",
            "legal_source": "The law or policy behind it.",
            "updated_on": "When the entry was last changed.",
        },
    ),
    MATRIX: (
        "Who is accountable for, looks after, runs and uses each entity.",
        {
            "entity": "The kind of record.",
            "data_domain": "The domain that it belongs to.",
            "data_owner": "Who is accountable for it.",
            "data_steward": "Who looks after its quality and meaning.",
            "data_custodian": "Who stores and processes it.",
            "consumers": "Who uses it.",
            "classification": "How sensitive it is.",
        },
    ),
}


def load(lake: Lakehouse, table_name: str, df: DataFrame) -> DataFrame:
    """Create or replace a master table and return the stored rows. Missing columns are filled with nulls.

    Glossary check results are logged. A glossary that fails its checks is still written so it can be corrected.
    """
    table_comment, column_comments = MASTER_TABLES[table_name]
    validate_required_columns(table_name, df, list(column_comments)[:1])
    if unknown_columns := sorted(set(df.columns) - set(column_comments)):
        raise SchemaMismatchError(
            f"{table_name} has no columns {', '.join(unknown_columns)}"
        )
    columns = [
        (F.col(column) if column in df.columns else F.lit(None))
        .cast("date" if column == "updated_on" else "string")
        .alias(column, metadata={"comment": comment})
        for column, comment in column_comments.items()
    ]
    stored_df = (
        lake.gov(table_name).draft(df.select(columns)).publish(comment=table_comment)
    )
    for check in glossary_checks(stored_df).collect() if table_name == GLOSSARY else ():
        log.log(
            logging.INFO if check.passed else logging.WARNING,
            "glossary check %s: observed %d, passed %s",
            *check,
        )
    return stored_df


def responsibilities(
    spark: SparkSession, ownership: Sequence[Ownership] = BRONZE_OWNERSHIP
) -> DataFrame:
    """Build an initial RACI matrix from the ownership of each entity's bronze table."""
    entity_by_table = {entity.table: entity.name for entity in ENTITIES.values()}
    rows = [
        (entity_by_table[entry.table_name], entry.domain, *entry.owners().values())
        for entry in ownership
    ]
    return create_local_dataframe(
        spark,
        rows,
        ", ".join(f"{name} string" for name in list(MASTER_TABLES[MATRIX][1])[:5]),
    )


def entries(lake: Lakehouse) -> DataFrame:
    """Union the stored glossary and RACI matrix rows into a common schema."""
    dfs_by_table = {
        table_name: df.withColumnRenamed(df.columns[0], "entry_name")
        for table_name, df in lake.read_all("gov", MASTER_TABLES).items()
    }
    return union_with_label("table_name", dfs_by_table).select(
        "table_name",
        "entry_name",
        "data_domain",
        "data_owner",
        "data_steward",
        "data_custodian",
        "business_description",
        "related_terms",
        "updated_on",
    )
