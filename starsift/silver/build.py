"""Build and write the silver tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from starsift.errors import MissingInput, reconcile
from starsift.operators.combine import count_table_rows
from starsift.run import STAMP_COLUMNS, Run
from starsift.session import map_concurrently, run_concurrently
from starsift.silver import entities, reviews
from starsift.sources.computed import NO_COMPUTED_COLUMNS
from starsift.sources.lakehouse import StagedWrite, Lakehouse
from starsift.sources.schemas import (
    ENTITIES,
    LINEAGE_COLUMNS,
    validate_required_columns,
)
from starsift.sources.scratch import materialize

SOURCE_BY_TABLE = {
    "silver_business": "raw_businesses",
    "silver_user": "raw_users",
    "silver_review": "raw_reviews",
    "silver_review_quarantine": "raw_reviews",
    "silver_tip": "raw_tips",
    "silver_checkin_event": "raw_checkins",
}
"""Mapping from each silver table to its bronze source table."""

REVIEW_TABLES = ("silver_review", "silver_review_quarantine")

_CONFORMERS = {
    "silver_business": entities.businesses,
    "silver_user": entities.users,
    "silver_tip": entities.tips,
    "silver_checkin_event": entities.checkin_events,
}


class BuildResult(NamedTuple):
    table_name: str
    source_table: str
    source_rows: int
    row_count: int


def build_silver(
    lake: Lakehouse,
    raw_tables: Mapping[str, DataFrame],
    run: Run,
    table_names: Collection[str] = SOURCE_BY_TABLE,
) -> dict[str, BuildResult]:
    """Overwrite the given silver tables (all by default), adding the run's audit columns, and return row counts.

    When both review tables are built, nothing is published unless their counts add up to the raw review count.
    """
    _require_inputs(raw_tables, table_names)

    def stage_table(name: str, df: DataFrame) -> StagedWrite:
        computed_columns = (
            reviews.COMPUTED_HASH if name == "silver_review" else NO_COMPUTED_COLUMNS
        )
        return lake.silver(name).draft(
            run.stamp(df, "silver", "silver"), computed=computed_columns
        )

    def stage_tables(tables: Mapping[str, DataFrame]) -> dict[str, StagedWrite]:
        return map_concurrently(
            lake.spark, tables, lambda name: stage_table(name, tables[name])
        )

    review_writes, entity_writes = run_concurrently(
        lake.spark,
        lambda: stage_tables(
            _build_review_tables(
                raw_tables, [name for name in table_names if name in REVIEW_TABLES]
            )
        ),
        lambda: stage_tables(
            {
                name: _CONFORMERS[name](raw_tables[SOURCE_BY_TABLE[name]])
                for name in table_names
                if name in _CONFORMERS
            }
        ),
    )
    staged_writes = review_writes | entity_writes
    sources = {
        SOURCE_BY_TABLE[name]: raw_tables[SOURCE_BY_TABLE[name]] for name in table_names
    }
    row_counts = count_table_rows(
        sources | {name: staged.rows for name, staged in staged_writes.items()}
    )
    if len(review_writes) == len(REVIEW_TABLES):
        reconcile(
            "valid and quarantined reviews",
            sum(row_counts[name] for name in REVIEW_TABLES),
            row_counts["raw_reviews"],
        )
    for staged in staged_writes.values():
        staged.publish()
    for name, published_df in lake.read_all("silver", table_names).items():
        validate_required_columns(name, published_df, ("source_file", *STAMP_COLUMNS))
    return {
        name: BuildResult(
            name,
            SOURCE_BY_TABLE[name],
            row_counts[SOURCE_BY_TABLE[name]],
            row_counts[name],
        )
        for name in table_names
    }


def _build_review_tables(
    raw_tables: Mapping[str, DataFrame], table_names: Collection[str]
) -> dict[str, DataFrame]:
    """Build the requested review tables. If both are requested, validation runs once and is materialized."""
    if not table_names:
        return {}
    raw_reviews_df = raw_tables["raw_reviews"]
    businesses_df = raw_tables["raw_businesses"]
    users_df = raw_tables["raw_users"]
    hot_keys, split = run_concurrently(
        raw_reviews_df.sparkSession,
        lambda: reviews.find_hot_keys(raw_reviews_df),
        lambda: reviews.split_for_silver(raw_reviews_df, businesses_df, users_df),
    )
    validated_df = reviews.validate_for_silver(split.doubtful, businesses_df, hot_keys)
    if len(table_names) > 1:
        validated_df = materialize(validated_df)
    builders = (
        partial(reviews.conformed, split, validated_df, users_df, hot_keys),
        partial(reviews.quarantined, split, validated_df, businesses_df, hot_keys),
    )
    return {
        name: builder()
        for name, builder in zip(REVIEW_TABLES, builders)
        if name in table_names
    }


def _require_inputs(
    raw_tables: Mapping[str, DataFrame], table_names: Collection[str]
) -> None:
    """Raise if a required bronze table is missing or lacks source or lineage columns."""
    required_tables = {SOURCE_BY_TABLE[name] for name in table_names}
    if "raw_reviews" in required_tables:
        required_tables |= {"raw_businesses", "raw_users"}
    if missing := sorted(required_tables - set(raw_tables)):
        raise MissingInput(f"missing bronze tables: {', '.join(missing)}")
    for entity in ENTITIES.values():
        if entity.table in required_tables:
            validate_required_columns(
                entity.table,
                raw_tables[entity.table],
                (*entity.columns, *LINEAGE_COLUMNS),
            )
