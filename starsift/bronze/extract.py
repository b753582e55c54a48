"""Build a small, referentially consistent extract of one city for development."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import normalize_code
from starsift.operators.combine import union_with_label, count_table_rows
from starsift.operators.ranking import distributed_top_n
from starsift.operators.skew import HotKeys, join_lookup
from starsift.session import map_concurrently
from starsift.sources.landing import Landing
from starsift.sources.schemas import BUSINESS, ENTITIES, USER, Entity
from starsift.sources.scratch import materialize

log = logging.getLogger(__name__)

MAX_REVIEWS = 400_000
MAX_AUTHORS = 150_000
SEED = 42

BY_BUSINESS = ("business_id",)


def extract_city_records(
    raw_tables: Mapping[str, DataFrame],
    city: str,
    max_reviews: int = MAX_REVIEWS,
    max_authors: int = MAX_AUTHORS,
) -> dict[str, DataFrame]:
    """Return the city's businesses, their earliest reviews, tips, check-ins and review authors, keyed by entity.

    Records are left as delivered, including duplicates and invalid values. If there are more than
    ``max_authors`` authors, they are sampled by a seeded hash to keep the extract deterministic.
    """
    businesses = raw_tables[BUSINESS.table].filter(
        normalize_code("city") == normalize_code(F.lit(city))
    )
    business_ids = materialize(
        businesses.selectExpr("business_id", "true AS in_city").distinct()
    )

    def filter_to_city(entity: str) -> DataFrame:
        df = raw_tables[ENTITIES[entity].table]
        hot_keys = HotKeys.find(
            df, [BY_BUSINESS], ", ".join(ENTITIES[entity].columns)
        ).for_copies()
        return (
            join_lookup(df, business_ids, BY_BUSINESS, hot_keys)
            .filter("in_city")
            .drop("in_city")
        )

    city_dfs = {"business": businesses} | map_concurrently(
        business_ids.sparkSession, ["review", "tip", "checkin"], filter_to_city
    )
    reviews = materialize(city_dfs["review"])
    if reviews.count() > max_reviews:
        reviews = materialize(
            distributed_top_n(
                reviews,
                ["ingested_at", "review_id", "user_id", "business_id"],
                max_reviews,
            )
        )
    authors = reviews.filter("user_id IS NOT NULL").select("user_id").distinct()
    sampled_authors = authors.orderBy(
        F.expr(f"sha2(concat('{SEED}', user_id), 256)")
    ).limit(max_authors)
    # At most max_authors IDs are broadcast.
    return city_dfs | {
        "review": reviews,
        "user": raw_tables[USER.table].join(
            F.broadcast(sampled_authors), "user_id", "left_semi"
        ),
    }


def write_extract(records: Mapping[str, DataFrame], target: Landing) -> dict[str, int]:
    """Write the records as a standard, ingestible landing zone and return the row count per entity."""
    map_concurrently(
        target.spark,
        records,
        lambda name: target.deliver(
            name, 1, records[name].select(*ENTITIES[name].columns)
        ),
    )
    row_counts = count_table_rows({name: target.lines([name]) for name in records})
    log.info("extracted rows: %s", row_counts)
    return row_counts


def read_extracted_ids(target: Landing) -> DataFrame:
    """Return the entity name and IDs of every record in a written extract."""

    def select_ids(entity: Entity) -> DataFrame:
        id_columns = ("business_id", "user_id", "review_id")
        return target.records(entity).selectExpr(
            *(
                name if name in entity.columns else f"string(NULL) AS {name}"
                for name in id_columns
            )
        )

    return union_with_label(
        "entity", {name: select_ids(entity) for name, entity in ENTITIES.items()}
    )
