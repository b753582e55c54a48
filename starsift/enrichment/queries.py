"""Text labelling queries over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from starsift.enrichment.labels import (
    LABEL_COLUMNS,
    Labeller,
    KeywordLabeller,
    with_labels,
)
from starsift.plans.derived import DerivedTables
from starsift.sources.lakehouse import Lakehouse


def review_text_labels(
    spark: SparkSession, data_dir: str, labeller: KeywordLabeller = KeywordLabeller()
) -> DataFrame:
    """Return each valid review's keyword-based sentiment and topic, with a rating/sentiment mismatch flag."""
    tables = DerivedTables(spark, data_dir)
    labelled_df = with_labels(tables.reviews.join(tables.texts, "review_id"), labeller)
    return labelled_df.select("review_id", "stars", *LABEL_COLUMNS)
