import pytest

from starsift.governance.queries import product_classification_gate
from tests.traffic import shuffles


def test_storing_products_for_classification_does_not_shuffle_source_rows(
    spark, sample_dir
):
    with shuffles(spark) as shuffled_columns:
        product_classification_gate(spark, sample_dir)
    assert shuffled_columns and not any(
        "posted_at" in columns for columns in shuffled_columns
    )
