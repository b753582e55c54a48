"""Test text labelling with synthetic review texts and model responses."""

import pytest
import xxhash
from starsift.enrichment import queries
from starsift.enrichment.hosted import HostedModel
from starsift.enrichment.labels import KeywordLabeller, with_labels
from starsift.sources.frames import create_local_dataframe
from tests.compare import connect_duckdb
from tests.rows import values


def label_texts(spark, labeller, *texts):
    reviews_df = create_local_dataframe(
        spark, enumerate(texts), "no int, review_text string"
    ).selectExpr("*", "5D AS stars")
    return [
        row[1:]
        for row in values(
            with_labels(reviews_df, labeller),
            "no",
            "sentiment",
            "topic",
            "is_inconsistent",
        )
    ]


def test_keyword_labeller_uses_custom_keywords_and_scans_full_text(spark):
    labeller = KeywordLabeller(
        positive=[], negative=["früh"], topics={"first": ["a"], "second": ["b", "c"]}
    )
    assert label_texts(
        spark, labeller, "filler " * 20_000 + "FRÜH!", "b a frühe", "a b1c", "", None
    ) == [
        ("negative", "otro", True),
        ("neutral", "first", False),
        ("neutral", "second", False),
        ("neutral", "otro", False),
        (None, None, False),
    ]


def test_hosted_model_retries_on_failure_and_validates_labels(spark):
    seen_prompts = set()

    def call_flaky_endpoint(prompt):
        if prompt not in seen_prompts:
            seen_prompts.add(prompt)
            raise ConnectionError
        if "cold soup" in prompt:
            return 'Here it is: {"sentiment": "Negative", "topic": "comida"}'
        return (
            '{"sentiment": "ecstatic", "topic": "precio"}'
            if "cheap" in prompt
            else "no idea"
        )

    model = HostedModel("test-model", call_flaky_endpoint, first_pause_seconds=0)
    assert label_texts(spark, model, "cold soup", "cheap", "hm", None) == [
        ("negative", "comida", True),
        (None, "precio", False),
        (None, None, False),
        (None, None, False),
    ]
