"""Sentiment and topic labelling. The keyword labeller runs offline in a single scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame

from starsift.functions.text import literal

LABEL_COLUMNS = ("sentiment", "topic", "is_inconsistent")
SENTIMENTS = ("positive", "negative", "neutral", "mixed")

POSITIVE_WORDS = ("good", "great", "excellent", "lovely", "delicious", "friendly")
NEGATIVE_WORDS = ("bad", "awful", "terrible", "bland", "dirty", "rude")
# Keywords per topic, in tie-break order (food, service, price, ambience, product, overall).
TOPIC_WORDS = {
    "comida": ("food", "meal", "menu"),
    "servicio": ("service", "staff", "waiter"),
    "precio": ("price", "deal", "bill"),
    "ambiente": ("music", "decor", "room"),
    "producto": ("product", "item"),
    "experiencia_general": ("visit", "experience"),
}
OTHER_TOPIC = "otro"

_NOT_LETTERS = r"\P{L}+"


class Labeller(Protocol):
    """Interface for text labellers. ``name`` is stored with the labels."""

    name: str

    def label(self, reviews: DataFrame) -> DataFrame:
        """Add ``sentiment`` and ``topic`` columns, both null when ``review_text`` is null."""


@dataclass(frozen=True)
class KeywordLabeller:
    """Labeller that matches keywords against the full lowercased text. Does not handle negation."""

    positive: Sequence[str] = POSITIVE_WORDS
    negative: Sequence[str] = NEGATIVE_WORDS
    topics: Mapping[str, Sequence[str]] = field(default_factory=TOPIC_WORDS.copy)
    name: str = "word_lists"

    def label(self, reviews: DataFrame) -> DataFrame:
        vocabulary = sorted(
            {*self.positive, *self.negative}.union(*self.topics.values())
        )
        matches_sql = f"filter(split(lower(review_text), r'{_NOT_LETTERS}'), word -> word IN {_to_sql_list(vocabulary)})"
        # The fallback topic comes first with a count of 0, so it is selected only if no other topic matches.
        topics_sql = _to_sql_list([OTHER_TOPIC, *self.topics])
        topic_counts_sql = ", ".join(
            ["0", *map(_count_matches_sql, self.topics.values())]
        )
        return (
            reviews.selectExpr("*", f"{matches_sql} AS _hits")
            .selectExpr(
                "*",
                f"{_count_matches_sql(self.positive)} > 0 AS _praises",
                f"{_count_matches_sql(self.negative)} > 0 AS _blames",
                f"array({topic_counts_sql}) AS _mentions",
            )
            .selectExpr(
                "* EXCEPT (_hits, _praises, _blames, _mentions)",
                """CASE WHEN _hits IS NULL THEN NULL
                        WHEN _praises THEN if(_blames, 'mixed', 'positive')
                        ELSE if(_blames, 'negative', 'neutral') END AS sentiment""",
                f"nvl2(_hits, array{topics_sql}[array_position(_mentions, array_max(_mentions)) - 1], NULL) AS topic",
            )
        )


def _count_matches_sql(words: Iterable[str]) -> str:
    return f"size(filter(_hits, word -> word IN {_to_sql_list(words)}))"


def _to_sql_list(words: Iterable[str]) -> str:
    """Format words as a SQL list. Empty input yields a single space literal, which never matches a token."""
    return f"({', '.join(map(literal, words)) or literal(' ')})"


def with_labels(reviews: DataFrame, labeller: Labeller) -> DataFrame:
    """Add the labels and ``is_inconsistent``, which flags high ratings with negative text and low ratings with positive text."""
    mismatch_condition = "(stars >= 4 AND sentiment = 'negative') OR (stars <= 2 AND sentiment = 'positive')"
    return labeller.label(reviews).selectExpr(
        "*", f"({mismatch_condition}) IS TRUE AS is_inconsistent"
    )
