"""Exact token counting with a fast path for single-token words.

Most pre-tokens in natural text appear in the vocabulary. That does not guarantee they encode as a single token,
because the BPE merges may never produce them. Each vocabulary entry is therefore encoded once before the job starts.
Entries that encode as one token are counted with a set lookup, and BPE runs only on the remaining pre-tokens.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE

from starsift.llm.columns import to_valid_text
from starsift.llm.tasks import with_computed_column
from starsift.llm.words import (
    WordCache,
    WordBatch,
    encodes_word_by_word,
    load_tokenizer,
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``n_tokens``, the untruncated token count of each text, using a BPE tokenizer in ``tokenizers`` JSON format.

    Special tokens are not added, but each one that appears in the text counts as one token. Null and empty texts have
    0 tokens. Rows are counted independently, so duplicates and null ids are preserved and empty input gives empty
    output. ``keep`` lists the columns to pass through (all by default). An existing ``n_tokens`` column is replaced.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    split_words = encodes_word_by_word(definition)
    # Both broadcast values are bounded by the vocabulary size.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (definition, find_single_token_words(load_tokenizer(definition)))
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            WordBatch.of(texts, split_words).totals(
                _get_token_count_cache(*broadcast.value)
            )
        )

    return with_computed_column(
        docs, to_valid_text(text_col), count_batch, "n_tokens bigint", keep
    )


def find_single_token_words(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that encode as a single token, verified by running BPE on each candidate."""
    model = tokenizer.model
    added = tokenizer.get_added_tokens_decoder().values()
    if not isinstance(model, BPE) or model.dropout:
        raise ValueError("token counts need a BPE model without dropout")
    has_normalizer = tokenizer.normalizer is not None
    if any(
        token.single_word
        or token.lstrip
        or token.rstrip
        or (token.normalized and has_normalizer)
        for token in added
    ):
        raise ValueError("token counts need added tokens that match literally")
    candidates = {
        token.removesuffix(model.end_of_word_suffix or "")
        for token in tokenizer.get_vocab(False)
    }
    return frozenset(
        candidate for candidate in candidates if len(model.tokenize(candidate)) == 1
    )


class TokenCounter:
    """Counts tokens using the tokenizer's normalizer and pre-tokenizer, without building a full encoding."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        contents = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        added_tokens = sorted(contents, key=len, reverse=True)
        pre_tokenizer = tokenizer.pre_tokenizer
        self._between_added = re.compile(
            "|".join(map(re.escape, added_tokens)) or "(?!)"
        ).split
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokens = (
            pre_tokenizer.pre_tokenize_str
            if pre_tokenizer
            else lambda text: [(text, None)]
        )
        self._merge = tokenizer.model.tokenize
        self._whole = whole

    def count(self, text: str) -> int:
        segments = self._between_added(text)
        token_count = len(segments) - 1
        for segment in segments:
            for pre_token, _ in self._pre_tokens(self._normalize(segment)):
                token_count += (
                    1 if pre_token in self._whole else len(self._merge(pre_token))
                )
        return token_count


@lru_cache(maxsize=1)
def _get_token_count_cache(definition: str, whole: frozenset[str]) -> WordCache:
    """Return the per-worker cache, which reuses the tokenizer and per-word token counts across tasks."""
    counter = TokenCounter(load_tokenizer(definition), whole)
    return WordCache(
        lambda words: pa.array(map(counter.count, words), pa.int32()), pa.int32()
    )
