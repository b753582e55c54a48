"""Shared tokenization utilities for loading vocabularies and processing each distinct word once per batch."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starsift.errors import MissingInput
from starsift.llm.arrays import as_binary, flatten_bytes, lengths_to_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_BYTES_PER_STEP = 1 << 16
_WORDS_PER_CALL = 512
_MEMO_BYTES = 56 << 20

# Tokenizer steps whose output for a word does not depend on its position, listed by type and required settings.
_WORD_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)
# Position-independent steps that also end a pre-token wherever whitespace follows a non-whitespace character.
_WORD_SPLITTING_STEPS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise MissingInput(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return str(Path(directory, name))


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encodes_word_by_word(definition: str) -> bool:
    """Return whether encoding each :class:`WordBatch` word separately is known to match encoding the full text."""
    config = json.loads(definition)
    steps = [*_steps(config.get("normalizer")), *_steps(config.get("pre_tokenizer"))]
    added_tokens = config["added_tokens"]

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    return (
        all(
            matches_any(step, _WORD_LOCAL_STEPS + _WORD_SPLITTING_STEPS)
            for step in steps
        )
        and any(matches_any(step, _WORD_SPLITTING_STEPS) for step in steps)
        and all(
            token["content"].split() == [token["content"]] and not token["rstrip"]
            for token in added_tokens
        )
    )


def _steps(part: dict | None) -> Iterator[dict]:
    if part and part["type"] == "Sequence":
        for child in part.get("normalizers") or part.get("pretokenizers") or ():
            yield from _steps(child)
    elif part:
        yield part


@dataclass(frozen=True)
class WordBatch:
    """A batch of texts stored as dictionary-encoded words. Each word includes its leading whitespace."""

    distinct: pa.StringArray
    references: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, split: bool = True) -> WordBatch:
        """Build a batch by splitting before each space or line feed that follows a known non-whitespace character.

        If ``split`` is false, each text is treated as a single word.
        """
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        for start in range(0, len(data) if split else 0, _BYTES_PER_STEP):
            chunk = data[start : start + _BYTES_PER_STEP]
            separators = start + np.flatnonzero((chunk == 0x20) | (chunk == 0x0A))
            prev1, prev2, prev3 = (
                data.take(separators - lag, mode="clip") for lag in (1, 2, 3)
            )
            # No whitespace character starts with any of these UTF-8 lead bytes.
            follows_non_space = (prev1 > 0x20) & (prev1 < 0x7F) | (prev2 >= 0xC3) & (
                prev2 <= 0xDF
            )
            is_boundary[separators] = (
                follows_non_space | (prev3 == 0xE0) | (prev3 >= 0xE4) & (prev3 <= 0xED)
            )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        encoded = as_binary(data, bounds).dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()),
            encoded.indices.to_numpy(),
            np.searchsorted(bounds, offsets),
        )

    def totals(self, counts: WordCache) -> np.ndarray:
        """Sum the per-word counts for each text."""
        return np.diff(
            lengths_to_offsets(
                counts.of(self.distinct).to_numpy().take(self.references)
            )[self.text_offsets]
        )

    def ids(self, encodings: WordCache) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        id_lists = encodings.of(self.distinct).take(self.references)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[
            self.text_offsets
        ].astype(np.int64)


class WordCache:
    """Memoizes a per-word function up to a fixed memory limit. Entries are never evicted."""

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], result_type: pa.DataType
    ):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._results = pa.array([], result_type)

    def of(self, distinct_words: pa.StringArray) -> pa.Array:
        """Return the result for each of ``distinct_words``, computing any that are not cached."""
        # Build the hash table from the batch and probe it with the cached words to keep the table small.
        matches = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        positions = np.full(len(distinct_words), -1)
        hits = np.flatnonzero(matches >= 0)
        positions[matches[hits]] = hits
        misses = np.flatnonzero(positions < 0)
        positions[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        chunks = (
            new_words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        computed = (
            self._compute(words.to_numpy(zero_copy_only=False).tolist())
            for words in chunks
        )
        results = pa.concat_arrays([self._results, *computed])
        if self._words.nbytes + new_words.nbytes + results.nbytes <= _MEMO_BYTES:
            self._words, self._results = (
                pa.concat_arrays([self._words, new_words]),
                results,
            )
        return results.take(positions)
