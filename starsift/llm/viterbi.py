"""Streaming Viterbi segmentation that reads one character at a time without storing the full lattice.

A sliding window, as long as the longest piece, holds the best paths to the most recent boundaries. Once all
active paths converge on one boundary, the pieces before it are final and are emitted and freed.

A unigram model scores a path by summing its piece scores. BPE scores are merge ranks, so their sum is
meaningless. However, a sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
the encoding of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). For BPE, that
check determines whether a transition is valid, and the same search finds the only valid path.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice, pairwise

from starsift.llm.piece_model import PieceModel

_MAX_CACHED_STEPS = 1 << 18

# A path is a four-element list: last piece, backpointer to the previous path, end offset in the text and score.
_PIECE, _BEFORE, _END, _SCORE = range(4)

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


class StreamingViterbi:
    """Segments normalized text. Out-of-vocabulary characters are emitted as single-character pieces."""

    def __init__(self, model: PieceModel):
        self._scores = {text: score for text, (_, score) in model.pieces.items()}
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._prefixes = {
            text[:size] for text in model.pieces for size in range(len(text) + 1)
        }
        self._longest = max(map(len, model.pieces))
        self._merges = model.merges
        self._advance = lru_cache(_MAX_CACHED_STEPS)(self._advance)
        self._may_follow = lru_cache(_MAX_CACHED_STEPS)(self._may_follow)

    def segment(self, characters: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of the best path in chunks as they become final."""
        advance = self._advance
        may_follow = self._may_follow
        is_bpe = self._merges
        max_piece_len = self._longest
        path = ["", None, 0, 0.0]
        window = deque([path], max_piece_len)
        pending_text = ""
        for end, character in enumerate(characters, 1):
            pending_text, candidates = advance(pending_text, character)
            path = None
            for piece, offset, score in candidates:
                prev_path = window[offset]
                if is_bpe:
                    if may_follow(prev_path[_PIECE], piece):
                        path = [piece, prev_path, end, 0.0]
                        break
                elif path is None or prev_path[_SCORE] + score > path[_SCORE]:
                    path = [piece, prev_path, end, prev_path[_SCORE] + score]
            window.append(path)
            if end % max_piece_len == 0:
                # Later pieces start within or after the pending text, so paths that end earlier cannot be extended.
                common_prefix = _longest_common_prefix(
                    islice(reversed(window), len(pending_text) + 1)
                )
                if common_prefix[_BEFORE]:
                    yield _backtrack_pieces(common_prefix)
                    common_prefix[_BEFORE] = None
        yield _backtrack_pieces(path)

    def _advance(
        self, pending_text: str, character: str
    ) -> tuple[str, tuple[tuple[str, int, float], ...]]:
        """Return the longest suffix that is a prefix of some piece, and the pieces ending here, longest first."""
        text = pending_text + character
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pieces = [
            suffix
            for suffix in suffixes
            if suffix in self._scores or suffix == character
        ]
        candidates = tuple(
            (piece, -len(piece), self._scores.get(piece, self._unknown_score))
            for piece in pieces
        )
        return (
            next(suffix for suffix in suffixes if suffix in self._prefixes),
            candidates,
        )

    def _may_follow(self, left: str, right: str) -> bool:
        """Return whether BPE merging of ``left + right``, best pair first, produces exactly these two pieces."""
        symbols = list(left + right)
        get_score = self._scores.get
        while len(symbols) > 1:
            scores = [
                get_score(first + second, -math.inf)
                for first, second in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])


def _longest_common_prefix(paths: Iterable[list]) -> list:
    """Return the longest prefix shared by all the given paths."""
    paths_by_end = {path[_END]: path for path in paths}
    while len(paths_by_end) > 1:
        prev_path = paths_by_end.pop(max(paths_by_end))[_BEFORE]
        paths_by_end[prev_path[_END]] = prev_path
    return paths_by_end.popitem()[1]


def _backtrack_pieces(path: list) -> list[str]:
    """Follow the backpointers and return the pieces that have not been emitted yet, in text order."""
    pieces = []
    while path[_BEFORE]:
        pieces.append(path[_PIECE])
        path = path[_BEFORE]
    return pieces[::-1]
