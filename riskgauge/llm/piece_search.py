"""Subword segmentation of many words in a single Viterbi pass over their implicit trie.

Iterating over words in sorted order is a depth-first traversal of their trie. A stack holds the
forward result for every prefix of the current word, so the next word only needs to process the
characters after the common prefix.

A unigram model selects the pieces with the highest total score. A BPE model's scores are merge
ranks, so their sum is meaningless. However, a sequence of pieces is a BPE encoding if and only if
every adjacent pair is the encoding of its own concatenation (Berglund and van der Merwe, 2023,
"Formalizing BPE Tokenization"). The same pass therefore finds the BPE encoding when all other
transitions score negative infinity.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

# A unigram model scores an unknown character this far below its least likely piece.
_UNKNOWN_PENALTY = 10.0

# A Viterbi path as a linked list: (score, last piece, previous path).
Path = tuple[float, str, "Path | None"]


class _MemoDict(dict):
    """A dictionary that computes and caches the values of missing keys."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        self[key] = value = self._compute(key)
        return value


class PieceSegmenter:
    """Segments words using piece ``scores``. Each unknown character becomes its own piece."""

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self._scores = scores
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._extend = self._extend_by_merges if by_merges else self._extend_by_score
        self._beginnings = {
            piece[:end] for piece in scores for end in range(len(piece) + 1)
        }
        self._steps = _MemoDict(
            lambda suffix: _MemoDict(lambda char: self._step(suffix + char))
        )
        self._merges = _MemoDict(self._merge_history)
        self._may_follow = _MemoDict(
            lambda right: _MemoDict(lambda left: self._stay_apart(left, right))
        )

    def segment(
        self, words: Sequence[str], prefix_lengths: Sequence[int]
    ) -> Iterator[list[str]]:
        """Yield each word's pieces, given its common prefix length with the previous word."""
        steps, extend = self._steps, self._extend
        suffixes, paths = [""], [(0.0, "", None)]
        for word, depth in zip(words, prefix_lengths):
            del suffixes[depth + 1 :], paths[depth + 1 :]
            suffix = suffixes[-1]
            for char in word[depth:]:
                suffix, candidates = steps[suffix][char]
                suffixes.append(suffix)
                paths.append(extend(paths, candidates))
            pieces = []
            _, piece, path = paths[-1]
            while path:
                pieces.append(piece)
                _, piece, path = path
            yield pieces[::-1]

    def forget(self, max_entries: int) -> None:
        """Clear the step and transition caches if together they exceed ``max_entries``."""
        caches = (self._steps, self._may_follow)
        if (
            sum(len(entries) for cache in caches for entries in cache.values())
            > max_entries
        ):
            for cache in caches:
                cache.clear()

    def _step(self, text: str) -> tuple[str, list[tuple]]:
        """Return the longest suffix that is a piece prefix, and the pieces that end ``text``."""
        suffixes = [text[start:] for start in range(len(text))]
        candidates = [
            (
                -len(suffix),
                suffix,
                self._scores.get(suffix, self._unknown_score),
                self._may_follow[suffix],
            )
            for suffix in suffixes
            if suffix in self._scores or len(suffix) == 1
        ]
        return (
            next((suffix for suffix in suffixes if suffix in self._beginnings), ""),
            candidates,
        )

    @staticmethod
    def _extend_by_score(paths: list[Path], candidates: list[tuple]) -> Path:
        best = (-math.inf,)
        for offset, piece, score, _ in candidates:
            prev_path = paths[offset]
            if prev_path[0] + score > best[0]:
                best = (prev_path[0] + score, piece, prev_path)
        return best

    @staticmethod
    def _extend_by_merges(paths: list[Path], candidates: list[tuple]) -> Path:
        for offset, piece, _, may_follow in candidates:
            if may_follow[paths[offset][1]]:
                return 0.0, piece, paths[offset]
        raise AssertionError("every text has exactly one BPE encoding")

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) at each step of encoding a piece."""
        symbols, history = list(piece), []
        while True:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            best_score = max(scores, default=-math.inf)
            history.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                return history
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE encodes ``left + right`` as these two pieces. Ties merge leftmost first."""
        if self._merges[right][-1][1] != right:
            return False
        if not left:
            return True
        left_history = iter(self._merges[left])
        right_history = iter(self._merges[right])
        (left_score, _, last_symbol), (right_score, first_symbol, _) = next(
            left_history
        ), next(right_history)
        while True:
            boundary_score = self._scores.get(last_symbol + first_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_score, first_symbol, _ = next(right_history)
            elif left_score > -math.inf:
                left_score, _, last_symbol = next(left_history)
            else:
                return True
