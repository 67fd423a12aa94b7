"""A per-task cache that avoids tokenizing the same word into subwords repeatedly."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from riskgauge.llm.arrays import lookup_sorted, sizes_to_offsets, concat_ranges
from riskgauge.llm.words import Spans, distinct

MAX_WORDS = 2**20

# Maps distinct words to their concatenated subword ids and the number of ids per word.
WordEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class WordTokenCache:
    """A cache of subword ids keyed by word hash, cleared once it reaches ``max_words`` entries."""

    def __init__(self, encode_words: WordEncoder, max_words: int = MAX_WORDS):
        self._encode_words = encode_words
        self._max_words = max_words
        self._clear()

    def encode(self, words: Spans, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated subword ids of all words, and the offset of each text."""
        if len(self._keys) >= self._max_words:
            self._clear()
        codes, unique_indices = distinct(hashes)
        order = np.argsort(hashes[unique_indices])
        keys = hashes[unique_indices[order]]
        positions, is_cached = lookup_sorted(self._keys, keys)
        misses = np.flatnonzero(~is_cached)
        ids, sizes = self._encode_words(words.strings(unique_indices[order[misses]]))
        self._keys = np.insert(self._keys, positions[misses], keys[misses])
        self._starts = np.insert(
            self._starts,
            positions[misses],
            len(self._ids) + sizes_to_offsets(sizes)[:-1],
        )
        self._sizes = np.insert(self._sizes, positions[misses], sizes)
        self._ids = np.append(self._ids, ids.astype(np.int32))

        cache_indices = np.empty_like(order)
        cache_indices[order] = positions + sizes_to_offsets(~is_cached)[:-1]
        starts = self._starts[cache_indices][codes]
        sizes = self._sizes[cache_indices][codes]
        return (
            self._ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[words.offsets],
        )

    def _clear(self) -> None:
        self._keys, self._ids = np.empty(0, np.uint64), np.empty(0, np.int32)
        self._starts = self._sizes = np.empty(0, np.int32)
