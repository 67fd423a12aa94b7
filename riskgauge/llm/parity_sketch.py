"""Parity sketches of shingle sets, whose Hamming distance lower-bounds the symmetric difference.

A sketch is an array of cells, and each shingle is XORed into the cell selected by its hash.
Shingles common to two sets cancel out and every other shingle changes a single cell, so the number
of differing cells is at most the size of the symmetric difference. Cells come in two sizes: 64-bit
*blocks*, which are selective enough to use as join keys, and single *bits*, which are fast to
compare.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from riskgauge.llm.arrays import (
    mix_hash64,
    parent_indices,
    concat_ranges,
    reduce_lists,
    run_offsets,
)

# Size band b contains the sets with more than 4^(b-1) and at most 4^b shingles.
_BAND_UPPER_BOUNDS = 4 ** np.arange(16)
_MIN_BLOCKS = 256
_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts match if their ``width``-word shingle sets reach ``percent`` Jaccard similarity."""

    percent: int = 75
    width: int = 5

    def __post_init__(self):
        if not 50 < self.percent <= 100:
            raise ValueError("the similarity must be over 50 and at most 100 percent")

    def max_difference(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of this size and any match."""
        return size * (100 - self.percent) // self.percent

    def max_pair_difference(
        self, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return the maximum symmetric difference between two matching sets of these sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)


class BlockSketches(NamedTuple):
    """Sketch i covers set ``sets[i]`` in ``bands[i]``, with blocks ``offsets[i]:offsets[i + 1]``.

    Only non-empty blocks are stored. Each key hashes the block's band, position and content. Its
    lowest bit is the parity of the band, which distinguishes the two sketches of the same set.
    """

    sets: np.ndarray
    bands: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray


def build_block_sketches(
    shingles: np.ndarray, offsets: np.ndarray, similarity: SimilaritySettings
) -> BlockSketches:
    """Sketch each sorted set in its own size band and in the band of its smallest possible match.

    This guarantees that any matching pair has comparable sketches in the band of the smaller set.
    """
    sizes = np.diff(offsets)
    own_bands = np.searchsorted(_BAND_UPPER_BOUNDS, sizes)
    min_bands = np.searchsorted(
        _BAND_UPPER_BOUNDS, -(-sizes * similarity.percent // 100)
    )
    non_empty = np.flatnonzero(sizes)
    cross_band = np.flatnonzero(min_bands < own_bands)
    set_ids = np.append(non_empty, cross_band)
    bands = np.append(own_bands[non_empty], min_bands[cross_band])

    # Use enough blocks that a set fills well more of them than can differ in a matching set.
    blocks_per_shingle = max(
        0.5, (100 - similarity.percent) / (2 * similarity.percent - 100)
    )
    widths = np.clip(
        _BAND_UPPER_BOUNDS * blocks_per_shingle, _MIN_BLOCKS, 2**31
    ).astype(np.uint64)[bands]
    all_shingles = np.append(
        shingles, shingles[concat_ranges(offsets[cross_band], sizes[cross_band])]
    )
    sketch_ids = parent_indices(sizes[set_ids])
    positions = (all_shingles >> 32) * np.repeat(widths, sizes[set_ids]) >> 32
    block_offsets = run_offsets(positions, sketch_ids)
    sketch_ids = sketch_ids[block_offsets[:-1]]
    block_bands = bands[sketch_ids]
    parity = reduce_lists(np.bitwise_xor, mix_hash64(all_shingles), block_offsets).view(
        np.int64
    )
    keys = mix_hash64(parity + block_bands).view(np.int64) & ~1 | block_bands & 1
    return BlockSketches(
        set_ids, bands, np.searchsorted(sketch_ids, np.arange(len(set_ids) + 1)), keys
    )


def build_bit_sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one bit vector per set, packed into 64-bit words and sized for the mean set size."""
    n_sets = len(offsets) - 1
    n_words = max(1, math.ceil(len(shingles) * _BITS_PER_SHINGLE / 64 / n_sets))
    sketches = np.zeros(n_sets * n_words, np.uint64)
    word_indices = parent_indices(np.diff(offsets)) * n_words + (
        (shingles >> 32) * n_words >> 32
    ).view(np.int64)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (shingles & 63))
    return sketches.reshape(n_sets, n_words)


def hamming_distances(sketches: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each row of ``sketches`` to the ``query`` sketch."""
    return np.bitwise_count(sketches ^ query).sum(axis=1, dtype=np.int64)
