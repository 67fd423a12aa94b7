"""Split batches of texts into words, lines and shingles using NumPy on their UTF-8 bytes.

Substrings are compared by 64-bit hash, so two different ones collide with a probability of about
2^-64. Null texts are treated as empty.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from riskgauge.llm.arrays import (
    mix_hash64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
    run_offsets,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE, NEWLINE = b" \n"

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Spans(NamedTuple):
    """Sorted, disjoint byte ranges of ``data``. Text i has spans ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Hash the bytes of each span, reading them in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        sums = mix_hash64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
        tail_hashes = mix_hash64(
            (blocks[self.starts[span_ids] + byte_offsets] & masks)
            ^ mix_hash64(byte_offsets)
        )
        sums[long_spans] += reduce_lists(
            np.add, tail_hashes, sizes_to_offsets(tail_counts)
        )
        return mix_hash64(sums + lengths.astype(np.uint64))

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the spans at ``indices`` as strings."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        ).take(2 * indices)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and the offset of each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and the offset of each text."""
    utf32_bytes = to_utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<i4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def split_words(texts: pa.Array, lower_case: bool = False) -> Spans:
    """Split texts on ASCII whitespace, optionally lowercasing A-Z."""
    data, text_offsets = to_newline_terminated_bytes(
        pc.ascii_lower(texts) if lower_case else texts
    )
    is_whitespace = (data == SPACE) | (data - np.uint8(9) <= 4)
    starts, ends = (
        np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T.copy()
    )
    return Spans(data, starts, ends, np.searchsorted(starts, text_offsets))


def split_lines(texts: pa.Array) -> Spans:
    """Split texts on newlines, using the same byte positions as :func:`split_words`."""
    data, text_offsets = to_newline_terminated_bytes(texts)
    ends = np.flatnonzero(data == NEWLINE)
    starts = np.append(0, ends + 1)[:-1]
    return Spans(data, starts, ends, np.searchsorted(starts, text_offsets))


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize hashes; return each element's code and the index of one element per code."""
    codes, uniques = pd.factorize(hashes)
    unique_indices = np.empty(len(uniques), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def salt_hashes_by_text(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Salt hashes with their text index so that they match only within the same text."""
    return hashes + np.repeat(mix_hash64(np.arange(len(counts))), counts)


def byte_histogram(texts: pa.Array) -> np.ndarray:
    """Count the occurrences of each of the 256 byte values, with one row per text."""
    data, offsets = to_utf8_bytes(texts)
    flat_indices = np.repeat(256 * np.arange(len(texts)), np.diff(offsets))
    flat_indices += data
    return np.bincount(flat_indices, minlength=256 * len(texts)).reshape(-1, 256)


def hash_shingles(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles in order, and the shingle count per text.

    ``counts`` is the number of word ``hashes`` in each text. A text with fewer than ``width`` words
    has a single shingle containing all of them, and a text without words has none.
    """
    offsets = sizes_to_offsets(counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], counts)] = hashes
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= _ROLLING_HASH_MULTIPLIER
        rolling_hashes += padded[shift : shift + offsets[-1]]
    sizes = np.maximum(counts - width + 1, counts > 0)
    return mix_hash64(rolling_hashes[concat_ranges(offsets[:-1], sizes)]), sizes


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct lowercase shingles as sorted hashes, and each set's offset."""
    words = split_words(texts, lower_case=True)
    hashes, sizes = hash_shingles(words.hashes(), words.counts(), width)
    offsets = sizes_to_offsets(sizes)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    unique_indices = run_offsets(hashes, parent_indices(sizes))[:-1]
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def to_newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`to_utf8_bytes`, but append a newline to each text to keep texts separate."""
    empty = pa.scalar("", texts.type)
    newline = pa.scalar("\n", texts.type)
    return to_utf8_bytes(
        pc.binary_join_element_wise(texts.fill_null(""), empty, newline)
    )
