"""Vectorized CRC-32 hashing of the word n-grams in a batch of texts, using NumPy."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskgauge.llm.arrays import sizes_to_offsets, concat_ranges
from riskgauge.llm.words import SPACE, Spans, to_newline_terminated_bytes

# Words longer than this many bytes are rare, so they are checksummed individually with zlib.
_MAX_VECTOR_BYTES = 32
_UINT32_MASK = 0xFFFFFFFF
# CRC-32 lookup table: the result of feeding each byte value into a zeroed register.
_CRC32_TABLE = np.array(
    [zlib.crc32(bytes([b]), _UINT32_MASK) ^ _UINT32_MASK for b in range(256)], "u4"
)


def split_terms(texts: pa.Array) -> Spans:
    """Tokenize texts into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    data, text_offsets = to_newline_terminated_bytes(pc.ascii_lower(texts))
    is_term_byte = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data > 127)
    )
    starts, ends = (
        np.flatnonzero(np.diff(is_term_byte, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Spans(data, starts, ends, np.searchsorted(starts, text_offsets))


def ngram_checksums(
    words: Spans, max_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams' CRC-32 checksums and per-text offsets, for n from 1 to ``max_words``.

    An n-gram is hashed as its words joined by a space, but that string is never built. Each
    checksum is computed incrementally from that of the n-gram's first n - 1 words.
    """
    word_positions = concat_ranges(0, words.counts())
    update_crc = _CrcUpdater(words)
    registers = np.full(len(word_positions), _UINT32_MASK, np.uint32)
    for prefix_len in range(max_words):
        registers = update_crc(registers)
        yield ~registers[word_positions >= prefix_len], sizes_to_offsets(
            (words.counts() - prefix_len).clip(0)
        )
        registers = np.roll(_step(registers, SPACE), 1)


class _CrcUpdater:
    """Updates one CRC register per word with that word's bytes, one byte position at a time."""

    def __init__(self, words: Spans):
        lengths = words.ends - words.starts
        self._words = words
        self._long = np.flatnonzero(lengths > _MAX_VECTOR_BYTES)
        lengths[self._long] = 0
        self._order = np.argsort(lengths.astype(np.uint8), kind="stable")
        starts = words.starts[self._order]
        finished_counts = np.bincount(lengths).cumsum()[:-1]
        self._columns = [
            words.data[pos:].take(starts[n_done:])
            for pos, n_done in enumerate(finished_counts)
        ]

    def __call__(self, registers: np.ndarray) -> np.ndarray:
        sorted_registers = registers[self._order]
        for column in self._columns:
            active = sorted_registers[len(registers) - len(column) :]
            active[:] = _step(active, column)
        updated = np.empty_like(registers)
        updated[self._order] = sorted_registers
        data, starts, ends, _ = self._words
        for word_idx in self._long:
            checksum = zlib.crc32(
                data[starts[word_idx] : ends[word_idx]], int(~registers[word_idx])
            )
            updated[word_idx] = checksum ^ _UINT32_MASK
        return updated


def _step(registers: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    return _CRC32_TABLE.take(registers.astype(np.uint8) ^ byte) ^ registers >> 8
