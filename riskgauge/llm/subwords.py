"""Encode words as subword ids using the ranks file of a byte-level BPE tokenizer."""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from riskgauge.llm.arrays import sizes_to_offsets
from riskgauge.llm.word_table import WordTokenCache
from riskgauge.llm.words import to_utf8_bytes

# Split into runs of letters, digits and other characters. Only a word's first run has a space.
_PRETOKENIZE_PATTERN = r" ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"


def load_ranks(path: str | Path) -> list[bytes]:
    """Load token bytes, indexed by id, from a ``.tiktoken`` file of base64 tokens and ranks."""
    lines = sorted(
        map(bytes.split, Path(path).read_bytes().splitlines()), key=lambda x: int(x[1])
    )
    return [base64.b64decode(token) for token, _ in lines]


def build_subword_table(vocabulary: list[bytes]) -> WordTokenCache:
    """Build a token cache that encodes each word with a leading space."""
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    encoding = tiktoken.Encoding(
        "words", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_lengths = np.array([len(token) for token in vocabulary])

    def encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_utf8_bytes(pc.binary_replace_slice(words, 0, 0, " "))
        ids = np.array(
            encoding.encode_to_numpy(data.tobytes().decode(), disallowed_special=())
        )
        return ids, np.diff(
            np.searchsorted(sizes_to_offsets(token_lengths[ids]), offsets)
        )

    return WordTokenCache(encode_words)
