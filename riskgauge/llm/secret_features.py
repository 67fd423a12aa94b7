"""Tokenization and feature extraction for the secret tagger.

A token is a sequence of letters and digits, or a single punctuation character. A *run* is a
sequence of adjacent tokens that could form one key: letters, digits and the characters ``+/_.-``.
Each feature template assigns every token one feature id, based on the token's shape, its
neighbours, or the file that contains it.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from riskgauge.llm.arrays import reduce_lists
from riskgauge.llm.words import NEWLINE, Spans, to_newline_terminated_bytes

# Bit flags for byte classes. Non-ASCII bytes are treated as caseless letters.
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_WIDE = 8
_NOT_HEX = 16
_ALPHANUMERIC = _LOWER | _UPPER | _DIGIT | _WIDE
_JOINING, _CODE_MARK, _MARK = 32, 64, 128

# Bin edges for the numeric features.
_LENGTH_BINS = (2, 3, 4, 6, 8, 11, 16, 20, 28, 40)
_TRANSITION_RATE_BINS = (0.01, 0.15, 0.25, 0.4)
_CODE_RATIO_BINS = (0.02, 0.1)
_DIGIT_RATIO_BINS = (0.05, 0.25)

_N_SHAPES = 32 * (len(_LENGTH_BINS) + 1)
_N_TRANSITION_BUCKETS = (len(_LENGTH_BINS) + 1) * (len(_TRANSITION_RATE_BINS) + 1)
_N_FILE_KINDS = 2 * (len(_CODE_RATIO_BINS) + 1) * (len(_DIGIT_RATIO_BINS) + 1)
_GAPS = _TOUCHING, _SPACED, _NEW_LINE = range(3)
# Reserved word ids: padding, a plain out-of-vocabulary word, and any other out-of-vocabulary word.
_NO_WORD, _PLAIN_WORD, _ODD_WORD, _FIRST_KNOWN = range(4)


def _build_byte_classes() -> np.ndarray:
    classes = np.full(256, _MARK, np.uint8)
    classes[128:] = _WIDE | _NOT_HEX
    for characters, flags in {
        string.ascii_lowercase: _LOWER | _NOT_HEX,
        string.ascii_uppercase: _UPPER | _NOT_HEX,
        "abcdef": _LOWER,
        "ABCDEF": _UPPER,
        string.digits: _DIGIT,
        string.whitespace: 0,
        "+/_.-": _MARK | _JOINING,
        '=:;{}"': _MARK | _CODE_MARK,
    }.items():
        classes[list(characters.encode())] = flags
    return classes


_BYTE_CLASSES = _build_byte_classes()
_LENGTH_BUCKETS = np.searchsorted(
    _LENGTH_BINS, np.arange(_LENGTH_BINS[-1] + 1), "right"
).astype(np.int32)


class Tokens(NamedTuple):
    """A tokenized batch of texts.

    Attributes:
        spans: Token spans over the lowercased bytes.
        hashes: Hash of each lowercased token.
        classes: Bitwise OR of the byte classes in each token.
        changes: Number of character class transitions within each token.
        gaps: Type of whitespace before each token.
        key_files: Whether each text contains ``PRIVATE KEY``.
    """

    spans: Spans
    hashes: np.ndarray
    classes: np.ndarray
    changes: np.ndarray
    gaps: np.ndarray
    key_files: np.ndarray

    def is_plain(self) -> np.ndarray:
        """Return whether each token is punctuation or a word with no digits or mixed case."""
        return (self.classes & _DIGIT == 0) & (self.changes == 0)


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into tokens, excluding whitespace."""
    data, text_offsets = to_newline_terminated_bytes(texts)
    classes = _BYTE_CLASSES.take(data)
    alnum_classes = classes & _ALPHANUMERIC
    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = (alnum_classes[1:] > 0) & (alnum_classes[:-1] > 0)
    starts = np.flatnonzero((classes > 0) & ~continues_token[:-1])
    ends = np.flatnonzero((classes > 0) & ~continues_token[1:]) + 1

    # Initial capitals and non-ASCII letters do not count as transitions.
    transitions = np.flatnonzero(
        continues_token[1:-1] & (alnum_classes[1:] != alnum_classes[:-1])
    )
    class_pairs = alnum_classes[transitions] | alnum_classes[transitions + 1]
    is_initial_cap = (
        ~continues_token[transitions]
        & (alnum_classes[transitions] == _UPPER)
        & (class_pairs == _UPPER | _LOWER)
    )
    transitions = transitions[~is_initial_cap & (class_pairs & _WIDE == 0)]
    transition_counts = np.bincount(
        np.searchsorted(starts, transitions, "right") - 1, minlength=len(starts)
    )

    gaps = np.append(starts != np.roll(ends, 1), False).astype(np.int32)
    gaps[np.searchsorted(starts, np.append(0, np.flatnonzero(data == NEWLINE)))] = (
        _NEW_LINE
    )
    lowercased = data | (classes & _UPPER) << 4
    spans = Spans(lowercased, starts, ends, np.searchsorted(starts, text_offsets))
    return Tokens(
        spans=spans,
        hashes=spans.hashes(),
        classes=reduce_lists(np.bitwise_or, classes, np.append(starts, len(data))),
        changes=transition_counts,
        gaps=gaps,
        key_files=np.asarray(
            pc.match_substring_regex(texts, "PRIVATE KEY").fill_null(False)
        ),
    )


def token_features(tokens: Tokens, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """Return a (template, token) matrix of feature ids and the size of the feature space.

    ``vocabulary`` holds the hashes of the words and punctuation that have their own weights.
    """
    templates = list(_iter_feature_templates(tokens, vocabulary))
    features = np.empty((len(templates), len(tokens.hashes)), np.int32)
    n_features = 0
    for row, (values, cardinality) in zip(features, templates):
        np.add(values, n_features, out=row)
        n_features += cardinality
    return features, n_features


def _iter_feature_templates(
    tokens: Tokens, vocabulary: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the per-token values and the cardinality of each feature template."""
    offsets = tokens.spans.offsets
    lengths = tokens.spans.ends - tokens.spans.starts
    shapes = _shapes(tokens.classes, lengths)
    transition_buckets = _bucketize_transitions(tokens.changes, lengths)
    spacing = tokens.gaps[:-1] * len(_GAPS) + tokens.gaps[1:]
    yield shapes, _N_SHAPES
    yield transition_buckets, _N_TRANSITION_BUCKETS
    yield spacing, len(_GAPS) ** 2

    is_joinable = tokens.classes & (_ALPHANUMERIC | _JOINING) > 0
    is_run_start = ~(
        is_joinable & np.roll(is_joinable, 1) & (tokens.gaps[:-1] == _TOUCHING)
    )
    run_offsets = np.append(np.flatnonzero(is_run_start), len(is_joinable))
    run_ids = is_run_start.cumsum() - 1
    run_lengths = (
        tokens.spans.ends[run_offsets[1:] - 1] - tokens.spans.starts[run_offsets[:-1]]
    )
    run_transitions = np.diff(np.append(0, tokens.changes.cumsum())[run_offsets])
    run_shapes = _shapes(
        reduce_lists(np.bitwise_or, tokens.classes, run_offsets), run_lengths
    )[run_ids]
    run_buckets = _bucketize_transitions(run_transitions, run_lengths)[run_ids]
    yield run_shapes, _N_SHAPES
    yield run_buckets * 2 + is_run_start, _N_TRANSITION_BUCKETS * 2
    yield _shift_within_text(run_buckets, 1, offsets) * len(_GAPS) + tokens.gaps[
        :-1
    ], _N_TRANSITION_BUCKETS * len(_GAPS)
    yield _shift_within_text(run_buckets, -1, offsets) * len(_GAPS) + tokens.gaps[
        1:
    ], _N_TRANSITION_BUCKETS * len(_GAPS)

    vocab_indices = pd.Index(vocabulary).get_indexer(tokens.hashes).astype(np.int32)
    word_ids = np.where(
        vocab_indices >= 0,
        vocab_indices + _FIRST_KNOWN,
        _ODD_WORD - tokens.is_plain().view(np.int8),
    )
    n_word_ids = _FIRST_KNOWN + len(vocabulary)
    yield word_ids * len(_GAPS) ** 2 + spacing, n_word_ids * len(_GAPS) ** 2
    yield word_ids[run_offsets[:-1]][run_ids] * 2 + is_run_start, n_word_ids * 2
    for distance in (0, 1, 2, -1):
        yield _shift_within_text(word_ids, distance, offsets), n_word_ids
    # Punctuation before the next key name, as in "a=1&b=2", ends a value. Elsewhere it may be
    # part of the value.
    is_equals_sign = tokens.spans.data[tokens.spans.starts] == ord("=")
    is_key_name = _shift_within_text(is_equals_sign, -1, offsets)[run_offsets[1:] - 1][
        run_ids
    ]
    yield word_ids * 4 + is_key_name * 2 + _shift_within_text(
        is_key_name, -1, offsets
    ), n_word_ids * 4
    # The two words preceding a token's run, skipping any punctuation.
    is_word = tokens.classes & _ALPHANUMERIC > 0
    cumulative_words = np.append(0, is_word.cumsum())
    words_before_run = cumulative_words[run_offsets[:-1]][run_ids]
    words_before_in_text = words_before_run - np.repeat(
        cumulative_words[offsets[:-1]], np.diff(offsets)
    )
    for distance in (1, 2):
        padded_word_ids = np.append(
            np.full(distance, _NO_WORD, np.int32), word_ids[is_word]
        )
        yield padded_word_ids[words_before_run] * (
            words_before_in_text >= distance
        ), n_word_ids

    file_kinds = np.repeat(_classify_file_kinds(tokens), np.diff(offsets))
    yield file_kinds * _N_TRANSITION_BUCKETS + run_buckets, _N_FILE_KINDS * _N_TRANSITION_BUCKETS


def _shapes(classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode each span's character classes and length bucket as one shape id."""
    return _LENGTH_BUCKETS.take(lengths, mode="clip") * 32 + (classes & 31)


def _bucketize_transitions(
    transition_counts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Bucket each span by its length and its rate of case and digit transitions."""
    buckets = _LENGTH_BUCKETS.take(lengths, mode="clip") * (
        len(_TRANSITION_RATE_BINS) + 1
    )
    mixed_indices = np.flatnonzero(transition_counts)
    buckets[mixed_indices] += np.searchsorted(
        _TRANSITION_RATE_BINS, transition_counts[mixed_indices] / lengths[mixed_indices]
    )
    return buckets


def _classify_file_kinds(tokens: Tokens) -> np.ndarray:
    """Classify each text by its code punctuation ratio, digit ratio and private key marker."""

    def bucketize_ratio(flags: int, bin_edges: tuple[float, ...]) -> np.ndarray:
        match_counts = reduce_lists(
            np.add, tokens.classes & flags > 0, tokens.spans.offsets
        )
        return np.searchsorted(
            bin_edges, match_counts / np.maximum(tokens.spans.counts(), 1)
        )

    code_bins = bucketize_ratio(_CODE_MARK, _CODE_RATIO_BINS)
    digit_bins = bucketize_ratio(_DIGIT, _DIGIT_RATIO_BINS)
    return (
        (code_bins * (len(_DIGIT_RATIO_BINS) + 1) + digit_bins) * 2 + tokens.key_files
    ).astype(np.int32)


def _shift_within_text(
    values: np.ndarray, distance: int, offsets: np.ndarray
) -> np.ndarray:
    """Lag values by ``distance`` tokens (lead if negative), padding with 0 at text boundaries."""
    shifted = np.roll(values, distance)
    pad_indices = (
        offsets[:, None] + np.arange(min(distance, 0), max(distance, 0))
    ).ravel()
    shifted[pad_indices[(pad_indices >= 0) & (pad_indices < len(values))]] = 0
    return shifted
