"""Quality rules learned as boosted trees over document statistics.

Two fixed rules reject texts that are too short or too repetitive, and the trees classify the rest.
Monotonic constraints ensure that, all else being equal, more symbols or repetition never raise the
quality score.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from riskgauge.llm.arrays import concat_ranges, reduce_lists, sigmoid
from riskgauge.llm.batches import (
    list_array_to_matrix,
    matrix_to_list_array,
    with_computed_columns,
)
from riskgauge.llm.bounded import labelled_sample
from riskgauge.llm.monotone_trees import Forest, ForestSettings, fit_forest
from riskgauge.llm.words import (
    Spans,
    byte_histogram,
    hash_shingles,
    split_lines,
    split_words,
    salt_hashes_by_text,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Each feature is a ratio of counts, given as (numerator, denominator, monotonic constraint).
# The constraint on quality is 1 for non-decreasing, -1 for non-increasing and 0 for none.
FEATURES = {
    "word_length": ("word_chars", "n_words", 0),
    "line_length": ("n_words", "n_lines", 0),
    "symbol_share": ("n_symbols", "word_chars", -1),
    "capital_share": ("n_capitals", "word_chars", 0),
    "digit_share": ("n_digits", "word_chars", 0),
    "exclamation_share": ("n_exclamations", "n_words", -1),
    "short_word_share": ("n_short_words", "n_words", 0),
    "distinct_word_share": ("n_distinct_words", "n_words", 1),
    "dup_line_share": ("n_dup_lines", "n_lines", -1),
    "repeat_share": ("n_repeat_words", "n_words", -1),
}
REPORTED_STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_COUNTED_BYTES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": range(ord("A"), ord("Z") + 1),
    "n_digits": b"0123456789",
    "n_exclamations": b"!?",
    # Every byte that starts a UTF-8 code point, excluding ASCII whitespace.
    "word_chars": sorted(
        set(range(256)) - set(b" \t\n\v\f\r") - set(range(0x80, 0xC0))
    ),
}
_SHORT_WORD_BYTES = 3


def fit_rules(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 10_000,
    settings: ForestSettings = ForestSettings(),
) -> Forest:
    """Fit the trees on the statistics of at most ``max_rows`` labelled documents; 1 means good.

    Null labels are ignored. With no labelled documents, the trees accept every document.
    """

    def featurize(batches: Iterator[pa.Array]) -> Iterator[list]:
        return (
            [matrix_to_list_array(build_feature_matrix(statistics(texts)))]
            for texts in batches
        )

    sample = labelled_sample(documents, labels, label_col, max_rows)
    featurized = with_computed_columns(
        sample, "text", featurize, "features array<double>"
    )
    table = featurized.drop("text").toArrow().sort_by("doc_id")
    constraints = np.array([constraint for _, _, constraint in FEATURES.values()])
    features = list_array_to_matrix(table["features"], len(FEATURES))
    return fit_forest(features, table["label"].to_numpy(), constraints, settings)


def apply_rules(
    documents: DataFrame, forest: Forest, text_col: str = "text"
) -> DataFrame:
    """Add the ``REPORTED_STATS`` columns, ``base_failed``, ``kept`` and the predicted ``quality``.

    ``base_failed`` is true if a fixed rule rejects the document. ``kept`` is true if it passes the
    fixed rules and its quality is at least 0.5. Rows are scored independently, including
    duplicates. Null or empty text has no words and fails. Output columns overwrite input columns of
    the same name. Texts are measured without truncation, and empty input produces empty output.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for counts in map(statistics, batches):
            n_words = counts["n_words"]
            n_repeat_words = counts["n_repeat_words"]
            failed = (n_words < MIN_WORDS) | (
                100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
            )
            margins = forest.margins(build_feature_matrix(counts))
            yield [
                *map(counts.get, REPORTED_STATS),
                failed,
                ~failed & (margins >= 0),
                sigmoid(margins),
            ]

    stats_schema = ", ".join(f"{name} bigint" for name in REPORTED_STATS)
    schema = f"{stats_schema}, base_failed boolean, kept boolean, quality double"
    return with_computed_columns(documents, text_col, score_batches, schema)


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute per-text counts, keyed by statistic name.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words inside five-word windows that occur more than once, including the first occurrence.
    """
    words = split_words(texts)
    lines = split_lines(texts)
    hashes = words.hashes()
    histogram = byte_histogram(texts)
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate_line = has_words & _flag_duplicates(
        lines.hashes(), lines.counts(), keep="first"
    )
    is_short_word = words.ends - words.starts <= _SHORT_WORD_BYTES
    is_first_occurrence = ~_flag_duplicates(hashes, words.counts(), keep="first")
    return {
        "n_words": words.counts(),
        "n_short_words": reduce_lists(np.add, is_short_word, words.offsets),
        "n_distinct_words": reduce_lists(np.add, is_first_occurrence, words.offsets),
        "n_repeat_words": reduce_lists(
            np.add, _in_repeated_window(words, hashes), words.offsets
        ),
        "n_lines": reduce_lists(np.add, has_words, lines.offsets),
        "n_dup_lines": reduce_lists(np.add, is_duplicate_line, lines.offsets),
        **{
            name: histogram[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _COUNTED_BYTES.items()
        },
    }


def build_feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry in ``FEATURES``."""
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator, _ in FEATURES.values()
    ]
    return np.column_stack(ratios)


def _in_repeated_window(words: Spans, hashes: np.ndarray) -> np.ndarray:
    window_hashes, sizes = hash_shingles(hashes, words.counts(), REPEAT_WINDOW)
    repeat_starts = concat_ranges(words.offsets[:-1], sizes)[
        _flag_duplicates(window_hashes, sizes, keep=False)
    ]
    is_covered = np.zeros(len(hashes), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[repeat_starts + shift] = True
    return is_covered


def _flag_duplicates(
    hashes: np.ndarray, sizes: np.ndarray, keep: str | bool
) -> np.ndarray:
    """Flag duplicate hashes within each text; ``keep="first"`` skips the first occurrence."""
    return pd.Series(salt_hashes_by_text(hashes, sizes)).duplicated(keep).to_numpy()
