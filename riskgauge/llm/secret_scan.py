"""Detect and mask passwords, keys and access tokens in text.

Three regex rules detect the most obvious secrets. A conditional random field
(:mod:`riskgauge.llm.chain_crf`) assigns every token a BIO (begin, inside, outside) tag to catch
secrets that the rules miss: unfamiliar names and formats, passwords with punctuation, credentials
in URLs and private keys. Both run during the scan, with no shuffle.
Tags cover whole tokens, so a secret attached to an option, as in ``-pVALUE``, may be missed.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskgauge.llm.arrays import sizes_to_offsets, concat_ranges, reduce_lists
from riskgauge.llm.batches import with_computed_columns
from riskgauge.llm.bounded import collect_texts, sample_texts
from riskgauge.llm.chain_crf import BEGIN, INSIDE, OUTSIDE, LinearChainCRF, fit_crf
from riskgauge.llm.secret_examples import Example, drawn_examples
from riskgauge.llm.secret_features import Tokens, token_features, tokenize
from riskgauge.runtime import map_concurrently, temporary_table


class Rule(NamedTuple):
    """A regex whose last capture group is a secret if it has at least ``min_length`` characters."""

    pattern: str
    min_length: int


RULES = {
    "assign": Rule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": Rule("(AKIA[A-Z0-9]+)", 16),
    "hex": Rule("([0-9a-f]{32,})", 32),
}
TAGGED_KIND = "tagged"
SECRET_KINDS = (*RULES, TAGGED_KIND)

_SECRET_STRUCT = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
# Training texts are split into sequences of about this many tokens.
_CHAIN_TOKENS = 12
# Sequences containing only plain words are very similar, so they are downsampled by this factor.
_NEGATIVE_DOWNSAMPLE_FACTOR = 16
# A word joins the vocabulary if it occurs at least _MIN_SIGHTINGS times within _CONTEXT_TOKENS
# tokens of a secret or non-plain token.
_MIN_SIGHTINGS, _CONTEXT_TOKENS = 8, 4


@dataclass(frozen=True)
class TaggerSettings:
    """Training settings for the secret tagger.

    ``max_rows`` and ``max_bytes`` limit each of the two samples: texts with and without rule
    matches. ``drawn_examples`` is the number of synthetic examples added to the training set.
    """

    max_rows: int = 1_000
    max_bytes: int = 2**20
    drawn_examples: int = 4_000
    ridge: float = 0.3
    max_steps: int = 70
    seed: int = 0


class Secret(NamedTuple):
    """A detected secret: one of ``SECRET_KINDS`` and a ``[start, end)`` span in code points."""

    kind: str
    start: int
    end: int


class SecretTagger(NamedTuple):
    """A fitted CRF and its vocabulary: the hashes of the words that have their own weights."""

    vocabulary: np.ndarray
    model: LinearChainCRF

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, Secret]]:
        """Yield ``(text index, secret)`` for each span tagged as a secret."""
        tokens = tokenize(texts)
        offsets = tokens.spans.offsets
        tags = self.model.decode(token_features(tokens, self.vocabulary)[0], offsets)
        if not tags.any():
            return
        continues_span = np.append(
            (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE), False
        )
        continues_span[offsets] = False
        first_tokens = np.flatnonzero((tags != OUTSIDE) & ~continues_span[:-1])
        last_tokens = np.flatnonzero((tags != OUTSIDE) & ~continues_span[1:])
        rows = np.searchsorted(offsets, first_tokens, "right") - 1
        char_offsets = _byte_to_char_offsets(
            tokens, [tokens.spans.starts[first_tokens], tokens.spans.ends[last_tokens]]
        )
        for row, start, end in zip(
            rows.tolist(), *(char_offsets - _text_start_offsets(texts)[rows]).tolist()
        ):
            yield row, Secret(TAGGED_KIND, start, end)


def fit_tagger(
    documents: DataFrame,
    reviewed: Sequence[Example] = (),
    settings: TaggerSettings = TaggerSettings(),
) -> SecretTagger:
    """Fit a tagger on two size-limited, rule-labelled document samples plus synthetic examples.

    ``reviewed`` adds manually labelled examples. Rows with a null text or id are not sampled. If
    the table is empty, the tagger is trained on the synthetic and reviewed examples alone.
    """

    def flag_rule_matches(batches: Iterator[pa.Array]) -> Iterator[list]:
        return (
            [pa.array(map(bool, find_rule_matches(texts)), pa.bool_())]
            for texts in batches
        )

    flagged_df = with_computed_columns(
        documents.select("doc_id", "text"), "text", flag_rule_matches, "matches boolean"
    )
    with temporary_table(flagged_df.drop("text"), "rule-matches") as flags_df:

        def collect_sample(has_match: bool) -> pa.Array:
            ids_df = flags_df.filter(flags_df.matches == has_match).select("doc_id")
            sampled_texts = sample_texts(documents, ids_df, settings.max_rows)
            return collect_texts(sampled_texts, settings.max_bytes)

        samples = map_concurrently(
            documents.sparkSession, collect_sample, (False, True)
        )
    return fit_tagger_in_memory(pa.concat_arrays(samples), reviewed, settings)


def fit_tagger_in_memory(
    sample: pa.Array,
    reviewed: Sequence[Example] = (),
    settings: TaggerSettings = TaggerSettings(),
) -> SecretTagger:
    """Fit a tagger as in :func:`fit_tagger`, using a sample that is already in memory."""
    rule_labelled = [
        Example(text, _merge_overlapping_spans(secrets))
        for text, secrets in zip(sample.to_pylist(), find_rule_matches(sample))
    ]
    words = [
        word for text, secrets in rule_labelled if not secrets for word in text.split()
    ]
    short_words = [word for word in words if len(word) <= 24]
    synthetic = drawn_examples(short_words, settings.drawn_examples, settings.seed)
    examples = [*rule_labelled, *reviewed, *synthetic]
    texts = pa.array([example.text for example in examples], pa.large_string())
    tokens = tokenize(texts)
    tags = _build_token_tags(examples, texts, tokens)
    is_candidate = (tags != OUTSIDE) | ~tokens.is_plain()

    nearby_candidates = np.convolve(is_candidate, np.ones(2 * _CONTEXT_TOKENS + 1))[
        _CONTEXT_TOKENS:
    ][: len(tags)]
    context_hashes = tokens.hashes[(nearby_candidates > 0) & tokens.is_plain()]
    hashes, counts = np.unique(context_hashes, return_counts=True)
    vocabulary = hashes[counts >= _MIN_SIGHTINGS]
    features, n_features = token_features(tokens, vocabulary)
    train_indices, sequence_offsets = _build_training_sequences(
        tokens.spans.offsets, tags, is_candidate
    )
    fit_args = n_features, settings.ridge, settings.max_steps
    return SecretTagger(
        vocabulary,
        fit_crf(
            features[:, train_indices], tags[train_indices], sequence_offsets, *fit_args
        ),
    )


def scan_secrets(
    documents: DataFrame,
    tagger: SecretTagger,
    text_col: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` array of ``kind``, ``start`` and ``end``, sorted by start and then kind.

    Each row is scanned independently and in full, including long and duplicate rows. Rule matches
    may overlap; a tagged span is omitted if it lies inside a rule match. A null or empty text gets
    an empty array, an empty table stays empty, and an existing ``secrets`` column is replaced. For
    an assignment, the span covers the value; with ``whole_matches`` it starts at the key name.
    """

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            yield [
                pa.array(
                    detect_secrets(texts, tagger, whole_matches),
                    pa.list_(_SECRET_STRUCT),
                )
            ]

    schema = "secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return with_computed_columns(documents, text_col, scan_batches, schema)


def mask_secrets(
    documents: DataFrame,
    tagger: SecretTagger,
    mask: str = "<SECRET>",
    text_col: str = "text",
) -> DataFrame:
    """Add ``masked_text``, with each merged secret span replaced by ``mask``, and ``n_masked``.

    A null text stays null. Otherwise this behaves like :func:`scan_secrets`.
    """

    def mask_text(text: str | None, spans: list[tuple[int, int]]) -> str | None:
        boundaries = [0, *(offset for span in spans for offset in span), None]
        return text and mask.join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    def mask_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            spans_by_row = [
                _merge_overlapping_spans(secrets)
                for secrets in detect_secrets(texts, tagger)
            ]
            masked_texts = pa.array(
                map(mask_text, texts.to_pylist(), spans_by_row), pa.string()
            )
            yield [masked_texts, pa.array(map(len, spans_by_row), pa.int64())]

    return with_computed_columns(
        documents, text_col, mask_batches, "masked_text string, n_masked bigint"
    )


def detect_secrets(
    texts: pa.Array, tagger: SecretTagger, whole_matches: bool = False
) -> list[list[Secret]]:
    """Return the secrets in each text of a batch, as described in :func:`scan_secrets`."""
    secrets_by_row = find_rule_matches(texts, whole_matches)
    for row, secret in tagger.spans(texts):
        secrets_by_row[row].append(secret)
    return [
        _sort_secrets(secrets) if secrets else secrets for secrets in secrets_by_row
    ]


def find_rule_matches(
    texts: pa.Array, whole_matches: bool = False
) -> list[list[Secret]]:
    """Return the secrets in each text, using each rule's leftmost non-overlapping matches."""
    secrets_by_row = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in RULES.items():
        regex = re.compile(pattern, re.ASCII)
        span_group = 0 if whole_matches else regex.groups
        # Prefilter with Arrow's regex engine, which skips the many non-matching texts much faster.
        has_match = pc.match_substring_regex(texts, pattern).fill_null(False)
        for row in np.flatnonzero(has_match).tolist():
            for match in regex.finditer(texts[row].as_py()):
                if len(match[regex.groups]) >= min_length:
                    secrets_by_row[row].append(Secret(kind, *match.span(span_group)))
    return secrets_by_row


def _sort_secrets(secrets: list[Secret]) -> list[Secret]:
    result, max_end = [], 0
    for secret in sorted(
        secrets, key=lambda secret: (secret.start, SECRET_KINDS.index(secret.kind))
    ):
        if secret.kind != TAGGED_KIND or secret.end > max_end:
            result.append(secret)
            max_end = max(max_end, secret.end)
    return result


def _merge_overlapping_spans(secrets: list[Secret]) -> list[tuple[int, int]]:
    """Return the (start, end) spans of the secrets, merging any that overlap."""
    merged = []
    for _, start, end in sorted(secrets, key=lambda secret: secret.start):
        if merged and start < merged[-1][1]:
            start, previous_end = merged.pop()
            end = max(end, previous_end)
        merged.append((start, end))
    return merged


def _text_start_offsets(texts: pa.Array) -> np.ndarray:
    """Return the code point offset of each text in the newline-delimited concatenation."""
    return sizes_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy() + 1)


def _byte_to_char_offsets(
    tokens: Tokens, byte_offsets: Sequence[np.ndarray]
) -> np.ndarray:
    continuation_bytes = np.flatnonzero(tokens.spans.data >> 6 == 2)
    return np.asarray(byte_offsets) - np.searchsorted(continuation_bytes, byte_offsets)


def _build_token_tags(
    examples: Sequence[Example], texts: pa.Array, tokens: Tokens
) -> np.ndarray:
    """Return each token's BIO tag. A token that partly overlaps a secret counts as part of it."""
    starts, ends = _byte_to_char_offsets(
        tokens, [tokens.spans.starts, tokens.spans.ends]
    )
    tags = np.full(len(starts), OUTSIDE, np.int8)
    for example, text_offset in zip(examples, _text_start_offsets(texts)):
        for start, end in example.secrets:
            first_token = np.searchsorted(ends, text_offset + start, "right")
            span_tags = tags[first_token : np.searchsorted(starts, text_offset + end)]
            span_tags[:], span_tags[:1] = INSIDE, BEGIN
    return tags


def _build_training_sequences(
    text_offsets: np.ndarray, tags: np.ndarray, is_candidate: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the training token indices and sequence offsets. Secrets are never split."""
    split_points = np.arange(0, len(tags), _CHAIN_TOKENS)
    sequence_offsets = np.union1d(
        text_offsets,
        split_points[
            (tags[split_points] == OUTSIDE) & (tags[split_points - 1] == OUTSIDE)
        ],
    )
    is_sampled = np.arange(len(sequence_offsets) - 1) % _NEGATIVE_DOWNSAMPLE_FACTOR == 0
    is_selected = is_sampled | (
        reduce_lists(np.add, is_candidate, sequence_offsets) > 0
    )
    lengths = np.diff(sequence_offsets)[is_selected]
    return concat_ranges(sequence_offsets[:-1][is_selected], lengths), sizes_to_offsets(
        lengths
    )
