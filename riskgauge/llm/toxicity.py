"""Toxicity scoring with a subsequence string-kernel support vector machine (SVM).

Each sentence is split into overlapping windows: single words, and short word n-grams with spaces
and punctuation removed. A sentence takes the score of its most toxic window, which catches phrases
as well as insults obfuscated with spaces, punctuation or inserted letters. The SVM is trained on
labelled sentences as a multiple-instance problem (Andrews et al., 2002): no window of a clean
sentence may reach the margin, and one window of a toxic sentence, its witness, must. A logistic
model then pools the margins of all sentences in a text into a probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgauge.llm.arrays import (
    argmax_lists,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
    sigmoid,
)
from riskgauge.llm.batches import iter_slices, with_computed_columns
from riskgauge.llm.bounded import collect_texts, sample_texts
from riskgauge.llm.logistic import fit_logistic
from riskgauge.llm.string_kernel import KernelSvm, Spellings, fit_svm
from riskgauge.llm.toxic_sentences import (
    TokenizedSentences,
    find_cue_bigrams,
    compute_cue_strengths,
    read_sentences,
)
from riskgauge.llm.words import distinct
from riskgauge.runtime import map_concurrently

# Windows with a margin at or below this threshold contribute nothing to the toxicity score.
CLEAN_MARGIN = -0.5
PARAGRAPH_WORDS, PASSAGE_WORDS = 60, 400

# Clean windows with a margin above this threshold are candidates for hard negative mining.
_NEAR_MARGIN = -0.95
_LETTERS_PER_PLACE = 3


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. ``max_rows`` and ``max_bytes`` limit the sample size per class.

    Each of the ``passes`` adds the ``windows_per_pass`` highest-scoring clean windows as negatives.
    The ``disguised`` most frequent witnesses are also augmented with inserted letters and used to
    train the n-gram classifier, which matches them across spaces.
    """

    max_rows: int = 2_000
    max_bytes: int = 5 * 2**20
    landmarks: int = 512
    passes: int = 5
    windows_per_pass: int = 400
    disguised: int = 48
    cost: float = 20.0


class ToxicityModel(NamedTuple):
    """The single-word and n-gram SVMs, and the logistic weights that pool sentence scores.

    Concatenated clean words resemble insults far more often than single words do. The n-gram SVM
    is therefore trained only on the most frequent witnesses, with a tighter decision boundary.
    """

    machines: Sequence[KernelSvm]
    pooling: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit the model on a bounded sample of labelled sentences or longer texts; label 1 is toxic.

    Null labels and texts are ignored. Without toxic examples, the model predicts every text clean.
    """

    def collect_class_texts(label_value: int) -> pa.Array:
        doc_ids = labels.filter(F.col(label).cast("int") == label_value).select(
            "doc_id"
        )
        return collect_texts(
            sample_texts(documents, doc_ids, settings.max_rows), settings.max_bytes
        )

    return fit_toxicity_in_memory(
        *map_concurrently(documents.sparkSession, collect_class_texts, (0, 1)), settings
    )


def fit_toxicity_in_memory(
    clean: pa.Array, toxic: pa.Array, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the model on in-memory arrays of clean and toxic texts."""
    # Prepend an empty text so that there is always at least one clean example.
    clean = pa.concat_arrays([pa.array([""], clean.type), clean])
    texts = pa.concat_arrays([clean, toxic])
    sample = read_sentences(texts)
    original_rows, (witnesses, witness_counts, cue_hashes) = (
        sample.originals(),
        _extract_positive_examples(sample, len(clean)),
    )
    word_counts = np.bincount(
        sample.words[: sample.texts[len(clean)]], minlength=sample.spellings.size
    )
    word_counts[np.isin(sample.spellings.hashes(), cue_hashes)] = 0
    clean_words = sample.spellings.take(
        np.argsort(-word_counts, kind="stable")[: np.count_nonzero(word_counts)]
    )
    clean_ngrams = [
        read_sentences(clean[batch]).windows().spellings for batch in iter_slices(clean)
    ]
    common_words = clean_words.take(slice(settings.windows_per_pass))
    top_k = slice(settings.disguised)
    svms = (
        _fit_window_classifier(
            witnesses, witness_counts, common_words, [clean_words], cue_hashes, settings
        ),
        _fit_window_classifier(
            witnesses.take(top_k),
            witness_counts[top_k],
            common_words,
            clean_ngrams,
            cue_hashes,
            settings,
        ),
    )
    scored_batches = _score_windows(
        (texts[batch] for batch in iter_slices(texts)), svms
    )
    train_rows = np.union1d(0, original_rows)
    features = np.vstack([_build_pooling_features(*batch) for batch in scored_batches])[
        train_rows
    ]
    # The labelled toxic texts may all be dense with insults, so add synthetic positives: a single
    # high-confidence insult also makes a paragraph toxic.
    synthetic_features = _pooled(
        *np.ones((3, len(witness_counts[top_k]))), PARAGRAPH_WORDS
    )
    labels = np.append(train_rows >= len(clean), np.ones(len(synthetic_features), bool))
    return ToxicityModel(
        svms, fit_logistic(np.vstack([features, synthetic_features]), labels, ridge=0.1)
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and evidence columns.

    The evidence columns are ``n_toxic_sentences`` and ``worst_word``, the most toxic window of a
    text predicted toxic; ties go to the earliest window, then the shortest. Every window of every
    row is scored, even for long or duplicate rows. Null and empty texts are scored as fully clean,
    an empty input gives an empty result, and existing columns with the output names are replaced.
    """

    def score_batches(parts: Iterator[pa.Array]) -> Iterator[list]:
        for tokenized, worst in _score_windows(parts, model.machines):
            scores = sigmoid(_build_pooling_features(tokenized, worst) @ model.pooling)
            snippets = [None] * len(scores)
            non_empty_rows = np.flatnonzero(np.diff(tokenized.texts))
            for row, start in zip(
                non_empty_rows, argmax_lists(worst.margins, tokenized.texts)
            ):
                snippets[row] = (
                    tokenized.quote(start, worst.lasts[start])
                    if scores[row] >= 0.5
                    else None
                )
            is_toxic = reduce_lists(np.maximum, worst.margins, tokenized.sentences) > 0
            toxic_counts = reduce_lists(
                np.add, is_toxic, np.searchsorted(tokenized.sentences, tokenized.texts)
            )
            yield [
                scores,
                (scores >= 0.5).astype(np.int32),
                toxic_counts,
                pa.array(snippets, pa.string()),
            ]

    schema = "score double, predicted int, n_toxic_sentences bigint, worst_word string"
    return with_computed_columns(documents, text, score_batches, schema)


class _WorstWindows(NamedTuple):
    """The margin and last word index of the most toxic window starting at each word."""

    margins: np.ndarray
    lasts: np.ndarray


def _score_windows(
    parts: Iterator[pa.Array], svms: Sequence[KernelSvm]
) -> Iterator[tuple[TokenizedSentences, _WorstWindows]]:
    """Yield the tokenized sentences of each batch of texts, with their most toxic windows.

    An n-gram is used only if it outscores each of its words, to avoid double-counting an insult.
    """
    score_words, score_ngrams = (
        partial(svm.margins, table=svm.fold(), floor=CLEAN_MARGIN) for svm in svms
    )
    for tokenized in map(read_sentences, parts):
        margins = score_words(tokenized.spellings)[tokenized.words]
        ngrams = tokenized.windows()
        ngram_margins = score_ngrams(ngrams.spellings)
        last_indices = np.arange(len(margins))
        candidates = np.flatnonzero(ngram_margins > CLEAN_MARGIN)
        sizes = ngrams.lasts[candidates] - ngrams.firsts[candidates] + 1
        word_margins = margins[concat_ranges(ngrams.firsts[candidates], sizes)]
        max_word_margins = reduce_lists(
            np.maximum, word_margins, sizes_to_offsets(sizes)
        )
        selected = candidates[ngram_margins[candidates] > max_word_margins]
        starts, counts = np.unique(ngrams.firsts[selected], return_counts=True)
        top_ngrams = selected[
            argmax_lists(ngram_margins[selected], sizes_to_offsets(counts))
        ]
        margins[starts], last_indices[starts] = (
            ngram_margins[top_ngrams],
            ngrams.lasts[top_ngrams],
        )
        yield tokenized, _WorstWindows(margins, last_indices)


def _extract_positive_examples(
    sample: TokenizedSentences, num_clean_texts: int
) -> tuple[Spellings, np.ndarray, np.ndarray]:
    """Return the toxic sentences' witnesses, most frequent first, their counts and all cue hashes."""
    bigrams = find_cue_bigrams(sample, num_clean_texts)
    cue_strengths = compute_cue_strengths(sample, num_clean_texts, bigrams)
    is_phrase = (
        cue_strengths[sample.words[bigrams.firsts]]
        + cue_strengths[sample.words[bigrams.lasts]]
        == 0
    )
    word_ids, sentence_offsets = sample.with_any(cue_strengths > 0, num_clean_texts)
    strongest_cues = sample.spellings.take(
        word_ids[argmax_lists(cue_strengths[word_ids], sentence_offsets)]
    )
    witnesses = Spellings.joined(
        [strongest_cues, bigrams.spellings.take(np.flatnonzero(is_phrase))]
    )
    codes, unique_indices = distinct(witnesses.hashes())
    counts = np.bincount(codes)
    frequency_order = np.argsort(-counts, kind="stable")
    cue_hashes = np.append(
        witnesses.hashes(), sample.spellings.hashes()[cue_strengths > 0]
    )
    return (
        witnesses.take(unique_indices[frequency_order]),
        counts[frequency_order],
        cue_hashes,
    )


def _fit_window_classifier(
    witnesses: Spellings,
    uses: np.ndarray,
    common_words: Spellings,
    clean_batches: Sequence[Spellings],
    cue_hashes: np.ndarray,
    settings: ToxicitySettings,
) -> KernelSvm:
    """Fit an SVM on witnesses versus ``common_words``, then refit with mined hard negatives."""
    svm = KernelSvm(witnesses, np.zeros(witnesses.size), -1.0)
    augmented, source_indices = _augment_with_insertions(
        witnesses.take(slice(settings.disguised))
    )
    positives = Spellings.joined([witnesses, augmented])
    weights = np.sqrt(
        np.append(
            uses, uses[source_indices] / np.bincount(source_indices)[source_indices]
        )
    )
    negatives = hard_negatives = common_words
    for pass_index in range(settings.passes if witnesses.size else 0):
        if pass_index:
            hard_negatives = _mine_hard_negatives(
                clean_batches, svm, cue_hashes, settings.windows_per_pass
            )
        negatives = Spellings.joined([hard_negatives, negatives])
        negatives = negatives.take(distinct(negatives.hashes())[1])
        # Use the most frequent witnesses and the hardest negatives as landmarks.
        landmarks = Spellings.joined(
            [witnesses.take(slice(settings.landmarks // 2)), negatives]
        )
        signs = np.repeat([1.0, -1.0], [positives.size, negatives.size])
        costs = settings.cost * np.append(weights, np.ones(negatives.size))
        examples = Spellings.joined([positives, negatives])
        svm = fit_svm(examples, signs, costs, landmarks.take(slice(settings.landmarks)))
    return svm


def _augment_with_insertions(words: Spellings) -> tuple[Spellings, np.ndarray]:
    """Insert a random letter at each interior position; return the variants and source indices."""
    gap_counts = words.lengths - 1
    source_indices, positions = np.repeat(
        [parent_indices(gap_counts), concat_ranges(1, gap_counts)],
        _LETTERS_PER_PLACE,
        axis=1,
    )
    symbols, starts, lengths = Spellings.joined([words.take(source_indices)])
    letters = np.random.default_rng(0).choice(symbols, len(positions))
    augmented = np.insert(symbols, starts + positions, letters)
    return (
        Spellings(augmented, sizes_to_offsets(lengths + 1)[:-1], lengths + 1),
        source_indices,
    )


def _mine_hard_negatives(
    parts: Sequence[Spellings], svm: KernelSvm, cue_hashes: np.ndarray, count: int
) -> Spellings:
    """Return up to ``count`` distinct windows with the highest margins, excluding cues."""
    table = svm.fold()
    hard_negatives = parts[0].take(slice(0))
    min_margin = _NEAR_MARGIN
    for windows in parts:
        candidates = windows.take(
            np.flatnonzero(svm.margins(windows, table, min_margin) > min_margin)
        )
        candidates = Spellings.joined([hard_negatives, candidates])
        _, unique_indices = distinct(hashes := candidates.hashes())
        candidates = candidates.take(
            unique_indices[~np.isin(hashes[unique_indices], cue_hashes)]
        )
        margins = svm.margins(candidates, table)
        top_k = np.argsort(-margins, kind="stable")[:count]
        hard_negatives = candidates.take(top_k)
        min_margin = margins[top_k[-1]] if len(top_k) == count else min_margin
    return hard_negatives


def _build_pooling_features(
    tokenized: TokenizedSentences, worst: _WorstWindows
) -> np.ndarray:
    """Build per-text features: the maximum, sum and peak density of window scores, and a bias term.

    A window's score rises from 0 to 1 as its margin goes from clean to toxic. The density is
    taken from the most toxic passage, so that surrounding clean text cannot dilute it.
    """
    scores = np.minimum(worst.margins - CLEAN_MARGIN, 1)
    max_score, total = (
        reduce_lists(ufunc, scores, tokenized.texts) for ufunc in (np.maximum, np.add)
    )
    lengths = np.diff(tokenized.texts)
    prefix_sums = np.append(0, scores.cumsum())
    ends = np.arange(len(scores)) + PASSAGE_WORDS
    passage_sums = (
        prefix_sums[np.minimum(ends, np.repeat(tokenized.texts[1:], lengths))]
        - prefix_sums[:-1]
    )
    return _pooled(
        max_score,
        total,
        reduce_lists(np.maximum, passage_sums, tokenized.texts),
        lengths,
    )


def _pooled(
    max_score: np.ndarray,
    total: np.ndarray,
    peak: np.ndarray,
    lengths: np.ndarray | int,
) -> np.ndarray:
    peak_density = 100 * peak / (np.minimum(lengths, PASSAGE_WORDS) + 1)
    return np.column_stack(
        [max_score, np.log1p(total), np.log1p(peak_density), np.ones(len(total))]
    )
