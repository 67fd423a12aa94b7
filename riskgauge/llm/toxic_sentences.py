"""Derive sentence labels from text labels, and split sentences into windows for scoring.

All sentences of a clean text are labelled clean. In a toxic text, a sentence is labelled toxic if
it contains a *cue*: a word stem (prefix) or a bigram that distinguishes the sample's toxic texts
from its clean ones.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from riskgauge.llm.arrays import (
    mix_hash64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
)
from riskgauge.llm.string_kernel import (
    BOUNDARY_SYMBOL,
    ALPHABET_SIZE,
    Spellings,
    encode_spellings,
)
from riskgauge.llm.words import Spans, distinct, split_words

# Maximum number of letters and digits in a multi-word window.
WINDOW_LETTERS = 14

_STEM_LENGTHS = range(3, 9)
# A stem is a cue if its toxic-to-clean lift exceeds this threshold at this significance level.
_CUE_LIFT, _CUE_CHANCE = 20.0, 0.01
# A cue is ignored in words that have a longer stem whose lift is at most this threshold.
_HARMLESS_LIFT = 3.0


class WordWindows(NamedTuple):
    """Word n-grams with spaces removed, sorted by word indices ``firsts`` and then ``lasts``."""

    spellings: Spellings
    firsts: np.ndarray
    lasts: np.ndarray


class TokenizedSentences(NamedTuple):
    """Tokenized texts: ``words`` indexes ``spellings`` and is grouped by sentence and text offsets.

    Words too long for one spelling are split into several, and words without letters or digits are
    dropped. ``source`` maps each word to its index in ``spans``.
    """

    spellings: Spellings
    words: np.ndarray
    sentences: np.ndarray
    texts: np.ndarray
    spans: Spans
    source: np.ndarray

    def windows(self) -> WordWindows:
        """Return all n-grams (n >= 2) within a sentence that fit in ``WINDOW_LETTERS``."""
        symbols, starts, lengths = Spellings.joined([self.spellings.take(self.words)])
        ends = starts + lengths
        word_idx = np.arange(len(starts))
        length_limits = np.searchsorted(ends, starts + WINDOW_LETTERS, "right")
        stops = np.minimum(
            length_limits, np.repeat(self.sentences[1:], np.diff(self.sentences))
        )
        counts = np.maximum(stops - word_idx - 1, 0)
        firsts = parent_indices(counts)
        lasts = concat_ranges(word_idx + 1, counts)
        window_starts = starts[firsts]
        return WordWindows(
            Spellings(symbols, window_starts, ends[lasts] - window_starts),
            firsts,
            lasts,
        )

    def quote(self, first: int, last: int) -> str:
        """Return the original text from word ``first`` to word ``last``, inclusive."""
        data, starts, ends, _ = self.spans
        return (
            data[starts[self.source[first]] : ends[self.source[last]]]
            .tobytes()
            .decode()
        )

    def originals(self) -> np.ndarray:
        """Return the indices of texts that do not mostly duplicate sentences of earlier texts."""
        hashes = reduce_lists(np.add, mix_hash64(self.words + 1), self.sentences)
        text_offsets = np.searchsorted(self.sentences, self.texts)
        text_ids = pd.Series(parent_indices(np.diff(text_offsets)))
        is_duplicate = (text_ids > text_ids.groupby(hashes).transform("min")).to_numpy()
        n_dup_words = reduce_lists(
            np.add, np.diff(self.sentences) * is_duplicate, text_offsets
        )
        return np.flatnonzero(2 * n_dup_words < np.diff(self.texts))

    def with_any(
        self, spelling_mask: np.ndarray, first_text: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the words and offsets of sentences containing a spelling in ``spelling_mask``.

        Texts before index ``first_text`` are skipped.
        """
        starts = self.sentences[:-1]
        sizes = np.diff(self.sentences)
        has_match = reduce_lists(np.add, spelling_mask[self.words], self.sentences) > 0
        selected = has_match & (starts >= self.texts[first_text])
        return self.words[
            concat_ranges(starts[selected], sizes[selected])
        ], sizes_to_offsets(sizes[selected])


def read_sentences(texts: pa.Array) -> TokenizedSentences:
    """Tokenize texts, splitting sentences at line breaks and terminal punctuation."""
    spans = data, _, ends, offsets = split_words(texts)
    is_sentence_end = np.isin(data[ends - 1], list(b".!?")) | np.isin(
        data[ends], list(b"\r\n")
    )
    is_sentence_end[offsets[offsets > 0] - 1] = True
    word_ids, unique_word_idx = distinct(spans.hashes())
    spellings, n_windows = encode_spellings(spans.strings(unique_word_idx))
    spelling_ids, unique_spelling_idx = distinct(spellings.hashes())
    first_windows = sizes_to_offsets(n_windows)[:-1]
    n_windows = (n_windows * (spellings.lengths[first_windows] > 0))[word_ids]
    window_offsets = sizes_to_offsets(n_windows)
    return TokenizedSentences(
        spellings=spellings.take(unique_spelling_idx),
        words=spelling_ids[concat_ranges(first_windows[word_ids], n_windows)],
        sentences=np.unique(
            window_offsets[np.append(0, np.flatnonzero(is_sentence_end) + 1)]
        ),
        texts=window_offsets[offsets],
        spans=spans,
        source=parent_indices(n_windows),
    )


def find_cue_bigrams(sample: TokenizedSentences, n_clean: int) -> WordWindows:
    """Return the occurrences, in toxic texts, of bigrams that indicate toxicity."""
    spellings, firsts, lasts = sample.windows()
    text_ids = np.searchsorted(sample.texts, firsts, "right") - 1
    bigrams = np.flatnonzero(
        (lasts == firsts + 1) & np.isin(text_ids, sample.originals())
    )
    bigram_ids, unique_idx = distinct(spellings.take(bigrams).hashes())
    _, dedup_idx = distinct(bigram_ids * len(sample.texts) + text_ids[bigrams])
    is_toxic = text_ids[bigrams] >= n_clean
    doc_freq = np.bincount(
        2 * bigram_ids[dedup_idx] + is_toxic[dedup_idx], minlength=2 * len(unique_idx)
    )
    doc_freq = doc_freq.reshape(-1, 2).T
    cues = bigrams[is_toxic & _select_cues(doc_freq, doc_freq)[bigram_ids]]
    return WordWindows(spellings.take(cues), firsts[cues], lasts[cues])


def compute_cue_strengths(
    sample: TokenizedSentences, n_clean: int, cue_bigrams: WordWindows
) -> np.ndarray:
    """Return how strongly each spelling indicates toxicity, or 0 if it is not a cue.

    The first ``n_clean`` texts of the sample are clean and the rest are toxic.
    """
    has_cue_bigram = np.diff(np.searchsorted(cue_bigrams.firsts, sample.texts)) > 0
    stems = _assign_stem_ids(sample.spellings)
    doc_freq, term_freq = np.zeros((2, 2, stems.max(initial=0) + 1))
    toxic_stems = []
    for text_id in sample.originals():
        words = np.unique(
            sample.words[sample.texts[text_id] : sample.texts[text_id + 1]]
        )
        text_stems, counts = np.unique(stems[:, words], return_counts=True)
        label = int(text_id >= n_clean)
        doc_freq[label, text_stems] += 1
        term_freq[label, text_stems] += counts
        toxic_stems += [text_stems] * (label and not has_cue_bigram[text_id])

    priors = _class_priors(doc_freq)
    is_cue = _select_cues(doc_freq, term_freq)
    clean_rate, toxic_rate = term_freq / priors
    # Assume every toxic text has a cue: if the sample is too small for any to be significant, use
    # the text's top-scoring stem. Counting each distinct word with that stem improves the estimate.
    term_llr = _log_likelihood_ratio(term_freq, priors) * (
        toxic_rate > _HARMLESS_LIFT * clean_rate
    )
    scores = term_llr * _log_likelihood_ratio(doc_freq, priors)
    for text_stems in [
        text_stems for text_stems in toxic_stems if not is_cue[text_stems].any()
    ]:
        is_cue[text_stems[scores[text_stems].argmax()]] = True
    is_harmless = (toxic_rate <= _HARMLESS_LIFT * clean_rate)[stems]
    is_suppressed = np.logical_or.accumulate(is_harmless[::-1])[::-1]
    return ((scores * is_cue)[stems] * ~is_suppressed).max(axis=0)


def _class_priors(texts: np.ndarray) -> np.ndarray:
    return (texts.sum(axis=1, keepdims=True) + 1) / (texts.sum() + 2)


def _select_cues(texts: np.ndarray, term_freq: np.ndarray) -> np.ndarray:
    """Return a cue mask from per-class document frequencies (``texts``) and term frequencies."""
    priors = _class_priors(texts)
    totals = texts.sum(axis=0).astype(int)
    clean_rate, toxic_rate = term_freq / priors
    is_significant = _log_likelihood_ratio(texts, priors) > np.log(
        np.bincount(totals)[totals] / _CUE_CHANCE
    )
    return is_significant & (toxic_rate > _CUE_LIFT * clean_rate)


def _log_likelihood_ratio(counts: np.ndarray, priors: np.ndarray) -> np.ndarray:
    """Return the log-likelihood ratio of each stem's class distribution against the priors."""
    expected = np.maximum(counts.sum(axis=0), 1) * priors
    return (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)


def _assign_stem_ids(spellings: Spellings) -> np.ndarray:
    """Return ids for the prefixes of each spelling, indexed by stem length and spelling."""
    keys = [np.zeros(spellings.size, np.int64)]
    for pos in range(_STEM_LENGTHS.stop - 1):
        raw_symbols = spellings.symbols.take(spellings.starts + pos, mode="clip")
        symbols = np.where(pos < spellings.lengths, raw_symbols, BOUNDARY_SYMBOL)
        keys.append(keys[-1] * (ALPHABET_SIZE + 1) + symbols + 1)
    stem_ids, _ = distinct(np.concatenate(keys[_STEM_LENGTHS.start :]))
    return stem_ids.reshape(len(_STEM_LENGTHS), -1)
