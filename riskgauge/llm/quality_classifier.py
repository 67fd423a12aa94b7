"""A quality classifier that combines a document's text score with a prior for its site.

A logistic regression model scores each text. Its probabilities are aggregated over the corpus by
host and by path within each host to estimate the between-host and between-path variances. These
determine how far each path is shrunk toward its host and each host toward the corpus mean
(hierarchical empirical Bayes, in the linear form of Jewell, 1975). The result is the prior that is
combined with the text score.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgauge.llm.arrays import parent_indices
from riskgauge.llm.batches import (
    list_array_to_matrix,
    matrix_to_list_array,
    with_computed_columns,
)
from riskgauge.llm.bounded import broadcast_if_small, labelled_sample
from riskgauge.llm.logistic import fit_logistic
from riskgauge.llm.words import (
    byte_histogram,
    distinct,
    split_words,
    salt_hashes_by_text,
)
from riskgauge.runtime import materialize

# Clamp site priors so that a confident text score can always override them.
PRIOR_LIMITS = (0.02, 0.98)

_WORD_BUCKETS = 128
_LENGTHS = 24
_MULTIPLICITIES = 12
_N_FEATURES = 256 + _WORD_BUCKETS + _LENGTHS + _MULTIPLICITIES + 2 + 1
_MIN_VARIANCE = 1e-9


class TextClassifier(NamedTuple):
    """Logistic regression weights and the log odds of a good document in the training set."""

    weights: np.ndarray
    training_log_odds: float


class VarianceComponents(NamedTuple):
    """Mean corpus quality and its variance components at the host, path and document levels."""

    mean: float
    hosts: float
    paths: float
    documents: float


def parse_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's host without ``www.`` and its first directory, or nulls if it is malformed."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 8_000,
    ridge: float = 0.01,
) -> TextClassifier:
    """Fit the text model on at most ``max_rows`` labelled documents, where label 1 means good.

    Null labels are ignored. With no labelled documents, the model gives every text a neutral score.
    """

    def featurize(batches: Iterator[pa.Array]) -> Iterator[list]:
        return (
            [matrix_to_list_array(_extract_features(texts).astype(np.float32))]
            for texts in batches
        )

    sample = labelled_sample(documents, labels, label_col, max_rows)
    featurized = with_computed_columns(
        sample, "text", featurize, "features array<float>"
    )
    table = featurized.drop("text").toArrow().sort_by("doc_id")
    features = list_array_to_matrix(table["features"], _N_FEATURES).astype(float)
    targets = table["label"].to_numpy()
    log_odds = float(np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1)))
    return TextClassifier(fit_logistic(features, targets, ridge), log_odds)


def classify_quality(
    documents: DataFrame, classifier: TextClassifier, host: Column, path: Column
) -> DataFrame:
    """Return ``doc_id``, ``host``, ``path`` and the :func:`apply_site_priors` columns for each row.

    Null text is treated as empty, and a null host or path as a separate host or path. Duplicate
    rows are each counted. No other input column is read or returned. Texts are scored without
    truncation, and empty input produces empty output.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        return ([_extract_features(texts) @ classifier.weights] for texts in batches)

    pages = documents.select("doc_id", host.alias("host"), path.alias("path"), "text")
    scored = with_computed_columns(
        pages, "text", score_batches, "text_log_odds double"
    ).drop("text")
    return apply_site_priors(
        materialize(scored, "text-quality"), classifier.training_log_odds
    )


def apply_site_priors(pages: DataFrame, training_log_odds: float = 0.0) -> DataFrame:
    """Combine a materialized table's ``text_log_odds`` with priors for its ``host`` and ``path``.

    Adds ``text_quality``, ``host_quality``, ``path_quality``, the combined ``quality``, and
    ``kept``, which is true when quality is at least 0.5. Site posteriors are leave-one-out
    estimates, so the only document on a host gets the corpus mean as its prior.
    """
    text_prob = _sigmoid(F.col("text_log_odds"))
    # Use hashes as join keys because they are compact and never null.
    join_keys = {"host_key": F.xxhash64("host"), "path_key": F.xxhash64("path")}
    pages = pages.withColumns({**join_keys, "text_quality": text_prob})
    path_aggs = (
        F.count("*").alias("pages"),
        F.sum(text_prob).alias("good"),
        F.sum(text_prob * text_prob).alias("squares"),
    )
    path_stats = materialize(pages.groupBy(*join_keys).agg(*path_aggs), "path-quality")
    components = estimate_variance_components(path_stats)

    def compute_path_terms(count: Column, prob_sum: Column) -> tuple[Column, Column]:
        """Return a path mean's precision as an estimate of its host, and its weighted residual."""
        variance = count * components.paths + components.documents
        return count / variance, (prob_sum - count * components.mean) / variance

    weight, residual = compute_path_terms(F.col("pages"), F.col("good"))
    host_aggs = F.sum(weight).alias("weight"), F.sum(residual).alias("excess")
    host_stats = materialize(
        path_stats.groupBy("host_key").agg(*host_aggs), "host-quality"
    )

    loo_weight, loo_residual = compute_path_terms(
        F.col("pages") - 1, F.col("good") - text_prob
    )
    host_weight = F.col("weight") - weight + loo_weight
    host_residual = F.col("excess") - residual + loo_residual
    host_shift = components.hosts * host_residual / (1 + components.hosts * host_weight)
    path_shift = host_shift + components.paths * (
        loo_residual - loo_weight * host_shift
    )
    prior = _clamp(components.mean + path_shift, *PRIOR_LIMITS)
    log_odds = F.col("text_log_odds") - training_log_odds + F.log(prior / (1 - prior))
    return (
        pages.join(broadcast_if_small(path_stats), list(join_keys))
        .join(broadcast_if_small(host_stats), "host_key")
        .select(
            *(name for name in pages.columns if name not in join_keys),
            _clamp(components.mean + host_shift, *PRIOR_LIMITS).alias("host_quality"),
            prior.alias("path_quality"),
            _sigmoid(log_odds).alias("quality"),
            (log_odds >= 0).alias("kept"),
        )
    )


def estimate_variance_components(path_stats: DataFrame) -> VarianceComponents:
    """Compute method-of-moments estimates for a nested ANOVA from per-path aggregates."""
    n_pages = F.col("pages").cast("double")
    prob_sum = F.col("good")
    host_stats = path_stats.groupBy("host_key").agg(
        F.sum(n_pages).alias("pages"),
        F.sum(prob_sum).alias("good"),
        F.sum("squares").alias("squares"),
        F.count("*").alias("paths"),
        F.sum(prob_sum * prob_sum / n_pages).alias("by_path"),
        F.sum(n_pages * n_pages).alias("path_pairs"),
    )
    sum_exprs = {
        **{name: F.col(name) for name in host_stats.columns[1:]},
        "hosts": F.lit(1),
        "by_host": prob_sum * prob_sum / n_pages,
        "host_pairs": n_pages * n_pages,
        "path_size": F.col("path_pairs") / n_pages,
    }
    totals = host_stats.agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    ).first()
    if not totals.pages:
        return VarianceComponents(0.5, 0.0, 0.0, 1.0)

    def estimate_variance(sum_squares: float, dof: float) -> float:
        return max(sum_squares, 0.0) / dof if dof > 1e-9 * totals.pages else 0.0

    mean = totals.good / totals.pages
    within_var = estimate_variance(
        totals.squares - totals.by_path, totals.pages - totals.paths
    )
    within_var = max(
        within_var if totals.pages > totals.paths else mean * (1 - mean), _MIN_VARIANCE
    )
    path_var = estimate_variance(
        totals.by_path - totals.by_host - (totals.paths - totals.hosts) * within_var,
        totals.pages - totals.path_size,
    )
    noise = (totals.hosts - 1) * within_var + (
        totals.path_size - totals.path_pairs / totals.pages
    ) * path_var
    host_var = estimate_variance(
        totals.by_host - totals.good * mean - noise,
        totals.pages - totals.host_pairs / totals.pages,
    )
    return VarianceComponents(mean, host_var, path_var, within_var)


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return square roots of each text's normalized byte and word histograms, plus a bias term."""
    words = split_words(texts, lower_case=True)
    hashes = words.hashes()
    text_indices = parent_indices(words.counts())
    word_ids, _ = distinct(salt_hashes_by_text(hashes, words.counts()))
    log_frequency = np.log2(np.bincount(word_ids)).astype(np.int64)[word_ids]

    def build_histogram(bins: np.ndarray, n_bins: int) -> np.ndarray:
        flat_indices = text_indices * n_bins + np.minimum(
            bins.astype(np.int64), n_bins - 1
        )
        return np.bincount(flat_indices, minlength=len(texts) * n_bins).reshape(
            -1, n_bins
        )

    feature_groups = (
        byte_histogram(texts),
        build_histogram(hashes % _WORD_BUCKETS, _WORD_BUCKETS),
        build_histogram(words.ends - words.starts - 1, _LENGTHS),
        build_histogram(log_frequency, _MULTIPLICITIES),
        build_histogram(np.diff(word_ids, prepend=-1) == 0, 2),
        np.ones((len(texts), 1)),
    )
    return np.sqrt(
        np.hstack(
            [
                group / np.maximum(group.sum(axis=1, keepdims=True), 1)
                for group in feature_groups
            ]
        )
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
