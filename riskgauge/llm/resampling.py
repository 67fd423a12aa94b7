"""Select documents that match a target distribution using importance resampling.

This follows Xie et al. (2023), "Data Selection for Language Models via Importance Resampling".
Word n-grams are hashed into buckets, and the bucket counts of the corpus and the target give one
array of log ratios. Importance weights are computed from that array during the scan. Adding Gumbel
noise and keeping the top scores then samples without replacement. Weights and scores are
fixed-point integers (natural log scaled by 1000), so results do not depend on summation order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskgauge.llm import selection
from riskgauge.llm.arrays import reduce_lists
from riskgauge.llm.batches import (
    Batches,
    split_batches,
    sanitize_utf8,
    with_computed_columns,
)
from riskgauge.llm.hashed_ngrams import ngram_checksums, split_terms
from riskgauge.llm.selection import BracketSettings
from riskgauge.runtime import map_concurrently, materialize, create_temp_dir

FIXED_POINT_SCALE = 1000
# The log-ratio array is sent to every task, at eight bytes per bucket.
MAX_BUCKETS = 2**22

# Break score ties by ascending id, with null ids last.
_TIEBREAK_COLUMNS = ["lacks_id", "doc_id", "row_no"]


@dataclass(frozen=True)
class ResamplingSettings:
    """Settings for importance resampling.

    Features are n-grams of up to ``max_words`` words, hashed into ``buckets`` buckets. The sample
    size is ``percent`` percent of the documents with at least ``min_words`` words, rounded down.
    """

    max_words: int = 2
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 25
    seed: int = 7
    bracketing: BracketSettings = BracketSettings()

    def __post_init__(self):
        if not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(f"there must be between 1 and {MAX_BUCKETS} buckets")
        if not 0 <= self.percent <= 100:
            raise ValueError("the share to draw must be between 0 and 100 percent")


def resample(
    documents: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Score every document and rank the sampled ones.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words`` for every
    row. Sampled rows are ranked from 1 by descending score, then ascending id; the others have a
    null rank. Only ``doc_id`` and ``text`` are read, and texts are never truncated. A null or empty
    text has weight 0. Duplicate rows are counted and sampled as separate rows. A null id gets the
    same noise as an empty id and sorts last in ties. An empty corpus gives an empty result, and an
    empty target is treated as a uniform distribution over the buckets.
    """
    log_ratios = compute_bucket_log_ratios(documents, target, settings)
    with create_temp_dir(documents.sparkSession, "resampling") as scratch_dir:
        scored_df = _materialize_scores(documents, log_ratios, settings, scratch_dir)
        cutoff = _find_cutoff_row(scored_df, settings, scratch_dir)
        is_sampled = _meets_cutoff(scored_df, cutoff, _TIEBREAK_COLUMNS, settings)
        sampled_df = scored_df.filter(is_sampled)
        ranked_df = selection.with_global_rank(
            sampled_df, [F.desc("score"), *_TIEBREAK_COLUMNS], "drawn", scratch_dir
        )
        result_df = ranked_df.unionByName(
            scored_df.filter(~is_sampled), allowMissingColumns=True
        )
        columns = "doc_id", "n_features", "weight", "score", "rank", "n_words"
        return materialize(result_df.select(*columns), "resampled")


def select_resampled_documents(
    documents: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return the rows that :func:`resample` samples, with their original columns.

    Once the cutoff is known, rows are rescored and filtered during the scan. This avoids ranking,
    joining or shuffling the text, unless the cutoff falls among duplicates of one row. Nulls,
    duplicates, long texts and empty tables are handled as in :func:`resample`, and additional
    input columns may have any name.
    """
    log_ratios = compute_bucket_log_ratios(documents, target, settings)
    packed_df = documents.select("doc_id", "text", F.struct("*").alias("row"))
    with create_temp_dir(documents.sparkSession, "resampling") as scratch_dir:
        scored_df = _materialize_scores(documents, log_ratios, settings, scratch_dir)
        if (cutoff := _find_cutoff_row(scored_df, settings, scratch_dir)) is None:
            return documents.filter(F.lit(False))
        meets_cutoff = _meets_cutoff(
            scored_df, cutoff, _TIEBREAK_COLUMNS[:-1], settings
        )
        has_cutoff_id = F.col("doc_id").eqNullSafe(cutoff.doc_id)
        is_tied = meets_cutoff & has_cutoff_id & (F.col("score") == cutoff.score)
        counts = F.count("*"), F.count_if(scored_df.row_no <= cutoff.row_no)
        n_tied, n_to_keep = scored_df.filter(is_tied).agg(*counts).first()
        candidates_df = _with_scores(packed_df, log_ratios, settings).filter(
            meets_cutoff
        )
        if n_to_keep == n_tied:
            return candidates_df.select("row.*")
        tied_df = _with_scores(
            packed_df.filter(has_cutoff_id), log_ratios, settings
        ).filter(is_tied)
        numbered_df = materialize(
            _with_row_id(tied_df.select("row")), "repeats", scratch_dir
        )
        ranked_df = selection.with_global_rank(
            numbered_df, ["row_no"], "ranked-repeats", scratch_dir
        )
        sampled_ties_df = materialize(
            ranked_df.filter(ranked_df["rank"] <= n_to_keep).select("row"), "drawn"
        )
        return (
            candidates_df.filter(~is_tied)
            .select("row")
            .union(sampled_ties_df)
            .select("row.*")
        )


def compute_bucket_log_ratios(
    documents: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> np.ndarray:
    """Return each bucket's log ratio of target to corpus frequency, floored to fixed point.

    Both frequencies use add-one smoothing.
    """
    corpus_counts, target_counts = map_concurrently(
        documents.sparkSession,
        lambda df: compute_bucket_counts(df, settings) + 1,
        [documents, target],
    )
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    return np.floor(FIXED_POINT_SCALE * np.log(ratios)).astype(np.int64)


def compute_bucket_counts(
    documents: DataFrame, settings: ResamplingSettings = ResamplingSettings()
) -> np.ndarray:
    """Count the n-grams in each hash bucket. Each task emits only its pre-aggregated totals."""
    n_buckets = settings.buckets

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(n_buckets, np.int64)
        for batch in split_batches(batches):
            for checksums, _ in ngram_checksums(
                split_terms(batch["text"]), settings.max_words
            ):
                counts += np.bincount(checksums % n_buckets, minlength=n_buckets)
        yield pa.record_batch({"bucket": np.arange(n_buckets), "n": counts}).filter(
            counts > 0
        )

    partial_counts_df = documents.select(sanitize_utf8()).mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    bucket_ids, totals = partial_counts_df.groupBy("bucket").sum("n").toArrow().columns
    counts = np.zeros(n_buckets, np.int64)
    counts[bucket_ids.to_numpy()] = totals.to_numpy()
    return counts


def with_weights(
    documents: DataFrame,
    log_ratios: np.ndarray,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Add the ``n_words``, ``n_features`` and ``weight`` columns.

    ``weight`` is the floored mean log ratio of a text's features. Existing columns with these
    names are replaced.
    """

    def compute_weights(batches: Iterator[pa.Array]) -> Iterator[list]:
        for words in map(split_terms, batches):
            total = n_features = 0
            for checksums, offsets in ngram_checksums(words, settings.max_words):
                total += reduce_lists(
                    np.add, log_ratios.take(checksums % len(log_ratios)), offsets
                )
                n_features += np.diff(offsets)
            yield [words.counts(), n_features, total // np.maximum(n_features, 1)]

    schema = "n_words bigint, n_features bigint, weight bigint"
    return with_computed_columns(documents, "text", compute_weights, schema)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Return standard Gumbel noise, floored to fixed point, that depends only on key and seed."""
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), key.cast("string")), 256)
    uniform = (F.conv(digest.substr(1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-FIXED_POINT_SCALE * F.ln(-F.ln(uniform)))


def _with_scores(
    df: DataFrame, log_ratios: np.ndarray, settings: ResamplingSettings
) -> DataFrame:
    score = F.col("weight") + gumbel_noise(F.col("doc_id"), settings.seed)
    sort_columns = {"score": score, "lacks_id": F.isnull("doc_id")}
    return with_weights(df, log_ratios, settings).drop("text").withColumns(sort_columns)


def _with_row_id(df: DataFrame) -> DataFrame:
    return df.withColumn("row_no", F.monotonically_increasing_id())


def _materialize_scores(
    documents: DataFrame,
    log_ratios: np.ndarray,
    settings: ResamplingSettings,
    scratch_dir: str,
) -> DataFrame:
    scored_df = _with_scores(documents.select("doc_id", "text"), log_ratios, settings)
    return materialize(_with_row_id(scored_df), "scores", scratch_dir)


def _is_eligible(settings: ResamplingSettings) -> Column:
    return F.col("n_words") >= settings.min_words


def _find_cutoff_row(
    scored_df: DataFrame, settings: ResamplingSettings, scratch_dir: str
) -> Row | None:
    """Return the lowest-ranked sampled row, or None if the sample is empty."""
    eligible_df = scored_df.filter(_is_eligible(settings))
    n_eligible = eligible_df.count()
    sample_size = settings.percent * n_eligible // 100
    if not sample_size:
        return None
    bracket = selection.find_bracket(
        eligible_df, n_eligible, sample_size, settings.bracketing
    )
    return selection.find_cutoff_row(
        eligible_df, bracket, sample_size, _TIEBREAK_COLUMNS, scratch_dir
    )


def _meets_cutoff(
    scored_df: DataFrame,
    cutoff: Row | None,
    tiebreak_cols: list[str],
    settings: ResamplingSettings,
) -> Column:
    """Return a predicate for eligible rows that sort at or before ``cutoff``.

    Rows are ordered by descending score, then by ascending ``tiebreak_cols``.
    """
    if cutoff is None:
        return F.lit(False)
    cutoff_values = (
        F.lit(cutoff[name]).cast(scored_df.schema[name].dataType).alias(name)
        for name in tiebreak_cols
    )
    wins_tie = (F.col("score") == cutoff.score) & (
        F.struct(*tiebreak_cols) <= F.struct(*cutoff_values)
    )
    return _is_eligible(settings) & ((F.col("score") > cutoff.score) | wins_tie)
