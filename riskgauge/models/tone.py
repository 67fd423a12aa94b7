"""Three-class text models and headline sentiment scoring."""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskgauge.columns import require_columns
from riskgauge.functions.scalars import (
    MIN_PROBABILITY,
    explode_structs,
    record,
    softmax,
)
from riskgauge.runtime import collect_bounded
from riskgauge.sources.saved import overwrite_table, read_saved_table
from riskgauge.sources.tables import SCHEMAS

LOGITS = ("logit_0", "logit_1", "logit_2")
TONES = ("negative", "neutral", "positive")
TONE_PROBABILITIES = tuple(f"p_{tone}" for tone in TONES)
# The input length of the supplied text models, in tokens.
MAX_TOKENS = 128
# Additive smoothing for per-class term counts, so that no class gets zero probability.
SMOOTHING = 0.5
# Spark map lookups are linear scans, so they are faster than a join only for small maps.
MAX_INLINE_TERMS = 500
# After excluding this many of the most frequent terms, no other term exceeds 0.1% of the tokens.
COMMON_TERMS = 1000

_TERM = re.compile("[a-z0-9]+")


class ToneModel(Protocol):
    """A text model with three classes, whose ``labels`` are in the order of its logits."""

    labels: Sequence[str]

    def with_logits(self, headlines: DataFrame) -> DataFrame:
        """Add ``token_count`` and the three logits to rows with a ``headline``."""


@dataclass(frozen=True)
class VocabularyModel:
    """A bag-of-words model that sums the logits of known tokens; ``vocab`` has a row per ``term``.

    Tokens are lowercased runs of ASCII letters and digits. Set ``max_tokens`` to None to disable
    truncation.
    """

    vocab: DataFrame
    labels: Sequence[str]
    max_tokens: int | None = MAX_TOKENS

    @classmethod
    def from_tables(cls, vocab: DataFrame, classes: DataFrame) -> "VocabularyModel":
        """Build a model from a vocabulary and a table mapping ``class_index`` to ``class_name``."""
        rows = collect_bounded(
            classes.select("class_index", "class_name"), len(LOGITS), "labels"
        )
        return cls(vocab, [name for _, name in sorted(rows)])

    def with_logits(self, headlines: DataFrame) -> DataFrame:
        """Add ``token_count`` and the three logits to every row, without leaving the JVM.

        A small vocabulary is inlined as a map lookup. A larger one is joined to the tokens.
        """
        if len(self._first_terms) <= MAX_INLINE_TERMS:
            return self._look_up(headlines)
        return self._join(headlines)

    @cached_property
    def _first_terms(self) -> list[Row]:
        return self.vocab.select("term", *LOGITS).take(MAX_INLINE_TERMS + 1)

    def _look_up(self, headlines: DataFrame) -> DataFrame:
        # Serialize the vocabulary as one JSON string so it reaches the JVM in a single call.
        term_logits = {
            term: logits for term, *logits in self._first_terms if _TERM.fullmatch(term)
        }
        logit_map = F.from_json(
            F.lit(json.dumps(term_logits)), "map<string, array<double>>"
        )
        known_tokens = F.expr(
            f"filter(_tokens, token -> lower(token) IN ({_to_sql_list(term_logits)}))"
        )
        logit_sums = F.aggregate(
            F.transform(known_tokens, lambda token: logit_map[F.lower(token)]),
            record(**dict.fromkeys(LOGITS, F.lit(0.0))),
            lambda acc, x: record(**{c: acc[c] + x[i] for i, c in enumerate(LOGITS)}),
        )
        token_count = F.size("_tokens").alias("token_count")
        tokenized_df = headlines.withColumn(
            "_tokens", _tokenize_headline(self.max_tokens)
        )
        return tokenized_df.select(
            *headlines.columns, token_count, explode_structs([logit_sums])
        )

    def _join(self, headlines: DataFrame) -> DataFrame:
        """Join tokens to their logits, broadcasting the most frequent terms to avoid hot keys.

        Only the remaining tokens are shuffled by term, carrying a hash instead of the headline.
        """
        text_key = F.unhex(F.md5("headline")).alias("_text_key")
        tokens_df = _tokens(
            headlines.select("headline").distinct(), self.max_tokens, text_key
        )
        top_terms = (
            tokens_df.groupBy("term")
            .count()
            .orderBy(F.desc("count"))
            .take(COMMON_TERMS)
        )
        is_common = F.expr(f"term IN ({_to_sql_list(row.term for row in top_terms)})")
        vocab_df = self.vocab.select("term", *LOGITS)
        common_df = tokens_df.join(F.broadcast(vocab_df.filter(is_common)), "term")
        matched_df = common_df.union(
            tokens_df.filter(~is_common).join(vocab_df, "term")
        )
        sums_df = matched_df.groupBy("_text_key").agg(
            *(F.sum(logit).alias(logit) for logit in LOGITS)
        )
        token_count = F.size(_tokenize_headline(self.max_tokens)).alias("token_count")
        keyed_df = headlines.select("*", text_key, token_count)
        return (
            keyed_df.join(sums_df, "_text_key", "left")
            .fillna(0.0, list(LOGITS))
            .drop("_text_key")
        )


def get_tone_index(labels: Sequence[str], tone: str) -> int:
    """Return the index of the logit for ``tone``; see :func:`score_headlines`."""
    matches = (index for index, label in enumerate(labels) if tone in label.lower())
    return next(matches, TONES.index(tone))


def score_headlines(headlines: DataFrame, model: ToneModel) -> DataFrame:
    """Add ``p_negative``, ``p_neutral``, ``p_positive`` and ``sentiment_score``.

    The score is ``p_positive - p_negative``. Each tone maps to the first label that contains its
    name, ignoring case; otherwise labels are assumed to be ordered from negative to positive.
    Deduplicate before scoring.
    """
    require_columns(headlines, ["headline"], "the news table")
    probabilities = softmax(LOGITS)
    tone_columns = {
        f"p_{tone}": probabilities[get_tone_index(model.labels, tone)] for tone in TONES
    }
    scored_df = model.with_logits(headlines).withColumns(tone_columns).drop(*LOGITS)
    return scored_df.withColumn(
        "sentiment_score", scored_df.p_positive - scored_df.p_negative
    )


def with_predicted_tone(scored_df: DataFrame) -> DataFrame:
    """Add ``predicted_tone``, the most probable tone; a text with no known tokens is neutral."""
    predicted_tone = (
        F.when(scored_df.p_neutral >= F.greatest("p_negative", "p_positive"), "neutral")
        .when(scored_df.p_negative >= scored_df.p_positive, "negative")
        .otherwise("positive")
    )
    return scored_df.withColumn("predicted_tone", predicted_tone)


def compute_tone_agreement(
    scored_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the model's agreement rate and mean score for each reader-assigned ``tone_label``."""
    is_match = (F.col("predicted_tone") == F.col("tone_label")).cast("double")
    return (
        with_predicted_tone(scored_df.filter(scored_df.tone_label.isin(*TONES)))
        .groupBy(*within, "tone_label")
        .agg(
            F.count("*").alias("headline_count"),
            F.avg(is_match).alias("agreement"),
            F.avg("sentiment_score").alias("mean_score"),
        )
    )


def compare_tone_models(
    headlines: DataFrame, models: Mapping[str, ToneModel]
) -> DataFrame:
    """Compute each model's accuracy and log loss on the rows labelled with one of the tones."""
    label = F.col("tone_label")
    label_probability = F.coalesce(
        *(F.when(label == tone, F.col(f"p_{tone}")) for tone in TONES)
    )
    reports = (
        with_predicted_tone(
            score_headlines(headlines.filter(label.isin(*TONES)), model)
        ).agg(
            F.lit(name).alias("model_name"),
            F.count("*").alias("headline_count"),
            F.avg((F.col("predicted_tone") == label).cast("double")).alias("accuracy"),
            F.avg(-F.ln(F.greatest(label_probability, F.lit(MIN_PROBABILITY)))).alias(
                "logloss"
            ),
        )
        for name, model in models.items()
    )
    return reduce(DataFrame.union, reports)


def fit_tone_model(headlines: DataFrame) -> VocabularyModel:
    """Fit a model on the rows whose ``tone_label`` is one of the three tones.

    This is multinomial naive Bayes with equal priors, computed in one aggregation over the tokens.
    The resulting vocabulary is a drop-in replacement for the supplied one.
    """
    labelled_df = headlines.filter(headlines.tone_label.isin(*TONES))
    counts_df = (
        _tokens(labelled_df, None, "tone_label")
        .groupBy("term")
        .agg(
            *(
                (F.count_if(F.col("tone_label") == tone) + SMOOTHING).alias(tone)
                for tone in TONES
            )
        )
    )
    totals = counts_df.agg(
        F.struct(*(F.sum(tone).alias(tone) for tone in TONES))
    ).scalar()
    logits = (
        F.ln(F.col(tone) / F.col(f"totals.{tone}")).alias(logit)
        for tone, logit in zip(TONES, LOGITS)
    )
    vocab_df = counts_df.withColumn("totals", totals).select("term", *logits)
    return VocabularyModel(vocab_df, TONES, max_tokens=None)


def save_tone_model(model: VocabularyModel, model_dir: str) -> None:
    """Overwrite the model in ``model_dir``, storing its labels in the same table as its terms."""
    model_df = model.vocab.withColumns(
        {
            "labels": F.lit(list(model.labels)),
            "max_tokens": F.lit(model.max_tokens).cast("int"),
        }
    )
    overwrite_table(model_df, model_dir)


def load_tone_model(spark: SparkSession, model_dir: str) -> VocabularyModel:
    """Load the latest fully written model from ``model_dir``."""
    schema = f"{SCHEMAS['tone_vocab']}, labels array<string>, max_tokens int"
    model_df = read_saved_table(spark, model_dir, schema)
    labels, max_tokens = model_df.select("labels", "max_tokens").first() or (
        TONES,
        None,
    )
    return VocabularyModel(model_df.select("term", *LOGITS), tuple(labels), max_tokens)


def _to_sql_list(terms: Iterable[str]) -> str:
    """Format alphanumeric terms as a SQL IN list. An empty input matches no token."""
    return ", ".join(f"'{term}'" for term in terms) or "''"


def _tokenize_headline(max_tokens: int | None) -> Column:
    # Java's Alnum is ASCII only. Lowercase afterwards, as it maps some non-ASCII letters to ASCII.
    tokens = F.regexp_extract_all(
        F.coalesce("headline", F.lit("")), F.lit(r"\p{Alnum}+"), 0
    )
    return tokens if max_tokens is None else F.slice(tokens, 1, max_tokens)


def _tokens(
    headlines: DataFrame, max_tokens: int | None, passthrough_col: Column | str
) -> DataFrame:
    """Explode headlines into one row per token, with ``passthrough_col`` and ``term``."""
    tokenized_df = headlines.select(
        passthrough_col, _tokenize_headline(max_tokens).alias("term")
    )
    return tokenized_df.withColumn("term", F.explode("term")).withColumn(
        "term", F.lower("term")
    )
