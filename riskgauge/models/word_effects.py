"""Word-level attribution of the text network's sentiment predictions.

A headline's log-odds of being positive rather than negative has the same sign as its sentiment
score. Once each filter's max-pooled window is fixed the network is linear, so the log-odds
decomposes exactly into a bias term and one effect per word. Unlike scores, effects are additive
across words and headlines.
"""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskgauge.columns import require_columns
from riskgauge.models.subword_network import (
    TEXTS_PER_CALL,
    SubwordNetwork,
    to_embedding_indices,
)
from riskgauge.models.tone import get_tone_index

WORDS_PER_DAY = 5

_WORD_PATTERN = re.compile(r"\w+|[^\w\s]+")
_WORD_EFFECTS_TYPE = pa.list_(pa.struct({"word": pa.string(), "effect": pa.float64()}))


def with_word_effects(headlines: DataFrame, network: SubwordNetwork) -> DataFrame:
    """Add ``word_effects`` and the bias term ``base_lean``, which sum to each headline's log-odds.

    A ``word`` is a lowercased run of alphanumeric characters or of punctuation. Each appears once
    per headline, with ``effect`` summed over its occurrences. Null and empty headlines have no
    effects, and text beyond the network's token limit is ignored. No shuffle is needed.
    """
    require_columns(headlines, ["headline"], "the news table")
    one_hot = np.eye(len(network.labels))
    positive, negative = (
        one_hot[get_tone_index(network.labels, t)] for t in ("positive", "negative")
    )
    direction = positive - negative

    @F.arrow_udf("array<struct<word: string, effect: double>>")
    def compute_word_effects(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = network.subwords.tokenizer()
        for batch in batches:
            for start in range(0, len(batch), TEXTS_PER_CALL):
                texts = batch.slice(start, TEXTS_PER_CALL).fill_null("").to_pylist()
                encodings = [
                    tokenizer.encode(text, add_special_tokens=False) for text in texts
                ]
                ids = pa.array([enc.ids for enc in encodings], pa.list_(pa.int32()))
                inputs = to_embedding_indices(ids, network.vocabulary)
                effects = network.weights.token_effects(inputs, direction)
                spans = (enc.offsets for enc in encodings)
                effects_by_text = np.split(effects, inputs.starts()[1:])
                yield pa.array(
                    map(_sum_effects_by_word, texts, spans, effects_by_text),
                    _WORD_EFFECTS_TYPE,
                )

    bias = F.lit(float(network.weights.output_bias @ direction))
    return headlines.withColumns(
        {"word_effects": compute_word_effects("headline"), "base_lean": bias}
    )


def find_daily_sentiment_drivers(
    headlines: DataFrame, network: SubwordNetwork, words_per_day: int = WORDS_PER_DAY
) -> DataFrame:
    """Return the top words by absolute sentiment effect for each ``news_date`` and ``direction``.

    ``mean_effect`` is a word's contribution to the mean log-odds of all the day's headlines, and
    ``headline_count`` is the number that contain it. ``word_rank`` starts at 1, with ties broken
    alphabetically. The input is scanned twice, so pass a materialized, deduplicated DataFrame.
    """
    effects_df = with_word_effects(headlines.select("news_date", "headline"), network)
    by_word = effects_df.select("news_date", F.inline("word_effects")).groupBy(
        "news_date", "word"
    )
    totals_df = by_word.agg(
        F.count("*").alias("headline_count"), F.sum("effect").alias("effect")
    )
    direction = F.when(totals_df.effect > 0, "positive").otherwise("negative")
    rank_window = Window.partitionBy("news_date", "direction").orderBy(
        -F.abs("effect"), "word"
    )
    top_words_df = (
        totals_df.filter(totals_df.effect != 0)
        .withColumn("direction", direction)
        .withColumn("word_rank", F.row_number().over(rank_window))
        .filter(F.col("word_rank") <= words_per_day)
    )
    mean_effect = (F.col("effect") / F.col("count")).alias("mean_effect")
    return top_words_df.join(
        headlines.groupBy("news_date").count(), "news_date"
    ).select(
        "news_date", "direction", "word_rank", "word", "headline_count", mean_effect
    )


def _sum_effects_by_word(
    text: str, spans: Sequence[tuple[int, int]], effects: np.ndarray
) -> list[tuple]:
    """Sum token effects by word, assigning each token to the last word starting before its end."""
    matches = list(_WORD_PATTERN.finditer(text))
    word_starts = [match.start() for match in matches]
    totals = Counter()
    words = [match[0].lower() for match in matches] or [""]
    for (_, end), effect in zip(spans, effects.tolist()):
        totals[words[max(bisect_left(word_starts, end) - 1, 0)]] += effect
    return list(totals.items())
