"""The results of :mod:`riskgauge.plans.sentiment`, stated in DuckDB SQL."""

from riskgauge.columns import NEWS_SIGNALS
from riskgauge.plans.features_sql import SYMBOL_WINDOW, MARKET_FEATURES, ema_sql
from riskgauge.plans.news_sql import (
    ARTICLE_MATCHES,
    DEDUP_HEADLINES,
    NEWS_FLATTEN,
    IS_VALID_HEADLINE,
)

_SIGNAL_COLUMNS = ", ".join(NEWS_SIGNALS)


def _class_index_sql(tone: str, default_index: int) -> str:
    lookup_query = (
        f"SELECT min(class_index) FROM tone_classes WHERE class_name ILIKE '%{tone}%'"
    )
    return f"coalesce(({lookup_query}), {default_index})"


def _score_headlines_sql(headlines_query: str) -> str:
    """Build SQL that adds a sentiment score and category weight to each ``headlines_query`` row."""
    return f"""
    WITH texts AS ({headlines_query}),
    tokens AS (
        SELECT headline, lower(unnest(regexp_extract_all(headline, '[A-Za-z0-9]+')[:128])) AS term
        FROM (SELECT DISTINCT headline FROM texts)),
    sums AS (
        SELECT headline, count(*)::INT AS n,
               [coalesce(sum(logit_0), 0), coalesce(sum(logit_1), 0),
                coalesce(sum(logit_2), 0)] AS z
        FROM tokens LEFT JOIN tone_vocab USING (term) GROUP BY headline),
    odds AS (
        SELECT texts.*, coalesce(n, 0) AS token_count,
               coalesce(list_transform(z, lambda x: exp(x - list_max(z))), [1, 1, 1]) AS odds,
               coalesce(category, 'unlisted') AS category
        FROM texts LEFT JOIN sums USING (headline) LEFT JOIN news_queries USING (sector_tag))
    SELECT *, odds[{_class_index_sql("positive", 2)} + 1] / list_sum(odds) AS p_positive,
           odds[{_class_index_sql("negative", 0)} + 1] / list_sum(odds) AS p_negative,
           (odds[{_class_index_sql("positive", 2)} + 1] - odds[{_class_index_sql("negative", 0)} + 1])
               / list_sum(odds) AS sentiment_score,
           if(category = 'geopolitical', 1.5, 1)::DOUBLE AS weight
    FROM odds"""


def _daily_sentiment_sql(
    headlines_query: str,
    score_expr: str = "sentiment_score",
    group_keys: str = "news_date",
) -> str:
    return f"""
    SELECT {group_keys}, avg({score_expr}) AS sent_mean, coalesce(stddev_samp({score_expr}), 0) AS sent_volatility,
           count(*) AS headline_count
    FROM ({_score_headlines_sql(headlines_query)}) GROUP BY {group_keys}"""


def signals_sql(daily_sentiment_query: str) -> str:
    """Build SQL that adds the five news signals to the result of ``daily_sentiment_query``."""
    return f"""
    SELECT *, sent_mean * ln(1 + headline_count) AS news_impact,
           sent_volatility * sqrt(headline_count) AS news_uncertainty,
           greatest(-sent_mean, 0) * ln(1 + headline_count) + 0.0 AS negative_shock,
           {ema_sql("sent_mean", 3, "ORDER BY news_date")} AS sent_momentum,
           headline_count / avg(headline_count) OVER (
               ORDER BY news_date RANGE INTERVAL 29 DAYS PRECEDING) AS headline_intensity
    FROM ({daily_sentiment_query})"""


def _dedup_articles_sql(dedup_keys: str) -> str:
    return f"""
    SELECT * FROM ({NEWS_FLATTEN}) WHERE {IS_VALID_HEADLINE}
    QUALIFY row_number() OVER (PARTITION BY {dedup_keys} ORDER BY query_rank, response_id, article_no) = 1
    """


def _latest_run_sentiment_sql(score_expr: str) -> str:
    return f"""
    SELECT figures.*, count(*) OVER (PARTITION BY news_date) AS run_count
    FROM ({_daily_sentiment_sql(_dedup_articles_sql("run_id, headline"), score_expr, "news_date, run_id")}) figures
    JOIN (SELECT run_id, max(fetched_at) AS ended FROM news_responses GROUP BY run_id)
    USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY news_date ORDER BY ended DESC, run_id DESC) = 1"""


_WEIGHTED_SCORE = "sentiment_score * weight"

HEADLINE_SCORES = f"""
SELECT headline_id, news_date, token_count, p_positive, p_negative, sentiment_score
FROM ({_score_headlines_sql(DEDUP_HEADLINES)})"""

GEOPOLITICAL_WEIGHT = f"""
SELECT headline_id, news_date, category, sentiment_score AS raw_score,
       {_WEIGHTED_SCORE} AS sentiment_score
FROM ({_score_headlines_sql(DEDUP_HEADLINES)})"""

DAILY_SENTIMENT = _daily_sentiment_sql(DEDUP_HEADLINES)
SENTIMENT_SIGNALS = signals_sql(_daily_sentiment_sql(DEDUP_HEADLINES, _WEIGHTED_SCORE))
DAILY_SENTIMENT_JOB = _daily_sentiment_sql(_dedup_articles_sql("headline"))
SENTIMENT_HISTORY_UPSERT = _latest_run_sentiment_sql("sentiment_score")
SENTIMENT_SIGNALS_JOB = signals_sql(
    f"SELECT * EXCLUDE (run_count) FROM ({_latest_run_sentiment_sql(_WEIGHTED_SCORE)})"
)

STREAM_DAILY_SENTIMENT = _daily_sentiment_sql(f"""
SELECT * FROM headlines WHERE {IS_VALID_HEADLINE}
QUALIFY row_number() OVER (PARTITION BY headline ORDER BY landed_at, query_rank, headline_id) = 1
""")

_ARCHIVE_TITLES = f"""
SELECT headline, sector_tag, published_at::DATE AS news_date FROM ({ARTICLE_MATCHES}) WHERE {IS_VALID_HEADLINE}
QUALIFY row_number() OVER (
    PARTITION BY headline ORDER BY query_rank, published_at DESC, article_id) = 1"""

ARCHIVE_SENTIMENT_BACKFILL = signals_sql(
    _daily_sentiment_sql(_ARCHIVE_TITLES, _WEIGHTED_SCORE)
)

_SIGNAL_NAMES = f"SELECT unnest({list(NEWS_SIGNALS)}) AS signal_name"
_SIGNAL_VALUES = f"""
SELECT news_date, signal_name, signal FROM ({SENTIMENT_SIGNALS})
UNPIVOT (signal FOR signal_name IN ({_SIGNAL_COLUMNS}))"""

SIGNAL_RANGES = f"""
SELECT signal_name, count(signal) AS day_count, min(signal) AS min_value, max(signal) AS max_value,
       avg(signal) AS mean_value
FROM ({_SIGNAL_NAMES}) LEFT JOIN ({_SIGNAL_VALUES}) USING (signal_name) GROUP BY signal_name"""

CATEGORY_SENTIMENT = f"""
SELECT news_date, category, count(*) AS headline_count, avg(sentiment_score) AS raw_mean,
       sum({_WEIGHTED_SCORE}) / sum(count(*)) OVER (PARTITION BY news_date) AS contribution
FROM ({_score_headlines_sql(DEDUP_HEADLINES)}) GROUP BY news_date, category"""

TONE_MODEL_AGREEMENT = f"""
WITH labelled AS (
    SELECT *, odds[{_class_index_sql("neutral", 1)} + 1] / list_sum(odds) AS p_neutral
    FROM ({_score_headlines_sql(DEDUP_HEADLINES)})
    JOIN (SELECT DISTINCT headline_id, tone_label FROM headlines) USING (headline_id)),
judged AS (
    SELECT *, CASE greatest(p_negative, p_neutral, p_positive) WHEN p_neutral THEN 'neutral'
              WHEN p_negative THEN 'negative' ELSE 'positive' END AS predicted_tone
    FROM labelled)
SELECT category, tone_label, count(*) AS headline_count,
       avg((predicted_tone = tone_label)::INT) AS agreement, avg(sentiment_score) AS mean_score
FROM judged WHERE tone_label IN ('negative', 'neutral', 'positive') GROUP BY ALL"""

SENTIMENT_OUTCOME_VALIDATION = f"""
WITH days AS (
    SELECT symbol, trade_date AS news_date, lead(rv_21) OVER ({SYMBOL_WINDOW}) AS next_rv
    FROM ({MARKET_FEATURES})),
pairs AS (SELECT * FROM days JOIN ({_SIGNAL_VALUES}) USING (news_date) WHERE next_rv IS NOT NULL),
wanted AS (SELECT symbol, signal_name FROM (SELECT DISTINCT symbol FROM days), ({_SIGNAL_NAMES}))
SELECT symbol, signal_name, count(signal) AS pair_count,
       if(count(signal) >= 30 AND stddev_samp(signal) >= 1e-8 AND stddev_samp(next_rv) >= 1e-8,
          corr(signal, next_rv), NULL) AS correlation
FROM wanted LEFT JOIN pairs USING (symbol, signal_name) GROUP BY symbol, signal_name"""
