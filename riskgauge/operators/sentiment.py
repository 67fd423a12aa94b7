"""Aggregate scored headlines into daily sentiment and the five news signals."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgauge.columns import DAY_KEY, NEWS_SIGNALS
from riskgauge.functions.series import NEWS_DAYS, PER_SYMBOL
from riskgauge.operators.frames import MIN_STDDEV, join_news_days
from riskgauge.operators.rows import profile_columns, with_exponential_means

DAILY_SCHEMA = (
    "news_date date, sent_mean double, sent_volatility double, headline_count bigint"
)

# Models trained on financial text understate geopolitical news, so its scores are scaled up.
GEOPOLITICAL = "geopolitical"
GEOPOLITICAL_WEIGHT = 1.5

MOMENTUM_SPAN = 3
BASELINE_DAYS = 30
MIN_OUTCOME_PAIRS = 30


def add_query_category(df: DataFrame, queries: DataFrame) -> DataFrame:
    """Add the ``category`` of each row's query; ``unlisted`` if it is no longer configured."""
    joined = df.join(queries.select("sector_tag", "category"), "sector_tag", "left")
    return joined.fillna({"category": "unlisted"})


def category_weight() -> Column:
    """Return the score multiplier for a row's ``category``."""
    return F.when(F.col("category") == GEOPOLITICAL, GEOPOLITICAL_WEIGHT).otherwise(1.0)


def apply_geopolitical_weight(scored: DataFrame) -> DataFrame:
    """Scale the ``sentiment_score`` of geopolitical rows, without clipping it."""
    return scored.withColumn(
        "sentiment_score", scored.sentiment_score * category_weight()
    )


def daily_sentiment(
    scored: DataFrame, within: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Compute the daily mean, sample standard deviation (0 for one headline) and count of scores.

    ``within`` lists additional grouping columns, and ``extra_aggs`` are additional named aggregates.
    """
    return scored.groupBy("news_date", *within).agg(
        F.avg("sentiment_score").alias("sent_mean"),
        F.coalesce(F.stddev_samp("sentiment_score"), F.lit(0.0)).alias(
            "sent_volatility"
        ),
        F.count("*").alias("headline_count"),
        *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
    )


def add_sentiment_signals(daily: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add the five news signals to a table with one row of daily sentiment per date.

    News is market-wide, so this is a single series. Its windows run in one task, which is safe
    because the table has one row per day regardless of headline volume. ``within`` lists the
    partition columns when the table holds several series.
    """
    mean = daily.sent_mean
    count = daily.headline_count
    date_window = Window.partitionBy(*within).orderBy(F.unix_date("news_date"))
    baseline_window = date_window.rangeBetween(1 - BASELINE_DAYS, 0)
    signals = daily.withColumns(
        {
            "news_impact": mean * F.log1p(count),
            "news_uncertainty": daily.sent_volatility * F.sqrt(count),
            "negative_shock": F.when(mean < 0, -mean).otherwise(0.0) * F.log1p(count),
            "headline_intensity": count / F.avg(count).over(baseline_window),
        }
    )
    series_spec = replace(NEWS_DAYS, keys=tuple(within))
    return with_exponential_means(
        signals, "sent_mean", {"sent_momentum": MOMENTUM_SPAN}, series_spec
    ).select(*daily.columns, *NEWS_SIGNALS)


def sentiment_signals(scored: DataFrame) -> DataFrame:
    """Compute daily sentiment and the five signals from scored headlines with a ``category``."""
    return add_sentiment_signals(daily_sentiment(apply_geopolitical_weight(scored)))


def signal_ranges(signals: DataFrame) -> DataFrame:
    """Return the day count, minimum, maximum and mean of each signal."""
    profile = profile_columns(signals, NEWS_SIGNALS).drop("present_count")
    return profile.withColumnsRenamed(
        {"column_name": "signal_name", "row_count": "day_count"}
    )


def aggregate_sentiment_by_category(scored: DataFrame) -> DataFrame:
    """Break down each day's weighted mean sentiment into category contributions that sum to it."""
    by_category = scored.groupBy("news_date", "category").agg(
        F.count("*").alias("headline_count"), F.avg("sentiment_score").alias("raw_mean")
    )
    share = by_category.headline_count / F.sum("headline_count").over(
        Window.partitionBy("news_date")
    )
    return by_category.withColumn(
        "contribution", by_category.raw_mean * category_weight() * share
    )


def correlate_signals_with_volatility(
    features: DataFrame, signals: DataFrame
) -> DataFrame:
    """Correlate each signal with the next trading day's volatility, per symbol."""
    next_day_volatility = features.select(
        *DAY_KEY, PER_SYMBOL.following("rv_21").alias("next_rv")
    )
    joined = join_news_days(
        next_day_volatility, signals.select("news_date", *NEWS_SIGNALS)
    )
    # Null out incomplete pairs instead of filtering them, so every symbol stays in the output.
    is_complete_pair = F.isnotnull("next_rv") & F.isnotnull(NEWS_SIGNALS[0])
    pairs = joined.withColumns(
        {
            name: F.when(is_complete_pair, F.col(name))
            for name in ("next_rv", *NEWS_SIGNALS)
        }
    )
    correlations = (
        _pearson_correlation(name, "next_rv").alias(name) for name in NEWS_SIGNALS
    )
    return (
        pairs.groupBy("symbol")
        .agg(F.count("next_rv").alias("pair_count"), *correlations)
        .unpivot(
            ["symbol", "pair_count"], list(NEWS_SIGNALS), "signal_name", "correlation"
        )
        .select("symbol", "signal_name", "pair_count", "correlation")
    )


def _pearson_correlation(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation, or null if there are too few pairs or a column is constant."""
    stddevs = F.stddev_samp(x_col), F.stddev_samp(y_col)
    has_variance = F.least(*stddevs) >= MIN_STDDEV
    pearson = F.covar_samp(x_col, y_col) / (stddevs[0] * stddevs[1])
    return F.when((F.count(y_col) >= MIN_OUTCOME_PAIRS) & has_variance, pearson)
