"""Per-instrument summaries for the daily run, and the run report built from them."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgauge.columns import DAY_KEY, MARKET_FEATURES
from riskgauge.functions.series import PER_SYMBOL
from riskgauge.operators.frames import join_news_days, with_news_signals
from riskgauge.operators.labels import cut_points, cut_point_columns, classify_regime

# Approximate number of days with news needed before news features improve the model.
MIN_NEWS_DAYS = 100


def summarize_instruments(
    features: DataFrame, news: DataFrame | None = None
) -> DataFrame:
    """Aggregate the feature table to one row per symbol in a single pass.

    The result is the input to :func:`get_latest_frame_rows` and :func:`run_report`. ``news`` is any
    table whose ``news_date`` values are the days that had news.
    """
    if news is None:
        daily_df = features.withColumn("had_news", F.lit(False))
    else:
        news_days = (
            news.select("news_date").distinct().withColumn("had_news", F.lit(True))
        )
        daily_df = join_news_days(features, news_days)
    label_source = "risk_label" if "risk_label" in features.columns else "rv_21"
    has_features = _is_complete(features.select(*MARKET_FEATURES))
    feature_struct = F.struct(
        F.col("trade_date").alias("feature_date"), *MARKET_FEATURES
    )
    is_training_row = F.isnotnull("lagged") & F.col("is_complete")
    training_row = F.when(
        is_training_row, F.struct("trade_date", label_source, "lagged")
    )
    return (
        daily_df.withColumn("inputs", F.when(has_features, feature_struct))
        .withColumn("is_complete", _is_complete(features.drop(*MARKET_FEATURES)))
        .withColumn("lagged", PER_SYMBOL.previous("inputs"))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("feature_rows"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            cut_points().alias("cuts"),
            F.count_if("had_news").alias("news_days"),
            F.max(training_row).alias("latest"),
        )
    )


def get_latest_frame_rows(
    summaries: DataFrame, signals: DataFrame | None = None
) -> DataFrame:
    """Return each symbol's latest training frame row, with news features if given ``signals``."""
    latest_df = summaries.filter(F.isnotnull("latest")).select(
        "symbol", "cuts", "latest.*"
    )
    if "risk_label" not in latest_df.columns:
        latest_df = latest_df.withColumn("risk_label", classify_regime(latest_df.cuts))
    frame = latest_df.select(*DAY_KEY, "lagged.*", "risk_label")
    if signals is not None:
        frame = with_news_signals(frame, signals, on="feature_date")
    return frame.drop("feature_date")


def run_report(summaries: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Report each symbol's date range, risk thresholds, news coverage and verdict."""
    current_verdicts = verdicts.select(
        "symbol", "verdict", F.col("trade_date").alias("verdict_date")
    )
    news_days = F.col("news_days")
    return summaries.join(current_verdicts, "symbol", "left").select(
        "symbol",
        "feature_rows",
        "first_date",
        "last_date",
        *cut_point_columns(F.col("cuts")),
        news_days,
        (news_days / F.col("feature_rows")).alias("news_share"),
        (news_days >= MIN_NEWS_DAYS).alias("enough_news"),
        "verdict",
        "verdict_date",
    )


def _is_complete(df: DataFrame) -> Column:
    """Check that a row has no null or NaN in any column of ``df``."""
    cols = (
        F.nanvl(c, F.lit(None)) if dtype == "double" else c for c, dtype in df.dtypes
    )
    return reduce(operator.and_, map(F.isnotnull, cols))
