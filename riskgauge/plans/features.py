"""Queries on technical indicators and the feature table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskgauge.columns import DAY_KEY, INDICATORS
from riskgauge.functions.scalars import timestamp_ntz_literal
from riskgauge.jobs import market
from riskgauge.jobs.refresh import FeatureStore
from riskgauge.operators import indicators
from riskgauge.operators.rows import take_first_rows
from riskgauge.operators.point_in_time import build_feature_versions
from riskgauge.plans.bars import AS_OF_DATE, bars_clean, restore_raw_folder
from riskgauge.runtime import create_scratch_dir
from riskgauge.sources.saved import overwrite_table
from riskgauge.sources.tables import read_table
from riskgauge.streaming.bars import FeatureStream


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and 21-day realised volatility."""
    bars = indicators.with_indicators(bars_clean(spark, data_dir))
    return bars.select(*DAY_KEY, "returns", "rv_21")


def ema_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-day EMAs of the close price and their difference."""
    bars = indicators.with_indicators(bars_clean(spark, data_dir))
    return bars.select(*DAY_KEY, "ema12", "ema26", "ema_signal")


def volume_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of daily volume over a 20-day rolling window."""
    bars = indicators.with_indicators(bars_clean(spark, data_dir))
    return bars.select(*DAY_KEY, "volume", "volume_z")


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true range, its 14-day average (ATR) and the ATR normalised by close price."""
    bars = indicators.with_indicators(bars_clean(spark, data_dir))
    return bars.select(*DAY_KEY, "true_range", "atr", "atr_norm")


def market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eight indicators over each instrument's full landed history."""
    return indicators.market_features(bars_clean(spark, data_dir))


def series_head(spark: SparkSession, data_dir: str, num_rows: int = 5) -> DataFrame:
    """Preview the first feature rows of each instrument."""
    head = take_first_rows(market_features(spark, data_dir), num_rows)
    return head.select("symbol", "row_no", "trade_date", *indicators.CHART_COLUMNS)


def ema_trend_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each day's trend direction and the EMA crossover days."""
    return indicators.compute_trend_flags(market_features(spark, data_dir))


def volume_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with volume more than two standard deviations from the rolling mean."""
    return indicators.detect_volume_shocks(market_features(spark, data_dir))


def save_market_features(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> str:
    """Write the feature table to a new directory for downstream jobs and return its path."""
    output_dir = create_scratch_dir(spark, "features")
    overwrite_table(market_features(spark, data_dir), output_dir, file_format)
    return output_dir


def market_features_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF_DATE,
    file_format: str = "csv",
) -> DataFrame:
    """Build and save the feature table from stored files, falling back to landed bars."""
    raw_dir = restore_raw_folder(spark, data_dir)
    landed = read_table(spark, data_dir, "daily_bars")
    output_dir = create_scratch_dir(spark, "features")
    return market.build_market_features(raw_dir, output_dir, landed, as_of, file_format)


def market_signals_job(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2023, 1, 1),
    end: date = date(2024, 1, 1),
) -> DataFrame:
    """Compute five exploratory signals for a date range, save them to CSV and profile them."""
    landed = read_table(spark, data_dir, "daily_bars")
    return market.explore_market_signals(
        landed, start, end, create_scratch_dir(spark, "signals")
    )


def indicator_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and indicator series for charts, read from the feature table's CSV output."""
    return market.chart_series(spark, save_market_features(spark, data_dir, "csv"))


def features_weekly_refresh(
    spark: SparkSession, data_dir: str, since: date = date(2025, 12, 25)
) -> DataFrame:
    """Merge the bars fetched on or after ``since`` and return the feature rows they can affect."""
    landed = read_table(spark, data_dir, "daily_bars")
    store = FeatureStore(spark, create_scratch_dir(spark, "features"))
    store.fill(landed.filter(landed.fetched_at < timestamp_ntz_literal(since)))
    return store.refresh(landed, since).select(*DAY_KEY, "refresh_from", *INDICATORS)


def stream_market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all bars as a stream and return the resulting feature table."""
    job = FeatureStream(spark, create_scratch_dir(spark, "feature-stream"))
    features = job.replay(read_table(spark, data_dir, "daily_bars"), "fetched_at")
    return features.select(*DAY_KEY, "close_price", *INDICATORS)


def point_in_time_features(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2025, 12, 25),
    last_run: date = date(2025, 12, 31),
) -> DataFrame:
    """Return each feature row version seen by the daily runs, with the run dates it was valid for."""
    landed = read_table(spark, data_dir, "daily_bars")
    return build_feature_versions(
        landed, first_run, last_run, create_scratch_dir(spark, "versions")
    ).drop("bar_no")
