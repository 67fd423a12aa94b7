"""The results of :mod:`riskgauge.plans.features`, stated in DuckDB SQL."""

from riskgauge.columns import OHLCV_COLUMNS, INDICATORS
from riskgauge.plans.bars_sql import BARS_CLEAN, BARS_MATERIALIZE

SYMBOL_WINDOW = "PARTITION BY symbol ORDER BY trade_date"


def ema_sql(expr: str, span: int, window: str = SYMBOL_WINDOW) -> str:
    """Return SQL for an EMA truncated to the last 25 spans; older values have weight below 1e-21."""
    frame = f"OVER ({window} ROWS {25 * span} PRECEDING)"
    decay = f"({span - 1}::DOUBLE / {span + 1})"
    weighted_sum = (
        f"list_reduce(list({expr}) {frame}, lambda total, x: total * {decay} + x)"
    )
    return f"({weighted_sum} * (1 - {decay}) / (1 - pow({decay}, count(*) {frame})))"


def _rolling(agg_func: str, expr: str, window_size: int) -> str:
    frame = f"OVER ({SYMBOL_WINDOW} ROWS {window_size - 1} PRECEDING)"
    return f"if(count({expr}) {frame} = {window_size}, list_{agg_func}(list({expr}) {frame}), NULL)"


def _pct_change_sql(periods: int) -> str:
    return f"close_price / nullif(lag(close_price, {periods}) OVER ({SYMBOL_WINDOW}), 0) - 1"


def _raw_indicators_sql(bars_query: str) -> str:
    return f"""
    SELECT *, ema12 - ema26 AS ema_signal, atr / nullif(close_price, 0) AS atr_norm FROM (
        SELECT *, sqrt({_rolling("sum", "returns * returns", 21)}) AS rv_21,
               {ema_sql("close_price", 12)} AS ema12,
               {ema_sql("close_price", 26)} AS ema26,
               (volume - {_rolling("avg", "volume", 20)})
                   / nullif({_rolling("stddev_samp", "volume", 20)}, 0) AS volume_z,
               {_rolling("avg", "true_range", 14)} AS atr
        FROM (
            SELECT *, {_pct_change_sql(1)} AS returns,
                   greatest(high_price - low_price,
                            abs(high_price - lag(close_price) OVER ({SYMBOL_WINDOW})),
                            abs(low_price - lag(close_price) OVER ({SYMBOL_WINDOW}))) AS true_range
            FROM ({bars_query})))"""


def features_sql_for(bars_query: str) -> str:
    """Return SQL that builds the feature table from the clean bars selected by ``bars_query``."""
    forward_filled = (
        f"last_value({c} IGNORE NULLS) OVER ({SYMBOL_WINDOW}) AS {c}"
        for c in INDICATORS
    )
    return f"""
    SELECT * FROM (
        SELECT symbol, trade_date, {", ".join(OHLCV_COLUMNS)}, {", ".join(forward_filled)}
        FROM ({_raw_indicators_sql(bars_query)}))
    WHERE COLUMNS(*) IS NOT NULL"""


_RAW_INDICATORS = _raw_indicators_sql(BARS_CLEAN)

REALIZED_VOLATILITY = (
    f"SELECT symbol, trade_date, returns, rv_21 FROM ({_RAW_INDICATORS})"
)
EMA_SIGNAL = (
    f"SELECT symbol, trade_date, ema12, ema26, ema_signal FROM ({_RAW_INDICATORS})"
)
VOLUME_ZSCORE = f"SELECT symbol, trade_date, volume, volume_z FROM ({_RAW_INDICATORS})"
AVERAGE_TRUE_RANGE = (
    f"SELECT symbol, trade_date, true_range, atr, atr_norm FROM ({_RAW_INDICATORS})"
)

MARKET_FEATURES = features_sql_for(BARS_CLEAN)
MARKET_FEATURES_JOB = features_sql_for(BARS_MATERIALIZE)

STREAM_MARKET_FEATURES = f"""
SELECT symbol, trade_date, close_price, {", ".join(INDICATORS)} FROM ({MARKET_FEATURES})"""

SERIES_HEAD = f"""
SELECT symbol, (row_number() OVER ({SYMBOL_WINDOW}))::INT AS row_no, trade_date,
       close_price, rv_21, ema_signal, volume_z, atr_norm
FROM ({MARKET_FEATURES}) QUALIFY row_no <= 5"""

EMA_TREND_FLAGS = f"""
WITH trends AS (
    SELECT symbol, trade_date,
           CASE WHEN abs(ema_signal) <= 1e-9 * abs(ema26) THEN 0
                WHEN ema_signal > 0 THEN 1 ELSE -1 END AS trend
    FROM ({MARKET_FEATURES}))
SELECT *, coalesce(trend = -lag(nullif(trend, 0) IGNORE NULLS) OVER ({SYMBOL_WINDOW}), false) AS crossed
FROM trends"""

VOLUME_SHOCKS = f"""
SELECT symbol, trade_date, volume, volume_z, if(volume_z > 2, 'surge', 'slump') AS direction
FROM ({MARKET_FEATURES}) WHERE volume_z > 2 OR volume_z < -2"""

INDICATOR_SERIES_JOB = f"""
SELECT symbol, trade_date, indicator, reading FROM ({MARKET_FEATURES})
UNPIVOT (reading FOR indicator IN (close_price, rv_21, ema_signal, volume_z, atr_norm))"""

MARKET_SIGNALS_JOB = f"""
WITH period AS (
    SELECT *, {_pct_change_sql(1)} AS returns FROM ({BARS_CLEAN})
    WHERE trade_date >= DATE '2023-01-01' AND trade_date < DATE '2024-01-01')
SELECT symbol, trade_date, close_price, returns,
       {_rolling("stddev_samp", "returns", 20)} AS volatility_20d,
       {_pct_change_sql(10)} AS momentum_10d,
       volume / nullif({_rolling("avg", "volume", 20)}, 0) AS volume_anomaly,
       4 * {_rolling("stddev_samp", "close_price", 20)}
           / nullif({_rolling("avg", "close_price", 20)}, 0) AS bb_width,
       close_price / nullif({ema_sql("close_price", 50)}, 0) - 1 AS trend_ema_50
FROM period"""

FEATURES_WEEKLY_REFRESH = f"""
WITH starts AS (
    SELECT symbol, min(trade_date) AS refresh_from FROM daily_bars
    WHERE fetched_at >= TIMESTAMP '2025-12-25' GROUP BY symbol)
SELECT symbol, trade_date, refresh_from, {", ".join(INDICATORS)}
FROM ({MARKET_FEATURES}) JOIN starts USING (symbol) WHERE trade_date >= refresh_from"""
