"""The results of :mod:`riskgauge.plans.history`, stated in DuckDB SQL."""

from riskgauge.plans.features_sql import SYMBOL_WINDOW, MARKET_FEATURES
from riskgauge.plans.news_sql import DEDUP_HEADLINES
from riskgauge.plans.regimes_sql import (
    LABELLED_FEATURES,
    REGIME_EPISODES,
    RISK_NAMES,
    RISK_THRESHOLDS,
    WALK_FORWARD_FOLDS,
)
from riskgauge.plans.sentiment_sql import DAILY_SENTIMENT

LEAD_TIME_COLUMNS = """
count(trade_date) AS scored_days,
min(trade_date) FILTER (prediction = 2) AS first_signal,
min(trade_date) FILTER (risk_label = 2) AS actual_start,
CASE WHEN scored_days = 0 THEN 'no_data' WHEN first_signal IS NULL THEN 'no_signal'
     WHEN actual_start IS NULL THEN 'no_regime' ELSE 'measured' END AS outcome,
(actual_start - first_signal)::INT AS lead_days"""

RISK_HISTORY_UPSERT = """
SELECT symbol, trade_date, entry_id, prediction, p_low, p_medium, p_high
FROM risk_log WHERE prediction IN (0, 1, 2)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY run_at DESC, entry_id DESC) = 1
"""

LATEST_VERDICT = f"""
SELECT symbol, trade_date, prediction, {RISK_NAMES}[prediction + 1] AS verdict,
       p_low, p_medium, p_high
FROM ({RISK_HISTORY_UPSERT}) QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)"""

STREAM_VERDICT_COUNTS = f"""
SELECT trade_date, count(*) FILTER (prediction = 0) AS low_count,
       count(*) FILTER (prediction = 1) AS medium_count,
       count(*) FILTER (prediction = 2) AS high_count
FROM ({RISK_HISTORY_UPSERT}) GROUP BY trade_date"""

LABELLED_PREDICTIONS = f"""
SELECT * FROM (
    SELECT *, lag(risk_label) OVER ({SYMBOL_WINDOW}) AS previous_label FROM ({LABELLED_FEATURES}))
JOIN ({RISK_HISTORY_UPSERT}) USING (symbol, trade_date)"""

RISK_REGIME_SERIES = f"""
SELECT symbol, trade_date, close_price, risk_label, prediction, p_high FROM ({LABELLED_PREDICTIONS})"""

VERDICT_MARKET_OUTCOMES = f"""
WITH ahead AS (
    SELECT symbol, trade_date, lead(rv_21, 21) OVER ({SYMBOL_WINDOW}) AS last_rv,
           list(close_price) OVER ({SYMBOL_WINDOW} ROWS BETWEEN CURRENT ROW AND 21 FOLLOWING) AS path
    FROM ({MARKET_FEATURES})),
days AS (
    SELECT *, len(path) = 22 AND list_min(path) > 0 AS judged,
           list_max([1 - path[n] / list_max(path[:n]) FOR n IN generate_series(1, 22)]) AS fall
    FROM ahead JOIN ({RISK_HISTORY_UPSERT}) USING (symbol, trade_date))
SELECT symbol, prediction, count(*) AS day_count, count(*) FILTER (judged) AS judged_days,
       avg(path[22] / path[1] - 1) FILTER (judged) AS mean_return,
       avg(last_rv) FILTER (judged) AS mean_volatility,
       avg(fall) FILTER (judged) AS mean_drawdown, max(fall) FILTER (judged) AS worst_drawdown
FROM days GROUP BY ALL"""

CONFUSION_MATRIX = f"""
WITH cells AS (FROM unnest([0, 1, 2]) a(risk_label), unnest([0, 1, 2]) b(prediction))
SELECT risk_label, prediction, count(symbol) AS day_count
FROM cells LEFT JOIN ({LABELLED_PREDICTIONS}) USING (risk_label, prediction) GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
WITH counts AS (
    SELECT k, sum(day_count) FILTER (risk_label = k AND prediction = k) AS hits,
           sum(day_count) FILTER (prediction = k) AS called,
           (sum(day_count) FILTER (risk_label = k))::BIGINT AS support
    FROM ({CONFUSION_MATRIX}), unnest([0, 1, 2]) classes(k) GROUP BY k),
scores AS (
    SELECT *, coalesce(hits / nullif(called, 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           coalesce(support / nullif(sum(support) OVER (), 0), 0) AS w
    FROM counts)
SELECT {RISK_NAMES}[k + 1] AS report_line, p AS precision_score, r AS recall_score, f AS f1_score,
       support
FROM scores
UNION ALL SELECT 'accuracy', sum(r * w), sum(r * w), sum(r * w), sum(support)::BIGINT FROM scores
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM scores
UNION ALL SELECT 'weighted avg', sum(p * w), sum(r * w), sum(f * w), sum(support)::BIGINT
FROM scores
"""

PREDICTION_CALIBRATION = f"""
SELECT least(floor(p_high * 10), 9)::INT AS band, count(*) AS day_count, avg(p_high) AS mean_p_high,
       count(*) FILTER (risk_label = 2) / count(*) AS high_share
FROM ({LABELLED_PREDICTIONS}) WHERE p_high BETWEEN 0 AND 1 GROUP BY band"""

FOLD_METRICS = f"""
WITH days AS (SELECT *, [p_low, p_medium, p_high][risk_label + 1] AS p FROM ({LABELLED_PREDICTIONS})),
periods AS (
    SELECT fold, count(symbol) AS scored_rows,
           count(*) FILTER (prediction = risk_label) / nullif(scored_rows, 0) AS accuracy,
           count(*) FILTER (previous_label = risk_label) / nullif(scored_rows, 0)
               AS persistence_accuracy,
           avg(-ln(greatest(p, 1e-15))) FILTER (p BETWEEN 0 AND 1) AS logloss
    FROM ({WALK_FORWARD_FOLDS}) LEFT JOIN days ON trade_date BETWEEN valid_start AND valid_end
    GROUP BY fold)
SELECT *, avg(accuracy) OVER () AS mean_accuracy FROM periods"""

_CRISIS_WINDOW_DAYS = f"""
SELECT * FROM ({LABELLED_PREDICTIONS}) JOIN crisis_windows ON trade_date BETWEEN start_date AND end_date"""

CRISIS_LEAD_TIME = f"""
WITH wanted AS (SELECT DISTINCT symbol, window_name FROM ({RISK_HISTORY_UPSERT}), crisis_windows)
SELECT symbol, window_name, {LEAD_TIME_COLUMNS}
FROM wanted LEFT JOIN ({_CRISIS_WINDOW_DAYS}) USING (symbol, window_name) GROUP BY symbol, window_name"""

CRISIS_LEAD_SUMMARY = f"""
SELECT window_name, count(*) FILTER (outcome = 'no_data') AS no_data_count,
       count(*) FILTER (outcome = 'no_signal') AS no_signal_count,
       count(*) FILTER (outcome = 'no_regime') AS no_regime_count,
       count(*) FILTER (outcome = 'measured') AS measured_count,
       count(*) FILTER (lead_days > 0) AS early_count,
       avg(lead_days) AS mean_lead_days, median(lead_days)::DOUBLE AS median_lead_days
FROM crisis_windows LEFT JOIN ({CRISIS_LEAD_TIME}) USING (window_name) GROUP BY window_name"""

CRISIS_PEAK_LEAD_TIME = f"""
SELECT symbol, window_name, min(trade_date) FILTER (peak - rv_21 <= 1e-12) AS peak_date,
       max(rv_21) AS peak_rv_21, min(trade_date) FILTER (prediction = 2) AS first_signal,
       (peak_date - first_signal)::INT AS lead_days
FROM (SELECT *, max(rv_21) OVER (PARTITION BY symbol, window_name) AS peak FROM ({_CRISIS_WINDOW_DAYS}))
GROUP BY symbol, window_name"""

RUN_REPORT = f"""
WITH spans AS (
    SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date,
           count(*) FILTER (trade_date IN (SELECT news_date FROM ({DEDUP_HEADLINES}))) AS news_days
    FROM ({MARKET_FEATURES}) GROUP BY symbol)
SELECT symbol, value_count AS feature_rows, first_date, last_date, q33, q66, news_days,
       news_days / value_count AS news_share, news_days >= 100 AS enough_news,
       verdict, trade_date AS verdict_date
FROM spans JOIN ({RISK_THRESHOLDS}) USING (symbol) LEFT JOIN ({LATEST_VERDICT}) USING (symbol)"""

WARNING_OUTCOMES = f"""
WITH recorded AS (
    SELECT *, count(*) FILTER (prediction <> 2) OVER ({SYMBOL_WINDOW}) AS spell,
           max(trade_date) OVER (PARTITION BY symbol) AS last_date
    FROM ({RISK_REGIME_SERIES})),
warnings AS (
    SELECT symbol, last_date, min(trade_date) AS start_date, max(trade_date) AS end_date,
           count(*) AS day_count, count(*) FILTER (risk_label = 2) AS high_days,
           min(trade_date) FILTER (risk_label = 2) AS first_high
    FROM recorded WHERE prediction = 2 GROUP BY symbol, last_date, spell)
SELECT w.* EXCLUDE (last_date, first_high), e.start_date AS regime_start,
       (e.start_date - w.start_date)::INT AS lead_days,
       CASE WHEN high_days > 0 THEN ['late', 'on_time', 'early'][sign(lead_days) + 2]
            WHEN w.end_date = last_date THEN 'open' ELSE 'false_alarm' END AS outcome
FROM warnings w LEFT JOIN ({REGIME_EPISODES}) e
  ON e.symbol = w.symbol AND first_high BETWEEN e.start_date AND e.end_date"""

RESULTS_EXPORT_JOB = f"""
SELECT 'features' AS table_name, symbol, trade_date AS row_date,
       close_price, rv_21, ema_signal, volume_z, atr_norm
FROM ({MARKET_FEATURES})
UNION ALL BY NAME
SELECT 'sentiment' AS table_name, '' AS symbol, * RENAME (news_date AS row_date)
FROM ({DAILY_SENTIMENT})
UNION ALL BY NAME
SELECT 'history' AS table_name, * EXCLUDE (entry_id) RENAME (trade_date AS row_date)
FROM ({RISK_HISTORY_UPSERT})"""
