"""The results of :mod:`riskgauge.plans.verdicts`, stated in DuckDB SQL."""

from riskgauge.columns import ALL_FEATURES, NEWS_SIGNALS
from riskgauge.plans.features_sql import MARKET_FEATURES_JOB
from riskgauge.plans.history_sql import LEAD_TIME_COLUMNS, RISK_HISTORY_UPSERT
from riskgauge.plans.regimes_sql import (
    MERGE_FEATURES,
    RISK_NAMES,
    SENTIMENT_TRAINING_FRAME,
    TRAINING_FRAME,
    training_frame_sql,
)
from riskgauge.plans.sentiment_sql import DAILY_SENTIMENT_JOB, signals_sql

_TREE_NODES = """
SELECT tree_id, model_name, boost_round, risk_class, generate_subscripts(nodes, 1) - 1 AS place,
       unnest(nodes, recursive := true)
FROM risk_trees"""

_FEATURE_VALUES = """
SELECT * FROM frame
UNPIVOT (feature_value FOR feature IN (COLUMNS(* EXCLUDE (symbol, trade_date, risk_label))))"""


def _latest_per_symbol_sql(input_sql: str) -> str:
    return f"FROM ({input_sql}) QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)"


def _staged_predictions_sql(input_sql: str, model_filter: str) -> str:
    """Build SQL that scores every input row after each boosting round of the matching models."""
    return f"""
    WITH RECURSIVE frame AS MATERIALIZED ({input_sql}),
    readings AS MATERIALIZED ({_FEATURE_VALUES}),
    tree_nodes AS MATERIALIZED (FROM ({_TREE_NODES}) WHERE {model_filter}),
    walk AS (
        SELECT symbol, trade_date, risk_label, tree_id, place FROM frame, tree_nodes WHERE place = 0
        UNION ALL
        SELECT symbol, trade_date, walk.risk_label, tree_id,
               if(feature_value <= threshold, left_node, right_node)
        FROM walk JOIN tree_nodes USING (tree_id, place)
        JOIN readings USING (symbol, trade_date, feature)),
    margins AS (
        SELECT symbol, trade_date, risk_label, model_name, boost_round,
               [sum(sum(leaf_value) FILTER (risk_class = 0)) OVER so_far,
                sum(sum(leaf_value) FILTER (risk_class = 1)) OVER so_far,
                sum(sum(leaf_value) FILTER (risk_class = 2)) OVER so_far] AS m
        FROM walk JOIN tree_nodes USING (tree_id, place) WHERE feature IS NULL
        GROUP BY symbol, trade_date, risk_label, model_name, boost_round
        WINDOW so_far AS (PARTITION BY symbol, trade_date, model_name ORDER BY boost_round))
    SELECT *, (list_position(m, list_max(m)) - 1)::INT AS prediction,
           exp(m[1]) + exp(m[2]) + exp(m[3]) AS total,
           exp(m[1]) / total AS p_low, exp(m[2]) / total AS p_medium, exp(m[3]) / total AS p_high
    FROM margins"""


def _predictions_sql(input_sql: str, model_name: str) -> str:
    return f"""
    SELECT symbol, trade_date, risk_label, prediction, p_low, p_medium, p_high
    FROM ({_staged_predictions_sql(input_sql, f"model_name = '{model_name}'")})
    QUALIFY boost_round = max(boost_round) OVER ()"""


def _shapley_values_sql(input_sql: str) -> str:
    """Build SQL for exact Shapley values, summing over all feature subsets on each leaf's path."""
    return f"""
    WITH RECURSIVE frame AS MATERIALIZED ({input_sql}),
    readings AS MATERIALIZED ({_FEATURE_VALUES}),
    tree_nodes AS (FROM ({_TREE_NODES}) WHERE model_name = 'full' AND risk_class = 2),
    ancestry AS (
        SELECT tree_id * 64 + place AS leaf, leaf_value AS worth, tree_id, place, train_rows
        FROM tree_nodes WHERE feature IS NULL
        UNION ALL
        SELECT leaf, worth, p.tree_id, p.place, p.train_rows
        FROM ancestry c JOIN tree_nodes p
          ON p.tree_id = c.tree_id AND c.place IN (p.left_node, p.right_node)),
    conditions AS MATERIALIZED (
        SELECT leaf, worth, feature, product(c.train_rows / p.train_rows) AS share,
               max(if(c.place = right_node, threshold, '-inf'::DOUBLE)) AS above,
               min(if(c.place = left_node, threshold, 'inf'::DOUBLE)) AS at_most,
               1 << (row_number() OVER (PARTITION BY leaf ORDER BY feature) - 1) AS flag,
               (count(*) OVER (PARTITION BY leaf))::INT AS d
        FROM ancestry c JOIN tree_nodes p
          ON p.tree_id = c.tree_id AND c.place IN (p.left_node, p.right_node)
        GROUP BY leaf, worth, feature),
    worths AS MATERIALIZED (
        SELECT leaf, met, known, bit_count(known)::INT AS size,
               worth * product(if(known & flag > 0, (met & flag > 0)::INT, share)) AS v
        FROM conditions, range(32) a(met), range(32) b(known)
        WHERE met < 1 << d AND known < 1 << d GROUP BY leaf, worth, met, known),
    shares AS MATERIALIZED (
        SELECT leaf, met, feature,
               sum(CASE WHEN known & flag > 0 THEN v * factorial(size - 1) * factorial(d - size)
                        ELSE -v * factorial(size) * factorial(d - size - 1) END
                   / factorial(d)) AS part
        FROM worths JOIN conditions USING (leaf) GROUP BY ALL),
    patterns AS (
        SELECT symbol, trade_date, leaf,
               bit_or(if(feature_value > above AND feature_value <= at_most, flag, 0)) AS met
        FROM readings JOIN conditions USING (feature) GROUP BY ALL),
    sums AS (
        SELECT symbol, trade_date, feature, sum(part) AS total
        FROM patterns JOIN shares USING (leaf, met) GROUP BY ALL)
    SELECT symbol, trade_date, feature, feature_value, coalesce(total, 0) AS shapley_value,
           (SELECT sum(leaf.leaf_value * leaf.train_rows / root.train_rows)
            FROM tree_nodes leaf JOIN tree_nodes root USING (tree_id)
            WHERE root.place = 0) AS base_value
    FROM readings LEFT JOIN sums USING (symbol, trade_date, feature)"""


def _verdicts_sql(input_sql: str, model_name: str) -> str:
    return f"""
    SELECT symbol, trade_date, prediction, {RISK_NAMES}[prediction + 1] AS verdict,
           p_low, p_medium, p_high
    FROM ({_predictions_sql(_latest_per_symbol_sql(input_sql), model_name)})"""


PREDICT_RISK = _predictions_sql(SENTIMENT_TRAINING_FRAME, "full")
SHAPLEY_VALUES = _shapley_values_sql(SENTIMENT_TRAINING_FRAME)
STREAM_RISK_VERDICTS = _verdicts_sql(TRAINING_FRAME, "market")
NEXT_DAY_RISK = _verdicts_sql(
    f"SELECT *, NULL AS risk_label FROM ({MERGE_FEATURES})", "full"
)

SHAPLEY_IMPORTANCE = f"""
SELECT feature, count(*) AS row_count, avg(abs(shapley_value)) AS mean_abs_shapley,
       avg(shapley_value) AS mean_shapley,
       (row_number() OVER (ORDER BY avg(abs(shapley_value)) DESC, feature))::INT AS importance_rank
FROM ({SHAPLEY_VALUES}) GROUP BY feature"""

SHAPLEY_SUMMARY = f"""
SELECT feature, round(shapley_value / 0.02)::INT AS band, count(*) AS day_count,
       avg(shapley_value) AS mean_shapley, avg(feature_value) AS mean_feature_value
FROM ({SHAPLEY_VALUES}) GROUP BY ALL"""

STAGED_LOGLOSS = f"""
SELECT model_name, boost_round, count(symbol) AS row_count,
       avg(-ln(greatest([p_low, p_medium, p_high][risk_label + 1], 1e-15)))
           FILTER (symbol IS NOT NULL) AS logloss,
       avg((prediction = risk_label)::INT) AS accuracy
FROM (SELECT DISTINCT model_name, boost_round FROM risk_trees)
LEFT JOIN ({_staged_predictions_sql(SENTIMENT_TRAINING_FRAME, "true")}) USING (model_name, boost_round)
GROUP BY ALL"""

CRISIS_BACKTEST_JOB = f"""
WITH scored AS ({PREDICT_RISK})
SELECT symbol, {LEAD_TIME_COLUMNS}
FROM (SELECT DISTINCT symbol FROM scored)
LEFT JOIN (FROM scored WHERE trade_date BETWEEN DATE '2020-02-01' AND DATE '2020-03-23')
USING (symbol) GROUP BY symbol"""

CACHED_RISK_JOB = f"""
SELECT verdicts.*, feature AS top_feature, shapley_value AS top_shapley,
       entry_id IS NOT NULL AS replaced
FROM ({_verdicts_sql(SENTIMENT_TRAINING_FRAME, "full")}) verdicts
JOIN ({_shapley_values_sql(_latest_per_symbol_sql(SENTIMENT_TRAINING_FRAME))}) USING (symbol, trade_date)
LEFT JOIN ({RISK_HISTORY_UPSERT}) USING (symbol, trade_date)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY abs(shapley_value) DESC, feature) = 1"""

MARKET_ONLY_RISK_JOB = f"""
WITH fresh AS (SELECT * EXCLUDE (verdict) FROM ({STREAM_RISK_VERDICTS}))
SELECT *, true AS is_new FROM fresh
UNION ALL
SELECT * EXCLUDE (entry_id), false
FROM ({RISK_HISTORY_UPSERT}) ANTI JOIN fresh USING (symbol, trade_date)"""

SAVED_FILES_RISK_JOB = f"""
WITH saved AS MATERIALIZED ({MARKET_FEATURES_JOB}),
lagged AS MATERIALIZED ({training_frame_sql("FROM saved", signals_sql(DAILY_SENTIMENT_JOB))})
SELECT symbol, trade_date, close_price, risk_label, {", ".join(NEWS_SIGNALS)},
       prediction, p_low, p_medium, p_high
FROM lagged JOIN ({_predictions_sql("FROM lagged", "full")}) USING (symbol, trade_date, risk_label)
JOIN saved USING (symbol, trade_date)"""


def _run_as_of_sql(run_date: str) -> str:
    return f"""(
    WITH daily_bars AS (FROM main.daily_bars WHERE fetched_at::DATE <= DATE '{run_date}'),
    headlines AS (FROM main.headlines WHERE landed_at::DATE <= DATE '{run_date}'),
    newest AS MATERIALIZED ({_latest_per_symbol_sql(SENTIMENT_TRAINING_FRAME)})
    SELECT DATE '{run_date}' AS run_date, symbol, trade_date, risk_label, {", ".join(ALL_FEATURES)},
           prediction, p_low, p_medium, p_high
    FROM newest JOIN ({_predictions_sql("FROM newest", "full")}) USING (symbol, trade_date, risk_label))
    """


POINT_IN_TIME_REPLAY_JOB = "UNION ALL".join(
    _run_as_of_sql(f"2025-12-{day}") for day in range(25, 32)
)
