"""The results of :mod:`riskgauge.plans.regimes`, stated in DuckDB SQL."""

from collections.abc import Sequence

from riskgauge import columns
from riskgauge.plans.features_sql import SYMBOL_WINDOW, MARKET_FEATURES
from riskgauge.plans.sentiment_sql import SENTIMENT_SIGNALS

RISK_NAMES = "['Low Risk', 'Medium Risk', 'High Risk']"

_RISK_LABEL_EXPR = "CASE WHEN rv_21 < q33 THEN 0 WHEN rv_21 < q66 THEN 1 WHEN q66 IS NOT NULL THEN 2 END"


def _thresholds_sql(source_query: str, group_keys: str = "symbol") -> str:
    def quantile_sql(percentile: int) -> str:
        scaled_index = f"({percentile} * (len(v) - 1))"
        lower = f"v[{scaled_index} // 100 + 1]"
        upper = f"v[({scaled_index} + 99) // 100 + 1]"
        return f"{lower} + ({upper} - {lower}) * ({scaled_index} % 100) / 100"

    return f"""
    SELECT {group_keys}, len(v) AS value_count, {quantile_sql(33)} AS q33, {quantile_sql(66)} AS q66
    FROM (SELECT {group_keys}, list(rv_21 ORDER BY rv_21) AS v FROM ({source_query}) GROUP BY {group_keys})"""


def labelled(features_query: str) -> str:
    """Build SQL that adds a ``risk_label`` column to the result of ``features_query``."""
    return f"""
    WITH features AS ({features_query})
    SELECT features.*, {_RISK_LABEL_EXPR} AS risk_label
    FROM features JOIN ({_thresholds_sql("FROM features")}) USING (symbol)"""


def _lagged_features_sql(source_query: str, feature_names: Sequence[str]) -> str:
    lag_exprs = ", ".join(
        f"lag({name}) OVER ({SYMBOL_WINDOW}) AS {name}" for name in feature_names
    )
    return f"""
    SELECT symbol, trade_date, {lag_exprs}, risk_label FROM ({source_query})
    QUALIFY row_number() OVER ({SYMBOL_WINDOW}) > 1"""


def _join_signals_sql(features_query: str, signals_query: str) -> str:
    return f"""
    SELECT days.*, {", ".join(f"coalesce({name}, 0) AS {name}" for name in columns.NEWS_SIGNALS)}
    FROM ({features_query}) days LEFT JOIN ({signals_query}) ON trade_date = news_date"""


def training_frame_sql(features_query: str, signals_query: str) -> str:
    """Build SQL for the eight-feature training frame from market feature and signal queries."""
    return _lagged_features_sql(
        _join_signals_sql(labelled(features_query), signals_query), columns.ALL_FEATURES
    )


LABELLED_FEATURES = labelled(MARKET_FEATURES)
RISK_THRESHOLDS = _thresholds_sql(MARKET_FEATURES)

RISK_LABELS = f"""
SELECT symbol, trade_date, rv_21, risk_label, {RISK_NAMES}[risk_label + 1] AS risk_name
FROM ({LABELLED_FEATURES})"""

LABEL_DISTRIBUTION = f"""
SELECT symbol, risk_label, count(*) AS day_count,
       count(*) / sum(count(*)) OVER (PARTITION BY symbol) AS share, avg(rv_21) AS mean_rv_21
FROM ({RISK_LABELS}) GROUP BY symbol, risk_label"""

REGIME_EPISODES = f"""
WITH days AS (
    SELECT *, row_number() OVER ({SYMBOL_WINDOW})
              - row_number() OVER (PARTITION BY symbol, risk_label ORDER BY trade_date) AS spell
    FROM ({RISK_LABELS}))
SELECT symbol, min(trade_date) AS start_date, max(trade_date) AS end_date, risk_label,
       count(*) AS day_count, max(rv_21) AS peak_rv_21,
       lead(risk_label) OVER (PARTITION BY symbol ORDER BY min(trade_date)) AS next_label
FROM days GROUP BY symbol, risk_label, spell"""

REGIME_TRANSITIONS = f"""
SELECT symbol, risk_label, next_label, count(*) AS day_count,
       count(*) / sum(count(*)) OVER (PARTITION BY symbol, risk_label) AS share
FROM (SELECT *, lead(risk_label) OVER ({SYMBOL_WINDOW}) AS next_label FROM ({RISK_LABELS}))
WHERE next_label IS NOT NULL GROUP BY symbol, risk_label, next_label"""

REGIME_BREADTH = f"""
SELECT trade_date, count(*) FILTER (risk_label = 0) AS low_count,
       count(*) FILTER (risk_label = 1) AS medium_count,
       count(*) FILTER (risk_label = 2) AS high_count, high_count / count(*) AS high_share,
       count(*) FILTER (risk_label = 2 AND earlier < 2) AS entered_high
FROM (SELECT *, lag(risk_label) OVER ({SYMBOL_WINDOW}) AS earlier FROM ({RISK_LABELS}))
GROUP BY trade_date"""

CRISIS_WINDOW_FEATURES = f"""
SELECT window_name, symbol, trade_date, close_price, rv_21, ema_signal, volume_z, atr_norm,
       risk_label
FROM ({LABELLED_FEATURES}) JOIN crisis_windows ON trade_date BETWEEN start_date AND end_date"""

TRAINING_FRAME = _lagged_features_sql(LABELLED_FEATURES, columns.MARKET_FEATURES)

_FEATURES_WITH_SIGNALS = _join_signals_sql(LABELLED_FEATURES, SENTIMENT_SIGNALS)

MERGE_FEATURES = f"""
SELECT symbol, trade_date, {", ".join(columns.ALL_FEATURES)} FROM ({_FEATURES_WITH_SIGNALS})"""

SENTIMENT_TRAINING_FRAME = training_frame_sql(MARKET_FEATURES, SENTIMENT_SIGNALS)

WALK_FORWARD_FOLDS = f"""
WITH days AS (
    SELECT trade_date, count(*) AS day_rows, row_number() OVER (ORDER BY trade_date) - 1 AS place,
           count(*) OVER () AS n
    FROM ({TRAINING_FRAME}) GROUP BY trade_date),
roles AS (
    SELECT *, place < n - (6 - fold) * (n // 6) AS trains
    FROM days, (SELECT unnest([1, 2, 3, 4, 5]) AS fold)
    WHERE place < n - (5 - fold) * (n // 6))
SELECT fold, max(trade_date) FILTER (trains) AS train_end,
       min(trade_date) FILTER (NOT trains) AS valid_start, max(trade_date) AS valid_end,
       (sum(day_rows) FILTER (trains))::BIGINT AS train_rows,
       (sum(day_rows) FILTER (NOT trains))::BIGINT AS valid_rows
FROM roles GROUP BY fold"""

FOLD_CLASS_WEIGHTS = f"""
WITH fits AS (
    SELECT fold AS fit_no, valid_start FROM ({WALK_FORWARD_FOLDS})
    UNION ALL SELECT 6, DATE 'infinity')
SELECT fit_no, risk_label, count(*) AS class_rows,
       sum(count(*)) OVER fit / (count(*) * count(*) OVER fit) AS class_weight
FROM ({TRAINING_FRAME}) JOIN fits ON trade_date < valid_start
GROUP BY fit_no, risk_label WINDOW fit AS (PARTITION BY fit_no)"""


def _scaled(name: str) -> str:
    mean = f"avg({name}) FILTER (is_training) OVER (PARTITION BY symbol)"
    stddev = f"stddev_pop({name}) FILTER (is_training) OVER (PARTITION BY symbol)"
    return f"if({stddev} >= 1e-8, ({name} - {mean}) / {stddev}, NULL) AS {name}_scaled"


SCALED_FEATURES = f"""
SELECT symbol, trade_date, is_training, {", ".join(map(_scaled, columns.MARKET_FEATURES))}
FROM (
    SELECT *, trade_date < (SELECT max(valid_start) FROM ({WALK_FORWARD_FOLDS})) AS is_training
    FROM ({TRAINING_FRAME}))"""

_FROM_FOLD_TRAINING_DAYS = "FROM days JOIN folds ON trade_date < valid_start"

PAST_ONLY_RISK_LABELS = f"""
WITH days AS (SELECT *, row_number() OVER ({SYMBOL_WINDOW}) AS row_no FROM ({RISK_LABELS})),
folds AS ({WALK_FORWARD_FOLDS})
SELECT symbol, trade_date, fold, q33, q66, {_RISK_LABEL_EXPR} AS past_label, risk_label
FROM days JOIN folds ON trade_date BETWEEN valid_start AND valid_end
LEFT JOIN ({_thresholds_sql(_FROM_FOLD_TRAINING_DAYS, "symbol, fold")}) USING (symbol, fold)
WHERE row_no > 1"""

EXACT_FEATURE_DRIFT = f"""
WITH readings AS (
    SELECT fold, feature, reading, trade_date < valid_start AS trains
    FROM (
        FROM ({SENTIMENT_TRAINING_FRAME})
        UNPIVOT (reading FOR feature IN ({", ".join(columns.ALL_FEATURES)})))
    JOIN ({WALK_FORWARD_FOLDS}) ON trade_date <= valid_end),
gaps AS (
    SELECT *, sum(trains::INT) OVER below / sum(trains::INT) OVER whole
              - sum(1 - trains::INT) OVER below / sum(1 - trains::INT) OVER whole AS gap
    FROM readings
    WINDOW whole AS (PARTITION BY fold, feature), below AS (whole ORDER BY round(reading, 8)))
SELECT fold, feature, count(*) FILTER (trains) AS train_rows,
       count(*) FILTER (NOT trains) AS valid_rows, avg(reading) FILTER (trains) AS train_mean,
       avg(reading) FILTER (NOT trains) AS valid_mean, max(abs(gap)) AS drift
FROM gaps GROUP BY fold, feature"""
