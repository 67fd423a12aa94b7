"""Build model frames that pair each day's label with the previous trading day's features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgauge.columns import (
    ALL_FEATURES,
    DAY_KEY,
    MARKET_FEATURES,
    NEWS_SIGNALS,
    quoted,
    require_columns,
)
from riskgauge.functions.series import PER_SYMBOL
from riskgauge.operators.labels import with_label_and_thresholds, with_risk_label
from riskgauge.operators.rows import is_complete, select_with_completeness_marker

NEUTRAL_SENTIMENT_COLUMN = "sentiment_neg_prob"
MIN_STDDEV = 1e-8


def lag_features(
    df: DataFrame, feature_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Lag ``feature_cols`` by one row per symbol to prevent same-day leakage.

    Each symbol's first row has no previous values and is dropped. Columns in ``keep`` are passed
    through without a lag.
    """
    require_columns(df, [*DAY_KEY, *feature_cols, *keep], "the feature table")
    lagged = df.withColumns(_previous(feature_cols))
    quoted_cols = list(map(quoted, feature_cols))
    return lagged.select(*DAY_KEY, *quoted_cols, *keep).dropna(subset=quoted_cols)


def training_frame(
    features: DataFrame,
    feature_cols: Sequence[str] = MARKET_FEATURES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Pair each day's ``risk_label`` with lagged features, labelling before any row is dropped.

    A row is dropped if any column of ``features`` is null or NaN after lagging. If the table is
    known to be complete, apply :func:`select_model_inputs` first so Spark can prune unused columns.
    """
    label_source = "risk_label" if "risk_label" in features.columns else "rv_21"
    require_columns(
        features, [*DAY_KEY, *feature_cols, label_source], "the feature table"
    )
    inputs = select_with_completeness_marker(
        features, [*DAY_KEY, *feature_cols, label_source, *keep]
    )
    frame = with_risk_label(inputs, alongside=_previous(feature_cols))
    complete_rows = frame.dropna(subset=list(map(quoted, frame.columns)))
    return complete_rows.select(
        *DAY_KEY, *map(quoted, feature_cols), "risk_label", *keep
    )


def frame_with_thresholds(
    features: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Build the :func:`training_frame` of an unlabelled table, plus one threshold row per symbol.

    Only the extra rows have ``thresholds``, the cut points used to label that symbol. Each is the
    symbol's first day, which has no lagged features and so never appears in a training frame.
    """
    require_columns(features, [*DAY_KEY, *feature_cols, "rv_21"], "the feature table")
    inputs = select_with_completeness_marker(
        features, [*DAY_KEY, *feature_cols, "rv_21"]
    )
    days = with_label_and_thresholds(inputs, _previous(feature_cols))
    should_keep = is_complete(days, [*inputs.columns, "risk_label"]) | F.isnotnull(
        "thresholds"
    )
    return days.filter(should_keep).select(
        *DAY_KEY, *map(quoted, feature_cols), "risk_label", "thresholds"
    )


def with_positional_features(
    features: DataFrame, feature_cols: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Rename columns by position and return the table with the new names of ``feature_cols``.

    Only the key columns and the label source keep their names, so caller-supplied names cannot be
    misparsed or collide with columns that a job adds.
    """
    label_source = "risk_label" if "risk_label" in features.columns else "rv_21"
    preserved_cols = [*DAY_KEY, label_source]
    require_columns(features, [*preserved_cols, *feature_cols], "the feature table")
    other_cols = [
        name
        for name in features.columns
        if name not in (*preserved_cols, *feature_cols)
    ]
    aliases = [
        f"feature_{position}" for position in range(len(feature_cols) + len(other_cols))
    ]
    renamed = features.select(
        *preserved_cols, *map(quoted, [*feature_cols, *other_cols])
    ).toDF(*preserved_cols, *aliases)
    return renamed, aliases[: len(feature_cols)]


def select_model_inputs(
    features: DataFrame, feature_cols: Sequence[str] = MARKET_FEATURES
) -> DataFrame:
    """Select the columns of an unlabelled table needed to build a frame from ``feature_cols``."""
    return features.select(*DAY_KEY, "rv_21", *feature_cols)


def _previous(feature_cols: Sequence[str]) -> dict[str, Column]:
    return {name: PER_SYMBOL.previous(quoted(name)) for name in feature_cols}


def join_news_days(
    df: DataFrame, daily_news: DataFrame, on: str = "trade_date"
) -> DataFrame:
    """Left-join a table with one row per ``news_date``, using the date column ``on`` as the key.

    The news table grows by only 365 narrow rows a year, so it is broadcast and the market data
    keeps its partitioning.
    """
    return df.join(
        F.broadcast(daily_news.withColumnRenamed("news_date", on)), on, "left"
    )


def with_news_signals(
    df: DataFrame, signals: DataFrame, on: str = "trade_date"
) -> DataFrame:
    """Add the five news signals for the date column ``on``, filling dates without news with 0."""
    joined = join_news_days(df, signals.select("news_date", *NEWS_SIGNALS), on)
    return joined.fillna(0.0, list(NEWS_SIGNALS))


def build_sentiment_training_frame(
    features: DataFrame, signals: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the training frame with all eight features; adding news does not affect rows or labels.

    Signals are joined after the lag, on the previous row's date, to keep them out of the window
    operations.
    """
    dated_features = features.withColumn("feature_date", F.col("trade_date"))
    frame = training_frame(dated_features, [*MARKET_FEATURES, "feature_date"], keep)
    return with_news_signals(frame, signals, on="feature_date").select(
        *DAY_KEY, *ALL_FEATURES, "risk_label", *keep
    )


def with_neutral_sentiment(features: DataFrame) -> DataFrame:
    """Add a constant sentiment feature, for analyzing a period with no news data."""
    return features.withColumn(NEUTRAL_SENTIMENT_COLUMN, F.lit(0.0))


def get_latest_rows(df: DataFrame, also: Column | None = None) -> DataFrame:
    """Return each symbol's most recent row, plus any rows matching the condition ``also``."""
    flagged = df.withColumn("_is_latest", PER_SYMBOL.following("trade_date").isNull())
    should_keep = F.col("_is_latest") if also is None else F.col("_is_latest") | also
    return flagged.filter(should_keep).drop("_is_latest")


def standardize(
    df: DataFrame,
    feature_cols: Sequence[str],
    fit_condition: Column | None = None,
    suffix: str = "",
) -> DataFrame:
    """Compute per-symbol z-scores using the mean and population standard deviation.

    The statistics are fitted on rows matching ``fit_condition``, or on all rows by default. A score
    is null if the symbol has no such rows or the feature is constant over them.
    """
    symbol_window = Window.partitionBy("symbol")
    statistics, z_scores = {}, {}
    for name in feature_cols:
        value = F.col(name)
        fit_value = value if fit_condition is None else F.when(fit_condition, value)
        statistics[f"_{name}_mean"] = F.avg(fit_value).over(symbol_window)
        statistics[f"_{name}_deviation"] = F.stddev_pop(fit_value).over(symbol_window)
        mean = F.col(f"_{name}_mean")
        stddev = F.col(f"_{name}_deviation")
        z_scores[name + suffix] = F.when(stddev >= MIN_STDDEV, (value - mean) / stddev)
    return df.withColumns(statistics).withColumns(z_scores).drop(*statistics)
