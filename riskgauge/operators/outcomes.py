"""Forward market outcomes for each prediction: return, volatility and maximum drawdown."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgauge.columns import DAY_KEY
from riskgauge.functions.scalars import record
from riskgauge.operators.history import join_predictions
from riskgauge.operators.indicators import VOLATILITY_WINDOW


def compute_forward_outcomes(features: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the forward ``path_return``, ``volatility`` and ``drawdown`` for each prediction.

    The forward window is the current row plus the symbol's next 21, which is exactly the span
    covered by the last row's realised volatility. All three metrics are null unless the window is
    complete and all its closes are positive.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    forward_cols = {
        "closes": F.collect_list("close_price").over(
            symbol_window.rowsBetween(0, VOLATILITY_WINDOW)
        ),
        "last_rv": F.lead("rv_21", VOLATILITY_WINDOW).over(symbol_window),
    }
    # Join the predictions first to avoid shuffling the price arrays.
    joined_df = join_predictions(
        features.select(*DAY_KEY, "close_price", "rv_21"), history, "left"
    )
    forward_df = joined_df.withColumns(forward_cols).filter(F.isnotnull("prediction"))
    is_valid_window = (F.size("closes") > VOLATILITY_WINDOW) & (
        F.array_min("closes") > 0
    )
    metrics = {
        "path_return": forward_df.closes[VOLATILITY_WINDOW] / forward_df.closes[0] - 1,
        "volatility": forward_df.last_rv,
        "drawdown": drawdown(forward_df.closes),
    }
    metric_cols = (
        F.when(is_valid_window, metric).alias(name) for name, metric in metrics.items()
    )
    return forward_df.select(*DAY_KEY, "prediction", *metric_cols)


def summarize_market_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`compute_forward_outcomes` by symbol and predicted class."""
    return outcomes.groupBy("symbol", "prediction").agg(
        F.count("*").alias("day_count"),
        F.count("drawdown").alias("judged_days"),
        F.avg("path_return").alias("mean_return"),
        F.avg("volatility").alias("mean_volatility"),
        F.avg("drawdown").alias("mean_drawdown"),
        F.max("drawdown").alias("worst_drawdown"),
    )


def drawdown(closes: Column) -> Column:
    """Return the maximum drawdown of an array of positive closes, as a fraction of the peak."""

    def update_drawdown(acc: Column, close: Column) -> Column:
        peak = F.greatest(acc.peak, close)
        return record(peak=peak, deepest=F.greatest(acc.deepest, 1 - close / peak))

    return F.aggregate(
        closes, record(peak=F.lit(0.0), deepest=F.lit(0.0)), update_drawdown
    ).deepest
