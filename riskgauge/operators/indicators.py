"""Technical indicators computed from cleaned bars.

Windows are row-based, end at the current row and return null until they are full. All of them are
partitioned by symbol, so any combination needs a single shuffle and no Python UDFs. Spark prunes
the indicators that are not selected downstream.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgauge.columns import OHLCV_COLUMNS, DAY_KEY, INDICATORS, double_fields_ddl
from riskgauge.functions.reuse import reusable
from riskgauge.functions.scalars import total
from riskgauge.functions.series import PER_SYMBOL
from riskgauge.functions.smoothing import exponential_mean
from riskgauge.operators.rows import forward_fill, with_exponential_means

FEATURE_SCHEMA = (
    f"symbol string, trade_date date, {double_fields_ddl(OHLCV_COLUMNS + INDICATORS)}"
)
CHART_COLUMNS = ("close_price", "rv_21", "ema_signal", "volume_z", "atr_norm")

# Rolling window sizes (in rows) and exponential moving average (EMA) spans.
VOLATILITY_WINDOW = 21
VOLUME_WINDOW = 20
ATR_WINDOW = 14
EMA_SPANS = {"ema12": 12, "ema26": 26}
# Maximum lookback of any window: the oldest return also needs the previous close.
WARM_UP_ROWS = VOLATILITY_WINDOW

SHOCK_Z_THRESHOLD = 2.0
FLAT_TREND_TOLERANCE = 1e-9

# Only these indicators can be null after the warm-up, due to a zero close or constant volume.
_NULLABLE_INDICATORS = ("returns", "rv_21", "volume_z", "atr_norm")


def with_indicators(bars: DataFrame) -> DataFrame:
    """Add all indicators to cleaned bars without filling nulls.

    * ``rv_21`` is the root of the sum of squared ``returns``: not demeaned, averaged or annualised.
    * ``ema_signal`` is the fast EMA minus the slow EMA of the close, in price units.
    * ``volume_z`` is the volume z-score (sample standard deviation); null if volume is constant.
    * ``true_range`` is the high-low range, extended to include the previous close. ``atr`` is its
      simple moving average and ``atr_norm`` is ``atr`` divided by the close.
    """
    return _with_indicators(bars, PER_SYMBOL.position(), known={}).drop("bar_no")


def market_features(bars: DataFrame) -> DataFrame:
    """Return the cleaned bars with all eight indicators and no nulls.

    Undefined indicator values are forward-filled and the warm-up rows are dropped (the first 21
    rows of a clean series).
    """
    filled_df = forward_fill(with_indicators(bars), _NULLABLE_INDICATORS)
    # A non-null rv_21 implies non-null returns and atr_norm, and from then on volume_z is null only
    # while the volume has never changed. Filtering on just this lets Spark prune unused indicators.
    has_volume_changed = PER_SYMBOL.running(F.max("volume")) > PER_SYMBOL.running(
        F.min("volume")
    )
    return (
        filled_df.withColumn("volume_moved", has_volume_changed)
        .filter(F.isnotnull("rv_21") & F.col("volume_moved"))
        .select(*bars.columns, *INDICATORS)
    )


def compute_incremental_features(
    previous_features: DataFrame, bars: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute features for new bars, resuming from previously computed rows.

    Applying :func:`filter_complete_features` to the result matches :func:`market_features`.

    Days with null indicators are retained so that any series can be resumed. ``bar_no`` is the
    running count of clean bars. For each symbol, ``previous_features`` is either empty, in which
    case ``bars`` is the full series, or holds this function's output for the days immediately
    before ``bars``: at least ``WARM_UP_ROWS`` rows, or all rows since the first clean bar. ``bars``
    does not need to be forward-filled. Its ``keep`` columns are passed through unchanged.
    """
    known = {name: f"known_{name}" for name in (*EMA_SPANS, *_NULLABLE_INDICATORS)}
    lookback_df = previous_features.select(
        *DAY_KEY, *OHLCV_COLUMNS, "bar_no", *known
    ).withColumnsRenamed(known)
    filled_df = forward_fill(
        bars.unionByName(lookback_df, allowMissingColumns=True), OHLCV_COLUMNS
    )
    # Bars that are still incomplete keep their values in the output but are masked for indicators.
    is_clean = total(map(F.col, OHLCV_COLUMNS)).isNotNull()
    masked_cols = {name: F.when(is_clean, F.col(name)) for name in OHLCV_COLUMNS}
    masked_df = filled_df.withColumns(
        {"filled": F.struct(*OHLCV_COLUMNS), **masked_cols}
    )
    bar_offset = F.greatest(PER_SYMBOL.running(F.first("bar_no")) - 1, F.lit(0))
    bar_no = PER_SYMBOL.running(F.count("close_price")).cast("int") + bar_offset
    indicators_df = _with_indicators(masked_df, bar_no, known)
    merged_df = indicators_df.withColumns(
        {name: F.coalesce(known[name], name) for name in _NULLABLE_INDICATORS}
    )
    features_df = forward_fill(merged_df, _NULLABLE_INDICATORS)
    return features_df.select(*DAY_KEY, "filled.*", *INDICATORS, "bar_no", *keep)


def filter_complete_features(features: DataFrame) -> DataFrame:
    """Keep the rows from :func:`compute_incremental_features` that have no null indicators."""
    return features.dropna(subset=_NULLABLE_INDICATORS)


def _with_indicators(
    bars: DataFrame, bar_no: Column, known: Mapping[str, str]
) -> DataFrame:
    """Add the indicators in two window passes: one for the lagged close and one for the rest."""
    ema_cols = {
        name: exponential_mean(
            PER_SYMBOL, span, "close_price", "previous_close", "bar_no", known.get(name)
        )
        for name, span in EMA_SPANS.items()
    }
    return (
        bars.withColumns(
            {"bar_no": bar_no, "previous_close": PER_SYMBOL.previous("close_price")}
        )
        .withColumns(_return_and_range_columns())
        .withColumns({**_rolling_statistics(), **ema_cols})
        .withColumn("ema_signal", F.col("ema12") - F.col("ema26"))
        .withColumn("atr_norm", F.try_divide("atr", "close_price"))
        .drop("previous_close")
    )


@reusable
def _return_and_range_columns() -> dict[str, Column]:
    high = F.col("high_price")
    low = F.col("low_price")
    prev_close = F.col("previous_close")
    return {
        "returns": F.try_divide("close_price", prev_close) - 1,
        "true_range": F.greatest(
            high - low, F.abs(high - prev_close), F.abs(low - prev_close)
        ),
    }


@reusable
def _rolling_statistics() -> dict[str, Column]:
    returns = F.col("returns")
    return {
        "rv_21": F.sqrt(PER_SYMBOL.rolling_sum(returns * returns, VOLATILITY_WINDOW)),
        "volume_z": PER_SYMBOL.rolling_zscore("volume", VOLUME_WINDOW),
        "atr": PER_SYMBOL.rolling_mean("true_range", ATR_WINDOW),
    }


def price_change(periods: int = 1) -> Column:
    """Return the relative change in the close over ``periods`` rows; null if the base is zero."""
    return F.try_divide("close_price", PER_SYMBOL.previous("close_price", periods)) - 1


def compute_exploratory_signals(bars: DataFrame) -> DataFrame:
    """Compute five signals for exploratory analysis, keeping the warm-up rows with nulls.

    The signals are the 20-row standard deviation of returns, 10-row momentum, volume relative to
    its 20-row mean, relative two-sigma Bollinger band width, and relative distance from the EMA-50.
    """
    band_width = 4 * PER_SYMBOL.rolling_deviation("close_price", 20)
    signal_cols = {
        "volatility_20d": PER_SYMBOL.rolling_deviation("returns", 20),
        "momentum_10d": price_change(10),
        "volume_anomaly": F.try_divide("volume", PER_SYMBOL.rolling_mean("volume", 20)),
        "bb_width": F.try_divide(
            band_width, PER_SYMBOL.rolling_mean("close_price", 20)
        ),
    }
    signals_df = bars.withColumn("returns", price_change()).withColumns(signal_cols)
    trend = (F.try_divide("close_price", "ema50") - 1).alias("trend_ema_50")
    return with_exponential_means(signals_df, "close_price", {"ema50": 50}).select(
        *DAY_KEY, "close_price", "returns", *signal_cols, trend
    )


def compute_trend_flags(features: DataFrame) -> DataFrame:
    """Compute the daily ``trend`` (1, -1, or 0 within tolerance) and flag EMA crossovers."""
    is_flat = F.abs("ema_signal") <= FLAT_TREND_TOLERANCE * F.abs("ema26")
    direction = F.when(is_flat, 0).otherwise(F.signum("ema_signal").cast("int"))
    trend = F.col("trend")
    prev_trend = PER_SYMBOL.last_before(F.when(trend != 0, trend))
    return features.select(*DAY_KEY, direction.alias("trend")).withColumn(
        "crossed", (trend * prev_trend).eqNullSafe(-1)
    )


def detect_volume_shocks(
    features: DataFrame, z_threshold: float = SHOCK_Z_THRESHOLD
) -> DataFrame:
    """Return days whose absolute volume z-score exceeds ``z_threshold``, tagged surge or slump."""
    direction = F.when(F.col("volume_z") > 0, "surge").otherwise("slump")
    return features.filter(F.abs("volume_z") > z_threshold).select(
        *DAY_KEY, "volume", "volume_z", direction.alias("direction")
    )


def unpivot_indicators(features: DataFrame) -> DataFrame:
    """Unpivot the chart columns to one ``reading`` per symbol, day and ``indicator``."""
    return features.unpivot(list(DAY_KEY), list(CHART_COLUMNS), "indicator", "reading")
