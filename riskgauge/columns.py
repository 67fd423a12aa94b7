"""Column groups and risk class labels shared across the library."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

DAY_KEY = ("symbol", "trade_date")
OHLCV_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "volume")
INDICATORS = (
    "returns",
    "rv_21",
    "ema12",
    "ema26",
    "ema_signal",
    "volume_z",
    "atr",
    "atr_norm",
)

DAILY_SENTIMENT_COLUMNS = ("sent_mean", "sent_volatility", "headline_count")
NEWS_SIGNALS = (
    "news_impact",
    "news_uncertainty",
    "negative_shock",
    "sent_momentum",
    "headline_intensity",
)

MARKET_FEATURES = ("ema_signal", "volume_z", "atr_norm")
ALL_FEATURES = MARKET_FEATURES + NEWS_SIGNALS

RISK_CLASSES = LOW, MEDIUM, HIGH = (0, 1, 2)
RISK_NAMES = ("Low Risk", "Medium Risk", "High Risk")
PROBABILITY_COLUMNS = ("p_low", "p_medium", "p_high")
MARGIN_COLUMNS = ("margin_low", "margin_medium", "margin_high")
CLASS_COUNT_COLUMNS = ("low_count", "medium_count", "high_count")


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_fields_ddl(names: Iterable[str]) -> str:
    """Return a DDL schema string that declares each column as a double."""
    return ", ".join(f"{quoted(name)} double" for name in names)


def require_columns(
    df: DataFrame, required_cols: Iterable[str], description: str
) -> None:
    """Raise a ValueError listing any ``required_cols`` that are missing from ``df``."""
    missing = [name for name in required_cols if name not in df.columns]
    if missing:
        raise ValueError(f"{description} lacks required columns: {', '.join(missing)}")
