"""Crisis backtests: lead time of the first High warning during a stress period."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgauge.columns import DAY_KEY, HIGH
from riskgauge.functions.series import PER_SYMBOL
from riskgauge.operators.history import join_predictions
from riskgauge.operators.labels import with_run_start

OUTCOMES = ("no_data", "no_signal", "no_regime", "measured")
PEAK_TOLERANCE = 1e-12

_SYMBOL_WINDOW_KEY = ("symbol", "window_name")


class Period(NamedTuple):
    """A date range, inclusive at both ends."""

    start: date
    end: date

    @property
    def condition(self) -> Column:
        """Filter condition for rows whose ``trade_date`` is within the period."""
        return F.col("trade_date").between(self.start, self.end)


CRASH_2020 = Period(date(2020, 2, 1), date(2020, 3, 23))
CRASH_2020_EXTENDED = Period(date(2020, 2, 1), date(2020, 4, 1))


def join_crisis_windows(df: DataFrame, windows: DataFrame) -> DataFrame:
    """Join each row to every crisis window that contains its date, adding ``window_name``.

    Windows are exploded by calendar year, which turns the range join into an equi-join.
    """
    years = F.explode(F.sequence(F.year("start_date"), F.year("end_date")))
    return (
        df.withColumn("year", F.year("trade_date"))
        .join(windows.withColumn("year", years), "year")
        .filter(F.col("trade_date").between(F.col("start_date"), F.col("end_date")))
        .select("window_name", *df.columns)
    )


def period_lead_times(predictions: DataFrame, period: Period = CRASH_2020) -> DataFrame:
    """Compute the days from each symbol's first warning to its first actual High day in a period.

    Both dates are the first High day within the period, not necessarily a transition into High. A
    positive lead time means the warning was early. If it is null, ``outcome`` gives the reason.
    """
    return _compute_lead_times(predictions, ["symbol"], period.condition)


def window_lead_times(
    predictions: DataFrame, windows: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Compute :func:`period_lead_times` for every crisis window and every symbol in ``symbols``."""
    window_names = windows.agg(F.collect_list("window_name")).scalar()
    all_pairs = (
        symbols.select("symbol")
        .distinct()
        .withColumn("window_name", F.explode(window_names))
    )
    days = join_crisis_windows(predictions, windows).unionByName(
        all_pairs, allowMissingColumns=True
    )
    return _compute_lead_times(days, _SYMBOL_WINDOW_KEY, F.isnotnull("trade_date"))


def summarize_lead_times(lead_times: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate outcome counts and lead time statistics per crisis window."""
    return (
        lead_times.unionByName(windows.select("window_name"), allowMissingColumns=True)
        .groupBy("window_name")
        .agg(
            *(
                F.count_if(F.col("outcome") == name).alias(f"{name}_count")
                for name in OUTCOMES
            ),
            F.count_if(F.col("lead_days") > 0).alias("early_count"),
            F.avg("lead_days").alias("mean_lead_days"),
            # An exact median keeps one count per distinct value, bounded here by the window length.
            F.median("lead_days").alias("median_lead_days"),
        )
    )


def peak_lead_times(predictions: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute the days from the first warning to peak volatility, per symbol and crisis window."""
    is_peak = F.col("peak") - F.col("rv_21") <= PEAK_TOLERANCE
    return (
        join_crisis_windows(predictions, windows)
        .withColumn(
            "peak", F.max("rv_21").over(Window.partitionBy(*_SYMBOL_WINDOW_KEY))
        )
        .groupBy(*_SYMBOL_WINDOW_KEY)
        .agg(
            _first_date_where(is_peak).alias("peak_date"),
            F.max("peak").alias("peak_rv_21"),
            _first_date_where(F.col("prediction") == HIGH).alias("first_signal"),
        )
        .withColumn("lead_days", F.datediff("peak_date", "first_signal"))
    )


def classify_warnings(labelled_days: DataFrame, history: DataFrame) -> DataFrame:
    """Classify each run of consecutive recorded High predictions against the actual High regime.

    A warning is ``early``, ``on_time`` or ``late`` relative to the start of the first High regime
    it overlaps. If it overlaps none, it is a ``false_alarm``, or ``open`` if it extends to the
    symbol's last record.
    """
    regimes = with_run_start(
        labelled_days.select(*DAY_KEY, "risk_label"), "risk_label", "regime_start"
    )
    predictions = join_predictions(regimes, history)
    days = predictions.withColumn("next", PER_SYMBOL.following("trade_date"))
    is_high = F.col("risk_label") == HIGH
    lead_days = F.datediff("regime_start", "start_date")
    outcome = (
        F.when(lead_days > 0, "early")
        .when(lead_days == 0, "on_time")
        .when(lead_days < 0, "late")
        .when(F.col("is_last"), "open")
        .otherwise("false_alarm")
    )
    return (
        with_run_start(days, "prediction", "start_date")
        .filter(F.col("prediction") == HIGH)
        .groupBy("symbol", "start_date")
        .agg(
            F.max("trade_date").alias("end_date"),
            F.count("*").alias("day_count"),
            F.count_if(is_high).alias("high_days"),
            F.min(F.when(is_high, F.col("regime_start"))).alias("regime_start"),
            F.bool_or(F.isnull("next")).alias("is_last"),
        )
        .withColumns({"lead_days": lead_days, "outcome": outcome})
        .drop("is_last")
    )


def _compute_lead_times(
    predictions: DataFrame, keys: Sequence[str], in_period: Column
) -> DataFrame:
    first_dates = predictions.groupBy(*keys).agg(
        F.count_if(in_period).alias("scored_days"),
        _first_date_where(in_period & (F.col("prediction") == HIGH)).alias(
            "first_signal"
        ),
        _first_date_where(in_period & (F.col("risk_label") == HIGH)).alias(
            "actual_start"
        ),
    )
    outcome = (
        F.when(first_dates.scored_days == 0, "no_data")
        .when(first_dates.first_signal.isNull(), "no_signal")
        .when(first_dates.actual_start.isNull(), "no_regime")
        .otherwise("measured")
    )
    lead_days = F.datediff("actual_start", "first_signal")
    return first_dates.withColumns({"outcome": outcome, "lead_days": lead_days})


def _first_date_where(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("trade_date")))
