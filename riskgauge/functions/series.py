"""Window expressions over daily series."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from riskgauge.functions.reuse import reusable


@dataclass(frozen=True)
class SeriesSpec:
    """Time series window, partitioned by ``keys`` and sorted by ``order`` (unique per partition).

    A daily series has at most one row per date, so partition size is bounded by the date range
    regardless of table size. Deduplicate to one row per key and date before using these expressions.
    They all have the same partitioning and order, which lets Spark evaluate them in shared passes.
    """

    keys: tuple[str, ...]
    order: str

    @reusable
    def position(self) -> Column:
        """Return the 1-based row number within the series."""
        return F.row_number().over(self._window())

    @reusable
    def previous(self, col_name: str, offset: int = 1) -> Column:
        """Return the column lagged by ``offset`` rows."""
        return F.lag(col_name, offset).over(self._window())

    def following(self, col_name: str) -> Column:
        """Return the column's value in the next row."""
        return F.lead(col_name).over(self._window())

    def whole(self, aggregate: Column) -> Column:
        """Evaluate an aggregate over the entire partition, repeating the result on every row."""
        return self.running(aggregate, through=Window.unboundedFollowing)

    def running(self, aggregate: Column, through: int = Window.currentRow) -> Column:
        """Evaluate a cumulative aggregate whose frame ends at the row offset ``through``."""
        return aggregate.over(
            self._window().rowsBetween(Window.unboundedPreceding, through)
        )

    @reusable
    def last_known(self, col_name: str) -> Column:
        """Forward-fill the column with its last non-null value."""
        return self.running(F.last(col_name, ignorenulls=True))

    def last_before(self, value: Column) -> Column:
        """Return the last non-null value strictly before the current row."""
        return self.running(F.last(value, ignorenulls=True), through=-1)

    def rolling_sum(self, value: Column | str, window_size: int) -> Column:
        """Sum the trailing ``window_size`` rows; null unless the window is full and has no nulls."""
        return self._rolling(F.sum(_null_to_nan(value)), window_size)

    def rolling_mean(self, col_name: str, window_size: int) -> Column:
        """Return the rolling mean over the same window as :meth:`rolling_sum`."""
        return self.rolling_sum(col_name, window_size) / window_size

    def rolling_deviation(self, col_name: str, window_size: int) -> Column:
        """Return the rolling sample standard deviation; exactly 0 for a constant window."""
        return self._rolling(F.stddev_samp(_null_to_nan(col_name)), window_size)

    def rolling_zscore(self, col_name: str, window_size: int) -> Column:
        """Return the rolling z-score (sample standard deviation); null for a constant window."""
        centered = F.col(col_name) - self.rolling_mean(col_name, window_size)
        return F.try_divide(centered, self.rolling_deviation(col_name, window_size))

    def _rolling(self, aggregate: Column, window_size: int) -> Column:
        # Spark recomputes a sliding frame for each row, so rounding errors do not accumulate.
        result = aggregate.over(
            self._window().rowsBetween(1 - window_size, Window.currentRow)
        )
        return F.when(self.position() >= window_size, F.nanvl(result, F.lit(None)))

    @reusable
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.order)


def _null_to_nan(value: Column | str) -> Column:
    """Replace null with NaN, which aggregates propagate instead of skipping.

    This is cheaper than counting the non-null values in each frame.
    """
    return F.coalesce(value, F.lit(math.nan))


PER_SYMBOL = SeriesSpec(keys=("symbol",), order="trade_date")
# Market-wide tables have one row per date and form a single series.
TRADING_DAYS = SeriesSpec(keys=(), order="trade_date")
NEWS_DAYS = SeriesSpec(keys=(), order="news_date")
