"""Exponential moving averages (EMA) from running sums, which Spark evaluates in O(1) per row.

The value at lag k has weight r^k, with r = (span - 1) / (span + 1), and the weighted sum is
normalized by the sum of the weights used. With g = 1 / r, the EMA at row n is the current value
minus a decayed sum of its first differences::

    x[n] - sum over k <= n of (x[k] - x[k-1]) * (g^(k-1) - 1) / (g^n - 1)

This is a running sum, and it is exact for a constant series. To avoid overflow, the powers of g
restart in each block of rows. Blocks are long enough that only the previous block still contributes.
Two running sums alternate: while one is active for a block, the other is reset and then accumulates
the same terms rescaled for the next block. No extra sort is needed, regardless of series length.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskgauge.functions.reuse import reusable
from riskgauge.functions.series import SeriesSpec

# Weights grow by this factor over a block, which puts older blocks far below rounding error.
_MAX_BLOCK_GROWTH = 1e30
# Adding and then subtracting this term resets a sum to exactly 0 through floating-point absorption.
_RESET_TERM = 1e300
_RESET_ROWS = 2


@reusable
def exponential_mean(
    series: SeriesSpec,
    span: float,
    value_col: str,
    lag_col: str,
    row_number_col: str,
    seed_col: str | None = None,
) -> Column:
    """Return the exponential moving average of the non-null column ``value_col``.

    Window functions cannot be nested, so the previous row's value (``lag_col``) and the 1-based row
    number within the series (``row_number_col``) must be precomputed. To resume partway through a
    series, pass a ``seed_col`` that holds the EMA on the first available row.
    """
    if span <= 1:
        raise ValueError("a span must be greater than 1")
    growth = (span + 1) / (span - 1)
    block_size = math.ceil(math.log(_MAX_BLOCK_GROWTH, growth)) + _RESET_ROWS
    current = F.col(value_col)
    index = F.col(row_number_col) - 1
    block_offset = index % block_size
    in_even_block = index % (2 * block_size) < block_size

    power = F.exp(block_offset * math.log(growth))
    # The constant 1 in the formula, which is negligible after rescaling beyond the first block.
    unit_term = (index < block_size).cast("double")
    cumulative_weight = power * growth - unit_term
    seed_term = (
        (current - F.col(seed_col)) * cumulative_weight if seed_col else F.lit(None)
    )
    term = F.coalesce(
        (current - F.col(lag_col)) * (power - unit_term), seed_term, F.lit(0.0)
    )

    inactive_term = (
        F.when(block_offset == 0, _RESET_TERM)
        .when(block_offset == 1, -_RESET_TERM)
        .otherwise(term * growth**-block_size)
    )
    even_sum = series.running(
        F.sum(F.when(in_even_block, term).otherwise(inactive_term))
    )
    odd_sum = series.running(
        F.sum(F.when(in_even_block, inactive_term).otherwise(term))
    )
    return (
        current - F.when(in_even_block, even_sum).otherwise(odd_sum) / cumulative_weight
    )
