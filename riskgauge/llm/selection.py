"""Exact top-k selection by score, without a full sort.

A quantile sketch estimates a narrow bracket of scores around the cutoff. Exact counts of the rows
above and below the bracket verify that it contains the cutoff; if it does not, it is widened. Only
the rows inside the bracket are then sorted.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from riskgauge.runtime import materialize

# monotonically_increasing_id() starts partition p at p * _IDS_PER_PARTITION.
_IDS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class BracketSettings:
    """Tuning parameters for the bracket search. They affect performance, never the result.

    ``accuracy`` is passed to the quantile sketch. ``margin`` is the initial fraction of rows on
    each side of the cutoff, and is multiplied by ``widening`` each time the bracket misses it.
    """

    accuracy: int = 2_000
    margin: float = 0.0005
    widening: float = 4.0

    def __post_init__(self):
        if self.margin <= 0 or self.widening <= 1:
            raise ValueError(
                "a bracket needs a positive margin that grows when it is widened"
            )


class ScoreBracket(NamedTuple):
    """An inclusive score range, the row count ``above`` it, and the ``attempts`` to find it."""

    low: int
    high: int
    above: int
    attempts: int


def find_bracket(
    scored_df: DataFrame,
    n_rows: int,
    k: int,
    settings: BracketSettings = BracketSettings(),
) -> ScoreBracket:
    """Return a bracket containing the ``k``-th highest ``score`` in a table of ``n_rows`` rows."""
    if not 1 <= k <= n_rows:
        raise ValueError(f"there is no row number {k} among {n_rows}")
    score = F.col("score")
    quantile = 1 - (k - 0.5) / n_rows
    margin, attempts = settings.margin, 1
    while True:
        quantiles = [max(quantile - margin, 0.0), min(quantile + margin, 1.0)]
        approx_bounds = F.percentile_approx(score, quantiles, settings.accuracy)
        bounds = F.array(F.min(score), F.max(score)) if margin >= 1 else approx_bounds
        low, high = scored_df.agg(bounds).first()[0]
        n_above, n_below = scored_df.agg(
            F.count_if(score > high), F.count_if(score < low)
        ).first()
        if n_above < k <= n_rows - n_below:
            return ScoreBracket(low, high, n_above, attempts)
        margin = margin * settings.widening
        attempts = attempts + 1


def find_cutoff_row(
    scored_df: DataFrame,
    bracket: ScoreBracket,
    k: int,
    tiebreak_cols: list[str],
    scratch_dir: str,
) -> Row:
    """Return the ``k``-th row by descending ``score``, then ascending ``tiebreak_cols``."""
    bracket_df = scored_df.filter(F.col("score").between(bracket.low, bracket.high))
    ranked_df = with_global_rank(
        bracket_df, [F.desc("score"), *tiebreak_cols], "bracket", scratch_dir
    )
    return (
        ranked_df.filter(ranked_df["rank"] == k - bracket.above)
        .drop("rank")
        .collect()[0]
    )


def with_global_rank(
    df: DataFrame, order_by: list[Column | str], name: str, scratch_dir: str
) -> DataFrame:
    """Add a 1-based global ``rank`` without moving all rows to a single partition.

    ``order_by`` must define a total order. The sorted partitions are materialized under ``name``,
    and each partition's ranks are offset by the row count of the preceding partitions.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        "rank", F.monotonically_increasing_id()
    )
    materialized_df = materialize(sorted_df, name, scratch_dir)
    index_in_partition = F.col("rank") % _IDS_PER_PARTITION
    keyed_df = materialized_df.withColumn(
        "range_start", F.col("rank") - index_in_partition
    )
    cumulative_count = F.sum("count").over(Window.orderBy("range_start"))
    # This table has only one row per sort partition, so the unpartitioned window is cheap.
    sizes_df = keyed_df.groupBy("range_start").count()
    offsets_df = sizes_df.select(
        "range_start", (cumulative_count - sizes_df["count"]).alias("rows_before")
    )
    joined_df = keyed_df.join(F.broadcast(offsets_df), "range_start")
    return joined_df.select(
        *df.columns, (joined_df.rows_before + index_in_partition + 1).alias("rank")
    )
