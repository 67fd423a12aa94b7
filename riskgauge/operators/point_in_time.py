"""Point-in-time bars, features and sentiment for a range of daily runs.

A run sees only the data that had landed by its run date. Instead of a full snapshot per run, each
row version is stored once, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null
for the current version). A run adds versions only for the rows that its new data can affect.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgauge.columns import OHLCV_COLUMNS, DAY_KEY, MARKET_FEATURES
from riskgauge.functions.series import PER_SYMBOL
from riskgauge.operators.bars import VERSION_ORDER
from riskgauge.operators.headlines import dedup_order, filter_usable_headlines
from riskgauge.operators.indicators import (
    FEATURE_SCHEMA,
    WARM_UP_ROWS,
    filter_complete_features,
    compute_incremental_features,
)
from riskgauge.operators.labels import CUT_QUANTILES, classify_regime
from riskgauge.operators.rows import (
    max_row_per_key,
    is_complete,
    min_row_per_key,
    nullify_non_finite,
)
from riskgauge.runtime import (
    append_and_read,
    materialize,
    materialize_partitioned,
    run_concurrently,
    create_small_dataframe,
)


def is_valid_as_of(as_of: date | Column, version: Column | None = None) -> Column:
    """Check whether the row, or the ``version`` struct if given, is valid on ``as_of``."""
    start, end = (
        F.col(n) if version is None else version[n] for n in ("valid_from", "valid_to")
    )
    return (start <= as_of) & (end.isNull() | (end > as_of))


def build_bar_versions(
    raw_bars: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Build every bar version visible to a run from ``first_run`` through ``last_run``."""
    visible_df = _with_valid_from(
        raw_bars.dropna(subset="trade_date"), "fetched_at", first_run, last_run
    )
    versions = max_row_per_key(
        visible_df, [*DAY_KEY, "valid_from"], VERSION_ORDER
    ).drop(*VERSION_ORDER)
    return _with_valid_to(nullify_non_finite(versions, OHLCV_COLUMNS))


def build_feature_versions(
    raw_bars: DataFrame, first_run: date, last_run: date, scratch_dir: str
) -> DataFrame:
    """Build every feature row version visible to a run from ``first_run`` through ``last_run``.

    The full history is computed once, for the first run. Each later run incrementally recomputes
    the symbols with new bars, resuming just before the earliest new bar. It reads only the tail of
    each series and writes only the recomputed rows.

    The result is readable only while ``scratch_dir`` exists.
    """
    if last_run < first_run:
        raise ValueError("the last run date lies before the first")
    new_bars = raw_bars.filter(F.col("fetched_at").cast("date") > first_run)
    new_versions = materialize(
        build_bar_versions(new_bars, first_run, last_run).drop("valid_to"),
        "bars",
        scratch_dir,
    )
    by_run = new_versions.groupBy("symbol", new_versions.valid_from.alias("run_date"))
    start_dates = materialize(
        by_run.agg(F.min("trade_date").alias("start")), "starts", scratch_dir
    )
    snapshot_df, run_dates = run_concurrently(
        raw_bars.sparkSession,
        lambda: materialize(
            _build_initial_snapshot(raw_bars, start_dates, first_run),
            "opening",
            scratch_dir,
        ),
        lambda: start_dates.agg(F.collect_set("run_date")).first()[0],
    )

    recent_df = append_and_read(
        snapshot_df.filter("is_recent").drop("is_recent"), "recent", scratch_dir
    )
    recent_bars = _filter_from_start_date(
        _with_valid_to(_restore_unfilled_bars(recent_df).unionByName(new_versions)),
        start_dates,
    )
    visible_bars = recent_bars.filter(is_valid_as_of(F.col("run_date")))
    bars_by_run = materialize_partitioned(
        visible_bars, "run_date", "run-bars", scratch_dir
    )
    recent_df = recent_df.drop("unfilled")
    for run_date in sorted(run_dates):
        run_start_dates = start_dates.filter(start_dates.run_date == run_date).drop(
            "run_date"
        )
        run_bars = _get_bars_for_run(bars_by_run, run_date)
        recent_df = append_and_read(
            _build_revised_versions(recent_df, run_bars, run_start_dates, run_date),
            "recent",
            scratch_dir,
        )
    unchanged_df = snapshot_df.filter("NOT is_recent").drop("is_recent", "unfilled")
    return filter_complete_features(unchanged_df.unionByName(_with_valid_to(recent_df)))


def get_latest_frame_rows_by_run(
    versions: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Return the latest training frame row for each ``run_date`` and symbol.

    Each row has its ``risk_label`` and the previous row's market features, dated ``feature_date``.
    Versions are grouped once for all runs. The arrays collected per symbol are bounded by the
    number of trading days and runs.
    """
    is_unchanged = is_valid_as_of(first_run) & is_valid_as_of(last_run)
    recency_window = Window.partitionBy("symbol").orderBy(
        is_unchanged.desc(), F.desc("trade_date")
    )
    flagged_df = versions.withColumn(
        "is_old", is_unchanged & (F.row_number().over(recency_window) > 2)
    )
    version_struct = F.struct(
        "trade_date", "valid_from", "valid_to", "rv_21", *MARKET_FEATURES
    )
    per_symbol_df = flagged_df.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.when(flagged_df.is_old, flagged_df.rv_21))).alias(
            "old_values"
        ),
        F.sort_array(
            F.collect_list(F.when(~flagged_df.is_old, version_struct)), asc=False
        ).alias("newest"),
    )
    runs_df = (
        per_symbol_df.withColumn(
            "run_date", F.explode(F.sequence(F.lit(first_run), F.lit(last_run)))
        )
        .withColumn(
            "seen",
            F.filter(
                "newest", lambda version: is_valid_as_of(F.col("run_date"), version)
            ),
        )
        .filter(F.size("seen") > 1)
        .withColumn("values", F.sort_array(F.concat("old_values", "seen.rv_21")))
        .withColumn("rv_21", F.col("seen")[0].rv_21)
    )
    latest = runs_df.seen[0]
    previous = runs_df.seen[1]
    return runs_df.select(
        "run_date",
        "symbol",
        latest.trade_date.alias("trade_date"),
        classify_regime(
            F.array(
                *(_interpolate_quantile(runs_df["values"], p) for p in CUT_QUANTILES)
            )
        ).alias("risk_label"),
        *(previous[name].alias(name) for name in MARKET_FEATURES),
        previous.trade_date.alias("feature_date"),
    )


def build_headline_versions(
    feed: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Build deduplicated headline versions, each valid until a higher-priority duplicate lands."""
    usable_df = filter_usable_headlines(feed).drop("source_name", "tone_label")
    visible_df = _with_valid_from(usable_df, "landed_at", first_run, last_run).drop(
        "landed_at"
    )
    deduped_df = min_row_per_key(visible_df, ["headline", "valid_from"], dedup_order())
    version_window = Window.partitionBy("headline").orderBy("valid_from")
    sort_key = F.struct(*dedup_order())
    versions = deduped_df.withColumn(
        "is_best", sort_key == F.min(sort_key).over(version_window)
    ).filter("is_best")
    return versions.drop("is_best").withColumn(
        "valid_to", F.lead("valid_from").over(version_window)
    )


def compute_sentiment_by_run(scored_versions: DataFrame, last_run: date) -> DataFrame:
    """Compute daily sentiment for each ``run_date`` through ``last_run`` from scored headlines.

    Headline versions are pre-aggregated to a count, mean and variance per news date and validity
    interval before being exploded by run date.
    """
    partials_df = scored_versions.groupBy("news_date", "valid_from", "valid_to").agg(
        F.count("*").alias("n"),
        F.avg("sentiment_score").alias("mean"),
        F.var_pop("sentiment_score").alias("variance"),
    )
    run_dates = F.sequence(
        "valid_from", F.coalesce(F.date_sub("valid_to", 1), F.lit(last_run))
    )
    day_window = Window.partitionBy("run_date", "news_date")
    n = partials_df.n
    mean = partials_df["mean"]
    sum_of_squares = F.sum(
        n * (partials_df.variance + (mean - F.col("sent_mean")) ** 2)
    )
    return (
        partials_df.withColumn("run_date", F.explode(run_dates))
        .withColumn(
            "sent_mean", F.sum(n * mean).over(day_window) / F.sum(n).over(day_window)
        )
        .groupBy("run_date", "news_date")
        .agg(
            F.max("sent_mean").alias("sent_mean"),
            F.sqrt(sum_of_squares / F.greatest(F.sum(n) - 1, F.lit(1))).alias(
                "sent_volatility"
            ),
            F.sum(n).alias("headline_count"),
        )
    )


def _interpolate_quantile(sorted_values: Column, quantile: float) -> Column:
    """Interpolate a quantile of an ascending array, matching Spark's ``percentile`` rounding."""
    position = (F.size(sorted_values) - 1) * quantile
    low_idx = F.floor(position).cast("int")
    high_idx = F.ceil(position).cast("int")
    low = sorted_values[low_idx]
    high = sorted_values[high_idx]
    return F.when(low == high, low).otherwise(
        (high_idx - position) * low + (position - low_idx) * high
    )


def _with_valid_from(
    df: DataFrame, arrival_col: str, first_run: date, last_run: date
) -> DataFrame:
    valid_from = F.greatest(F.col(arrival_col).cast("date"), F.lit(first_run))
    return df.withColumn("valid_from", valid_from).filter(
        F.col("valid_from") <= last_run
    )


def _with_valid_to(versions: DataFrame) -> DataFrame:
    valid_to = F.lead("valid_from").over(
        Window.partitionBy(*DAY_KEY).orderBy("valid_from")
    )
    return versions.withColumn("valid_to", valid_to)


def _build_initial_snapshot(
    raw_bars: DataFrame, start_dates: DataFrame, first_run: date
) -> DataFrame:
    """Build the first run's rows, flagging as ``is_recent`` those later runs recompute or read.

    Incomplete bars also keep their original values in ``unfilled``, because a later run may
    forward-fill them from a revised bar.
    """
    bars = build_bar_versions(raw_bars, first_run, first_run).select(
        *DAY_KEY, *OHLCV_COLUMNS
    )
    unfilled = F.when(
        ~is_complete(bars, OHLCV_COLUMNS), F.struct(*OHLCV_COLUMNS)
    ).alias("unfilled")
    empty_df = create_small_dataframe(
        raw_bars.sparkSession, [], f"{FEATURE_SCHEMA}, bar_no int"
    )
    features_df = _as_open_versions(
        first_run,
        compute_incremental_features(
            empty_df, bars.select("*", unfilled), keep=["unfilled"]
        ),
    )
    min_start_dates = start_dates.groupBy("symbol").agg(F.min("start").alias("start"))
    warm_up_end = F.coalesce(PER_SYMBOL.previous("trade_date", -WARM_UP_ROWS), "start")
    is_recent = F.coalesce(warm_up_end >= F.col("start"), F.lit(False)).alias(
        "is_recent"
    )
    return features_df.join(min_start_dates, "symbol", "left").select(
        *features_df.columns, is_recent
    )


def _restore_unfilled_bars(snapshot_df: DataFrame) -> DataFrame:
    """Recover the original bars, including nulls, from :func:`_build_initial_snapshot` rows."""
    bar = F.coalesce("unfilled", F.struct(*OHLCV_COLUMNS))
    return snapshot_df.withColumn("bar", bar).select(*DAY_KEY, "bar.*", "valid_from")


def _get_bars_for_run(bars_by_run: DataFrame, run_date: date) -> DataFrame:
    return bars_by_run.filter(bars_by_run.run_date == run_date).select(
        *DAY_KEY, *OHLCV_COLUMNS
    )


def _as_open_versions(run_date: date, df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"valid_from": F.lit(run_date), "valid_to": F.lit(None).cast("date")}
    )


def _filter_from_start_date(df: DataFrame, start_dates: DataFrame) -> DataFrame:
    return df.join(start_dates, "symbol").filter("trade_date >= start").drop("start")


def _build_revised_versions(
    versions: DataFrame, bars: DataFrame, start_dates: DataFrame, run_date: date
) -> DataFrame:
    """Build one run's new versions from each symbol's ``start`` on, which ``bars`` must cover."""
    prior_df = versions.join(start_dates, "symbol").filter("trade_date < start")
    recency_rank = F.dense_rank().over(
        Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    )
    warm_up_df = prior_df.withColumn("age", recency_rank).filter(
        F.col("age") <= WARM_UP_ROWS
    )
    lookback_df = max_row_per_key(warm_up_df, DAY_KEY, ["valid_from"])
    return _as_open_versions(
        run_date,
        _filter_from_start_date(
            compute_incremental_features(lookback_df, bars), start_dates
        ),
    )
