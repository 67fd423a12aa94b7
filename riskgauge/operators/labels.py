"""Risk regime labels: classify each day as Low, Medium or High by per-symbol volatility."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgauge.columns import CLASS_COUNT_COLUMNS, HIGH, LOW, MEDIUM
from riskgauge.functions.series import PER_SYMBOL, SeriesSpec

# Quantiles for the Low/Medium and Medium/High thresholds. These are not exact tertiles.
CUT_QUANTILES = (0.33, 0.66)
SKETCH_ACCURACY = 10_000


def cut_points(value_col: Column | str = "rv_21") -> Column:
    """Return an aggregate for both thresholds as exact, interpolated quantiles, ignoring NaN."""
    return F.percentile(F.nanvl(value_col, F.lit(None)), CUT_QUANTILES)


def cut_point_columns(thresholds: Column) -> tuple[Column, Column]:
    """Split a threshold array into the ``q33`` and ``q66`` columns."""
    return thresholds[0].alias("q33"), thresholds[1].alias("q66")


def classify_regime(thresholds: Column, value_col: str = "rv_21") -> Column:
    """Map volatility to a risk class. Values on a threshold get the higher class; NaN gets null."""
    volatility = F.nanvl(value_col, F.lit(None))
    return (
        F.when(volatility < thresholds[0], LOW)
        .when(volatility < thresholds[1], MEDIUM)
        .when(volatility >= thresholds[1], HIGH)
    )


def compute_risk_thresholds(features: DataFrame) -> DataFrame:
    """Compute each symbol's ``q33`` and ``q66`` thresholds and their sample size."""
    stats_df = features.groupBy("symbol").agg(
        F.count(F.nanvl("rv_21", F.lit(None))).alias("value_count"),
        cut_points().alias("cuts"),
    )
    return stats_df.select("symbol", "value_count", *cut_point_columns(stats_df.cuts))


def with_risk_label(
    features: DataFrame, alongside: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add ``risk_label`` unless the input already has that column.

    The thresholds use the symbol's full series, including future rows. They are computed with a
    window function, which reuses the existing partitioning and avoids an aggregate and join.
    The window columns in ``alongside`` are added in the same pass and do not affect the label.
    """
    if "risk_label" in features.columns:
        return features.withColumns({**(alongside or {})})
    return _with_cuts_and_label(features, alongside or {}).drop("_cuts")


def with_label_and_thresholds(
    features: DataFrame, alongside: Mapping[str, Column]
) -> DataFrame:
    """Label unlabelled rows like :func:`with_risk_label` and add ``thresholds`` in the same pass.

    ``thresholds`` holds the symbol's :func:`compute_risk_thresholds` result on its first row and is
    null on all other rows.
    """
    value_count = PER_SYMBOL.whole(F.count(F.nanvl("rv_21", F.lit(None))))
    first_row_cols = {"_values": F.when(PER_SYMBOL.position() == 1, value_count)}
    labelled_df = _with_cuts_and_label(features, {**first_row_cols, **alongside})
    count_col = F.col("_values")
    thresholds = F.struct(
        "symbol", count_col.alias("value_count"), *cut_point_columns(F.col("_cuts"))
    )
    result_df = labelled_df.withColumn(
        "thresholds", F.when(count_col.isNotNull(), thresholds)
    )
    return result_df.drop("_cuts", *first_row_cols)


def _with_cuts_and_label(
    features: DataFrame, alongside: Mapping[str, Column]
) -> DataFrame:
    temp_cols = {"_cuts": PER_SYMBOL.whole(cut_points()), "_volatility": F.col("rv_21")}
    thresholds_df = features.withColumns({**temp_cols, **alongside})
    return thresholds_df.withColumn(
        "risk_label", classify_regime(F.col("_cuts"), "_volatility")
    ).drop("_volatility")


def fill_risk_labels(features: DataFrame) -> DataFrame:
    """Compute labels for symbols whose ``risk_label`` is all null; leave the others unchanged."""
    labelled_df = with_risk_label(features.withColumnRenamed("risk_label", "_given"))
    existing_label = F.when(PER_SYMBOL.whole(F.count("_given")) > 0, F.col("_given"))
    return labelled_df.withColumn(
        "risk_label", existing_label.otherwise(labelled_df.risk_label)
    ).drop("_given")


def compute_pooled_thresholds(
    features: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Compute thresholds across all instruments, per year and overall (period ``all``).

    Group sizes are unbounded, so this uses mergeable sketches with rank error 1/``accuracy``.
    """
    year = F.lpad(F.year("trade_date").cast("string"), 4, "0")
    stats_df = (
        features.withColumn("period", F.explode(F.array(F.lit("all"), year)))
        .groupBy("period")
        .agg(
            F.count("rv_21").alias("value_count"),
            F.percentile_approx("rv_21", CUT_QUANTILES, accuracy).alias("cuts"),
        )
    )
    return stats_df.select("period", "value_count", *cut_point_columns(stats_df.cuts))


def label_distribution(labelled_df: DataFrame) -> DataFrame:
    """Compute each regime's day count, share of days and mean volatility per symbol."""
    stats_df = labelled_df.groupBy("symbol", "risk_label").agg(
        F.count("*").alias("day_count"), F.avg("rv_21").alias("mean_rv_21")
    )
    share = stats_df.day_count / F.sum("day_count").over(Window.partitionBy("symbol"))
    return stats_df.select(
        "symbol", "risk_label", "day_count", share.alias("share"), "mean_rv_21"
    )


def with_run_start(df: DataFrame, value_col: str, start_col: str) -> DataFrame:
    """Add ``start_col``, the first date of each run of equal ``value_col`` values per symbol."""
    has_changed = ~PER_SYMBOL.previous(value_col).eqNullSafe(F.col(value_col))
    flagged_df = df.withColumn(start_col, F.when(has_changed, F.col("trade_date")))
    return flagged_df.withColumn(start_col, PER_SYMBOL.last_known(start_col))


def find_regime_episodes(labelled_df: DataFrame) -> DataFrame:
    """Group each symbol's consecutive same-regime rows into episodes and add the next regime."""
    return (
        with_run_start(labelled_df, "risk_label", "start_date")
        .groupBy("symbol", "start_date")
        .agg(
            F.max("trade_date").alias("end_date"),
            F.max("risk_label").alias("risk_label"),
            F.count("*").alias("day_count"),
            F.max("rv_21").alias("peak_rv_21"),
        )
        .withColumn(
            "next_label", SeriesSpec(("symbol",), "start_date").following("risk_label")
        )
    )


def compute_regime_transitions(labelled_df: DataFrame) -> DataFrame:
    """Compute per-symbol regime transition counts and rates between consecutive trading days."""
    transitions_df = (
        labelled_df.withColumn("next_label", PER_SYMBOL.following("risk_label"))
        .filter(F.isnotnull("next_label"))
        .groupBy("symbol", "risk_label", "next_label")
        .agg(F.count("*").alias("day_count"))
    )
    days_in_regime = F.sum("day_count").over(Window.partitionBy("symbol", "risk_label"))
    return transitions_df.withColumn("share", transitions_df.day_count / days_in_regime)


def class_counts(risk_class: Column) -> list[Column]:
    """Return one row-count aggregate per risk class."""
    return [
        F.count_if(risk_class == k).alias(name)
        for k, name in enumerate(CLASS_COUNT_COLUMNS)
    ]


def compute_regime_breadth(labelled_df: DataFrame) -> DataFrame:
    """Count the instruments in each regime per day, and those that entered High on that day."""
    is_high = labelled_df.risk_label == HIGH
    return (
        labelled_df.withColumn(
            "entering", is_high & (PER_SYMBOL.previous("risk_label") < HIGH)
        )
        .groupBy("trade_date")
        .agg(
            *class_counts(labelled_df.risk_label),
            (F.count_if(is_high) / F.count("*")).alias("high_share"),
            F.count_if("entering").alias("entered_high"),
        )
    )
