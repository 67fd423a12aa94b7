"""Unused columns are pruned before the shuffle, but a null or NaN in one still drops its row."""

import math
import re

import pandas as pd
import pytest

from riskgauge.columns import INDICATORS, MARKET_FEATURES
from riskgauge.jobs.studies import train_and_evaluate
from riskgauge.models.trees import BoostingSettings
from riskgauge.operators.frames import training_frame
from riskgauge.operators.labels import compute_risk_thresholds
from riskgauge.sources.feature_files import read_feature_files
from riskgauge.sources.saved import read_saved_table
from tests.support import physical_plan, shuffle_keys, collect_sorted_tuples

# Two key columns, three features, three volatility columns, and one completeness flag for the rest.
FRAME_COLUMNS = 9


@pytest.fixture
def features_path(spark, tmp_path):
    """Write 30 days of features, with a null or NaN in a non-feature column on days 5, 6 and 7."""
    path = str(tmp_path / "features.parquet")
    spark.range(30).selectExpr(
        "'A' AS symbol",
        "date_add('2024-01-01', int(id)) AS trade_date",
        *(f"double(id) AS {name}" for name in ("rv_21", *MARKET_FEATURES)),
        "if(id = 5, NULL, 'text') AS `a.note`",
        "if(id = 6, float('NaN'), float(1)) AS weight",
        "if(id = 7, double('NaN'), 1d) AS ema12",
    ).write.parquet(path)
    return path


def shuffle_column_counts(df, capsys) -> list[int]:
    df.explain("formatted")
    counts = re.findall(
        r"Input \[(\d+)\].*\nArguments: hashpartitioning", capsys.readouterr().out
    )
    return list(map(int, counts))


def test_feature_files_are_shuffled_once_without_unused_columns(spark, tmp_path):
    columns = ["Open", "High", "Low", "Close", "Volume", *INDICATORS]
    dates = [f"2024-01-0{day}" for day in (1, 2, 3, 4, 4)]
    features_pdf = pd.DataFrame(dict.fromkeys(columns, [1, 2, 3, 4, 5]), dates)
    features_pdf.assign(ema12=[1, 2, math.nan, 4, 5]).to_csv(tmp_path / "A.csv")
    training_df = training_frame(
        read_feature_files(spark, str(tmp_path), MARKET_FEATURES)
    )
    plan = physical_plan(training_df)
    assert shuffle_keys(plan) == ["symbol"] and "ema12" not in plan
    assert collect_sorted_tuples(
        training_df.selectExpr("day(trade_date) AS day", "atr_norm")
    ) == [(2, 1), (4, 3)]


def test_training_frame_shuffles_one_flag_instead_of_unused_columns(
    spark, features_path, capsys
):
    training_df = training_frame(spark.read.parquet(features_path))
    assert shuffle_column_counts(training_df, capsys) == [FRAME_COLUMNS]
    assert collect_sorted_tuples(training_df, "atr_norm") == [
        (day - 1,) for day in range(1, 30) if not 5 <= day <= 7
    ]


def test_training_job_shuffles_only_required_columns(
    spark, features_path, tmp_path, written, capsys
):
    output_dirs = str(tmp_path / "model"), str(tmp_path / "results")
    settings = BoostingSettings(rounds=1, max_depth=1)
    assert (
        train_and_evaluate(spark, features_path, *output_dirs, settings).count() == 26
    )
    assert shuffle_column_counts(written[0], capsys) == [FRAME_COLUMNS]


def test_training_job_computes_labels_and_thresholds_in_one_pass(
    spark, features_path, tmp_path, written
):
    day_df = spark.read.parquet(features_path).where("rv_21 = 9")
    single_day_symbols_df = day_df.replace("A", "B").union(day_df.replace("A", None))
    nan_volatility_df = day_df.replace("A", "C").replace(9.0, math.nan, "rv_21")
    single_day_symbols_df.union(nan_volatility_df).write.mode("append").parquet(
        features_path
    )
    model_dir = str(tmp_path / "model")
    results_dir = str(tmp_path / "results")
    settings = BoostingSettings(rounds=1, max_depth=1)
    result_df = train_and_evaluate(
        spark, features_path, model_dir, results_dir, settings
    )
    assert sum(physical_plan(df).count("percentile(") for df in written) == 1

    features_df = spark.read.parquet(features_path)
    training_df = training_frame(features_df)
    expected_df = compute_risk_thresholds(features_df)
    assert collect_sorted_tuples(
        result_df, *training_df.columns
    ) == collect_sorted_tuples(training_df)
    saved_df = read_saved_table(
        spark, f"{results_dir}/thresholds", expected_df.schema.toDDL()
    )
    assert (
        collect_sorted_tuples(saved_df) == collect_sorted_tuples(expected_df)
        and saved_df.count() == 4
    )
