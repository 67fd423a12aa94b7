"""End-to-end job tests covering saved outputs and rerun behaviour."""

import json
from datetime import date

import numpy as np
import pandas as pd
import pytest

from riskgauge.cli import main
from riskgauge.columns import ALL_FEATURES, INDICATORS, MARKET_FEATURES
from riskgauge.jobs import market, news
from riskgauge.jobs.history import RiskHistory
from riskgauge.models.store import load_model
from riskgauge.operators.frames import get_latest_rows
from riskgauge.operators.sentiment import DAILY_SCHEMA
from riskgauge.plans import features_sql, regimes_sql, sentiment_sql, verdicts_sql
from riskgauge.plans.bars import AS_OF_DATE
from riskgauge.plans.features import save_market_features
from riskgauge.plans.sentiment import sentiment_signals
from riskgauge.sources.bar_files import write_bar_files
from riskgauge.sources.feature_files import read_feature_files, write_feature_files
from riskgauge.sources.saved import read_saved_table
from riskgauge.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    create_input_df,
    run_sql,
    collect_sorted_tuples,
)


def run_job(job: str, *flags: str, **options) -> None:
    main(
        [
            job,
            *flags,
            *(f"--{key.replace('_', '-')}={value}" for key, value in options.items()),
        ]
    )


@pytest.fixture
def saved(spark, tmp_path):
    return lambda name, schema: read_saved_table(spark, str(tmp_path / name), schema)


@pytest.fixture(scope="module")
def features_path(spark, awkward_dir):
    return save_market_features(spark, awkward_dir, "csv")


@pytest.fixture(scope="module")
def signals_path(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("signals")
    news.save_signals(sentiment_signals(spark, awkward_dir), str(output_dir))
    return output_dir / "sentiment_signals"


def test_cleans_malformed_files_and_reports_rejected_lines(spark, tmp_path, saved):
    # Synthetic files, deliberately corrupted for this test.
    lines = [
        "Price,Close,High,Low,Open,Volume",
        "Ticker,X,X,X,X,X",
        "2024-01-01,,11,9,10,100",
        "2024-01-02,10,11,9,10,100",
        "2024-01-03,oops,12,9,10,NaN",
        "2024-01-04,12,13,11,11,300",
    ]
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for symbol, text in {
        "X": "\n".join(lines),
        "Y": "Date,Open,High,Low\n",
        "Z": "",
    }.items():
        (raw_dir / f"{symbol}.csv").write_text(text)
    landed_df = create_input_df(spark, "daily_bars", [])
    bars_df = market.get_or_load_bars(
        str(raw_dir), str(tmp_path), landed_df, AS_OF_DATE
    )
    assert collect_sorted_tuples(bars_df, "close_price", "volume") == [
        (10, 100),
        (10, 100),
        (12, 300),
    ]
    assert collect_sorted_tuples(
        saved("rejected_lines", "symbol string, line_no int, reason string")
    ) == [
        ("X", 2, "line has no date"),
        ("Y", 1, "file lacks Close,Volume"),
        ("Z", 1, "file has no header"),
    ]


def test_feature_rerun_does_not_reload_bars(spark, awkward_dir, tmp_path):
    raw_dir = tmp_path / "raw"
    write_bar_files(read_table(spark, awkward_dir, "bar_files"), str(raw_dir))
    original_files = {path: path.read_bytes() for path in raw_dir.rglob("*.csv")}
    run_job(
        "market-features",
        data=awkward_dir,
        raw=raw_dir,
        output=tmp_path,
        as_of=AS_OF_DATE,
    )

    landed_df = read_table(spark, awkward_dir, "daily_bars")
    modified_df = landed_df.withColumn("close_price", landed_df.close_price * 2)
    rerun_df = market.build_market_features(
        str(raw_dir), str(tmp_path), modified_df, AS_OF_DATE
    )
    assert_same_rows(rerun_df, run_sql(features_sql.MARKET_FEATURES_JOB, awkward_dir))
    assert {
        path: path.read_bytes() for path in raw_dir.rglob("*.csv")
    } == original_files


def test_market_signals_job_saves_column_profile(awkward_dir, tmp_path, saved):
    date_range = {"start": "2023-01-01", "end": "2024-01-01"}
    run_job("market-signals", data=awkward_dir, **date_range, output=tmp_path)
    signals = run_sql(features_sql.MARKET_SIGNALS_JOB, awkward_dir).drop(
        ["symbol", "trade_date"]
    )
    profile_df = saved(
        "signal_profile", "column_name string, row_count int, present_count int"
    )
    expected = [
        (name, len(signals), len(signals[name].drop_null()))
        for name in signals.column_names
    ]
    assert collect_sorted_tuples(profile_df) == sorted(expected)


def test_training_reports_match_predictions(
    spark, awkward_dir, features_path, tmp_path, saved
):
    run_job(
        "train",
        features=features_path,
        model=tmp_path / "model",
        output=tmp_path,
        rounds=2,
    )
    schema = "risk_label int, prediction int, fold int, cv_prediction int"
    pdf = saved("predictions", schema).toPandas()
    fold_accuracy = (
        (pdf["cv_prediction"] == pdf["risk_label"]).groupby(pdf["fold"]).mean()
    )
    reported = collect_sorted_tuples(
        saved("fold_accuracy", "fold int, accuracy double, mean_accuracy double")
    )
    assert reported == [
        pytest.approx((k, acc, fold_accuracy.mean()))
        for k, acc in fold_accuracy.items()
    ]

    cells = collect_sorted_tuples(
        saved("confusion_matrix", "risk_label int, prediction int, day_count int")
    )
    nonzero_counts = {cell[:2]: cell[2] for cell in cells if cell[2]}
    assert nonzero_counts == dict(pdf.value_counts(["risk_label", "prediction"]))
    report = dict(
        collect_sorted_tuples(
            saved("classification_report", "report_line string, f1_score double")
        )
    )
    assert report["accuracy"] == pytest.approx(
        (pdf["prediction"] == pdf["risk_label"]).mean()
    )
    thresholds_df = saved(
        "thresholds", "symbol string, value_count bigint, q33 double, q66 double"
    )
    assert_same_rows(thresholds_df, run_sql(regimes_sql.RISK_THRESHOLDS, awkward_dir))
    assert load_model(spark, str(tmp_path / "model")).settings.rounds == 2


def test_training_accepts_custom_columns_and_drops_incomplete_rows(
    spark, tmp_path, saved
):
    pdf = pd.DataFrame(
        {"symbol": "A", "trade_date": pd.date_range("2024-01-01", periods=60)}
    )
    pdf = pdf.assign(rv_21=range(60), own=range(60), close_price=1.0).astype(str)
    pdf.loc[10, "rv_21"], pdf.loc[20, "close_price"], pdf.loc[30, "own"] = "NaN", "", ""
    pdf.to_csv(tmp_path / "days.csv", index=False)
    paths = {
        "features": tmp_path / "days.csv",
        "model": tmp_path / "model",
        "output": tmp_path,
    }
    run_job("train", "--columns", "own", "rv_21", **paths, rounds=1)

    thresholds = np.quantile([n for n in range(60) if n != 10], [0.33, 0.66])
    valid_indices = [n for n in range(1, 60) if n not in (10, 11, 20, 31)]
    training_rows = collect_sorted_tuples(
        saved("predictions", "own double, risk_label int")
    )
    assert training_rows == [(n - 1, np.digitize(n, thresholds)) for n in valid_indices]
    assert load_model(spark, str(tmp_path / "model")).features == ("own", "rv_21")


def test_reads_feature_files_by_column_name_and_preserves_labels(spark, tmp_path):
    columns = ["Volume", "Close", "Low", "High", "Open", *INDICATORS]
    pdf = pd.DataFrame(
        dict.fromkeys(columns, [1, 2, 3]), pd.date_range("2024-01-01", periods=3)
    )
    paths = {symbol: tmp_path / f"{symbol} 5%+é.csv" for symbol in ("^A", "B")}
    with pytest.raises(FileNotFoundError, match="B 5%"):
        read_feature_files(spark, paths)
    pdf.to_csv(paths["^A"])
    pdf.drop(columns=["Close", "atr"]).to_csv(paths["B"])
    with pytest.raises(ValueError, match="file of B lacks columns: Close,atr$"):
        read_feature_files(spark, paths)
    pdf.assign(risk_label=2).to_csv(paths["B"], index_label="Price")
    assert collect_sorted_tuples(
        read_feature_files(spark, paths), "symbol", "close_price", "risk_label"
    ) == [
        *(("B", n + 1, 2) for n in range(3)),
        *(("^A", n + 1, n) for n in range(3)),
    ]


def test_daily_risk_and_score_files_agree_on_exported_tables(
    spark, awkward_dir, tmp_path, saved
):
    run_job("export", data=awkward_dir, output=tmp_path)
    inputs = {"signals": tmp_path / "sentiment", "data": awkward_dir, "trees": "full"}
    run_job("daily-risk", features=tmp_path / "features", **inputs, output=tmp_path)
    features_df = market.read_features(spark, str(tmp_path / "features"))
    write_feature_files(features_df, str(tmp_path / "files"))
    run_job(
        "score-files", files=tmp_path / "files", **inputs, output=tmp_path / "scored"
    )
    schema = "symbol string, trade_date date, risk_label int, p_high double"
    assert_same_rows(
        get_latest_rows(saved("scored", schema)), saved("verdicts", schema)
    )


def test_replay_keeps_latest_record_regardless_of_run_order(
    spark, awkward_dir, tmp_path
):
    for run_dates in (["2025-12-29", "2025-12-31"], ["2025-12-28", "2025-12-29"]):
        run_job(
            "replay",
            "--runs",
            *run_dates,
            data=awkward_dir,
            trees="full",
            output=tmp_path,
        )
    expected_sql = f"""SELECT symbol, trade_date, p_high, run_date::TIMESTAMP AS run_at
        FROM ({verdicts_sql.POINT_IN_TIME_REPLAY_JOB}) WHERE run_date >= '2025-12-28'
        QUALIFY run_date = max(run_date) OVER (PARTITION BY symbol, trade_date)"""
    history_df = RiskHistory(spark, str(tmp_path)).records.read()
    actual_df = history_df.select("symbol", "trade_date", "p_high", "run_at")
    assert_same_rows(actual_df, run_sql(expected_sql, awkward_dir))


def test_training_rejects_missing_or_incomplete_feature_table(tmp_path):
    path = tmp_path / "features.csv"
    with pytest.raises(FileNotFoundError, match="features.csv"):
        run_job("train", features=path, model=tmp_path, output=tmp_path)
    path.write_text("symbol,trade_date,rv_21,volume_z\n")
    with pytest.raises(ValueError, match="ema_signal, atr_norm"):
        run_job("train", features=path, model=tmp_path, output=tmp_path)


def test_daily_risk_reuses_or_retrains_model_and_upserts_history(
    spark, features_path, signals_path, tmp_path, saved
):
    def daily_run(*flags: str, signals=signals_path) -> tuple:
        model_dir = tmp_path / "model"
        paths = {"features": features_path, "signals": signals, "model": model_dir}
        run_job("daily-risk", *flags, **paths, output=tmp_path, rounds=2)
        verdicts = collect_sorted_tuples(
            saved("verdicts", "symbol string, trade_date date, p_high double")
        )
        history_df = RiskHistory(spark, str(tmp_path)).records.read()
        assert (
            collect_sorted_tuples(history_df, "symbol", "trade_date", "p_high")
            == verdicts
        )
        return (
            len(list(model_dir.iterdir())),
            load_model(spark, str(model_dir)).features,
            verdicts,
        )

    without_signals = daily_run(signals=tmp_path / "absent")
    assert without_signals[:2] == (1, MARKET_FEATURES)
    assert daily_run("--no-sentiment") == without_signals
    assert daily_run()[:2] == (2, ALL_FEATURES)
    model_count, features, verdicts = daily_run("--retrain")
    assert (model_count, features) == (3, ALL_FEATURES)
    assert saved("attributions", "feature string").count() == len(ALL_FEATURES) * len(
        verdicts
    )
    report_df = saved("run_report", "symbol string, verdict_date date").dropna()
    assert collect_sorted_tuples(report_df) == [verdict[:2] for verdict in verdicts]


def test_daily_risk_backtests_pretrained_model(
    awkward_dir, features_path, signals_path, tmp_path, saved
):
    inputs = {"features": features_path, "signals": signals_path, "data": awkward_dir}
    run_job("daily-risk", "--crisis-backtest", **inputs, trees="full", output=tmp_path)
    lead_times_df = saved(
        "lead_times", "symbol string, scored_days bigint, outcome string, lead_days int"
    )
    expected = run_sql(verdicts_sql.CRISIS_BACKTEST_JOB, awkward_dir)
    assert_same_rows(lead_times_df, expected.select(lead_times_df.columns))

    run_job("export-history", results=tmp_path, output=tmp_path / "exported")
    schema = "symbol string, trade_date date, prediction int, p_high double"
    assert_same_rows(saved("exported", schema), saved("verdicts", schema))


def test_daily_risk_fails_without_required_sentiment_features(
    awkward_dir, features_path, tmp_path
):
    inputs = {"features": features_path, "data": awkward_dir, "trees": "full"}
    with pytest.raises(ValueError, match="frame lacks: negative_shock, news_impact"):
        run_job("daily-risk", "--no-sentiment", **inputs, output=tmp_path)
    assert not list(tmp_path.iterdir())


def test_crisis_study_saves_all_reports(awkward_dir, tmp_path, saved):
    date_range = {"start": "2019-01-01", "end": "2024-01-01"}
    run_job("crisis-study", data=awkward_dir, **date_range, output=tmp_path, rounds=2)
    importance_df = saved(
        "feature_importance", "feature string, mean_abs_shapley double"
    )
    importance = dict(collect_sorted_tuples(importance_df))
    assert importance["sentiment_neg_prob"] == 0 < importance["atr_norm"]
    day_count = saved("regime_series", "symbol string, p_high double").count()
    for report in ("label_shares", "confusion_matrix"):
        assert (
            sum(n for (n,) in collect_sorted_tuples(saved(report, "day_count int")))
            == day_count
        )
    assert saved("fold_accuracy", "accuracy double").dropna().count() == 5
    assert ("PLAIN", 43) in collect_sorted_tuples(
        saved("lead_times", "symbol string, scored_days int")
    )


def test_backfills_signals_with_trained_tone_model(awkward_dir, tmp_path, saved):
    run_job("learn-tone", data=awkward_dir, end="2021-01-01", output=tmp_path / "tone")
    run_job(
        "backfill-signals",
        data=awkward_dir,
        tone_model=tmp_path / "tone",
        output=tmp_path,
    )
    signals_df = saved(
        "sentiment_signals", "news_date date, headline_count bigint, sent_mean double"
    )
    baseline = run_sql(sentiment_sql.ARCHIVE_SENTIMENT_BACKFILL, awkward_dir).select(
        signals_df.columns
    )
    assert_same_rows(signals_df.drop("sent_mean"), baseline.drop("sent_mean"))
    with pytest.raises(AssertionError, match="sent_mean"):
        assert_same_rows(signals_df, baseline)


def test_runs_query_by_name_and_builds_chart_series(awkward_dir, tmp_path, saved):
    run_job(
        "query",
        name="regimes.labelled_features",
        data=awkward_dir,
        output=tmp_path / "days",
    )
    run_job("chart-series", features=tmp_path / "days", output=tmp_path / "series")
    series_df = saved(
        "series", "symbol string, trade_date date, indicator string, reading double"
    )
    assert_same_rows(series_df, run_sql(features_sql.INDICATOR_SERIES_JOB, awkward_dir))
    with pytest.raises(SystemExit, match="no query called regimes.absent"):
        run_job("query", name="regimes.absent", data=awkward_dir)


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("features", "atr_norm"),
        ("verdicts", "verdict"),
        ("headlines", "sightings"),
        ("sentiment", "sent_mean"),
    ],
)
def test_stream_prints_empty_table_when_landing_dir_is_empty(
    spark, awkward_dir, tmp_path, capsys, table, column
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    model_options = {"data": awkward_dir, "trees": "market"}
    run_job(
        "stream", table=table, landing=landing_dir, **model_options, output=tmp_path
    )
    _, header, *borders = capsys.readouterr().out.split()
    assert f"|{column}|" in header and len(borders) == 2
