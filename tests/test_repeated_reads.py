"""File-based jobs scan parsed data only once and coalesce small files into few tasks."""

from datetime import date, datetime

import pytest

from riskgauge.columns import INDICATORS
from riskgauge.jobs import market
from riskgauge.plans.bars import AS_OF_DATE
from riskgauge.sources.feature_files import read_feature_files
from riskgauge.sources.saved import read_saved_table
from tests.awkward_tables import weekdays
from tests.support import create_input_df, rows_scanned, collect_sorted_tuples

BAR_HEADER = "Date,Open,High,Low,Close,Volume"
FEATURE_HEADER = ",".join([BAR_HEADER, *INDICATORS])


def write_text_files(directory, contents: dict[str, str]) -> str:
    for name, text in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / f"{name}.csv").write_bytes(text.encode())
    return str(directory)


def build_feature_csv_row(day: int, value: object) -> str:
    return f"{date(2024, 1, day)}" + f",{value}" * FEATURE_HEADER.count(",")


def test_parsed_bars_are_scanned_once_for_rejects_symbols_and_features(
    spark, tmp_path, written
):
    days = weekdays(date(2024, 1, 1), 200)
    csv_text = "\n".join(
        [BAR_HEADER, *(f"{day},1,2,1,2,{n}" for n, day in enumerate(days))]
    )
    raw_dir = write_text_files(tmp_path / "raw", dict.fromkeys("ABC", csv_text))
    raw_bars_df = create_input_df(spark, "daily_bars", [])
    features_df = market.build_market_features(
        raw_dir, str(tmp_path), raw_bars_df, AS_OF_DATE
    )
    assert features_df.count() == 3 * (len(days) - 21)
    assert 3 * len(days) <= sum(map(rows_scanned, written)) < 1.1 * 3 * len(days)


def test_small_raw_files_are_coalesced_into_few_partitions(
    spark, tmp_path, written, one_file_splits
):
    num_tasks = spark.sparkContext.defaultParallelism + 1
    contents = {
        f"S{n}": f"{BAR_HEADER}\n2024-01-02,1,2,1,2,9" for n in range(8 * num_tasks)
    }
    raw_dir = write_text_files(tmp_path / "raw", contents)
    raw_bars_df = create_input_df(spark, "daily_bars", [])
    assert market.get_or_load_bars(
        raw_dir, str(tmp_path), raw_bars_df, AS_OF_DATE
    ).count() == len(contents)
    assert written[0].rdd.getNumPartitions() == num_tasks


def test_history_is_loaded_only_for_symbols_without_parsed_bars(spark, tmp_path):
    # Synthetic files, deliberately malformed.
    contents = {
        "bare": BAR_HEADER,
        "blank": f"{BAR_HEADER}\r\n\r\n\n",
        "empty": "",
        "gaps": f"{BAR_HEADER}\n2024-01-02,,,,,",
        "junk": f"{BAR_HEADER}\n2024-02-30,1,1,1,1,1\r2024-01-02,1,1,1,1,1\n",
        "lacking": "Date,Open\n2024-01-02,1\n",
        "repeats": f"{BAR_HEADER}\r\noops\r\n2024-01-02,1,1,1,1,1\r\n2024-01-02,1,1,1,2,1\r\n",
        "twice": f"{BAR_HEADER}\noops\noops\noops",
        "shard-0/twice": f"{BAR_HEADER}\n2024-01-02,1,1,1,3,1",
        "shard-0/bare": BAR_HEADER,
    }
    symbols = [None, *(name for name in contents if "/" not in name)]
    bar = date(2024, 1, 2), 7.0, 7.0, 7.0, 7.0, 7.0, datetime(2024, 1, 3)
    raw_bars_df = create_input_df(
        spark,
        "daily_bars",
        [(*id_and_symbol, *bar) for id_and_symbol in enumerate(symbols)] * 2,
    )
    raw_dir = write_text_files(tmp_path / "raw", contents)
    bars_df = market.get_or_load_bars(raw_dir, str(tmp_path), raw_bars_df, AS_OF_DATE)
    assert collect_sorted_tuples(bars_df, "origin", "symbol", "close_price") == [
        *(
            ("loaded", symbol, 7)
            for symbol in (None, "bare", "blank", "empty", "junk", "lacking")
        ),
        ("stored", "repeats", 2),
        ("stored", "twice", 3),
    ]
    rejected_df = read_saved_table(
        spark, f"{tmp_path}/rejected_lines", "symbol string, line_no int"
    )
    assert collect_sorted_tuples(rejected_df) == [
        ("empty", 1),
        ("junk", 2),
        ("lacking", 1),
        ("repeats", 2),
        *(("twice", line_no) for line_no in (2, 3, 4)),
    ]


def test_small_feature_files_are_compacted(spark, tmp_path, one_file_splits):
    num_tasks = spark.sparkContext.defaultParallelism + 1
    contents = {
        f"S{n}": f"{FEATURE_HEADER}\n{build_feature_csv_row(2, n)}"
        for n in range(8 * num_tasks)
    }
    features_df = read_feature_files(spark, write_text_files(tmp_path, contents))
    assert collect_sorted_tuples(features_df, "close_price", "symbol") == list(
        enumerate(contents)
    )
    assert len(features_df.inputFiles()) == num_tasks


def test_malformed_feature_files_in_one_task_are_parsed_independently(
    spark, tmp_path, one_file_splits
):
    assert read_feature_files(spark, str(tmp_path)).isEmpty()
    # Synthetic files, deliberately malformed.
    lines = [
        FEATURE_HEADER,
        build_feature_csv_row(2, 9),
        "oops",
        build_feature_csv_row(2, 1),
        build_feature_csv_row(3, ""),
    ]
    symbols = sorted(f"S{n}" for n in range(3 * spark.sparkContext.defaultParallelism))
    contents = {"bare": FEATURE_HEADER, **dict.fromkeys(symbols, "\n".join(lines))}
    features_df = read_feature_files(spark, write_text_files(tmp_path, contents))
    assert collect_sorted_tuples(
        features_df, "symbol", "close_price", "risk_label"
    ) == [(symbol, *values) for symbol in symbols for values in ((None, None), (1, 2))]
    with pytest.raises(
        ValueError, match="empty lacks columns: Open.* raw lacks columns: returns"
    ):
        read_feature_files(
            spark, write_text_files(tmp_path, {"empty": "", "raw": BAR_HEADER})
        )
