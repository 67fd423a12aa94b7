"""Feature versions must be point-in-time correct: each run sees only bars fetched by its date."""

import math
import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from riskgauge.operators.point_in_time import build_feature_versions, is_valid_as_of
from riskgauge.plans.features import point_in_time_features
from riskgauge.plans.features_sql import MARKET_FEATURES
from tests.awkward_tables import random_walk, table, weekdays
from tests.support import create_input_df, rows_scanned, collect_sorted_tuples

RUN_DATES = [date(2022, 1, day) for day in (1, 2, 3)]


def test_run_creates_versions_only_from_earliest_changed_bar_onward(spark, tmp_path):
    rng = random.Random(22)
    days = weekdays(date(2021, 1, 1), 200)
    run1_ts, run2_ts, run3_ts = (datetime(*day.timetuple()[:3]) for day in RUN_DATES)
    bars = [
        (symbol, *bar, run1_ts)
        for symbol in "ABC"
        for bar in random_walk(rng, days[:-1])
    ]
    bars += [
        ("A", *random_walk(rng, days)[-1], run2_ts),
        ("B", *random_walk(rng, days)[-3], run3_ts),
    ]
    raw_bars_df = create_input_df(
        spark, "daily_bars", [(n, *bar) for n, bar in enumerate(bars)]
    )
    versions_df = build_feature_versions(
        raw_bars_df, RUN_DATES[0], RUN_DATES[-1], str(tmp_path)
    )
    changed_df = versions_df.filter(
        ~(is_valid_as_of(RUN_DATES[0]) & is_valid_as_of(RUN_DATES[-1]))
    )
    assert collect_sorted_tuples(
        changed_df, "symbol", "valid_from", "trade_date", "valid_to"
    ) == [
        ("A", RUN_DATES[1], days[-1], None),
        *[("B", RUN_DATES[0], day, RUN_DATES[2]) for day in days[-3:-1]],
        *[("B", RUN_DATES[2], day, None) for day in days[-3:-1]],
    ]
    with pytest.raises(ValueError, match="before the first"):
        build_feature_versions(raw_bars_df, RUN_DATES[1], RUN_DATES[0], str(tmp_path))


def test_incremental_runs_do_not_rescan_or_rewrite_history(spark, tmp_path, written):
    rng = random.Random(23)
    days = weekdays(date(2018, 1, 1), 1000)
    run1_ts, run2_ts, run3_ts = (datetime(*day.timetuple()[:3]) for day in RUN_DATES)
    bars = zip(random_walk(rng, days), [run1_ts] * 998 + [run2_ts, run3_ts])
    rows = [(n, "A", *bar, fetched_at) for n, (bar, fetched_at) in enumerate(bars)]
    build_feature_versions(
        create_input_df(spark, "daily_bars", rows),
        RUN_DATES[0],
        RUN_DATES[-1],
        str(tmp_path),
    )
    assert sum(df.count() for df in written) < 1.1 * len(days)
    assert sum(map(rows_scanned, written)) < 1.2 * len(days)
    assert [df.count() for df in written[-2:]] == [1, 1]


def test_forward_fill_uses_revised_bars_and_handles_nulls_and_duplicates(
    spark, tmp_path
):
    def make_bar(bar_id, symbol, day, close, fetched_at):
        return bar_id, symbol, day, 10.0, 12.0, 9.0, close, float(bar_id), fetched_at

    days = weekdays(date(2021, 1, 1), 24)
    run1_ts, run2_ts, run3_ts = (datetime(*day.timetuple()[:3]) for day in RUN_DATES)
    closes = [10.0] * 22 + [None, math.nan]
    rows = [
        make_bar(n, "A", day, closes[n], run1_ts if n % 2 else None)
        for n, day in enumerate(days)
    ]
    rows += [
        make_bar(100 + n, None, day, 7.0, run1_ts) for n, day in enumerate(days[:22])
    ]
    rows += [
        make_bar(200, "A", days[21], 11.0, run2_ts),
        make_bar(201, "A", days[23], None, run3_ts),
    ]
    rows += [
        make_bar(202, None, days[21], 8.0, run2_ts),
        make_bar(203, "A", None, 5.0, run2_ts),
    ]
    duplicated_df, empty_df = (
        create_input_df(spark, "daily_bars", bars) for bars in (rows * 2, [])
    )
    versions_df = build_feature_versions(
        duplicated_df, RUN_DATES[0], RUN_DATES[-1], str(tmp_path / "twice")
    )
    assert collect_sorted_tuples(
        versions_df, "symbol", "trade_date", "valid_from", "valid_to", "close_price"
    ) == [
        (None, days[21], RUN_DATES[0], None, 7),
        ("A", days[21], RUN_DATES[0], RUN_DATES[1], 10),
        ("A", days[21], RUN_DATES[1], None, 11),
        ("A", days[22], RUN_DATES[0], RUN_DATES[1], 10),
        ("A", days[22], RUN_DATES[1], None, 11),
        ("A", days[23], RUN_DATES[0], RUN_DATES[1], 10),
        ("A", days[23], RUN_DATES[1], RUN_DATES[2], 11),
        ("A", days[23], RUN_DATES[2], None, 11),
    ]
    assert build_feature_versions(
        empty_df, RUN_DATES[0], RUN_DATES[-1], str(tmp_path / "nothing")
    ).isEmpty()
