"""Every query with a reference SQL statement must return the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from inspect import getmembers, isfunction

import pyarrow as pa
import pytest

from tests.awkward_tables import FIXED_TABLES, write_tables
from tests.support import assert_same_rows, run_sql

MODULES = ("bars", "features", "regimes", "news", "sentiment", "verdicts", "history")


def collect_query_sql_pairs() -> dict[str, tuple]:
    """Map each query name to its function and the SQL constant of the same name."""
    pairs = {}
    for module_name in (f"riskgauge.plans.{name}" for name in MODULES):
        sql_module = import_module(f"{module_name}_sql")
        for name, query in getmembers(import_module(module_name), isfunction):
            if query.__module__ == module_name and hasattr(sql_module, name.upper()):
                pairs[name] = query, getattr(sql_module, name.upper())
    return pairs


QUERY_SQL_PAIRS = collect_query_sql_pairs()
# These queries return a fixed set of rows, persist state or special-case empty input.
EMPTY_CASES = (
    "market_features_job",
    "features_weekly_refresh",
    "signal_ranges",
    "daily_sentiment_job",
    "sentiment_signals_job",
    "headlines_newest_first",
    "shapley_importance",
    "staged_logloss",
    "cached_risk_job",
    "classification_report",
    "crisis_lead_summary",
    "stream_daily_sentiment",
)
CASES = [(data, name) for data in ("sample", "awkward") for name in QUERY_SQL_PAIRS]
CASES += [("empty", name) for name in EMPTY_CASES]


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, awkward_dir, tmp_path_factory):
    """Yield a future of the Spark and SQL results for each selected case.

    Cases run concurrently because small queries leave cores idle.
    """
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), only=FIXED_TABLES)
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def run_case(data: str, name: str) -> tuple[pa.Table, pa.Table]:
        query, sql = QUERY_SQL_PAIRS[name]
        return query(spark, data_dirs[data]).toArrow(), run_sql(sql, data_dirs[data])

    tests = (item for item in request.session.items if "results" in item.fixturenames)
    selected_cases = [
        (test.callspec.params["data"], test.callspec.params["name"]) for test in tests
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_case, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_matches_reference_sql(results, data, name):
    assert_same_rows(*results[data, name].result())


@pytest.mark.parametrize(
    "other",
    [
        {"key": [1, 3], "value": [0.5, None]},
        {"key": [1, 2], "value": [0.500001, None]},
        {"key": [1, 2], "value": [0.5, float("nan")]},
        {"key": [1, 2, 2], "value": [0.5, None, None]},
        {"key": [1.0, 2.0], "value": [0.5, None]},
    ],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"key": [1, 2], "value": [0.5, None]}), pa.table(other)
        )
