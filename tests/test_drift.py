import pytest

from riskgauge.operators.drift import TOLERANCE, compute_feature_drift
from riskgauge.operators.folds import collect_folds
from riskgauge.plans import regimes, regimes_sql
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_drift_is_within_tolerance_and_other_columns_match_exactly(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    actual = regimes.feature_drift(spark, data_dir).toArrow()
    expected = run_sql(regimes_sql.EXACT_FEATURE_DRIFT, data_dir)
    assert_same_rows(actual.drop("drift"), expected.drop("drift"))
    assert_same_rows(actual, expected, TOLERANCE)


def test_detects_shift_much_smaller_than_grid_cell(spark):
    df = spark.range(6000).selectExpr(
        "date_add('2024-01-01', int(id DIV 1000)) AS trade_date",
        "500d + (id % 1000 + if(id < 5000, 0, 300)) / 1e6 AS x",
    )
    drifts = [
        row[-1]
        for row in collect_sorted_tuples(
            compute_feature_drift(df, collect_folds(df), ["x"])
        )
    ]
    assert drifts == pytest.approx([0, 0, 0, 0, 0.3], abs=TOLERANCE)
