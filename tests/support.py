"""Helpers for building small inputs and comparing tables."""

import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskgauge.sources.tables import SCHEMAS
from tests.awkward_tables import table


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert equal columns, types and rows in any row order, with floats within ``tolerance``."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    exact_columns = [f.name for f in actual.schema if not pa.types.is_floating(f.type)]
    sort_keys = [(name, "ascending") for name in exact_columns or actual.column_names]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in exact_columns:
            mismatches = [
                (actual.slice(row_index, 1).to_pylist(), expected_value)
                for row_index, (actual_value, expected_value) in enumerate(
                    zip(actual[name].to_pylist(), expected[name].to_pylist())
                )
                if actual_value != expected_value
            ]
            assert not mismatches[:3], name
        else:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls in {name}"
            actual_values, expected_values = (
                t[name].to_numpy() for t in (actual, expected)
            )
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=1e-12, atol=tolerance, err_msg=name
            )


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    selected_df = rows.select(*columns) if columns else rows
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def create_input_df(spark, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples using the schema of the named input table."""
    return spark.createDataFrame(table(name, rows), SCHEMAS[name])


def physical_plan(rows: DataFrame) -> str:
    """Return the initial physical plan as text."""
    with redirect_stdout(StringIO()) as output:
        rows.explain()
    return output.getvalue()


def rows_scanned(rows: DataFrame) -> int:
    """Count the rows read by the plan's file scans after partition pruning and filter pushdown."""
    leaves = rows._jdf.queryExecution().sparkPlan().collectLeaves()
    nodes = (leaves.apply(n) for n in range(leaves.size()))
    scans = [
        node
        for node in nodes
        if node.nodeName().startswith(("Scan parquet", "Scan text"))
    ]
    for scan in scans:
        (scan.executeColumnar() if scan.supportsColumnar() else scan.execute()).count()
    return sum(scan.longMetric("numOutputRows").value() for scan in scans)


def shuffle_keys(plan: str) -> list[str]:
    """Return the hash partitioning keys of each shuffle, in reverse execution order."""
    exchanges = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", keys) for keys in exchanges]


def raw_bar_shuffles(plan: str) -> list[str]:
    """Return the partitioning keys of the first shuffle after each scan of raw bars."""
    return [
        shuffle_keys(downstream)[-1]
        for downstream in plan.split("FileScan parquet [bar_id")[:-1]
    ]
