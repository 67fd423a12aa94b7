"""Test that an interrupted export either preserves the previous table or is rejected on read."""

import pytest
from pyspark.errors import SparkRuntimeException

from riskgauge.sources import exports, files
from riskgauge.sources.exports import IncompleteExportError, export_csv
from riskgauge.sources.saved import read_saved_table
from tests.support import collect_sorted_tuples


@pytest.fixture
def folder(spark, tmp_path):
    export_csv(spark.range(0, 40, numPartitions=4), str(tmp_path))
    return str(tmp_path)


def ids(spark, export_dir):
    return [
        row_id
        for (row_id,) in collect_sorted_tuples(
            read_saved_table(spark, export_dir, "id bigint")
        )
    ]


def test_staging_failure_preserves_previous_table(spark, folder, tmp_path):
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(SparkRuntimeException):
        export_csv(failing_df, folder)
    assert ids(spark, folder) == list(range(40))
    assert not [path for path in tmp_path.iterdir() if path.is_dir()]


@pytest.mark.parametrize(
    "stop_at", ["rows-0.csv", "rows-1.csv", "rows-3.csv", "/complete"]
)
def test_partially_committed_export_is_rejected_until_rerun(
    spark, folder, tmp_path, monkeypatch, stop_at
):
    original_replace = files.replace
    new_df = spark.range(50, 70, numPartitions=2)

    def failing_replace(spark, source, target):
        assert len(list(tmp_path.rglob("*.csv"))) <= 4
        if source.endswith(stop_at) or target.endswith(stop_at):
            raise InterruptedError
        original_replace(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "replace", failing_replace)
        export_csv(new_df, folder)
    with pytest.raises(IncompleteExportError):
        ids(spark, folder)
    assert export_csv(new_df, folder) == 20 and ids(spark, folder) == list(
        range(50, 70)
    )


@pytest.mark.parametrize("name", ["rows-2.csv", "rows-4.csv"])
def test_rejects_files_that_do_not_match_manifest(spark, folder, tmp_path, name):
    (tmp_path / name).write_text("id\n7\n")
    with pytest.raises(IncompleteExportError):
        ids(spark, folder)


def test_rejects_export_without_manifest(spark, folder, tmp_path):
    (tmp_path / exports.RECORD).unlink()
    with pytest.raises(IncompleteExportError):
        ids(spark, folder)
