from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from riskgauge import runtime
from riskgauge.plans import features, features_sql
from riskgauge.sources import exports, files, formats
from riskgauge.sources.bar_files import NUM_SHARDS, BarFolder, write_bar_files
from riskgauge.sources.partitioned import PartitionSpec, PartitionedTable
from riskgauge.sources.saved import has_saved_table, overwrite_table, read_saved_table
from riskgauge.sources.upserts import KeyedTable, SeriesTable
from tests.awkward_tables import EDGE_CASE_SYMBOLS
from tests.support import (
    assert_same_rows,
    physical_plan,
    run_sql,
    shuffle_keys,
    collect_sorted_tuples,
)

SCHEMA = "symbol string, day date, value int"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
LAYOUT = PartitionSpec("day", 1, "symbol", 2)


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA)


@pytest.fixture
def failing_rows(spark):
    """A DataFrame whose last row raises an error, so that a write fails partway through."""
    value_expr = "if(id = 7, raise_error('stopped'), 9) AS value"
    day_expr = f"date_add('{MONDAY}', int(id)) AS day"
    return spark.range(8).selectExpr("'A' AS symbol", day_expr, value_expr)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["symbol", "day"], LAYOUT)


def test_upsert_replaces_only_matching_keys(table, rows):
    assert table.read().isEmpty()
    table.upsert(rows(("A", MONDAY, 1), ("B", MONDAY, 2)))
    for _ in range(2):
        table.upsert(rows(("A", MONDAY, None), ("A", TUESDAY, 0)))
    assert collect_sorted_tuples(table.read()) == [
        ("A", MONDAY, None),
        ("A", TUESDAY, 0),
        ("B", MONDAY, 2),
    ]


def test_upsert_skips_already_committed_batch_id(table, rows):
    table.upsert(rows(("A", MONDAY, 1)), batch_id=1)
    table.upsert(rows(("A", MONDAY, 2)), batch_id=10)
    table.upsert(rows(("A", MONDAY, 3)), batch_id=1)
    assert collect_sorted_tuples(table.read(), "value") == [(2,)]


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(
    table, rows, failing_rows
):
    table.upsert(rows(("A", MONDAY, 1)))
    with pytest.raises(SparkRuntimeException):
        table.upsert(failing_rows, batch_id=1)
    assert collect_sorted_tuples(table.read()) == [("A", MONDAY, 1)]
    table.upsert(rows(("A", MONDAY, 2)), batch_id=1)
    assert collect_sorted_tuples(table.read()) == [("A", MONDAY, 2)]


def test_replace_from_deletes_stale_rows(spark, tmp_path):
    schema = "symbol string, trade_date date, value int"
    series = SeriesTable(
        spark, str(tmp_path), schema, LAYOUT._replace(day="trade_date")
    )

    def replace_and_collect(
        symbol: str, start_date: date, *records: tuple
    ) -> list[tuple]:
        starts_df = spark.createDataFrame(
            [(symbol, start_date)], ["symbol", "refresh_from"]
        )
        series.replace_from(starts_df, spark.createDataFrame(list(records), schema))
        return collect_sorted_tuples(series.read())

    row_a, row_b = ("A", TUESDAY, 0), ("B", MONDAY, 3)
    series.overwrite(
        spark.createDataFrame([("A", MONDAY, 1), ("A", TUESDAY, 2), row_b], schema)
    )
    assert replace_and_collect("A", MONDAY, row_a) == [row_a, row_b]
    assert replace_and_collect("B", TUESDAY, ("B", TUESDAY, 4)) == [
        row_a,
        row_b,
        ("B", TUESDAY, 4),
    ]
    assert replace_and_collect("B", TUESDAY) == [row_a, row_b]


def test_summed_columns_accumulate_across_upserts(spark, tmp_path, rows):
    merge_options = {"precedence": ["day"], "summed": ["value"]}
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["symbol"], **merge_options)
    for batch_id, day in [
        (0, MONDAY),
        (1, TUESDAY),
        (2, MONDAY),
        (1, TUESDAY),
        (3, MONDAY),
    ]:
        table.upsert(rows(("A", day, 10**batch_id)), batch_id)
    assert collect_sorted_tuples(table.read()) == [("A", TUESDAY, 1111)]


def test_replace_deletes_matching_keys_and_append_keeps_existing_rows(
    spark, tmp_path, rows
):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, LAYOUT)
    table.append(rows(("gone", MONDAY, 0), ("kept", MONDAY, 0), ("kept", None, 0)))
    table.append(rows(("kept", MONDAY, 1)))
    table.replace(
        rows(("gone", MONDAY, 0)).select("symbol"), rows(("new", date(2030, 1, 1), 2))
    )
    expected = [("kept", 0), ("kept", 0), ("kept", 1), ("new", 2)]
    assert collect_sorted_tuples(table.read(), "symbol", "value") == expected


def test_upsert_and_lookup_prune_partitions(spark, table, tmp_path, rows):
    day_expr = f"date_add('{MONDAY}', int(id % 200)) AS day"
    columns = "string(id DIV 200) AS symbol", day_expr, "hash(id) AS value"
    table.upsert(spark.range(200_000).selectExpr(*columns))
    files_before = set(table.read().inputFiles())
    update_df = rows(("7", TUESDAY, -1))
    reopened_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["symbol", "day"], PartitionSpec("day", 12)
    )
    reopened_table.upsert(update_df)

    files_after = set(table.read().inputFiles())
    assert (
        len(files_before) == len(files_after) == 7 * 2
        and len(files_after - files_before) == 1
    )
    assert table.read().count() == 200_000 and "Exchange" not in physical_plan(
        table.read()
    )
    matched_df = table.lookup(update_df.select("symbol", "day"))
    assert set(
        matched_df.inputFiles()
    ) == files_after - files_before and collect_sorted_tuples(matched_df, "value") == [
        (-1,)
    ]
    tuesday_df = table.lookup(update_df.select("day"))
    assert len(
        tuesday_df.inputFiles()
    ) == 2 and "EqualTo(day,2024-01-02)" in physical_plan(tuesday_df)
    assert len(table.lookup(update_df.select("symbol")).inputFiles()) == 7
    assert (
        len(table.onwards(rows(("7", date(2024, 6, 30), 0)), "day").inputFiles()) == 2
    )
    stored_parts = (pq.ParquetFile(path).read() for path in tmp_path.rglob("*.parquet"))
    assert all(part["day"] == part.sort_by("day")["day"] for part in stored_parts)


def test_larger_cluster_gets_finer_partitioning():
    def get_partition_spec(cores: int) -> PartitionSpec:
        context = SimpleNamespace(defaultParallelism=cores)
        return PartitionSpec.suiting(
            SimpleNamespace(sparkContext=context), "day", "symbol"
        )

    assert (get_partition_spec(8), get_partition_spec(4096)) == (
        ("day", 12, "symbol", 1),
        ("day", 1, "symbol", 64),
    )


def test_replace_from_preserves_other_series_in_same_partition(spark, tmp_path):
    schema = "symbol string, trade_date date, value int"
    series = SeriesTable(
        spark, str(tmp_path), schema, LAYOUT._replace(day="trade_date")
    )
    day_expr = f"date_add('{MONDAY}', int(id % 2)) AS trade_date"
    columns = "string(id DIV 2) AS symbol", day_expr, "int(id) AS value"
    series.overwrite(spark.range(50_000).selectExpr(*columns))
    changes = [("0", TUESDAY, -1), ("1", MONDAY), ("0", TUESDAY, -2), ("2", TUESDAY)]
    for symbol, start_date, *new_values in changes:
        starts_df = runtime.create_small_dataframe(
            spark, [(symbol, start_date)], "symbol string, refresh_from date"
        )
        replacement_df = runtime.create_small_dataframe(
            spark, [(symbol, start_date, value) for value in new_values], schema
        )
        series.replace_from(starts_df, replacement_df)
    assert collect_sorted_tuples(series.read().filter("int(symbol) < 3"), "value") == [
        (-2,),
        (0,),
        (4,),
    ]
    assert series.read().count() == 50_000 - 3


def test_export_writes_each_row_once_regardless_of_previous_runs(
    spark, tmp_path, rows, failing_rows, monkeypatch
):
    monkeypatch.setattr(exports, "ROWS_PER_FILE", 2)
    export_dir = str(tmp_path)
    edge_case_df = rows(*((symbol, MONDAY, None) for symbol in EDGE_CASE_SYMBOLS))
    for df in (rows(), edge_case_df, rows(("A", TUESDAY, 1)), rows(), edge_case_df):
        assert exports.export_csv(df, export_dir) == df.count()
        assert_same_rows(read_saved_table(spark, export_dir, SCHEMA), df)
        (tmp_path / exports.FIRST_FILE).write_text(
            "symbol,day,value\nleft by a stopped run,"
        )
    exports.export_csv(rows(("A", TUESDAY, 1)), export_dir)
    with pytest.raises(SparkRuntimeException):
        exports.export_csv(failing_rows, export_dir)
    assert collect_sorted_tuples(spark.read.csv(export_dir, header=True)) == [
        ("A", "2024-01-02", "1")
    ]


def test_export_rejects_directory_with_unrelated_files(tmp_path, rows):
    (tmp_path / "notes.csv").write_text("mine")
    with pytest.raises(ValueError, match="notes.csv"):
        exports.export_csv(rows(), str(tmp_path))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["mine"]


def test_precedence_makes_upserts_order_independent(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["symbol"], precedence=["day"])
    table.upsert(rows(("A", TUESDAY, 1), ("A", MONDAY, 2)))
    assert collect_sorted_tuples(table.read()) == [("A", TUESDAY, 1)]
    table.upsert(rows(("A", MONDAY, 3)))
    assert collect_sorted_tuples(table.read()) == [("A", TUESDAY, 1)]


def test_lookup_by_date_uses_filter_instead_of_join(table, rows):
    table.upsert(rows(("A", MONDAY, 1), ("A", TUESDAY, 2), ("B", TUESDAY, 3)))
    keys_df = rows(("A", TUESDAY, None))
    assert collect_sorted_tuples(
        table.lookup(keys_df.select("symbol", "day")), "value"
    ) == [(2,)]
    by_day_df = table.lookup(keys_df.select("day"))
    assert collect_sorted_tuples(by_day_df, "value") == [
        (2,),
        (3,),
    ] and "Join" not in physical_plan(by_day_df)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_failed_overwrite_preserves_previous_table(
    spark, tmp_path, rows, failing_rows, file_format
):
    table_dir = str(tmp_path)
    overwrite_table(rows(("old", MONDAY, 0)), table_dir, file_format)
    symbols = [*EDGE_CASE_SYMBOLS, "\\", "null", "#x", "cr\r", None]
    edge_case_df = rows(*((symbol, MONDAY, None) for symbol in symbols))
    overwrite_table(edge_case_df, table_dir, file_format)
    with pytest.raises(SparkRuntimeException):
        overwrite_table(failing_rows, table_dir, file_format)
    assert_same_rows(read_saved_table(spark, table_dir, SCHEMA), edge_case_df)


def test_plain_csv_file_is_read_by_column_name(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text("value,note,day,symbol\n4,hello,2024-01-01,007\n")
    assert collect_sorted_tuples(read_saved_table(spark, str(path), SCHEMA)) == [
        ("007", MONDAY, 4)
    ]
    with pytest.raises(ValueError, match="lacks required columns: a, b"):
        read_saved_table(spark, str(path), f"{SCHEMA}, a int, b int")


def test_reading_missing_table_raises(spark, tmp_path):
    assert not has_saved_table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_saved_table(spark, str(tmp_path / "absent.csv"), SCHEMA)


def test_list_names_preserves_special_characters(spark, tmp_path):
    assert (
        files.list_names(spark, tmp_path)
        == files.list_names(spark, tmp_path / "absent")
        == []
    )
    names = [" a, b", "5%20", "^M&M", "back\\slash", "two\nlines"]
    for name in names:
        (tmp_path / name).mkdir()
    assert files.list_names(spark, tmp_path) == names


def test_bar_folder_handles_unescaped_names_and_empty_files(spark, tmp_path):
    for name in ("^IDX.csv", "M&M.X.csv", "a+b 5%.csv", "notes.txt"):
        (tmp_path / name).write_text("text")
    (tmp_path / "no bytes.csv").touch()
    symbols = ["M&M.X", "^IDX", "a+b 5%"]
    bar_folder = BarFolder(spark, str(tmp_path))
    assert collect_sorted_tuples(bar_folder.texts()) == [
        (symbol, "text") for symbol in symbols
    ]
    assert collect_sorted_tuples(bar_folder.empty_files()) == [("no bytes",)]


def test_bar_folder_lists_each_shard_in_separate_task(spark, tmp_path):
    columns = "'S' || id AS symbol", "if(id % 7 > 0, 'x', '') AS csv_text"
    texts_df = spark.range(400).selectExpr(*columns)
    assert write_bar_files(texts_df, str(tmp_path)) == 400
    assert max(len(list(shard.iterdir())) for shard in tmp_path.iterdir()) < 50
    bar_folder = BarFolder(spark, str(tmp_path))
    assert f"splits={NUM_SHARDS + 1}" in physical_plan(bar_folder.empty_files())
    assert_same_rows(
        bar_folder.empty_files(), texts_df.filter("csv_text = ''").select("symbol")
    )
    assert_same_rows(bar_folder.texts(), texts_df.filter("csv_text != ''"))


def test_cluster_requires_configured_shared_dir():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(
            master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session({"spark.checkpoint.dir": "hdfs:/shared"})
    assert runtime.get_shared_dir(configured_session) == "hdfs:/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_cluster_session({}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 rows"):
        runtime.collect_bounded(spark.range(4), 3, "the table")


def test_replace_from_does_not_shuffle_existing_rows(
    spark, tmp_path, written, no_broadcasts
):
    schema = "symbol string, trade_date date, value int"
    series = SeriesTable(
        spark, str(tmp_path), schema, PartitionSpec("trade_date", 12, "symbol")
    )
    series.overwrite(
        runtime.create_small_dataframe(
            spark, [("A", MONDAY, 1), ("A", TUESDAY, 2)], schema
        )
    )
    starts_df = runtime.create_small_dataframe(
        spark, [("A", TUESDAY)], "symbol string, refresh_from date"
    )
    series.replace_from(
        starts_df, runtime.create_small_dataframe(spark, [("A", TUESDAY, 3)], schema)
    )
    assert shuffle_keys(physical_plan(written[-1])) == []
    assert collect_sorted_tuples(series.read(), "value") == [(1,), (3,)]


def test_large_csv_table_is_split_into_files_for_parallel_reads(spark, tmp_path):
    saved_df = overwrite_table(
        spark.range(250_000, numPartitions=1), str(tmp_path), "csv"
    )
    rows_per_file_df = saved_df.groupBy("_metadata.file_name").count()
    assert collect_sorted_tuples(rows_per_file_df, "count") == [
        (50_000,),
        (100_000,),
        (100_000,),
    ]


def test_feature_table_round_trips_with_row_limit_per_file(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(formats, "CSV_ROWS_PER_FILE", 100)
    saved_df = features.market_features_job(spark, awkward_dir)
    assert max(
        collect_sorted_tuples(saved_df.groupBy("_metadata.file_name").count(), "count")
    ) == (100,)
    assert_same_rows(saved_df, run_sql(features_sql.MARKET_FEATURES_JOB, awkward_dir))
