"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from riskgauge.columns import OHLCV_COLUMNS, PROBABILITY_COLUMNS, double_fields_ddl
from riskgauge.sources import files

TREE_NODES_TYPE = (
    "array<struct<feature: string, threshold: double, left_node: int, right_node: int,"
    " leaf_value: double, train_rows: bigint>>"
)

SCHEMAS = {
    "daily_bars": (
        f"bar_id bigint, symbol string, trade_date date, {double_fields_ddl(OHLCV_COLUMNS)},"
        " fetched_at timestamp_ntz"
    ),
    "bar_files": "symbol string, saved_at timestamp_ntz, csv_text string",
    "risk_log": (
        "entry_id bigint, symbol string, trade_date date, prediction int,"
        f" {double_fields_ddl(PROBABILITY_COLUMNS)}, run_at timestamp_ntz"
    ),
    "news_responses": (
        "response_id bigint, run_id bigint, sector_tag string, query_rank int,"
        " fetched_at timestamp_ntz, body string"
    ),
    "headlines": (
        "headline_id bigint, news_date date, headline string, source_name string,"
        " sector_tag string, query_rank int, published_at timestamp_ntz,"
        " landed_at timestamp_ntz, tone_label string"
    ),
    "articles": (
        "article_id bigint, published_at timestamp_ntz, lang string, title string,"
        " description string, publisher struct<slug: string, display_name: string>"
    ),
    "news_queries": "sector_tag string, query_rank int, category string",
    "crisis_windows": "window_name string, start_date date, end_date date",
    "tone_classes": "class_name string, class_index int",
    "tone_vocab": "term string, logit_0 double, logit_1 double, logit_2 double",
    "risk_trees": (
        f"tree_id bigint, model_name string, boost_round int, risk_class int, nodes {TREE_NODES_TYPE}"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.child(data_dir, f"{name}.parquet")
    )
