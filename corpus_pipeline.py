"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: the output of the previous stage, and the data
directory, whose labelled documents are used to train the two quality models. All stages but the
last return the ``documents`` schema; extra columns and rows with a null ``doc_id`` are dropped.
The first stage filters out null and empty texts, and every stage returns empty output for empty
input. Long texts are scored and compared in full, and are only split in the final packing stage.
"""

import argparse
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgauge.llm import (
    jaccard_join,
    line_dedup,
    quality_classifier,
    quality_rules,
    queries,
)
from riskgauge.llm.bounded import broadcast_if_small
from riskgauge.llm.words import WORD_PATTERN
from riskgauge.operators.rows import max_row_per_key
from riskgauge.runtime import materialize, temporary_table
from riskgauge.session import session_builder
from riskgauge.sources import files

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the fixed and the learned quality rules."""
    forest = quality_rules.fit_rules(*queries.read_labelled_corpus(spark, sf_dir))
    return _select_documents(
        quality_rules.apply_rules(_select_documents(docs), forest).filter("kept")
    )


def drop_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents classified as good quality, based on their text and site."""
    docs = _select_documents(docs)
    classifier = quality_classifier.fit_classifier(
        *queries.read_labelled_corpus(spark, sf_dir)
    )
    return _exclude_documents(
        docs, queries.classify_documents(docs, classifier).filter("NOT kept")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that contain only boilerplate.

    Duplicate pages are counted once, so that the deduplication stage still has a copy to keep.
    """
    stripped_df = line_dedup.strip_boilerplate(
        _select_documents(docs), F.col("source"), copies_count_once=True
    )
    remaining_df = stripped_df.filter(
        (stripped_df.n_dropped_lines == 0) | stripped_df.text.rlike(WORD_PATTERN)
    )
    return _select_documents(
        remaining_df.withColumn("n_chars", F.length("text").cast("bigint"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id in each group."""
    docs = _select_documents(docs)
    groups_df = (
        jaccard_join.near_duplicate_groups(docs)
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_canonical = groups_df.doc_id == groups_df.component_id
    has_duplicate_id = groups_df["count"] > 1
    unique_df = _exclude_documents(
        docs, groups_df.filter(~is_canonical | has_duplicate_id)
    )
    duplicate_ids_df = _materialize_ids(
        groups_df.filter(is_canonical & has_duplicate_id)
    )
    if duplicate_ids_df.isEmpty():
        return unique_df
    return unique_df.union(
        max_row_per_key(docs.join(duplicate_ids_df, "doc_id"), ["doc_id"], ["text"])
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return queries.pack_corpus(_select_documents(docs))


STAGES = [
    ("quality_rules", drop_by_rules),
    ("quality_classifier", drop_by_classifier),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each intermediate result is written to shared storage and deleted once the next stage has
    written its output.
    """
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with ExitStack() as stack:
        for name, stage in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(
                    temporary_table(stage(spark, docs, sf_dir), name)
                )
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder of documents and labels tables"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for each stage's Parquet table"
    )
    args = parser.parse_args(argv)
    spark = session_builder("corpus-pipeline").getOrCreate()
    docs = queries.read_corpus_table(spark, args.data, "documents")
    for name, stage in STAGES:
        stage(spark, docs, args.data).write.parquet(
            path := files.child(args.output, name)
        )
        docs = spark.read.parquet(path)
        print(f"{name}: {docs.count()} rows")


def _select_documents(df: DataFrame) -> DataFrame:
    return df.select(*COLUMNS).filter(F.isnotnull("doc_id"))


def _materialize_ids(df: DataFrame) -> DataFrame:
    return broadcast_if_small(materialize(df.select("doc_id"), "ids"))


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    return docs.join(_materialize_ids(excluded_df), "doc_id", "left_anti")


if __name__ == "__main__":
    main()
