"""Size-bounded helpers for sampling, collecting and broadcasting corpus data."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgauge.llm.arrays import lookup_sorted
from riskgauge.llm.batches import sanitize_utf8
from riskgauge.runtime import create_small_dataframe, temporary_table

# About 50 MB per executor for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 500_000


def can_broadcast(rows: int) -> bool:
    """Return whether a narrow table with this row count is small enough to broadcast."""
    return rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised table if it is within the row limit.

    Larger tables use a shuffle join, where adaptive query execution splits skewed keys.
    """
    return (
        F.broadcast(materialized_df)
        if can_broadcast(materialized_df.count())
        else materialized_df
    )


def sample_texts(documents: DataFrame, eligible: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows from ``eligible`` and join their ``text`` on ``doc_id``.

    Sampling uses a hash of the id, so it is independent of row order and partitioning. Rows are
    deduplicated by id, taking the maximum of each column. Null ids are excluded.
    """
    eligible = eligible.dropna(subset="doc_id")
    id_hash = F.xxhash64("doc_id")
    # Prefilter to about twice the required rows, since the final ranking runs in a single task.
    is_candidate = (id_hash / 2.0**64 + 0.5) * eligible.count() <= 2 * max_rows + 100
    sampled = (
        eligible.filter(is_candidate)
        .orderBy(id_hash, *eligible.columns)
        .limit(max_rows)
    )
    joined = documents.select("doc_id", sanitize_utf8()).join(
        F.broadcast(sampled), "doc_id"
    )
    return joined.groupBy("doc_id").agg(
        *(F.max(name).alias(name) for name in joined.columns[1:])
    )


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` documents labelled 0 or 1."""
    labelled = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    return sample_texts(documents, labelled.filter(labelled.label.isin(0, 1)), max_rows)


def collect_texts(sample: DataFrame, max_bytes: int) -> pa.Array:
    """Collect whole texts up to ``max_bytes``, selected in hash order and skipping any too large."""
    sort_keys = (F.xxhash64("doc_id"), "doc_id")
    with temporary_table(sample.dropna(subset="text"), "sample") as materialized_df:
        selected_ids = []
        for _, doc_id, size in sorted(
            materialized_df.select(*sort_keys, F.octet_length("text")).collect()
        ):
            if size <= max_bytes:
                selected_ids.append((doc_id,))
                max_bytes -= size
        ids_df = create_small_dataframe(
            sample.sparkSession, selected_ids, "doc_id bigint"
        )
        texts = materialized_df.join(F.broadcast(ids_df), "doc_id").toArrow()
    return texts.sort_by("doc_id")["text"].combine_chunks()


class KeyCounts(NamedTuple):
    """Keys in ascending order with their occurrence counts."""

    keys: np.ndarray
    counts: np.ndarray

    def of(self, query_keys: np.ndarray) -> np.ndarray:
        """Look up the count of each key, returning 0 for missing keys."""
        indices, found = lookup_sorted(self.keys, query_keys)
        counts = np.zeros(len(query_keys), np.int64)
        counts[found] = self.counts[indices[found]]
        return counts


def collect_most_frequent(counts_df: DataFrame, max_keys: int) -> KeyCounts:
    """Collect the rows of a materialised ``key``/``count`` table matching :func:`is_most_frequent`."""
    frequent = counts_df.filter(is_most_frequent(counts_df, max_keys))
    table = frequent.select("key", "count").toArrow().sort_by("key")
    return KeyCounts(table["key"].to_numpy(), table["count"].to_numpy())


def is_most_frequent(counts_df: DataFrame, max_rows: int) -> Column:
    """Build a ``count`` filter at the lowest power-of-two threshold keeping at most ``max_rows``."""
    bit_length = F.length(F.bin("count"))
    min_bits = 65
    for bits, row_count in sorted(
        counts_df.groupBy(bit_length).count().collect(), reverse=True
    ):
        max_rows -= row_count
        if max_rows >= 0:
            min_bits = bits
    return bit_length >= min_bits
