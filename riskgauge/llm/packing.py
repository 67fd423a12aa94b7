"""Best-fit packing of documents into training sequences, under conflict constraints.

A document is split only if it exceeds the sequence length (Ding et al., 2024, "Fewer Truncations
Improve Language Modeling"). Chunks are hash-partitioned into shards of bounded size, which spreads
a dominant source or duplicate cluster evenly, and each shard is packed with best-fit decreasing.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskgauge.llm.words import WORD_PATTERN
from riskgauge.runtime import materialize


@dataclass(frozen=True)
class PackingSettings:
    """Each bin holds up to ``capacity`` tokens and at most ``max_per_source`` chunks per source."""

    capacity: int = 2048
    max_per_source: int = 4
    shard_pieces: int = 8192
    passes: int = 4


def estimate_token_count(text: Column) -> Column:
    """Estimate tokens as the word count plus one EOS token; 0 if the text is null or has no words."""
    word_count = F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0))
    return word_count + F.least(word_count, F.lit(1))


def pack_documents(
    documents: DataFrame,
    length: Column,
    source: Column,
    cluster: Column,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Pack all document tokens into bins, with at most one chunk per ``cluster`` in each bin.

    Returns one row per chunk: ``doc_id``, ``source``, ``cluster``, its ``token_start`` in the
    document, ``n_tokens``, ``bin_id`` and its ``bin_offset``. Ties go to the smaller id and the
    earlier bin, so the result does not depend on partitioning. A null source or cluster never
    conflicts. A document whose length is null or 0 produces one row with a null bin. Duplicate rows
    are packed once. No other input column is read or returned.
    """
    capacity = settings.capacity
    doc_metadata = documents.select(
        "doc_id",
        source.alias("source"),
        cluster.alias("cluster"),
        F.greatest(length.cast("bigint"), F.lit(0)).alias("length"),
    )
    chunk_starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(capacity)
    )
    exploded = doc_metadata.distinct().withColumn(
        "token_start", F.explode(chunk_starts)
    )
    chunk_size = F.least(F.col("length") - F.col("token_start"), F.lit(capacity))
    chunks = materialize(
        exploded.withColumn("n_tokens", chunk_size).drop("length"), "pieces"
    )

    def pack_shard(rows: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending")
            for name in ("doc_id", "token_start", "source", "cluster")
        ]
        rows = rows.sort_by([("n_tokens", "descending"), *tiebreakers])
        sizes = rows["n_tokens"].to_numpy()
        bins, offsets = _pack_with_retries(
            sizes,
            _assign_conflict_bits(rows["source"]),
            _assign_conflict_bits(rows["cluster"]),
            settings,
        )
        bin_ids = pa.array(bins + (rows["shard"][0].as_py() << 32), mask=sizes == 0)
        packed = rows.drop_columns("shard").append_column("bin_id", bin_ids)
        return packed.append_column("bin_offset", pa.array(offsets, mask=sizes == 0))

    n_shards = max(1, math.ceil(chunks.count() / settings.shard_pieces))
    sharded = chunks.withColumn(
        "shard", F.pmod(F.xxhash64(*chunks.columns), F.lit(n_shards))
    )
    schema = StructType(
        [*chunks.schema, *StructType.fromDDL("bin_id bigint, bin_offset bigint")]
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, schema)


def best_fit(
    items: Iterable[tuple[int, int, int]], settings: PackingSettings
) -> Iterator[tuple[int, int]]:
    """Yield the bin id and offset for each (size, source bit, cluster bit) item.

    Open bins are sorted by remaining capacity. Each has one bitmask of the sources that have
    reached their limit and another of the clusters it contains. The search starts at the fullest
    bin that fits the item and continues until it finds one without a conflict.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    source_counts = Counter()
    n_bins = 0
    for size, source_bit, cluster_bit in items:
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_id, source_mask, cluster_mask = open_bins[i]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[i]
                break
        else:
            remaining = settings.capacity
            bin_id = n_bins
            source_mask = 0
            cluster_mask = 0
            n_bins += 1
        yield bin_id, settings.capacity - remaining
        source_counts[bin_id, source_bit] += 1
        if source_counts[bin_id, source_bit] >= settings.max_per_source:
            source_mask |= source_bit
        if remaining > size:
            insort(
                open_bins,
                (remaining - size, bin_id, source_mask, cluster_mask | cluster_bit),
            )


def _pack_with_retries(
    sizes: np.ndarray,
    source_bits: list[int],
    cluster_bits: list[int],
    settings: PackingSettings,
) -> np.ndarray:
    """Run up to ``settings.passes`` passes and return bins and offsets from the one with fewest bins.

    Items must be sorted by descending size. Conflicts can leave the last small items in underfilled
    bins. The next pass places those items first, so that longer items can fill their bins.
    """
    items = list(zip(sizes.tolist(), source_bits, cluster_bits))
    is_prioritized = np.zeros(len(items), bool)
    attempts = []
    for _ in range(settings.passes):
        order = np.argsort(~is_prioritized, kind="stable")
        assignments = np.empty((len(items), 2), np.int64)
        assignments[order] = list(best_fit((items[i] for i in order), settings))
        attempts.append(assignments.T)
        tokens_per_bin = np.bincount(assignments[:, 0], sizes)
        if (len(tokens_per_bin) - 1) * settings.capacity < sizes.sum():
            break
        is_prioritized |= tokens_per_bin[assignments[:, 0]] < settings.capacity / 2
    return min(attempts, key=lambda attempt: attempt[0].max())


def _assign_conflict_bits(values: pa.ChunkedArray) -> list[int]:
    """Map each repeated value to its own bit, and nulls and unique values to 0."""
    value_counts = pc.value_counts(values.drop_null())
    repeated_values = value_counts.field("values").filter(
        pc.greater(value_counts.field("counts"), 1)
    )
    bit_positions = pc.index_in(values, repeated_values).to_pylist()
    return [0 if position is None else 1 << position for position in bit_positions]
