"""Candidate generation for the Jaccard join, using prefix filtering on parity sketches.

If two sets differ in at most d shingles, then by the pigeonhole principle any d + 1 blocks of one
set's parity sketch include at least one block of the other's. With blocks in a global order, rarest
first, two matching sets must also share one of their *first* d + 1 blocks (the prefix). Most
documents have at least that many unique blocks and are pruned at this stage. Common lines and
passages sort last, so they only produce candidates among texts that contain little else.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskgauge.llm.arrays import (
    lookup_sorted,
    mix_hash64,
    sizes_to_offsets,
    concat_ranges,
    reduce_lists,
    run_offsets,
)
from riskgauge.llm.batches import SLICE_SIZE, Batches, to_list_array, split_batches
from riskgauge.llm.bounded import (
    KeyCounts,
    broadcast_if_small,
    is_most_frequent,
    collect_most_frequent,
)
from riskgauge.llm.parity_sketch import SimilaritySettings, build_block_sketches
from riskgauge.llm.words import build_shingle_sets
from riskgauge.runtime import materialize

BLOCKS_PER_GROUP = 2**20
# Each task buffers this many blocks before flushing, to keep each group's packed list large.
BLOCKS_PER_DEAL = 2**21
MAX_HOT_BLOCKS = 2**18
MAX_COPIED_SETS = 2**18
# A block found in this many texts of one slice may be a hot key, too frequent for a single group.
CROWD = 4

_PROFILE_SCHEMA = (
    "doc_id bigint, n_shingles bigint, fingerprint struct<first: bigint, second: bigint>,"
    " sketches array<struct<band: bigint, spare: bigint>>,"
    " crowded array<struct<key: bigint, count: bigint>>"
)


def profile_texts(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute each row's ``n_shingles``, 128-bit set ``fingerprint`` and sketch statistics.

    For each band, ``sketches`` gives the number of ``spare`` blocks beyond the d + 1 in the prefix.
    On the first row of each slice, ``crowded`` lists the potential hot keys in that slice.
    """

    def profile_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            shingles, offsets = build_shingle_sets(batch["text"], similarity.width)
            sizes = np.diff(offsets)
            fingerprints = _compute_fingerprints(shingles, offsets)
            set_ids, bands, block_offsets, keys = build_block_sketches(
                shingles, offsets, similarity
            )
            n_spare = (
                np.diff(block_offsets) - similarity.max_difference(sizes[set_ids]) - 1
            )
            sketches = pa.StructArray.from_arrays([bands, n_spare], ["band", "spare"])
            sketch_offsets = sizes_to_offsets(
                np.bincount(set_ids, minlength=len(sizes))
            )
            keys, counts = np.unique(keys, return_counts=True)
            key_counts = pa.StructArray.from_arrays([keys, counts], ["key", "count"])
            key_counts = key_counts.filter(counts >= CROWD)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "fingerprint": pa.StructArray.from_arrays(
                        fingerprints, ["first", "second"]
                    ),
                    "sketches": to_list_array(
                        sketches.take(np.argsort(set_ids, kind="stable")),
                        sketch_offsets,
                    ),
                    "crowded": to_list_array(
                        key_counts, np.append(0, np.full(len(sizes), len(key_counts)))
                    ),
                }
            )

    return texts.mapInArrow(profile_batches, _PROFILE_SCHEMA)


def find_candidate_groups(
    texts: DataFrame,
    profiles: DataFrame,
    distinct_sets: DataFrame,
    similarity: SimilaritySettings,
    scratch_dir: str,
) -> DataFrame:
    """Return ``circle`` (candidate group id) and ``doc_id``; every matching pair shares a group.

    Documents that share a prefix block form a bucket. Near duplicates share hundreds of buckets, so
    buckets connected to the same minimum id are merged into one group, to which each document is
    shuffled only once.
    """
    sketches = distinct_sets.select("doc_id", F.inline("sketches"))
    shared_blocks = _find_shared_blocks(
        texts,
        profiles,
        _collect_most_duplicated(distinct_sets),
        similarity,
        scratch_dir,
    )
    buckets = materialize(
        _select_prefix_blocks(shared_blocks, sketches), "buckets", scratch_dir
    )
    leaders = buckets.groupBy("key").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    # Materialize first: AQE only splits a skewed join key if the other side is not an aggregate.
    leaders = materialize(
        leaders.where("leader < last").drop("last"), "leaders", scratch_dir
    )
    buckets_with_leader = buckets.join(leaders, "key")
    edges = materialize(
        buckets_with_leader.select("leader", "doc_id").distinct(), "stars", scratch_dir
    )
    min_leaders = edges.groupBy("doc_id").agg(F.min("leader").alias("hub"))
    leader_groups = (
        edges.join(min_leaders, "doc_id")
        .groupBy("leader")
        .agg(F.min("hub").alias("circle"))
    )
    leader_groups = broadcast_if_small(
        materialize(leader_groups, "merged-stars", scratch_dir)
    )
    return edges.join(leader_groups, "leader").select("circle", "doc_id").distinct()


def _compute_fingerprints(
    shingles: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    hashes = shingles.view(np.int64), mix_hash64(shingles).view(np.int64)
    return [reduce_lists(np.add, values, offsets) for values in hashes]


def _collect_most_duplicated(distinct_sets: DataFrame) -> list[np.ndarray]:
    """Collect both fingerprint halves and the representative id of the most duplicated sets."""
    duplicated = distinct_sets.where("count > 1")
    top_sets = duplicated.where(is_most_frequent(duplicated, MAX_COPIED_SETS)).select(
        "fingerprint.*", "doc_id"
    )
    return [column.to_numpy() for column in top_sets.toArrow().sort_by("first").columns]


def _drop_known_duplicates(
    batch: pa.RecordBatch, known_duplicates: list[np.ndarray], width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ids, shingles and offsets, excluding sets known to be represented by another row."""
    ids, (shingles, offsets) = batch["doc_id"].to_numpy(), build_shingle_sets(
        batch["text"], width
    )
    (first, second), (known_first, known_second, representative_ids) = (
        _compute_fingerprints(shingles, offsets),
        known_duplicates,
    )
    indices, is_duplicate = lookup_sorted(known_first, first)
    matched_indices = indices[is_duplicate]
    is_equal = known_second[matched_indices] == second[is_duplicate]
    is_duplicate[is_duplicate] = is_equal & (
        representative_ids[matched_indices] != ids[is_duplicate]
    )
    sizes = np.diff(offsets)[~is_duplicate]
    return (
        ids[~is_duplicate],
        shingles[concat_ranges(offsets[:-1][~is_duplicate], sizes)],
        sizes_to_offsets(sizes),
    )


def _pack_postings(keys: np.ndarray, holders: np.ndarray) -> dict[str, bytes]:
    """Serialize four-byte keys with their doc ids (``holders``), delta-encoded and compressed."""
    order = np.argsort(holders, kind="stable")
    byte_planes = np.diff(holders[order], prepend=0).view(np.uint8).reshape(-1, 8).T
    return {
        "keys": keys[order].tobytes(),
        "holders": pa.compress(byte_planes.tobytes(), "zstd", True),
    }


def _unpack_postings(keys: bytes, holders: bytes) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(
        pa.decompress(holders, 2 * len(keys), "zstd"), np.uint8
    ).reshape(8, -1)
    return np.frombuffer(keys, np.uint32), byte_planes.T.ravel().view(np.int64).cumsum()


def _find_shared_blocks(
    texts: DataFrame,
    profiles: DataFrame,
    known_duplicates: list[np.ndarray],
    similarity: SimilaritySettings,
    scratch_dir: str,
) -> DataFrame:
    """Return ``doc_id``, ``key`` and ``frequency`` for every block that occurs more than once.

    Blocks are shuffled as packed lists into groups of bounded size, with each key truncated to 32
    bits plus the group id. Key collisions only add candidates. Hot keys are salted and take their
    frequency from the profiles. It can be approximate, because prefix filtering is correct under
    any consistent key order. Each set in ``known_duplicates`` emits its blocks only once.
    """
    n_rows, n_shingles = profiles.agg(F.count("*"), F.sum("n_shingles")).first()
    n_groups = max(1, math.ceil((n_shingles or 0) / BLOCKS_PER_GROUP))
    n_salts = max(1, math.ceil(n_rows / BLOCKS_PER_GROUP))
    key_counts = (
        profiles.select(F.inline("crowded"))
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    most_frequent = collect_most_frequent(
        materialize(key_counts, "crowded", scratch_dir), MAX_HOT_BLOCKS
    )

    def shorten_keys(keys: np.ndarray) -> np.ndarray:
        return (keys >> 32) % n_groups << 32 | keys & 0xFFFFFFFF

    short_keys, indices = np.unique(shorten_keys(most_frequent.keys), return_index=True)
    hot_counts = KeyCounts(short_keys, most_frequent.counts[indices])

    def flush_buffer(buffer: list[tuple[np.ndarray, ...]]) -> Iterator[dict]:
        targets, keys, doc_ids = map(np.concatenate, zip(*buffer))
        buffer.clear()
        order = np.argsort(targets, kind="stable")
        salt = 1 + int(mix_hash64(doc_ids[:1]).sum()) % n_salts
        for start, end in pairwise(run_offsets(targets[order])):
            group_indices, (group, is_hot) = order[start:end], divmod(
                int(targets[order[start]]), 2
            )
            yield {
                "group": group,
                "salt": is_hot * salt,
                **_pack_postings(keys[group_indices], doc_ids[group_indices]),
            }

    def pack_blocks(batches: Batches) -> Batches:
        buffer = []
        for batch in split_batches(batches, 2 * SLICE_SIZE):
            ids, *shingle_sets = _drop_known_duplicates(
                batch, known_duplicates, similarity.width
            )
            sketches = build_block_sketches(*shingle_sets, similarity)
            if len(keys := shorten_keys(sketches.keys)):
                targets = (keys >> 32) * 2 + pd.Index(keys).isin(hot_counts.keys)
                doc_ids = np.repeat(ids[sketches.sets], np.diff(sketches.offsets))
                downcast = targets.astype(
                    np.min_scalar_type(2 * n_groups)
                ), keys.astype(np.uint32)
                buffer.append((*downcast, doc_ids))
            if sum(len(chunk[0]) for chunk in buffer) >= BLOCKS_PER_DEAL:
                yield pa.RecordBatch.from_pylist(list(flush_buffer(buffer)))
        if buffer:
            yield pa.RecordBatch.from_pylist(list(flush_buffer(buffer)))

    def count_blocks(postings: pa.Table) -> pa.Table:
        unpacked = map(
            _unpack_postings,
            postings["keys"].to_pylist(),
            postings["holders"].to_pylist(),
        )
        keys, doc_ids = map(np.concatenate, zip(*unpacked))
        keys = keys.astype(np.int64) | postings["group"][0].as_py() << 32
        if postings["salt"][0].as_py():
            frequency = hot_counts.of(keys)
        else:
            codes, _ = pd.factorize(keys)
            frequency = np.bincount(codes)[codes]
        blocks = pa.table({"doc_id": doc_ids, "key": keys, "frequency": frequency})
        return blocks.filter(frequency > 1)

    schema = "group bigint, salt bigint, keys binary, holders binary"
    grouped_postings = (
        texts.dropna(subset="doc_id")
        .mapInArrow(pack_blocks, schema)
        .groupBy("group", "salt")
    )
    return grouped_postings.applyInArrow(
        count_blocks, "doc_id bigint, key bigint, frequency bigint"
    )


def _select_prefix_blocks(shared_blocks: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return ``key`` and ``doc_id`` of shared blocks, less each sketch's ``spare`` most frequent."""
    sketch_cols = ["doc_id", "parity"]
    spare_counts = sketches.groupBy("doc_id", (sketches.band % 2).alias("parity")).agg(
        F.min("spare").alias("spare")
    )
    frequency_window = Window.partitionBy(*sketch_cols).orderBy(
        F.desc("frequency"), F.desc("key")
    )
    ranked = (
        shared_blocks.withColumn("parity", shared_blocks.key % 2)
        .join(spare_counts, sketch_cols)
        .withColumn("place", F.row_number().over(frequency_window))
    )
    # Matching sets can share no block only if both have fewer than d + 1 non-empty blocks,
    # so such sketches also go into a fallback bucket for their band.
    underfilled = sketches.where(sketches.spare < 0).select(
        -1 - sketches.band, "doc_id"
    )
    return (
        ranked.where(ranked.place > ranked.spare)
        .select("key", "doc_id")
        .union(underfilled)
    )
