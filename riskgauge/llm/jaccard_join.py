"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated to one representative. A pigeonhole join on parity sketches
(:mod:`riskgauge.llm.pigeonhole`) assigns the representatives that could match to candidate groups
(the ``circle`` column). Each group is split into tiles of bounded size. Within a tile, the Hamming
distance between bit sketches prunes most pairs, and the rest are verified on the full sets.

Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer words than the
shingle width has a single shingle containing all of them. Null texts, texts without words and rows
without an id never match anything, including each other. Only ``doc_id`` and ``text`` are read.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from riskgauge.llm import pigeonhole
from riskgauge.llm.arrays import lookup_sorted
from riskgauge.llm.bounded import broadcast_if_small
from riskgauge.llm.components import connected_components
from riskgauge.llm.parity_sketch import (
    SimilaritySettings,
    build_bit_sketches,
    hamming_distances,
)
from riskgauge.llm.words import build_shingle_sets
from riskgauge.runtime import materialize, create_temp_dir
from riskgauge.sources import files

SHINGLES_PER_PARTITION = 2**19

# Each text counts as at least this many shingles, which also bounds the texts per partition.
_MIN_LOAD = 512
# About one in this many members of a group's first partition is replicated to all its partitions.
_ANCHOR_RARITY = 32


class SimilarPairs(NamedTuple):
    """The complete join result, with identical shingle sets not expanded into pairs.

    ``members`` has ``doc_id``, ``n_shingles`` and ``representative`` for every input row. ``pairs``
    has ``left_id``, ``right_id``, ``n_common`` and ``n_union`` for all matching representatives.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other rows that each row matches.

        Exact duplicates and repeated rows are counted by group size, without enumerating pairs.
        """
        matchable = self.members.filter("n_shingles > 0").dropna(
            subset="representative"
        )
        sizes = materialize(matchable.groupBy("representative").count(), "set-sizes")
        endpoints = F.explode(
            F.array(F.array("left_id", "right_id"), F.array("right_id", "left_id"))
        )
        edges = self.pairs.select(endpoints.alias("ends"))
        neighbour_sizes = edges.join(
            broadcast_if_small(sizes), edges.ends[1] == sizes.representative
        )
        duplicate_counts = sizes.withColumn("count", F.col("count") - 1)
        match_counts = duplicate_counts.union(
            neighbour_sizes.select(edges.ends[0], "count")
        )
        totals = match_counts.groupBy("representative").agg(
            F.sum("count").alias("n_links")
        )
        totals = broadcast_if_small(materialize(totals, "link-counts"))
        n_links = F.coalesce(
            F.when(F.col("n_shingles") > 0, F.col("n_links")), F.lit(0)
        )
        joined = self.members.join(totals, "representative", "left")
        return joined.select(*self.members.columns, n_links.alias("n_links"))


def find_similar_pairs(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    part_shingles: int = SHINGLES_PER_PARTITION,
) -> SimilarPairs:
    """Return each matching pair of distinct shingle sets once, with the smaller id on the left.

    A cluster of n near-duplicates produces n^2 / 2 pairs. :func:`near_duplicate_groups` avoids
    enumerating them.
    """
    with create_temp_dir(documents.sparkSession, "jaccard") as scratch_dir:
        join = _JaccardJoin(documents, similarity, part_shingles, scratch_dir)
        candidates = join.circles.withColumn("component_id", F.col("doc_id"))
        pairs = join.pairs(join.against_all(candidates, candidates))
        members = materialize(join.members, "jaccard-members")
        return SimilarPairs(members, materialize(pairs.distinct(), "jaccard-pairs"))


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    part_shingles: int = SHINGLES_PER_PARTITION,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` per input row, including repeats.

    The component id is the smallest id reachable from the row through matches, including its own.
    Pairs that are already connected are not compared. Each partition of a candidate group is first
    compared with itself and with a few anchor rows replicated to every partition. This connects a
    near-duplicate cluster of any size in linear time. Only the members outside the group's largest
    component are then compared with all partitions.
    """
    with create_temp_dir(documents.sparkSession, "jaccard") as scratch_dir:
        join = _JaccardJoin(documents, similarity, part_shingles, scratch_dir)
        edges = join.merges(join.anchored_parts())
        components = connected_components(
            edges, files.child(scratch_dir, "within-parts")
        )
        split_groups = join.circles.filter(F.col("parts") > 1)
        if not split_groups.isEmpty():
            assigned = materialize(
                _with_component(split_groups, components, "doc_id"),
                "placed",
                scratch_dir,
            )
            edges = join.merges(
                join.against_all(join.outside_largest(assigned), assigned)
            )
            edges = edges.select("left_id", "right_id").union(components)
            components = connected_components(
                edges, files.child(scratch_dir, "across-parts")
            )
        groups = _with_component(join.members, components, "representative")
        return materialize(
            groups.select("doc_id", "n_shingles", "component_id"), "near-duplicates"
        )


class _JaccardJoin:
    """Steps shared by both join variants, with intermediate tables in one scratch directory."""

    def __init__(
        self,
        documents: DataFrame,
        similarity: SimilaritySettings,
        part_shingles: int,
        scratch_dir: str,
    ):
        self._similarity = similarity
        self._part_load = part_shingles
        self._scratch = scratch_dir
        texts = documents.select(F.col("doc_id").cast("bigint"), "text")
        profiles = materialize(
            pigeonhole.profile_texts(texts, similarity), "profiles", scratch_dir
        )
        by_fingerprint = profiles.filter(
            "n_shingles > 0 AND doc_id IS NOT NULL"
        ).groupBy("fingerprint", "n_shingles", "sketches")
        distinct_sets = by_fingerprint.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("count")
        )
        distinct_sets = materialize(distinct_sets, "sets", scratch_dir)

        min_ids = distinct_sets.select(
            "fingerprint", distinct_sets.doc_id.alias("first")
        )
        representative = F.when(F.isnotnull("doc_id"), F.coalesce("first", "doc_id"))
        self.members = profiles.join(min_ids, "fingerprint", "left").select(
            "doc_id", "n_shingles", representative.alias("representative")
        )
        loads = distinct_sets.select(
            "doc_id", F.greatest("n_shingles", F.lit(_MIN_LOAD)).alias("load")
        )
        candidates = pigeonhole.find_candidate_groups(
            texts, profiles, distinct_sets, similarity, scratch_dir
        )
        self.circles = self._divide(candidates.join(loads, "doc_id"), "circles")
        candidate_ids = broadcast_if_small(self.circles.select("doc_id"))
        self._texts = materialize(
            texts.join(candidate_ids, "doc_id", "left_semi"), "texts", scratch_dir
        )

    def anchored_parts(self) -> DataFrame:
        """Build one tile per partition of each candidate group, adding the group's anchor rows."""
        n_partitions = F.col("parts")
        is_sampled = F.pmod(F.xxhash64("doc_id"), n_partitions * _ANCHOR_RARITY) == 0
        is_anchor = is_sampled | (F.col("doc_id") == F.col("circle"))
        tile_ids = F.when(is_anchor, _index_sequence(n_partitions)).otherwise(
            F.array("part")
        )
        component = F.col("doc_id").alias("component_id")
        side_flags = F.lit(True).alias("probes"), F.lit(True).alias("answers")
        return self.circles.select(
            "circle",
            "doc_id",
            component,
            *side_flags,
            F.explode(tile_ids).alias("tile"),
        )

    def against_all(self, probe_side: DataFrame, members: DataFrame) -> DataFrame:
        """Build one tile per pair of ``probe_side`` and ``members`` partitions in each group."""
        probe_side = probe_side.drop("part").withColumnRenamed("parts", "opposite")
        probe_side = self._divide(probe_side, "probing")
        partition_counts = probe_side.select(
            "circle", F.col("parts").alias("opposite")
        ).distinct()
        build_side = members.join(
            materialize(partition_counts, "opposite", self._scratch), "circle"
        )

        def assign_tiles(rows: DataFrame, is_probe: bool, tile: Column) -> DataFrame:
            side_flags = F.lit(is_probe).alias("probes"), F.lit(not is_probe).alias(
                "answers"
            )
            replicated = rows.withColumn(
                "other", F.explode(_index_sequence(F.col("opposite")))
            )
            return replicated.select(
                "circle", "doc_id", "component_id", *side_flags, tile.alias("tile")
            )

        return assign_tiles(probe_side, True, F.array("part", "other")).union(
            assign_tiles(build_side, False, F.array("other", "part"))
        )

    def outside_largest(self, members: DataFrame) -> DataFrame:
        """Return the members that are not in the largest component of their candidate group."""
        sizes = members.groupBy("circle", "component_id").count()
        largest = F.max_by("component_id", F.struct("count", "component_id")).alias(
            "largest"
        )
        largest_by_group = materialize(
            sizes.groupBy("circle").agg(largest), "largest", self._scratch
        )
        joined = members.join(broadcast_if_small(largest_by_group), "circle")
        return joined.filter("component_id != largest").drop("largest")

    def pairs(self, tiles: DataFrame) -> DataFrame:
        """Return all matching pairs within each tile."""
        similarity = self._similarity
        schema = "left_id bigint, right_id bigint, n_common bigint, n_union bigint"
        return self._filled(tiles).applyInArrow(
            lambda t: _ComparisonTile(t, similarity).pairs(), schema
        )

    def merges(self, tiles: DataFrame) -> DataFrame:
        """Return edges between components, with the same connectivity as the tiles' matches."""
        similarity = self._similarity
        schema = "left_id bigint, right_id bigint"
        return self._filled(tiles).applyInArrow(
            lambda t: _ComparisonTile(t, similarity).merges(), schema
        )

    def _filled(self, tiles: DataFrame) -> GroupedData:
        return tiles.join(self._texts, "doc_id").groupBy("circle", "tile")

    def _divide(self, members: DataFrame, name: str) -> DataFrame:
        """Hash-partition each group by load, adding the count ``parts`` and the index ``part``."""
        members = materialize(members, name, self._scratch)
        n_partitions = F.ceil(F.sum("load") / self._part_load)
        partition_counts = members.groupBy("circle").agg(n_partitions.alias("parts"))
        partition_counts = broadcast_if_small(
            materialize(partition_counts, f"{name}-parts", self._scratch)
        )
        partition_id = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
        return members.join(partition_counts, "circle").withColumn("part", partition_id)


class _ComparisonTile:
    """Compares one tile's probe rows (``probes``) with its build rows (``answers``) in one task."""

    def __init__(self, rows: pa.Table, similarity: SimilaritySettings):
        shingles, offsets = build_shingle_sets(
            rows["text"].combine_chunks(), similarity.width
        )
        self._rows, self._similarity = rows, similarity
        self._sizes = np.diff(offsets)
        self._sets = np.split(shingles, offsets[1:-1])
        self._sketches = build_bit_sketches(shingles, offsets)
        self._probes = np.flatnonzero(rows["probes"])
        self._answers = np.array(rows["answers"])

    def pairs(self) -> pa.Table:
        """Return every match between a probe row and a build row with a greater id."""
        ids = self._rows["doc_id"].to_numpy()
        matches = (
            (ids[row], ids[candidate], *overlap)
            for row in self._probes
            for candidate in self._candidates(row, ids > ids[row])
            if (overlap := self._verify(row, candidate))
        )
        columns = np.fromiter(matches, (np.int64, 4)).T
        return pa.table(list(columns), ["left_id", "right_id", "n_common", "n_union"])

    def merges(self) -> pa.Table:
        """Map each merged component to the smallest component it is connected to in this tile."""
        old_labels = self._rows["component_id"].to_numpy()
        labels = old_labels.copy()
        for row in self._probes:
            self._answers[row] = False
            for candidate in self._candidates(row, labels != labels[row]):
                if labels[candidate] != labels[row] and self._verify(row, candidate):
                    low, high = sorted((labels[row], labels[candidate]))
                    labels[labels == high] = low
        return pa.table({"left_id": labels, "right_id": old_labels}).filter(
            labels != old_labels
        )

    def _candidates(self, row: int, mask: np.ndarray) -> np.ndarray:
        """Return the build rows in ``mask`` passing the size and sketch filters, nearest first."""
        sizes = self._sizes
        max_diff = self._similarity.max_pair_difference(sizes, sizes[row])
        candidates = np.flatnonzero(
            self._answers & mask & (abs(sizes - sizes[row]) <= max_diff)
        )
        excess = (
            hamming_distances(self._sketches[candidates], self._sketches[row])
            - max_diff[candidates]
        )
        return candidates[excess <= 0][np.argsort(excess[excess <= 0])]

    def _verify(self, row: int, candidate: int) -> tuple[int, int] | None:
        """Return the intersection and union sizes, or None if below the similarity threshold."""
        n_common = np.count_nonzero(
            lookup_sorted(self._sets[row], self._sets[candidate])[1]
        )
        n_union = self._sizes[row] + self._sizes[candidate] - n_common
        return (
            (n_common, n_union)
            if 100 * n_common >= self._similarity.percent * n_union
            else None
        )


def _with_component(rows: DataFrame, components: DataFrame, join_key: str) -> DataFrame:
    joined = rows.join(
        broadcast_if_small(components.toDF(join_key, "component_id")), join_key, "left"
    )
    return joined.withColumn("component_id", F.coalesce("component_id", join_key))


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)
