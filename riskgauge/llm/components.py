"""Distributed connected components of a document graph, without collecting the graph.

This alternates the large-star and small-star steps of Kiveris et al. (2014), "Connected Components
in MapReduce and Beyond". Each node's neighbours are aggregated to their minimum, never collected
into a list, so a high-degree node needs no more memory than any other node.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgauge.llm.bounded import broadcast_if_small
from riskgauge.runtime import materialize


def connected_components(links: DataFrame, scratch_dir: str) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for the graph of ``left_id``-``right_id`` edges.

    The component id is the smallest id in the component, and that node has no row of its own. Each
    iteration is materialized in ``scratch_dir`` to truncate the lineage, so the result is only
    valid while that directory exists.
    """
    id_cols = ("left_id", "right_id")
    edges = links.select(
        F.greatest(*id_cols).alias("child"), F.least(*id_cols).alias("parent")
    )
    edges = edges.filter(edges.child != edges.parent)
    for step in count():
        edges = materialize(edges.distinct(), f"edges-{step}", scratch_dir)
        if _is_star_forest(edges):
            return edges.toDF("doc_id", "component_id")
        min_parents = materialize(
            _min_parent_per_child(edges), f"parents-{step}", scratch_dir
        )
        edges = _small_star(_large_star(edges, min_parents))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children."""
    by_node = edges.unpivot([], ["child", "parent"], "role", "node").groupBy("node")
    is_child = F.bool_or(F.col("role") == "child")
    degrees = by_node.agg(F.count("*").alias("edges"), is_child.alias("child"))
    return degrees.filter(degrees.child & (degrees.edges > 1)).count() == 0


def _min_parent_per_child(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Reattach every child to the smallest parent of its parent.

    ``min_parents`` is materialized, which lets adaptive query execution split the skewed join
    partitions caused by high-degree nodes.
    """
    joined = edges.join(
        broadcast_if_small(min_parents.toDF("parent", "smallest")), "parent", "left"
    )
    return joined.select("child", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach every child and all its parents to the smallest of those parents."""
    min_parents = _min_parent_per_child(edges)
    child, parent, smallest = map(F.col, ("child", "parent", "smallest"))
    new_child = F.when(parent == smallest, child).otherwise(parent)
    return edges.join(min_parents, "child").select(
        new_child.alias("child"), smallest.alias("parent")
    )
