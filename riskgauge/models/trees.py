"""The three-class boosted-tree model and its storage format of one tree per row."""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskgauge.columns import RISK_CLASSES
from riskgauge.sources.tables import SCHEMAS

Columns = Mapping[str, np.ndarray]

MODEL_SCHEMA = f"{SCHEMAS['risk_trees']}, features array<string>, settings string"

_NODE_TYPES = (
    pa.string(),
    pa.float64(),
    pa.int32(),
    pa.int32(),
    pa.float64(),
    pa.int64(),
)


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for the classifier. ``seed`` breaks ties between equally good splits."""

    rounds: int = 500
    learning_rate: float = 0.05
    max_depth: int = 5
    max_leaves: int = 31
    min_leaf_rows: int = 20
    max_bins: int = 255
    seed: int = 42


class Node(NamedTuple):
    """A split node (values <= ``threshold`` go left), or a leaf if ``feature`` is None."""

    feature: str | None = None
    threshold: float | None = None
    left_node: int | None = None
    right_node: int | None = None
    leaf_value: float | None = None
    train_rows: int = 0


class Tree(NamedTuple):
    """A decision tree, stored root first, that contributes to the margin of ``risk_class``."""

    boost_round: int
    risk_class: int
    nodes: Sequence[Node]

    def leaves(
        self, columns: Columns, leaf_subset: Sequence[int] | None = None
    ) -> np.ndarray:
        """Return the node index of the leaf that each row of a batch reaches.

        With ``leaf_subset``, return the leaf's position in that sequence instead, or -1 if absent.
        """
        positions = (
            None
            if leaf_subset is None
            else {leaf: i for i, leaf in enumerate(leaf_subset)}
        )
        # Arithmetic on the narrowest integer type is several times faster than selecting by a mask.
        index_type = np.min_scalar_type(-len(self.nodes)).type

        def traverse(node_index: int) -> np.ndarray:
            feature, threshold, left_node, right_node, _, _ = self.nodes[node_index]
            if feature is None:
                return index_type(
                    node_index if positions is None else positions.get(node_index, -1)
                )
            left = traverse(left_node)
            right = traverse(right_node)
            return left + (right - left) * (columns[feature] > threshold).view(np.int8)

        return traverse(0)

    def output(self, columns: Columns) -> np.ndarray:
        """Return the leaf value for each row of a batch."""
        return self.values(self.leaves(columns))

    def values(self, leaf_indices: np.ndarray) -> np.ndarray:
        """Return the leaf values at the given node indices."""
        return np.take([node.leaf_value or 0.0 for node in self.nodes], leaf_indices)


@dataclass(frozen=True)
class RiskModel:
    """A tree ensemble in boosting order. A class's margin is the sum of its trees' outputs."""

    features: tuple[str, ...]
    trees: tuple[Tree, ...]
    settings: BoostingSettings | None = None

    @property
    def rounds(self) -> int:
        """The number of completed boosting rounds."""
        return self.trees[-1].boost_round if self.trees else 0

    def renamed(self, features: Sequence[str]) -> "RiskModel":
        """Return a copy of the model with its features renamed by position."""
        name_map = dict(zip(self.features, features, strict=True))
        trees = (
            tree._replace(
                nodes=tuple(
                    n._replace(feature=name_map.get(n.feature)) for n in tree.nodes
                )
            )
            for tree in self.trees
        )
        return RiskModel(tuple(features), tuple(trees), self.settings)

    def first_rounds(self, rounds: int) -> "RiskModel":
        """Return the model truncated to its first ``rounds`` boosting rounds."""
        return replace(
            self, trees=tuple(t for t in self.trees if t.boost_round <= rounds)
        )

    def require_features(self, available: Sequence[str]) -> None:
        """Raise a ValueError listing any model features missing from ``available``."""
        missing = [name for name in self.features if name not in available]
        if missing:
            raise ValueError(
                f"the model needs features that the frame lacks: {', '.join(missing)}"
            )

    def lacks_values(self, columns: Columns) -> np.ndarray:
        """Return a boolean mask of the rows in which any model feature is null or NaN."""
        return np.logical_or.reduce([np.isnan(columns[name]) for name in self.features])

    def staged_margins(
        self, columns: Columns, num_rows: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each boosting round's number and the cumulative margins by class and row."""
        margins = np.zeros((len(RISK_CLASSES), num_rows))
        for boost_round, trees in groupby(self.trees, lambda tree: tree.boost_round):
            for tree in trees:
                margins[tree.risk_class] += tree.output(columns)
            yield boost_round, margins

    def margins(self, columns: Columns, num_rows: int) -> np.ndarray:
        """Return the full model's margins by class and row."""
        margins = np.zeros((len(RISK_CLASSES), num_rows))
        for tree in self.trees:
            margins[tree.risk_class] += tree.output(columns)
        return margins

    def to_arrow(self, name: str) -> pa.Table:
        """Serialize the model to an Arrow table matching ``MODEL_SCHEMA``."""
        num_trees = len(self.trees)
        rounds, classes, nodes = zip(*self.trees)
        settings_json = self.settings and json.dumps(asdict(self.settings))
        return pa.table(
            {
                "tree_id": pa.array(range(num_trees), pa.int64()),
                "model_name": pa.array([name] * num_trees, pa.string()),
                "boost_round": pa.array(rounds, pa.int32()),
                "risk_class": pa.array(classes, pa.int32()),
                "nodes": pa.array(
                    nodes, pa.list_(pa.struct(zip(Node._fields, _NODE_TYPES)))
                ),
                "features": pa.array(
                    [self.features] * num_trees, pa.list_(pa.string())
                ),
                "settings": pa.array([settings_json] * num_trees, pa.string()),
            }
        )

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "RiskModel":
        """Deserialize one model. If no features are stored, infer them from its splits."""
        table = table.sort_by(
            [("boost_round", "ascending"), ("risk_class", "ascending")]
        )
        node_lists = table["nodes"].combine_chunks()
        nodes = map(
            Node,
            *(node_lists.flatten().field(name).to_pylist() for name in Node._fields),
        )
        tree_columns = (
            table["boost_round"],
            table["risk_class"],
            node_lists.value_lengths(),
        )
        trees = tuple(
            Tree(boost_round, risk_class, tuple(islice(nodes, size)))
            for boost_round, risk_class, size in zip(
                *(column.to_pylist() for column in tree_columns)
            )
        )
        split_features = {node.feature for tree in trees for node in tree.nodes} - {
            None
        }
        (metadata,) = table.drop_columns("nodes").slice(0, 1).to_pylist()
        settings_json = metadata.get("settings")
        return cls(
            features=tuple(metadata.get("features") or sorted(split_features)),
            trees=trees,
            settings=(
                BoostingSettings(**json.loads(settings_json)) if settings_json else None
            ),
        )


def probabilities(margins: np.ndarray) -> np.ndarray:
    """Convert margins indexed by class and row to class probabilities using softmax."""
    exp_margins = np.exp(margins - margins.max(axis=0))
    return exp_margins / exp_margins.sum(axis=0)


def to_numpy_columns(batch: pa.Table | pa.RecordBatch, names: Sequence[str]) -> Columns:
    """Convert the named columns of an Arrow batch to NumPy arrays."""
    return {name: batch[name].to_numpy(zero_copy_only=False) for name in names}
