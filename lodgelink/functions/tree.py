"""Decision trees compiled into nested ``CASE`` expressions.

A binary tree of depth d has at most 2^(d+1) - 1 nodes, so the node table is
a small, bounded model, not data. It is read once on the driver and turned
into one expression that Spark evaluates per row inside generated code; no
row leaves the JVM and no model object ships in task closures.

Routing rules, shared by node tables and models saved by Spark ML:

* continuous split (``num_categories == -1``): go left when the feature is
  ``<=`` the single threshold;
* categorical split: go left when the feature equals one of the listed values,
  right for any other value (so 0.5 or 7 go right);
* a node whose children are -1, or whose split is null, is a leaf.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    id: int
    prediction: float
    left: int
    right: int
    feature: int | None
    values: tuple[float, ...]
    num_categories: int | None
    unlisted_left: bool = False  # where a value outside the declared categories goes

    @property
    def is_leaf(self) -> bool:
        return self.feature is None or self.left < 0 or self.right < 0

    @property
    def continuous(self) -> bool:
        return self.num_categories is None or self.num_categories < 0

    @property
    def right_values(self) -> tuple[float, ...]:
        """The declared categories that a categorical split doesn't list."""
        return tuple(float(c) for c in range(self.num_categories) if c not in self.values)


@dataclass(frozen=True)
class Tree:
    nodes: dict[int, Node]
    root: int = 0

    def depth_of(self) -> dict[int, int]:
        depth = {self.root: 0}
        stack = [self.root]
        while stack:
            n = self.nodes[stack.pop()]
            if not n.is_leaf:
                for child in (n.left, n.right):
                    if child in depth:
                        raise ValueError(f"tree node {child} is reached twice")
                    depth[child] = depth[n.id] + 1
                    stack.append(child)
        return depth

    def leaves(self) -> list[Node]:
        return [self.nodes[i] for i in self.depth_of() if self.nodes[i].is_leaf]


def tree_from_rows(rows: Sequence, learned: bool = False) -> Tree:
    """Build a tree from rows shaped like the node table.

    A learned tree keeps the smaller side of a categorical split as its list, so a
    value that no side lists (0.5, 7) goes left when more than half of the
    categories do. A given node table sends such values right.
    """
    nodes = {}
    for r in rows:
        split = r["split"]
        feature = None if split is None else split["feature_index"]
        if feature is not None and feature < 0:
            feature = None
        values = tuple(split["left_categories_or_threshold"] or ()) if split is not None else ()
        ncat = None if split is None else split["num_categories"]
        unlisted_left = learned and ncat is not None and ncat >= 0 and len(values) > ncat // 2
        nodes[int(r["id"])] = Node(int(r["id"]), float(r["prediction"]), int(r["left_child"]),
                                   int(r["right_child"]), feature, values, ncat, unlisted_left)
    tree = Tree(nodes)
    if 0 not in nodes:
        raise ValueError("tree has no root node 0")
    for n in nodes.values():
        if not n.is_leaf and (n.left not in nodes or n.right not in nodes):
            raise ValueError(f"tree node {n.id} points at a missing child")
        if not n.is_leaf and n.continuous and len(n.values) != 1:
            raise ValueError(f"continuous split at node {n.id} needs one threshold")
    tree.depth_of()
    return tree


def load_tree(nodes: DataFrame, learned: bool = False) -> Tree:
    """Read a node table (``id, prediction, left_child, right_child, split``)."""
    return tree_from_rows(nodes.select("id", "prediction", "left_child", "right_child", "split").collect(), learned)


def load_saved_tree(spark, model_path: str) -> Tree:
    """Read the node table of a decision tree model saved by Spark ML."""
    data = spark.read.parquet(f"{model_path.rstrip('/')}/data")
    nodes = data.select(
        "id", "prediction",
        F.col("leftChild").alias("left_child"), F.col("rightChild").alias("right_child"),
        F.struct(
            F.col("split.featureIndex").alias("feature_index"),
            F.col("split.leftCategoriesOrThreshold").alias("left_categories_or_threshold"),
            F.col("split.numCategories").alias("num_categories"),
        ).alias("split"),
    )
    return load_tree(nodes, learned=True)


def reach(tree: Tree, feature: int, prediction: float = 1.0) -> float:
    """The largest value of a feature with which rows can get ``prediction``; infinite if no split bounds it."""

    def largest(node_id: int, bound: float) -> float:
        node = tree.nodes[node_id]
        if node.is_leaf:
            return bound if node.prediction == prediction else -math.inf
        splits = node.continuous and node.feature == feature
        left = min(bound, node.values[0]) if splits else bound
        return max(largest(node.left, left), largest(node.right, bound))

    return largest(tree.root, math.inf)


def _goes_left(node: Node, features: Sequence[Column]) -> Column:
    v = features[node.feature]
    if node.continuous:
        return v <= F.lit(node.values[0])
    if node.unlisted_left:
        return ~v.isin(list(node.right_values)) if node.right_values else F.lit(True)
    return v.isin([float(x) for x in node.values])


def compile_tree(tree: Tree, features: Sequence[Column], leaf_value: Callable[[Node, list[int]], Column]) -> Column:
    """One expression that routes a row to its leaf and yields ``leaf_value``."""

    def build(node_id: int, path: list[int]) -> Column:
        node = tree.nodes[node_id]
        here = path + [node_id]
        if node.is_leaf:
            return leaf_value(node, here)
        return F.when(_goes_left(node, features), build(node.left, here)).otherwise(build(node.right, here))

    return build(tree.root, [])


def predict(tree: Tree, features: Sequence[Column]) -> Column:
    """Class predicted by the tree, as a double."""
    return compile_tree(tree, features, lambda n, _: F.lit(float(n.prediction)))


def may_predict(tree: Tree, features: Sequence[Column], unknown: int, least: Column, prediction: float = 1.0) -> Column:
    """Whether a row can get ``prediction`` as long as its feature ``unknown`` is only known to be ``least`` or more."""

    def build(node_id: int) -> Column:
        node = tree.nodes[node_id]
        if node.is_leaf:
            return F.lit(node.prediction == prediction)
        left, right = build(node.left), build(node.right)
        if node.feature != unknown:
            return F.when(_goes_left(node, features), left).otherwise(right)
        return ((least <= node.values[0]) & left) | right if node.continuous else left | right

    return build(tree.root)


def leaf_id(tree: Tree, features: Sequence[Column]) -> Column:
    return compile_tree(tree, features, lambda n, _: F.lit(n.id).cast("int"))


def leaf_path(tree: Tree, features: Sequence[Column]) -> Column:
    """Node ids from the root to the leaf, in order."""
    return compile_tree(tree, features, lambda n, path: F.array(*[F.lit(i).cast("int") for i in path]))


def leaf_score(tree: Tree, features: Sequence[Column], score_of: dict[int, float]) -> Column:
    """A per-leaf score, such as the class-1 probability of a learned tree."""
    return compile_tree(tree, features, lambda n, _: F.lit(float(score_of[n.id])))
