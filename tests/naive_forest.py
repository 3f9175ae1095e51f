"""Naive recursive Isolation Forest, used as a reference for the vectorized implementation."""

from __future__ import annotations

import math
import random

import numpy as np

# Maps each node ID to (feature, threshold) for a split, or to the row count for a leaf.
Tree = dict[int, tuple[int, float] | int]


def average_path_length(n_rows: int) -> float:
    return (
        n_rows - 1.0
        if n_rows <= 2
        else 2 * (math.log(n_rows - 1) + 0.5772156649) - 2 * (n_rows - 1) / n_rows
    )


def build_trees(
    matrix: np.ndarray,
    n_trees: int,
    sample_size: int,
    features_per_tree: int | None = None,
    bootstrap: bool = False,
) -> list[Tree]:
    rng, (n_rows, n_features) = random.Random(1), matrix.shape

    def build_subtree(
        rows: np.ndarray, allowed_features: list[int], node: int, remaining_depth: int
    ) -> Tree:
        low = rows.min(axis=0).tolist()
        high = rows.max(axis=0).tolist()
        splittable_features = [
            feature for feature in allowed_features if low[feature] < high[feature]
        ]
        if not splittable_features or not remaining_depth:
            return {node: len(rows)}
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(low[feature], high[feature])
        left = build_subtree(
            rows[rows[:, feature] <= threshold],
            allowed_features,
            2 * node,
            remaining_depth - 1,
        )
        right = build_subtree(
            rows[rows[:, feature] > threshold],
            allowed_features,
            2 * node + 1,
            remaining_depth - 1,
        )
        return {node: (feature, threshold), **left, **right}

    sample_rows = rng.choices if bootstrap else rng.sample
    return [
        build_subtree(
            matrix[sample_rows(range(n_rows), k=sample_size)],
            rng.sample(range(n_features), features_per_tree or n_features),
            node=1,
            remaining_depth=math.ceil(math.log2(sample_size)),
        )
        for _ in range(n_trees)
    ]


def find_leaf(tree: Tree, row: list[float]) -> int:
    node = 1
    while isinstance(tree[node], tuple):
        feature, threshold = tree[node]
        node = 2 * node if row[feature] <= threshold else 2 * node + 1
    return node


def raw_scores(trees: list[Tree], sample_size: int, matrix: np.ndarray) -> np.ndarray:
    def path_length(tree: Tree, row: list[float]) -> float:
        leaf = find_leaf(tree, row)
        return leaf.bit_length() - 1 + average_path_length(tree[leaf])

    if sample_size == 1:
        return np.full(len(matrix), 0.5)
    mean_path_lengths = [
        sum(path_length(tree, row) for tree in trees) / len(trees)
        for row in matrix.tolist()
    ]
    return 2 ** (-np.array(mean_path_lengths) / average_path_length(sample_size))


def trees_to_nodes(trees: list[Tree], feature_names: list[str]) -> list[dict]:
    """Convert trees to the model store's open layout, with one record per node."""
    return [
        (
            {
                "tree": i,
                "node": node,
                "feature": feature_names[content[0]],
                "cut": content[1],
                "leaf_rows": None,
            }
            if isinstance(content, tuple)
            else {
                "tree": i,
                "node": node,
                "feature": None,
                "cut": None,
                "leaf_rows": content,
            }
        )
        for i, tree in enumerate(trees)
        for node, content in tree.items()
    ]


def nodes_to_trees(nodes: list[dict], feature_names: list[str]) -> list[Tree]:
    trees: dict[int, Tree] = {}
    for node in nodes:
        content = node["leaf_rows"] or (
            feature_names.index(node["feature"]),
            node["cut"],
        )
        trees.setdefault(node["tree"], {})[node["node"]] = content
    return list(trees.values())
