"""Shapley values of tree predictions, exact and without trying all feature sets.

A leaf's part in a prediction is its weight times one factor per feature on its
path: 1 or 0 for a known feature (the row follows all of that feature's splits,
or not), and for an unknown one the share of training weight that does.  The
Shapley values of such a product depend only on which of the path's features the
row follows, so they are worked out once per leaf for all combinations; a row
then costs one look-up per leaf.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import factorial

import numpy as np

from cellar.functions.scoring import TreeNode, TreeParams


@dataclass
class Leaf:
    """``bounds``: (feature, low, high) with low < value <= high; ``shares[combination, k]``: share of feature k of the path."""

    bounds: list[tuple[int, float, float]]
    probability: np.ndarray
    base: float
    shares: np.ndarray


def leaf_shares(unknown: np.ndarray) -> np.ndarray:
    """Shapley values of prod(known or unknown factor) for every combination of followed features.

    Bit k of a combination tells that the row follows feature k.
    """
    d = len(unknown)
    combinations = np.arange(2**d)
    followed = (combinations[:, None] >> np.arange(d) & 1).astype(float)
    shares = np.zeros((2**d, d))
    for k in range(d):
        # Coefficient s: sum over all sets of s other features that are known, of the product of all other factors.
        sums = np.zeros((2**d, d))
        sums[:, 0] = 1.0
        for j in (j for j in range(d) if j != k):
            sums[:, 1:] = sums[:, 1:] * unknown[j] + sums[:, :-1] * followed[:, j : j + 1]
            sums[:, 0] *= unknown[j]
        orders = np.array([factorial(s) * factorial(d - s - 1) / factorial(d) for s in range(d)])
        shares[:, k] = (followed[:, k] - unknown[k]) * (sums @ orders)
    return shares


def tree_leaves(nodes: dict[int, TreeNode]) -> list[Leaf]:
    """All leaves below the root with the tables that explain them."""
    weights: dict[int, float] = {}

    def weigh(node_id: int, depth: int = 0) -> float:
        if depth > 64:
            raise ValueError("tree deeper than 64 levels or cyclic")
        node = nodes.get(node_id)
        if node is None:
            raise ValueError(f"tree refers to missing node {node_id}")
        if node.feature_index is None:
            weights[node_id] = float(sum(node.class_weights))
        else:
            weights[node_id] = weigh(node.left, depth + 1) + weigh(node.right, depth + 1)
        return weights[node_id]

    weigh(0)
    leaves = []
    stack = [(0, {})]
    while stack:
        node_id, path = stack.pop()
        node = nodes[node_id]
        if node.feature_index is None:
            total = weights[node_id]
            probability = np.array(node.class_weights, float) / total if total else np.zeros(len(node.class_weights))
            unknown = np.array([share for _, _, share in path.values()])
            bounds = [(feature, low, high) for feature, (low, high, _) in path.items()]
            leaves.append(Leaf(bounds, probability, float(np.prod(unknown)), leaf_shares(unknown)))
            continue
        low, high, share = path.get(node.feature_index, (-np.inf, np.inf, 1.0))
        for child, edges in ((node.left, (low, min(high, node.threshold))), (node.right, (max(low, node.threshold), high))):
            part = weights[child] / weights[node_id] if weights[node_id] else 0.0
            stack.append((child, {**path, node.feature_index: (*edges, share * part)}))
    return leaves


def explain(params: TreeParams, scaled: np.ndarray, predicted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Base value and contributions for rows of ``scaled`` features, of the probability of class ``predicted``."""
    base, contributions = np.zeros(len(scaled)), np.zeros(scaled.shape)
    for nodes in params.trees.values():
        for leaf in tree_leaves(nodes):
            weight = leaf.probability[predicted] / len(params.trees)
            combination = np.zeros(len(scaled), np.int64)
            for k, (feature, low, high) in enumerate(leaf.bounds):
                values = scaled[:, feature]
                combination |= ((values > low) & (values <= high)).astype(np.int64) << k
            base += weight * leaf.base
            for k, (feature, _, _) in enumerate(leaf.bounds):
                contributions[:, feature] += weight * leaf.shares[combination, k]
    return base, contributions
