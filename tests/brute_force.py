"""Brute-force reference implementations of algorithms that can't be expressed in SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from os.path import commonprefix

import numpy as np


def edit_distance(left: str, right: str, max_distance: int) -> int:
    """Return the Levenshtein distance in code points.

    If the distance exceeds `max_distance`, return an arbitrary value greater than `max_distance`.
    """
    if abs(len(left) - len(right)) > max_distance:
        return max_distance + 1
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    if not left or not right:
        return len(left + right)
    suffix_pairs = ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    return 1 + (
        min(edit_distance(*pair, max_distance - 1) for pair in suffix_pairs)
        if max_distance
        else 0
    )


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def page_rank(edges: Mapping[tuple, float], damping: float = 0.85) -> dict:
    """Compute PageRank by solving for the stationary distribution of the random walk."""
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge})
    }
    transition_matrix = np.zeros((len(node_index), len(node_index)))
    for (source, target), weight in edges.items():
        transition_matrix[node_index[source], node_index[target]] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    teleport = np.full(len(node_index), (1 - damping) / len(node_index))
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                np.eye(len(node_index)) - damping * transition_matrix.T, teleport
            ),
        )
    )


def area_under_roc(scores: Iterable[float], labels: Iterable[bool]) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    scores = np.array(list(scores), dtype=float)
    labels = np.array(list(labels), dtype=bool)
    return float((np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2)
