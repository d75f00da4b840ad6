"""Single-machine reference implementations of the graph metrics, used to validate the distributed ones."""

from collections import Counter, defaultdict
from math import comb

import numpy as np


def distance_matrix(points: np.ndarray) -> np.ndarray:
    points = np.asarray(points, float)
    return np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))


def nearest_neighbors(points: np.ndarray, k: int = 15) -> np.ndarray:
    distances = distance_matrix(points)
    np.fill_diagonal(distances, np.inf)
    return np.argsort(distances, axis=1, kind="stable")[:, : min(k, len(points) - 1)]


def neighbor_recall(points: np.ndarray, layout: np.ndarray) -> float:
    return float(
        (nearest_neighbors(points)[:, :, None] == nearest_neighbors(layout)[:, None])
        .any(axis=2)
        .mean()
    )


def pca_2d(points: np.ndarray) -> np.ndarray:
    centered = points - points.mean(axis=0)
    return centered @ np.linalg.svd(centered, full_matrices=False)[2][:2].T


def neighbor_agreement(points: np.ndarray, labels: list) -> float:
    """Return the fraction of (cell, neighbor) pairs with equal labels, ignoring pairs with a missing label."""
    label_pairs = [
        (labels[cell], labels[neighbor])
        for cell, neighbors in enumerate(nearest_neighbors(points))
        for neighbor in neighbors
    ]
    return float(
        np.mean(
            [
                first == second
                for first, second in label_pairs
                if None not in (first, second)
            ]
        )
    )


def adjusted_rand_index(labels_a: list, labels_b: list) -> float:
    label_pairs = [pair for pair in zip(labels_a, labels_b) if None not in pair]
    sum_comb_joint, sum_comb_a, sum_comb_b = (
        sum(comb(n, 2) for n in Counter(values).values())
        for values in (label_pairs, *zip(*label_pairs))
    )
    expected_index = sum_comb_a * sum_comb_b / comb(len(label_pairs), 2)
    return (sum_comb_joint - expected_index) / (
        (sum_comb_a + sum_comb_b) / 2 - expected_index
    )


def modularity(edges: list[tuple], membership: dict, resolution: float = 1.0) -> float:
    total_weight = sum(weight for _, _, weight in edges)
    strength = Counter()
    for a, b, weight in edges:
        strength[membership[a]] += weight
        strength[membership[b]] += weight
    internal_weight = sum(
        weight for a, b, weight in edges if membership[a] == membership[b]
    )
    return internal_weight / total_weight - resolution * sum(
        (value / (2 * total_weight)) ** 2 for value in strength.values()
    )


def louvain(edges: list[tuple]) -> dict:
    adjacency = defaultdict(Counter)
    strength = Counter()
    for a, b, weight in edges:
        for node, neighbor in ((a, b), (b, a)):
            strength[node] += weight
            adjacency[node][neighbor] += weight * (node != neighbor)
    membership = {node: node for node in strength}
    community_strength = Counter(strength)
    total_strength = sum(strength.values())
    moved = True
    while moved:
        moved = False
        for node in sorted(strength):
            previous_community = membership[node]
            community_strength[previous_community] -= strength[node]
            weight_to_community = Counter({previous_community: 1e-12})
            for neighbor, weight in adjacency[node].items():
                weight_to_community[membership[neighbor]] += weight
            membership[node] = max(
                weight_to_community,
                key=lambda community: weight_to_community[community]
                - strength[node] * community_strength[community] / total_strength,
            )
            community_strength[membership[node]] += strength[node]
            moved |= membership[node] != previous_community
    if len(set(membership.values())) == len(membership):
        return membership
    coarse_membership = louvain(
        [(membership[a], membership[b], weight) for a, b, weight in edges]
    )
    return {
        node: coarse_membership[community] for node, community in membership.items()
    }


def components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def group_by_label(labels: dict) -> set[frozenset]:
    members = defaultdict(set)
    for node, label in labels.items():
        members[label].add(node)
    return set(map(frozenset, members.values()))


def assert_good_communities(edges: list[tuple], membership: dict) -> None:
    """Assert that each community is connected and that modularity is at most 0.02 below sequential Louvain."""
    internal_edges = [
        (a, b)
        for a, b, weight in edges
        if weight > 0 and membership[a] == membership[b]
    ]
    assert components(membership, internal_edges) == group_by_label(membership)
    assert modularity(edges, membership) >= modularity(edges, louvain(edges)) - 0.02
