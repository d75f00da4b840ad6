"""Tests for graph operators on small synthetic datasets, with limits lowered to exercise the large-data code paths."""

from unittest.mock import patch

import numpy as np
import pytest

from cytobin.config import Settings
from cytobin.graph.affinities import fuzzy_pairs, reweight_pairs_by_label
from cytobin.graph.components import connected_components
from cytobin.graph.layouts import fit_similarity_curve, umap
from cytobin.graph.neighbors import approximate_neighbors, exact_neighbors
from cytobin.graph.space import index_space
from cytobin.plans.neighborhoods import Neighborhoods
from tests import brute_force
from tests.comparison import collect_sorted_rows


def make_cell_id(place: int) -> str:
    return f"cell{place:05d}"


def make_blobs(sizes: list[int], length: int = 5, distance: float = 12) -> np.ndarray:
    rng = np.random.default_rng(0)
    return np.vstack(
        [
            rng.normal(size=(size, length)) + distance * np.eye(length)[i]
            for i, size in enumerate(sizes)
        ]
    )


@pytest.fixture
def cells_at(frame):
    def build(points: np.ndarray):
        rows = [
            (make_cell_id(i), point)
            for i, point in enumerate(np.asarray(points, float).tolist())
        ]
        return frame("cell_id string, vector array<double>", rows)

    return build


def assert_knn_edges(edges, points: np.ndarray, k: int) -> None:
    distances = brute_force.distance_matrix(points)
    assert sorted(edges.collect()) == [
        (make_cell_id(src), rank, make_cell_id(dst), distances[src, dst])
        for src, neighbors in enumerate(brute_force.nearest_neighbors(points, k))
        for rank, dst in enumerate(neighbors, start=1)
    ]


def test_tiled_search_is_exact_with_ties_outliers_and_duplicate_vectors(cells_at):
    lattice = np.random.default_rng(1).integers(0, 3, (100, 5))
    points = np.vstack(
        [
            make_blobs([150, 50]),
            lattice,
            np.ones((150, 5)),
            np.full((1, 5), 1e9),
            np.full((1, 5), -1e20),
        ]
    )
    points = np.random.default_rng(2).permutation(points)
    space = index_space(cells_at(points), "vector")
    assert_knn_edges(
        exact_neighbors(space, 7, tile_members=40, tile_visitors=100), points, 7
    )


@pytest.mark.parametrize("cells", [0, 1, 3])
def test_all_other_cells_are_neighbors_when_k_exceeds_cell_count(cells_at, cells):
    points = make_blobs([cells])
    edges = exact_neighbors(index_space(cells_at(points), "vector"), 15)
    assert_knn_edges(edges, points, 15)
    assert sorted(pair.weight for pair in fuzzy_pairs(edges, 15).collect()) == (
        [0, 1, 1] if cells == 3 else []
    )


def test_approximate_search_achieves_reported_recall(cells_at):
    points = np.vstack([make_blobs([1500], length=8), np.full((1, 8), 1e6)])
    result = approximate_neighbors(
        index_space(cells_at(points), "vector"), 10, recall=0.9
    )
    pairs = set(collect_sorted_rows(result.edges, "src", "dst"))
    exact_knn = enumerate(brute_force.nearest_neighbors(points, 10))
    true_pairs = {
        (make_cell_id(src), make_cell_id(dst))
        for src, neighbors in exact_knn
        for dst in neighbors
    }
    assert len(pairs) == len(true_pairs) and 0.9 <= result.recall < 1
    assert len(pairs & true_pairs) / len(pairs) == pytest.approx(
        result.recall, abs=0.02
    )


def test_approximate_search_is_used_only_when_configured(cells_at):
    cells = cells_at(make_blobs([40]))
    with patch(
        "cytobin.plans.neighborhoods.approximate_neighbors", wraps=approximate_neighbors
    ) as approximate_spy:
        Neighborhoods.search(cells, "vector", 3)
        assert not approximate_spy.called
        assert (
            Neighborhoods.search(
                cells, "vector", 3, Settings(neighbor_search="approximate")
            ).edges.count()
            == 120
        )
        assert approximate_spy.called


def test_full_target_weight_zeroes_edges_between_different_labels(frame):
    pairs = frame(
        "cell_a string, cell_b string, weight double",
        [("a", "b", 0.5), ("a", "c", 1.0), ("b", "d", 0.5)],
    )
    labels = frame(
        "cell_id string, label string",
        [("a", "T"), ("b", "T"), ("c", "NK"), ("d", None)],
    )
    assert collect_sorted_rows(reweight_pairs_by_label(pairs, labels, [1.0, 0.0])) == [
        ("a", "b", [1.0, 1.0]),
        ("a", "c", [0.0, 1.0]),
        ("b", "d", [1.0, 1.0]),
    ]


def test_similarity_curve_matches_the_published_constants():
    assert fit_similarity_curve(0.1, 1.0) == pytest.approx((1.577, 0.895), abs=0.005)
    assert fit_similarity_curve(0.5, 1.0) == pytest.approx((0.583, 1.334), abs=0.005)


def test_connected_components_handles_long_chains_and_hubs(frame):
    cell_ids = [make_cell_id(i) for i in range(700)]
    edges = list(zip(cell_ids[:399], cell_ids[1:400])) + [
        (cell_ids[400], leaf) for leaf in cell_ids[401:690]
    ]
    cells = frame("cell_id string", zip(cell_ids))
    pairs = frame("cell_a string, cell_b string", edges)
    component_by_cell = dict(
        collect_sorted_rows(connected_components(cells, pairs, links_per_task=150))
    )
    assert brute_force.group_by_label(component_by_cell) == brute_force.components(
        cell_ids, edges
    )
