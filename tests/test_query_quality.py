"""Tests that queries with no unique correct result meet their quality thresholds, measured by brute force."""

import numpy as np
import pandas as pd
import pytest

from cytobin.config import DEFAULTS
from cytobin.plans.neighborhoods import Neighborhoods, detect_communities
from cytobin.queries import counts, embeddings
from cytobin.queries.sql import load_statement
from cytobin.scaling.actions import run_concurrently
from tests import brute_force
from tests.comparison import collect_sorted_rows, run_sql
from tests.conftest import sample_study_path


@pytest.fixture(scope="module")
def exact(medium_dir):
    return lambda name: run_sql(load_statement(name), medium_dir).to_pandas()


@pytest.fixture(scope="module")
def label_of(exact):
    labels = exact("annotated_ids").set_index("cell_id").label
    return lambda cell_ids: labels[cell_ids].tolist()


@pytest.fixture(scope="module")
def vectors_of(exact):
    vectors = (
        exact("usable_vectors")
        .set_index(["representation", "cell_id"])
        .vector.sort_index()
    )

    def get_vectors(representation: str, cell_ids: pd.Series) -> np.ndarray:
        assert sorted(cell_ids) == list(vectors[representation].index)
        return np.stack(vectors[representation][cell_ids])

    return get_vectors


def assert_numbered_by_size(cells: pd.DataFrame, column: str, prefix: str = "") -> None:
    groups = (
        cells.groupby(column)
        .cell_id.agg(["size", "min"])
        .sort_values(["size", "min"], ascending=[False, True])
    )
    assert [str(name) for name in groups.index] == [
        f"{prefix}{rank}" for rank in range(len(groups))
    ]


def assert_preserves_neighbors(points: np.ndarray, layout: pd.DataFrame) -> None:
    pca_recall = brute_force.neighbor_recall(points, brute_force.pca_2d(points))
    assert brute_force.neighbor_recall(points, layout.to_numpy()) >= min(
        0.6, 1.2 * pca_recall
    )


def test_sharded_community_detection_preserves_modularity_on_larger_study(spark):
    knn = Neighborhoods.search(
        embeddings.load_embedded_cells(spark, sample_study_path("sf0.1")), "latent", 15
    )
    graph = knn.fuzzy_graph(15)
    pairs = collect_sorted_rows(knn.fuzzy_pairs(15), "cell_a", "cell_b", "weight")

    def get_modularity(rows_per_shard: int) -> float:
        communities = detect_communities(
            graph, 1.0, DEFAULTS.override({"clusters.rows_per_shard": rows_per_shard})
        )
        return brute_force.modularity(pairs, dict(collect_sorted_rows(communities)))

    multi_shard, single_shard = run_concurrently(
        spark, lambda: get_modularity(2000), lambda: get_modularity(10**9)
    )
    assert multi_shard >= single_shard - 0.01
