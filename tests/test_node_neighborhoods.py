"""Tests for graphs built from a neighbor search keyed by node instead of cell ID, on synthetic cells."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np

from cytobin.plans.neighborhoods import Neighborhoods
from tests.costs import capture_stage_metrics


def test_search_by_node_builds_same_graphs_with_fewer_shuffle_bytes_and_deletes_edge_files(
    spark, frame
):
    rng = np.random.default_rng(0)
    # The lattice produces many distance ties, and one vector has more than k duplicates.
    points = np.vstack([rng.integers(0, 6, (300, 3)), np.ones((40, 3))])
    cells = frame(
        "cell_id string, vector array<double>",
        [(rng.bytes(60).hex(), point) for point in points],
    )

    def build_graphs(knn):
        return knn.fuzzy_graph(10), knn.perplexity_graph(10)

    with capture_stage_metrics(spark) as id_stages:
        expected = build_graphs(Neighborhoods.search(cells, "vector", 30))
    with capture_stage_metrics(spark) as node_stages, Neighborhoods.for_graphs(
        cells, "vector", 30
    ) as knn:
        actual = build_graphs(knn)
        edge_files = knn.edges.inputFiles()
    assert edge_files and not any(
        Path(urlparse(uri).path).exists() for uri in edge_files
    )
    assert [sorted(graph.edges.collect()) for graph in actual] == [
        sorted(graph.edges.collect()) for graph in expected
    ]
    id_bytes, node_bytes = (
        sum(stage.shuffleWriteBytes() for stage in stages)
        for stages in (id_stages, node_stages)
    )
    assert node_bytes < 0.7 * id_bytes
