"""Tests for the graph used by guided layouts, on synthetic cells."""

import numpy as np

from cytobin.graph.affinities import reweight_pairs_by_label
from cytobin.graph.blocks import build_block_graph
from cytobin.plans.neighborhoods import Neighborhoods
from tests.costs import capture_stage_metrics


def test_reweighting_by_node_builds_same_graph_with_fewer_shuffle_bytes(spark, frame):
    rng = np.random.default_rng(0)
    weights = [0.2, 0.9]
    rows = [
        (rng.bytes(60).hex(), rng.normal(size=3), [None, "B", "T"][i % 3], i % 3 - 1)
        for i in range(400)
    ]
    cells = frame(
        "cell_id string, latent array<double>, label string, label_code int", rows
    )
    knn = Neighborhoods.search(cells, "latent", 15)
    with capture_stage_metrics(spark) as id_stages:
        expected = build_block_graph(
            knn.space, reweight_pairs_by_label(knn.fuzzy_pairs(15), cells, weights)
        )
    with capture_stage_metrics(spark) as node_stages:
        actual = knn.guided_graph(15, cells, weights)
    assert sorted(actual.edges.collect()) == sorted(expected.edges.collect())
    id_bytes, node_bytes = (
        sum(stage.shuffleWriteBytes() for stage in stages)
        for stages in (id_stages, node_stages)
    )
    assert node_bytes < 0.7 * id_bytes
