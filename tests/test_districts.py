"""Tests for exact nearest-neighbor search across districts (blocks of points), using synthetic data."""

import numpy as np
import pyarrow as pa
import pytest

from cytobin.graph import districts
from cytobin.graph.neighbors import exact_neighbors
from cytobin.graph.space import index_space
from cytobin.scaling.arrays import to_list_array
from cytobin.scaling.tiles import deserialize_table
from tests import brute_force
from tests.costs import capture_stage_metrics
from tests.test_graphs import assert_knn_edges, make_blobs, make_cell_id


def test_vectors_are_not_reshuffled_for_each_probed_zone(spark, frame):
    points = make_blobs([400], length=200)
    rows = [(make_cell_id(i), point) for i, point in enumerate(points)]
    space = index_space(frame("cell_id string, vector array<double>", rows), "vector")
    with capture_stage_metrics(spark) as stages:
        assert_knn_edges(exact_neighbors(space, 3, tile_members=20), points, 3)
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 5 * points.nbytes


@pytest.mark.parametrize(
    "scale, shift", [(1, 0), (1, 1e7), (1e-9, 0), (1e-30, 0), (1e13, 0), (1e30, 0)]
)
def test_float32_prefilter_preserves_exact_neighbors(scale, shift, monkeypatch):
    monkeypatch.setattr(districts, "_SPARE_PAIRS", 0)
    rng = np.random.default_rng(3)
    near_duplicates = 3 + 1e-8 * rng.normal(size=(60, 5))
    lattice = rng.integers(0, 2, (59, 5))
    points = (
        rng.permutation(
            np.vstack(
                [make_blobs([120, 60]), near_duplicates, lattice, np.full((1, 5), 1e5)]
            )
        )
        * scale
        + shift
    )
    zone_ids = brute_force.distance_matrix(points)[:, :7].argmin(axis=1)
    cells = pa.table(
        {
            "cell_id": [*map(make_cell_id, range(300))],
            "zone": zone_ids,
            "vector": to_list_array(points),
        }
    )
    cells = cells.sort_by("zone").append_column("place", pa.array(range(300)))
    blocks = [
        deserialize_table(
            districts._pack_district(cells[start : start + 100], 6, 30)["cells"][0]
        )
        for start in (0, 100, 200)
    ]
    candidates = (
        districts._search_district(queries, references, points[:7], 6, 30)
        for queries in blocks
        for references in blocks
    )
    ranked = districts._rank_query_batch(
        pa.Table.from_batches([batch for batches in candidates for batch in batches]), 6
    )
    neighbor_ids = ranked.sort_by(
        [("src", "ascending"), ("neighbor_rank", "ascending")]
    )["dst"].to_pylist()
    assert neighbor_ids == [
        make_cell_id(neighbor)
        for neighbor in brute_force.nearest_neighbors(points, 6).ravel()
    ]
