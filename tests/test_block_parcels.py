"""Tests for routing node state to the graph blocks that read it."""

import numpy as np
import pyarrow as pa

from tests.cliques import build_clique_chain
from tests.costs import capture_stage_metrics


def test_routes_node_state_to_all_readers_without_shuffling_one_row_per_reader(
    spark, frame
):
    graph = build_clique_chain(frame)
    state = graph.nodes.table.selectExpr(
        "*", "array(node, -node) AS open", "array(2 * node) AS own"
    )

    def check_block(block):
        assert (
            block.matrix("open").tolist()
            == np.column_stack([block.nodes, -block.nodes]).tolist()
        )
        assert (
            block.matrix("own").ravel().tolist()
            == (2 * block.nodes[block.own]).tolist()
        )
        return pa.table(
            {"node": block.nodes, "reader": np.full_like(block.nodes, block.number)}
        )

    with capture_stage_metrics(spark) as stages:
        node_reader_pairs = graph.read(
            state, check_block, "node int, reader int", private=["own"]
        ).collect()
    assert sorted(node_reader_pairs) == sorted(
        state.selectExpr("node", "explode(readers)").collect()
    )
    assert (
        sum(stage.shuffleWriteRecords() for stage in stages)
        < len(node_reader_pairs) / 3
    )
