"""Nearest-neighbour search shared by the clustering and layout jobs."""

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from cytobin.config import DEFAULTS, Settings
from cytobin.graph.affinities import (
    fuzzy_pairs,
    reweight_pairs_by_label,
    perplexity_pairs,
)
from cytobin.graph.blocks import (
    BlockGraph,
    map_to_node_ids,
    build_block_graph,
    build_graph_from_links,
    assign_node_ids,
)
from cytobin.graph.communities import find_communities
from cytobin.graph.layouts import umap
from cytobin.graph.neighbors import approximate_neighbors, exact_neighbors
from cytobin.graph.space import CellSpace, index_space
from cytobin.scaling.keys import add_row_index
from cytobin.scaling.lineage import MaterializedTable, materialize
from cytobin.sources.folders import temporary_folder

log = logging.getLogger(__name__)

_NODE_RANGE = 2**32


def neighbor_count_for_perplexity(perplexity: float) -> int:
    """Return the number of neighbours that account for nearly all of a cell's t-SNE affinity."""
    return math.ceil(3 * perplexity)


def detect_communities(
    graph: BlockGraph, resolution: float, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run community detection with the given settings, and return each `cell_id` with its `community`."""
    communities = find_communities(
        graph,
        resolution,
        settings.seed,
        rows_per_shard=settings.clusters.rows_per_shard,
    )
    return communities.drop("community_size")


def _find_neighbor_edges(space: CellSpace, k: int, settings: Settings) -> DataFrame:
    if settings.neighbor_search == "exact":
        return exact_neighbors(space, k)
    result = approximate_neighbors(space, k, seed=settings.seed)
    log.info(
        "approximate neighbours from %d zones per cell, estimated recall %.3f",
        result.probes,
        result.recall,
    )
    return result.edges


def _find_neighbor_edges_by_node(
    space: CellSpace, nodes: MaterializedTable, k: int, settings: Settings
) -> DataFrame:
    if settings.neighbor_search != "exact":
        return map_to_node_ids(
            _find_neighbor_edges(space, k, settings), nodes, "src", "dst"
        )
    # Pack the cell ID's rank into the key's high bits to preserve tie-breaking, and the node ID into its low bits.
    ranked = add_row_index(
        nodes.table.select("cell_id", "node", "vector"), ["cell_id"], "id_rank"
    )
    rekeyed = replace(
        ranked,
        table=ranked.table.selectExpr(
            f"id_rank * {_NODE_RANGE} + node AS cell_id", "vector"
        ),
    )
    edges = _find_neighbor_edges(replace(space, vectors=rekeyed), k, settings)
    return edges.withColumns(
        {
            endpoint: (edges[endpoint] % _NODE_RANGE).cast("int")
            for endpoint in ("src", "dst")
        }
    )


@dataclass(frozen=True)
class Neighborhoods:
    """Ranked results of a k-nearest-neighbour search, used to build graphs with up to k neighbours per cell.

    The endpoints of `edges` are node IDs if `nodes` is set, and cell IDs otherwise.
    """

    space: CellSpace
    edges: DataFrame
    nodes: MaterializedTable | None = None

    @classmethod
    def search(
        cls, cells: DataFrame, column: str, k: int, settings: Settings = DEFAULTS
    ) -> "Neighborhoods":
        """Find k neighbours per cell by exact or approximate search, depending on `settings.neighbor_search`."""
        space = index_space(cells, column, settings.seed)
        return cls(space, materialize(_find_neighbor_edges(space, k, settings)))

    @classmethod
    @contextmanager
    def for_graphs(
        cls, cells: DataFrame, column: str, k: int, settings: Settings = DEFAULTS
    ) -> Iterator["Neighborhoods"]:
        """Context manager variant of `search` for jobs that only need graphs.

        The edges use node IDs, which are far smaller than cell IDs, and are deleted on exit. Build graphs inside
        the `with` block; they remain valid after it exits.
        """
        space = index_space(cells, column, settings.seed)
        nodes = assign_node_ids(space)
        with temporary_folder(cells.sparkSession) as temp_dir:
            yield cls(
                space,
                temp_dir.write(
                    "edges", _find_neighbor_edges_by_node(space, nodes, k, settings)
                ),
                nodes,
            )

    def _graph(self, pairs: DataFrame) -> BlockGraph:
        if self.nodes is None:
            return build_block_graph(self.space, pairs)
        return build_graph_from_links(
            self.nodes,
            pairs.selectExpr(
                "cell_a AS a", "cell_b AS b", "array(float(weight)) AS weights"
            ),
        )

    def fuzzy_pairs(self, k: int) -> DataFrame:
        """Return the weighted pairs of the fuzzy graph over each cell's k nearest neighbours."""
        return fuzzy_pairs(self.edges.filter(f"neighbor_rank <= {k}"), k)

    def fuzzy_graph(self, k: int) -> BlockGraph:
        """Build the fuzzy graph used for community detection and UMAP."""
        return self._graph(self.fuzzy_pairs(k))

    def guided_graph(
        self, k: int, labelled: DataFrame, target_weights: Sequence[float]
    ) -> BlockGraph:
        """Build a fuzzy graph with one layer per target weight, supervised by each `cell_id`'s `label_code`.

        A `label_code` of -1 means unlabelled. The edges go through several joins and aggregations, so the long
        cell IDs are mapped to compact node IDs first.
        """
        nodes = self.nodes or assign_node_ids(self.space)
        knn_edges = self.edges.filter(f"neighbor_rank <= {k}")
        pairs = fuzzy_pairs(
            (
                knn_edges
                if self.nodes
                else map_to_node_ids(knn_edges, nodes, "src", "dst")
            ),
            k,
        )
        labels = map_to_node_ids(
            labelled.selectExpr("cell_id", "nullif(label_code, -1) AS label"),
            nodes,
            "cell_id",
        )
        reweighted = reweight_pairs_by_label(pairs, labels, target_weights).toDF(
            "a", "b", "weights"
        )
        return build_graph_from_links(
            nodes,
            reweighted.selectExpr("a", "b", "CAST(weights AS array<float>) AS weights"),
        )

    def perplexity_graph(self, perplexity: float) -> BlockGraph:
        """Build the affinity graph used for t-SNE."""
        knn_edges = self.edges.filter(
            f"neighbor_rank <= {neighbor_count_for_perplexity(perplexity)}"
        )
        return self._graph(perplexity_pairs(knn_edges, perplexity))

    def umap(
        self, graph: BlockGraph, settings: Settings = DEFAULTS, layers: int = 1
    ) -> DataFrame:
        """Compute UMAP layouts for a graph of these cells with the given settings."""
        options = settings.layout
        return umap(
            self.space,
            graph,
            options.min_dist,
            options.spread,
            settings.seed,
            layers,
            options.exchanges,
        )
