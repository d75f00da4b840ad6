"""A synthetic graph with known communities."""

from itertools import combinations

from cytobin.graph.blocks import BlockGraph, build_graph_from_links
from cytobin.scaling.lineage import materialize_with_stats

CLIQUE_SIZE = 30
CLIQUE_MEMBERS = [
    list(range(start, start + CLIQUE_SIZE))
    for start in range(0, 3 * CLIQUE_SIZE, CLIQUE_SIZE)
]


def build_clique_chain(frame) -> BlockGraph:
    """Build a graph of the cliques in `CLIQUE_MEMBERS`, each connected to the next by a single edge."""
    edges = [edge for clique in CLIQUE_MEMBERS for edge in combinations(clique, 2)] + [
        (0, CLIQUE_SIZE),
        (CLIQUE_SIZE + 1, 2 * CLIQUE_SIZE),
    ]
    cells = [
        (node, f"{node:03d}", [float(node)])
        for clique in CLIQUE_MEMBERS
        for node in clique
    ]
    edges_df = frame(
        "a int, b int, weights array<float>",
        [(a, b, [1 + (a * b % 17) / 17]) for a, b in edges],
    )
    return build_graph_from_links(
        materialize_with_stats(
            frame("node int, cell_id string, vector array<double>", cells)
        ),
        edges_df,
    )
