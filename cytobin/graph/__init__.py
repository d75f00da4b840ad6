"""Cell neighbour graphs, with graph-based clustering and layout algorithms."""
