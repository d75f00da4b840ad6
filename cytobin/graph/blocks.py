"""A weighted cell graph partitioned into blocks of nearby cells, for iterative algorithms.

Running one Spark stage per update would make clustering and layouts far too slow. Instead, each task
holds one block's edges, receives the current state of the block's cells and of their neighbours in
other blocks, and applies many local updates before the next state exchange.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cytobin.graph.space import CellSpace
from cytobin.scaling.arrays import (
    flatten_values,
    iter_row_chunks,
    parent_row_indices,
    get_task_count,
    to_list_array,
    to_matrix,
)
from cytobin.scaling.keys import add_row_index
from cytobin.scaling.lineage import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
)
from cytobin.scaling.tiles import serialize_table, deserialize_table
from cytobin.sources.folders import temporary_folder

MIN_BLOCK_CELLS, MAX_BLOCK_CELLS = 128, 4096

# A cell whose degree exceeds this is a hub, which can result from thousands of identical vectors. To avoid
# skew, its edges are stored in its neighbours' blocks and their contributions are summed across blocks.
HUB_DEGREE = 1024

# Leading columns of every node state table.
NODE_COLUMNS = ("node", "strength", "hub", "readers")
NODE_SCHEMA = "node int, strength float, hub boolean, readers array<int>"


class Block:
    """A task's subgraph: the edges of its own cells, a subset of the hub edges, and the related node states.

    `src` and `dst` are row indices into `state`, and `own` is the slice of rows that the block owns.
    `weights` has one column per layer. Every edge is stored in both directions, and only one is flagged `counted`.
    """

    def __init__(self, edges: pa.Table, messages: pa.Table, block_size: int) -> None:
        self.number = messages["block"][0].as_py()
        states = pa.concat_tables(
            map(deserialize_table, messages["states"]), promote_options="default"
        )
        self.state = states.combine_chunks().sort_by("node")
        self.nodes = self.state["node"].to_numpy()
        self.strength = self.state["strength"].to_numpy().astype(float)
        self.hub = self.state["hub"].to_numpy()
        start, end = np.searchsorted(
            self.nodes, [self.number * block_size, (self.number + 1) * block_size]
        )
        self.own = slice(int(start), int(end))
        self.src = np.searchsorted(self.nodes, flatten_values(edges["src"]))
        self.dst = np.searchsorted(self.nodes, flatten_values(edges["dst"]))
        self.counted = flatten_values(edges["counted"])
        weights = flatten_values(edges["weights"])
        self.weights = (
            weights.reshape(len(self.src), -1)
            if len(weights)
            else weights.reshape(0, 1)
        )

    def matrix(self, column: str) -> np.ndarray:
        """Return a list column of the state as a matrix, skipping cells for which the task didn't receive it."""
        return to_matrix(self.state[column].drop_null())

    def result(self, rows: np.ndarray | None = None, **columns: np.ndarray) -> pa.Table:
        """Return the next state of `rows` (default: the block's own cells), with the matrices as list columns."""
        next_state = self.state.select(NODE_COLUMNS)
        next_state = next_state[self.own] if rows is None else next_state.take(rows)
        for name, matrix in columns.items():
            next_state = next_state.append_column(name, to_list_array(matrix))
        return next_state


def _pack_state_messages(
    batches: Iterator[pa.RecordBatch], block_size: int, private: list[str]
) -> Iterator[pa.RecordBatch]:
    """Serialize node states into messages by recipient block. Only a node's own block gets the `private` columns."""
    for batch in batches:
        rows = parent_row_indices(batch["recipients"])
        recipients = flatten_values(batch["recipients"])
        full_state = pa.Table.from_batches([batch]).drop_columns("recipients")
        public_state = full_state.drop_columns(private)
        routing_keys = 2 * recipients + (
            batch["node"].to_numpy()[rows] // block_size == recipients
        )
        unique_keys, counts = np.unique(routing_keys, return_counts=True)
        rows_by_key = np.split(
            rows[np.argsort(routing_keys, kind="stable")], np.cumsum(counts)
        )
        for chunk in iter_row_chunks(
            len(unique_keys), batch.nbytes * int(counts.max()) // len(batch)
        ):
            groups = zip(unique_keys[chunk], rows_by_key[chunk])
            states = [
                serialize_table((full_state if key % 2 else public_state).take(indices))
                for key, indices in groups
            ]
            yield pa.record_batch({"block": unique_keys[chunk] // 2, "states": states})


@dataclass(frozen=True)
class BlockGraph:
    """An undirected graph of cells indexed by `node`, with `block_size` nodes per block.

    `nodes` has the columns `node`, `cell_id`, `vector`, `strength` (total edge weight), `hub`, and `readers`
    (the blocks that need the node's state). `edges` has one row of packed edges per block.
    """

    nodes: MaterializedTable
    edges: DataFrame
    block_size: int
    pair_count: int
    total_weight: float

    @property
    def size(self) -> int:
        """The number of cells."""
        return self.nodes.rows

    @property
    def blocks(self) -> int:
        """The number of blocks."""
        return math.ceil(self.size / self.block_size)

    @property
    def has_hubs(self) -> bool:
        """Whether any cell is a hub, with its edges distributed across blocks."""
        return self.nodes.totals["hubs"] > 0

    def by_block(self, df: DataFrame) -> GroupedData:
        """Group a DataFrame by its `block` column, distributing blocks evenly across partitions."""
        num_partitions = get_task_count(df.sparkSession, self.blocks)
        return df.repartitionById(num_partitions, "block").groupBy("block")

    def read(
        self,
        state: DataFrame,
        block_fn: Callable[[Block], pa.Table],
        schema: str,
        extra_readers: Column | None = None,
        private: Sequence[str] = (),
    ) -> DataFrame:
        """Send each node's state to its `readers` and any `extra_readers`, then apply `block_fn` to each block.

        `private` columns are sent only to the node's own block. The number of readers per node grows with the graph,
        so states are shuffled as batched messages rather than as one row per node and reader.
        """
        block_size = self.block_size
        readers = (
            F.col("readers")
            if extra_readers is None
            else F.array_union("readers", extra_readers)
        )
        messages = state.withColumn("recipients", readers).mapInArrow(
            lambda batches: _pack_state_messages(
                batches, block_size, ["readers", *private]
            ),
            "block int, states binary",
        )
        cogrouped = self.by_block(self.edges).cogroup(self.by_block(messages))
        return cogrouped.applyInArrow(
            lambda edges, states: block_fn(Block(edges, states, block_size)), schema
        )

    def update(
        self,
        state: DataFrame,
        block_fn: Callable[[Block], pa.Table],
        extra_schema: str,
        extra_readers: Column | None = None,
    ) -> DataFrame:
        """Like `read`, for a `block_fn` that returns `Block.result` with the columns in `extra_schema`."""
        return self.read(
            state, block_fn, f"{NODE_SCHEMA}, {extra_schema}", extra_readers
        )

    def with_cell_ids(self, df: DataFrame) -> DataFrame:
        """Replace the `node` column with `cell_id`."""
        id_lookup = self.nodes.lookup(self.nodes.table.select("node", "cell_id"))
        return df.join(id_lookup, "node").select(
            "cell_id", *(name for name in df.columns if name != "node")
        )


def _pack_edges(edges: pa.Table) -> pa.Table:
    sorted_edges = edges.sort_by([("src", "ascending"), ("dst", "ascending")])
    packed = {name: sorted_edges[name].to_numpy() for name in ("src", "dst", "counted")}
    packed["weights"] = flatten_values(sorted_edges["weights"])
    return pa.table(
        {
            "block": sorted_edges["block"][:1],
            **{name: to_list_array(row[None]) for name, row in packed.items()},
        }
    )


def _assign_edge_owner(
    directed_edges: DataFrame, nodes: MaterializedTable
) -> DataFrame:
    """Add `holder`, the node whose block stores the edge: its source, or the lower-degree endpoint of a hub's edge."""
    if not nodes.totals["hubs"]:
        return directed_edges.withColumn("holder", F.col("src"))
    hubs = nodes.table.filter("hub")
    for end in ("src", "dst"):
        directed_edges = directed_edges.join(
            nodes.lookup(hubs.selectExpr(f"node AS {end}", f"degree AS {end}_degree")),
            end,
            "left",
        )
    return directed_edges.withColumn(
        "holder", F.expr("IF(src_degree > coalesce(dst_degree, 0), dst, src)")
    )


def assign_node_ids(space: CellSpace) -> MaterializedTable:
    """Assign sequential node ids in zone order, so that consecutive nodes are spatially close."""
    return add_row_index(
        space.with_zones(space.vectors.table),
        ["zone", F.expr("vector[0]"), "cell_id"],
        "node",
    )


def map_to_node_ids(
    df: DataFrame, cells: MaterializedTable, *columns: str
) -> DataFrame:
    """Replace the cell ids in `columns` with the node ids in `cells`, the output of `assign_node_ids`."""
    node_lookup = cells.lookup(cells.table.selectExpr("cell_id", "int(node) AS node"))
    for column in columns:
        df = (
            df.join(node_lookup.toDF(column, "node"), column)
            .withColumn(column, F.col("node"))
            .drop("node")
        )
    return df


def build_block_graph(
    space: CellSpace, pairs: DataFrame, hub_degree: int = HUB_DEGREE
) -> BlockGraph:
    """Partition the graph defined by `pairs` (`cell_a`, `cell_b`, `weight`) into blocks of nearby cells.

    To share the work between several graphs on the same pairs, pass one weight per layer in a `weights` array column.
    Pairs without a positive weight are dropped. Node strengths are computed from the first layer.
    """
    cells = assign_node_ids(space)
    weights_sql = "weights" if "weights" in pairs.columns else "array(weight)"
    links = pairs.selectExpr(
        "cell_a AS a", "cell_b AS b", f"CAST({weights_sql} AS array<float>) AS weights"
    )
    return build_graph_from_links(
        cells,
        map_to_node_ids(links, cells, "a", "b").select("a", "b", "weights"),
        hub_degree,
    )


def build_graph_from_links(
    cells: MaterializedTable, links: DataFrame, hub_degree: int = HUB_DEGREE
) -> BlockGraph:
    """Build a block graph from cells with node ids and an edge list of nodes `a` and `b` with `weights`."""
    with temporary_folder(links.sparkSession) as temp_dir:
        positive_links = links.filter("array_max(weights) > 0")
        write_pairs = partial(temp_dir.write, "pairs")
        return _partition_graph(
            cells,
            materialize_with_stats(
                positive_links,
                write_pairs,
                weight="float(coalesce(sum(weights[0]), 0))",
            ),
            hub_degree,
        )


def _partition_graph(
    cells: MaterializedTable, pairs: MaterializedTable, hub_degree: int
) -> BlockGraph:
    num_blocks = max(
        2,
        min(8, math.ceil(cells.rows / MIN_BLOCK_CELLS)),
        math.ceil(cells.rows / MAX_BLOCK_CELLS),
    )
    block_size = max(1, math.ceil(cells.rows / num_blocks))
    directed_edges = pairs.table.selectExpr(
        "stack(2, a, b, b, a) AS (src, dst)", "weights"
    )
    adjacency = directed_edges.groupBy(F.expr("src AS node")).agg(
        F.expr("count(*) AS degree"),
        F.expr("sum(weights[0]) AS strength"),
        F.expr(f"collect_set(int(dst DIV {block_size})) AS readers"),
    )
    nodes_df = (
        cells.table.selectExpr("int(node) AS node", "cell_id", "vector")
        .join(adjacency, "node", "left")
        .selectExpr(
            "* EXCEPT (strength, readers)",
            "float(coalesce(strength, 0)) AS strength",
            f"coalesce(degree, 0) > {hub_degree} AS hub",
            f"array_union(array(int(node DIV {block_size})), coalesce(readers, array())) AS readers",
        )
    )
    nodes = materialize_with_stats(nodes_df, hubs="count_if(hub)")
    edges = (
        _assign_edge_owner(directed_edges, nodes)
        .selectExpr(
            "src",
            "dst",
            "weights",
            "src < dst AS counted",
            f"int(holder DIV {block_size}) AS block",
        )
        .repartitionById(
            get_task_count(directed_edges.sparkSession, num_blocks), "block"
        )
        .groupBy("block")
        .applyInArrow(
            _pack_edges,
            "block int, src array<int>, dst array<int>, counted array<boolean>, weights array<float>",
        )
    )
    return BlockGraph(
        nodes, materialize(edges), block_size, pairs.rows, pairs.totals["weight"]
    )
