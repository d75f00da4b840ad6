"""Connected components, and ranking of cell groups by size."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.scaling.keys import add_row_index
from cytobin.scaling.lineage import materialize, materialize_with_stats

LINKS_PER_TASK = 2_000_000


def rank_groups(members: DataFrame, group_col: str) -> DataFrame:
    """Add `group_size`, `first_cell` (smallest id) and a zero-based `group_rank` by descending size, then `first_cell`."""
    members = materialize(members)
    sizes = members.groupBy(group_col).agg(
        F.expr("count(*) AS group_size"), F.expr("min(cell_id) AS first_cell")
    )
    ranks = add_row_index(sizes, [F.desc("group_size"), "first_cell"], "group_rank")
    return members.join(ranks.lookup(), group_col).withColumn(
        "group_rank", F.expr("int(group_rank)")
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition's edges, mapping each node to the lowest-priority node connected to it."""
    batches = list(batches)
    if not batches:
        return
    links = pa.concat_batches(batches)
    nodes = pa.concat_arrays([links["a"], links["b"]]).dictionary_encode()
    priority = np.empty(len(nodes.dictionary), np.int64)
    priority[nodes.indices] = np.append(links["priority_a"], links["priority_b"])
    order = np.argsort(priority)
    a, b = np.split(np.argsort(order)[nodes.indices], 2)
    root = np.arange(len(order))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    node_ids = nodes.dictionary.take(order)
    yield pa.record_batch(
        {
            "node": node_ids,
            "root": node_ids.take(root),
            "priority": priority[order][root],
        }
    )


def connected_components_from_links(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its `component`, identified by one of the component's nodes.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020), accelerated by merging connected
    nodes locally within each partition. Even a long path converges in a few iterations, and a hub's
    edges are spread across all partitions.
    """

    def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
        joined = df.join(roots.withColumnRenamed("node", column), column, "left")
        return joined.withColumn(column, F.coalesce("root", column)).drop("root")

    id_type = links.schema["a"].dataType.simpleString()
    remaining = materialize_with_stats(links.select("a", "b"))
    labels = (
        remaining.table.selectExpr("explode(array(a, b)) AS node")
        .distinct()
        .selectExpr("*", "node AS component")
    )
    for iteration in itertools.count():
        if not remaining.rows:
            return labels.select("node", "component")
        num_partitions = max(
            math.ceil(remaining.rows / links_per_task), 1 if iteration else 4
        )
        roots = materialize(
            remaining.table.repartition(num_partitions)
            .selectExpr(
                "a",
                "b",
                f"xxhash64(a, {iteration}) AS priority_a",
                f"xxhash64(b, {iteration}) AS priority_b",
            )
            .mapInArrow(
                _find_local_roots, f"node {id_type}, root {id_type}, priority bigint"
            )
            .groupBy("node")
            .agg(F.expr("min_by(root, priority) AS root"))
        )
        labels = replace_with_roots(labels, "component", roots)
        remaining = materialize_with_stats(
            replace_with_roots(
                replace_with_roots(remaining.table, "a", roots), "b", roots
            )
            .filter("a != b")
            .distinct()
        )


def connected_components(
    cells: DataFrame, pairs: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each `cell_id` with its connected `component` in the graph defined by `pairs`."""
    components = connected_components_from_links(
        pairs.selectExpr("cell_a AS a", "cell_b AS b"), links_per_task
    )
    labelled = cells.select("cell_id").join(
        components.withColumnRenamed("node", "cell_id"), "cell_id", "left"
    )
    return labelled.selectExpr("cell_id", "coalesce(component, cell_id) AS component")
