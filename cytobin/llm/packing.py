"""Pack document pieces into training sequences with best-two-fit bin packing (Friesen and Langston, 1991)."""

import math
from array import array
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.llm.storage import materialize_table
from cytobin.scaling.keys import add_row_index

PIECES_PER_TASK = 2**14


def best_two_fit(lengths: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Yield bins as lists of indices into `lengths`. Pieces of equal length are packed in input order.

    Each bin is filled greedily with the longest piece that fits. Its shortest piece is then swapped for the
    best-fitting pair of unpacked pieces, if that leaves less free space.
    """
    if len(lengths) and not 0 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"piece lengths must be between 0 and {capacity}")
    unpacked = np.argsort(-lengths, kind="stable")[::-1].tolist()
    sizes = array("q", lengths[unpacked].tolist())
    while unpacked:
        packed, free_space = [], capacity
        while n_fitting := bisect_right(sizes, free_space):
            packed.append(unpacked.pop(n_fitting - 1))
            free_space -= (shortest := sizes.pop(n_fitting - 1))
        pair = (
            _best_pair(sizes, free_space + shortest)
            if free_space and len(packed) > 1
            else ()
        )
        if sum(sizes[index] for index in pair) > shortest:
            replaced = packed.pop()
            for index in pair:
                packed.append(unpacked.pop(index))
                sizes.pop(index)
            index = bisect_right(sizes, shortest)
            unpacked.insert(index, replaced)
            sizes.insert(index, shortest)
        yield packed


def _best_pair(sizes: array, capacity: int) -> tuple[int, ...]:
    """Return the indices, higher first, of the pair in ascending `sizes` with the largest sum that fits."""
    values = np.frombuffer(sizes, np.int64)
    smaller = np.arange(bisect_right(sizes, capacity // 2))
    larger = np.searchsorted(values, capacity - values[smaller], "right") - 1
    sums = np.where(larger > smaller, values[smaller] + values[larger], -1)
    if sums.max(initial=-1) < 0:
        return ()
    # Break ties with the most balanced pair, which saves the shortest pieces for filling later gaps.
    best = np.flatnonzero(sums == sums.max())[-1]
    return int(larger[best]), int(best)


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_task: int = PIECES_PER_TASK
) -> DataFrame:
    """Assign a `sequence_id` and a contiguous `offset` within it to rows with `doc_id`, `piece` and `length`.

    Pieces are ranked by length, then id, and distributed round-robin so that every task gets the same length
    distribution. Partitioning wastes about half a sequence per task. Every row is packed, including duplicates.
    Other columns are preserved, but existing `sequence_id` and `offset` columns are overwritten.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = materialize_table(
        pieces.selectExpr("struct(*) AS row", "monotonically_increasing_id() AS row_id")
    )
    keys = rows.selectExpr(
        "row_id", "coalesce(bigint(row.length), 0) AS length", "row.doc_id", "row.piece"
    )
    ranked = add_row_index(
        keys, [F.desc("length"), "doc_id", "piece", "row_id"], "rank"
    )
    n_tasks = max(1, math.ceil(ranked.rows / pieces_per_task))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        lengths = group["length"].to_numpy()
        ranks = group["rank"].to_numpy()
        sequence_id, offset = np.empty((2, len(group)), np.int64)
        for packed in best_two_fit(lengths, capacity):
            sequence_id[packed], offset[packed] = (
                ranks[packed[0]],
                np.cumsum(lengths[packed]) - lengths[packed],
            )
        return pa.table(
            {"row_id": group["row_id"], "sequence_id": sequence_id, "offset": offset}
        )

    partitioned = ranked.table.selectExpr(
        "row_id", "length", "rank", f"rank % {n_tasks} AS task"
    ).repartition(n_tasks, "task")
    assignments = partitioned.groupBy("task").applyInArrow(
        pack_group, "row_id bigint, sequence_id bigint, offset bigint"
    )
    return rows.join(assignments, "row_id").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `length`, concatenated `ids`, and pieces' `doc_ids` and `offsets`."""
    pieces = F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(F.expr("sum(length) AS length"), pieces)
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(pieces.ids, binary(''), (ids, more) -> concat(ids, more)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
