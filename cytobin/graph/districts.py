"""Exact k-nearest-neighbour search over districts: equal-sized partitions of cells in zone order, each stored as one value.

A cell's own district gives an upper bound on its search radius. Each pair of districts is then processed by a task
that reads both from shared storage, so query vectors are never replicated per zone. The task prunes zones outside a
query's radius and prefilters the rest in single precision. Exact distances are computed only for the remaining pairs.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.graph.space import (
    CellSpace,
    distances,
    neighbor_radius,
    squared_distances,
    squared_norms,
)
from cytobin.scaling.arrays import iter_row_chunks, get_task_count, to_matrix
from cytobin.scaling.keys import add_row_index
from cytobin.scaling.lineage import MaterializedTable, materialize
from cytobin.scaling.tiles import (
    serialize_table,
    join_partition_pairs,
    deserialize_table,
)

# Number of query cells whose candidates from all districts are ranked together.
_CELLS_PER_RANK_BATCH = 2048

# A task prunes its buffer to the top k once it holds more than this many pairs beyond k per query.
_SPARE_PAIRS = 2**21

# Prefiltering divides the default chunk size by this factor so that chunks fit in the CPU cache.
_CACHE_SHARE = 8

_RANKED_SCHEMA = "src {id}, neighbor_rank int, dst {id}, distance double"

# Query indices, reference indices and the distances between them.
_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _split_equal_runs(values: np.ndarray, max_len: int) -> list[slice]:
    """Split a sorted array into slices of equal values, each at most `max_len` long."""
    bounds = [*np.unique(values, return_index=True)[1], len(values)]
    return [
        slice(i, min(i + max_len, end))
        for start, end in pairwise(bounds)
        for i in range(start, end, max_len)
    ]


def _bounding_factors(
    left: np.ndarray, right: np.ndarray, side: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two matrices whose product is a tight upper (`side` 1) or lower (-1) bound on the squared distances.

    The error margin is a tiny fraction of the squared norms, so the points should be centred near the origin.
    """
    left_sq_norms = np.vecdot(left, left)
    right_sq_norms = np.vecdot(right, right)
    dim = left.shape[1]
    finfo = np.finfo(
        np.float32
        if 1e-20 < max(left_sq_norms.max(), right_sq_norms.max()) < 1e30
        else float
    )
    scale = 1 + side * 2 * (dim + 6) * float(finfo.eps)
    shift = side * dim * float(finfo.tiny)
    rows = np.ones((len(left), dim + 2), finfo.dtype)
    columns = np.ones((dim + 2, len(right)), finfo.dtype)
    rows[:, :dim], rows[:, dim] = left, scale * left_sq_norms + shift
    columns[:dim], columns[-1] = -2 * right.T, scale * right_sq_norms
    return rows, columns


def _local_search_radius(points: np.ndarray, members: np.ndarray, k: int) -> np.ndarray:
    """Return a radius per point that contains at least k + 1 members, using the nearest member of disjoint buckets."""
    if len(members) <= k:
        return np.full(len(points), np.inf)
    origin = np.median(points, axis=0)
    num_buckets = min(len(members), max(1024, 16 * k))
    rows, columns = _bounding_factors(points - origin, members - origin, 1)
    sq_radius = np.empty(len(points))
    for chunk in iter_row_chunks(len(points), _CACHE_SHARE * num_buckets):
        bucket_mins = rows[chunk] @ columns[:, :num_buckets]
        for start in range(num_buckets, len(members), num_buckets):
            mins_view = bucket_mins[:, : len(members) - start]
            np.minimum(
                mins_view,
                rows[chunk] @ columns[:, start : start + num_buckets],
                out=mins_view,
            )
        sq_radius[chunk] = np.partition(bucket_mins, k, axis=1)[:, k]
    return np.sqrt(sq_radius) * (1 + 1e-12)


def _pack_district(cells: pa.Table, k: int, tile_members: int) -> pa.Table:
    """Serialize a district's cells in zone order, adding a search `radius` and an `id_rank` for tie-breaking."""
    cells = cells.select(["place", "cell_id", "zone", "vector"]).sort_by("place")
    points = to_matrix(cells["vector"])
    radii = [
        _local_search_radius(points[tile], points, k)
        for tile in _split_equal_runs(cells["zone"].to_numpy(), tile_members)
    ]
    with_radius = cells.append_column("radius", pa.chunked_array(radii))
    return pa.table(
        {
            "cells": [
                serialize_table(
                    with_radius.append_column("id_rank", pc.rank(cells["cell_id"]))
                )
            ]
        }
    )


def _iter_tile_queries(
    queries: pa.Table, references: pa.Table, centres: np.ndarray, tile_members: int
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield the queries whose radius reaches each reference tile, measured along the line between their zone centres."""
    points = to_matrix(queries["vector"])
    members = to_matrix(references["vector"])
    ref_zones = references["zone"].to_numpy()
    query_zones, zone_idx = np.unique(queries["zone"].to_numpy(), return_inverse=True)
    radius = queries["radius"].to_numpy()
    sq_norms = squared_norms(points)
    query_centres = centres[query_zones]
    own_centre_sq_dist = squared_norms(points - query_centres[zone_idx])
    for tile in _split_equal_runs(ref_zones, tile_members):
        centre = centres[ref_zones[tile.start]]
        sq_dist_diff = (
            squared_distances(members[tile], query_centres)
            - squared_norms(members[tile] - centre)[:, None]
        )
        margin = 1e-9 * (
            squared_norms(members[tile])[:, None]
            + squared_norms(query_centres)
            + centre @ centre
        )
        tile_centre_sq_dist = (
            (1 - 1e-9) * sq_norms - 2 * (points @ centre) + centre @ centre
        )
        gap = (
            (sq_dist_diff - margin).min(axis=0)[zone_idx]
            + tile_centre_sq_dist
            - own_centre_sq_dist
        )
        centre_dist = distances(query_centres, centre)[zone_idx]
        if len(
            tile_queries := np.flatnonzero(
                gap <= 2 * np.where(centre_dist > 0, centre_dist, 1) * radius
            )
        ):
            yield tile_queries, tile


def _find_candidate_pairs(
    points: np.ndarray, radius: np.ndarray, members: np.ndarray, k: int
) -> Iterator[_Pairs]:
    """Yield candidate pairs that include each point's k + 1 nearest members within its radius, plus any ties."""
    origin = np.median(members, axis=0)
    rows, columns = _bounding_factors(points - origin, members - origin, -1)
    threshold = np.minimum(radius**2 * (1 + 1e-6), np.finfo(rows.dtype).max).astype(
        rows.dtype
    )[:, None]
    for chunk in iter_row_chunks(
        len(points), max(_CACHE_SHARE * len(members), k * members.shape[1])
    ):
        sq_dist = rows[chunk] @ columns
        in_radius = sq_dist <= threshold[chunk]
        flat_idx = np.flatnonzero(in_radius)
        # For points with too many candidates, compute a tighter radius from this tile.
        if len(
            overfull := np.flatnonzero(np.bincount(flat_idx // len(members)) > 3 * k)
        ):
            tighter_radius = neighbor_radius(
                points[chunk][overfull], members, sq_dist[overfull], k
            )
            in_radius[overfull] &= sq_dist[overfull] <= tighter_radius[:, None] ** 2
            flat_idx = np.flatnonzero(in_radius)
        point_idx, member_idx = np.divmod(
            flat_idx + chunk.start * len(members), len(members)
        )
        for pair_chunk in iter_row_chunks(
            len(flat_idx), _CACHE_SHARE**2 * members.shape[1]
        ):
            yield point_idx[pair_chunk], member_idx[pair_chunk], distances(
                points[point_idx[pair_chunk]], members[member_idx[pair_chunk]]
            )


def _offsets_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based offset within its run of equal values, given sorted non-negative integers."""
    counts = np.bincount(values)
    return np.arange(len(values)) - (np.cumsum(counts) - counts)[values]


def _top_k_pairs(candidates: list[_Pairs], id_rank: np.ndarray, k: int) -> _Pairs:
    """Return the k nearest candidates for each query, breaking ties by the smaller id."""
    query_idx, ref_idx, distance = map(np.concatenate, zip(*candidates))
    in_top_k = np.bincount(query_idx)[query_idx] <= k
    to_rank = np.flatnonzero(~in_top_k)
    sort_keys = pa.table(
        {
            "visitor": query_idx[to_rank],
            "distance": distance[to_rank],
            "id": id_rank[ref_idx[to_rank]],
        }
    )
    order = to_rank[
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        ).to_numpy()
    ]
    in_top_k[order] = _offsets_in_runs(query_idx[order]) < k
    return query_idx[in_top_k], ref_idx[in_top_k], distance[in_top_k]


def _search_district(
    queries: pa.Table,
    references: pa.Table,
    centres: np.ndarray,
    k: int,
    tile_members: int,
) -> Iterator[pa.RecordBatch]:
    """Find up to k reference cells within each query's radius, serialized as one row per ranking batch (`lot`)."""
    points = to_matrix(queries["vector"])
    members = to_matrix(references["vector"])
    radius = queries["radius"].to_numpy()
    query_global_idx = queries["place"].to_numpy()
    id_rank = references["id_rank"].to_numpy()
    ref_global_idx = references["place"].to_numpy()
    candidates, num_buffered = [], 0
    for tile_queries, tile in _iter_tile_queries(
        queries, references, centres, tile_members
    ):
        for point_idx, member_idx, distance in _find_candidate_pairs(
            points[tile_queries], radius[tile_queries], members[tile], k
        ):
            query_idx = tile_queries[point_idx].astype(np.int32)
            ref_idx = (member_idx + tile.start).astype(np.int32)
            not_self = query_global_idx[query_idx] != ref_global_idx[ref_idx]
            candidates.append(
                (query_idx[not_self], ref_idx[not_self], distance[not_self])
            )
            if (num_buffered := num_buffered + len(query_idx)) > k * len(
                points
            ) + _SPARE_PAIRS:
                candidates = [_top_k_pairs(candidates, id_rank, k)]
                num_buffered = len(candidates[0][0])
    if not candidates:
        return
    pairs = [np.concatenate(values) for values in zip(*candidates)]
    batch_ids = (query_global_idx // _CELLS_PER_RANK_BATCH).astype(np.int32)[pairs[0]]
    for batch_id in np.flatnonzero(np.bincount(batch_ids)):
        batch_rows = np.flatnonzero(batch_ids == batch_id)
        query_idx, ref_idx, distance = _top_k_pairs(
            [tuple(values[batch_rows] for values in pairs)], id_rank, k
        )
        first, last = query_idx.min(), query_idx.max()
        columns = {
            "seat": (query_global_idx[query_idx] % _CELLS_PER_RANK_BATCH).astype(
                np.int16
            ),
            "src": pa.DictionaryArray.from_arrays(
                query_idx - first, queries["cell_id"].chunk(0)[first : last + 1]
            ),
            "dst": references["cell_id"].take(ref_idx),
            "distance": distance,
        }
        yield pa.record_batch(
            {
                "lot": pa.array([batch_id], pa.int32()),
                "offers": [serialize_table(pa.table(columns))],
            }
        )


def _rank_query_batch(lot: pa.Table, k: int) -> pa.Table:
    parts = [deserialize_table(payload) for payload in lot["offers"]]
    id_type = parts[0]["dst"].type
    decoded_schema = pa.schema(
        {"seat": pa.int16(), "src": id_type, "dst": id_type, "distance": pa.float64()}
    )
    candidates = pa.concat_tables(
        part.cast(decoded_schema) for part in parts
    ).combine_chunks()
    order = pc.sort_indices(
        candidates, [(name, "ascending") for name in ("seat", "distance", "dst")]
    ).to_numpy()
    rank = _offsets_in_runs(candidates["seat"].to_numpy()[order]).astype(np.int32) + 1
    nearest = candidates.drop_columns("seat").take(order[rank <= k])
    return nearest.add_column(1, "neighbor_rank", pa.array(rank[rank <= k]))


def search_districts(
    space: CellSpace,
    members: MaterializedTable,
    k: int,
    tile_members: int,
    district_size: int,
) -> DataFrame:
    """Rank each member's k nearest neighbours, excluding itself. `members` needs `cell_id` (any type), `vector` and `zone`."""
    schema = _RANKED_SCHEMA.format(id=dict(members.table.dtypes)["cell_id"])
    spark = members.table.sparkSession
    centres = space.centres
    num_batches = math.ceil(members.rows / _CELLS_PER_RANK_BATCH)
    num_districts = max(
        2,
        min(spark.sparkContext.defaultParallelism, num_batches // 4),
        math.ceil(members.rows / district_size),
    )
    indexed_df = add_row_index(
        members.table, ["zone", F.expr("vector[0]"), "cell_id"], "place"
    ).table
    districts = materialize(
        indexed_df.withColumn(
            "district",
            F.expr(f"int(place DIV {max(1, math.ceil(members.rows / num_districts))})"),
        )
        .repartitionById(num_districts, "district")
        .groupBy("district")
        .applyInArrow(
            lambda cells: _pack_district(cells, k, tile_members), "cells binary"
        )
    )

    def search_district_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, references in zip(*batch.columns):
                yield from _search_district(
                    deserialize_table(queries),
                    deserialize_table(references),
                    centres.value,
                    k,
                    tile_members,
                )

    return (
        join_partition_pairs(districts.toDF("visitors"), districts.toDF("residents"))
        .mapInArrow(search_district_pairs, "lot int, offers binary")
        .repartitionById(get_task_count(spark, max(2, num_batches)), "lot")
        .groupBy("lot")
        .applyInArrow(lambda lot: _rank_query_batch(lot, k), schema)
    )
