"""Find k nearest neighbours with a zone-partitioned kNN join (after Lu et al., 2012), avoiding a cross join.

Each query cell first finds k neighbours in its own zone, which gives an upper bound on the distance to its
true neighbours. It then probes only the zones that intersect that radius: the distance to a member of another
zone is at least the distance to the hyperplane bisecting the two centres, plus the margin between that
hyperplane and the zone's members. A task returns at most k rows per query.

Approximate search replicates each query to the few zones it probes. Exact search needs too many probes for
that, so it runs them inside the tasks of `districts`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cytobin.graph.districts import search_districts
from cytobin.graph.space import (
    CellSpace,
    distances,
    neighbor_radius,
    squared_distances,
    squared_norms,
)
from cytobin.scaling.arrays import (
    iter_row_chunks,
    broadcast_array,
    get_task_count,
    to_matrix,
)
from cytobin.scaling.keys import uniform_hash_sql
from cytobin.scaling.lineage import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
)

# A zone with more members or queries than these limits is split into several tiles by salting.
TILE_MEMBERS = 8192
TILE_QUERIES = 65_536

# A zone's margin is computed against this many nearest zones and defaults to 0 for the rest.
_MEASURED_SIDES = 64

_RECALL_SAMPLE_CELLS = 1000
_PLAN_SCHEMA = "cell_id string, vector array<double>, radius double, zones array<int>"
_CANDIDATE_SCHEMA = "src string, dst string, distance double, probe int"


def _compute_zone_margins(tile: pa.Table, centres: np.ndarray) -> pa.Table:
    """Compute the tile's minimum gap in squared distance between each nearby centre and the members' own centre."""
    members = to_matrix(tile["vector"])
    zone = tile["zone"][0].as_py()
    nearby_zones = np.append(
        zone, np.argsort(distances(centres, centres[zone]))[:_MEASURED_SIDES]
    )
    sq_dists = squared_distances(members, centres[nearby_zones])
    centre_sq_norms = squared_norms(centres[nearby_zones])
    tolerance = 1e-9 * (
        squared_norms(members)[:, None] + centre_sq_norms + centre_sq_norms[0]
    )
    margins = np.maximum((sq_dists - sq_dists[:, :1] - tolerance).min(axis=0), 0)
    return pa.table(
        {
            "side": nearby_zones,
            "zone": np.full(len(nearby_zones), zone),
            "clearance": margins,
        }
    )


def _plan_probes(
    tile: pa.Table,
    centres: np.ndarray,
    zone_margins: np.ndarray,
    k: int,
    probes: int | None,
) -> Iterator[pa.Table]:
    """Yield the search radius and the zones to probe, nearest first, for each query cell in a tile."""
    members = to_matrix(tile["vector"])
    own_zone = tile["zone"][0].as_py()
    query_indices = np.flatnonzero(tile["searches"].to_numpy())
    centre_dists = distances(centres, centres[own_zone])
    centre_sq_norms = squared_norms(centres)
    _, zones, known_margins = zone_margins[
        :, slice(*np.searchsorted(zone_margins[0], [own_zone, own_zone + 1]))
    ]
    margins = np.bincount(zones.astype(int), known_margins, len(centres))
    for rows in iter_row_chunks(
        len(query_indices), max(len(members), len(centres), k * members.shape[1])
    ):
        points = members[query_indices[rows]]
        radius = neighbor_radius(points, members, squared_distances(points, members), k)
        is_bounded = np.isfinite(radius)[:, None]
        sq_dists = squared_distances(points, centres)
        tolerance = 1e-9 * (
            squared_norms(points)[:, None] + centre_sq_norms + centre_sq_norms[own_zone]
        )
        threshold = (
            2 * centre_dists * np.where(is_bounded, radius[:, None], 0)
            + tolerance
            - margins
        )
        order = np.argsort(
            np.where(np.arange(len(centres)) == own_zone, -np.inf, sq_dists), axis=1
        )
        probe_mask = np.take_along_axis(
            sq_dists - sq_dists[:, [own_zone]] <= threshold, order, axis=1
        )
        probe_mask[:, probes or len(centres) :] = False
        probe_mask |= ~is_bounded
        offsets = np.append(0, probe_mask.sum(axis=1).cumsum()).astype(np.int32)
        zones = pa.ListArray.from_arrays(offsets, order[probe_mask].astype(np.int32))
        queries = tile.select(["cell_id", "vector"]).take(query_indices[rows])
        yield queries.append_column("radius", pa.array(radius)).append_column(
            "zones", zones
        )


def _search_tile(queries: pa.Table, members: pa.Table, k: int) -> Iterator[pa.Table]:
    """Yield each query's k nearest members within its radius, breaking ties by the smaller id."""
    if not (len(queries) and len(members)):
        return
    members = members.sort_by("cell_id")
    query_vectors = to_matrix(queries["vector"])
    member_vectors = to_matrix(members["vector"])
    radius = queries["radius"].to_numpy()
    self_idx = (
        pc.index_in(queries["cell_id"], value_set=members["cell_id"])
        .fill_null(-1)
        .to_numpy()
    )
    for rows in iter_row_chunks(
        len(query_vectors), max(len(member_vectors), k * member_vectors.shape[1])
    ):
        sq_dists = squared_distances(query_vectors[rows], member_vectors)
        in_radius = sq_dists <= radius[rows, None] ** 2
        # For queries with many candidates, compute a tighter radius from this tile's members.
        loose_rows = np.flatnonzero(np.count_nonzero(in_radius, axis=1) > 3 * k)
        tighter_radius = neighbor_radius(
            query_vectors[rows][loose_rows], member_vectors, sq_dists[loose_rows], k
        )
        in_radius[loose_rows] &= sq_dists[loose_rows] <= tighter_radius[:, None] ** 2
        query_idx, member_idx = np.divmod(
            np.flatnonzero(in_radius), len(member_vectors)
        )
        not_self = member_idx != self_idx[rows][query_idx]
        query_idx = query_idx[not_self] + rows.start
        member_idx = member_idx[not_self]
        distance = distances(query_vectors[query_idx], member_vectors[member_idx])
        order = np.lexsort((member_idx, distance, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        yield pa.table(
            {
                "src": queries["cell_id"].take(query_idx[top_k]),
                "dst": members["cell_id"].take(member_idx[top_k]),
                "distance": distance[top_k],
                "probe": queries["probe"].take(query_idx[top_k]),
            }
        )


def _concat_tables(tables: Iterator[pa.Table]) -> pa.Table:
    return pa.concat_tables(list(tables) or [pa.table({})])


@dataclass(frozen=True)
class _Search:
    """A kNN search over `members`: the cells, limited to k + 1 duplicates of each vector."""

    space: CellSpace
    members: MaterializedTable
    k: int
    tile_members: int
    tile_visitors: int

    @classmethod
    def prepare(
        cls, space: CellSpace, k: int, tile_members: int, tile_visitors: int
    ) -> "_Search":
        # Spark applies this limit before the shuffle, so it tolerates skew such as a third of cells sharing a vector.
        row_number = F.row_number().over(
            Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("cell_id")
        )
        members = space.vectors.table.withColumn("copy_no", row_number).filter(
            f"copy_no <= {k + 1}"
        )
        return cls(
            space,
            materialize_with_stats(space.with_zones(members)),
            k,
            tile_members,
            tile_visitors,
        )

    def _with_pieces(
        self, df: DataFrame, sizing_df: DataFrame, max_rows: int
    ) -> DataFrame:
        if self.members.rows <= max_rows:
            return df.withColumn("pieces", F.lit(1))
        salt_counts = sizing_df.groupBy("zone").agg(
            F.expr(f"int(ceil(count(*) / {max_rows})) AS pieces")
        )
        # Safe to broadcast: there are at most `MAX_ZONES` rows.
        return df.drop("pieces").join(F.broadcast(salt_counts), "zone")

    def _tiles(self, df: DataFrame, *key_cols: str) -> GroupedData:
        estimated_tiles = (
            len(self.space.centres.value) + self.members.rows // self.tile_members
        )
        return df.repartition(
            get_task_count(df.sparkSession, estimated_tiles), *key_cols
        ).groupBy(*key_cols)

    @property
    def _residents(self) -> DataFrame:
        with_salt_counts = self._with_pieces(
            self.members.table, self.members.table, self.tile_members
        )
        return with_salt_counts.withColumn(
            "part", F.expr("pmod(hash(cell_id, 'part'), pieces)")
        )

    @cached_property
    def _clearances(self) -> Broadcast:
        """Zone margins as array rows `side`, `zone` and `clearance`, sorted by side; `MAX_ZONES` bounds their size."""
        centres = self.space.centres
        schema = "side bigint, zone bigint, clearance double"
        tiles = self._tiles(
            self._residents.select("zone", "part", "vector"), "zone", "part"
        )
        tile_margins = tiles.applyInArrow(
            lambda tile: _compute_zone_margins(tile, centres.value), schema
        )
        margins = (
            tile_margins.groupBy("side", "zone")
            .min("clearance")
            .toArrow()
            .sort_by("side")
        )
        return broadcast_array(
            self.members.table.sparkSession,
            np.array([col.to_numpy() for col in margins.columns]),
        )

    def run(self, query_filter: str = "true", probes: int | None = None) -> DataFrame:
        """Rank the neighbours of the members that match `query_filter`, probing up to `probes` zones."""
        k = self.k
        centres = self.space.centres
        members = self.members.table
        all_salts = F.expr("explode(sequence(0, pieces - 1))")
        salted_members = self._residents
        margins = self._clearances
        plans = self._tiles(
            salted_members.withColumn("searches", F.expr(query_filter)), "zone", "part"
        ).applyInArrow(
            lambda tile: _concat_tables(
                _plan_probes(tile, centres.value, margins.value, k, probes)
            ),
            _PLAN_SCHEMA,
        )
        if self.members.rows > self.tile_visitors:
            plans = materialize(plans)
        zone_probes = plans.selectExpr(
            "cell_id", "vector", "radius", "posexplode(zones) AS (probe, zone)"
        )
        queries = self._with_pieces(zone_probes, members, self.tile_members).withColumn(
            "part", all_salts
        )
        queries = self._with_pieces(
            queries, zone_probes, self.tile_visitors
        ).withColumn("shift", F.expr("pmod(hash(cell_id, 'shift'), pieces)"))
        salted_members = self._with_pieces(
            salted_members, zone_probes, self.tile_visitors
        ).withColumn("shift", all_salts)
        tile_key = ("zone", "part", "shift")
        candidates = (
            self._tiles(queries, *tile_key)
            .cogroup(self._tiles(salted_members, *tile_key))
            .applyInArrow(
                lambda left, right: _concat_tables(_search_tile(left, right, k)),
                _CANDIDATE_SCHEMA,
            )
        )
        rank = F.row_number().over(Window.partitionBy("src").orderBy("distance", "dst"))
        return candidates.withColumn("neighbor_rank", rank).filter(
            f"neighbor_rank <= {k}"
        )

    def complete(self, ranked: DataFrame) -> DataFrame:
        """Add edges for the cells dropped as excess duplicates, whose neighbours are the first k duplicates."""
        edges = ranked.select("src", "neighbor_rank", "dst", "distance")
        if self.members.rows == self.space.vectors.rows:
            return edges
        ids_by_vector = self.members.table.groupBy("vector").agg(
            F.expr("sort_array(collect_list(cell_id)) AS copies")
        )
        duplicates = self.space.vectors.table.join(
            ids_by_vector.filter(f"size(copies) > {self.k}"), "vector"
        )
        return edges.union(
            duplicates.filter(f"cell_id > get(copies, {self.k})")
            .selectExpr(
                "cell_id", f"posexplode(slice(copies, 1, {self.k})) AS (place, dst)"
            )
            .selectExpr("cell_id", "place + 1", "dst", "0D")
        )


def exact_neighbors(
    space: CellSpace,
    k: int,
    tile_members: int = TILE_MEMBERS,
    tile_visitors: int = TILE_QUERIES,
) -> DataFrame:
    """Return each cell's k nearest other cells as `src`, `neighbor_rank`, `dst` and Euclidean `distance`.

    Ties are broken by the smaller `dst`. Cells with equal vectors are neighbours at distance 0.
    """
    search = _Search.prepare(space, k, tile_members, tile_visitors)
    return search.complete(
        search_districts(space, search.members, k, tile_members, tile_visitors)
    )


class ApproximateNeighbors(NamedTuple):
    """Neighbour `edges`, the limit on zones probed per cell, and the estimated recall."""

    edges: DataFrame
    probes: int
    recall: float


def approximate_neighbors(
    space: CellSpace, k: int, recall: float = 0.95, seed: int = 0
) -> ApproximateNeighbors:
    """Approximate `exact_neighbors` by probing only the few zones nearest to each cell.

    An exact search on a random sample of about a thousand cells determines how many probes reach the
    target `recall`. Cells in a zone too small to supply k neighbours fall back to exact search.
    """
    search = _Search.prepare(space, k, TILE_MEMBERS, TILE_QUERIES)
    sample_filter = f"{uniform_hash_sql('cell_id', seed, 'audit')} * {search.members.rows} < {_RECALL_SAMPLE_CELLS}"
    hit_counts = dict(search.run(sample_filter).groupBy("probe").count().collect()) or {
        0: 1
    }
    recalls = np.cumsum(
        [hit_counts.get(probe, 0) for probe in range(max(hit_counts) + 1)]
    ) / sum(hit_counts.values())
    probes = min(int(np.searchsorted(recalls, recall)) + 1, len(recalls))
    return ApproximateNeighbors(
        search.complete(search.run(probes=probes)), probes, float(recalls[probes - 1])
    )
