"""Partition cell vectors into zones around k-means centres so that nearby cells are co-located in a task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.scaling.arrays import (
    iter_row_chunks,
    broadcast_array,
    scoped_broadcast,
    sum_over_partitions,
    to_matrix,
)
from cytobin.scaling.lineage import MaterializedTable, materialize_with_stats

MAX_ZONES = 65_536
_CELLS_PER_ZONE = 2048


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each point."""
    return (points**2).sum(axis=1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between two sets of points with a single matrix product.

    Results are reduced by the maximum rounding error, a tiny fraction of the points' squared norms.
    They are therefore lower bounds that are safe for pruning, but close pairs must be recomputed exactly.
    """
    shrink_factor = 1 - 2 * (left.shape[1] + 2) * np.finfo(float).eps
    left_augmented = np.column_stack(
        [left, shrink_factor * squared_norms(left), np.ones(len(left))]
    )
    right_augmented = np.column_stack(
        [-2 * right, np.ones(len(right)), shrink_factor * squared_norms(right)]
    )
    return left_augmented @ right_augmented.T


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance between corresponding points in full precision."""
    return np.sqrt(((left - right) ** 2).sum(axis=-1))


def neighbor_radius(
    points: np.ndarray, members: np.ndarray, sq_dists: np.ndarray, k: int
) -> np.ndarray:
    """Return a radius around each point that contains k members other than itself, given approximate `sq_dists`."""
    if len(members) <= k:
        return np.full(len(points), np.inf)
    nearest = np.argpartition(sq_dists, k, axis=1)[:, : k + 1]
    return distances(points[:, None], members[nearest]).max(axis=1) * (1 + 1e-12)


def _nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    chunks = iter_row_chunks(len(points), len(centres))
    return np.concatenate(
        [squared_distances(points[rows], centres).argmin(axis=1) for rows in chunks]
    )


def _sort_spatially(centres: np.ndarray) -> np.ndarray:
    """Sort centres by recursive bisection along their principal axis, so that consecutive zones are close."""
    if len(centres) <= 2:
        return centres
    offsets = centres - centres.mean(axis=0)
    principal_axis = np.linalg.eigh(offsets.T @ offsets)[1][:, -1]
    halves = np.array_split(
        centres[np.argsort(offsets @ principal_axis, kind="stable")], 2
    )
    return np.vstack([_sort_spatially(half) for half in halves])


def _round_for_determinism(values: np.ndarray) -> np.ndarray:
    """Round off the least significant digits, which depend on Spark's summation order."""
    mantissa, exponent = np.frexp(values)
    return np.ldexp(mantissa.round(6), exponent)


@dataclass(frozen=True)
class CellSpace:
    """A `vectors` table of `cell_id` and `vector`, with its zone `centres`, `mean` and `covariance`."""

    vectors: MaterializedTable
    centres: Broadcast
    mean: np.ndarray
    covariance: np.ndarray

    def with_zones(self, cells: DataFrame) -> DataFrame:
        """Add a `zone` column with the index of the centre nearest to each row's vector."""
        centres = self.centres

        @F.arrow_udf("int")
        def assign_zone(vectors: pa.Array) -> pa.Array:
            return pa.array(
                _nearest_centre(to_matrix(vectors), centres.value), pa.int32()
            )

        return cells.withColumn("zone", assign_zone("vector"))


def index_space(cells: DataFrame, vector_col: str, seed: int = 0) -> CellSpace:
    """Index the finite, equal-length vectors in `vector_col` with one k-means iteration seeded by random cells."""
    spark = cells.sparkSession
    # Adding zero widens to double and makes -0.0 equal to 0.0 as a grouping key.
    vectors = materialize_with_stats(
        cells.selectExpr(
            "cell_id", f"transform({vector_col}, value -> value + 0D) AS vector"
        )
    )
    if not vectors.rows:
        return CellSpace(
            vectors,
            broadcast_array(spark, np.zeros((1, 1))),
            np.zeros(1),
            np.zeros((1, 1)),
        )

    n_zones = max(
        min(8, vectors.rows / 32),
        math.sqrt(vectors.rows) / 2,
        vectors.rows / _CELLS_PER_ZONE,
    )
    random_order = vectors.table.orderBy(F.xxhash64(F.lit(seed), "cell_id"), "cell_id")
    init_centres = np.unique(
        to_matrix(
            random_order.limit(min(math.ceil(n_zones), MAX_ZONES)).toArrow()["vector"]
        ),
        axis=0,
    )
    n_zones, n_dims = init_centres.shape

    with scoped_broadcast(spark, init_centres) as centres_broadcast:

        def sum_moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            totals = np.zeros((n_zones + n_dims, n_dims + 1))
            for batch in batches:
                points = to_matrix(batch["vector"])
                augmented = np.column_stack([points, np.ones(len(points))])
                np.add.at(
                    totals, _nearest_centre(points, centres_broadcast.value), augmented
                )
                totals[n_zones:] += points.T @ augmented
            return totals

        totals = sum_over_partitions(
            vectors.table.select("vector"),
            sum_moments,
            (n_zones + n_dims) * (n_dims + 1),
        )

    zone_moments, global_moments = np.split(
        totals.reshape(-1, n_dims + 1) / vectors.rows, [n_zones]
    )
    zone_moments = zone_moments[zone_moments[:, -1] > 0]
    mean = global_moments[:, -1]
    centres = _sort_spatially(
        _round_for_determinism(zone_moments[:, :-1] / zone_moments[:, -1:])
    )
    covariance = global_moments[:, :-1] - np.outer(mean, mean)
    return CellSpace(
        vectors,
        broadcast_array(spark, centres),
        _round_for_determinism(mean),
        _round_for_determinism(covariance),
    )
