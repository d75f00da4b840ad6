"""Convert neighbour distances into symmetric edge weights for clustering and layouts."""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.scaling.arrays import to_list_array, to_matrix
from cytobin.scaling.lineage import materialize, materialize_with_stats

_NEGLIGIBLE_WEIGHT = 1e-9


def _calibrate_weights(
    distances: np.ndarray, spread_fn: Callable[[np.ndarray], np.ndarray], target: float
) -> np.ndarray:
    """Return exp(-distance / sigma), with each row's sigma found by bisection so that `spread_fn` equals `target`."""
    log_sigma = np.zeros((len(distances), 1))
    step = 256.0
    while step > 1e-15:
        above_target = spread_fn(distances / np.exp(log_sigma)) > target
        log_sigma += np.where(above_target, -step, step)[:, None]
        step /= 2
    return np.exp(-distances / np.exp(log_sigma))


def _membership_strengths(distances: np.ndarray, k: int) -> np.ndarray:
    nearest = np.where(distances > 0, distances, np.inf).min(axis=1, keepdims=True)
    shifted_distances = np.maximum(distances - nearest, 0)
    if distances.shape[1] <= math.log2(k):
        return (shifted_distances == 0).astype(float)
    return _calibrate_weights(
        shifted_distances, lambda scaled: np.exp(-scaled).sum(axis=1), math.log2(k)
    )


def _entropy(scaled: np.ndarray) -> np.ndarray:
    weights = np.exp(-scaled)
    return np.log(weights.sum(axis=1)) + (weights * scaled).sum(axis=1) / weights.sum(
        axis=1
    )


def _conditional_probabilities(distances: np.ndarray, perplexity: float) -> np.ndarray:
    capped_perplexity = min(perplexity, max(1, distances.shape[1] / 3))
    weights = _calibrate_weights(
        distances**2 - distances[:, :1] ** 2, _entropy, math.log(capped_perplexity)
    )
    return weights / weights.sum(axis=1, keepdims=True)


def _compute_pair_weights(
    neighbors: DataFrame, weight_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply `weight_fn` to each cell's k distances and return each pair's `stronger` and `weaker` directed weight."""

    @F.arrow_udf("array<double>")
    def compute_weights(distances: pa.Array) -> pa.Array:
        return to_list_array(weight_fn(to_matrix(distances)))

    return (
        neighbors.groupBy("src")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(neighbor_rank, dst, distance))) AS edges"
            )
        )
        .select("src", "edges.dst", compute_weights("edges.distance").alias("weight"))
        .selectExpr("src", "inline_outer(arrays_zip(dst, weight))")
        .groupBy(
            F.expr("least(src, dst) AS cell_a"), F.expr("greatest(src, dst) AS cell_b")
        )
        .agg(
            F.expr("max(weight) AS stronger"),
            F.expr("IF(count(*) = 2, min(weight), 0) AS weaker"),
            F.expr("count(*) = 2 AS mutual"),
        )
    )


def _fuzzy_union(a: str, b: str) -> str:
    """Return SQL for a + b - a * b, rearranged so that a weight of 1 stays exactly 1 in floating point."""
    return f"(greatest({a}, {b}) + least({a}, {b}) * (1 - greatest({a}, {b})))"


def fuzzy_pairs(neighbors: DataFrame, k: int) -> DataFrame:
    """Build the UMAP graph (McInnes, Healy and Melville, 2018) as `cell_a`, `cell_b`, `weight`, `mutual`.

    Each cell's nearest neighbour at a nonzero distance has weight 1, and its k weights sum to log2(k). The two
    directed weights of a pair are symmetrized by fuzzy union, which treats them as independent probabilities.
    """
    union_sql = _fuzzy_union("stronger", "weaker")
    return _compute_pair_weights(
        neighbors, lambda distances: _membership_strengths(distances, k)
    ).selectExpr(
        "cell_a",
        "cell_b",
        f"IF({union_sql} < {_NEGLIGIBLE_WEIGHT}, 0D, {union_sql}) AS weight",
        "mutual",
    )


def perplexity_pairs(neighbors: DataFrame, perplexity: float) -> DataFrame:
    """Compute the t-SNE input similarities (van der Maaten and Hinton, 2008), multiplied by the number of cells."""
    pairs = _compute_pair_weights(
        neighbors, lambda distances: _conditional_probabilities(distances, perplexity)
    )
    return pairs.selectExpr("cell_a", "cell_b", "(stronger + weaker) / 2 AS weight")


def parse_target_weights(weights: str | Sequence[float]) -> list[float]:
    """Parse comma- or space-separated target weights, requiring one or more distinct values in [0, 1]."""
    parsed = [
        float(weight)
        for weight in (
            weights.replace(",", " ").split() if isinstance(weights, str) else weights
        )
    ]
    if (
        not parsed
        or len(set(parsed)) < len(parsed)
        or not all(0 <= weight <= 1 for weight in parsed)
    ):
        raise ValueError(
            f"target weights must be one or more distinct numbers from 0 to 1, not {weights!r}"
        )
    return parsed


def _rescaled_fuzzy_union(
    weights: pa.Array, peak_a: pa.Array, peak_b: pa.Array
) -> pa.Array:
    """Normalize each edge weight by the maximum weight at each endpoint and return the fuzzy union of the two."""
    weight = to_matrix(weights)
    normalized = [
        weight / np.where(weight == 0, 1, to_matrix(peak)) for peak in (peak_a, peak_b)
    ]
    return to_list_array(
        np.maximum(*normalized)
        + np.minimum(*normalized) * (1 - np.maximum(*normalized))
    )


def reweight_pairs_by_label(
    pairs: DataFrame, cell_labels: DataFrame, target_weights: Sequence[float]
) -> DataFrame:
    """Downweight pairs with a mismatched or missing `label`; `weights` has one value per target weight.

    Each cell's strongest edge is then rescaled to 1 so that no cell becomes disconnected.
    """
    labels = materialize_with_stats(cell_labels.select("cell_id", "label"))
    for side in "ab":
        side_labels = labels.table.selectExpr(
            f"cell_id AS cell_{side}", f"label AS label_{side}"
        )
        pairs = pairs.join(labels.lookup(side_labels), f"cell_{side}", "left")
    mismatch_factors = [
        math.exp(-2.5 / (1 - weight)) if weight < 1 else 0.0
        for weight in parse_target_weights(target_weights)
    ]
    weight_cols = [f"layer_{i}" for i in range(len(mismatch_factors))]
    weight_exprs = (
        f"weight * CASE WHEN label_a = label_b THEN 1 WHEN label_a != label_b THEN {factor}D ELSE exp(-1) END"
        for factor in mismatch_factors
    )
    reweighted = materialize(
        pairs.selectExpr("cell_a", "cell_b", *weight_exprs).toDF(
            "cell_a", "cell_b", *weight_cols
        )
    )
    endpoints = reweighted.selectExpr(
        "explode(array(cell_a, cell_b)) AS cell_id", *weight_cols
    )
    max_weights = materialize_with_stats(
        endpoints.groupBy("cell_id").agg(
            F.array(*map(F.max, weight_cols)).alias("peak")
        )
    )
    for side in "ab":
        reweighted = reweighted.join(
            max_weights.lookup(max_weights.table.toDF(f"cell_{side}", f"peak_{side}")),
            f"cell_{side}",
        )
    # Use a UDF because the equivalent SQL expression is very long and slow. Marking it nondeterministic
    # prevents a downstream filter from evaluating it again.
    union_udf = F.arrow_udf(_rescaled_fuzzy_union, "array<double>").asNondeterministic()
    return reweighted.select(
        "cell_a",
        "cell_b",
        union_udf(F.array(*weight_cols), "peak_a", "peak_b").alias("weights"),
    )
