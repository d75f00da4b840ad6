"""Distributed UMAP and t-SNE layouts, optimized block by block.

Attraction acts along edges, and each block receives its neighbours' positions at every state exchange.
Repulsion acts between all cells and is estimated by sampling: at each exchange, every cell also sends its
position to a few random blocks. No task holds the full layout of a large study. 2D points are represented
as complex numbers, which keeps the force formulas short.

A hub's edges are distributed across many blocks, so its position is fixed between exchanges. Each block
accumulates the force and stiffness of its share of the edges, and the hub then moves to their equilibrium.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.config import DEFAULTS
from cytobin.errors import DataQualityError
from cytobin.graph.blocks import NODE_COLUMNS, Block, BlockGraph
from cytobin.graph.space import CellSpace
from cytobin.scaling.keys import uniform_hash_sql
from cytobin.scaling.lineage import materialize, materialize_with_stats

EPOCHS = 250

_REPORTS_PER_CELL = 3
_EXCHANGES_PER_CHECKPOINT = 5
_MIN_STIFFNESS = 1e-6
_HUB_MAX_STEP = 8
_STRAIN_MEMORY = 0.8

_UMAP_RATE = 0.3
_UMAP_MAX_STEP = 4
_NEGATIVE_SAMPLES = 5

# Edges per chunk, sized so that the negative sampling computation fits in the CPU cache.
_CACHED_EDGES = 3000

_EARLY_EXAGGERATION = 4
_EARLY_SHARE = 0.25
_TSNE_MAX_STEP = 2
_NEAR_SAMPLES, _FAR_SAMPLES = 64, 16


class ActiveNodes:
    """The `rows` of a block that accumulate forces: its `own` cells and any `hubs`, both as indices into `rows`.

    The number of other cells that a block receives grows with the study. They only exert forces, so nothing is
    accumulated for them. `src` holds each edge's source as an index into `rows`.
    """

    def __init__(self, block: Block) -> None:
        self.rows = np.union1d(
            np.arange(block.own.start, block.own.stop), np.flatnonzero(block.hub)
        )
        self.own = slice(*np.searchsorted(self.rows, [block.own.start, block.own.stop]))
        self.hubs = np.flatnonzero(block.hub[self.rows])
        self.src = np.searchsorted(self.rows, block.src)

    def total(self, src: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum real or complex `values` by `src`, returning one total per entry in `rows`."""
        if np.iscomplexobj(values):
            return self.total(src, values.real) + 1j * self.total(src, values.imag)
        return np.bincount(src, values, len(self.rows))


@dataclass(frozen=True)
class LayoutRound:
    """A block's optimization state for one layout between two exchanges.

    `points` holds the positions of all cells the block received, and `sample` indexes those that form a uniform
    sample of the full layout. `progress` is the completed fraction of the optimization at each epoch, from 0 to 1.
    `strain` holds exponentially decayed sums of the force and stiffness on each hub.
    """

    block: Block
    movers: ActiveNodes
    weights: np.ndarray
    points: np.ndarray
    sample: np.ndarray
    progress: np.ndarray
    rng: np.random.Generator
    strain: np.ndarray

    def move(
        self,
        learning_rate: float,
        steps: np.ndarray,
        forces: np.ndarray,
        stiffness: np.ndarray,
    ) -> None:
        """Apply `steps`, scaled by `learning_rate`, to the block's own non-hub cells, and accumulate the hub forces."""
        self.points[self.block.own] += np.where(
            self.block.hub[self.block.own], 0, learning_rate * steps
        )
        forces = forces[self.movers.hubs]
        stiffness = stiffness[self.movers.hubs]
        # Double the stiffness to halve a hub's step, since its neighbours also move towards it.
        self.strain[:] = _STRAIN_MEMORY * self.strain + (
            learning_rate * forces.real,
            learning_rate * forces.imag,
            2 * stiffness,
        )


# An optimizer updates the block's own points in place.
Optimizer = Callable[[LayoutRound], None]


def _squared_norms(offsets: np.ndarray) -> np.ndarray:
    return offsets.real**2 + offsets.imag**2


def _clip_steps(steps: np.ndarray, max_norm: float) -> np.ndarray:
    return steps * max_norm / np.maximum(np.abs(steps), max_norm)


def fit_similarity_curve(min_dist: float, spread: float) -> tuple[float, float]:
    """Fit 1 / (1 + a * d^(2b)) to a curve that is 1 up to `min_dist` and then decays exponentially with scale `spread`."""
    distance = np.linspace(0, 3, 300)
    target = np.exp(-np.maximum(distance - min_dist / spread, 0))
    best_log_params, search_radius = np.zeros(2), 3.0
    for _ in range(16):
        grid = (
            best_log_params
            + search_radius * np.mgrid[-1:1:9j, -1:1:9j].reshape(2, -1).T
        )
        a, b = np.exp(grid).T[:, :, None]
        best_log_params = grid[
            ((1 / (1 + a * distance ** (2 * b)) - target) ** 2).sum(axis=1).argmin()
        ]
        search_radius /= 2
    a, b = np.exp(best_log_params)
    return float(a / spread ** (2 * b)), float(b)


def _repulsion(
    points: np.ndarray, negatives: np.ndarray, a: float, b: float
) -> np.ndarray:
    """Return the repulsive force on each point from its negative samples, stored consecutively in `negatives`."""
    offset = points.repeat(_NEGATIVE_SAMPLES) - negatives
    sq_dist = _squared_norms(offset) + 1e-3
    offset *= np.minimum(
        2 * b / (sq_dist * (1 + a * sq_dist**b)), _UMAP_MAX_STEP / np.sqrt(sq_dist)
    )
    # Adding whole columns pairwise is several times faster than summing such short rows.
    forces = list(offset.reshape(-1, _NEGATIVE_SAMPLES).T)
    while len(forces) > 1:
        forces = [reduce(np.add, pair) for pair in batched(forces, 2)]
    return forces[0]


def _run_umap_epochs(stint: LayoutRound, a: float, b: float) -> None:
    """Run stochastic gradient descent on UMAP's cross-entropy, with weighted edge sampling and negative sampling."""
    block = stint.block
    active_nodes = stint.movers
    points = stint.points
    rng = stint.rng
    for progress in stint.progress:
        sampled_edges = np.flatnonzero(
            rng.random(len(stint.weights), np.float32) < stint.weights
        )
        src = active_nodes.src.take(sampled_edges)
        sample_points = points.take(stint.sample)
        src_points = points.take(active_nodes.rows).take(src)
        offset = src_points - points.take(block.dst.take(sampled_edges))
        sq_dist = _squared_norms(offset) + 1e-12
        odds = a * sq_dist**b
        # Double the gradient, because the reverse edge also attracts this endpoint.
        attraction = 4 * b * odds / (sq_dist * (1 + odds))
        forces = -attraction * offset
        for start in range(0, len(src), _CACHED_EDGES):
            chunk = src_points[start : start + _CACHED_EDGES]
            negatives = sample_points.take(
                rng.integers(len(sample_points), size=len(chunk) * _NEGATIVE_SAMPLES)
            )
            forces[start : start + _CACHED_EDGES] += _repulsion(chunk, negatives, a, b)
        forces = active_nodes.total(src, forces)
        steps = _UMAP_RATE * _clip_steps(forces[active_nodes.own], _UMAP_MAX_STEP)
        stint.move(1 - progress, steps, forces, active_nodes.total(src, attraction))


def _run_tsne_epochs(stint: LayoutRound, cells: int) -> None:
    """Run gradient descent on t-SNE's KL divergence, dividing each cell's step by the stiffness of its edges.

    Repulsion is estimated by stratified sampling. One stratum is the block's cells and their neighbours,
    which are close and repel strongly; the other is the rest of the layout.
    """
    block = stint.block
    active_nodes = stint.movers
    points = stint.points
    sample = stint.sample
    rng = stint.rng
    own_rows = np.arange(block.own.start, block.own.stop)
    near_rows = np.union1d(own_rows, block.dst)
    strata = [
        (near_rows, len(near_rows), _NEAR_SAMPLES),
        (np.setdiff1d(sample, near_rows), cells - len(near_rows), _FAR_SAMPLES),
    ]
    paired_rows = rng.choice(sample, (len(sample), 128))
    kernel = (1 / (1 + _squared_norms(points[sample, None] - points[paired_rows])))[
        paired_rows != sample[:, None]
    ]
    normalizer = float(kernel.mean()) * (cells - 1) if len(kernel) else 1.0
    for progress in stint.progress:
        offset = points.take(block.src) - points.take(block.dst)
        attraction = (
            stint.weights
            * (_EARLY_EXAGGERATION if progress < _EARLY_SHARE else 1)
            / (1 + _squared_norms(offset))
        )
        forces = -active_nodes.total(active_nodes.src, offset * attraction)
        for rows, population, num_samples in strata:
            if len(rows):
                negatives = points.take(rows).take(
                    rng.integers(len(rows), size=(len(own_rows), num_samples))
                )
                offset = points[block.own, None] - negatives
                forces[active_nodes.own] += (
                    (offset * (1 + _squared_norms(offset)) ** -2).mean(axis=1)
                    * population
                    / normalizer
                )
        stiffness = active_nodes.total(active_nodes.src, attraction)
        steps = _clip_steps(
            (forces / (stiffness + _MIN_STIFFNESS))[active_nodes.own], _TSNE_MAX_STEP
        )
        stint.move(min(1, 2 * (1 - progress)), steps, forces, stiffness)


def _initial_position_sql(space: CellSpace, scale: float, seed: int) -> str:
    """Build the SQL for a cell's first two principal components, with jitter to separate identical vectors."""
    variances, axes = np.linalg.eigh(space.covariance)
    scale_factor = scale / math.sqrt(variances[-1]) if variances[-1] > 0 else 0
    projection = np.pad(axes[:, ::-1], [(0, 0), (0, 1)])[:, :2] * scale_factor
    coordinates = []
    for name, axis in zip("xy", projection.T):
        terms = [
            f"(vector[{i}] - ({mean}D)) * ({loading}D)"
            for i, (mean, loading) in enumerate(zip(space.mean, axis))
        ]
        coordinates.append(
            f"float({' + '.join(terms)} + {scale / 100}D * {uniform_hash_sql('cell_id', seed, name)})"
        )
    return f"array({', '.join(coordinates)})"


def _optimize_block(
    block: Block, optimize: Optimizer, exchange: int, exchanges: int, seed: int
) -> pa.Table:
    sample = np.flatnonzero((block.matrix("reported_to") == block.number).any(axis=1))
    if len(sample) < 2:
        sample = np.arange(len(block.nodes))
    epochs = math.ceil(EPOCHS / exchanges)
    progress = (exchange + np.arange(epochs) / epochs) / exchanges
    layouts = block.matrix("position").view(np.complex64).T.copy()
    active_nodes = ActiveNodes(block)
    strains = np.zeros((len(active_nodes.rows), len(layouts), 3))
    for layer, (points, weights) in enumerate(zip(layouts, block.weights.T.copy())):
        rng = np.random.default_rng([seed, exchange, block.number])
        strain = np.zeros((3, len(active_nodes.hubs)))
        optimize(
            LayoutRound(
                block, active_nodes, weights, points, sample, progress, rng, strain
            )
        )
        strains[active_nodes.hubs, layer] = strain.T
    position = np.ascontiguousarray(layouts.T[active_nodes.rows]).view(np.float32)
    return block.result(
        active_nodes.rows,
        position=position,
        strain=strains.reshape(len(active_nodes.rows), -1),
    )


def _update_hub_positions(state: DataFrame, layers: int) -> DataFrame:
    """Sum each hub's force and stiffness across blocks, and move it by force divided by stiffness."""
    coordinates = []
    for layer in range(layers):
        force_x, force_y, stiffness = (
            f"sum(IF(hub, strain[{3 * layer + i}], 0))" for i in range(3)
        )
        denominator = f"greatest({stiffness}, hypot({force_x}, {force_y}) / {_HUB_MAX_STEP}, {_MIN_STIFFNESS})"
        for axis, force in enumerate((force_x, force_y)):
            coordinates.append(
                f"float(max(position[{2 * layer + axis}]) + {force} / {denominator})"
            )
    position = F.expr(f"array({', '.join(coordinates)}) AS position")
    return state.groupBy("node", "strength", "hub").agg(
        F.expr("max(readers) AS readers"), position
    )


def _lay_out(
    space: CellSpace,
    graph: BlockGraph,
    optimize: Optimizer,
    scale: float,
    layers: int,
    exchanges: int,
    seed: int,
) -> DataFrame:
    position_sql = f"flatten(array_repeat({_initial_position_sql(space, scale, seed)}, {layers})) AS position"
    state = graph.nodes.table.selectExpr(*NODE_COLUMNS, position_sql)
    for exchange in range(exchanges):
        if exchange and exchange % _EXCHANGES_PER_CHECKPOINT == 0:
            state = materialize(state)
        random_exprs = (
            uniform_hash_sql("node", seed, f"report {exchange} {i}")
            for i in range(_REPORTS_PER_CELL)
        )
        random_blocks = F.expr(
            f"array({', '.join(f'int({expr} * {graph.blocks})' for expr in random_exprs)})"
        )
        state = graph.update(
            state.withColumn("reported_to", random_blocks),
            partial(
                _optimize_block,
                optimize=optimize,
                exchange=exchange,
                exchanges=exchanges,
                seed=seed,
            ),
            "position array<float>, strain array<double>",
            F.col("reported_to"),
        )
        state = (
            _update_hub_positions(state, layers)
            if graph.has_hubs
            else state.drop("strain")
        )
    layout = materialize_with_stats(
        graph.with_cell_ids(state.select("node", "position"))
        .selectExpr("*", f"explode(sequence(0, {layers - 1})) AS layer")
        .selectExpr(
            "cell_id",
            "layer",
            "double(position[2 * layer]) AS x",
            "double(position[2 * layer + 1]) AS y",
        ),
        finite="count_if(hypot(x, y) < double('inf'))",
    )
    if layout.totals["finite"] != graph.size * layers:
        raise DataQualityError(
            f"only {layout.totals['finite']} of {graph.size * layers} layout points are finite"
        )
    return layout.table


def umap(
    space: CellSpace,
    graph: BlockGraph,
    min_dist: float = DEFAULTS.layout.min_dist,
    spread: float = DEFAULTS.layout.spread,
    seed: int = 0,
    layers: int = 1,
    exchanges: int = DEFAULTS.layout.exchanges,
) -> DataFrame:
    """Compute a UMAP layout (`cell_id`, `umap1`, `umap2`) for each `layer` of a fuzzy graph, validated to be finite."""
    a, b = fit_similarity_curve(min_dist, spread)
    layout = _lay_out(
        space, graph, partial(_run_umap_epochs, a=a, b=b), 4.0, layers, exchanges, seed
    )
    return layout.withColumnsRenamed({"x": "umap1", "y": "umap2"})


def tsne(
    space: CellSpace,
    graph: BlockGraph,
    seed: int = 0,
    exchanges: int = DEFAULTS.layout.exchanges,
) -> DataFrame:
    """Compute a t-SNE layout (`cell_id`, `tsne1`, `tsne2`) from a perplexity-weighted graph, validated to be finite."""
    # A t-SNE layout's area grows with the cell count; initializing near that size avoids a slow expansion phase.
    scale = 0.3 * math.sqrt(graph.size)
    layout = _lay_out(
        space,
        graph,
        partial(_run_tsne_epochs, cells=graph.size),
        scale,
        1,
        exchanges,
        seed,
    )
    return layout.selectExpr("cell_id", "x AS tsne1", "y AS tsne2")
