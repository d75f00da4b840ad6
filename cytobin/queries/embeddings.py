"""Queries on stored embeddings: validation, exports, neighbour graphs and batch correction metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytobin.config import DEFAULTS
from cytobin.graph import quality
from cytobin.graph.affinities import (
    fuzzy_pairs,
    reweight_pairs_by_label,
    parse_target_weights,
)
from cytobin.graph.neighbors import approximate_neighbors, exact_neighbors
from cytobin.graph.silhouette import ANCHORS_PER_GROUP, silhouettes
from cytobin.graph.space import index_space
from cytobin.operators.embeddings import (
    STORED_VECTOR_LENGTHS,
    validate_vectors,
    decompose_variance,
    filter_usable_cells,
)
from cytobin.operators.labels import with_labels
from cytobin.operators.plots import rasterize
from cytobin.operators.reduction import compare_components
from cytobin.plans.annotations import load_annotator
from cytobin.plans.figures import colour_embedding, export_embedding, plot_embedding
from cytobin.plans.reports import edges_before_and_after, silhouette_members
from cytobin.queries.annotations import label_cells
from cytobin.sources.folders import create_scratch_folder
from cytobin.sources.study import Study

log = logging.getLogger(__name__)

_NUM_NEIGHBORS = DEFAULTS.layout.neighbors


def load_embedded_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored cells whose uncorrected and batch-corrected vectors are both valid."""
    return filter_usable_cells(Study(spark, data_dir)["cell_embeddings"])


def _load_labelled_cells(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    cells = load_embedded_cells(spark, data_dir)
    return cells, label_cells(Study(spark, data_dir), cells)


def check_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored cell's vectors have the expected length and only finite values."""
    validated = validate_vectors(Study(spark, data_dir)["cell_embeddings"])
    return validated.select("cell_id", "latent_status", "uncorrected_status", "usable")


def export_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a wide table of coordinates, current annotations and latent values to gzip TSV and read it back."""
    return export_embedding(
        Study(spark, data_dir),
        create_scratch_folder(spark, "coordinates"),
        vectors=STORED_VECTOR_LENGTHS,
    )


def original_embedding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncorrected layout, coloured by current cell type, sample and condition."""
    return plot_embedding(
        Study(spark, data_dir), create_scratch_folder(spark, "figures")
    )


def embedding_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rasterize the uncorrected layout to a fixed pixel grid so that a cohort of any size can be plotted."""
    return rasterize(colour_embedding(Study(spark, data_dir)))


def significant_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the significant leading uncorrected components by comparing consecutive components' distributions."""
    return compare_components(load_embedded_cells(spark, data_dir), "uncorrected")


def knn_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cell's exact 15 nearest neighbours in the latent space."""
    return exact_neighbors(
        index_space(load_embedded_cells(spark, data_dir), "latent"), _NUM_NEIGHBORS
    )


def approx_knn_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 15 approximate nearest neighbours per cell and report recall, for cohorts too large for exact search."""
    neighbors = approximate_neighbors(
        index_space(load_embedded_cells(spark, data_dir), "latent"), _NUM_NEIGHBORS
    )
    with create_scratch_folder(spark, "neighbors").publish() as result:
        result.write_json(
            "summary.json",
            {"estimated_recall": neighbors.recall, "zones_per_cell": neighbors.probes},
        )
    log.info("the estimated recall is %.3f; see %s", neighbors.recall, result.path)
    return neighbors.edges


def fuzzy_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the symmetric weighted graph of the latent space, used for clustering and layouts."""
    return fuzzy_pairs(knn_graph(spark, data_dir), _NUM_NEIGHBORS)


def label_guided_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downweight fuzzy graph edges between different or unknown cell types, for each of four target weights."""
    study = Study(spark, data_dir)
    target_weights = parse_target_weights(DEFAULTS.layout.target_weights)
    reweighted = reweight_pairs_by_label(
        fuzzy_graph(spark, data_dir),
        label_cells(study, study["cell_embeddings"]),
        target_weights,
    )
    exploded_weights = F.explode(
        F.map_from_arrays(F.lit(target_weights), "weights")
    ).alias("target_weight", "weight")
    return reweighted.select("cell_a", "cell_b", exploded_weights).select(
        "target_weight", "cell_a", "cell_b", "weight"
    )


def modularity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latent graph's modularity by cell type, by sample and by condition."""
    _, labelled = _load_labelled_cells(spark, data_dir)
    cells = labelled.withColumn("cell_type", F.col("label"))
    return quality.score_modularity(
        fuzzy_graph(spark, data_dir), cells, ["cell_type", "sample_id", "condition"]
    )


def sample_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sample mixing in each cell type's neighbourhoods, before and after correction."""
    cells, labelled = _load_labelled_cells(spark, data_dir)
    return quality.measure_sample_mixing(edges_before_and_after(cells), labelled)


def label_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the cell-type purity of neighbourhoods, before and after correction."""
    cells, labelled = _load_labelled_cells(spark, data_dir)
    return quality.measure_label_purity(edges_before_and_after(cells), labelled)


def neighbor_preservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between each cell's neighbours before and after batch correction."""
    cells = load_embedded_cells(spark, data_dir)
    return quality.measure_preservation(edges_before_and_after(cells), cells)


def condition_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each cell type's variance by condition and sample, before and after correction."""
    cells = load_embedded_cells(spark, data_dir).select(
        "cell_id", *STORED_VECTOR_LENGTHS
    )
    return decompose_variance(
        with_labels(load_annotator(Study(spark, data_dir)).annotate(cells)),
        STORED_VECTOR_LENGTHS,
    )


def silhouette_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact sample and cell-type silhouette scores, before and after correction."""
    return silhouettes(silhouette_members(*_load_labelled_cells(spark, data_dir)))


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `silhouette_scores` in linear time, for cohorts too large for the exact computation."""
    return silhouettes(
        silhouette_members(*_load_labelled_cells(spark, data_dir)), ANCHORS_PER_GROUP
    )
