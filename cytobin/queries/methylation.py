"""Queries on methylation counts: scoring, modelling, comparison and dimensionality reduction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytobin.config import DEFAULTS
from cytobin.operators import region_models, scores
from cytobin.operators.counts import count_regions
from cytobin.operators.reduction import truncated_svd
from cytobin.operators.regions import Regions, index_regions
from cytobin.plans.clustering import reduce_scores
from cytobin.queries.annotations import annotate_cells, label_cells
from cytobin.queries.counts import bin_counts
from cytobin.scaling.lineage import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
)
from cytobin.sources.study import Study


def _binary_matrix(counts: DataFrame) -> tuple[DataFrame, MaterializedTable]:
    """Return the hypomethylated (cell, bin) pairs and all covered cells, given materialized bin counts."""
    cells = materialize_with_stats(scores.cell_rates(counts))
    return (
        materialize(
            scores.binarize(scores.score_hypomethylation(counts, cells.lookup()))
        ),
        cells,
    )


def _selected_counts(study: Study) -> tuple[DataFrame, Regions]:
    regions = index_regions(study["retained_regions"])
    return count_regions(study["site_calls"], regions, study["selected_cells"]), regions


def hypo_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bins that are hypomethylated relative to their cell's average, with a score of at least 0.9."""
    counts = bin_counts(spark, data_dir).drop("end_pos")
    # Both sides of the join reuse the same shuffle, so the calls are scanned once.
    return scores.score_hypomethylation(counts, scores.cell_rates(counts))


def informative_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bins that are hypomethylated in more than 0.5% of cells."""
    counts = materialize(bin_counts(spark, data_dir))
    hypomethylated, cells = _binary_matrix(counts)
    cells_per_bin = counts.groupBy(scores.BIN_KEY).agg(
        F.expr("count(*) AS covered_cells")
    )
    return scores.select_bins(hypomethylated, cells.rows).join(
        cells_per_bin, scores.BIN_KEY
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply TF-IDF to the binary matrix of informative bins so high-coverage cells and common bins don't dominate."""
    hypomethylated, cells = _binary_matrix(materialize(bin_counts(spark, data_dir)))
    bins = materialize_with_stats(scores.select_bins(hypomethylated, cells.rows))
    return scores.weigh_tfidf(hypomethylated, bins, cells.rows).select(
        "cell_id", "chrom", "start_pos", "weight"
    )


def lsi_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's scores on the top 30 singular components of the TF-IDF matrix."""
    hypomethylated, cells = _binary_matrix(materialize(bin_counts(spark, data_dir)))
    return reduce_scores(hypomethylated, cells.rows).components.long()


def tiled_lsi_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `lsi_components` by joining matrix tiles, keeping the loadings distributed instead of on one machine."""
    hypomethylated, cells = _binary_matrix(materialize(bin_counts(spark, data_dir)))
    return reduce_scores(
        hypomethylated, cells.rows, DEFAULTS.override({"scores.loadings": "table"})
    ).components.long()


def marker_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 bins per cell type whose hypomethylation best distinguishes it from the other types."""
    hypomethylated, cells = _binary_matrix(materialize(bin_counts(spark, data_dir)))
    bins = materialize_with_stats(scores.select_bins(hypomethylated, cells.rows))
    return scores.rank_markers(
        hypomethylated, bins, label_cells(Study(spark, data_dir), cells.table)
    )


def region_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's mean methylation and beta-binomial dispersion across cells."""
    counts, _ = _selected_counts(Study(spark, data_dir))
    return region_models.estimate_dispersion(counts)


def count_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-likelihood of each cell's counts under the binomial and beta-binomial region models."""
    counts, _ = _selected_counts(Study(spark, data_dir))
    return region_models.compute_log_likelihoods(counts)


def region_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binomial and beta-binomial log-likelihoods per region, showing where dispersion improves the fit."""
    counts, _ = _selected_counts(Study(spark, data_dir))
    return region_models.compute_log_likelihoods(counts, by="feature_index")


def batch_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize region counts against their sample's methylation level."""
    counts, _ = _selected_counts(Study(spark, data_dir))
    return region_models.compute_batch_residuals(
        counts, annotate_cells(spark, data_dir)
    )


def batch_adjusted_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top 20 components of the batch residuals, a fast linear alternative to the trained latent space."""
    counts, regions = _selected_counts(Study(spark, data_dir))
    residuals = region_models.compute_batch_residuals(
        counts, annotate_cells(spark, data_dir)
    )
    entries = residuals.withColumnRenamed("residual", "value")
    return truncated_svd(entries, regions.count, DEFAULTS.model.latent_size).long()


def pseudobulk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate region counts by sample, condition and cell type."""
    study = Study(spark, data_dir)
    counts, _ = _selected_counts(study)
    return region_models.pool_counts(
        counts, label_cells(study, study["selected_cells"])
    )


def condition_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare IR with NR per region within each cell type, using samples as replicates."""
    return region_models.contrast_conditions(pseudobulk_counts(spark, data_dir))
