"""Queries that aggregate site calls into bins, regions and the count matrix."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytobin.config import SHALLOW_QC
from cytobin.operators import cell_qc, counts
from cytobin.operators.matrix import densify
from cytobin.operators.regions import index_regions, tile_chromosomes
from cytobin.operators.vectors import explode_vectors
from cytobin.plans import count_matrix
from cytobin.plans.bin_dataset import build_bins
from cytobin.plans.deliveries import merge_delivery
from cytobin.plans.sample_counts import publish_counts
from cytobin.sources.folders import create_scratch_folder
from cytobin.sources.study import Study


def tile_genome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every chromosome into 5-kb bins."""
    return tile_chromosomes(Study(spark, data_dir)["chrom_sizes"])


def parse_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained features with validated coordinates and a matrix column index for each valid feature."""
    return index_regions(Study(spark, data_dir)["retained_regions"]).parsed


def region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate methylated and total CG counts per selected cell and retained region."""
    study = Study(spark, data_dir)
    regions = index_regions(study["retained_regions"])
    totals = counts.count_regions(study["site_calls"], regions, study["selected_cells"])
    totals_with_features = totals.join(regions.lookup(), "feature_index")
    return totals_with_features.select(
        "cell_id", "feature_index", "feature", "mc", "cov", "sites"
    )


def non_cg_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate region counts for all non-CG contexts combined (`CHN`) and for `CAC` alone."""
    study = Study(spark, data_dir)
    regions = index_regions(study["retained_regions"])
    return counts.count_regions_by_context(
        study["site_calls"], regions, study["selected_cells"], ["CHN", "CAC"]
    )


def bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate every sequenced cell's CG counts into genome-wide 5-kb bins."""
    study = Study(spark, data_dir)
    return counts.count_bins(study["site_calls"], study["chrom_sizes"])


def cell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the input calls, used calls and maximum counts per selected cell."""
    study = Study(spark, data_dir)
    regions = index_regions(study["retained_regions"])
    return counts.summarize_cells(study["site_calls"], regions, study["selected_cells"])


def check_site_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid calls per cell and rule, among the calls in scope for a CG count build."""
    study = Study(spark, data_dir)
    return counts.count_call_violations(
        study["site_calls"], index_regions(study["retained_regions"])
    )


def cell_qc_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sequenced cell's covered CG sites, methylation and QC status, using low-coverage thresholds."""
    return cell_qc.evaluate_cell_qc(Study(spark, data_dir)["site_calls"], SHALLOW_QC)


def approx_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct covered CG positions and cells, per sample and for the whole study."""
    return cell_qc.estimate_distinct_sites(Study(spark, data_dir)["site_calls"])


def approx_coverage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sample's quantiles of coverage per cell and bin, for choosing QC thresholds and integer widths."""
    study = Study(spark, data_dir)
    return cell_qc.compute_coverage_quantiles(study["site_calls"], study["chrom_sizes"])


def dense_count_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled `mc` and `cov` arrays per selected cell, for tools that need a dense matrix."""
    study = Study(spark, data_dir)
    axes = count_matrix.Axes.of(study)
    return densify(count_matrix.compute_layers(study, axes), axes.regions.count)


def scaled_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of both layers' sparse ML vectors, as raw counts and scaled by each region's maximum."""
    matrix = count_matrix.build_transient_matrix(Study(spark, data_dir))
    return explode_vectors(
        count_matrix.publish_vectors(matrix, create_scratch_folder(spark, "vectors"))
    )


def publish_sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write region counts partitioned by sample and read them back per `selection`: IR, NR and all other samples."""
    study = Study(spark, data_dir)
    selections = publish_counts(
        study, create_scratch_folder(spark, "counts")
    ).by_condition(study["sample_sheet"])
    selection_dfs = (
        df.select(F.lit(name).alias("selection"), "*")
        for name, df in selections.items()
    )
    return reduce(DataFrame.union, selection_dfs)


def build_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count matrix's shape, maximum counts and smallest sufficient integer width."""
    return count_matrix.summarize_build(
        Study(spark, data_dir), create_scratch_folder(spark, "summary")
    )


def _round_trip_manifest(spark: SparkSession, manifest: dict, schema: str) -> DataFrame:
    store = create_scratch_folder(spark, "manifest")
    count_matrix.guard_store(manifest, store)
    return spark.read.json(
        (store / "manifest.json").path, schema=schema, multiLine=True
    )


def input_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unchunked SHA-256 digests of a build's ordered cells and regions, as written to a new store."""
    manifest = count_matrix.build_plain_manifest(
        count_matrix.Axes.of(Study(spark, data_dir))
    )
    return _round_trip_manifest(spark, manifest, count_matrix.PLAIN_MANIFEST_SCHEMA)


def chunked_input_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input fingerprint used to validate a build's store: digests of chunk digests, computed in parallel."""
    manifest = count_matrix.build_manifest(count_matrix.Axes.of(Study(spark, data_dir)))
    return _round_trip_manifest(spark, manifest, count_matrix.MANIFEST_SCHEMA)


def build_count_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, verify and read back the annotated count matrix, with one sparse row per selected cell."""
    return count_matrix.build_matrix(
        Study(spark, data_dir), create_scratch_folder(spark, "matrix")
    )


def build_bin_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read back the dataset of counts and hypomethylation scores for whitelisted cells in all bins."""
    return build_bins(Study(spark, data_dir), create_scratch_folder(spark, "dataset"))


def merge_delivered_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a later delivery into the stored bin counts, inserting new cells and replacing redelivered ones."""
    return merge_delivery(
        Study(spark, data_dir), create_scratch_folder(spark, "deliveries")
    )
