"""Queries on a study's inputs: whitelists, file listings, raw files and the input audit."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cytobin.functions.cell_ids import canonical_cell_id, infer_sample_id
from cytobin.operators import catalogs, coverage_files, whitelist
from cytobin.operators.regions import index_regions
from cytobin.operators.site_files import judge_site_files
from cytobin.operators.tabulations import count_funnel
from cytobin.plans.annotations import load_annotator
from cytobin.plans.audit import audit_inputs, find_duplicate_keys
from cytobin.plans.coverage import convert_coverage
from cytobin.plans.ingest import ingest_sites
from cytobin.plans.staging import stage_inputs
from cytobin.plans.validation import check_study
from cytobin.plans.whitelist import build_whitelist, load_whitelist
from cytobin.sources.folders import create_scratch_folder
from cytobin.sources.study import Study


def canonical_cell_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw cell id in the cell tables with its canonical form and inferred sample."""
    study = Study(spark, data_dir)
    tables = (
        study[name].select("cell_id")
        for name in ("selected_cells", "cell_annotations", "cell_embeddings")
    )
    raw_ids = reduce(DataFrame.union, tables).toDF("raw_id").dropna().distinct()
    canonical_ids = raw_ids.withColumn("canonical_id", canonical_cell_id("raw_id"))
    return canonical_ids.withColumn("sample_id", infer_sample_id("canonical_id"))


def provenance_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each sample's upstream QC ran with exactly the configured thresholds."""
    study = Study(spark, data_dir)
    return whitelist.check_provenance(study["qc_headers"], study["qc_provenance"])


def qc_whitelist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that passed upstream QC in samples with matching provenance."""
    return build_whitelist(
        Study(spark, data_dir), create_scratch_folder(spark, "whitelist")
    )


def whitelist_by_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the whitelisted cells and their header lines per sample."""
    return whitelist.whitelist_summary(load_whitelist(Study(spark, data_dir)))


def whitelist_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rule violations that would fail a strict whitelist build, each with its directory or cell."""
    study = Study(spark, data_dir)
    lines = whitelist.judge_header_lines(study["qc_headers"], study["qc_provenance"])
    return whitelist.whitelist_violations(lines, study["qc_provenance"])


def site_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the site files in each flat folder by canonical cell id to expose id collisions."""
    return catalogs.catalog_site_files(Study(spark, data_dir)["file_listing"])


def coverage_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the coverage files under each data root with the cells they belong to."""
    return catalogs.catalog_coverage_files(Study(spark, data_dir)["file_listing"])


def stage_cell_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the input file for each whitelisted cell under every root and report whether it is usable."""
    return stage_inputs(Study(spark, data_dir), create_scratch_folder(spark, "staging"))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each root's staged files against the whitelist and the expected study design."""
    study = Study(spark, data_dir)
    whitelist = load_whitelist(study)
    return catalogs.reconcile_roots(
        catalogs.select_cell_files(study["file_listing"], whitelist), whitelist
    )


def cell_file_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match selected cells to staged files and classify each as matched, missing, extra or ambiguous."""
    study = Study(spark, data_dir)
    return catalogs.match_cells_to_files(
        study["selected_cells"], catalogs.get_staged_site_files(study["file_listing"])
    )


def coverage_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate coordinates within each coverage file, including non-adjacent duplicates."""
    return coverage_files.repeated_coordinates(Study(spark, data_dir)["coverage_lines"])


def check_coverage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coverage file's cell and line count, with the reason and line if conversion would reject it."""
    lines = Study(spark, data_dir)["coverage_lines"]
    return coverage_files.judge_coverage_files(
        coverage_files.name_coverage_files(lines), lines
    ).drop("checksum")


def convert_coverage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all coverage files that pass validation to site rows."""
    return convert_coverage(
        Study(spark, data_dir), create_scratch_folder(spark, "converted")
    )


def check_site_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a strict CG count build would accept each raw site file, and where it would fail."""
    study = Study(spark, data_dir)
    return judge_site_files(
        study["site_lines"], index_regions(study["retained_regions"])
    )


def ingest_site_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of raw site files into typed rows with canonical cell ids."""
    return ingest_sites(Study(spark, data_dir), create_scratch_folder(spark, "sites"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that violate a uniqueness constraint in any input."""
    return find_duplicate_keys(Study(spark, data_dir))


def input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row reporting whether cells, regions, files, annotations and samples are consistent."""
    return audit_inputs(Study(spark, data_dir), create_scratch_folder(spark, "audit"))


def validate_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations and up to ten examples for every rule on files, calls, regions, samples, cells and vectors."""
    return check_study(
        Study(spark, data_dir), create_scratch_folder(spark, "validation")
    )


def cell_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sample's cells at every stage: sequenced, passed QC, selected, annotated and retained."""
    study = Study(spark, data_dir)
    sequenced = catalogs.find_raw_site_files(study["file_listing"])
    return count_funnel(
        sequenced,
        load_whitelist(study),
        study["selected_cells"],
        load_annotator(study).annotations,
    )
