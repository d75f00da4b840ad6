"""Find each cell's files in a file listing and reconcile them with the expected cells."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cytobin.config import DEFAULTS, StudyDesign
from cytobin.functions import paths
from cytobin.functions.cell_ids import canonical_cell_id, make_cell_id, sample_prefix
from cytobin.functions.text import strip_suffix
from cytobin.operators.whitelist import keep_whitelisted
from cytobin.scaling.keys import flag_duplicates
from cytobin.scaling.lineage import materialize, materialize_with_stats


def _filter_preferred_files(
    files: DataFrame, group_key: str, is_preferred: Column
) -> DataFrame:
    """Keep each group's preferred files, falling back to its other files if none is preferred."""
    flagged = files.withColumn("preferred", is_preferred)
    per_group = flagged.groupBy(group_key).agg(
        F.expr("bool_or(preferred) AS preferred")
    )
    return flagged.join(
        materialize_with_stats(per_group).lookup(),
        [group_key, "preferred"],
        "left_semi",
    ).select(files.columns)


def _group_site_files_by_cell(listing: DataFrame) -> GroupedData:
    files = listing.filter(
        paths.has_suffix(
            "file_path", paths.COMPRESSED_SITE_SUFFIX, paths.PLAIN_SITE_SUFFIX
        )
    ).select("file_path", paths.parent_folder("file_path").alias("folder"))
    selected = _filter_preferred_files(
        files, "folder", paths.has_suffix("file_path", paths.COMPRESSED_SITE_SUFFIX)
    )
    return selected.groupBy(
        "folder", paths.site_file_cell_id("file_path").alias("cell_id")
    )


def catalog_site_files(listing: DataFrame) -> DataFrame:
    """Index flat folders of site files by `folder` and canonical `cell_id`.

    Uncompressed files are used only if the folder has no compressed ones. `files` > 1 indicates an id collision.
    """
    return _group_site_files_by_cell(listing).agg(
        F.expr("count(*) AS files"),
        F.expr("sort_array(collect_list(file_path)) AS file_paths"),
    )


def get_staged_site_files(
    listing: DataFrame, folder: str = DEFAULTS.staged_folder
) -> DataFrame:
    """Return the catalog of one folder, with each cell's `first_path` instead of all its paths."""
    files_by_cell = _group_site_files_by_cell(
        listing.filter(F.col("file_path").startswith(folder))
    )
    catalog = files_by_cell.agg(
        F.expr("count(*) AS files"), F.expr("min(file_path) AS first_path")
    )
    return catalog.filter(F.col("folder") == folder)


def _select_coverage_files(listing: DataFrame) -> DataFrame:
    is_flat = F.col("file_path").rlike(r"\A/*[^/]+/[^/]*\z")
    is_nested = paths.in_coverage_folder("file_path") & paths.has_suffix(
        "file_path", ".gz"
    )
    files = listing.filter(
        paths.has_suffix("file_path", *paths.COVERAGE_SUFFIXES) & (is_flat | is_nested)
    ).select(
        "file_path",
        paths.root_folder("file_path").alias("root"),
        F.when(is_flat, "flat").otherwise("nested").alias("layout"),
        F.when(is_flat, paths.coverage_file_stem("file_path"))
        .otherwise(paths.coverage_file_cell_id("file_path"))
        .alias("cell_id"),
    )
    return _filter_preferred_files(files, "root", F.expr("layout = 'flat'"))


def catalog_coverage_files(listing: DataFrame) -> DataFrame:
    """Catalog the coverage files directly under each root, falling back to those in per-sample folders."""
    return flag_duplicates(
        _select_coverage_files(listing), "root", "cell_id"
    ).selectExpr(
        "file_path",
        "root",
        "layout",
        "cell_id",
        "CASE WHEN cell_id IS NULL THEN 'no_sample' WHEN repeated THEN 'duplicate' ELSE 'ok' END AS status",
    )


def _find_raw_site_candidates(listing: DataFrame, site_folder: str) -> DataFrame:
    barcode = strip_suffix(paths.file_name("file_path"), paths.RAW_SITE_SUFFIX)
    return (
        listing.filter(F.col("file_path").endswith(paths.RAW_SITE_SUFFIX))
        .withColumn("root", paths.root_folder("file_path"))
        .filter("root IS NOT NULL")
        .withColumn("sample_id", paths.raw_site_file_sample("file_path", site_folder))
        .withColumn("cell_id", make_cell_id("sample_id", barcode))
    )


def find_raw_site_files(
    listing: DataFrame, site_folder: str = DEFAULTS.site_folder
) -> DataFrame:
    """Return the raw site files with their `root`, `sample_id` and `cell_id`. Supports streaming DataFrames."""
    return _find_raw_site_candidates(listing, site_folder).filter(
        "sample_id IS NOT NULL"
    )


def find_files_without_sample(
    listing: DataFrame, site_folder: str = DEFAULTS.site_folder
) -> DataFrame:
    """Return the site and coverage files that cannot be assigned to a cell because their path has no sample id."""
    sites = _find_raw_site_candidates(listing, site_folder).filter("sample_id IS NULL")
    coverage = _select_coverage_files(listing).filter("cell_id IS NULL")
    return sites.selectExpr("file_path", "root", "'sites' AS source").union(
        coverage.selectExpr("file_path", "root", "'coverage' AS source")
    )


def classify_files(
    listing: DataFrame, site_folder: str = DEFAULTS.site_folder
) -> DataFrame:
    """Add each file's `root`, `kind` and `cell_id`, and the first `problem` detectable from metadata alone.

    `kind` is `raw_site`, `site`, `coverage`, `index` or `other`. Files of kind `other` are not checked.
    `problem` is `hidden` (ignored by Spark's readers), `empty`, `no_sample` (no sample id in the path),
    `no_index` or `stale_index` (raw site files only), or `orphaned_index`.
    """
    path, kind = F.col("file_path"), F.col("kind")
    suffixes_by_kind = {
        "raw_site": [paths.RAW_SITE_SUFFIX],
        "site": [paths.COMPRESSED_SITE_SUFFIX, paths.PLAIN_SITE_SUFFIX],
        "coverage": paths.COVERAGE_SUFFIXES,
        "index": [paths.INDEX_SUFFIX],
    }
    barcode = strip_suffix(paths.file_name(path), paths.RAW_SITE_SUFFIX)
    cell_id = (
        F.when(
            kind == "raw_site",
            make_cell_id(paths.raw_site_file_sample(path, site_folder), barcode),
        )
        .when(kind == "site", paths.site_file_cell_id(path))
        .when(kind == "coverage", paths.coverage_file_cell_id(path))
    )
    problem = (
        F.when(kind == "other", None)
        .when(paths.is_hidden(path), "hidden")
        .when(F.expr("size_bytes = 0"), "empty")
        .when(
            kind == "index", F.expr("IF(partner_size IS NULL, 'orphaned_index', NULL)")
        )
        .when(F.expr("cell_id IS NULL"), "no_sample")
        .when(F.expr("kind = 'raw_site' AND coalesce(partner_size, 0) = 0"), "no_index")
        .when(F.expr("kind = 'raw_site' AND partner_time < modified_at"), "stale_index")
    )
    kind_cases = (
        F.when(paths.has_suffix(path, *suffixes), name)
        for name, suffixes in suffixes_by_kind.items()
    )
    # `partner` is the self-join key: the data file's path for an index, and the index path for any other file.
    index_path = F.concat(path, F.lit(paths.INDEX_SUFFIX))
    partner_path = F.when(
        kind == "index", strip_suffix(path, paths.INDEX_SUFFIX)
    ).otherwise(index_path)
    files = listing.select("file_path", "size_bytes", "modified_at")
    return (
        files.withColumn("kind", F.coalesce(*kind_cases, F.lit("other")))
        .withColumns({"cell_id": cell_id, "partner": partner_path})
        .join(files.toDF("partner", "partner_size", "partner_time"), "partner", "left")
        .select(
            *files.columns,
            paths.root_folder(path).alias("root"),
            "kind",
            "cell_id",
            problem.alias("problem"),
        )
    )


def select_cell_files(
    listing: DataFrame,
    whitelist: DataFrame | None,
    site_folder: str = DEFAULTS.site_folder,
) -> DataFrame:
    """Select the whitelisted cells' files under each root and assign each a `status`.

    A root uses its site files, and falls back to coverage files only if it has none: the two kinds
    are never mixed. A site file needs a non-empty index, and a cell may have only one file per root.
    """
    sites = find_raw_site_files(listing, site_folder).selectExpr(
        "file_path", "root", "'sites' AS source", "cell_id"
    )
    coverage = _select_coverage_files(listing).filter("cell_id IS NOT NULL")
    candidates = sites.union(
        coverage.selectExpr("file_path", "root", "'coverage' AS source", "cell_id")
    )
    selected = _filter_preferred_files(
        materialize(keep_whitelisted(candidates, whitelist)),
        "root",
        F.expr("source = 'sites'"),
    )
    indexed_files = (
        listing.filter(F.col("file_path").endswith(paths.INDEX_SUFFIX))
        .filter("size_bytes > 0")
        .select(
            strip_suffix("file_path", paths.INDEX_SUFFIX).alias("file_path"),
            F.expr("true AS indexed"),
        )
    )
    return (
        flag_duplicates(selected, "root", "cell_id")
        .join(indexed_files, "file_path", "left")
        .selectExpr(
            "file_path",
            "root",
            "source",
            "cell_id",
            """CASE WHEN source = 'sites' AND indexed IS NULL THEN 'no_index'
                    WHEN repeated THEN 'duplicate' ELSE 'staged' END AS status""",
        )
    )


def reconcile_roots(
    cell_files: DataFrame,
    whitelist: DataFrame | None,
    design: StudyDesign = StudyDesign(),
) -> DataFrame:
    """Check that each root's files map one-to-one to the whitelist and match the study design."""
    staged_sample = F.when(F.expr("status = 'staged'"), sample_prefix("cell_id")).alias(
        "sample_id"
    )
    per_cell = cell_files.groupBy("root", "source", "cell_id").agg(
        F.expr("count(*) AS files"),
        F.expr("IF(bool_or(status = 'staged'), 'staged', 'held') AS status"),
    )
    per_sample = per_cell.groupBy("root", "source", staged_sample).agg(
        F.expr("sum(files) AS files"), F.expr("count(*) AS cells")
    )
    per_root = per_sample.groupBy("root", "source").agg(
        F.expr("sum(files) AS files"),
        F.expr("sum(cells) AS cells"),
        F.expr("sum(IF(sample_id IS NULL, 0, cells)) AS staged_cells"),
        F.expr("count(sample_id) AS samples"),
        F.expr("count_if(sample_id LIKE 'IR%') AS ir_samples"),
        F.expr("count_if(sample_id LIKE 'NR%') AS nr_samples"),
    )
    expected_cell_count = (
        F.col("cells")
        if whitelist is None
        else whitelist.selectExpr("count(*)").scalar()
    )
    rules = ["files = cells", "cells = staged_cells", "unstaged_cells = 0"]
    rules += [
        f"{column} = {expected}" for column, expected in design.expectations().items()
    ]
    return per_root.withColumn(
        "unstaged_cells", expected_cell_count - F.col("staged_cells")
    ).withColumn("passed", F.expr(" AND ".join(rules)))


def match_cells_to_files(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match cells to one folder's catalog with a full outer join on the canonical id."""
    cell_counts = cells.groupBy(canonical_cell_id("cell_id").alias("match_id")).count()
    files = catalog.selectExpr(
        "cell_id AS match_id", "files", "IF(files = 1, first_path, NULL) AS file_path"
    )
    return cell_counts.join(files, "match_id", "full").selectExpr(
        "match_id",
        "coalesce(count, 0) AS selected_rows",
        "coalesce(files, 0) AS files",
        """CASE WHEN files IS NULL THEN 'missing' WHEN count IS NULL THEN 'extra'
                WHEN files > 1 THEN 'ambiguous' ELSE 'matched' END AS status""",
        "file_path",
    )
