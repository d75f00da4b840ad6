"""Column expressions that parse the data root, file type and cell id from a file path."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from cytobin.functions.cell_ids import (
    SAMPLE_DIR_PATTERN,
    canonical_cell_id,
    make_cell_id,
)
from cytobin.functions.text import any_of_pattern, extract_or_null, strip_suffix

# File suffixes and folder names used in a sequencing delivery.
RAW_SITE_SUFFIX = "_allc.gz"
INDEX_SUFFIX = ".tbi"
COMPRESSED_SITE_SUFFIX = ".allc.tsv.gz"
PLAIN_SITE_SUFFIX = ".allc.tsv"
SITE_SUFFIXES = (COMPRESSED_SITE_SUFFIX, PLAIN_SITE_SUFFIX, ".tsv.gz", ".tsv")
COVERAGE_SUFFIXES = (".cov.gz", ".cov")
COVERAGE_FOLDER = "cov_dedup_probability"


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last `/`."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Return the part of the path before the last `/`, or an empty string if there is no `/`."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def root_folder(path: Column | str) -> Column:
    """Return the name of the path's top-level folder, or null if it has none."""
    return extract_or_null(path, r"\A/*([^/]+)/")


def has_suffix(path: Column | str, *suffixes: str) -> Column:
    """Check whether the path ends with any of the suffixes (case-sensitive)."""
    return F.rlike(path, F.lit(rf"{any_of_pattern(suffixes)}\z"))


def is_hidden(path: Column | str) -> Column:
    """Check whether Spark's readers skip the file: a path segment starts with `.`, or with `_` and has no `=`."""
    return F.rlike(path, F.lit(r"(?:\A|/)(?:\.|_[^=/]*(?:/|\z))"))


def site_file_cell_id(path: Column | str) -> Column:
    """Derive the canonical cell id from a site file's name."""
    stem = F.regexp_replace(
        file_name(path), rf"(?:{any_of_pattern(SITE_SUFFIXES)}|\.[^.]*)\z", ""
    )
    return canonical_cell_id(stem)


def raw_site_file_sample(path: Column | str, site_folder: str) -> Column:
    """Extract the sample from the outermost `<run>_<sample>_Met/<site_folder>/` in the path; null if absent."""
    return extract_or_null(
        path, rf"(?:\A|/){SAMPLE_DIR_PATTERN}/{re.escape(site_folder)}/"
    )


def in_coverage_folder(path: Column | str) -> Column:
    """Check whether the file is directly inside a per-sample coverage folder."""
    return F.rlike(path, F.lit(rf"(?:\A|/){COVERAGE_FOLDER}/[^/]*\z"))


def coverage_file_stem(path: Column | str) -> Column:
    """Return a coverage file's name without its suffix."""
    return strip_suffix(file_name(path), *COVERAGE_SUFFIXES)


def coverage_file_cell_id(path: Column | str) -> Column:
    """Derive the cell id from a coverage file's stem, prefixed with the sample in the per-sample layout.

    Returns null if the file is in a per-sample coverage folder whose parent is not a sample directory.
    """
    stem = coverage_file_stem(path)
    sample_id = extract_or_null(
        path, rf"(?:\A|/){SAMPLE_DIR_PATTERN}/{COVERAGE_FOLDER}/[^/]*\z"
    )
    return F.when(in_coverage_folder(path), make_cell_id(sample_id, stem)).otherwise(
        stem
    )
