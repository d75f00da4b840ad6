"""Parse and normalize cell ids. The canonical form is `<sample>__<barcode>`, such as `IR12__ACGT`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cytobin.config import SAMPLE_IN_CELL_ID_PATTERN, SAMPLE_NAME_PATTERN, UNKNOWN
from cytobin.functions.text import extract_or_null, trim_whitespace

# Matches a sample directory, `<run>_<sample>_Met`; group 1 captures the sample.
SAMPLE_DIR_PATTERN = f"[0-9]+_({SAMPLE_NAME_PATTERN})_Met"


def canonical_cell_id(
    raw_id: Column | str, sample_pattern: str = SAMPLE_NAME_PATTERN
) -> Column:
    """Normalize ids such as `IR12_AC`, `IR12-AC` and `7_IR12_Met__AC` to `IR12__AC`.

    Ids from other studies are unchanged, except that the first delimiter becomes `_` if it is `-`.
    """
    id_pattern = rf"\A(?:[0-9]+_)?({sample_pattern})(?:_Met)?(?:__|_|-)([^\n]+)\z"
    normalized = F.regexp_replace(trim_whitespace(raw_id), id_pattern, "$1__$2")
    return F.regexp_replace(normalized, r"\A([^-_]+)-", "$1_")


def infer_sample_id(
    canonical_id: Column | str, pattern: str = SAMPLE_IN_CELL_ID_PATTERN
) -> Column:
    """Extract the sample from a canonical id (group 1 of `pattern`), defaulting to `Unknown`."""
    return F.coalesce(
        extract_or_null(canonical_id, rf"\A(?:{pattern})"), F.lit(UNKNOWN)
    )


def make_cell_id(sample_id: Column | str, barcode: Column | str) -> Column:
    """Concatenate a sample id and a barcode into a cell id; null if either is null."""
    return F.concat(sample_id, F.lit("__"), barcode)


def sample_prefix(cell_id: Column | str) -> Column:
    """Return the part of a cell id before the first `__`."""
    return F.substring_index(cell_id, "__", 1)


def sample_from_dir(sample_dir: Column | str) -> Column:
    """Extract the sample from a directory named `<run>_<sample>_Met`; null for any other name."""
    return extract_or_null(sample_dir, rf"\A{SAMPLE_DIR_PATTERN}\z")


def barcode_from_raw(raw_cell: Column | str, sample_dir: Column | str) -> Column:
    """Extract the barcode from a QC header line; null if the result is empty.

    Strips any leading path, file extensions, and directory or sample prefix.
    """
    basename = F.substring_index(raw_cell, "/", -1)
    stem = F.regexp_replace(basename, r"(?:\.allc\.gz)?(?:\.cov)?(?:\.cov\.gz)?\z", "")
    # Prepend the directory so that backreferences can match this row's directory and sample prefixes.
    pattern = rf"(?s)\A({SAMPLE_DIR_PATTERN})/(?:\1__)?(?:\1_)?(?:\2__)?(?:\2_)?(.*)"
    return F.nullif(
        F.regexp_extract(F.concat_ws("/", sample_dir, stem), pattern, 3), F.lit("")
    )
