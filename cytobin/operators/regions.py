"""Genomic bins and retained regions. Intervals are 0-based and half-open."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytobin.config import DEFAULTS
from cytobin.errors import raise_if_any
from cytobin.functions.text import quoted_col
from cytobin.scaling.keys import flag_duplicates, add_row_index
from cytobin.scaling.lineage import MaterializedTable
from cytobin.sources.delimited import require_columns

# Accepted names for the coordinate columns, in order of preference.
CHROM_COLUMNS = ("chrom", "chr", "chromosome", "chrom5k_chrom", "chrom5k_chromosome")
START_COLUMNS = ("start_pos", "start", "chrom5k_start")
END_COLUMNS = ("end_pos", "end", "chrom5k_end")

# Patterns for parsing coordinates from feature names: `chr1:0-5000` first, then `chr1-0-5000` or `chr1_0_5000`.
NAME_PATTERNS = (
    r"\A(chr[^:]+):([0-9]{1,18})-([0-9]{1,18})\z",
    r"\A(chr[^\n]+?)[_-]([0-9]{1,18})[_-]([0-9]{1,18})\z",
)


def tile_chromosomes(
    chrom_sizes: DataFrame, bin_size: int = DEFAULTS.counts.bin_size
) -> DataFrame:
    """Split each chromosome into fixed-size bins indexed from 0; the last bin may be shorter."""
    return (
        chrom_sizes.filter("chrom_size >= 1")
        .selectExpr(
            "*", f"explode(sequence(0L, (chrom_size - 1) DIV {bin_size})) AS bin"
        )
        .selectExpr(
            "chrom",
            "bin",
            f"bin * {bin_size} AS start_pos",
            f"least((bin + 1) * {bin_size}, chrom_size) AS end_pos",
        )
    )


@dataclass(frozen=True)
class Regions:
    """Retained features with their coordinates, a validation `status`, and a `feature_index` if valid."""

    measured: MaterializedTable
    bin_size: int

    @property
    def parsed(self) -> DataFrame:
        """All features, with a null `feature_index` for invalid ones."""
        return self.measured.table.withColumn(
            "feature_index", F.expr("IF(status = 'ok', feature_index, NULL)")
        )

    @property
    def valid(self) -> DataFrame:
        """The valid features, which form the matrix columns."""
        columns = ["feature_index", "feature", "chrom", "start_pos", "end_pos"]
        return self.measured.table.filter("status = 'ok'").select(columns)

    @property
    def rejected(self) -> DataFrame:
        """The invalid features, with the rejection reason in `status`."""
        return self.measured.table.filter("status != 'ok'").select(
            "feature_no", "feature", "status"
        )

    @property
    def count(self) -> int:
        """The number of matrix columns."""
        return self.measured.totals["valid"]

    def lookup(self) -> DataFrame:
        """Return the valid features as a lookup table for joins."""
        return self.measured.lookup(self.valid)

    def chromosomes(self) -> DataFrame:
        """Return a lookup table of the distinct `chrom` values with a valid feature, flagged `has_regions`."""
        return self.measured.lookup(
            self.valid.selectExpr("chrom", "true AS has_regions").distinct()
        )


def _coordinate_column(
    features: DataFrame, candidates: tuple[str, ...], dtype: str
) -> Column:
    by_lower_name = {column.lower(): column for column in features.columns}
    matched_column = next(
        (by_lower_name[name] for name in candidates if name in by_lower_name), None
    )
    return (
        F.lit(None) if matched_column is None else quoted_col(matched_column)
    ).try_cast(dtype)


def _with_coordinates(features: DataFrame) -> DataFrame:
    def extract_from_name(group: int) -> str:
        matches = (
            f"nullif(regexp_extract(feature, r'{pattern}', {group}), '')"
            for pattern in NAME_PATTERNS
        )
        return f"coalesce({', '.join(matches)})"

    has_coordinates = (
        "chrom IS NOT NULL AND start_pos IS NOT NULL AND end_pos IS NOT NULL"
    )
    return features.select(
        "feature_no",
        "feature",
        _coordinate_column(features, CHROM_COLUMNS, "string").alias("chrom"),
        _coordinate_column(features, START_COLUMNS, "bigint").alias("start_pos"),
        _coordinate_column(features, END_COLUMNS, "bigint").alias("end_pos"),
    ).selectExpr(
        "feature_no",
        "feature",
        f"IF({has_coordinates}, chrom, {extract_from_name(1)}) AS chrom",
        f"IF({has_coordinates}, start_pos, bigint({extract_from_name(2)})) AS start_pos",
        f"IF({has_coordinates}, end_pos, bigint({extract_from_name(3)})) AS end_pos",
    )


def index_regions(
    features: DataFrame, bin_size: int = DEFAULTS.counts.bin_size, strict: bool = False
) -> Regions:
    """Parse and validate feature coordinates, and index the valid features in `feature_no` order.

    Coordinates come from the columns if all three are non-null, otherwise from the feature name. A
    valid region starts on a bin boundary, fits in that bin and is unique within it, so calls can be
    matched to regions with an equi-join. In `strict` mode, any invalid feature raises an error.
    """
    require_columns(features, "the region table", "feature_no", "feature")
    validated = _with_coordinates(features).selectExpr(
        "*",
        f"""CASE WHEN chrom IS NULL THEN 'unparseable'
                 WHEN start_pos < 0 OR end_pos <= start_pos THEN 'bad_interval'
                 WHEN start_pos % {bin_size} != 0 THEN 'unaligned'
                 WHEN end_pos - start_pos > {bin_size} THEN 'too_wide' END AS fault""",
    )
    with_status = flag_duplicates(
        validated, "chrom", "start_pos", among="fault IS NULL"
    ).selectExpr(
        "feature_no",
        "feature",
        "chrom",
        "start_pos",
        "end_pos",
        "coalesce(fault, IF(repeated, 'duplicate', 'ok')) AS status",
    )
    valid_first_order = [F.expr("status != 'ok'"), "feature_no"]
    indexed = add_row_index(
        with_status, valid_first_order, "feature_index", valid="count_if(status = 'ok')"
    )
    regions = Regions(indexed, bin_size)
    if strict:
        raise_if_any(regions.rejected, "invalid retained regions")
    return regions
