"""Sequencing quality control: per-cell QC status and per-sample coverage profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytobin.config import QcBounds
from cytobin.functions.calls import context_matches, is_valid_call
from cytobin.functions.cell_ids import canonical_cell_id, infer_sample_id
from cytobin.operators.counts import count_bins
from cytobin.scaling.keys import repartition_by_keys, with_derived_column
from cytobin.scaling.lineage import materialize_with_stats

TOTAL = "TOTAL"

# 2^14 HyperLogLog registers give a relative standard error of 0.8%.
_SKETCH_BITS = 14


def _is_qc_call() -> Column:
    return (
        context_matches("CGN")
        & is_valid_call()
        & F.expr("cov > 0 AND chrom IS NOT NULL")
    )


def mask_non_qc_calls(calls: DataFrame) -> DataFrame:
    """Set the position and counts to null for all but valid, covered CG calls.

    Masked rows are retained so that a cell with no usable calls still gets a QC status.
    """
    masked_columns = (
        f"IF(used, {column}, NULL) AS {column}"
        for column in ("chrom", "pos", "mc", "cov")
    )
    return calls.withColumn("used", _is_qc_call()).selectExpr(
        "cell_id", *masked_columns
    )


def assign_qc_status(totals: DataFrame, bounds: QcBounds) -> DataFrame:
    """Derive `meth_percent` and a QC `status` from each cell's `sites`, `mc` and `cov`."""
    rules = (
        ("too_few_sites", "sites <", bounds.min_sites),
        ("too_many_sites", "sites >", bounds.max_sites),
        ("low_methylation", "coalesce(meth_percent, 0) <", bounds.min_meth),
        ("high_methylation", "meth_percent >", bounds.max_meth),
    )
    violations = [
        F.when(F.expr(f"{check} {bound}"), status)
        for status, check, bound in rules
        if bound is not None
    ]
    metrics = totals.selectExpr("cell_id", "sites", "100D * mc / cov AS meth_percent")
    return metrics.withColumn("status", F.coalesce(*violations, F.lit("pass")))


def build_coverage_bitmaps(calls: DataFrame, call_count: int = 0) -> DataFrame:
    """Build a bitmap of `covered` positions and sum the counts per cell, `chrom` and 64-position block (`stretch`).

    This collapses the neighbouring sites of a read into one row, and bitmaps can be merged with bitwise OR.
    If `call_count` is given, the calls are repartitioned to bound the task size.
    """
    agg_exprs = (
        "bit_or(shiftleft(1L, int(pos % 64))) AS covered",
        "sum(mc) AS mc",
        "sum(cov) AS cov",
    )
    masked = mask_non_qc_calls(calls).withColumn("stretch", F.expr("pos DIV 64"))
    keys = ("cell_id", "chrom", "stretch")
    return (
        repartition_by_keys(masked, call_count, *keys)
        .groupBy(*keys)
        .agg(*map(F.expr, agg_exprs))
    )


def evaluate_qc_from_bitmaps(bitmaps: DataFrame, bounds: QcBounds) -> DataFrame:
    """Assign each cell a QC status from the output of `build_coverage_bitmaps`."""
    agg_exprs = (
        "coalesce(sum(bit_count(covered)), 0) AS sites",
        "sum(mc) AS mc",
        "sum(cov) AS cov",
    )
    return assign_qc_status(
        bitmaps.groupBy("cell_id").agg(*map(F.expr, agg_exprs)), bounds
    )


def evaluate_cell_qc(calls: DataFrame, bounds: QcBounds = QcBounds()) -> DataFrame:
    """Assign each cell a QC status from its number of distinct covered CG positions and its methylation level."""
    return evaluate_qc_from_bitmaps(build_coverage_bitmaps(calls), bounds)


def _cell_sample_id() -> Column:
    return infer_sample_id(canonical_cell_id("cell_id"))


def estimate_distinct_sites(calls: DataFrame) -> DataFrame:
    """Estimate distinct CG positions and cells per sample, and merge the HyperLogLog sketches for a total row."""
    # Select the distinct cell ids first (a single-column scan) to avoid parsing an id for every call.
    cells = materialize_with_stats(calls.select("cell_id").distinct())
    sketches = (
        with_derived_column(
            calls.filter(_is_qc_call()),
            cells,
            "cell_id",
            "sample_id",
            _cell_sample_id(),
        )
        .groupBy("sample_id")
        .agg(
            F.expr("count(*) AS calls"),
            F.expr(f"hll_sketch_agg(xxhash64(chrom, pos), {_SKETCH_BITS}) AS sites"),
            F.expr(f"hll_sketch_agg(xxhash64(cell_id), {_SKETCH_BITS}) AS cells"),
        )
    )
    total = sketches.selectExpr(
        f"'{TOTAL}'",
        "coalesce(sum(calls), 0)",
        "hll_union_agg(sites, true)",
        "hll_union_agg(cells, true)",
    )
    return sketches.union(total).selectExpr(
        "sample_id",
        "calls",
        "hll_sketch_estimate(sites) AS distinct_sites",
        "hll_sketch_estimate(cells) AS distinct_cells",
    )


def compute_coverage_quantiles(calls: DataFrame, chrom_sizes: DataFrame) -> DataFrame:
    """Compute each sample's nearest-rank percentiles of `cov` per cell and bin, in a single scan of the calls.

    Coverage has low cardinality, so an exact histogram is as small as a quantile sketch.
    """
    per_cell = count_bins(calls, chrom_sizes).groupBy("cell_id", "cov").count()
    histogram = per_cell.groupBy(_cell_sample_id().alias("sample_id"), "cov").agg(
        F.expr("sum(count) AS count")
    )
    cumulative = histogram.selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY sample_id) AS entries",
        "sum(count) OVER (PARTITION BY sample_id ORDER BY cov) AS up_to",
    )
    percentiles = (
        F.expr(f"min(cov) FILTER (WHERE 100 * up_to >= {pct} * entries) AS p{pct}")
        for pct in (50, 90, 99)
    )
    return cumulative.groupBy("sample_id", "entries").agg(
        *percentiles, F.expr("max(cov) AS max_cov")
    )
