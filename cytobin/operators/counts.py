"""Aggregate site calls into bins and regions. This step reads the bulk of a study's data.

Each aggregation scans the calls once, assigns bins using arithmetic and an equi-join with a small
lookup table, and partially aggregates before the shuffle. The shuffle key includes the bin to avoid
skew, so even a cell with a third of all calls is distributed across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.config import DEFAULTS
from cytobin.errors import raise_if_any
from cytobin.functions.calls import (
    bin_start,
    first_failed_call_rule,
    context_matches,
    is_valid_call,
)
from cytobin.functions.cell_ids import canonical_cell_id
from cytobin.operators.regions import Regions

_DEFAULT_CONTEXT = DEFAULTS.counts.context


def select_canonical_ids(cells: DataFrame) -> DataFrame:
    """Select `cell_id` in the canonical form used by site calls, without deduplicating."""
    return cells.select(canonical_cell_id("cell_id").alias("cell_id"))


def assign_to_regions(
    calls: DataFrame, regions: Regions, how: str = "inner"
) -> DataFrame:
    """Add the `feature_index` and `feature` of the region that contains each call."""
    bins = regions.lookup().withColumnRenamed("chrom", "region_chrom")
    in_region = F.expr("chrom = region_chrom AND pos <= end_pos") & (
        bin_start(regions.bin_size) == F.col("start_pos")
    )
    return calls.join(bins, in_region, how).drop("region_chrom", "start_pos", "end_pos")


def sum_by_region(calls: DataFrame, regions: Regions, *extra_keys: str) -> DataFrame:
    """Sum the valid calls per cell and region, including those with zero coverage. Supports streaming DataFrames."""
    return (
        assign_to_regions(calls.filter(is_valid_call()), regions)
        .groupBy(*extra_keys, "cell_id", "feature_index")
        .agg(
            F.expr("sum(mc) AS mc"),
            F.expr("sum(cov) AS cov"),
            F.expr("count(*) AS sites"),
        )
    )


def _filter_covered(region_counts: DataFrame, cells: DataFrame | None) -> DataFrame:
    covered = region_counts.filter("cov > 0")
    if cells is None:
        return covered
    # Catalyst pushes this join down to the scan when the cell list is small enough to broadcast.
    # A larger list is joined after aggregation, where each cell has at most one row per region.
    return covered.join(select_canonical_ids(cells), "cell_id", "left_semi").select(
        region_counts.columns
    )


def count_regions(
    calls: DataFrame,
    regions: Regions,
    cells: DataFrame | None = None,
    context: str = _DEFAULT_CONTEXT,
) -> DataFrame:
    """Build the sparse count matrix: `mc`, `cov` and `sites` per `cell_id` and covered `feature_index`."""
    return _filter_covered(
        sum_by_region(calls.filter(context_matches(context)), regions), cells
    )


def count_regions_by_context(
    calls: DataFrame, regions: Regions, cells: DataFrame | None, contexts: Sequence[str]
) -> DataFrame:
    """Count several `requested` contexts in one scan. A call is counted under every context it matches."""
    matching_contexts = F.array(
        *(F.when(context_matches(context), context) for context in contexts)
    )
    tagged_calls = calls.withColumn("requested", F.explode(matching_contexts)).filter(
        "requested IS NOT NULL"
    )
    return _filter_covered(sum_by_region(tagged_calls, regions, "requested"), cells)


def count_bins(
    calls: DataFrame,
    chrom_sizes: DataFrame,
    context: str = _DEFAULT_CONTEXT,
    bin_size: int = DEFAULTS.counts.bin_size,
) -> DataFrame:
    """Sum `mc` and `cov` per cell and covered bin across the genome, without building a table of bins."""
    return (
        calls.filter(context_matches(context) & is_valid_call())
        .filter("cov > 0")
        .join(chrom_sizes, "chrom")
        .filter("pos <= chrom_size")
        .groupBy("cell_id", "chrom", bin_start(bin_size).alias("start_pos"))
        .agg(
            F.expr("max(chrom_size) AS chrom_size"),
            F.expr("sum(mc) AS mc"),
            F.expr("sum(cov) AS cov"),
        )
        .selectExpr(
            "cell_id",
            "chrom",
            "start_pos",
            f"least(start_pos + {bin_size}, chrom_size) AS end_pos",
            "mc",
            "cov",
        )
    )


def aggregate_calls_by_region(
    calls: DataFrame, regions: Regions, context: str = _DEFAULT_CONTEXT
) -> DataFrame:
    """Sum calls per cell and region, and count the excluded calls in the same scan.

    A cell's excluded calls are grouped under a null `feature_index`, where `suspect`
    counts those that match the context but have invalid values.
    """
    is_valid = is_valid_call().eqNullSafe(True)
    derived_columns = {
        "feature_index": F.when(
            context_matches(context) & is_valid, F.col("feature_index")
        ),
        "suspect": context_matches(context) & ~is_valid,
    }
    return (
        assign_to_regions(calls, regions, "left")
        .withColumns(derived_columns)
        .groupBy("cell_id", "feature_index")
        .agg(
            F.expr("sum(IF(feature_index IS NULL, 0, mc)) AS mc"),
            F.expr("sum(IF(feature_index IS NULL, 0, cov)) AS cov"),
            F.expr("count(*) AS sites"),
            F.expr("count_if(suspect) AS suspect"),
        )
    )


def summarize_cells(
    calls: DataFrame,
    regions: Regions,
    cells: DataFrame,
    context: str = _DEFAULT_CONTEXT,
) -> DataFrame:
    """Summarize input calls, selected calls, covered regions and maximum region sums per canonical cell id."""
    per_region = aggregate_calls_by_region(calls, regions, context).join(
        select_canonical_ids(cells), "cell_id", "left_semi"
    )
    per_cell = per_region.groupBy("cell_id").agg(
        F.expr("sum(sites) AS input_sites"),
        F.expr("sum(IF(feature_index IS NULL, 0, sites)) AS selected_sites"),
        F.expr("count_if(cov > 0) AS nonzero_regions"),
        F.expr("max(mc) AS max_mc"),
        F.expr("max(cov) AS max_cov"),
    )
    return (
        select_canonical_ids(cells)
        .distinct()
        .join(per_cell, "cell_id", "left")
        .fillna(0)
    )


def flag_call_violations(
    calls: DataFrame, chromosomes: DataFrame, context: str = _DEFAULT_CONTEXT
) -> DataFrame:
    """Return the calls in scope for a count build, each with the first `rule` it violates, or null.

    A build never reads values from other contexts or chromosomes, so those calls are not validated.
    """
    in_scope_calls = calls.filter(context_matches(context)).join(
        chromosomes, "chrom", "left_semi"
    )
    return in_scope_calls.select(*calls.columns, first_failed_call_rule().alias("rule"))


def invalid_calls(
    calls: DataFrame, chromosomes: DataFrame, context: str = _DEFAULT_CONTEXT
) -> DataFrame:
    """Return the invalid calls that a count build must exclude."""
    return flag_call_violations(calls, chromosomes, context).filter("rule IS NOT NULL")


def count_call_violations(
    calls: DataFrame,
    regions: Regions,
    context: str = _DEFAULT_CONTEXT,
    strict: bool = False,
) -> DataFrame:
    """Count invalid calls per cell and rule. In `strict` mode, raise if there are any."""
    violations = (
        flag_call_violations(calls, regions.chromosomes(), context)
        .groupBy("cell_id", "rule")
        .agg(F.expr("count(*) AS violations"))
        .selectExpr("*", "sum(violations) OVER (PARTITION BY cell_id) AS checked_calls")
        .filter("rule IS NOT NULL")
    )
    if strict:
        raise_if_any(violations.select("cell_id", "rule"), "invalid site calls")
    return violations
