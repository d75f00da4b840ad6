"""Closed-form statistics of region counts: dispersion, residuals, likelihoods and group contrasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytobin.config import CONDITIONS
from cytobin.errors import CytobinError
from cytobin.functions.probability import (
    beta_binomial_factors,
    binomial_log_pmf,
    log_rising_factorial,
)
from cytobin.functions.text import quoted_col
from cytobin.scaling.lineage import materialize, materialize_with_stats

MAX_DISPERSION = 0.99
DEFAULT_BATCH = "all"

# Smaller magnitudes are floating-point noise and are reported as zero.
_EPSILON = 1e-9

_COUNT_COLUMN_BY_KEY = {"cell_id": "regions", "feature_index": "cells"}


def estimate_dispersion(counts: DataFrame) -> DataFrame:
    """Estimate each region's `mean_rate` and beta-binomial `dispersion` by the method of moments.

    Pearson's statistic is expanded into plain sums, so it needs only one aggregation.
    """
    region_sums = counts.groupBy("feature_index").agg(
        F.expr("count(*) AS cells"),
        F.expr("sum(mc) AS mc"),
        F.expr("sum(cov) AS cov"),
        F.expr("sum(double(cov) * cov) AS cov_squares"),
        F.expr("sum(double(mc) * (cov - mc) / cov) AS within"),
    )
    pearson_expr = "cov * (1 - within * cov / (double(mc) * (cov - mc)))"
    estimate_expr = f"try_divide({pearson_expr} - (cells - 1), cov - cov_squares / cov - (cells - 1))"
    return region_sums.selectExpr(
        "*",
        f"IF(cells = 1 OR mc IN (0, cov) OR cov = cells, 0D, {estimate_expr}) AS estimate",
    ).selectExpr(
        "feature_index",
        "cells",
        "cov",
        "mc / cov AS mean_rate",
        f"IF(estimate >= {_EPSILON}, least(estimate, {MAX_DISPERSION}D), 0D) AS dispersion",
    )


def compute_batch_residuals(
    counts: DataFrame, cells: DataFrame, batch_column: str | None = "sample_id"
) -> DataFrame:
    """Compute each count's Pearson residual against its batch's rate in that region.

    `batch_column` is looked up in `cells` by `match_id`; if it is `None`, all cells form one batch.
    Uncovered cell-region pairs have no row, so the result is as sparse as the counts.
    """
    if batch_column is None:
        batched = counts.withColumn("batch", F.lit(DEFAULT_BATCH))
    else:
        cell_batches = cells.select(
            F.expr("match_id AS cell_id"), quoted_col(batch_column).alias("batch")
        ).distinct()
        batched = counts.join(materialize_with_stats(cell_batches).lookup(), "cell_id")
    batched = materialize(
        batched.select("cell_id", "feature_index", "batch", "mc", "cov")
    )
    batch_rates = batched.groupBy("feature_index", "batch").agg(
        F.expr("sum(mc) / sum(cov) AS batch_rate")
    )
    model_params = batch_rates.join(
        estimate_dispersion(batched).select("feature_index", "dispersion"),
        "feature_index",
    )
    variance_expr = "cov * batch_rate * (1 - batch_rate) * (1 + (cov - 1) * dispersion)"
    return (
        batched.join(
            materialize_with_stats(model_params).lookup(), ["feature_index", "batch"]
        )
        .selectExpr(
            "*", f"try_divide(mc - cov * batch_rate, sqrt({variance_expr})) AS raw"
        )
        .selectExpr(
            "cell_id",
            "feature_index",
            "batch",
            "batch_rate",
            f"IF(abs(raw) >= {_EPSILON}, raw, 0D) AS residual",
        )
    )


def compute_log_likelihoods(counts: DataFrame, by: str = "cell_id") -> DataFrame:
    """Compute the log-likelihood of the counts under per-region binomial and beta-binomial models.

    `by` is the grouping key: `cell_id` sums over a cell's `regions`, and `feature_index` over a region's `cells`.
    """
    if by not in _COUNT_COLUMN_BY_KEY:
        raise ValueError(
            f"likelihoods are summed by {' or '.join(_COUNT_COLUMN_BY_KEY)}, not by {by!r}"
        )
    counts = materialize(counts.select("cell_id", "feature_index", "mc", "cov"))
    model_params = estimate_dispersion(counts).selectExpr(
        "feature_index",
        "mean_rate AS rate",
        "try_divide(mean_rate * (1 - dispersion), dispersion) AS alpha",
        "try_divide((1 - mean_rate) * (1 - dispersion), dispersion) AS beta",
    )
    # The beta-binomial reduces to the binomial for zero dispersion or a single read.
    joined = counts.join(
        materialize_with_stats(model_params).lookup(), "feature_index"
    ).selectExpr("*", "alpha IS NULL OR cov = 1 AS agree")
    binomial_terms = joined.selectExpr(
        "*",
        f"IF(rate IN (0, 1), 0D, {binomial_log_pmf('mc', 'cov', 'rate')}) AS binomial",
    )
    factors = joined.filter("NOT agree").selectExpr(
        by, beta_binomial_factors("mc", "cov", "alpha", "beta")
    )
    return (
        binomial_terms.selectExpr(
            by, "1 AS entries", "binomial", "IF(agree, binomial, 0) AS beta_binomial"
        )
        .union(
            factors.selectExpr(
                by, "0", "0", f"sign * {log_rising_factorial('base', 'steps')}"
            )
        )
        .groupBy(by)
        .agg(
            F.sum("entries").alias(_COUNT_COLUMN_BY_KEY[by]),
            F.expr("sum(binomial) AS binomial"),
            F.expr("least(sum(beta_binomial), 0) AS beta_binomial"),
        )
    )


def pool_counts(counts: DataFrame, labelled: DataFrame) -> DataFrame:
    """Aggregate labelled cells into pseudobulk counts per sample, condition, label and region."""
    groups = labelled.filter("label IS NOT NULL").selectExpr(
        "match_id AS cell_id", "sample_id", "condition", "label"
    )
    return (
        counts.join(materialize_with_stats(groups.distinct()).lookup(), "cell_id")
        .groupBy("sample_id", "condition", "label", "feature_index")
        .agg(
            F.expr("count(*) AS cells"),
            F.expr("sum(mc) AS mc"),
            F.expr("sum(cov) AS cov"),
        )
        .selectExpr("*", "mc / cov AS rate")
    )


def contrast_conditions(
    pooled_counts: DataFrame, conditions: Sequence[str] = CONDITIONS
) -> DataFrame:
    """Compute Welch's t between the first two conditions per label and region. Replicates are samples, not cells."""
    if len(conditions) < 2:
        raise CytobinError("a contrast needs two conditions")
    groups = dict(zip(("one", "other"), conditions))

    def build_group_stats(group: str) -> list[Column]:
        rate = F.when(F.col("condition") == groups[group], F.col("rate"))
        stats = {
            "samples": F.count(rate),
            "rate": F.avg(rate),
            "variance": F.var_samp(rate),
        }
        return [stat.alias(f"{group}_{name}") for name, stat in stats.items()]

    output_columns = (
        F.col(f"{group}_{name}").alias(f"{groups[group].lower()}_{name}")
        for name in ("samples", "rate")
        for group in groups
    )
    return (
        pooled_counts.groupBy("label", "feature_index")
        .agg(*build_group_stats("one"), *build_group_stats("other"))
        .filter("one_samples >= 2 AND other_samples >= 2")
        .selectExpr(
            "*",
            "sqrt(one_variance / one_samples + other_variance / other_samples) AS error",
        )
        .select(
            "label",
            "feature_index",
            *output_columns,
            F.expr("one_rate - other_rate AS difference"),
            F.expr(
                f"IF(error >= {_EPSILON}, (one_rate - other_rate) / error, NULL) AS t_value"
            ),
        )
    )
