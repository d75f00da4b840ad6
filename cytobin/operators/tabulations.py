"""Summary tables for a study's cells. Shares are computed after aggregation, on the small result set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytobin.config import CONDITIONS, UNANNOTATED, CellKeys
from cytobin.functions.cell_ids import canonical_cell_id, infer_sample_id
from cytobin.functions.text import quoted_col
from cytobin.operators.annotations import LABEL_COLUMNS, is_excluded
from cytobin.operators.cell_qc import TOTAL
from cytobin.scaling.lineage import materialize


def count_labels(
    annotated: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Count the cells per `attribute` and `category`, with each category's `share`."""
    return (
        annotated.unpivot([], list(columns), "attribute", "category")
        .groupBy("attribute", "category")
        .agg(F.expr("count(*) AS cells"))
        .selectExpr("*", "cells / sum(cells) OVER (PARTITION BY attribute) AS share")
    )


def sample_and_condition_columns(keys: CellKeys = CellKeys()) -> tuple[Column, Column]:
    """Return `sample_id` and uppercase `condition` expressions for the columns configured in `keys`."""
    sample, condition = (
        quoted_col(column).cast("string")
        for column in (keys.sample_column, keys.condition_column)
    )
    return sample.alias("sample_id"), F.upper(condition).alias("condition")


def crosstab_samples_by_condition(
    annotated: DataFrame, keys: CellKeys = CellKeys()
) -> DataFrame:
    """Count each sample's cells by condition; `single_condition` flags a confounded sample."""
    condition = F.col("condition")
    predicates = {name.lower(): condition == name for name in keys.allowed_conditions}
    predicates["other"] = condition.isNull() | ~condition.isin(*keys.allowed_conditions)
    totals = (
        F.sum(F.when(predicate, F.col("cells")).otherwise(0)).alias(f"{name}_cells")
        for name, predicate in predicates.items()
    )
    pair_counts = annotated.groupBy(*sample_and_condition_columns(keys)).agg(
        F.expr("count(*) AS cells")
    )
    return pair_counts.groupBy("sample_id").agg(
        *totals, F.expr("count(*) = 1 AS single_condition")
    )


def count_type_changes(cells: DataFrame, old_column: str, new_column: str) -> DataFrame:
    """Count the cells per pair of old and new cell type, including unchanged pairs."""
    return (
        cells.selectExpr(
            f"coalesce({old_column}, '{UNANNOTATED}') AS old_type",
            f"{new_column} AS new_type",
        )
        .groupBy("old_type", "new_type")
        .agg(F.expr("count(*) AS cells"))
        .selectExpr(
            "*", "cells / sum(cells) OVER (PARTITION BY old_type) AS share_of_old"
        )
    )


def compute_sample_composition(labelled: DataFrame) -> DataFrame:
    """Compute each label's share per sample and its enrichment over the study-wide share, including zero counts."""
    counts = materialize(
        labelled.filter("label IS NOT NULL").groupBy("sample_id", "label").count()
    )
    count_map_expr = "map_from_entries(collect_list(struct(label, count)))"
    study_counts = (
        counts.groupBy("label")
        .agg(F.expr("sum(count) AS count"))
        .selectExpr(count_map_expr)
        .scalar()
    )
    return (
        counts.groupBy("sample_id")
        .agg(F.expr(f"{count_map_expr} AS mix"), F.expr("sum(count) AS sample_cells"))
        .withColumns(
            {
                "study_mix": study_counts,
                "study_cells": counts.selectExpr("sum(count)").scalar(),
            }
        )
        .selectExpr("*", "explode(study_mix) AS (label, label_cells)")
        .withColumn("cells", F.expr("coalesce(mix[label], 0)"))
        .selectExpr(
            "sample_id",
            "label",
            "cells",
            "cells / sample_cells AS share",
            "(cells / sample_cells) / (label_cells / study_cells) AS enrichment",
        )
    )


def summarize_communities(
    cells: DataFrame, conditions: Sequence[str] = CONDITIONS
) -> DataFrame:
    """Summarize the `label`, `sample_id` and `condition` composition of each `community`.

    Each row has the number of `cells`, the most frequent label with its share of labelled cells, and the most frequent
    sample with its share and enrichment over its share of all cells. Ties are broken lexicographically. The last
    column is the first condition's share among cells with any of the `conditions`.
    """
    counts = materialize(
        cells.groupBy("community", "label", "sample_id", "condition").count()
    )
    total = F.expr("sum(count) AS count")

    def compute_mode(column: str, mode_alias: str, share_alias: str) -> DataFrame:
        value_counts = (
            counts.filter(f"{column} IS NOT NULL")
            .groupBy("community", column)
            .agg(total)
        )
        mode = F.expr(f"min(struct(-count, {column})).{column} AS {mode_alias}")
        return value_counts.groupBy("community").agg(
            mode, F.expr(f"max(count) / sum(count) AS {share_alias}")
        )

    def count_in_conditions(*names: str) -> Column:
        return F.sum(
            F.when(F.col("condition").isin(*names), F.col("count")).otherwise(0)
        )

    condition_share_alias = f"{conditions[0].lower()}_share"
    community_sizes = counts.groupBy("community").agg(
        F.expr("sum(count) AS cells"),
        F.try_divide(
            count_in_conditions(conditions[0]), count_in_conditions(*conditions)
        ).alias("share"),
    )
    sample_sizes = counts.groupBy(F.expr("sample_id AS top_sample")).agg(total)
    enrichment = F.col("sample_share") / (F.col("count") / counts.agg(total).scalar())
    return (
        community_sizes.join(
            compute_mode("label", "community_label", "label_share"), "community", "left"
        )
        .join(compute_mode("sample_id", "top_sample", "sample_share"), "community")
        .join(sample_sizes, "top_sample")
        .select(
            *(
                "community",
                "cells",
                "community_label",
                "label_share",
                "top_sample",
                "sample_share",
            ),
            enrichment.alias("sample_enrichment"),
            F.col("share").alias(condition_share_alias),
        )
    )


def count_funnel(
    raw: DataFrame, qc_passed: DataFrame, selected: DataFrame, annotations: DataFrame
) -> DataFrame:
    """Count distinct cells per inferred sample at each step from sequencing to analysis, and append a total row."""

    def tag_with_step(cells: DataFrame, step: str) -> DataFrame:
        return cells.select(
            canonical_cell_id("cell_id").alias("match_id"), F.lit(step).alias("step")
        )

    steps = (
        tag_with_step(raw, "raw")
        .union(tag_with_step(qc_passed, "qc"))
        .union(tag_with_step(selected, "selected"))
        .distinct()
    )
    exclusion_flags = annotations.select(
        "match_id", is_excluded(annotations).alias("excluded")
    )
    sample_counts = (
        steps.join(exclusion_flags, "match_id", "left")
        .groupBy(infer_sample_id("match_id").alias("sample_id"))
        .agg(
            F.expr("count_if(step = 'raw') AS raw_cells"),
            F.expr("count_if(step = 'qc') AS qc_cells"),
            F.expr("count_if(step = 'selected') AS selected"),
            F.expr("count_if(step = 'selected' AND excluded IS NOT NULL) AS annotated"),
            F.expr("count_if(step = 'selected' AND NOT excluded) AS retained"),
        )
    )
    sum_exprs = (f"coalesce(sum({column}), 0)" for column in sample_counts.columns[1:])
    return sample_counts.union(sample_counts.selectExpr(f"'{TOTAL}'", *sum_exprs))
