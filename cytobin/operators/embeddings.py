"""Validation and reshaping for tables of per-cell embedding vectors."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytobin.config import CONDITIONS
from cytobin.sources.delimited import require_columns

# Expected length of each vector column in a stored embedding.
STORED_VECTOR_LENGTHS = {"latent": 20, "uncorrected": 30}


def infer_vector_lengths(cells: DataFrame, *columns: str) -> dict[str, int]:
    """Return the most frequent length of each vector column, for tables with unknown dimensions."""
    require_columns(cells, "the embedding table", *columns)
    length_exprs = (
        f"coalesce(mode(array_size({name}), true), 1) AS {name}" for name in columns
    )
    return cells.selectExpr(*length_exprs).first().asDict()


def validate_vectors(
    cells: DataFrame, lengths: Mapping[str, int] = STORED_VECTOR_LENGTHS
) -> DataFrame:
    """Add `<column>_status` for each vector column, and a `usable` flag that is true when all statuses are ok."""
    require_columns(cells, "the embedding table", *lengths)
    # NaN sorts above infinity, and array_contains returns null for an absent value only if the array has a null.
    status_exprs = (
        f"""CASE WHEN {name} IS NULL THEN 'missing'
                 WHEN size({name}) != {length} THEN 'wrong_length'
                 WHEN array_max({name}) < float('inf') AND NOT array_contains({name}, float('-inf')) THEN 'ok'
                 ELSE 'not_finite' END AS {name}_status"""
        for name, length in lengths.items()
    )
    all_ok = " AND ".join(f"{name}_status = 'ok'" for name in lengths)
    return cells.selectExpr("*", *status_exprs).withColumn("usable", F.expr(all_ok))


def filter_usable_cells(
    cells: DataFrame, lengths: Mapping[str, int] = STORED_VECTOR_LENGTHS
) -> DataFrame:
    """Return the cells whose vectors are all complete and finite."""
    validated = validate_vectors(cells, lengths)
    return validated.filter("usable").drop(
        "usable", *(f"{name}_status" for name in lengths)
    )


def expand_vector_column(cells: DataFrame, column: str, length: int) -> DataFrame:
    """Replace a vector column with scalar columns `<column>_1` to `<column>_<length>`, appended at the end."""
    element_exprs = (f"{column}[{i}] AS {column}_{i + 1}" for i in range(length))
    return cells.selectExpr(f"* EXCEPT ({column})", *element_exprs)


def decompose_variance(
    cells: DataFrame, columns: Sequence[str], conditions: Sequence[str] = CONDITIONS
) -> DataFrame:
    """Decompose variance by condition and sample for each vector column (`representation`) and `label`.

    `condition_share` is the between-condition fraction of `total_variance`, and `sample_share` is the
    between-sample fraction within conditions. A correction that removed the condition effect yields a
    condition share near zero. Unlabelled cells and other conditions are excluded. The cells are scanned once
    for each sample's mean and variance, and the rest follows from the law of total variance.
    """
    group_keys = ["representation", "label"]
    casts = {name: F.col(name).cast("array<double>") for name in columns}
    filtered = cells.filter(
        F.col("label").isNotNull() & F.col("condition").isin(*conditions)
    ).withColumns(casts)
    sample_stats = (
        filtered.unpivot(
            ["label", "condition", "sample_id"],
            list(columns),
            "representation",
            "vector",
        )
        .selectExpr("* EXCEPT (vector)", "posexplode(vector) AS (axis, value)")
        .groupBy(*group_keys, "axis", "condition", "sample_id")
        .agg(
            F.expr("count(*) AS cells"),
            F.expr("avg(value) AS mean"),
            F.expr("var_pop(value) AS variance"),
        )
    )

    def pooled_mean(*extra_keys: str) -> Column:
        window = Window.partitionBy(*group_keys, "axis", *extra_keys)
        return F.expr("sum(cells * mean)").over(window) / F.sum("cells").over(window)

    is_first_axis = F.col("axis") == 0
    sample_counts = {
        f"{name.lower()}_samples": F.count_if(
            is_first_axis & (F.col("condition") == name)
        )
        for name in conditions
    }
    sums_of_squares = (
        sample_stats.withColumns(
            {"overall_mean": pooled_mean(), "condition_mean": pooled_mean("condition")}
        )
        .groupBy(group_keys)
        .agg(
            F.expr("sum(IF(axis = 0, cells, 0)) AS cells"),
            *(count.alias(name) for name, count in sample_counts.items()),
            F.expr("sum(cells * (variance + pow(mean - overall_mean, 2))) AS total"),
            F.expr("sum(cells * pow(condition_mean - overall_mean, 2)) AS condition"),
            F.expr("sum(cells * pow(mean - condition_mean, 2)) AS sample"),
        )
    )
    share_template = "IF(total / cells < 1e-9, NULL, {0} / total) AS {0}_share"
    shares = (
        F.expr(share_template.format(component))
        for component in ("condition", "sample")
    )
    return sums_of_squares.select(
        *group_keys,
        "cells",
        *sample_counts,
        F.expr("total / cells AS total_variance"),
        *shares,
    )
