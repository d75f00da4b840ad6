"""Metrics for evaluating the effect of batch correction on cell neighbourhoods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.config import UNANNOTATED
from cytobin.scaling.lineage import materialize, materialize_with_stats


def _join_edge_endpoints(
    edges: DataFrame, cells: DataFrame, *endpoints: str
) -> DataFrame:
    """Join the cell columns to both endpoints of each edge, as `<endpoint>_<column>`."""
    materialized = materialize_with_stats(cells)
    for endpoint in endpoints:
        aliases = [
            endpoint if column == "cell_id" else f"{endpoint}_{column}"
            for column in cells.columns
        ]
        edges = edges.join(
            materialized.lookup(materialized.table.toDF(*aliases)), endpoint
        )
    return edges


def score_modularity(
    pairs: DataFrame,
    cells: DataFrame,
    group_cols: Sequence[str],
    resolutions: Sequence[float] = (0.5, 1.0),
) -> DataFrame:
    """Compute the graph's modularity for each grouping column of `cells`, treating nulls as a separate group."""
    groups = F.array(*(F.col(name).cast("string") for name in group_cols))
    memberships = materialize(cells.select("cell_id", groups.alias("groups")))
    endpoint_weights = (
        _join_edge_endpoints(pairs, memberships, "cell_a", "cell_b")
        .selectExpr(
            "weight",
            "stack(2, cell_a_groups, cell_b_groups, cell_b_groups, cell_a_groups) AS (own, other)",
        )
        .selectExpr("*", "posexplode(own) AS (place, category)")
        .selectExpr(
            "place",
            "category",
            "weight AS total",
            "IF(category <=> other[place], weight, 0) AS inside",
        )
    )
    # Isolated cells add no weight, but their groups must still be counted.
    zero_weights = memberships.selectExpr("posexplode(groups)", "0D", "0D")
    grouping_stats = (
        endpoint_weights.union(zero_weights)
        .groupBy("place", "category")
        .agg(F.expr("sum(total) AS total"), F.expr("sum(inside) AS inside"))
        .groupBy("place")
        .agg(
            F.expr("count(*) AS group_count"),
            F.expr("try_divide(sum(inside), sum(total)) AS observed"),
            F.expr("try_divide(sum(total * total), pow(sum(total), 2)) AS expected"),
        )
    )
    groupings = cells.sparkSession.range(1).select(
        F.posexplode(F.lit(list(group_cols))).alias("place", "grouped_by")
    )
    return (
        groupings.join(grouping_stats, "place", "left")
        .withColumn(
            "resolution",
            F.explode(F.lit([float(resolution) for resolution in resolutions])),
        )
        .selectExpr(
            "grouped_by",
            "resolution",
            "coalesce(group_count, 0) AS group_count",
            "observed - resolution * expected AS modularity",
        )
    )


def measure_sample_mixing(edges: DataFrame, labelled_cells: DataFrame) -> DataFrame:
    """Compute the same-sample neighbour fraction and mean neighbour sample entropy per `representation` and label."""
    sample_counts = (
        _join_edge_endpoints(
            edges, labelled_cells.select("cell_id", "sample_id", "label"), "src", "dst"
        )
        .groupBy("representation", "src", "src_label", "src_sample_id", "dst_sample_id")
        .count()
    )
    cell_stats = sample_counts.groupBy("representation", "src", "src_label").agg(
        F.expr("sum(count) AS edges"),
        F.expr("sum(IF(src_sample_id = dst_sample_id, count, 0)) AS same"),
        F.expr(
            "IF(count(*) = 1, 0, ln(sum(count)) - sum(count * ln(count)) / sum(count)) AS entropy"
        ),
    )
    return cell_stats.groupBy(
        "representation", F.expr(f"coalesce(src_label, '{UNANNOTATED}') AS label")
    ).agg(
        F.expr("count(*) AS cells"),
        F.expr("sum(same) / sum(edges) AS same_sample_share"),
        F.expr("avg(entropy) AS mean_entropy"),
    )


def measure_label_purity(edges: DataFrame, labelled_cells: DataFrame) -> DataFrame:
    """Compute the purity of labelled neighbours and the most frequent other label per `representation` and label."""
    return (
        _join_edge_endpoints(
            edges, labelled_cells.select("cell_id", "label").dropna(), "src", "dst"
        )
        .groupBy("representation", F.expr("src_label AS label"), "dst_label")
        .count()
        .groupBy("representation", "label")
        .agg(
            F.expr("sum(count) AS edges"),
            F.expr("sum(IF(label = dst_label, count, 0)) / sum(count) AS purity"),
            F.expr(
                "min(IF(label = dst_label, NULL, struct(-count, dst_label))).dst_label AS closest_other"
            ),
        )
    )


def measure_preservation(edges: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute each cell's `shared` neighbour count and `jaccard` index between the two representations in `edges`."""
    overlap = (
        edges.groupBy("src", "dst")
        .count()
        .groupBy(F.expr("src AS cell_id"))
        .agg(F.expr("count_if(count = 2) AS shared"), F.expr("count(*) AS either"))
    )
    return (
        cells.select("cell_id")
        .join(overlap, "cell_id", "left")
        .selectExpr(
            "cell_id",
            "int(coalesce(shared, 0)) AS shared",
            "shared / either AS jaccard",
        )
    )
