"""Compute supervised UMAP layouts of a latent embedding, guided by the current labels at several target weights."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.config import DEFAULTS, Settings
from cytobin.errors import raise_if_any
from cytobin.graph.affinities import parse_target_weights
from cytobin.operators.embeddings import validate_vectors
from cytobin.operators.labels import encode_labels, with_labels
from cytobin.operators.plots import COLOURINGS, colour_points
from cytobin.plans.annotations import load_annotator
from cytobin.plans.neighborhoods import Neighborhoods
from cytobin.scaling.lineage import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
)
from cytobin.scaling.preferences import eager_shuffle_cleanup
from cytobin.sources.delimited import require_columns
from cytobin.sources.folders import Folder, temporary_folder
from cytobin.sources.study import Study

# The full label-to-code mapping. The summary references this file and also inlines its first rows.
LABEL_TABLE_FILE = "label_codes.tsv"
_MAX_LISTED_LABELS = 100_000


def weight_tag(weight: float) -> str:
    """Format a weight for use in a file name: 0.2 becomes `0p2`."""
    return f"{weight:.15g}".translate(str.maketrans(".-", "pm"))


def _summarize_labels(label_codes: MaterializedTable) -> dict:
    label_rows = label_codes.table.filter(
        F.col("label_code") < _MAX_LISTED_LABELS
    ).collect()
    return {
        "labels": label_codes.rows,
        "label_table": LABEL_TABLE_FILE,
        "label_mapping": dict(sorted(label_rows)),
    }


@dataclass(frozen=True)
class _GuidedLayoutResult:
    """The valid annotated `cells`, their `layouts`, the `unusable` cells, the label `codes` and a `summary`."""

    cells: DataFrame
    layouts: DataFrame
    unusable: DataFrame
    codes: DataFrame
    summary: dict

    @property
    def tags(self) -> list[str]:
        return [weight_tag(weight) for weight in self.summary["target_weights"]]

    def publish(self, out: Folder, tables: dict[str, DataFrame]) -> DataFrame:
        with out.publish() as version:
            written = version.write_all(
                {**tables, "quarantine": self.unusable, LABEL_TABLE_FILE: self.codes}
            )
            version.write_json("summary.json", {**self.summary, "tables": list(tables)})
        return reduce(DataFrame.union, (written[name] for name in tables))


def _lay_out(
    study: Study,
    settings: Settings,
    vectors: dict[str, int] | None,
    required_cols: Sequence[str] = (),
) -> _GuidedLayoutResult:
    options = settings.layout
    vector_lengths = vectors or {"latent": settings.model.latent_size}
    weights = parse_target_weights(options.target_weights)
    validated = validate_vectors(study["cell_embeddings"], vector_lengths)
    status_cols = [f"{name}_status" for name in vector_lengths]
    invalid_cells = validated.filter("NOT usable").select("cell_id", *status_cols)
    if settings.strict:
        raise_if_any(invalid_cells, "cells have unusable vectors")
    nested_cols = [name for name, dtype in validated.dtypes if "<" in dtype]
    annotated = load_annotator(study, settings).annotate(
        validated.drop(*nested_cols, *status_cols)
    )
    require_columns(annotated, "the cell table", *required_cols)
    cells = materialize_with_stats(
        encode_labels(with_labels(annotated, options.target_column), strict=True),
        guided_cells="count_if(usable AND label IS NOT NULL)",
        unlabelled_cells="count_if(usable AND label IS NULL)",
        unusable_cells="count_if(NOT usable)",
    )
    label_codes = materialize_with_stats(
        cells.table.select("label", "label_code").dropna().distinct()
    )
    summary = {
        "target_column": options.target_column,
        **_summarize_labels(label_codes),
        **cells.totals,
    }

    with eager_shuffle_cleanup(study.spark):
        with Neighborhoods.for_graphs(
            validated.filter("usable"), "latent", options.neighbors, settings
        ) as neighborhoods:
            graph = neighborhoods.guided_graph(options.neighbors, cells.table, weights)
        layouts = neighborhoods.umap(graph, settings, layers=len(weights))
    weight_cols = {
        "weight_tag": [weight_tag(weight) for weight in weights],
        "target_weight": weights,
    }
    layouts = layouts.withColumns(
        {name: F.lit(values)[F.col("layer")] for name, values in weight_cols.items()}
    )
    valid_cells = cells.table.filter("usable").drop(
        "usable", "umap1", "umap2", *weight_cols
    )
    return _GuidedLayoutResult(
        valid_cells,
        layouts.drop("layer"),
        invalid_cells,
        label_codes.table,
        {**summary, "target_weights": weights},
    )


def publish_guided_layouts(
    study: Study,
    out: Folder,
    settings: Settings = DEFAULTS,
    vectors: dict[str, int] | None = None,
) -> DataFrame:
    """Write one coordinates table per target weight and return their union.

    A cell is quarantined if any column in `vectors` (by default only `latent`) is incomplete or
    non-finite. Unlabelled and excluded cells appear in the layouts but provide no supervision.
    All target weights share one neighbour search and are optimized in the same tasks.
    """
    result = _lay_out(study, settings, vectors)
    coordinates = materialize(result.layouts.join(result.cells, "cell_id"))
    tables = {
        f"coordinates_{tag}.tsv.gz": coordinates.filter(F.col("weight_tag") == tag)
        for tag in result.tags
    }
    return result.publish(out, tables)


def plot_guided_layouts(
    study: Study,
    out: Folder,
    settings: Settings = DEFAULTS,
    vectors: dict[str, int] | None = None,
    colourings: Sequence[str] = COLOURINGS,
) -> DataFrame:
    """Write the guided layouts as one plot-ready table per target weight and colouring, and return their union.

    Colours and draw order are computed once per cell, so they are consistent across weights.
    """
    result = _lay_out(study, settings, vectors, colourings)
    colours = colour_points(result.cells, colourings, settings.seed, carried=())
    coordinate_exprs = (
        F.max(F.when(F.col("weight_tag") == tag, F.col(axis))).alias(f"{axis}_{tag}")
        for tag in result.tags
        for axis in ("umap1", "umap2")
    )
    wide_points = (
        result.layouts.groupBy("cell_id")
        .agg(*coordinate_exprs)
        .join(colours, "cell_id")
    )
    with temporary_folder(study.spark) as temp_folder, eager_shuffle_cleanup(
        study.spark
    ):
        # Partition by colouring, with two columns per weight, so each table gets partition and column pruning.
        points = temp_folder.write("points", wide_points, ["colouring"])
        tables = {
            f"{tag}_{colouring}": points.filter(
                F.col("colouring") == colouring
            ).selectExpr(
                *(
                    "cell_id",
                    f"'{tag}' AS weight_tag",
                    "colouring",
                    f"{weight}D AS target_weight",
                ),
                *(f"umap1_{tag} AS x", f"umap2_{tag} AS y"),
                *("category", "category_code", "color_position", "draw_order"),
            )
            for tag, weight in zip(result.tags, result.summary["target_weights"])
            for colouring in colourings
        }
        return result.publish(out, tables)
