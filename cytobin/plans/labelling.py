"""Transfer labels between cells using a random forest or a majority vote within each cluster."""

from pyspark.sql import DataFrame

from cytobin.config import DEFAULTS, Settings
from cytobin.errors import raise_if_any
from cytobin.functions.text import quoted_col
from cytobin.operators.embeddings import filter_usable_cells, infer_vector_lengths
from cytobin.operators.forest import vote_on_groups
from cytobin.operators.labels import with_labels
from cytobin.operators.tabulations import summarize_communities
from cytobin.plans.annotations import load_annotator
from cytobin.plans.clustering import report_accuracy
from cytobin.plans.neighborhoods import Neighborhoods, detect_communities
from cytobin.scaling.keys import repeated_keys
from cytobin.scaling.lineage import materialize, materialize_with_stats
from cytobin.sources.delimited import read_table, require_columns
from cytobin.sources.folders import Folder
from cytobin.sources.study import Study


def _load_usable_cells(study: Study, column: str) -> DataFrame:
    return filter_usable_cells(
        study["cell_embeddings"], infer_vector_lengths(study["cell_embeddings"], column)
    )


def predict_labels(
    study: Study, out: Folder, settings: Settings = DEFAULTS, label: str = "cell_type"
) -> DataFrame:
    """Train a random forest on a sample stratified by label, and return every cell's vote share for each label.

    Only the uncorrected vectors are used as features. Publishes `votes`, a `labels.csv` mapping vote indices to
    labels, and the overall and per-label accuracy on the held-out labelled cells.
    """
    labelled = with_labels(
        load_annotator(study, settings).annotate(
            _load_usable_cells(study, "uncorrected")
        ),
        label,
    )
    votes = vote_on_groups(
        labelled, "label", "uncorrected", settings.clusters, settings.seed
    )
    with out.publish() as result:
        cells = result.write_all({"votes": votes.cells, "labels.csv": votes.groups})[
            "votes"
        ]
        param_names = ("trees", "tree_depth", "train_share", "max_train_cells")
        summary = {
            "label": label,
            "untrained_accuracy": report_accuracy(cells.filter("NOT trained"), result),
            "settings": {
                "seed": settings.seed,
                **{name: getattr(settings.clusters, name) for name in param_names},
            },
        }
        result.write_json("summary.json", summary)
    return cells


def _find_communities(study: Study, settings: Settings) -> DataFrame:
    options = settings.layout
    neighborhoods = Neighborhoods.search(
        _load_usable_cells(study, "latent"), "latent", options.neighbors, settings
    )
    return detect_communities(
        neighborhoods.fuzzy_graph(options.neighbors), options.resolution, settings
    )


def annotate_clusters(
    study: Study,
    out: Folder,
    settings: Settings = DEFAULTS,
    clusters: str | None = None,
    column: str = "community",
) -> DataFrame:
    """Label each community with its most frequent cell type, and report whether a sample or condition dominates it.

    Communities are detected in the latent space, or read from `column` of the table at the path `clusters` if
    given. Cells with no community in that table get no community annotation. The current annotations only
    describe the communities and don't affect membership. Publishes `communities.csv`, with one row per
    community, and the `cells` table, which is also returned.
    """
    if clusters is None:
        assignments = _find_communities(study, settings).select("cell_id", "community")
    else:
        table = read_table(study.spark, clusters)
        require_columns(table, "the cluster table", "cell_id", column)
        assignments = table.select("cell_id", quoted_col(column).alias("community"))
        raise_if_any(
            repeated_keys(assignments, "cell_id"),
            "the cluster table lists cells more than once",
        )
    # Nest `community` in a struct to avoid a collision with an annotation column of the same name.
    nested = assignments.selectExpr("cell_id", "struct(community) AS member")
    labelled = with_labels(load_annotator(study, settings).annotate(nested))
    cells = materialize(
        labelled.select(
            "cell_id", "label", "sample_id", "condition", "member.community"
        )
    )
    communities = materialize_with_stats(
        summarize_communities(cells, settings.keys.allowed_conditions)
    )
    summary_cols = (
        quoted_col(name)
        for name in communities.table.drop("community", "cells").columns
    )
    annotated = cells.join(communities.lookup(), "community", "left").select(
        *cells.columns, *summary_cols
    )
    with out.publish() as result:
        return result.write_all(
            {"cells": annotated, "communities.csv": communities.table}
        )["cells"]
