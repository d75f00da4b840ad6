"""Tests for random forest label prediction and cluster annotation."""

from dataclasses import replace

import numpy as np
import pytest

from cytobin.config import DEFAULTS, ClusterSettings
from cytobin.errors import DataQualityError
from cytobin.plans.labelling import annotate_clusters, predict_labels
from cytobin.sources.study import Study
from tests.comparison import collect_sorted_rows

CELL_SCHEMA = "cell_id string, core int, vector array<float>"
SMALL_FOREST = ClusterSettings(classifier="forest", trees=16, tree_depth=10)


def make_spirals(cells: int) -> list[tuple]:
    """Generate two interleaved spirals that no elliptical decision boundary can separate."""
    rng = np.random.default_rng(0)
    labels = np.arange(cells) % 2
    angles = np.sqrt(rng.uniform(0.05, 1, cells)) * 3 * np.pi
    points = angles * np.exp(1j * (angles + np.pi * labels)) + rng.normal(0, 0.1, cells)
    return [
        (f"cell{i:04d}", int(labels[i]), [point.real, point.imag])
        for i, point in enumerate(points)
    ]


@pytest.mark.parametrize(
    ("group", "expected", "accuracy"),
    [(None, ([], None, None), None), (3, ([1.0], "3", 1.0), 1.0)],
)
def test_prediction_handles_no_labels_or_a_single_class(
    spark, frame, out, group, expected, accuracy
):
    cells = frame(
        "cell_id string, core int, uncorrected array<float>",
        [(cell, group, [1.0]) for cell in "ab"],
    )
    predictions = predict_labels(
        Study(spark, sources={"cell_embeddings": cells}), out, label="core"
    )
    assert (
        collect_sorted_rows(predictions, "vote_shares", "predicted", "probability")
        == [expected] * 2
    )
    assert out.latest().read_json("summary.json")["untrained_accuracy"] == accuracy


def test_saved_clusters_are_annotated_without_reclustering(spark, frame, out):
    cell_types = {"IR01_A": "T", "IR01_B": "b", "NR02_A": " B ", "NR02_B": "unknown"}
    annotations = zip(cell_types, cell_types.values(), "wxyz")
    sources = {
        "cell_annotations": frame(
            "cell_id string, cell_type string, community string", annotations
        ),
        "sample_sheet": frame(
            "sample_id string, condition string", [("IR01", "IR"), ("NR02", "NR")]
        ),
    }
    clusters = [
        *((cell, "c0") for cell in cell_types),
        ("NR02-B", "c0"),
        ("stranger", "c1"),
        ("IR01_X", None),
    ]
    out.write_all(
        {
            name: frame("cell_id string, cluster string", clusters * n)
            for name, n in (("1.csv", 1), ("2", 2))
        }
    )
    study = Study(spark, sources=sources)
    cells = annotate_clusters(
        study, out / "named", DEFAULTS, (out / "1.csv").path, "cluster"
    )
    assert cells.count() == len(clusters) and collect_sorted_rows(
        cells.select(cells.columns[4:]).distinct()
    ) == [
        ("c0", "B", 1 / 3, "NR02", 3 / 5, (3 / 5) / (3 / 7), 2 / 5),
        ("c1", None, None, "Unknown", 1, 7, None),
        (None,) * 7,
    ]
    output_df = spark.read.csv(
        ((out / "named").latest() / "communities.csv").path, header=True
    )
    assert collect_sorted_rows(output_df, "community", "cells", "community_label") == [
        ("c0", "5", "B"),
        ("c1", "1", None),
    ]
    with pytest.raises(DataQualityError, match="more than once"):
        annotate_clusters(study, out / "named", DEFAULTS, (out / "2").path, "cluster")
