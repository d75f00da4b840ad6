"""Tests for writing the per-colouring panel tables of guided layouts, on synthetic cells and coordinates."""

from cytobin.plans import guided
from cytobin.sources.study import Study
from tests.comparison import collect_sorted_rows
from tests.costs import capture_stage_metrics

CELLS, WEIGHTS = 200, [1e-05, 0.5, 0.9, 1.0]


def test_each_panel_write_scans_only_its_own_rows(spark, frame, out, monkeypatch):
    cells = [(f"c{i:03d}", f"type{i % 5}", f"IR0{i % 3}", "IR") for i in range(CELLS)]
    layouts = [
        (cell[0], i * weight, -i - weight, guided.weight_tag(weight), weight)
        for i, cell in enumerate(cells)
        for weight in WEIGHTS
    ]
    layout_result = guided._GuidedLayoutResult(
        frame(
            "cell_id string, cell_type string, sample_id string, condition string",
            cells,
        ),
        frame(
            "cell_id string, umap1 double, umap2 double, weight_tag string, target_weight double",
            layouts,
        ),
        frame("cell_id string", []),
        frame("label string, label_code int", [("type0", 0)]),
        {"target_weights": WEIGHTS},
    )
    monkeypatch.setattr(guided, "_lay_out", lambda *_: layout_result)
    with capture_stage_metrics(spark) as stages:
        panels = guided.plot_guided_layouts(Study(spark, sources={}), out)
    colours = {
        cell_id: list(zip(guided.COLOURINGS, categories))
        for cell_id, *categories in cells
    }
    actual = collect_sorted_rows(
        panels,
        "cell_id",
        "x",
        "y",
        "weight_tag",
        "target_weight",
        "colouring",
        "category",
    )
    assert sorted(actual) == sorted(
        (*point, *colour) for point in layouts for colour in colours[point[0]]
    )
    assert [
        stage.inputRecords() for stage in stages if stage.outputRecords() == CELLS
    ] == [CELLS] * 12
