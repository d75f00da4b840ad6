"""Tests for aligning training metrics by epoch, with arbitrary metric names and series lengths."""

import csv
import math
from pathlib import Path

from cytobin.plans.history import publish_history
from tests.comparison import collect_sorted_rows

HISTORY_SCHEMA = "epoch int, metric string, value double"


def read_csv_rows(out) -> list[list[str]]:
    (csv_path,) = Path(out.latest().path, "history.csv").glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def test_unequal_length_series_are_null_padded_and_ties_resolve_to_earliest_epoch(
    frame, out
):
    loss = [
        (0, "loss", math.nan),
        (1, "loss", 2.0),
        (5, "loss", 1.0),
        (5, "loss", 3.0),
        (9, "loss", 2.5),
    ]
    other_rows = [
        (1, "accuracy", 0.1),
        (5, "accuracy", 0.9),
        (7, "accuracy", None),
        (None, "loss", 0.0),
        (3, None, 0.0),
    ]
    aligned = publish_history(
        frame(HISTORY_SCHEMA, loss + other_rows), out, maximized=["accuracy"]
    )
    assert collect_sorted_rows(aligned.filter("epoch > 0 OR metric_value IS NULL")) == [
        (0, "accuracy", None, False),
        (1, "accuracy", 0.1, False),
        (1, "loss", 2.0, True),
        (5, "accuracy", 0.9, True),
        (5, "loss", 2.0, False),
        (9, "accuracy", None, False),
        (9, "loss", 2.5, False),
    ]
    assert read_csv_rows(out)[:3] == [
        ["epoch", "accuracy", "loss"],
        ["0", "", "NaN"],
        ["1", "0.1", "2.0"],
    ]
    summary = out.latest().read_json("summary.json")
    expected_stats = {
        "column": "accuracy",
        "records": 2,
        "first": 0.1,
        "last": 0.9,
        "best": 0.9,
        "best_epoch": 5,
    }
    assert summary["epochs"] == 4 and summary["metrics"]["accuracy"] == expected_stats
    assert summary["metrics"]["loss"]["first"] == "nan"


def test_many_metrics_with_arbitrary_names_round_trip(frame, out):
    # Synthetic names that collide or need quoting, and more metrics than fit in a single codegen method.
    names = [
        "",
        " ",
        "epoch",
        "Loss",
        "loss",
        "loss (2)",
        'a,"b"\nc',
        "a.`b`",
        *(f"m{i}" for i in range(300)),
    ]
    records = [(i % 2, name, i / 3) for i, name in enumerate(names)]
    aligned = publish_history(frame(HISTORY_SCHEMA, records), out)
    assert collect_sorted_rows(aligned.filter("best").drop("best")) == sorted(
        records, key=repr
    )
    assert aligned.filter("metric_value IS NULL").count() == len(names)
    header, *rows = read_csv_rows(out)
    assert (
        len(rows) == 2
        and len({name.lower() for name in header}) == len(names) + 1
        and 'a,"b"\nc' in header
    )


def test_empty_history_publishes_empty_summary(frame, out):
    assert publish_history(frame(HISTORY_SCHEMA, []), out).collect() == []
    assert out.latest().read_json("summary.json") == {"epochs": 0, "metrics": {}}
