"""Tests for reporting and enforcing data quality rules. All violations are injected deliberately."""

import pytest
from pyspark.sql import functions as F

from cytobin.config import DEFAULTS
from cytobin.errors import DataQualityError
from cytobin.operators.rules import (
    check_rules,
    enforce_rules,
    rules_from_status_column,
    translate_rule_errors,
)
from cytobin.plans.count_matrix import ROWS_SCHEMA
from cytobin.plans.validation import check_study
from cytobin.sources.study import SCHEMAS, Study
from tests.comparison import with_read_counter, collect_sorted_rows


@pytest.fixture
def axes(frame) -> dict:
    return {
        "selected_cells": frame(
            SCHEMAS["selected_cells"],
            enumerate(["IR01_A", "IR01_B", "NR09_A", "stranger"]),
        ),
        "retained_regions": frame(
            "feature_no int, feature string",
            [(1, "chr1:0-5000"), (2, "chr1:7-9"), (3, "x")],
        ),
    }


def broken_rules(report) -> dict:
    return {
        (subject, rule): (count, examples)
        for subject, rule, count, examples in report.collect()
        if count
    }


def test_rules_share_one_scan_and_report_ten_smallest_distinct_examples(
    spark, many_partitions
):
    df = spark.range(0, 3000, 1, 4).selectExpr(
        "id", "nullif(string(id % 1000), '0') AS name", "'ok' AS state"
    )
    tracked_df, rows_read = with_read_counter(df)
    rules = {
        "always": F.lit(True),
        "weighted": F.expr("IF(id IN (0, 7, 1007), id + 1, NULL)"),
        "unnamed": F.expr("id = 0"),
        **rules_from_status_column("state", "never"),
    }
    assert collect_sorted_rows(check_rules(tracked_df, rules, "name")) == [
        ("always", 3000, sorted(map(str, range(1, 1000)))[:10]),
        ("never", 0, []),
        ("unnamed", 1, []),
        ("weighted", 1 + 8 + 1008, ["7"]),
    ]
    assert rows_read.value == 3000
    assert (
        collect_sorted_rows(
            check_rules(df.limit(0), rules, "name"), "violations", "examples"
        )
        == [(0, [])] * 4
    )


def test_enforce_rules_passes_valid_rows_and_raises_despite_downstream_filter(
    spark, out
):
    stored_df = out.write(
        "rows", spark.range(10).selectExpr("id", "nullif(id, 7) AS value")
    )
    assert (
        enforce_rules(stored_df, {"negative": F.expr("value < 0")}, "id").count() == 10
    )
    validated_df = enforce_rules(
        stored_df,
        {"negative": F.expr("value < 0"), "missing": F.expr("value IS NULL")},
        "id",
    )
    with pytest.raises(
        DataQualityError, match="^missing is broken by 7$"
    ), translate_rule_errors():
        validated_df.filter("value = 1").collect()


def test_check_study_scans_each_table_once_and_strict_mode_fails_after_reporting(
    spark, frame, axes, out
):
    calls = [
        ("A", 1, 1, 2),
        ("A", 0, 1, 2),
        ("A", 0, 1, 2),
        ("B", 1, 3, 2),
        ("X", 1, 3, 2),
        ("B", 6000, 1, 1),
    ]
    site_lines = ["", "cut", "chr1\t1\t+\tCGA\tx\t1", "chr1\t1\t+\tCAA\tx\t1"]
    coverage = {
        "/a/A.cov": "chr1 1 1 0 0 1",
        "/b/A.cov.gz": "chr1 1 1 0 0 1",
        "/B.cov": "chr1 1 1 0 x 1",
    }
    rows = {
        "site_calls": [
            (f"IR01__{cell}", "chr1", pos, "+", "CGA", mc, cov, 1)
            for cell, pos, mc, cov in calls
        ],
        "site_lines": [
            ("/A.tsv", line_no, text) for line_no, text in enumerate(site_lines, 1)
        ],
        "coverage_lines": [(path, 1, text) for path, text in coverage.items()],
        "cell_embeddings": [("p", [0.0] * 20, None), ("q", [0.0], [float("nan")] * 30)],
    }
    schemas = {
        **SCHEMAS,
        "cell_embeddings": "cell_id string, latent array<float>, uncorrected array<float>",
    }
    tracked = {
        name: with_read_counter(frame(schemas[name], table_rows))
        for name, table_rows in rows.items()
    }
    sheet = frame(
        "sample_id string, condition string",
        [("IR01", "IR"), (None, "NR"), ("NR09", "?")],
    )
    study = Study(
        spark,
        sources={
            **axes,
            "sample_sheet": sheet,
            **{name: pair[0] for name, pair in tracked.items()},
        },
    )
    settings = DEFAULTS.override({"design.ir_samples": 1})

    report = check_study(study, out, settings)
    assert report.count() == 33 and broken_rules(report) == {
        ("site_file", "short_lines"): (2, ["/A.tsv"]),
        ("site_file", "non_integer"): (1, ["/A.tsv"]),
        ("coverage_file", "duplicate_cell"): (2, ["/a/A.cov", "/b/A.cov.gz"]),
        ("coverage_file", "bad_number"): (1, ["/B.cov"]),
        ("region", "unparseable"): (1, ["x"]),
        ("region", "unaligned"): (1, ["chr1:7-9"]),
        ("call", "bad_position"): (2, ["IR01__A"]),
        ("call", "mc_above_cov"): (2, ["IR01__B", "IR01__X"]),
        ("cell", "unknown_sample"): (1, ["stranger"]),
        ("cell", "unknown_condition"): (1, ["NR09_A"]),
        ("cell", "no_counts"): (1, ["IR01_B"]),
        ("sample", "empty_id"): (1, [""]),
        ("sample", "bad_condition"): (1, ["NR09"]),
        ("design", "sample_numbers"): (1, ["NR"]),
        ("latent", "wrong_length"): (1, ["q"]),
        ("uncorrected", "missing"): (1, ["p"]),
        ("uncorrected", "not_finite"): (1, ["q"]),
    }
    assert all(
        rows_read.value == len(rows[name]) for name, (_, rows_read) in tracked.items()
    )
    cell_counts = out.latest().read_json("report.json")["selected_cells"]
    assert cell_counts == {
        "cell_type": {"Unannotated": 4},
        "condition": {"IR": 2, "Unknown": 2},
    }

    with pytest.raises(
        DataQualityError, match="for region, unparseable is broken 1 .* by x$"
    ):
        check_study(
            Study(spark, sources=axes), out, settings.override({"strict": True})
        )
    assert out.latest().read_json("report.json")["broken_rules"] == 2


def test_check_study_validates_matrix_rows_and_shape(spark, frame, axes, out):
    cases = {
        "sound": ([0, 1], [0, 2], [1, 2]),
        "missing_layer": ([0], None, [1]),
        "unequal_lists": ([0], [1, 1], [1]),
        "impossible_counts": ([0, 1], [0, 2], [1, 1]),
        "unknown_region": ([2], [0], [1]),
        "unordered_regions": ([1, 1], [0, 0], [1, 1]),
        "repeated_row": ([], [], []),
    }
    rows = [(i, name, *arrays) for i, (name, arrays) in enumerate(cases.items())]
    cells = frame(
        "cell_index bigint, cell_id string",
        enumerate([*cases, "wrong_cell", "missing_row"]),
    )
    with (out / "built/rows").publish() as part, (
        out / "built/matrix"
    ).publish() as version:
        part.write(
            "rows",
            frame(ROWS_SCHEMA, [*rows, rows[-1], (len(cases), "another", [], [], [])]),
        )
        version.write_all(
            {"cells": cells, "regions": frame("feature_index bigint", [(0,)])}
        )
        metadata = {"cells": 9, "features": 2, "context": "CGN", "bin_size": 5000}
        version.write_json("summary.json", {**metadata, "parts": [part.name]})
    report = check_study(
        Study(spark, sources=axes), out / "report", matrix=(out / "built").path
    )
    expected = {
        ("matrix_row", name): (1, [name])
        for name in [*list(cases)[1:], "wrong_cell", "missing_row"]
    }
    expected["matrix", "wrong_shape"] = 1, ["features"]
    assert broken_rules(report.filter("subject != 'region'")) == expected
