"""Test queries end to end on a small synthetic study against hand-computed expected rows."""

from math import log

import pytest

from cytobin.queries import annotations, counts, inputs, methylation
from cytobin.sources.study import SCHEMAS
from tests.comparison import run_queries_concurrently

A, B, C = "IR01__A", "IR01__B", "NR02__C"
RUN, FAILED_RUN = "7_IR01_Met", "7_NR02_Met"
SITES = f"/main/{RUN}/sites"
NESTED = "cov_dedup_probability"

FILES = [
    *(f"{SITES}/{name}" for name in ("A_allc.gz", "A_allc.gz.tbi", "B_allc.gz")),
    *("/flat/IR01__A.cov", "/flat/IR01__A.cov.gz", f"/flat/{RUN}/{NESTED}/B.cov.gz"),
    *(f"/spare/{RUN}/{NESTED}/B.cov.gz", f"/spare/misc/{NESTED}/B.cov.gz"),
    *(
        f"/staged/{name}.allc.tsv.gz"
        for name in ("IR01_A", "IR01-A", "IR01_B", "IR01_X")
    ),
    "/staged/NR02_C.allc.tsv",
]
CALLS = [
    (A, 1, "CGA", 2, 2),
    (B, 5000, "cgt", 0, 2),
    (C, 7, "CGA", 1, 2),
    (C, 5001, "CGA", 0, 70_000),
    (A, 2, "CGA", 3, 2),
    (A, 3, "CAC", 1, 4),
    (A, 4, "CN", 0, 1),
    (A, 5, "C", 1, 1),
    ("IR01__X", 1, "CAC", 1, 1),
]
SITE_LINES = [
    "# note",
    "chr1\t1\t+\tCAA\tx\t1",
    "chr9\t1\t+\tCGA\t2\t1",
    "chr1\t1\t+\tcg\t2\t1",
    "",
    "chr1\t1.0\t+\tCG\t0\t1",
]
COVERAGE_LINES = [
    "chr1 5 5 0 1 1",
    "chr1 6 6 0 1 1",
    "chr1 6 6 9 1 1",
    "chr1 05 5 0 1 1",
    "chr1 5 5 0 1",
]
RECORDED_QC_SETTINGS = {
    "min_sites": "3e5",
    "max_sites": " 10000000",
    "min_meth": "55.0",
    "max_meth": "none",
}

TABLES = {
    "site_calls": [
        (cell, "chr1", pos, "+", context, mc, cov, 1)
        for cell, pos, context, mc, cov in CALLS
    ],
    "site_lines": [
        *(("/a.tsv", line_no, text) for line_no, text in enumerate(SITE_LINES, 1)),
        ("/b.tsv", 1, "#"),
    ],
    "coverage_lines": [
        *(("/a.cov", line_no, text) for line_no, text in enumerate(COVERAGE_LINES, 1)),
        ("/b.cov", 1, "chr1 5"),
    ],
    "file_listing": [(path, 9, None) for path in FILES],
    "qc_headers": [(RUN, "A"), (RUN, "IR01_A.cov"), (RUN, "B"), (FAILED_RUN, "C")],
    "qc_provenance": [
        *((RUN, *setting) for setting in RECORDED_QC_SETTINGS.items()),
        *(
            (FAILED_RUN, *setting)
            for setting in (
                ("min_meth", "50"),
                ("min_meth", "55"),
                ("max_meth", "None"),
            )
        ),
    ],
    "selected_cells": list(
        enumerate(["IR01_A", "IR01-A", "IR01_B", "NR02_C", "stranger"])
    ),
    "retained_regions": list(
        enumerate(["chr1:0-5000", "chr1:5000-10000", "chr2:0-5000", "chr2_0_10"])
    ),
    "sample_sheet": [("IR01", "IR"), ("NR02", "NR"), ("NR03", "NR"), (" NR03", "NR")],
    "cell_annotations": [
        (A, "T", None),
        (B, "T", " Yes"),
        (C, "B", "no"),
        ("IR01_X", "T", ""),
        ("IR01-X", "B", ""),
    ],
    "cell_embeddings": [(A, "T"), (C, "T"), ("IR01_X", "T"), (B, None)],
}
OTHER_SCHEMAS = {
    "retained_regions": "feature_no bigint, feature string",
    "sample_sheet": "sample_id string, condition string",
    "cell_annotations": "cell_id string, cell_type string, exclude_from_main_analysis string",
    "cell_embeddings": "cell_id string, cell_type string",
}

# Region 0 has methylated counts of 2, 0 and 1 at coverage 2, giving a rate of 1/2 and a dispersion of 1, clamped to
# 0.99. Two reads then have the same methylation state with probability (1 + 0.99) / 2.
AGREEING, DIFFERING = log(1.99 / 4), log(0.01 / 2)

EXPECTED = {
    inputs.provenance_match: [
        (RUN, True, True, True, True, True),
        (FAILED_RUN, False, False, True, False, False),
    ],
    inputs.whitelist_by_sample: [("IR01", 2, 3)],
    inputs.coverage_file_catalog: [
        ("/flat/IR01__A.cov", "flat", "flat", A, "duplicate"),
        ("/flat/IR01__A.cov.gz", "flat", "flat", A, "duplicate"),
        (f"/spare/{RUN}/{NESTED}/B.cov.gz", "spare", "nested", B, "ok"),
        (f"/spare/misc/{NESTED}/B.cov.gz", "spare", "nested", None, "no_sample"),
    ],
    inputs.source_reconciliation: [
        ("flat", "coverage", 2, 1, 0, 0, 0, 0, 2, False),
        ("main", "sites", 2, 2, 1, 1, 1, 0, 1, False),
        ("spare", "coverage", 1, 1, 1, 1, 1, 0, 1, False),
    ],
    inputs.cell_file_match: [
        (A, 2, 2, "ambiguous", None),
        (B, 1, 1, "matched", "/staged/IR01_B.allc.tsv.gz"),
        ("IR01__X", 0, 1, "extra", "/staged/IR01_X.allc.tsv.gz"),
        (C, 1, 0, "missing", None),
        ("stranger", 1, 0, "missing", None),
    ],
    inputs.coverage_duplicates: [
        ("/a.cov", "chr1", "5", 2, 1, 5, False, True),
        ("/a.cov", "chr1", "6", 2, 2, 3, True, False),
    ],
    inputs.check_site_files: [
        ("/a.tsv", 1, 4, 1, 1, 1, 4, False),
        ("/b.tsv", 1, 0, 0, 0, 0, None, True),
    ],
    inputs.duplicate_keys: [
        ("annotation", "IR01__X", 2),
        ("region", "chr2:0", 2),
        ("sample", "NR03", 2),
        ("site_file", A, 2),
        ("whitelist", A, 2),
    ],
    counts.non_cg_region_counts: [("CAC", A, 0, 1, 4, 1), ("CHN", A, 0, 1, 5, 2)],
    counts.dense_count_layers: [
        (0, "IR01_A", [2, 0], [2, 0]),
        (1, "IR01-A", [2, 0], [2, 0]),
        (2, "IR01_B", [0, 0], [2, 0]),
        (3, "NR02_C", [1, 0], [2, 70_000]),
        (4, "stranger", [0, 0], [0, 0]),
    ],
    counts.build_summary: [(5, 2, 4, 3, 70_006, 2, 70_000, "uint32", 80)],
    counts.publish_sample_counts: [
        ("IR", "IR01", A, 0, "chr1:0-5000", 2, 2, 1),
        ("IR", "IR01", B, 0, "chr1:0-5000", 0, 2, 1),
        ("NR", "NR02", C, 0, "chr1:0-5000", 1, 2, 1),
        ("NR", "NR02", C, 1, "chr1:5000-10000", 0, 70_000, 1),
    ],
    annotations.annotation_stats: [(3, 2, 4, 1, 0.8, 4, 3, 1, 1, 1, 3)],
    annotations.label_value_counts: [
        *(
            ("cell_type", *row)
            for row in (("B", 1, 0.2), ("T", 3, 0.6), ("Unannotated", 1, 0.2))
        ),
        *(
            ("condition", *row)
            for row in (("IR", 3, 0.6), ("NR", 1, 0.2), ("Unknown", 1, 0.2))
        ),
        *(
            ("sample_id", *row)
            for row in (("IR01", 3, 0.6), ("NR02", 1, 0.2), ("Unknown", 1, 0.2))
        ),
    ],
    annotations.cell_type_composition: [
        ("IR01", "B", 0, 0, 0),
        ("IR01", "T", 2, 1, 1.5),
        ("NR02", "B", 1, 1, 3),
        ("NR02", "T", 0, 0, 0),
    ],
    annotations.annotation_changes: [
        *(("T", new_type, 1, 1 / 3) for new_type in ("B", "T", "Unannotated")),
        ("Unannotated", "T", 1, 1),
    ],
    methylation.pseudobulk_counts: [
        ("IR01", "IR", "T", 0, 1, 2, 2, 1),
        ("NR02", "NR", "B", 0, 1, 1, 2, 0.5),
        ("NR02", "NR", "B", 1, 1, 0, 70_000, 0),
    ],
    methylation.count_log_likelihood: [
        (A, 1, -log(4), AGREEING),
        (B, 1, -log(4), AGREEING),
        (C, 2, -log(2), DIFFERING),
    ],
    methylation.region_log_likelihood: [
        (0, 3, -log(32), 2 * AGREEING + DIFFERING),
        (1, 1, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, frame, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        frame((SCHEMAS | OTHER_SCHEMAS)[name], rows).coalesce(1).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    with run_queries_concurrently(spark, str(data_dir), EXPECTED) as futures:
        yield futures


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(query, results):
    rows = sorted(
        (tuple(row.values()) for row in results[query].result().to_pylist()), key=repr
    )
    assert rows == [
        tuple(pytest.approx(value) for value in row) for row in EXPECTED[query]
    ]
