"""Copy a study, injecting nulls, duplicates and edge-case rows. All added rows are synthetic test data."""

import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cytobin.sources.study import TABLES

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
LINE_SEPARATOR = "\N{LINE SEPARATOR}"
SAMPLE_DIR = "7_IR90_Met"

NULLABLE_COLUMNS = {
    "site_calls": ["chrom", "pos", "context", "mc", "cov"],
    "cell_annotations": [
        "cell_id",
        "sample_name",
        "group_name",
        "cell_type_integrated",
        "technical_batch",
    ],
    "retained_regions": ["chrom", "start_pos", "end_pos"],
    "cell_embeddings": ["sample_id", "cell_type", "latent", "before_x"],
}
TABLES_ALLOWING_DUPLICATES = (
    "site_calls",
    "qc_headers",
    "qc_provenance",
    "cell_annotations",
)


def _make_line_rows(path: str, *lines: str, step: int = 1) -> list[tuple]:
    return [(path, 1 + i * step, line) for i, line in enumerate(lines)]


def _make_listing_rows(*paths: str) -> list[tuple]:
    return [
        (path, 10, datetime(2024, 3, 1, 23, minute, tzinfo=UTC))
        for minute, path in enumerate(paths)
    ]


EXTRA_ROWS = {
    "site_calls": [
        *[
            ("IR90__EDGE", "chrT", pos, "+", "cGa", 0, 4, 1)
            for pos in (-(2**63), 0, 1, 5000, 5001, 7000, 7001)
        ],
        ("IR90__EDGE", "chrT", 9, "+", "CGA", 90, 90, 1),
        *[
            ("IR90__EDGE", "chrT", 10, "-", context, 1, 2, 1)
            for context in ("C", "CN", "cac", " CG", "")
        ],
        ("IR90__FULL", "chrT", 1, "+", "CGA", 5, 5, 1),
        ("IR90__NONE", "chrT", 1, "+", "CGA", 0, 5, 1),
        ("IR90__BARE", "chrT", 1, "+", "CGA", 0, 0, 1),
    ],
    "site_lines": [
        *_make_line_rows(
            "/incoming/IR90-FULL.tsv",
            "# note",
            "",
            "chrT\t +7 \t+\tCAA\t-0\t2",
            "chrT\t7\t+\tCGA\t2.0\t3",
        ),
        *_make_line_rows(
            "/incoming/IR90_NEW.tsv.gz",
            "chrT\t5\t+\tCGA\t1\t2\r",
            "chrT\t5\t\tcg\t1\t2\t1\tx\ty",
            step=7,
        ),
        *_make_line_rows(
            "/other/IR90__NEW.txt",
            "chrT\t6000\t+\tCGA\t3\t4",
            f"chrT\t{'9' * 19}\t+\tCGA\t1\t2",
        ),
        *_make_line_rows("no_folder", "#"),
    ],
    "coverage_lines": [
        *_make_line_rows(
            "/flat/gaps.cov",
            "chrT 5 5 0 0 1",
            "chrT\t5 5 0 0 2",
            "chrT 6 6 0 0 1",
            step=250_000,
        ),
        *_make_line_rows(
            "/flat/apart.cov.gz",
            " chrT  5 5 x 1 1 extra",
            "chrT 05 5 0 1 1",
            "chrT 5 5 0 1 1",
        ),
        *_make_line_rows("/flat/short.cov", "chrT 5", "chrT 5", "", "chrT 5 5 0 1"),
        *_make_line_rows("/flat/signed.cov", "chrT 5 5 0 +1 1"),
        *_make_line_rows("cov_dedup_probability/top.cov.gz", "chrT 5 5 0 1 1"),
    ],
    "file_listing": _make_listing_rows(
        "/rootless.cov",
        "IR90_LOOSE.allc.tsv",
        f"/deep/{SAMPLE_DIR}/sites/9_NR91_Met/sites/EDGE_allc.gz.tbi",
        f"/deep/{SAMPLE_DIR}/sites/9_NR91_Met/sites/EDGE_allc.gz",
        f"/deep/{SAMPLE_DIR}/sites/EDGE_allc.gz",
        f"/deep/x{SAMPLE_DIR}/sites/FULL_allc.gz",
        f"/spare/{SAMPLE_DIR}/cov_dedup_probability/FULL.cov.gz",
        f"/spare/{SAMPLE_DIR}/cov_dedup_probability/EDGE.cov",
        "/spare/unnamed/cov_dedup_probability/FULL.cov.gz",
        "/staged/IR90_EDGE.allc.tsv.gz",
        "/staged/IR90-EDGE.allc.tsv.gz",
        "/staged/IR90_LATE.allc.tsv.gz\n",
        "/staged2/IR90_FULL.allc.tsv.gz",
    ),
    "qc_headers": [
        (SAMPLE_DIR, header)
        for header in (
            "EDGE",
            f"a/{SAMPLE_DIR}__IR90_FULL.allc.gz.cov.cov.gz",
            "IR90___X.cov.gz.cov",
            "IR90_",
            "dir/",
            "EDGE",
        )
    ],
    "qc_provenance": [
        (SAMPLE_DIR, "min_sites", "3E+5"),
        (SAMPLE_DIR, "max_sites", " 10000000. "),
        (SAMPLE_DIR, "min_meth", "+55"),
        (SAMPLE_DIR, "max_meth", "none"),
        ("8_IR92_Met", "min_meth", "55d"),
    ],
    "sample_sheet": [(f"{WIDE_SPACE}IR90", "nr"), ("NA", "IR"), ("IR93", "None")],
    "selected_cells": [
        (-5, f"{NO_BREAK}IR90-EDGE\t"),
        (2**40, f"{SAMPLE_DIR}__EDGE"),
        (2**41, "IR90_BARE"),
        (2**42, ""),
        (2**43, f"IR90_A{LINE_SEPARATOR}B"),
        (2**44, "-P60-AC"),
    ],
    "cell_annotations": [
        ("IR90_EDGE", "IR99", "ir", f" NK{NO_BREAK}", " Y ", "#N/A N/A", None),
        (
            "IR90_COPY0",
            None,
            None,
            "\N{DNA DOUBLE HELIX}",
            None,
            None,
            ' "a\\"\tb\r\nc\rd\n ',
        ),
        (
            "IR90_COPY1",
            None,
            None,
            "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
            None,
            None,
            "\r",
        ),
        (" ", "IR90", None, "NK", None, None, "# \\"),
    ],
    "chrom_sizes": [("chrT", 7000), ("chrEmpty", 0), ("chrNegative", -5)],
    "retained_regions": [
        (-1, "chrT:5000-7000", None, 0, None),
        (10**12, "chrT_0_5000", None, None, None),
        (10**12 + 1, "chrUn_1-5000-5001", None, None, None),
        (10**12 + 2, "chrT:0-5000\n", None, None, None),
        (10**12 + 3, "chrT:0-9000", None, None, None),
    ],
    "cell_embeddings": [
        *[
            (f"IR90_COPY{i}", None, None, None, [0.0, -0.0] * 10, [1.0] * 30, 0.0, 0.0)
            for i in range(12)
        ],
        *[
            (f"IR90_COPY{i}", None, None, None, [-0.0, 0.0] * 10, [1.0] * 30, 0.0, 0.0)
            for i in range(12, 25)
        ],
        ("", None, None, None, [500.0] * 20, [-500.0] * 30, float("inf"), float("nan")),
        (
            "IR90_HOLE",
            None,
            None,
            None,
            [None] + [1.0] * 19,
            [float("-inf")] + [1.0] * 29,
            1.0,
            1.0,
        ),
        ("IR90_VOID", None, None, None, [], [None] * 30, 1.0, 1.0),
    ],
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    rng = random.Random(0)
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        for row in rows:
            row.update(
                {
                    column: None
                    for column in NULLABLE_COLUMNS.get(name, ())
                    if rng.random() < 0.03
                }
            )
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 20)
        rows += [
            dict(zip(table.column_names, row, strict=True)) for row in EXTRA_ROWS[name]
        ]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
