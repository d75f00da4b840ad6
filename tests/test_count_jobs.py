"""Tests for count jobs and their output stores: manifests, checksums, resumed builds and merges."""

import hashlib
from pathlib import Path

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import SparseVector
from pyspark.ml.stat import Summarizer

from cytobin.config import DEFAULTS, QcBounds
from cytobin.errors import DataQualityError, StoreConflictError
from cytobin.operators.cell_qc import evaluate_cell_qc
from cytobin.operators.counts import count_call_violations, summarize_cells
from cytobin.operators.digests import chunked_digest, ordered_digest
from cytobin.operators.matrix import choose_count_dtype, densify
from cytobin.operators.regions import index_regions
from cytobin.operators.vectors import densify_vectors, scale_vectors, to_vectors
from cytobin.plans import count_matrix
from cytobin.plans.deliveries import merge_delivery
from cytobin.sources.study import SCHEMAS, Study
from tests.comparison import assert_same_rows, with_read_counter, collect_sorted_rows

CALLS = [
    ("IR01__A", "chr1", 1, "+", "CGN", 1, 2, 1),
    ("IR01__A", "chr1", 5000, "+", "CGN", 2, 3, 1),
    ("IR01__A", "chr1", 5001, "+", "CGN", 4, 5, 1),
    ("IR01__A", "chr1", 6000, "+", "CHN", 9, 8, 1),
    ("IR01__B", "chr1", 7, "+", "CGN", 0, 70_000, 1),
    ("IR01__B", "chr1", 8, "+", "CGN", 3, 2, 1),
]
EXPECTED_MATRIX = [
    ("IR01_A", [0, 1], [3, 4], [5, 5]),
    ("IR01_B", [0], [0], [70_000]),
    ("IR01_C", [], [], []),
]


@pytest.fixture
def study(spark, frame) -> Study:
    sources = {
        "site_calls": frame(SCHEMAS["site_calls"], CALLS),
        "selected_cells": frame(
            SCHEMAS["selected_cells"], [(3, "IR01_A"), (5, "IR01_B"), (9, "IR01_C")]
        ),
        "retained_regions": frame(
            "feature_no bigint, feature string",
            [(1, "chr1-0-5000"), (4, "chr1:5000-10000")],
        ),
        "chrom_sizes": frame(SCHEMAS["chrom_sizes"], [("chr1", 9000)]),
    }
    return Study(spark, sources=sources)


def test_cell_summary_counts_all_calls_but_sums_only_requested_calls(study):
    regions = index_regions(study["retained_regions"])
    cell_stats = summarize_cells(study["site_calls"], regions, study["selected_cells"])
    assert collect_sorted_rows(cell_stats) == [
        ("IR01__A", 4, 3, 2, 4, 5),
        ("IR01__B", 2, 1, 1, 0, 70_000),
        ("IR01__C", 0, 0, 0, 0, 0),
    ]
    with pytest.raises(DataQualityError, match="calls: IR01__B mc_above_cov$"):
        count_call_violations(study["site_calls"], regions, strict=True)


def test_index_regions_supports_column_aliases_and_custom_bin_size(frame):
    schema = "feature_no int, feature string, Chromosome string, START int, chrom5k_end string"
    features = frame(
        schema, [(2, "chr1_0", "chr1", 0, "100"), (1, "chr1_3", "chr1", 300, "350")]
    )
    regions = index_regions(features, bin_size=100, strict=True)
    assert collect_sorted_rows(regions.valid) == [
        (0, "chr1_3", "chr1", 300, 350),
        (1, "chr1_0", "chr1", 0, 100),
    ]
    with pytest.raises(DataQualityError, match="chr1_3 unaligned"):
        index_regions(features, strict=True)


@pytest.mark.parametrize(
    "bounds, statuses",
    [
        (QcBounds(), ["too_few_sites", "too_few_sites"]),
        (QcBounds(None, None, None, None), ["pass", "pass"]),
        (QcBounds(1, 3, 70, 70), ["pass", "low_methylation"]),
        (QcBounds(None, 2, None, None), ["too_many_sites", "pass"]),
        (QcBounds(None, None, None, 69.9), ["high_methylation", "pass"]),
    ],
)
def test_qc_bounds_are_inclusive_and_can_be_disabled(study, bounds, statuses):
    assert [
        status
        for *_, status in collect_sorted_rows(
            evaluate_cell_qc(study["site_calls"], bounds)
        )
    ] == statuses


def test_choose_count_dtype_prevents_overflow():
    assert [choose_count_dtype(cov) for cov in (65_535, 65_536, 2**32)] == [
        "uint16",
        "uint32",
        "uint64",
    ]
    with pytest.raises(DataQualityError):
        choose_count_dtype(65_536, "uint16")


def test_verified_matrix_is_reused_unless_forced(study, out):
    matrix = count_matrix.build_matrix(
        study, out, DEFAULTS.override({"counts.calls_per_part": 4})
    )
    assert (
        collect_sorted_rows(matrix, "cell_id", "indices", "mc", "cov")
        == EXPECTED_MATRIX
    )
    summary = (out / "matrix").latest().read_json("summary.json")
    assert (summary["cells_built"], summary["max_cov"], summary["count_width"]) == (
        3,
        70_000,
        "uint32",
    )
    assert collect_sorted_rows(
        (out / "rows").read_parts("invalid_calls", "pos bigint, rule string")
    ) == [(8, "mc_above_cov")]
    assert collect_sorted_rows(
        (out / "rows").read_parts("cells_without_calls", "cell_id string")
    ) == [("IR01_C",)]

    without_calls = study.replace(site_calls="/nowhere.parquet")
    count_matrix.build_matrix(without_calls, out)
    assert len((out / "matrix").versions()) == 1
    rebuilt_matrix = count_matrix.build_matrix(
        without_calls, out, DEFAULTS.override({"force": True})
    )
    assert (
        collect_sorted_rows(rebuilt_matrix, "cell_id", "indices", "mc", "cov")
        == EXPECTED_MATRIX
    )
    assert (out / "matrix").latest().read_json("summary.json")["cells_reused"] == 3


def test_resumed_build_reuses_completed_parts_and_stores_counts_once(
    study, out, monkeypatch
):
    settings = DEFAULTS.override({"counts.calls_per_part": 4})
    count_part = count_matrix._count_part

    def interrupt_after_first_part(*args):
        if (out / "rows").versions():
            raise KeyboardInterrupt
        count_part(*args)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(count_matrix, "_count_part", interrupt_after_first_part)
        count_matrix.build_matrix(study, out, settings)
    remaining_study = study.replace(
        site_calls=study["site_calls"].filter("cell_id != 'IR01__A'")
    )
    assert (
        collect_sorted_rows(
            count_matrix.build_matrix(remaining_study, out, settings),
            "cell_id",
            "indices",
            "mc",
            "cov",
        )
        == EXPECTED_MATRIX
    )
    summary = (out / "matrix").latest().read_json("summary.json")
    assert (summary["cells_reused"], summary["cells_built"], len(summary["parts"])) == (
        1,
        2,
        2,
    )
    assert all(
        f"{out.path}/rows/" in path
        for path in count_matrix.CountMatrix.open(out).layers.inputFiles()
    )


def test_ten_part_build_scans_interleaved_calls_three_times(study, frame, out):
    cells = [f"IR01__{i}" for i in range(10)]
    rows = [
        (cell, "chr1", pos, "+", "CGA", mc, 2, 1)
        for pos, mc in ((1, 1), (5001, 2), (9, 3))
        for cell in cells
    ]
    calls, rows_read = with_read_counter(frame(SCHEMAS["site_calls"], rows))
    interleaved_study = study.replace(
        site_calls=calls,
        selected_cells=frame(SCHEMAS["selected_cells"], enumerate(cells)),
    )
    matrix = count_matrix.build_matrix(
        interleaved_study, out, DEFAULTS.override({"counts.calls_per_part": 3})
    )
    assert collect_sorted_rows(matrix, "cell_id", "mc") == [
        (cell, [1, 2]) for cell in cells
    ]
    assert collect_sorted_rows(
        (out / "rows").read_parts("invalid_calls", "cell_id string")
    ) == [*zip(cells)]
    assert len((out / "rows").parts()) == 10 and rows_read.value == 3 * len(rows)


def test_sparse_vectors_preserve_covered_zeros_and_work_with_ml_stages(study, out):
    matrix = count_matrix.build_transient_matrix(study)
    vectors = count_matrix.publish_vectors(matrix, out)
    first, second, third = sorted(vectors.collect())
    assert all(
        isinstance(row[name], SparseVector)
        for row in (first, second, third)
        for name in vectors.columns[2:]
    )
    assert (
        second.mc.indices.tolist(),
        second.mc.values.tolist(),
        third.cov.numNonzeros(),
    ) == ([0], [0], 0)
    assert (list(first.scaled_mc), list(first.scaled_cov)) == (
        [1, 1],
        pytest.approx([5 / 70_000, 1]),
    )
    assert_same_rows(densify_vectors(vectors), densify(matrix.layers, matrix.features))
    assembled = VectorAssembler(inputCols=["mc", "cov"], outputCol="both").transform(
        vectors
    )
    assert assembled.select(Summarizer.sum(assembled.both)).first()[0].tolist() == [
        3,
        4,
        70_005,
        5,
    ]
    assert (
        scale_vectors(to_vectors(matrix.layers.limit(0), 2)).columns == vectors.columns
    )


@pytest.mark.parametrize("records", [0, 1024, 2049])
def test_chunked_digest_hashes_concatenated_chunk_digests(spark, records):
    chunks = [
        "".join(f"{i}é" for i in range(start, min(start + 1024, records)))
        for start in range(0, records, 1024)
    ]
    expected = hashlib.sha256(
        "".join(hashlib.sha256(chunk.encode()).hexdigest() for chunk in chunks).encode()
    )
    actual = chunked_digest(
        spark.range(records).repartition(3), "id", "concat(id, 'é')"
    )
    assert actual == (len(chunks), expected.hexdigest())


def test_resume_rebuilds_corrupt_rows_and_reuses_valid_rows(study, frame, out):
    count_matrix.guard_store(
        count_matrix.build_manifest(count_matrix.Axes.of(study)), out
    )
    # Synthetic stored rows: one valid but different from the calls, one with the wrong cell ID, and one with mc > cov.
    stored_rows = [
        (0, "IR01_A", [1], [7], [9]),
        (1, "IR01_X", [], [], []),
        (2, "IR01_C", [0], [2], [1]),
    ]
    with (out / "rows").publish(addition=True) as part:
        part.write("rows", frame(count_matrix.ROWS_SCHEMA, stored_rows))
        Path(part.path, "rows", "deliberately-corrupt.parquet").write_bytes(
            b"not a Parquet file"
        )
    resumed_rows = collect_sorted_rows(
        count_matrix.resume_rows(study, out), "cell_index", "status", "total_cov"
    )
    assert resumed_rows == [(0, "reused", 9), (1, "built", 70_000), (2, "built", 0)]
    assert (
        collect_sorted_rows(count_matrix.resume_rows(study, out), "status")
        == [("reused",)] * 3
    )


def test_rejects_store_with_mismatched_or_missing_manifest(study, out):
    manifest = count_matrix.guard_store(
        count_matrix.build_manifest(count_matrix.Axes.of(study)), out / "known"
    )
    reordered = study.replace(
        selected_cells=study["selected_cells"].selectExpr(
            "-cell_no AS cell_no", "cell_id"
        )
    )
    with pytest.raises(StoreConflictError, match="differs in cell_digest;"):
        count_matrix.build_matrix(reordered, out / "known")
    assert (out / "known").read_json("manifest.json") == manifest
    with (out / "unknown" / "rows").publish(addition=True):
        pass
    with pytest.raises(StoreConflictError, match="no manifest"):
        count_matrix.guard_store(manifest, out / "unknown")


def test_strict_build_fails_on_invalid_calls(study, out):
    with pytest.raises(DataQualityError, match="IR01__B"):
        count_matrix.build_matrix(study, out, DEFAULTS.override({"strict": True}))
    assert not (out / "rows").versions() and not (out / "matrix").exists()


def test_merge_delivery_upserts_whole_cells_and_supports_repeated_merges(
    study, frame, out
):
    def run_merge(source: Study, lines: dict[str, str]) -> list[tuple]:
        site_lines = frame(
            SCHEMAS["site_lines"],
            [(f"/in/{cell}.tsv", 1, text) for cell, text in lines.items()],
        )
        return collect_sorted_rows(
            merge_delivery(source.replace(site_lines=site_lines), out),
            "cell_id",
            "start_pos",
            "cov",
            "origin",
        )

    delivery = {"IR01_A": "chr1\t6000\t+\tCGA\t1\t8", "IR01_N": "chr1\t1\t+\tCGA\t1\t1"}
    unchanged_row = ("IR01__B", 0, 70_000, "kept")
    replaced_row = ("IR01__A", 5000, 8, "replaced")
    assert run_merge(study, delivery) == [
        replaced_row,
        unchanged_row,
        ("IR01__N", 0, 1, "inserted"),
    ]
    without_calls = study.replace(site_calls="/nowhere.parquet")
    assert run_merge(
        without_calls, {**delivery, "IR01_N": "chr1\t1\t+\tCAA\t1\t1"}
    ) == [replaced_row, unchanged_row]
    merged_rows = run_merge(without_calls, {"IR01_M": "chr1\t1\t+\tCGA\t1\t1"})
    assert [origin for *_, origin in merged_rows] == ["kept", "kept", "inserted"]


@pytest.mark.parametrize("records", [0, 350_000])
def test_ordered_digest_collects_only_the_digest_to_the_driver(
    spark, many_partitions, monkeypatch, records
):
    df = spark.range(records).repartition(5)
    collected_rows = []

    def spy_on(method):
        def wrapper(self):
            collected_rows.extend(rows := list(method(self)))
            return rows

        return wrapper

    for name in ("collect", "toLocalIterator"):
        monkeypatch.setattr(type(df), name, spy_on(getattr(type(df), name)))
    expected = hashlib.sha256(
        "".join(f"{i}é" for i in range(records)).encode()
    ).hexdigest()
    assert ordered_digest(df, "id", "concat(id, 'é')") == expected
    assert all(row == (expected,) for row in collected_rows)
