"""Tests for the long-format count table partitioned by sample: read results and partition pruning."""

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cytobin.config import DEFAULTS
from cytobin.errors import DataQualityError, StoreConflictError
from cytobin.plans.sample_counts import (
    SampleCounts,
    export_condition,
    publish_counts,
    update_counts,
)
from cytobin.sources.folders import Folder
from cytobin.sources.study import SCHEMAS, Study
from tests.comparison import iter_parquet_scans, collect_sorted_rows

SAMPLE_SHEET_SCHEMA = "sample_id string, condition string"

# Synthetic sample IDs that tend to get mangled when used as partition directory names.
SAMPLES = [
    "007",
    "7",
    "a/b=c%20",
    " padded ",
    "γ" * 300,
    "ir01",
    "__HIVE_DEFAULT_PARTITION__",
]
CELLS = [f"IR01__{i}" for i in range(len(SAMPLES) + 1)] + ["stranger"]


@pytest.fixture(scope="module")
def study(spark, frame) -> Study:
    calls = [
        (cell, "chr1", pos, "+", "CGA", 1, 2 + i, 1)
        for i, cell in enumerate(CELLS)
        for pos in (1, 2)
    ]
    sources = {
        "site_calls": frame(
            SCHEMAS["site_calls"],
            [*calls, ("IR01__0", "chr1", 3, "+", "CGA", None, 1, 1)],
        ),
        "selected_cells": frame(
            SCHEMAS["selected_cells"], enumerate([*CELLS, "IR01-0"])
        ),
        "retained_regions": frame(
            "feature_no int, feature string", [(1, "chr1:0-5000"), (2, "chr2:0-5000")]
        ),
        "cell_annotations": frame(
            "cell_id string, sample_id string, condition string",
            zip(CELLS, SAMPLES, "NR" * 9),
        ),
    }
    return Study(spark, sources=sources)


@pytest.fixture(scope="module")
def published(study, tmp_path_factory) -> Folder:
    folder = Folder(study.spark, str(tmp_path_factory.mktemp("published")))
    publish_counts(study, folder)
    return folder


def count_scanned_partitions(df) -> int:
    """Execute the query, assert it uses dynamic partition pruning, and return the number of partitions scanned."""
    scans = list(iter_parquet_scans(df))
    assert all("dynamicpruning" in scan.partitionFilters().toString() for scan in scans)
    return sum(scan.metrics().apply("numPartitions").value() for scan in scans)


def test_arbitrary_sample_ids_round_trip_and_cell_counts_are_deduplicated(published):
    store = SampleCounts.open(published)
    samples = [*SAMPLES, "IR01", "Unknown"]
    rows = [
        (sample, cell, 0, "chr1:0-5000", 2, 4 + 2 * i, 2)
        for i, (sample, cell) in enumerate(zip(samples, CELLS))
    ]
    assert collect_sorted_rows(store.of_samples(*samples, "absent")) == sorted(
        rows, key=repr
    )
    assert (
        collect_sorted_rows(store.of_samples("7")) == [rows[1]]
        and store.of_samples().isEmpty()
    )
    assert (
        store.folder.read("cells").count(),
        store.folder.read("regions").count(),
    ) == (len(CELLS) + 1, 2)


def test_read_by_condition_prunes_partitions_using_current_sample_sheet(
    published, study, frame, out
):
    store = SampleCounts.open(published)
    files_before = sorted(Path(published.path).rglob("*"))
    condition_dfs = store.by_condition(
        frame(
            SAMPLE_SHEET_SCHEMA,
            [("007", "ir"), ("IR01", "NR"), ("ir01", "NR"), ("7", "IR"), ("7", "IR")],
        )
    )
    assert {
        name: count_scanned_partitions(df) for name, df in condition_dfs.items()
    } == {"IR": 1, "NR": 2, "other": 6}
    assert collect_sorted_rows(condition_dfs["NR"], "sample_id") == [
        ("IR01",),
        ("ir01",),
    ]

    corrected = study.replace(
        sample_sheet=frame(SAMPLE_SHEET_SCHEMA, [("Unknown", "IR"), ("absent", "NR")])
    )
    assert collect_sorted_rows(
        export_condition(corrected, out, DEFAULTS, published.path, "IR"), "cell_id"
    ) == [("stranger",)]
    assert store.by_condition(corrected["sample_sheet"])["NR"].isEmpty()
    assert sorted(Path(published.path).rglob("*")) == files_before


def test_incremental_update_recounts_only_affected_samples_and_matches_full_rebuild(
    study, frame, out
):
    publish_counts(study, out / "updated")
    # One cell moves to another sample, one is dropped, and one has higher sequencing depth.
    changed = study.replace(
        cell_annotations=study["cell_annotations"].replace("007", "7", "sample_id"),
        selected_cells=study["selected_cells"].filter("cell_id != 'stranger'"),
        site_calls=study["site_calls"].union(
            study["site_calls"].filter("cell_id = 'IR01__5'")
        ),
    )
    store = update_counts(changed, out / "updated", recount=["ir01"])
    assert collect_sorted_rows(store.folder.read("counts"), "cell_id") == [
        ("IR01__0",),
        ("IR01__1",),
        ("IR01__5",),
    ]
    condition_dfs = store.by_condition(frame(SAMPLE_SHEET_SCHEMA, []))
    assert collect_sorted_rows(condition_dfs["other"]) == collect_sorted_rows(
        publish_counts(changed, out / "new").of_samples(*SAMPLES, "IR01")
    )
    assert count_scanned_partitions(condition_dfs["other"]) == 7
    assert (
        update_counts(changed, out / "updated").folder.read_json("summary.json")[
            "samples_counted"
        ]
        == 0
    )
    with pytest.raises(StoreConflictError, match="context"):
        update_counts(
            study, out / "updated", DEFAULTS.override({"counts.context": "CHN"})
        )


def test_verify_detects_modified_and_invalid_counts(study, out):
    version = publish_counts(study, out).folder
    parquet_path = next(Path(version.path, "counts", "sample_no=0").glob("*.parquet"))
    original = pq.ParquetFile(parquet_path).read()
    parquet_path.with_name(f".{parquet_path.name}.crc").unlink()
    # Overwrite one file with deliberately corrupted copies.
    for corrupted, error_pattern in (
        (
            original.drop_columns("cov").append_column(
                "cov", pc.add(original["cov"], 1)
            ),
            "in cov, checksum",
        ),
        (
            original.drop_columns("mc").append_column("mc", pc.add(original["cov"], 1)),
            "impossible_counts .* IR01__3",
        ),
        (original.drop_columns("mc"), "missing_layer"),
    ):
        pq.write_table(corrupted, parquet_path)
        with pytest.raises(DataQualityError, match=error_pattern):
            SampleCounts.open(out).verify()


def test_strict_mode_fails_during_scan_and_publishes_nothing(study, out):
    with pytest.raises(DataQualityError, match="missing_number is broken by IR01__0"):
        publish_counts(study, out, DEFAULTS.override({"strict": True}))
    assert not out.versions()


def test_study_without_counts_publishes_empty_store(study, frame, out):
    store = publish_counts(
        study.replace(site_calls=study["site_calls"].filter("pos > 9")), out
    )
    assert all(
        df.isEmpty()
        for df in store.by_condition(frame(SAMPLE_SHEET_SCHEMA, [])).values()
    )
