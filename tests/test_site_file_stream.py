"""Tests for exactly-once streaming ingestion of raw site files, including across restarts."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from cytobin.config import DEFAULTS
from cytobin.errors import StoreConflictError
from cytobin.functions.calls import context_matches
from cytobin.operators.counts import sum_by_region
from cytobin.operators.regions import index_regions
from cytobin.plans.ingest import ingest_sites, read_quarantined_lines
from cytobin.sources.study import Study
from cytobin.streaming.site_files import (
    LandingZone,
    start_site_files_stream,
    load_ingested_matrix,
    read_stored_table,
)
from tests.comparison import collect_sorted_rows
from tests.costs import capture_stage_metrics
from tests.test_sources import write_files


def make_site_line(pos: int, mc: int, cov: int, context: str = "CGA") -> str:
    return f"chr1\t{pos}\t+\t{context}\t{mc}\t{cov}\t1\n"


@pytest.fixture
def study(spark, frame) -> Study:
    regions = frame(
        "feature_no int, feature string", [(1, "chr1:0-5000"), (2, "chr1:5000-10000")]
    )
    return Study(spark, sources={"retained_regions": regions})


def test_micro_batches_of_split_files_match_batch_ingest(
    spark, small_dir, tmp_path, out
):
    study, file_contents = Study(spark, small_dir), {}
    for path, _, line in sorted(study["site_lines"].collect()):
        file_contents[path[1:]] = f"{file_contents.get(path[1:], '')}{line}\n"
    landing = LandingZone(
        write_files(tmp_path / "in", file_contents),
        files_per_batch=len(file_contents) // 2 + 1,
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        streamed = start_site_files_stream(study, landing, out / "stream").finish()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    sites = ingest_sites(study, out / "batch").filter(context_matches("CGN"))
    expected = sum_by_region(
        sites, index_regions(study["retained_regions"]), "file_path"
    ).filter("cov > 0")
    assert (
        collect_sorted_rows(streamed, *expected.columns)
        == collect_sorted_rows(expected)
        and len((out / "stream/rows").parts()) == 2
    )
    quarantine = read_stored_table(out / "stream", "quarantine")
    assert collect_sorted_rows(quarantine) == collect_sorted_rows(
        read_quarantined_lines(out / "batch"), *quarantine.columns
    )


def test_store_rejects_changed_settings_and_strict_mode_rejects_invalid_batch(
    study, tmp_path, out
):
    (tmp_path / "in").mkdir()
    landing = LandingZone(str(tmp_path / "in"))
    assert start_site_files_stream(study, landing, out).finish().isEmpty()
    with pytest.raises(StoreConflictError, match="context"):
        start_site_files_stream(
            study, landing, out, DEFAULTS.override({"counts.context": "CHN"})
        )
    reordered = study["retained_regions"].selectExpr(
        "-feature_no AS feature_no", "feature"
    )
    with pytest.raises(StoreConflictError, match="region_digest"):
        start_site_files_stream(study.replace(retained_regions=reordered), landing, out)

    write_files(
        tmp_path / "in",
        {"A.allc.tsv": make_site_line(1, 1, 1) + make_site_line(2, 3, 2)},
    )
    with pytest.raises(StreamingQueryException, match="/A.allc.tsv 2 bad_value"):
        start_site_files_stream(
            study, landing, out, DEFAULTS.override({"strict": True})
        ).finish()
    assert read_stored_table(out, "files").isEmpty()


def test_micro_batch_has_bounded_task_count_and_driver_result_size(
    spark, study, tmp_path, out
):
    # Simulate many previously ingested files and 100 new ones.
    id_exprs = ("md5(string(id)) AS file_path", "md5(string(-id)) AS cell_id")
    with (out / "rows").publish() as part:
        part.write("files", spark.range(60_000).selectExpr(*id_exprs, "1L AS accepted"))
    landing = LandingZone(
        write_files(
            tmp_path / "in",
            {f"IR01_{i}.allc.tsv": make_site_line(1, 1, 1) for i in range(100)},
        )
    )
    with patch("cytobin.streaming.site_files.guard_store"), capture_stage_metrics(
        spark
    ) as stages:
        job = start_site_files_stream(study, landing, out)
        assert [query.id for query in spark.streams.active] == [job.queries[0].id]
        job.queries[0].awaitTermination()
    assert job.read().count() == 100
    assert max(stage.numTasks() for stage in stages) <= max(
        50, 2 * spark.sparkContext.defaultParallelism
    )
    assert sum(stage.resultSize() for stage in stages) < 1_500_000
