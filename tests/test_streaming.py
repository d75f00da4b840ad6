"""Streaming tests that simulate a crash by restarting each job between batches and replaying its last batch."""

from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cytobin.config import DEFAULTS
from cytobin.sources.study import SCHEMAS, Study, stream_table
from cytobin.streaming import calls, files
from tests.comparison import collect_sorted_rows
from tests.costs import capture_stage_metrics

SITES_DIR = "/main/7_IR01_Met/sites"


def make_site_call(
    cell: str, pos: int, mc: int, cov: int, context: str = "CGA"
) -> tuple:
    return (f"IR01__{cell}", "chr1", pos, "+", context, mc, cov, 1)


def march_timestamp(day: int) -> datetime:
    return datetime(2024, 3, day, 23, tzinfo=UTC)


@pytest.fixture
def follow(spark, frame, tmp_path, out):
    def run_with_replay(
        start_stream,
        table_name: str,
        batches: list[list[tuple]],
        settings=DEFAULTS,
        **static_sources,
    ):
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        for batch_id, rows in enumerate(batches):
            pq.write_table(
                frame(SCHEMAS[table_name], rows).toArrow(),
                landing_dir / f"{batch_id}.parquet",
            )
            for commit_file in (
                (f"{batch_id - 1}", f".{batch_id - 1}.crc") if batch_id else ()
            ):
                Path(out.path, "progress", "commits", commit_file).unlink()
            study = Study(
                spark,
                sources={
                    table_name: stream_table(spark, table_name, str(landing_dir)),
                    **static_sources,
                },
            )
            result_df = start_stream(study, out, settings).finish()
        return result_df

    return run_with_replay


def test_region_counts_keep_zero_coverage_calls_and_are_idempotent_on_replay(
    follow, frame, out
):
    batches = [
        [
            make_site_call("A", 1, 0, 0),
            make_site_call("B", 1, 1, 2),
            make_site_call("B", 1, 1, 2),
            make_site_call("C", 1, 0, 0),
            make_site_call("X", 1, 1, 1),
        ],
        [
            make_site_call("A", 2, 1, 3),
            make_site_call("B", 9, 0, 1),
            make_site_call("B", 9, 5, 1),
        ],
    ]
    counts_df = follow(
        calls.start_region_counts_stream,
        "site_calls",
        batches,
        selected_cells=frame(
            SCHEMAS["selected_cells"],
            enumerate(["IR01_A", "IR01-A", "IR01_B", "IR01_C"]),
        ),
        retained_regions=frame("feature_no int, feature string", [(1, "chr1:0-5000")]),
    )
    assert collect_sorted_rows(counts_df) == [
        ("IR01__A", 0, 1, 3, 2),
        ("IR01__B", 0, 2, 5, 3),
    ]
    assert collect_sorted_rows(out.read("quarantine"), "cell_id", "rule") == [
        ("IR01__B", "mc_above_cov")
    ]


def test_cell_qc_counts_distinct_sites_and_sums_all_reads(follow, out):
    batches = [
        [make_site_call("A", 1, 0, 1), make_site_call("B", 1, 1, 1, "CAA")],
        [make_site_call("A", 1, 2, 2), make_site_call("A", 2, 1, 1)],
    ]
    qc_df = follow(
        calls.start_cell_qc_stream,
        "site_calls",
        batches,
        DEFAULTS.override({"qc.min_sites": 2}),
    )
    assert collect_sorted_rows(qc_df) == [
        ("IR01__A", 2, 75.0, "pass"),
        ("IR01__B", 0, None, "too_few_sites"),
    ]
    assert not Path(out.path, "progress", "state").exists()


def test_joins_files_to_indexes_across_restart(follow):
    first_sizes = {
        "A_allc.gz": 9,
        "B_allc.gz.tbi": 9,
        "C_allc.gz": 9,
        "D_allc.gz": 0,
        "D_allc.gz.tbi": 9,
    }
    second_sizes = {
        "A_allc.gz.tbi": 9,
        "B_allc.gz": 9,
        "C_allc.gz.tbi": 0,
        "E_allc.gz.tbi": 9,
    }
    batches = [
        [
            (f"{SITES_DIR}/{name}", size, march_timestamp(day))
            for name, size in sizes.items()
        ]
        for day, sizes in ((1, first_sizes), (20, second_sizes))
    ]
    indexed_df = follow(files.start_indexed_files_stream, "file_listing", batches)
    assert collect_sorted_rows(
        indexed_df.selectExpr("cell_id", "unix_seconds(ready_at)", "stale_index")
    ) == [
        ("IR01__A", march_timestamp(20).timestamp(), False),
        ("IR01__B", march_timestamp(20).timestamp(), True),
        ("IR01__D", march_timestamp(1).timestamp(), False),
    ]


def test_late_files_are_counted_by_utc_event_date(follow):
    batches = [
        [
            (f"{SITES_DIR}/A_allc.gz", 1, march_timestamp(1)),
            (f"{SITES_DIR}/B_allc.gz", 2, march_timestamp(25)),
        ],
        [
            (f"{SITES_DIR}/again/A_allc.gz", 4, march_timestamp(1)),
            (f"{SITES_DIR}/notes.txt", 8, march_timestamp(1)),
        ],
    ]
    arrivals_df = follow(
        files.start_daily_arrivals_stream,
        "file_listing",
        batches,
        DEFAULTS.override({"use_whitelist": False}),
    )
    assert collect_sorted_rows(arrivals_df) == [
        (date(2024, 3, 1), "IR01", 2, 5, 2),
        (date(2024, 3, 25), "IR01", 1, 2, 1),
    ]


def test_cell_qc_scales_task_count_with_batch_size(follow, spark, out, monkeypatch):
    monkeypatch.setattr("cytobin.scaling.keys._ROWS_PER_TASK", 200, raising=False)
    batch = [
        make_site_call("A", 64 * block_index + 1, 1, 2) for block_index in range(1500)
    ]
    with capture_stage_metrics(spark) as stages:
        qc_rows = collect_sorted_rows(
            follow(calls.start_cell_qc_stream, "site_calls", [batch, batch[:700]])
        )
    assert qc_rows == [("IR01__A", 1500, 50.0, "too_few_sites")]
    assert max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages) <= 200
