"""End-to-end tests for both workflows and the CLI."""

import pytest

from cytobin.cli import main
from cytobin.errors import DataQualityError
from cytobin.operators.catalogs import select_cell_files
from cytobin.plans.guided import plot_guided_layouts
from cytobin.plans.stages import STAGES, run_stages
from cytobin.plans.upstream import load_staged_calls, prepare_study
from cytobin.queries import counts
from cytobin.queries.sql import load_statement
from cytobin.sources.delimited import read_export
from cytobin.sources.folders import Folder
from cytobin.sources.study import Study
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.test_sources import write_files

SAMPLE_DIR = "7_IR01_Met"


@pytest.fixture
def raw_sources(tmp_path) -> dict[str, str]:
    """Write synthetic inputs with site and coverage files under separate roots, and return the source paths."""
    site_text = "chr1\t1\t+\tCGA\t0\t9\t1\nchr1\t5001\t+\tCGA\t30\t30\t1\n"
    contents = {
        f"qc/{SAMPLE_DIR}/filtered/header.txt": "A.cov.gz\n\nB.cov.gz\n",
        f"qc/{SAMPLE_DIR}/filtered/provenance.tsv": "min_sites\t3e5\nmax_sites\t1e7\nmin_meth\t55\nmax_meth\tnone\n",
        **{f"data/main/{SAMPLE_DIR}/sites/{cell}_allc.gz": site_text for cell in "ABX"},
        **{
            f"data/main/{SAMPLE_DIR}/sites/{cell}_allc.gz.tbi": "index"
            for cell in "ABX"
        },
        f"data/spare/{SAMPLE_DIR}/cov_dedup_probability/A.cov.gz": "chr1 7 7 25 1 3\n",
        "genome.sizes": "chr1\t9000\n",
    }
    folder = write_files(tmp_path / "raw", contents)
    return {
        "qc_headers": f"{folder}/qc/*/filtered/header.txt",
        "qc_provenance": f"{folder}/qc/*/filtered/provenance.tsv",
        "file_listing": f"{folder}/data",
        "chrom_sizes": f"{folder}/genome.sizes",
    }


def test_prepare_clusters_cells_and_produces_count_matrix_inputs(
    spark, raw_sources, tmp_path, out
):
    table_args = [f"--table={name}={path}" for name, path in raw_sources.items()]
    assert main(["prepare", *table_args, "--root=main", f"--out={out.path}"]) == 0
    result = (out / "clusters").latest()
    assert collect_sorted_rows(result.read("embedding"), "cell_id", "cluster") == [
        ("IR01__A", "c0"),
        ("IR01__B", "c0"),
    ]
    assert (
        main(["cluster-plots", f"--clustered={out.path}", f"--out={out.path}/figures"])
        == 0
    )
    assert (
        collect_sorted_rows(
            (out / "figures" / "plots").latest().read("tsne"), "color_position"
        )
        == [(0.0,)] * 4
    )

    sheet_path = (
        write_files(
            tmp_path / "sheet", {"samples.csv": "sample_id,condition\nIR01,IR\n"}
        )
        + "/samples.csv"
    )
    for job in ("audit", "size"):
        assert (
            main(
                [
                    job,
                    f"--prepared={out.path}",
                    f"--table=sample_sheet={sheet_path}",
                    f"--out={out.path}/{job}",
                ]
            )
            == 0
        )
    assert (out / "audit").latest().read_json("audit.json")["failures"] == [
        "sample_sheet"
    ]
    summary = (out / "size").latest().read_json("summary.json")
    assert (summary["cells"], summary["features"], summary["total_cov"]) == (2, 1, 18)


def test_root_without_site_files_falls_back_to_coverage(spark, raw_sources, out):
    study = Study(spark, sources=raw_sources)
    files_df = prepare_study(study, out, root="spare", stage_only=True)
    assert not (out / "dataset").exists()
    for _ in range(2):
        calls_df = load_staged_calls(study, files_df, out / "sites")
    assert collect_sorted_rows(calls_df, "cell_id", "pos", "mc", "cov") == [
        ("IR01__A", 7, 1, 4)
    ]


def test_reloads_only_modified_staged_files(spark, raw_sources, tmp_path, out):
    def load_calls() -> list[tuple]:
        study = Study(spark, sources=raw_sources)
        files_df = select_cell_files(study["file_listing"], None).filter(
            "root = 'main'"
        )
        return collect_sorted_rows(
            load_staged_calls(study, files_df, out), "cell_id", "cov"
        )

    load_calls()
    write_files(
        tmp_path / f"raw/data/main/{SAMPLE_DIR}/sites",
        {"A_allc.gz": "chr1\t1\t+\tCGA\t0\t7", "B_allc.gz": ""},
    )
    assert (
        load_calls()
        == load_calls()
        == [("IR01__A", 7), ("IR01__X", 30), ("IR01__X", 9)]
    )
    assert [
        version.read("files").count() for version in (out / "stamps").versions()
    ] == [3, 2]


def test_guided_plots_require_colouring_columns(spark, small_dir, out):
    with pytest.raises(DataQualityError, match="tissue"):
        plot_guided_layouts(Study(spark, small_dir), out, colourings=["tissue"])
    assert not out.exists()


def test_cli_runs_named_query_and_writes_result(spark, small_dir, out):
    path_args = [f"--data={small_dir}", f"--out={out.path}"]
    assert main(["query", "counts.tile_genomes", *path_args]) == 1
    assert main(["query", "counts.tile_genome", *path_args]) == 0
    assert out.latest().read("result").columns == [
        "chrom",
        "bin",
        "start_pos",
        "end_pos",
    ]


def test_cli_builds_vectors_from_watched_files_and_exports_counts_by_condition(
    spark, small_dir, tmp_path, out
):
    def run_job(job: str, *options: str) -> Folder:
        assert (
            main([job, *options, f"--data={small_dir}", f"--out={out.path}/{job}"]) == 0
        )
        return out / job

    region = counts.parse_regions(spark, small_dir).filter("status = 'ok'").first()
    cell = "IR01_A"
    line = f"{region.chrom}\t{region.end_pos}\t+\tCGA\t1\t3"
    landing_dir = write_files(
        tmp_path / "in",
        {f"{cell}.allc.tsv": line, "cells.csv": f"cell_no,cell_id\n1,{cell}"},
    )
    watch_output = run_job("watch", f"--landing={landing_dir}")
    vectors_output = run_job(
        "vectors",
        f"--matrix={watch_output.path}",
        f"--table=selected_cells={landing_dir}/cells.csv",
    )
    assert (
        vectors_output.latest().read("vectors").first().cov[region.feature_index] == 3
    )
    exported_df = (
        run_job("condition-counts", "NR", f"--counts={run_job('publish-counts').path}")
        .latest()
        .read("counts")
    )
    expected_sql = f"SELECT * EXCLUDE (selection) FROM ({load_statement('publish_sample_counts')}) WHERE selection = 'NR'"
    assert_same_rows(exported_df, run_sql(expected_sql, small_dir))


def test_cli_runs_check_discovery_and_labelling_jobs(
    spark, small_dir, raw_sources, out, capsys
):
    def run_job(job: str, *options: str) -> int:
        return main([job, *options, f"--data={small_dir}", f"--out={out.path}/{job}"])

    assert (
        run_job("build") == 0
        and run_job("check", "--strict", f"--matrix={out.path}/build") == 1
    )
    rules = (out / "check").latest().read_json("report.json")["rules"]
    assert {
        rule["violations"] for rule in rules if rule["subject"].startswith("matrix")
    } == {0}
    assert "rules are broken" in capsys.readouterr().err

    assert (
        run_job("discover", f"--table=file_listing={raw_sources['file_listing']}") == 0
    )
    totals_df = read_export(spark, ((out / "discover").latest() / "totals.tsv").path)
    assert collect_sorted_rows(totals_df, "kind", "files") == [
        ("coverage", "1"),
        ("index", "3"),
        ("raw_site", "3"),
    ]

    assert run_job("vote", "--set=clusters.trees=4") == 0
    votes_dir = (out / "vote").latest() / "votes"
    assert (
        run_job("name-clusters", f"--clusters={votes_dir.path}", "--column=predicted")
        == 0
    )
    assert (out / "name-clusters").latest().read("cells").count() == spark.read.parquet(
        votes_dir.path
    ).count()


def test_missing_input_error_includes_table_name(spark, tmp_path, out, capsys):
    assert main(["qc", f"--data={tmp_path}", f"--out={out.path}"]) == 1
    assert "site_calls can't be read" in capsys.readouterr().err


def test_audit_failure_aborts_strict_run_with_failed_status(
    spark, small_dir, out, capsys
):
    assert (
        main(["run", "all", "--strict", f"--data={small_dir}", f"--out={out.path}"])
        == 1
    )
    assert "audit failed" in capsys.readouterr().err
    assert (out / "logs" / "verify").latest().read_json("status.json")[
        "status"
    ] == "failed"
    assert not (out / "original").exists()


@pytest.mark.parametrize(
    "arguments",
    [["run", "polish"], ["audit", "--set=speed=1"], ["audit", "--table=cells=x"]],
)
def test_cli_rejects_unknown_stages_settings_and_tables(spark, out, arguments):
    with pytest.raises(SystemExit, match="2"):
        main([*arguments, f"--out={out.path}"])
    assert not out.exists()
