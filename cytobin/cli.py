"""Command-line interface with one subcommand per job and common options for inputs and settings."""

import argparse
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cytobin.config import DEFAULTS, Settings
from cytobin.errors import CytobinError
from cytobin.graph.affinities import parse_target_weights
from cytobin.plans import (
    annotations,
    audit,
    bin_dataset,
    clustering,
    count_matrix,
    coverage,
    deliveries,
    discovery,
    end_to_end,
    figures,
    guided,
    history,
    ingest,
    labelling,
    latent,
    model_comparison,
    reports,
    sample_counts,
    stages,
    staging,
    upstream,
    validation,
    whitelist,
)
from cytobin.session import build_session
from cytobin.sources.delimited import read_table
from cytobin.sources.folders import Folder
from cytobin.sources.study import TABLES, Study, validate_table_names, stream_table
from cytobin.streaming import calls, files, site_files

# Jobs whose only arguments are a study, an output folder and the settings.
JOBS = {
    "discover": discovery.discover_files,
    "whitelist": whitelist.build_whitelist,
    "stage": staging.stage_inputs,
    "convert": coverage.convert_coverage,
    "ingest": ingest.ingest_sites,
    "qc": reports.report_cell_qc,
    "bins": bin_dataset.build_bins,
    "merge": deliveries.merge_delivery,
    "cluster": clustering.cluster_study,
    "cluster-coverage": clustering.cluster_coverage,
    "annotations": annotations.clean_annotation_table,
    "audit": audit.audit_inputs,
    "size": count_matrix.summarize_build,
    "build": count_matrix.build_matrix,
    "publish-counts": sample_counts.publish_counts,
    "refresh": annotations.refresh_embedding,
    "plots": figures.plot_embedding,
    "export": figures.export_embedding,
    "guided": guided.publish_guided_layouts,
    "guided-plots": guided.plot_guided_layouts,
    "cluster-and-train": end_to_end.cluster_and_correct,
}

# Streaming jobs, as name -> (source table, function that starts the stream).
STREAMS = {
    "region-counts": ("site_calls", calls.start_region_counts_stream),
    "cell-qc": ("site_calls", calls.start_cell_qc_stream),
    "site-lines": ("site_lines", calls.start_site_lines_stream),
    "indexed-files": ("file_listing", files.start_indexed_files_stream),
    "daily-arrivals": ("file_listing", files.start_daily_arrivals_stream),
}


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _open_matrix(
    study: Study, settings: Settings, path: str
) -> count_matrix.CountMatrix:
    folder = Folder(study.spark, path)
    is_streamed = (folder / "progress").exists()
    return (
        site_files.load_ingested_matrix(study, folder, settings)
        if is_streamed
        else count_matrix.CountMatrix.open(folder)
    )


def _run_train(study: Study, out: Folder, settings: Settings, matrix: str) -> DataFrame:
    """Train the batch-correction model on a count matrix and publish the latent vectors, communities and layout."""
    return latent.train_latent(_open_matrix(study, settings, matrix), out, settings)


def _run_compare(
    study: Study, out: Folder, settings: Settings, matrix: str
) -> DataFrame:
    """Compare the first two conditions by region and cell type, using an existing count matrix."""
    return reports.compare_conditions(
        study, _open_matrix(study, settings, matrix), out, settings
    )


def _run_compare_models(
    study: Study, out: Folder, settings: Settings, matrix: str
) -> DataFrame:
    """Train the configured, uncorrected and binomial models on a count matrix and compare their latent spaces."""
    return model_comparison.compare_models(
        _open_matrix(study, settings, matrix), out, settings
    )


def _run_vectors(
    study: Study, out: Folder, settings: Settings, matrix: str
) -> DataFrame:
    """Publish a count matrix as sparse vectors for pyspark.ml."""
    return count_matrix.publish_vectors(_open_matrix(study, settings, matrix), out)


def _run_history(
    study: Study, out: Folder, settings: Settings, records: str, maximize: list[str]
) -> DataFrame:
    """Pivot training metrics to one row per epoch and report the best epoch for each metric."""
    return history.publish_history(read_table(study.spark, records), out, maximize)


def _run_watch(
    study: Study, out: Folder, settings: Settings, landing: str, every: str | None
) -> DataFrame:
    """Stream raw site files (plain or gzip) from a landing folder and aggregate counts over the retained regions."""
    return site_files.start_site_files_stream(
        study, site_files.LandingZone(landing), out, settings, every
    ).finish()


def _run_encode(
    study: Study, out: Folder, settings: Settings, trained: str
) -> DataFrame:
    """Encode the cells from new site files into a trained model's latent space."""
    return latent.encode_delivery(
        study, Folder(study.spark, trained).latest() / "model", out, settings
    )


def _run_stream(
    study: Study,
    out: Folder,
    settings: Settings,
    result: str,
    landing: str,
    every: str | None,
) -> DataFrame:
    """Incrementally update a result as Parquet files arrive in a landing folder."""
    table, start_fn = STREAMS[result]
    return start_fn(
        study.replace(**{table: stream_table(study.spark, table, landing)}),
        out,
        settings,
        every,
    ).finish()


def _run_query(study: Study, out: Folder, settings: Settings, name: str) -> DataFrame:
    """Run a predefined query from `cytobin.queries` on the --data folder and write the result as Parquet."""
    try:
        query = pkgutil.resolve_name(f"cytobin.queries.{name}")
    except (ImportError, AttributeError, ValueError) as error:
        raise CytobinError(f"there is no query {name}") from error
    if settings != DEFAULTS:
        raise CytobinError(
            "ready-made queries use the default settings; run the job to change them"
        )
    with out.publish() as result:
        return result.write("result", query(study.spark, study.folder))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Subcommand-specific options are passed to its `job` as keyword arguments."""
    common = argparse.ArgumentParser(add_help=False)
    kv_args = {"action": "append", "default": [], "type": _parse_assignment}
    common.add_argument(
        "--data", metavar="FOLDER", help="the study's tables, each as <name>.parquet"
    )
    common.add_argument(
        "--prepared",
        metavar="FOLDER",
        help="take cells, regions and calls from prepare's output",
    )
    common.add_argument(
        "--table",
        metavar="NAME=PATH",
        help=f"another source for: {', '.join(TABLES)}",
        **kv_args,
    )
    common.add_argument(
        "--out", metavar="FOLDER", required=True, help="where results are published"
    )
    common.add_argument(
        "--set",
        metavar="NAME=VALUE",
        help="a setting, such as counts.bin_size=10000",
        **kv_args,
    )
    common.add_argument(
        "--conf", metavar="NAME=VALUE", help="a Spark setting", **kv_args
    )
    common.add_argument(
        "--strict",
        action="store_true",
        help="stop on violations instead of reporting them",
    )
    common.add_argument(
        "--force", action="store_true", help="assemble a complete count matrix again"
    )

    parser = argparse.ArgumentParser(
        prog="cytobin", description="Single-cell DNA-methylation jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, job: Callable[..., DataFrame]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=job.__doc__.splitlines()[0],
            description=job.__doc__,
        )
        subparser.set_defaults(job=job)
        return subparser

    prepare_cmd = add_command("prepare", upstream.prepare_study)
    prepare_cmd.add_argument("--root", help="the data root to use")
    prepare_cmd.add_argument(
        "--stage-only", action="store_true", help="stop after staging"
    )
    add_command("run", stages.run_stages).add_argument(
        "stage", choices=[*stages.STAGES, "all"]
    )
    for name, job in JOBS.items():
        add_command(name, job)
    matrix_jobs = {
        "train": _run_train,
        "compare": _run_compare,
        "compare-models": _run_compare_models,
        "vectors": _run_vectors,
    }
    for name, job in matrix_jobs.items():
        add_command(name, job).add_argument(
            "--matrix",
            metavar="FOLDER",
            required=True,
            help="from build, or from watch",
        )
    cluster_plots_cmd = add_command("cluster-plots", figures.plot_clusters)
    cluster_plots_cmd.add_argument(
        "--clustered",
        metavar="FOLDER",
        help="the output of cluster; else it runs first",
    )
    evaluate_cmd = add_command("evaluate", reports.evaluate_correction)
    evaluate_cmd.add_argument(
        "--before", metavar="PATH", help="an embedding with the uncorrected vectors"
    )
    add_command("encode", _run_encode).add_argument(
        "--trained", metavar="FOLDER", required=True, help="the output of train"
    )
    add_command("query", _run_query).add_argument(
        "name", help="module and function, such as counts.region_counts"
    )
    for name, job in (
        ("validate", clustering.validate_labels),
        ("vote", labelling.predict_labels),
    ):
        add_command(name, job).add_argument(
            "--label",
            default="cell_type",
            help="an annotation, or an embedding's column",
        )
    annotate_cmd = add_command("name-clusters", labelling.annotate_clusters)
    annotate_cmd.add_argument(
        "--clusters",
        metavar="PATH",
        help="a table of cells and clusters; else they are found first",
    )
    annotate_cmd.add_argument(
        "--column", default="community", help="the clusters' column in that table"
    )
    add_command("check", validation.check_study).add_argument(
        "--matrix", metavar="FOLDER", help="the output of build"
    )
    update_cmd = add_command("update-counts", sample_counts.update_counts)
    update_cmd.add_argument(
        "--recount",
        metavar="SAMPLE",
        action="append",
        default=[],
        help="its calls have changed",
    )
    condition_cmd = add_command("condition-counts", sample_counts.export_condition)
    condition_cmd.add_argument(
        "condition", help=f"an allowed condition, or {sample_counts.OTHER_SAMPLE}"
    )
    condition_cmd.add_argument(
        "--counts", metavar="FOLDER", required=True, help="the output of publish-counts"
    )
    history_cmd = add_command("history", _run_history)
    history_cmd.add_argument(
        "--records",
        metavar="PATH",
        required=True,
        help="a table of epoch, metric and value",
    )
    history_cmd.add_argument(
        "--maximize",
        metavar="METRIC",
        action="append",
        default=[],
        help="its highest value is best",
    )
    stream_cmd = add_command("stream", _run_stream)
    stream_cmd.add_argument("result", choices=STREAMS)
    for cmd in (stream_cmd, add_command("watch", _run_watch)):
        cmd.add_argument(
            "--landing", metavar="FOLDER", required=True, help="where new files arrive"
        )
        cmd.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, as in '1 minute'; else just catch up",
        )
    return parser


def _open_study(options: dict, settings: Settings) -> Study:
    spark = build_session(conf=dict(options.pop("conf")))
    prepared_dir = options.pop("prepared")
    sources = (
        upstream.get_prepared_tables(Folder(spark, prepared_dir), settings)
        if prepared_dir
        else {}
    )
    return Study(spark, options.pop("data"), {**sources, **dict(options.pop("table"))})


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit code is 0 on success, 1 if the job raises `CytobinError`, and 2 for a usage error."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job, out = options.pop("job"), options.pop("out")
    flags = {name: True for name in ("strict", "force") if options.pop(name)}
    try:
        settings = DEFAULTS.override({**dict(options.pop("set")), **flags})
        parse_target_weights(settings.layout.target_weights)
        validate_table_names(name for name, _ in options["table"])
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cytobin").setLevel(logging.INFO)
    try:
        study = _open_study(options, settings)
        job(study, Folder(study.spark, out), settings, **options)
    except CytobinError as error:
        print(f"cytobin: {error}", file=sys.stderr)
        return 1
    print(f"cytobin: results are in {out}")
    return 0
