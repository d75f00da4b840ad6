"""Run the upstream workflow, which builds and clusters the bin dataset from QC headers and raw files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytobin.config import DEFAULTS, Settings
from cytobin.errors import DataQualityError
from cytobin.functions.paths import (
    COMPRESSED_SITE_SUFFIX,
    COVERAGE_SUFFIXES,
    root_folder,
)
from cytobin.plans.clustering import cluster_study
from cytobin.plans.coverage import convert_coverage, converted_cells, converted_sites
from cytobin.plans.ingest import ingest_sites, read_ingested_sites
from cytobin.plans.staging import MANIFEST_SCHEMA, stage_inputs
from cytobin.plans.whitelist import build_whitelist
from cytobin.scaling.keys import iter_parts
from cytobin.sources.folders import Folder
from cytobin.sources.raw_files import read_lines, with_locations
from cytobin.sources.study import Study

# Batch size: load progress is checkpointed after this many files.
FILES_PER_PART = 100_000

# File metadata recorded at load time and used for change detection.
_FILE_STATE_COLUMNS = ("cell_id", "size_bytes", "modified_at")
_FILE_STATE_SCHEMA = (
    "cell_id string, size_bytes bigint, modified_at timestamp, load_no int"
)


def _staged_path(settings: Settings, suffix: str) -> Column:
    """Build the staged path from the full cell ID, since raw file names contain only the barcode."""
    return F.concat(
        F.lit(f"{settings.staged_folder}/"), "cell_id", F.lit(suffix)
    ).alias("file_path")


def _read_latest_file_states(state_folder: Folder) -> DataFrame:
    latest = (F.max_by(name, "load_no").alias(name) for name in _FILE_STATE_COLUMNS[1:])
    return (
        state_folder.read_parts("files", _FILE_STATE_SCHEMA)
        .groupBy("cell_id")
        .agg(*latest)
    )


def load_staged_calls(
    study: Study, files: DataFrame, out: Folder, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally load only the staged files of a single root into a stored site table.

    An already loaded cell is skipped if its file's size and modification time are unchanged. Otherwise the file
    is reread: if its content has changed, a site file replaces the stored one and a coverage file is rejected.
    """
    staged = files.filter("status = 'staged'")
    sources = staged.select("root", "source").distinct().take(2)
    if len(sources) != 1 or study.raw_root is None:
        raise DataQualityError(
            "reading staged files needs a real folder as file_listing, and exactly one root"
        )
    is_site_source = sources[0].source == "sites"
    staged_path = _staged_path(
        settings, COMPRESSED_SITE_SUFFIX if is_site_source else COVERAGE_SUFFIXES[0]
    )

    loaded = _read_latest_file_states(out / "stamps")
    if not is_site_source:
        # A rejected coverage file doesn't count as loaded, so it is revalidated.
        loaded = loaded.join(converted_cells(out), "cell_id", "left_semi")
    current = staged.join(study["file_listing"], "file_path").select(
        "file_path", *_FILE_STATE_COLUMNS
    )
    for batch in iter_parts(
        current.join(loaded, list(_FILE_STATE_COLUMNS), "left_anti"),
        "cell_id",
        FILES_PER_PART,
    ):
        lines = read_lines(
            with_locations(batch.table, study.raw_root).select(
                "location", "size_bytes", staged_path
            )
        )
        if is_site_source:
            ingest_sites(
                study.replace(site_lines=lines),
                out,
                settings,
                batch.table.select(staged_path),
            )
        else:
            convert_coverage(study.replace(coverage_lines=lines), out, settings)
        with (out / "stamps").publish(addition=True) as version:
            version.write(
                "files",
                batch.table.select(
                    *_FILE_STATE_COLUMNS, F.lit(version.number).alias("load_no")
                ),
            )
    return read_ingested_sites(out) if is_site_source else converted_sites(out)


def prepare_study(
    study: Study,
    out: Folder,
    settings: Settings = DEFAULTS,
    root: str | None = None,
    stage_only: bool = False,
) -> DataFrame:
    """Whitelist and stage the cells, then score and cluster them unless `stage_only` is set.

    Calls come from the study's `site_calls` if it has that table, and otherwise from the files staged
    under `root`, which may be omitted if there is only one root.
    """
    if settings.use_whitelist:
        build_whitelist(study, out / "whitelist", settings)
    if root is not None:
        study = study.replace(
            file_listing=study["file_listing"].filter(root_folder("file_path") == root)
        )
    files = stage_inputs(study, out / "staging", settings)
    if stage_only:
        return files
    if study.optional("site_calls") is None:
        study = study.replace(
            site_calls=load_staged_calls(study, files, out / "sites", settings)
        )
    return cluster_study(study, out, settings)


def get_prepared_tables(
    out: Folder, settings: Settings = DEFAULTS
) -> dict[str, DataFrame | str]:
    """Return the outputs of `prepare_study` as `Study` sources for downstream jobs."""
    clusters = (out / "clusters").latest()
    manifest = (out / "staging").latest().read("manifest.tsv", MANIFEST_SCHEMA)
    tables = {
        "selected_cells": clusters.read("selected_cells"),
        "retained_regions": clusters.read("retained_regions"),
        "cell_embeddings": clusters.read("embedding"),
        "file_listing": manifest.select(
            _staged_path(settings, COMPRESSED_SITE_SUFFIX)
        ).distinct(),
    }
    return (
        {**tables, "site_calls": (out / "sites").path}
        if (out / "sites").versions()
        else tables
    )
