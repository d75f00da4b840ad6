"""Stage the inputs by recording the source file for each whitelisted cell under every data root."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from cytobin.config import DEFAULTS, Settings
from cytobin.errors import DataQualityError, StoreConflictError, raise_if_any
from cytobin.operators.catalogs import (
    select_cell_files,
    find_files_without_sample,
    reconcile_roots,
)
from cytobin.plans.whitelist import load_whitelist
from cytobin.scaling.actions import run_concurrently
from cytobin.scaling.lineage import materialize, materialize_with_stats
from cytobin.sources.folders import Folder
from cytobin.sources.study import Study

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = "cell_id string, file_path string, root string"


def stage_inputs(study: Study, out: Folder, settings: Settings = DEFAULTS) -> DataFrame:
    """Write a manifest partitioned by root, a reconciliation report, and a list of files with no sample ID.

    Returns every selected file with its status. Raises if a previous run staged a cell from a different file.
    Strict mode also raises on missing indexes, duplicates and roots that fail reconciliation.
    """
    listing = study["file_listing"]
    whitelist = load_whitelist(study, settings)
    files = materialize(select_cell_files(listing, whitelist, settings.site_folder))
    manifest = files.filter("status = 'staged'").select("cell_id", "file_path", "root")
    reconciled = materialize_with_stats(
        reconcile_roots(files, whitelist, settings.design),
        failed="count_if(NOT passed)",
    )
    roots = reconciled.table
    for version in out.versions():
        previous = version.read("manifest.tsv", MANIFEST_SCHEMA).withColumnRenamed(
            "file_path", "earlier_path"
        )
        conflicts = manifest.join(previous, ["root", "cell_id"]).filter(
            "file_path != earlier_path"
        )
        raise_if_any(
            conflicts, "staged cells now point to other files", StoreConflictError
        )
    if settings.strict:
        if files.isEmpty():
            raise DataQualityError(
                "no site or coverage file belongs to a whitelisted cell"
            )
        raise_if_any(
            files.filter("status != 'staged'").select("status", "file_path"),
            "files can't be staged",
        )
        raise_if_any(
            roots.filter("NOT passed").select("root"),
            "roots don't match the whitelist and study design",
        )

    reports = {
        "reconciliation.tsv": roots,
        "no_sample.tsv": find_files_without_sample(listing, settings.site_folder),
    }
    with out.publish() as result:
        run_concurrently(
            study.spark,
            partial(result.write, "manifest.tsv", manifest, ["root"]),
            partial(result.write_all, reports),
        )
    if reconciled.totals["failed"]:
        log.warning(
            "%d of %d roots don't reconcile; see %s",
            reconciled.totals["failed"],
            reconciled.rows,
            result.path,
        )
    return files
