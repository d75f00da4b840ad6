"""Incrementally update stored bin counts as new deliveries of site files arrive.

Each delivery is appended as a part with its own counts and cell list. Readers take each cell from the
latest part that lists it (merge-on-read), so unchanged cells are neither recounted nor rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.config import DEFAULTS, Settings
from cytobin.errors import StoreConflictError
from cytobin.operators.counts import count_bins
from cytobin.operators.site_files import newest_file_per_cell
from cytobin.plans.ingest import ingest_sites
from cytobin.scaling.actions import run_concurrently
from cytobin.scaling.lineage import materialize_with_stats
from cytobin.sources.folders import Folder
from cytobin.sources.study import Study

_COUNTS_SCHEMA = (
    "cell_id string, chrom string, start_pos bigint, mc bigint, cov bigint, part int"
)
_CELLS_SCHEMA = "cell_id string, origin string, part int"


def read_current_counts(store: Folder) -> DataFrame:
    """Read each cell's latest bin counts; `origin` shows whether the last delivery kept, replaced or inserted them."""
    latest_parts = (
        store.read_parts("cells", _CELLS_SCHEMA)
        .groupBy("cell_id")
        .agg(
            F.expr("max(part) AS latest_part"), F.expr("max_by(origin, part) AS origin")
        )
    )
    origin_expr = f"IF(latest_part = {store.latest().number}, origin, 'kept') AS origin"
    return (
        store.read_parts("counts", _COUNTS_SCHEMA)
        .join(materialize_with_stats(latest_parts).lookup(), "cell_id", "left")
        .filter("latest_part IS NULL OR part = latest_part")
        .selectExpr("cell_id", "chrom", "start_pos", "mc", "cov", origin_expr)
    )


def get_delivered_calls(sites: DataFrame, listing: DataFrame | None) -> DataFrame:
    """Return the ingested site rows from each cell's latest file."""
    latest_files = materialize_with_stats(
        newest_file_per_cell(sites.select("cell_id", "file_path").distinct(), listing)
    )
    return sites.join(latest_files.lookup(), "file_path", "left_semi")


def merge_delivery(
    study: Study, out: Folder, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest the study's `site_lines` and upsert by cell, replacing all stored counts for each delivered cell.

    An empty store is first initialized from `site_calls`. Merging the same delivery again leaves the counts unchanged.
    """
    store = out / "counts"
    binning = {"context": settings.counts.context, "bin_size": settings.counts.bin_size}

    def compute_bin_counts(calls: DataFrame, part_number: int) -> DataFrame:
        return count_bins(calls, study["chrom_sizes"], **binning).withColumn(
            "part", F.lit(part_number)
        )

    def init_or_validate_store() -> None:
        if not store.versions():
            with store.publish() as base_part:
                base_part.write(
                    "counts", compute_bin_counts(study["site_calls"], base_part.number)
                )
                base_part.write_json("binning.json", binning)
        elif store.parts()[0].read_json("binning.json") != binning:
            raise StoreConflictError(
                f"the counts in {store.path} have another context or bin size"
            )

    # Ingest each delivery separately, because a path may be redelivered with new contents.
    with (out / "deliveries").publish(addition=True) as landing:
        sites, _ = run_concurrently(
            study.spark,
            lambda: ingest_sites(study, landing, settings),
            init_or_validate_store,
        )
    calls = get_delivered_calls(sites, study.optional("file_listing"))
    existing_cells = (
        read_current_counts(store)
        .selectExpr("cell_id", "'replaced' AS origin")
        .distinct()
    )
    cells = (
        calls.select("cell_id")
        .distinct()
        .join(existing_cells, "cell_id", "left")
        .fillna({"origin": "inserted"})
    )
    with store.publish(addition=True) as part:
        part.write_all(
            {
                "counts": compute_bin_counts(calls, part.number),
                "cells": cells.withColumn("part", F.lit(part.number)),
            }
        )
    return read_current_counts(store)
