"""Build the annotated cell-by-region matrix of methylated and total counts.

The output folder contains `manifest.json`, which identifies the build's cells and regions; `rows/`,
where counts are appended in parts so that an interrupted build can resume; and `matrix/`, the
final output: the cell and region tables, and the list of verified parts that contain the counts.
"""

import logging
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.config import DEFAULTS, Settings
from cytobin.errors import DataQualityError, StoreConflictError, raise_if_any
from cytobin.functions.calls import context_matches
from cytobin.operators.annotations import LABEL_COLUMNS
from cytobin.operators.counts import (
    count_regions,
    invalid_calls,
    aggregate_calls_by_region,
)
from cytobin.operators.digests import (
    CELL_RECORD_EXPR,
    REGION_RECORD_EXPR,
    chunked_digest,
    ordered_digest,
)
from cytobin.operators.matrix import (
    ROW_ARRAY_COLUMNS,
    ROW_TOTAL_EXPRS,
    choose_count_dtype,
    index_cells,
    is_valid_row,
    row_key,
    build_sparse_rows,
    summarize_counts,
)
from cytobin.operators.regions import Regions, index_regions
from cytobin.operators.vectors import scale_vectors, to_vectors
from cytobin.plans.annotations import load_annotator
from cytobin.scaling.actions import run_concurrently
from cytobin.scaling.keys import filter_to_part
from cytobin.scaling.lineage import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
)
from cytobin.scaling.parts import work_in_parts
from cytobin.sources.folders import Folder
from cytobin.sources.study import Study

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = (
    "cells bigint, features bigint, cell_chunks bigint, region_chunks bigint, cell_digest string, "
    "region_digest string, context string, bin_size int"
)
PLAIN_MANIFEST_SCHEMA = "cells bigint, features bigint, cell_sha256 string, region_sha256 string, context string, bin_size int"
ROWS_SCHEMA = "cell_index bigint, cell_id string, indices array<bigint>, mc array<bigint>, cov array<bigint>"


@dataclass(frozen=True)
class CountMatrix:
    """Sparse count `layers`, with annotated `cells` keyed by `cell_index` and `regions` keyed by `feature_index`.

    `context` and `bin_size` are the settings used to aggregate the calls.
    """

    layers: DataFrame
    cells: DataFrame
    regions: DataFrame
    features: int
    context: str
    bin_size: int

    @classmethod
    def open(cls, out: Folder) -> "CountMatrix":
        """Load the latest published matrix from a build's output folder."""
        version = (out / "matrix").latest()
        summary = version.read_json("summary.json")
        tables = (
            _read_parts(out, summary["parts"]),
            version.read("cells"),
            version.read("regions"),
        )
        return cls(
            *tables, summary["features"], summary["context"], summary["bin_size"]
        )

    def with_counts(self, cells: DataFrame) -> DataFrame:
        """Join the sparse counts to `cells`, using it as the lookup side to avoid shuffling the much larger layers.

        If `cells` has no `cell_id` column, it is taken from the layers, which keeps the IDs out of the broadcast.
        """
        layer_cols = (
            ROW_ARRAY_COLUMNS
            if "cell_id" in cells.columns
            else ("cell_id", *ROW_ARRAY_COLUMNS)
        )
        return (
            materialize_with_stats(cells)
            .lookup()
            .join(self.layers.select("cell_index", *layer_cols), "cell_index")
        )

    def entries(self) -> DataFrame:
        """Return one row per canonical `cell_id` and covered `feature_index`, deduplicating cell ID aliases."""
        unique_cells = self.cells.groupBy(F.expr("match_id AS cell_id")).agg(
            F.expr("min(cell_index) AS cell_index")
        )
        explode_expr = (
            "inline(arrays_zip(indices, mc, cov)) AS (feature_index, mc, cov)"
        )
        return self.with_counts(unique_cells).selectExpr("cell_id", explode_expr)

    def table(self) -> DataFrame:
        """Return one row per cell with its key, main labels and counts."""
        return self.with_counts(
            self.cells.select("cell_index", "cell_id", "row_key", *LABEL_COLUMNS)
        )


@dataclass(frozen=True)
class Axes:
    """The indexed cells and regions of a matrix."""

    cells: MaterializedTable
    regions: Regions

    @classmethod
    def of(cls, study: Study, settings: Settings = DEFAULTS) -> "Axes":
        """Index the study's selected cells and retained regions."""
        cells, regions = run_concurrently(
            study.spark,
            lambda: index_cells(study["selected_cells"]),
            lambda: index_regions(
                study["retained_regions"], settings.counts.bin_size, settings.strict
            ),
        )
        return cls(cells, regions)


def _annotate_selected_cells(study: Study, axes: Axes, settings: Settings) -> DataFrame:
    return (
        load_annotator(study, settings)
        .annotate(axes.cells.table)
        .withColumn("row_key", row_key())
    )


def compute_layers(
    study: Study, axes: Axes, settings: Settings = DEFAULTS
) -> DataFrame:
    """Lazily compute a sparse row for each selected cell from the study's site calls."""
    counts = count_regions(
        study["site_calls"],
        axes.regions,
        study["selected_cells"],
        settings.counts.context,
    )
    return build_sparse_rows(axes.cells.table, counts)


def build_transient_matrix(study: Study, settings: Settings = DEFAULTS) -> CountMatrix:
    """Build the study's matrix for use within the current job, without writing it to a store."""
    axes = Axes.of(study, settings)
    return matrix_from_layers(
        compute_layers(study, axes, settings), study, axes, settings
    )


def matrix_from_layers(
    layers: DataFrame, study: Study, axes: Axes, settings: Settings = DEFAULTS
) -> CountMatrix:
    """Build a matrix from sparse rows and the study's annotations."""
    cells = _annotate_selected_cells(study, axes, settings)
    regions = axes.regions
    count_params = settings.counts.context, regions.bin_size
    return CountMatrix(
        materialize(layers), cells, regions.valid, regions.count, *count_params
    )


def _make_manifest(axes: Axes, settings: Settings, **digests: object) -> dict:
    count_params = {
        "context": settings.counts.context,
        "bin_size": settings.counts.bin_size,
    }
    return {
        "cells": axes.cells.rows,
        "features": axes.regions.count,
        **digests,
        **count_params,
    }


def build_manifest(axes: Axes, settings: Settings = DEFAULTS) -> dict:
    """Build a manifest that fingerprints the build's ordered cells and regions, context and bin size."""
    (cell_chunks, cell_digest), (region_chunks, region_digest) = run_concurrently(
        axes.cells.table.sparkSession,
        lambda: chunked_digest(axes.cells.table, "cell_index", CELL_RECORD_EXPR),
        lambda: chunked_digest(axes.regions.valid, "feature_index", REGION_RECORD_EXPR),
    )
    chunk_counts = {"cell_chunks": cell_chunks, "region_chunks": region_chunks}
    return _make_manifest(
        axes,
        settings,
        **chunk_counts,
        cell_digest=cell_digest,
        region_digest=region_digest,
    )


def build_region_manifest(regions: Regions, context: str) -> dict:
    """Build a manifest of the regions, context and bin size for a store with no fixed cell list."""
    _, digest = chunked_digest(regions.valid, "feature_index", REGION_RECORD_EXPR)
    return {
        "features": regions.count,
        "region_digest": digest,
        "context": context,
        "bin_size": regions.bin_size,
    }


def build_plain_manifest(axes: Axes, settings: Settings = DEFAULTS) -> dict:
    """Build a manifest with unchunked SHA-256 digests of the cells and regions, which other tools can recompute."""
    cell_digest = ordered_digest(axes.cells.table, "cell_index", CELL_RECORD_EXPR)
    region_digest = ordered_digest(
        axes.regions.valid, "feature_index", REGION_RECORD_EXPR
    )
    return _make_manifest(
        axes, settings, cell_sha256=cell_digest, region_sha256=region_digest
    )


def guard_store(manifest: dict, out: Folder) -> dict:
    """Write the manifest if the store is empty; otherwise raise unless the stored manifest matches."""
    stored = out.read_json("manifest.json")
    if stored is None:
        if (out / "rows").exists() or (out / "matrix").exists():
            raise StoreConflictError(
                f"{out.path} has counts but no manifest; use a new output folder"
            )
        out.write_json("manifest.json", manifest)
    elif stored != manifest:
        mismatched_keys = ", ".join(
            key for key in manifest if stored.get(key) != manifest[key]
        )
        raise StoreConflictError(
            f"the manifest in {out.path} differs in {mismatched_keys}; use a new output folder"
        )
    return manifest


def _list_current_parts(out: Folder) -> list[str]:
    return [part.name for part in (out / "rows").parts()]


def _read_parts(out: Folder, parts: list[str], **options: object) -> DataFrame:
    return (out / "rows").read_all(
        [f"{part}/rows" for part in parts], ROWS_SCHEMA, **options
    )


def _validate_stored_rows(axes: Axes, rows: DataFrame) -> MaterializedTable:
    """Flag a `cell_index` as `valid` if its row is unique, well-formed and has the expected ID, and compute totals."""
    expected = axes.cells.lookup(
        axes.cells.table.selectExpr("cell_index", "cell_id AS expected_id")
    )
    row_stats = {
        "entries": F.size("indices"),
        "max_mc": F.array_max("mc"),
        "max_cov": F.array_max("cov"),
    }
    is_valid = F.expr(
        "count(*) = 1 AND count_if(sound AND cell_id = expected_id) = 1 AS valid"
    )
    validation = (
        rows.withColumns({"sound": is_valid_row(), **row_stats})
        .join(expected, "cell_index", "left")
        .groupBy("cell_index")
        .agg(is_valid, *(F.max(name).alias(name) for name in row_stats))
    )
    return materialize_with_stats(
        validation,
        valid="count_if(valid)",
        entries="coalesce(sum(entries), 0)",
        cells_without_counts="count_if(entries = 0)",
        max_mc="coalesce(max(max_mc), 0)",
        max_cov="coalesce(max(max_cov), 0)",
    )


def _recover_reusable_cells(axes: Axes, out: Folder) -> DataFrame:
    """Return the `valid` stored cells, first rewriting them to a new part if any rows or files are corrupt."""
    rows = _read_parts(out, _list_current_parts(out))
    has_corrupt_files = False
    try:
        validation = _validate_stored_rows(axes, rows)
    except Py4JJavaError as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        rows, has_corrupt_files = (
            _read_parts(out, _list_current_parts(out), ignoreCorruptFiles=True),
            True,
        )
        validation = _validate_stored_rows(axes, rows)
    valid_cells = validation.lookup(
        validation.table.filter("valid").select("cell_index", "valid")
    )
    if has_corrupt_files or validation.totals["valid"] < validation.rows:
        log.warning(
            "%s has damaged rows or files; keeping its %d valid rows",
            out.path,
            validation.totals["valid"],
        )
        with (out / "rows").publish() as repaired_part:
            repaired_part.write(
                "rows", rows.join(valid_cells, "cell_index", "left_semi")
            )
    return valid_cells


def _scan_calls(
    study: Study, axes: Axes, context: str, cells: MaterializedTable
) -> tuple[DataFrame, DataFrame]:
    """Return the per-region counts and the invalid calls for a batch of cells."""
    calls = filter_to_part(
        study["site_calls"].filter(context_matches(context)),
        "cell_id",
        cells,
        "match_id",
    )
    return aggregate_calls_by_region(calls, axes.regions, context), invalid_calls(
        calls, axes.regions.chromosomes(), context
    )


def _count_part(
    out: Folder,
    settings: Settings,
    cells: MaterializedTable,
    tallies: DataFrame,
    invalid: DataFrame,
) -> int:
    """Write the rows for a batch of cells and return their count. `invalid` is read only if a row is `suspect`."""
    with (out / "rows").publish(addition=True) as part:
        rows = part.write("rows", build_sparse_rows(cells.table, tallies, "suspect"))
        reports = part.write_all(
            {
                "invalid_calls": (
                    invalid.limit(0)
                    if rows.filter("suspect > 0").isEmpty()
                    else invalid
                ),
                "cells_without_calls": cells.table.filter("calls = 0").select(
                    "cell_id"
                ),
            }
        )
        if settings.strict:
            raise_if_any(
                reports["invalid_calls"].select("cell_id", "rule").distinct(),
                "invalid site calls",
            )
            raise_if_any(
                reports["cells_without_calls"], "selected cells have no site calls"
            )
    return cells.rows


def _build_missing_rows(
    study: Study, axes: Axes, out: Folder, settings: Settings
) -> tuple[DataFrame, int]:
    """Build rows for cells with no valid stored row; return each cell's `status` and the number of rows built.

    Regardless of the number of parts, the calls are scanned once each for depths, sums and invalid calls.
    """
    is_resuming = bool((out / "rows").versions())
    cells = axes.cells.table.withColumn("valid", F.lit(False))
    if is_resuming:
        cells = axes.cells.table.join(
            _recover_reusable_cells(axes, out), "cell_index", "left"
        )
    statuses = cells.selectExpr(
        "cell_index", "cell_id", "match_id", "IF(valid, 'reused', 'built') AS status"
    )
    pending = statuses.filter("status = 'built'")
    num_built = 0
    if not (is_resuming and pending.isEmpty()):
        depths = (
            study["site_calls"]
            .groupBy(F.expr("cell_id AS match_id"))
            .agg(F.expr("count(*) AS calls"))
        )
        pending_depths = pending.join(depths, "match_id", "left").fillna(0, ["calls"])
        scan_fn = partial(_scan_calls, study, axes, settings.counts.context)
        count_fn = partial(_count_part, out, settings)
        num_built = sum(
            work_in_parts(
                pending_depths,
                "match_id",
                settings.counts.calls_per_part,
                "calls",
                scan_fn,
                "cell_id",
                count_fn,
            )
        )
    return statuses, num_built


def _verify_rows(axes: Axes, out: Folder, parts: list[str]) -> dict:
    """Read the parts back, verify that they contain exactly one valid row per cell, and return their totals."""
    validation = _validate_stored_rows(axes, _read_parts(out, parts))
    totals = dict(validation.totals)
    if not validation.rows == (num_valid := totals.pop("valid")) == axes.cells.rows:
        raise DataQualityError(
            f"{out.path} has {num_valid} valid rows of {validation.rows}, for {axes.cells.rows} cells"
        )
    return totals


def resume_rows(study: Study, out: Folder, settings: Settings = DEFAULTS) -> DataFrame:
    """Build any rows missing from the store without assembling the matrix.

    Returns each cell's `status` (`reused` or `built`) with the length and sums of its stored row.
    """
    axes = Axes.of(study, settings)
    guard_store(build_manifest(axes, settings), out)
    statuses, _ = _build_missing_rows(study, axes, out, settings)
    _verify_rows(axes, out, parts := _list_current_parts(out))
    return statuses.drop("match_id").join(
        _read_parts(out, parts).selectExpr("cell_index", *ROW_TOTAL_EXPRS), "cell_index"
    )


def _verify_matrix(axes: Axes, out: Folder, version: Folder, parts: list[str]) -> dict:
    """Read a matrix back, verify its shape and layers, and return its totals."""
    totals, num_cells, num_features = run_concurrently(
        out.spark,
        lambda: _verify_rows(axes, out, parts),
        lambda: version.read("cells", "cell_index bigint").count(),
        lambda: version.read("regions", "feature_index bigint").count(),
    )
    if (num_cells, num_features) != (axes.cells.rows, axes.regions.count):
        raise StoreConflictError(
            f"the matrix in {version.path} doesn't have the shape of its manifest"
        )
    return totals


def build_matrix(study: Study, out: Folder, settings: Settings = DEFAULTS) -> DataFrame:
    """Run or resume the matrix build and return the published result, one row per selected cell.

    An existing matrix is verified and reused unless `settings.force` is set. Forcing reassembles it with
    the current annotations but still reuses the stored rows.
    """
    axes = Axes.of(study, settings)
    manifest = guard_store(build_manifest(axes, settings), out)
    matrix_folder = out / "matrix"
    if matrix_folder.versions() and not settings.force:
        totals = _verify_matrix(
            axes,
            out,
            matrix_folder.latest(),
            matrix_folder.latest().read_json("summary.json")["parts"],
        )
        choose_count_dtype(totals["max_cov"], settings.counts.width)
        log.info("reusing the verified count matrix in %s", matrix_folder.path)
        return CountMatrix.open(out).table()

    cells = _annotate_selected_cells(study, axes, settings)
    _, num_built = _build_missing_rows(study, axes, out, settings)
    with matrix_folder.publish() as version:
        version.write_all(
            {
                "cells": cells,
                "regions": axes.regions.valid,
                "invalid_regions": axes.regions.rejected,
            }
        )
        totals = _verify_matrix(axes, out, version, parts := _list_current_parts(out))
        count_dtype = choose_count_dtype(totals["max_cov"], settings.counts.width)
        progress = {
            "cells_built": num_built,
            "cells_reused": axes.cells.rows - num_built,
            "parts": parts,
        }
        version.write_json(
            "summary.json",
            {**manifest, **totals, "count_width": count_dtype, **progress},
        )
    return CountMatrix.open(out).table()


def publish_vectors(matrix: CountMatrix, out: Folder) -> DataFrame:
    """Publish both layers as raw and scaled sparse `pyspark.ml` vectors, with the cell and region tables."""
    vectors = scale_vectors(to_vectors(matrix.layers, matrix.features))
    with out.publish() as version:
        return version.write_all(
            {"vectors": vectors, "cells": matrix.cells, "regions": matrix.regions}
        )["vectors"]


def summarize_build(
    study: Study, out: Folder, settings: Settings = DEFAULTS
) -> DataFrame:
    """Size up the matrix without building it; fail if `counts.width` would be too narrow for it."""
    cells = study["selected_cells"]
    regions = index_regions(study["retained_regions"], settings.counts.bin_size)
    counts = count_regions(study["site_calls"], regions, cells, settings.counts.context)
    summary = summarize_counts(counts, cells.count(), regions.count).toArrow()
    stats = summary.to_pylist()[0]
    choose_count_dtype(stats["max_cov"], settings.counts.width)
    with out.publish() as version:
        version.write_json("summary.json", stats)
    return study.spark.createDataFrame(summary)
