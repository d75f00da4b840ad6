"""Aggregate raw site files into region counts as they land in a watched folder.

Each batch's text is read once and never persisted: a single aggregation yields its region sums, invalid lines and
per-file totals, which are committed together as one part of the store. Files already in the store are skipped, so
each is counted exactly once across restarts, even if the streaming checkpoint is lost.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytobin.config import DEFAULTS, Settings
from cytobin.errors import raise_if_any
from cytobin.functions.calls import context_matches
from cytobin.functions.paths import (
    COMPRESSED_SITE_SUFFIX,
    PLAIN_SITE_SUFFIX,
    has_suffix,
    is_hidden,
    site_file_cell_id,
)
from cytobin.operators.counts import assign_to_regions
from cytobin.operators.matrix import build_sparse_rows
from cytobin.operators.regions import Regions, index_regions
from cytobin.operators.site_files import parse_site_lines
from cytobin.plans.count_matrix import (
    Axes,
    CountMatrix,
    guard_store,
    matrix_from_layers,
    build_region_manifest,
)
from cytobin.scaling.keys import repeated_keys
from cytobin.scaling.lineage import materialize, materialize_with_stats
from cytobin.scaling.preferences import clone_session_with_default
from cytobin.sources.folders import Folder, temporary_folder
from cytobin.sources.raw_files import SPLIT_COLUMNS, list_files, compute_split_offsets
from cytobin.sources.study import Study
from cytobin.streaming.sinks import RunningJob, is_due_for_snapshot, start

log = logging.getLogger(__name__)

_SITE_FILE_EXTENSIONS = (PLAIN_SITE_SUFFIX, COMPRESSED_SITE_SUFFIX)
_OUTCOMES = {
    "accepted": "accepted",
    "quarantined": "quarantined",
    "comments": "comment",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Schemas of the tables in each part of the store.
TABLE_SCHEMAS = {
    "counts": "file_path string, cell_id string, feature_index bigint, mc bigint, cov bigint, sites bigint",
    "quarantine": "file_path string, line_no bigint, reason string, line_text string",
    "files": "file_path string, cell_id string, accepted bigint, quarantined bigint, comments bigint",
}


@dataclass(frozen=True)
class LandingZone:
    """A `folder` watched recursively for site files, which must arrive atomically, for example by a rename.

    Files that don't end in `.allc.tsv` or `.allc.tsv.gz`, and paths with a component that starts with `.` or
    `_`, are ignored. A file is identified by its path relative to the folder, optionally transformed by `naming`.
    A truncated gzip file fails the job instead of being partially counted; replace it with a valid copy and restart.
    """

    folder: str
    files_per_batch: int = 1000
    naming: Callable[[Column], Column] | None = None

    def lines(self, spark: SparkSession) -> DataFrame:
        """Stream the lines of incoming files, regardless of file age."""
        options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": f"*{{{','.join(_SITE_FILE_EXTENSIONS)}}}",
            "maxFileAge": "36500d",
        }
        # Limit listing parallelism: Spark would run one task per file, whose overhead far exceeds the file's metadata.
        # A source reads this setting from the session that created it, so pass the stream back via a global temp view.
        reader_session = clone_session_with_default(
            spark, _LISTING_PARALLELISM_KEY, str(spark.sparkContext.defaultParallelism)
        )
        text_df = reader_session.readStream.options(
            **options, maxFilesPerTrigger=self.files_per_batch
        ).text(self.folder)
        text_df.selectExpr(*SPLIT_COLUMNS, "value AS line_text").createGlobalTempView(
            view_name := f"lines_{uuid.uuid4().hex}"
        )
        try:
            return spark.readStream.table(
                f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
        finally:
            spark.catalog.dropGlobalTempView(view_name)

    def present(self, spark: SparkSession) -> DataFrame:
        """Return the `file_path` and `cell_id` of each site file in the landing zone, including empty files."""
        listing_df = list_files(spark, self.folder, self.folder).select("file_path")
        return self.name(
            listing_df.filter(
                has_suffix("file_path", *_SITE_FILE_EXTENSIONS)
                & ~is_hidden("file_path")
            )
        )

    def name(self, files_df: DataFrame) -> DataFrame:
        """Apply `naming`, if set, to `file_path` and derive `cell_id` from the result."""
        renamed_df = (
            files_df.withColumn("file_path", self.naming(F.col("file_path")))
            if self.naming
            else files_df
        )
        return renamed_df.withColumn("cell_id", site_file_cell_id("file_path"))


def read_stored_table(out: Folder, table_name: str) -> DataFrame:
    """Read the `counts`, `quarantine` or `files` table for all ingested files."""
    return (out / "rows").read_parts(table_name, TABLE_SCHEMAS[table_name])


def start_site_files_stream(
    study: Study,
    landing_zone: LandingZone,
    out: Folder,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> RunningJob:
    """Aggregate each incoming file over the study's retained regions and quarantine its invalid lines.

    The result has one row per `file_path` and covered region. Files for the same cell are never summed: their
    rows are flagged `ambiguous`, and the part that adds such a file lists them in `shared_cells.tsv`. A store
    created with different regions, context or bin size is rejected. Strict mode fails on any invalid line.
    """
    context = settings.counts.context
    store = out / "rows"
    regions = index_regions(
        study["retained_regions"], settings.counts.bin_size, settings.strict
    )
    guard_store(build_region_manifest(regions, context), out)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(study.spark) as temp_folder:
            tables = _build_incremental_tables(
                temp_folder.write(
                    "tally", _aggregate_splits(batch_df, regions, context)
                ),
                landing_zone,
                out,
            )
            if settings.strict:
                raise_if_any(
                    tables["quarantine"].drop("line_text"),
                    "site files have faulty lines",
                )
            if not tables["files"].isEmpty():
                _commit_part(tables, out, compact=is_due_for_snapshot(store, batch_id))

    def read_counts() -> DataFrame:
        files_df = (
            read_stored_table(out, "files")
            .select("file_path", "cell_id")
            .union(landing_zone.present(study.spark))
        )
        ambiguous_cells = materialize_with_stats(_find_ambiguous_cells(files_df))
        counts_df = read_stored_table(out, "counts")
        flagged_df = counts_df.join(ambiguous_cells.lookup(), "cell_id", "left")
        return flagged_df.selectExpr(
            *counts_df.columns, "ambiguous IS NOT NULL AS ambiguous"
        )

    writer = landing_zone.lines(study.spark).writeStream.foreachBatch(ingest_batch)
    return RunningJob([start(writer, out / "progress", interval)], read_counts)


def load_ingested_matrix(
    study: Study, out: Folder, settings: Settings = DEFAULTS
) -> CountMatrix:
    """Build the selected cells' training matrix from the counts streamed into `out`, without rereading site files.

    Raises if a selected cell has multiple files. A cell whose file has not arrived yet has no counts, or raises
    in strict mode.
    """
    axes = Axes.of(study, settings)
    guard_store(build_region_manifest(axes.regions, settings.counts.context), out)
    selected_cells_df = axes.cells.table.selectExpr("match_id AS cell_id")
    files_df = read_stored_table(out, "files")
    ambiguous_cells_df = repeated_keys(files_df, "cell_id").select("cell_id")
    raise_if_any(
        ambiguous_cells_df.join(selected_cells_df, "cell_id", "left_semi"),
        "selected cells have several site files",
    )
    if settings.strict:
        raise_if_any(
            selected_cells_df.join(files_df, "cell_id", "left_anti"),
            "selected cells have no site file yet",
        )
    return matrix_from_layers(
        build_sparse_rows(axes.cells.table, read_stored_table(out, "counts")),
        study,
        axes,
        settings,
    )


def _aggregate_splits(lines_df: DataFrame, regions: Regions, context: str) -> DataFrame:
    """Aggregate each file split into one row per region, one per invalid line, and one per outcome for other lines."""
    parsed_df = parse_site_lines(
        lines_df.withColumn("place", F.monotonically_increasing_id())
    )
    accepted_feature_index = F.when(
        F.expr("outcome = 'accepted'") & context_matches(context),
        F.col("feature_index"),
    )
    quarantine_columns = {
        name: F.expr(f"IF(reason IS NULL, NULL, {name})")
        for name in ("place", "line_text")
    }
    return (
        assign_to_regions(parsed_df, regions, "left")
        .withColumn("last_place", F.col("place"))
        .withColumns({"feature_index": accepted_feature_index, **quarantine_columns})
        .groupBy(
            "uri",
            "split_start",
            "outcome",
            "feature_index",
            "reason",
            *quarantine_columns,
        )
        .agg(
            *(
                F.expr(f"sum(IF(feature_index IS NULL, 0, {layer})) AS {layer}")
                for layer in ("mc", "cov")
            ),
            F.expr("count(*) AS lines"),
            F.expr("max(last_place) AS last_place"),
        )
    )


def _build_incremental_tables(
    aggregates_df: DataFrame, landing_zone: LandingZone, out: Folder
) -> dict[str, DataFrame]:
    """Build a new part's tables from the split aggregates, skipping files that are already in the store."""
    splits = materialize_with_stats(
        landing_zone.name(
            compute_split_offsets(
                aggregates_df, "sum(lines)", "max(last_place)", landing_zone.folder
            )
        )
    )
    # Broadcast the batch's paths. With the join reversed, each batch would broadcast every file ingested so far.
    ingested_files = materialize_with_stats(
        read_stored_table(out, "files")
        .select("file_path")
        .join(splits.lookup(), "file_path", "left_semi")
    )
    new_splits = (
        materialize_with_stats(
            splits.table.join(ingested_files.lookup(), "file_path", "left_anti")
        )
        if ingested_files.rows
        else splits
    )
    new_rows_df = aggregates_df.join(new_splits.lookup(), ["uri", "split_start"])
    total_exprs = (
        F.expr(f"sum(IF(outcome = '{outcome}', lines, 0)) AS {name}")
        for name, outcome in _OUTCOMES.items()
    )
    count_exprs = (
        "file_path",
        "cell_id",
        "feature_index",
        "mc",
        "cov",
        "lines AS sites",
    )
    quarantine_exprs = ("file_path", "place + shift AS line_no", "reason", "line_text")
    return {
        "counts": new_rows_df.filter("cov > 0")
        .selectExpr(*count_exprs)
        .sortWithinPartitions("file_path", "feature_index"),
        "quarantine": new_rows_df.filter("reason IS NOT NULL").selectExpr(
            *quarantine_exprs
        ),
        "files": materialize(
            new_rows_df.groupBy("file_path", "cell_id").agg(*total_exprs)
        ),
    }


def _find_ambiguous_cells(files_df: DataFrame) -> DataFrame:
    """Return each `cell_id` with more than one distinct `file_path`, flagged as `ambiguous`."""
    return (
        files_df.groupBy("cell_id")
        .agg(F.expr("min(file_path) < max(file_path) AS ambiguous"))
        .filter("ambiguous")
    )


def _commit_part(tables: dict[str, DataFrame], out: Folder, compact: bool) -> None:
    """Publish the tables together as one part. If `compact` is set, the part also includes all existing rows."""
    new_files = materialize_with_stats(tables["files"].select("cell_id", "file_path"))
    existing_files_df = (
        read_stored_table(out, "files")
        .join(new_files.lookup(), "cell_id", "left_semi")
        .select(new_files.table.columns)
    )
    cell_files_df = materialize(new_files.table.union(existing_files_df))
    ambiguous_files_df = cell_files_df.join(
        _find_ambiguous_cells(cell_files_df), "cell_id", "left_semi"
    )
    if compact:
        tables = {
            name: df.union(read_stored_table(out, name)) for name, df in tables.items()
        }
    with (out / "rows").publish(addition=not compact) as part:
        written_tables = part.write_all(
            {**tables, "shared_cells.tsv": ambiguous_files_df}
        )
    if not written_tables["shared_cells.tsv"].isEmpty():
        log.warning(
            "some cells have more than one site file; see %s",
            (part / "shared_cells.tsv").path,
        )
