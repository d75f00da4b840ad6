"""Ingest raw site files into a typed site table, quarantining invalid lines."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.config import DEFAULTS, Settings
from cytobin.errors import DataQualityError, raise_if_any
from cytobin.functions.paths import site_file_cell_id
from cytobin.operators.digests import lines_checksum_sql
from cytobin.operators.site_files import parse_site_lines
from cytobin.scaling.actions import run_concurrently
from cytobin.scaling.keys import flag_duplicates, with_derived_column
from cytobin.scaling.lineage import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
)
from cytobin.sources.folders import Folder
from cytobin.sources.site_store import (
    REPLACED_FILES_TABLE,
    REPLACED_SCHEMA,
    ACCEPTED_SITES_PATH,
    read_current_rows,
)
from cytobin.sources.study import Study

log = logging.getLogger(__name__)

SITES_SCHEMA = (
    "file_path string, line_no bigint, cell_id string, chrom string, pos bigint, strand string, "
    "context string, mc bigint, cov bigint"
)
QUARANTINE_SCHEMA = (
    "file_path string, line_no bigint, cell_id string, reason string, line_text string"
)
FILES_SCHEMA = (
    "file_path string, cell_id string, last_line bigint, lines bigint, checksum bigint"
)
_LINES_SCHEMA = f"{SITES_SCHEMA}, reason string, line_text string"
_OUTCOMES = ("accepted", "quarantined", "comment")

# Each part that replaces files adds a join at read time, so the store is compacted after this many.
MAX_REPLACING_PARTS = 8


def read_ingested_sites(store: Folder) -> DataFrame:
    """Read the typed site table, with one row per accepted line."""
    return read_current_rows(store, ACCEPTED_SITES_PATH, SITES_SCHEMA)


def read_ingested_files(store: Folder) -> DataFrame:
    """Read the `cell_id`, `last_line`, line count (`lines`) and `checksum` of each file in each part."""
    return read_current_rows(store, "files", FILES_SCHEMA)


def read_quarantined_lines(store: Folder) -> DataFrame:
    """Read the quarantined lines with their raw text and rejection reason."""
    return read_current_rows(store, "lines/outcome=quarantined", QUARANTINE_SCHEMA)


def build_file_report(store: Folder) -> DataFrame:
    """Count accepted, quarantined and comment lines per file, and sum each file's `mc` and `cov`."""
    comments = read_current_rows(store, "lines/outcome=comment", QUARANTINE_SCHEMA)
    metrics = ("accepted", "quarantined", "comments", "total_mc", "total_cov")
    lines = (
        read_ingested_sites(store)
        .selectExpr("file_path", "cell_id", "1", "0", "0", "mc", "cov")
        .union(
            read_quarantined_lines(store).selectExpr(
                "file_path", "cell_id", "0", "1", "0", "0", "0"
            )
        )
        .union(comments.selectExpr("file_path", "cell_id", "0", "0", "1", "0", "0"))
        .toDF("file_path", "cell_id", *metrics)
    )
    return lines.groupBy("file_path", "cell_id").agg(
        *(F.sum(metric).alias(metric) for metric in metrics)
    )


def _read_stored_lines(store: Folder) -> DataFrame:
    tables = (
        read_current_rows(store, f"lines/outcome={name}", _LINES_SCHEMA)
        for name in _OUTCOMES
    )
    return reduce(
        DataFrame.union,
        (
            table.withColumn("outcome", F.lit(name))
            for table, name in zip(tables, _OUTCOMES)
        ),
    )


def write_parsed_lines(
    lines: DataFrame,
    part: Folder,
    strict: bool = False,
    retained: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Parse the lines once, write them partitioned by outcome, and return the part's file metadata.

    A part that replaces all earlier ones also includes their `retained` lines and file metadata.
    """
    cell_id = site_file_cell_id("file_path")
    agg_exprs = (
        "max(line_no) AS last_line",
        "count(*) AS lines",
        f"{lines_checksum_sql()} AS checksum",
    )
    file_stats = materialize_with_stats(
        lines.groupBy("file_path").agg(*map(F.expr, agg_exprs)),
        lines="coalesce(sum(lines), 0)",
    )
    files, expected = (
        file_stats.table.withColumn("cell_id", cell_id),
        file_stats.totals["lines"],
    )
    parsed = parse_site_lines(
        with_derived_column(lines, file_stats, "file_path", "cell_id", cell_id)
    ).withColumn("line_text", F.expr("IF(outcome = 'quarantined', line_text, NULL)"))
    if retained:
        parsed, files = parsed.unionByName(retained[0]), files.unionByName(retained[1])
        expected += retained[1].selectExpr("coalesce(sum(lines), 0)").first()[0]
    written, _ = run_concurrently(
        part.spark,
        lambda: part.write("lines", parsed, ["outcome"]),
        lambda: part.write("files", files),
    )
    if (actual := written.count()) != expected:
        raise DataQualityError(
            f"accepted, quarantined and comment lines add up to {actual} instead of {expected}"
        )
    if strict:
        quarantined = written.filter("outcome = 'quarantined'").select(
            "file_path", "line_no", "reason"
        )
        raise_if_any(
            quarantined.join(file_stats.lookup(), "file_path", "left_semi"),
            "site files have faulty lines",
        )
    return files


def read_retained_data(
    store: Folder, without: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the stored lines and file metadata for `write_parsed_lines`, excluding any `file_path` in `without`."""
    tables = _read_stored_lines(store), read_ingested_files(store)
    return (
        tables
        if without is None
        else tuple(table.join(without, "file_path", "left_anti") for table in tables)
    )


def _compare_with_store(
    lines: DataFrame, delivered: DataFrame | None, store: Folder
) -> MaterializedTable:
    """Detect changes in redelivered files.

    Returns each file's stored line count (`lines`), its last stored line number (`stored_up_to`), and whether
    those lines have `changed`.
    """
    agg_exprs = (
        "max(last_line) AS stored_up_to",
        "sum(lines) AS lines",
        "bit_xor(checksum) AS checksum",
    )
    stored = materialize_with_stats(
        read_ingested_files(store).groupBy("file_path").agg(*map(F.expr, agg_exprs))
    )
    is_stored = "line_no <= stored_up_to"
    changed = F.expr(
        f"count_if({is_stored}) != lines OR {lines_checksum_sql(is_stored)} != max(checksum) AS changed"
    )
    comparison = (
        lines.join(stored.lookup(), "file_path")
        .groupBy("file_path", "lines", "stored_up_to")
        .agg(changed)
    )
    if delivered is not None:
        comparison = materialize(comparison)
        emptied = stored.table.join(delivered, "file_path", "left_semi").join(
            comparison, "file_path", "left_anti"
        )
        comparison = comparison.union(
            emptied.selectExpr("file_path", "lines", "stored_up_to", "true")
        )
    return materialize_with_stats(
        comparison,
        changed="count_if(changed)",
        changed_lines="sum(IF(changed, lines, 0))",
    )


def _needs_compaction(store: Folder, changed_lines: int) -> bool:
    """Return whether another replacement would exceed the read-time join limit or leave most stored lines stale."""
    if (
        sum((part / REPLACED_FILES_TABLE).exists() for part in store.parts())
        >= MAX_REPLACING_PARTS
    ):
        return True
    file_tables = read_ingested_files(store), store.read_parts(
        REPLACED_FILES_TABLE, REPLACED_SCHEMA
    )
    current, stale = (
        files.selectExpr("coalesce(sum(lines), 0)").first()[0] for files in file_tables
    )
    return stale + changed_lines > current - changed_lines


def ingest_sites(
    study: Study,
    out: Folder,
    settings: Settings = DEFAULTS,
    delivered: DataFrame | None = None,
) -> DataFrame:
    """Incrementally ingest site files, report files that share a cell ID, and return the site table.

    A checksum determines whether a file still begins with its stored lines. If so, only the appended lines are
    ingested. Any other change replaces the whole file: readers skip its earlier lines, and the other files are
    not rewritten until the store needs compaction. An emptied file therefore has its rows removed, whereas a
    missing file's rows are retained. `delivered` lists the `file_path` of every delivered file, for cases where
    the study can't provide that list.
    """
    lines = study["site_lines"]
    retained = None
    replaced = None
    if out.versions():
        delivered = (
            study.delivered_files("site_lines") if delivered is None else delivered
        )
        comparison = _compare_with_store(lines, delivered, out)
        needs_ingest = "stored_up_to IS NULL OR changed OR line_no > stored_up_to"
        lines = (
            lines.join(comparison.lookup(), "file_path", "left")
            .filter(needs_ingest)
            .select(*lines.columns)
        )
        if comparison.totals["changed"]:
            log.warning(
                "replacing %d changed files in %s",
                comparison.totals["changed"],
                out.path,
            )
            changed_files = comparison.table.filter("changed").select(
                "file_path", "lines"
            )
            if _needs_compaction(out, comparison.totals["changed_lines"]):
                retained = read_retained_data(
                    out, without=comparison.lookup(changed_files)
                )
            else:
                replaced = changed_files
    with out.publish(addition=retained is None) as part:
        if replaced is not None:
            part.write(REPLACED_FILES_TABLE, replaced)
        files = write_parsed_lines(lines, part, settings.strict, retained).unionByName(
            read_ingested_files(out)
        )
        flagged_files = flag_duplicates(
            files.select("cell_id", "file_path").distinct(), "cell_id"
        )
        part.write(
            "shared_cells.tsv", flagged_files.filter("repeated").drop("repeated")
        )
    return read_ingested_sites(out)
