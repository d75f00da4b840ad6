"""Load folders of raw files into the operators' input DataFrames.

Paths under an optional `base` folder are reported relative to it, as in `/main/...`, so its
subfolders act as the study's data roots regardless of the mount point.
"""

import logging
import math
import re
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cytobin.errors import CytobinError
from cytobin.functions.paths import (
    COVERAGE_SUFFIXES,
    INDEX_SUFFIX,
    SITE_SUFFIXES,
    parent_folder,
    has_suffix,
    is_hidden,
)
from cytobin.functions.text import extract_or_null
from cytobin.scaling.keys import add_row_index
from cytobin.scaling.lineage import materialize_with_stats
from cytobin.sources.file_tasks import ENTRY_SCHEMA, list_folders, read_file_splits
from cytobin.sources.folders import Folder, create_scratch_folder

log = logging.getLogger(__name__)

LISTING_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp"

# Metadata columns that identify the input split a line was read from.
SPLIT_COLUMNS = (
    "_metadata.file_path AS uri",
    "_metadata.file_block_start AS split_start",
)

# Listing is I/O-bound and folder sizes vary, so schedule multiple tasks per core.
_LISTING_TASKS_PER_CORE = 2

# Matches marker files such as `_SUCCESS` and temporary files from in-progress copies.
_MARKER_OR_TEMP_FILE_PATTERN = r"(?:/[._][^/]*|\._COPYING_)\z"


def _strip_base_path(
    spark: SparkSession, path: Column | str, base: str | None
) -> Column:
    prefix = Folder(spark, base).absolute_path().rstrip("/") if base else ""
    return F.regexp_replace(path, rf"\A{re.escape(prefix)}/", "/")


def _uri_to_path(spark: SparkSession, uri_col: str, base: str | None = None) -> Column:
    """Convert a file URI to a percent-decoded path without the scheme, host or `base` prefix."""
    path = F.regexp_replace(uri_col, r"\A[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?", "")
    return _strip_base_path(
        spark, F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), base
    )


def _expand_glob(pattern: Folder) -> DataFrame:
    """Return the entries matching a glob pattern. A path without wildcards yields a single entry."""
    fs, hadoop_path = pattern.locate()
    if (statuses := fs.globStatus(hadoop_path)) is None:
        raise CytobinError(f"{pattern.path} doesn't exist")
    paths = [fs.makeQualified(status.getPath()) for status in statuses]
    entries = {
        "location": [path.toString() for path in paths],
        "file_path": [path.toUri().getPath() for path in paths],
        "size_bytes": [status.getLen() for status in statuses],
        "modified_ms": [status.getModificationTime() for status in statuses],
        "is_folder": [status.isDirectory() for status in statuses],
    }
    return pattern.spark.createDataFrame(
        pa.table(entries, to_arrow_schema(StructType.fromDDL(ENTRY_SCHEMA)))
    )


def walk_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list a folder's files on any file system as `ENTRY_SCHEMA` rows, including empty and hidden files.

    Executors traverse the tree breadth-first, so wide or skewed trees are distributed across the cluster, and
    write the entries directly to shared storage.
    """
    levels = [
        materialize_with_stats(
            _expand_glob(Folder(spark, folder)), folders="count_if(is_folder)"
        )
    ]
    while num_folders := levels[-1].totals["folders"]:
        num_tasks = min(
            num_folders, _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        folders_df = (
            levels[-1].table.where("is_folder").repartition(num_tasks, "location")
        )
        levels.append(
            materialize_with_stats(
                list_folders(folders_df), folders="count_if(is_folder)"
            )
        )
    return reduce(DataFrame.union, (level.table for level in levels)).where(
        "NOT is_folder"
    )


def list_files(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """List `file_path`, `size_bytes` and `modified_at` for all files under a folder, without opening them."""
    relative_path = _strip_base_path(spark, "file_path", base).alias("file_path")
    modified_at = F.timestamp_millis("modified_ms").alias("modified_at")
    return walk_files(spark, folder).select(relative_path, "size_bytes", modified_at)


def with_locations(listing_df: DataFrame, base: str) -> DataFrame:
    """Add a fully qualified `location` that tasks can open, by resolving each `file_path` against `base`."""
    fs, base_path = Folder(listing_df.sparkSession, base).locate()
    return listing_df.withColumn(
        "location",
        F.concat(
            F.lit(fs.makeQualified(base_path).toString().rstrip("/")), "file_path"
        ),
    )


def compute_split_offsets(
    df: DataFrame, line_count_sql: str, last_index_sql: str, base: str | None
) -> DataFrame:
    """Return the `file_path` and line offset (`shift`) of each split, keyed by `uri` and `split_start`.

    Line indexes are consecutive within a split; adding `shift` gives the one-based line number in the file.
    The aggregates `line_count_sql` and `last_index_sql` compute a split's line count and last line index.
    """
    file_window = Window.partitionBy("uri").orderBy("split_start")
    return (
        df.groupBy("uri", "split_start")
        .agg(
            F.expr(f"{line_count_sql} AS lines"),
            F.expr(f"{last_index_sql} AS last_place"),
        )
        .withColumn("shift", F.sum("lines").over(file_window) - F.col("last_place"))
        .select(
            "uri",
            "split_start",
            "shift",
            _uri_to_path(df.sparkSession, "uri", base).alias("file_path"),
        )
    )


def read_lines(files_df: DataFrame) -> DataFrame:
    """Read plain and gzip files, regardless of file name, as `file_path`, one-based `line_no` and `line_text`.

    `files_df` provides each file's `location`, `size_bytes` and `file_path`, and is never collected to the driver.
    Plain files are divided into splits of `spark.sql.files.maxPartitionBytes`, which are balanced across tasks by
    size. Lines are numbered without a shuffle: each split numbers its own, offset by the line counts of the
    preceding splits. Blank lines are preserved because they count as data errors. The text is decompressed once
    and staged as Parquet, which also lets downstream steps process a large gzip file in parallel. A truncated
    gzip file raises an error that identifies the file.
    """
    spark = files_df.sparkSession
    sql_conf = files_df.sparkSession._jsparkSession.sessionState().conf()
    split_bytes = sql_conf.filesMaxPartitionBytes()
    open_cost = sql_conf.filesOpenCostInBytes()
    split_starts_df = files_df.where("size_bytes > 0").withColumn(
        "start", F.expr(f"explode(sequence(0, size_bytes - 1, {split_bytes}))")
    )
    split_ranges_df = split_starts_df.selectExpr(
        "location",
        "file_path",
        "start",
        f"least(size_bytes - start, {split_bytes}) AS length",
    )
    total_cost_sql = f"coalesce(sum(length + {open_cost}), 0)"
    splits = add_row_index(
        split_ranges_df,
        [F.desc("length"), "start", "location"],
        "piece",
        work=total_cost_sql,
    )
    target_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(splits.totals["work"] / split_bytes),
    )
    num_tasks = max(1, min(splits.rows, target_tasks))
    partitioned_df = splits.table.repartitionById(
        num_tasks, F.expr(f"int(piece % {num_tasks})")
    )
    lines_df = create_scratch_folder(spark, "unpacked").write(
        "lines", read_file_splits(partitioned_df)
    )

    # Only splits after the first in a plain file need an offset, so this table stays small for any number of files.
    line_counts_df = lines_df.groupBy("piece").count().join(splits.lookup(), "piece")
    offset_sql = (
        "sum(count) OVER (PARTITION BY location ORDER BY start) - count AS shift"
    )
    offsets = materialize_with_stats(
        line_counts_df.selectExpr("piece", offset_sql).where("shift > 0")
    )
    joined_df = lines_df.join(offsets.lookup(), "piece", "left")
    return joined_df.selectExpr(
        "file_path", "place + coalesce(shift, 0) AS line_no", "line_text"
    )


def _read_folder_lines(
    spark: SparkSession, folder: str, base: str | None, file_filter: Column
) -> DataFrame:
    """Read files matching `file_filter` outside hidden subfolders, and report all non-index files that yield no lines."""
    depth = Folder(spark, folder).absolute_path().rstrip("/").count("/")
    subfolder = parent_folder(
        F.regexp_replace("file_path", rf"\A(?:/[^/]*){{{depth}}}", "")
    )
    files_df = (
        walk_files(spark, folder)
        .where(~has_suffix("file_path", INDEX_SUFFIX))
        .withColumns(
            {
                "wanted": file_filter & ~is_hidden(subfolder),
                "file_path": _strip_base_path(spark, "file_path", base),
            }
        )
    )
    lines_df = read_lines(files_df.where("wanted"))
    skipped_df = files_df.select("file_path", "size_bytes").join(
        lines_df.select("file_path").distinct(), "file_path", "anti"
    )
    report_folder = create_scratch_folder(spark, "unread")
    report_df = report_folder.write("files.tsv", skipped_df)
    if example_paths := [
        row.file_path for row in report_df.orderBy("file_path").take(5)
    ]:
        message = "%d files are empty, in hidden folders or of another kind, such as %s; all are listed in %s"
        log.warning(
            message, report_df.count(), ", ".join(example_paths), report_folder.path
        )
    return lines_df


def read_site_lines(
    spark: SparkSession, folder: str, base: str | None = None
) -> DataFrame:
    """Read lines from all site files under a folder, and from any other files except index, marker and temp files."""
    file_filter = has_suffix("file_path", *SITE_SUFFIXES) | ~F.col("file_path").rlike(
        _MARKER_OR_TEMP_FILE_PATTERN
    )
    return _read_folder_lines(spark, folder, base, file_filter)


def read_coverage_lines(
    spark: SparkSession, folder: str, base: str | None = None
) -> DataFrame:
    """Read lines from all coverage files under a folder."""
    return _read_folder_lines(
        spark, folder, base, has_suffix("file_path", *COVERAGE_SUFFIXES)
    )


def read_chrom_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Read `chrom` and `chrom_size` from a headerless two-column TSV file."""
    return spark.read.csv(
        path, schema="chrom string, chrom_size bigint", sep="\t", mode="FAILFAST"
    )


def _read_lines_with_sample_dir(spark: SparkSession, pattern: str) -> DataFrame:
    path = _uri_to_path(spark, "_metadata.file_path")
    sample_dir = F.coalesce(
        extract_or_null(path, r".*/([^/]+_Met)/"),
        extract_or_null(path, r"([^/]+)/[^/]*\z"),
    )
    return spark.read.text(pattern).select(sample_dir.alias("sample_dir"), "value")


def read_qc_headers(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the QC header files that match a glob, one cell per line, as `sample_dir`, `raw_cell`.

    `sample_dir` is the file's nearest `*_Met` ancestor directory, falling back to its parent directory.
    """
    return _read_lines_with_sample_dir(spark, pattern).withColumnRenamed(
        "value", "raw_cell"
    )


def read_qc_provenance(spark: SparkSession, pattern: str) -> DataFrame:
    """Read tab-separated key-value files as `sample_dir`, `setting`, `setting_value`."""
    fields = F.split("value", "\t")
    return _read_lines_with_sample_dir(spark, pattern).select(
        "sample_dir",
        F.get(fields, 0).alias("setting"),
        F.get(fields, 1).alias("setting_value"),
    )
