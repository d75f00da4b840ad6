"""Load a study's input tables from Parquet or from the underlying raw files."""

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytobin.errors import CytobinError
from cytobin.sources import raw_files
from cytobin.sources.delimited import TEXT_EXTENSIONS, read_export
from cytobin.sources.folders import Folder
from cytobin.sources.site_store import ACCEPTED_SITES_PATH, read_current_rows

# Tables with a fixed schema. Annotations, regions and embeddings may have additional columns.
SCHEMAS = {
    "site_calls": (
        "cell_id string, chrom string, pos bigint, strand string, context string, "
        "mc bigint, cov bigint, flag int"
    ),
    "site_lines": "file_path string, line_no bigint, line_text string",
    "coverage_lines": "file_path string, line_no bigint, line_text string",
    "file_listing": raw_files.LISTING_SCHEMA,
    "qc_headers": "sample_dir string, raw_cell string",
    "qc_provenance": "sample_dir string, setting string, setting_value string",
    "selected_cells": "cell_no bigint, cell_id string",
    "chrom_sizes": "chrom string, chrom_size bigint",
}
TABLES = (
    *SCHEMAS,
    "sample_sheet",
    "cell_annotations",
    "retained_regions",
    "cell_embeddings",
)

_FOLDER_READERS = {
    "site_lines": raw_files.read_site_lines,
    "coverage_lines": raw_files.read_coverage_lines,
    "file_listing": raw_files.list_files,
}
_FILE_READERS = {
    "qc_headers": raw_files.read_qc_headers,
    "qc_provenance": raw_files.read_qc_provenance,
    "chrom_sizes": raw_files.read_chrom_sizes,
    "sample_sheet": read_export,
    "cell_annotations": read_export,
}
_ORDER_COLUMNS = {"selected_cells": "cell_no", "retained_regions": "feature_no"}


def validate_table_names(names: Iterable[str]) -> None:
    """Raise `ValueError` if any name is not a known study table."""
    unknown = sorted(set(names) - set(TABLES))
    if unknown:
        raise ValueError(
            f"unknown table(s) {', '.join(unknown)}; choose from {', '.join(TABLES)}"
        )


def _is_raw_source(source: DataFrame | str | None) -> bool:
    return isinstance(source, str) and not source.rstrip("/").endswith(".parquet")


class Study:
    """Provides a study's tables by name: `study["site_calls"]` reads `<folder>/site_calls.parquet`.

    `sources` overrides individual tables with a DataFrame or another path. A path that doesn't end in
    `.parquet` is read in the table's raw format if it has one, such as a TSV sample sheet or a
    folder of gzip site files, and `site_calls` may point to ingest or conversion output. If
    `file_listing` is a raw folder, it becomes the `raw_root`: its subfolders are the data roots, and
    all raw file paths are reported relative to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        sources: Mapping[str, DataFrame | str] | None = None,
    ) -> None:
        validate_table_names(sources or ())
        self.spark, self.folder = spark, folder
        self._in_folder = (
            {name: f"{folder}/{name}.parquet" for name in TABLES} if folder else {}
        )
        self._sources = {**self._in_folder, **(sources or {})}
        self._tables: dict[str, DataFrame] = {}
        listing_source = self._sources.get("file_listing")
        self.raw_root = listing_source if _is_raw_source(listing_source) else None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._sources:
            raise CytobinError(f"no source was given for the table {name}")
        if name not in self._tables:
            try:
                self._tables[name] = self._read(name, self._sources[name])
            except AnalysisException as error:
                raise CytobinError(
                    f"the table {name} can't be read: {error.getMessage()}"
                ) from error
        return self._tables[name]

    def optional(self, name: str) -> DataFrame | None:
        """Return the table, or `None` if it has no explicit source and is missing from the study folder."""
        source = self._sources.get(name)
        is_default_path = isinstance(source, str) and source == self._in_folder.get(
            name
        )
        return (
            None
            if source is None
            or (is_default_path and not Folder(self.spark, source).exists())
            else self[name]
        )

    def delivered_files(self, name: str) -> DataFrame | None:
        """Return the `file_path` of each known source file of a lines table, including empty files.

        For a raw folder, this is every file. Otherwise only the listing's empty files can be identified,
        and the result is `None` if there is no listing with file sizes.
        """
        if _is_raw_source(source := self._sources.get(name)):
            return raw_files.list_files(self.spark, source, self.raw_root).select(
                "file_path"
            )
        listing_df = self.optional("file_listing")
        if listing_df is not None and "size_bytes" in listing_df.columns:
            return listing_df.filter("size_bytes = 0").select("file_path")
        return None

    def replace(self, **sources: DataFrame | str) -> "Study":
        """Return a copy of the study with the given table sources overridden."""
        updated_study = Study(
            self.spark, self.folder, {**self._sources, **self._tables, **sources}
        )
        updated_study.raw_root = updated_study.raw_root or self.raw_root
        return updated_study

    def _read(self, name: str, source: DataFrame | str) -> DataFrame:
        if isinstance(source, DataFrame):
            return source
        if _is_raw_source(source) and name in _FOLDER_READERS:
            return _FOLDER_READERS[name](self.spark, source, self.raw_root)
        if _is_raw_source(source) and name in _FILE_READERS:
            return _FILE_READERS[name](self.spark, source)
        if (
            _is_raw_source(source)
            and name == "site_calls"
            and (store := Folder(self.spark, source)).versions()
        ):
            return read_current_rows(
                store, ACCEPTED_SITES_PATH, f"{SCHEMAS[name]}, file_path string"
            ).drop("file_path")
        if source.endswith(TEXT_EXTENSIONS) and name in _ORDER_COLUMNS:
            order_column = _ORDER_COLUMNS[name]
            return read_export(self.spark, source).withColumn(
                order_column, F.col(order_column).cast("bigint")
            )
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(source)


def stream_table(
    spark: SparkSession, name: str, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files that land in `folder` as a stream with the named table's schema.

    New files are processed regardless of how old their modification time is.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        recursiveFileLookup=True,
        maxFileAge="36500d",
    )
    return reader.schema(SCHEMAS[name]).parquet(folder)
