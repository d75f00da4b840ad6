"""Versioned output folders with atomic commits.

A job writes to a new numbered subfolder, a *version*, and commits it by adding a `_COMPLETE` marker.
Readers ignore versions without the marker, so a failure at any point leaves the previous version
current. Nothing is overwritten or deleted, and no folder is renamed, so this also works on object stores.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cytobin.errors import StoreConflictError
from cytobin.scaling.actions import run_concurrently
from cytobin.scaling.lineage import get_checkpoint_root
from cytobin.sources.delimited import TEXT_EXTENSIONS, read_delimited, write_delimited

COMPLETE_MARKER = "_COMPLETE"

# A whole-genome row of counts is megabytes long but compresses well, and a reader may decompress a whole
# row group at once. Tables with array or vector columns therefore use small row groups, size-checked every few rows.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 4,
}


@dataclass(frozen=True)
class Folder:
    """A folder of tables and JSON documents, or of numbered versions of such a folder.

    A table is delimited text if its name ends in `.csv` or `.tsv`, optionally with `.gz`, and
    Parquet otherwise.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def locate(self):
        """Return the Hadoop `FileSystem` and `Path` for this folder."""
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        fs, hadoop_path = self.locate()
        return fs.makeQualified(hadoop_path).toUri().getPath()

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, hadoop_path = self.locate()
        return fs.exists(hadoop_path)

    def size_bytes(self) -> int:
        """Return the total size of the files in this folder and its subfolders."""
        fs, hadoop_path = self.locate()
        return fs.getContentSummary(hadoop_path).getLength()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file via a hidden temporary file and a rename, so readers never see a partial write."""
        fs, target_path = (self / name).locate()
        _, temp_path = (self / f".{uuid.uuid4().hex}.draft").locate()
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise StoreConflictError(f"{name} already exists in {self.path}")

    def write_json(self, name: str, document: Mapping) -> None:
        """Write an indented JSON document."""
        self.write_text(name, json.dumps(document, indent=2, ensure_ascii=False) + "\n")

    def read_json(self, name: str) -> dict | None:
        """Read one JSON document; `None` if it doesn't exist."""
        fs, hadoop_path = (self / name).locate()
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write(
        self, name: str, table: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new table and return a DataFrame that reads it from storage."""
        if name.endswith(TEXT_EXTENSIONS):
            write_delimited(table, (self / name).path, partition_by)
        else:
            has_arrays = any(
                dtype.startswith(("array", "vector")) for _, dtype in table.dtypes
            )
            options = SMALL_ROW_GROUP_OPTIONS if has_arrays else {}
            table.write.options(**options).partitionBy(*partition_by).parquet(
                (self / name).path
            )
        return self.read(name, table.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return DataFrames that read them from storage."""
        write_fns = [partial(self.write, name, table) for name, table in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *write_fns)))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. Delimited text requires `schema`; for Parquet, passing it skips schema inference."""
        if name.endswith(TEXT_EXTENSIONS):
            return read_delimited(self.spark, (self / name).path, schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet((self / name).path)

    def versions(self, number: int | None = None) -> list["Version"]:
        """List the committed versions, oldest first, optionally filtered by version number."""
        prefix = "[0-9]*" if number is None else f"{number:08d}"
        fs, marker_glob = (self / f"{prefix}-*-*/{COMPLETE_MARKER}").locate()
        names = sorted(
            marker.getPath().getParent().getName()
            for marker in fs.globStatus(marker_glob) or ()
        )
        return [Version(self.spark, (self / name).path) for name in names]

    def latest(self) -> "Version":
        """Return the latest committed version."""
        versions = self.versions()
        if not versions:
            raise StoreConflictError(f"{self.path} holds no complete result")
        return versions[-1]

    def parts(self) -> list["Version"]:
        """List the versions that make up an incremental table: the latest full snapshot and all later appends."""
        versions = self.versions()
        snapshot_index = max(
            (index for index, version in enumerate(versions) if version.is_full),
            default=0,
        )
        return versions[snapshot_index:]

    def read_all(
        self, names: Sequence[str], schema: str, **options: object
    ) -> DataFrame:
        """Read several Parquet tables under this folder into one DataFrame, which is empty if `names` is empty."""
        if not names:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .parquet(*((self / name).path for name in names))
        )

    def read_parts(self, name: str, schema: str) -> DataFrame:
        """Read the Parquet table `name` from all current parts. The result is empty if no part contains it."""
        return self.read_all(
            [f"{part.name}/{name}" for part in self.parts() if (part / name).exists()],
            schema,
        )

    @contextmanager
    def publish(
        self, *, addition: bool = False, number: int | None = None
    ) -> Iterator["Version"]:
        """Yield a new version to write to, and commit it if the block succeeds.

        The version supersedes earlier ones, or appends to them if `addition` is true.
        """
        if number is None:
            number = (
                max((version.number for version in self.versions()), default=-1) + 1
            )
        name = f"{number:08d}-{'add' if addition else 'full'}-{uuid.uuid4().hex[:8]}"
        version = Version(self.spark, (self / name).path)
        yield version
        fs, marker_path = (version / COMPLETE_MARKER).locate()
        fs.create(marker_path, False).close()


class Version(Folder):
    """A single version of an output folder, named `<number>-<full or add>-<attempt>`."""

    @property
    def name(self) -> str:
        """The version's subfolder name."""
        return self.path.rpartition("/")[2]

    @property
    def number(self) -> int:
        """The version's sequence number."""
        return int(self.name.split("-")[0])

    @property
    def is_full(self) -> bool:
        """Whether the version is a full snapshot rather than an append."""
        return self.name.split("-")[1] == "full"


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a new, uniquely named folder under the session's checkpoint root."""
    return Folder(spark, get_checkpoint_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a new scratch folder for temporary tables and delete it on exit."""
    folder = create_scratch_folder(spark, "work")
    try:
        yield folder
    finally:
        fs, hadoop_path = folder.locate()
        fs.delete(hadoop_path, True)
