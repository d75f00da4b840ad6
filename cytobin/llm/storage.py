"""Materialize intermediate tables in the session's shared folder so they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cytobin.scaling.preferences import scoped_conf_default, eager_shuffle_cleanup
from cytobin.sources.folders import Folder, create_scratch_folder

PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 * 2**20,
}


@contextmanager
def enable_sort_merge_bucket_joins(spark: SparkSession) -> Iterator[None]:
    """Let bucketed joins in this context reuse the stored sort order, even on a superset of the bucket keys."""
    with (
        scoped_conf_default(
            spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
        ),
        scoped_conf_default(
            spark, "spark.sql.legacy.bucketedTableScan.outputOrdering", "true"
        ),
    ):
        yield


def materialize_table(
    df: DataFrame, folder: Folder | None = None, name: str | None = None
) -> DataFrame:
    """Write `df` to a new Parquet table in `folder` (a scratch folder by default) and read it back."""
    folder = folder or create_scratch_folder(df.sparkSession, "result")
    name = name or uuid.uuid4().hex
    with eager_shuffle_cleanup(df.sparkSession):
        df.write.options(**PARQUET_OPTIONS).parquet((folder / name).path)
    return folder.read(name, df.schema)
