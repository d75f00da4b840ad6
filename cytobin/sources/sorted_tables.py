"""Tables bucketed and sorted by a key, so that repeated joins avoid shuffling them."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cytobin.sources.folders import Folder


def cap_shard_count(spark: SparkSession, requested_shards: int) -> int:
    """Cap the requested shard count at the session's maximum number of buckets per table."""
    return min(
        requested_shards, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


@dataclass(frozen=True)
class SortedTable:
    """A table in `folder`, bucketed by its `key` column into `shards` buckets and sorted within each.

    Spark only tracks bucketing through its catalog, so reads and writes register the table there temporarily.
    """

    folder: Folder
    schema: str
    key: str
    shards: int

    def write(
        self, rows: DataFrame, sort_columns: Sequence[str], **options: object
    ) -> None:
        """Write the rows as bucketed Parquet, shuffling only if their partitioning doesn't match the buckets."""
        table_name = f"sorted_{uuid.uuid4().hex}"
        writer = (
            rows.repartition(self.shards, self.key)
            .write.bucketBy(self.shards, self.key)
            .sortBy(*sort_columns)
        )
        writer.saveAsTable(table_name, "parquet", path=self.folder.path, **options)
        self.folder.spark.sql(f"DROP TABLE {table_name}")

    def read(self, sort_columns: Sequence[str]) -> DataFrame:
        """Read the table. `sort_columns` must be the sort order used on write, or an order implied by it."""
        spark = self.folder.spark
        table_name = f"sorted_{uuid.uuid4().hex}"
        location = self.folder.path.replace("\\", "\\\\").replace("'", "\\'")
        bucket_spec = f"CLUSTERED BY ({self.key}) SORTED BY ({', '.join(sort_columns)}) INTO {self.shards} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({self.schema}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        df = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")
        return df
