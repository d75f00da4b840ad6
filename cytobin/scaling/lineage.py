"""Truncate lineage by checkpointing to shared storage, and collect table statistics in the same pass."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

MAX_BROADCAST_BYTES = 64 * 2**20


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared directory for intermediate data, normally `spark.checkpoint.dir`.

    If no checkpoint directory is set, one is created in the session's warehouse and deleted when Spark exits.
    On a cluster, this fallback requires the warehouse to be on a shared file system.
    """
    sc = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or _get_warehouse_scratch_dir(spark)
    )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def _get_warehouse_scratch_dir(spark: SparkSession) -> str:
    root = f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch-{uuid.uuid4().hex}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if (
        fs.getScheme() == "file"
        and spark.sparkContext.master.partition("[")[0] != "local"
    ):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return root


def materialize(table: DataFrame) -> DataFrame:
    """Write `table` to a reliable checkpoint to avoid recomputation or truncate a long query plan."""
    get_checkpoint_root(table.sparkSession)
    return table.checkpoint()


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized table with its row count, estimated size and any additional requested aggregates."""

    table: DataFrame
    rows: int
    size_bytes: int
    totals: dict

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= MAX_BROADCAST_BYTES

    def lookup(self, part: DataFrame | None = None) -> DataFrame:
        """Return the table, or its subset `part`, with a hint for use as the lookup side of a join.

        It is broadcast only if its measured size is within the limit. Otherwise a sort-merge join is used,
        and adaptive query execution handles skewed keys.
        """
        if self.is_small:
            return F.broadcast(self.table if part is None else part)
        return (
            self.table.hint("merge")
            if part is None
            else materialize_with_stats(part).lookup()
        )


def materialize_with_stats(
    table: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **totals: str,
) -> MaterializedTable:
    """Materialize a table with `materialize_fn`, computing its size and the given SQL aggregates in the same pass."""
    row_size_sql = " + ".join(_field_size_sql(field) for field in table.schema)
    metrics = {
        "rows": "count(*)",
        "size_bytes": f"coalesce(sum({row_size_sql}), 0)",
        **totals,
    }
    observation = Observation()
    aggregates = [
        F.expr(f"{aggregate} AS `{name}`") for name, aggregate in metrics.items()
    ]
    materialized_df = materialize_fn(table.observe(observation, *aggregates))
    stats = dict(observation.get)
    return MaterializedTable(
        materialized_df, stats.pop("rows"), stats.pop("size_bytes"), stats
    )


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return f"16L + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, ArrayType):
        return f"24L + 8L * coalesce(array_size(`{field.name}`), 0)"
    return "8L"
