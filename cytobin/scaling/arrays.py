"""Convert, broadcast and aggregate numeric arrays between Spark, Arrow and NumPy."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytobin.scaling.lineage import materialize
from cytobin.scaling.preferences import eager_shuffle_cleanup

# Only model state is broadcast, never data. Its size depends on the genome and the configuration.
MAX_BROADCAST_BYTES = 2**30

# Partial sums up to this total size are reduced on the driver, larger ones on the executors.
MAX_COLLECT_BYTES = 64 * 2**20
PARTIALS_PER_GROUP = 256

_SLICE_LENGTH, _SLICES_PER_BATCH = 2**17, 16

# A binary slice is copied in bulk; an array column would be converted element by element.
_SLICE_SCHEMA = "slice bigint, part int, values binary"

_CHUNK_ENTRIES = 2**21
_UNITS_PER_TASK = 8

Summarizer = Callable[[Iterator[pa.RecordBatch]], np.ndarray]


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a one-dimensional array."""
    return _combine_chunks(column).flatten().to_numpy(zero_copy_only=False)


def parent_row_indices(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the source row index of each element returned by `flatten_values`."""
    return np.repeat(
        np.arange(len(column)), _combine_chunks(column).value_lengths().to_numpy()
    )


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return flatten_values(column).reshape(len(column), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def iter_row_chunks(num_rows: int, width: int) -> Iterator[slice]:
    """Yield row slices that split a `num_rows` by `width` matrix into chunks of bounded size."""
    chunk_size = max(1, _CHUNK_ENTRIES // max(1, width))
    return (
        slice(start, min(start + chunk_size, num_rows))
        for start in range(0, num_rows, chunk_size)
    )


def get_task_count(spark: SparkSession, num_units: int) -> int:
    """Return the number of tasks to use for `num_units` compute-intensive work units.

    Adaptive query execution sizes tasks by bytes and would coalesce these small but slow units into one task.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(num_units, num_cores * math.ceil(num_units / _UNITS_PER_TASK / num_cores)),
    )


def shard_cells(df: DataFrame, cells: int, cells_per_shard: int) -> DataFrame:
    """Materialize one-row-per-cell data in shards that can be aggregated repeatedly without a shuffle.

    Sharding depends only on the data, so even floating-point rounding is independent of cluster size.
    """
    num_shards = max(
        2, min(8, math.ceil(cells / 64)), math.ceil(cells / cells_per_shard)
    )
    return materialize(
        df.repartition(num_shards, "cell_id").sortWithinPartitions(
            F.xxhash64("cell_id")
        )
    )


def broadcast_array(spark: SparkSession, array: np.ndarray) -> Broadcast:
    """Broadcast an array after checking its size. Set `spark.cytobin.maxSharedBytes` to override the limit."""
    if array.nbytes > int(
        spark.conf.get("spark.cytobin.maxSharedBytes", str(MAX_BROADCAST_BYTES))
    ):
        raise ValueError(
            f"{array.nbytes} bytes of model state are too many; use fewer regions or smaller sizes, "
            "or raise spark.cytobin.maxSharedBytes along with spark.driver.maxResultSize"
        )
    return spark.sparkContext.broadcast(array)


@contextmanager
def scoped_broadcast(spark: SparkSession, array: np.ndarray) -> Iterator[Broadcast]:
    """Broadcast an array for the actions inside the block and destroy the broadcast on exit."""
    broadcast = broadcast_array(spark, array)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def _sum_slices(partials: pa.Table, dtype: type) -> pa.Table:
    ordered = partials.sort_by("part")
    total = sum(
        np.frombuffer(values.as_buffer(), dtype) for values in ordered["values"]
    )
    return pa.table(
        {
            "slice": ordered["slice"][:1],
            "part": ordered["next_part"][:1],
            "values": [total.tobytes()],
        }
    )


def _iter_slice_batches(
    vector: np.ndarray, partition_id: int
) -> Iterator[pa.RecordBatch]:
    for offsets in batched(range(0, len(vector), _SLICE_LENGTH), _SLICES_PER_BATCH):
        values = [
            vector[offset : offset + _SLICE_LENGTH].tobytes() for offset in offsets
        ]
        yield pa.record_batch(
            {
                "slice": offsets,
                "part": np.full(len(offsets), partition_id, np.int32),
                "values": values,
            }
        )


def to_slices(spark: SparkSession, vector: np.ndarray) -> DataFrame:
    """Convert a vector to a DataFrame in which each row holds the `values` starting at offset `slice`."""
    return spark.createDataFrame(pa.Table.from_batches(_iter_slice_batches(vector, 0)))


def collect_slices(
    slices_df: DataFrame, length: int, dtype: type, start: int = 0
) -> np.ndarray:
    """Collect and sum partial slices into a vector of `length` values, and return it from index `start` onward."""
    collected = (
        (
            slices_df.filter(F.col("slice") > start - _SLICE_LENGTH)
            if start
            else slices_df
        )
        .toArrow()
        .sort_by("part")
    )
    total = np.zeros(length, dtype)
    for offset, values in zip(collected["slice"].to_pylist(), collected["values"]):
        partial_sum = np.frombuffer(values.as_buffer(), dtype)
        total[offset : offset + len(partial_sum)] += partial_sum
    return total[start:]


def tree_sum_slices(
    df: DataFrame,
    num_partials: int,
    summarize: Summarizer,
    length: int,
    dtype: type,
    max_partial_bytes: int = 0,
) -> DataFrame:
    """Compute one vector per partition with `summarize`, slice the vectors, and sum them by tree aggregation.

    `num_partials` is the partition count of `df`. Aggregation stops early once the remaining partial sums
    fit within `max_partial_bytes` in total.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = np.broadcast_to(np.asarray(summarize(batches), dtype).ravel(), length)
        return _iter_slice_batches(vector, TaskContext.get().partitionId())

    partials_df = df.mapInArrow(summarize_partition, _SLICE_SCHEMA)
    while (
        num_partials > 1
        and num_partials * length * np.dtype(dtype).itemsize > max_partial_bytes
    ):
        grouped_df = partials_df.withColumn(
            "next_part", F.expr(f"int(part DIV {PARTIALS_PER_GROUP})")
        )
        partials_df = grouped_df.groupBy("slice", "next_part").applyInArrow(
            lambda group: _sum_slices(group, dtype), _SLICE_SCHEMA
        )
        num_partials = math.ceil(num_partials / PARTIALS_PER_GROUP)
    return partials_df


def sum_over_partitions(
    df: DataFrame, summarize: Summarizer, length: int, dtype: type = np.float64
) -> np.ndarray:
    """Sum the vectors of `length` values that `summarize` computes from each partition's batches.

    Partial vectors that are too large to collect are first sliced and tree-aggregated on the executors.
    Partitions are summed in order, so the result is deterministic.
    """
    num_partitions = df.rdd.getNumPartitions()
    # Without eager cleanup, an iterative job would accumulate shuffle files from every iteration.
    needs_shuffle = (
        num_partitions * length * np.dtype(dtype).itemsize > MAX_COLLECT_BYTES
    )
    with eager_shuffle_cleanup(df.sparkSession) if needs_shuffle else nullcontext():
        return collect_slices(
            tree_sum_slices(
                df, num_partitions, summarize, length, dtype, MAX_COLLECT_BYTES
            ),
            length,
            dtype,
        )


def sum_on_cluster(
    df: DataFrame, summarize: Summarizer, length: int, dtype: type = np.float64
) -> np.ndarray:
    """Like `sum_over_partitions`, but always aggregate on the executors and collect only the total."""
    with eager_shuffle_cleanup(df.sparkSession):
        slices_df = tree_sum_slices(
            df, df.rdd.getNumPartitions(), summarize, length, dtype
        )
        return collect_slices(slices_df, length, dtype)
