"""Join all partition pairs of two materialized tables without replicating data on disk for each pair."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table of bounded size to Arrow IPC bytes, which Spark transfers as a single value."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def deserialize_table(value: pa.Scalar) -> pa.Table:
    """Deserialize an Arrow table written by `serialize_table`."""
    return pa.ipc.open_stream(value.as_py()).read_all()


def join_partition_pairs(
    streamed_df: DataFrame, buffered_df: DataFrame, on: Column | list[str] | None = None
) -> DataFrame:
    """Join two materialized tables using one task per pair of partitions.

    Each task reads both partitions from shared storage, so nothing is shuffled or broadcast. It buffers its
    `buffered_df` rows and scans them once per `streamed_df` row, as a nested loop join.
    """
    return streamed_df.join(buffered_df.hint("shuffle_replicate_nl"), on)
