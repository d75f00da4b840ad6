"""Shared Spark utilities for the operators: document keys, salted aggregates, and size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Document text as read by the operators. Nulls become empty strings, and invalid UTF-8 bytes become U+FFFD.
TEXT_EXPR = "make_valid_utf8(coalesce(string(text), ''))"

# Packs all columns into a struct to avoid name collisions with temporary columns. Unpack with `select("row.*")`.
ROW_STRUCT_EXPR = "struct(*) AS row"

# A non-null join key that distinguishes different texts with the same id.
DOC_KEY_EXPRS = (
    "coalesce(bigint(doc_id), -9223372036854775808L) AS doc",
    "xxhash64(string(text)) AS version",
)

# Target amount of text per Python call. A single longer text is never split.
CHUNK_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 256

# Each key gets one salt per shuffle partition. This minimum keeps the load balanced with few partitions too.
_MIN_SALTS = 128

Columns = Mapping[str, object]


def iter_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split an array into slices of about `size` bytes."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(end_offsets // size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def apply_text_udf(
    func: Callable[[pa.Array], Columns], schema: str, size: int = CHUNK_BYTES
) -> Column:
    """Apply `func` to the text column and return a struct column. `func` maps a chunk of texts to output columns."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in iter_chunks(texts, size):
                yield pa.record_batch(
                    func(texts[chunk_slice]), schema=output_schema
                ).to_struct_array()

    return F.arrow_udf(process_batches, StructType.fromDDL(schema))(F.expr(TEXT_EXPR))


def map_chunks(
    rows: DataFrame,
    payload_col: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Map each chunk of rows to any number of output rows. Chunks are sized by the bytes in `payload_col`."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunks(batch[payload_col]):
                yield pa.record_batch(func(batch[chunk_slice]), schema=output_schema)

    return rows.mapInArrow(process_batches, schema)


def map_groups(
    rows: DataFrame,
    payload_col: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Like `map_chunks`, but each chunk contains only complete groups, sorted by the integer column `group`.

    The caller must bound the group size. Small groups are batched into one call, because per-call overhead
    would dominate with one call per group.
    """
    output_schema = arrow_schema(schema)

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, current_group = [], None
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunks(batch[payload_col], size)
        ):
            group_ids = chunk["group"].to_numpy()
            last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
            if last_group_start or (buffered and group_ids[-1] != current_group):
                yield pa.record_batch(
                    func(pa.concat_batches([*buffered, chunk[:last_group_start]])),
                    schema=output_schema,
                )
                buffered = []
            buffered.append(chunk[last_group_start:])
            current_group = group_ids[-1]
        if buffered:
            yield pa.record_batch(
                func(pa.concat_batches(buffered)), schema=output_schema
            )

    return (
        rows.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(process_groups, schema)
    )


def with_salted_aggregates(
    rows: DataFrame, key: str, salt_by: str, having: str = "true", **totals: str
) -> DataFrame:
    """Add per-`key` aggregates to each row, and keep the rows whose aggregates satisfy `having`.

    Each of `totals` is a SQL `sum`, `min`, `max` or `bit_xor` expression. Rows are salted by `salt_by` and
    pre-aggregated per salt, so no single task receives all the rows of a hot key.
    """
    num_salts = max(
        _MIN_SALTS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    salted = rows.withColumn("salt", F.expr(f"pmod(xxhash64({salt_by}), {num_salts})"))
    partial_aggs = salted.groupBy(key, "salt").agg(
        *(F.expr(agg_expr).alias(name) for name, agg_expr in totals.items())
    )
    final_aggs = {
        name: F.expr(f"{agg_expr.partition('(')[0]}({name})").over(
            Window.partitionBy(key)
        )
        for name, agg_expr in totals.items()
    }
    return salted.join(
        partial_aggs.withColumns(final_aggs).where(having), [key, "salt"]
    ).drop("salt")
