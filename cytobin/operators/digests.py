"""Digests and checksums that link stored results to the inputs they were built from."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS_PER_CHUNK = 1024
_ROWS_PER_SEGMENT = 100_000

# SQL expressions that serialize a cell and a matrix column for hashing.
CELL_RECORD_EXPR = "concat(cell_id, char(0))"
REGION_RECORD_EXPR = (
    r"concat(concat_ws('\t', feature, chrom, start_pos, end_pos), '\n')"
)

LINE_CHECKSUM_EXPR = "xxhash64(line_no, line_text)"


def lines_checksum_sql(predicate: str = "true") -> str:
    """Return a SQL aggregate that checksums numbered lines, independent of read order and partitioning."""
    return f"coalesce(bit_xor({LINE_CHECKSUM_EXPR}) FILTER (WHERE {predicate}), 0)"


def chunked_digest(
    df: DataFrame, index_column: str, record_expr: str
) -> tuple[int, str]:
    """Hash the SQL expression `record_expr` in 0-based `index_column` order; return the chunk count and digest.

    Chunks of 1,024 rows are hashed with SHA-256 in parallel, and the result is the SHA-256 of those
    digests in order. The digest is order-sensitive, but no input rows are collected to the driver.
    """
    digest = F.expr(
        "sha2(array_join(sort_array(collect_list(struct(place, text))).text, ''), 256) AS text"
    )
    records = df.selectExpr(f"{index_column} AS place", f"{record_expr} AS text")
    chunks = records.groupBy(F.expr(f"place DIV {RECORDS_PER_CHUNK} AS chunk")).agg(
        digest
    )
    return tuple(
        chunks.withColumnRenamed("chunk", "place").agg(F.count("*"), digest).first()
    )


def ordered_digest(df: DataFrame, order_column: str, record_expr: str) -> str:
    """Return the SHA-256 of the SQL expression `record_expr` over all rows, ordered by a unique integer column.

    SHA-256 is sequential, so Spark sorts and concatenates the rows into segments of bounded size,
    and a single task streams all segments through the hash. Use this for comparisons with other
    tools. Stores are verified with `chunked_digest`, which runs in parallel.
    """
    segments = (
        df.selectExpr(f"{order_column} AS place", f"{record_expr} AS text")
        .groupBy(F.expr(f"place DIV {_ROWS_PER_SEGMENT} AS piece"))
        .agg(
            F.expr(
                "binary(array_join(sort_array(collect_list(struct(place, text))).text, '')) AS data"
            )
        )
        .repartition(1)
        .sortWithinPartitions("piece")
    )
    # Spark may not launch any task for an empty DataFrame.
    digest_rows = segments.mapInArrow(_hash_segments, "digest string").collect()
    return digest_rows[0].digest if digest_rows else hashlib.sha256().hexdigest()


def _hash_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = hashlib.sha256()
    for batch in batches:
        for segment in batch["data"]:
            hasher.update(segment.as_buffer())
    yield pa.record_batch({"digest": [hasher.hexdigest()]})


def table_checksum(df: DataFrame) -> str:
    """Compute an order-independent checksum by summing 64-bit slices of the row hashes."""
    hashes = df.selectExpr("sha2(to_json(struct(*)), 256) AS hash")
    sum_exprs = (
        f"sum(CAST(conv(substr(hash, {pos}, 16), 16, 10) AS decimal(28, 0)))"
        for pos in range(1, 64, 16)
    )
    totals = hashes.selectExpr("count(*)", *sum_exprs).first()
    return hashlib.sha256(" ".join(str(total) for total in totals).encode()).hexdigest()
