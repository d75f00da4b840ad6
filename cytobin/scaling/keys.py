"""Row indexing and uniqueness checks that never send a whole table or a hot key to a single task."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytobin.scaling.lineage import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
)

# `monotonically_increasing_id` stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33

# Cumulative sums are computed within ranges of this many rows, and then across ranges.
_ROWS_PER_RANGE = 2**16

# Aggregating this many rows needs at most a few hundred megabytes, even if every key is distinct.
_ROWS_PER_TASK = 2**20

# The part ID column added by `assign_parts`.
PART_COLUMN = "_part"


def add_row_index(
    df: DataFrame, order_by: Sequence[str | Column], index_col: str, **totals: str
) -> MaterializedTable:
    """Add `index_col`, a consecutive zero-based row index in the given sort order.

    Each range partition indexes its own rows, offset by the row counts of the preceding partitions. The
    partitions are materialized first, so indexes are stable across task retries.
    """
    materialized = materialize_with_stats(
        df.orderBy(*order_by).withColumn(index_col, F.monotonically_increasing_id()),
        **totals,
    )
    num_partitions = materialized.table.rdd.getNumPartitions()
    if num_partitions <= 1:
        return materialized
    partition_id_sql = f"int(shiftright({index_col}, {_ROW_OFFSET_BITS}))"
    row_counts = dict(
        materialized.table.groupBy(F.expr(partition_id_sql)).count().collect()
    )
    offsets = accumulate(
        (row_counts.get(partition_id, 0) for partition_id in range(num_partitions)),
        initial=0,
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    indexed_df = materialized.table.withColumn(
        index_col, F.expr(f"{offset_sql} + ({index_col} & {2**_ROW_OFFSET_BITS - 1})")
    )
    return replace(materialized, table=indexed_df)


def is_first_in_partition() -> Column:
    """Return a boolean column that is true for the first row of each partition."""
    return F.monotonically_increasing_id() % 2**_ROW_OFFSET_BITS == 0


def salt_column(spark: SparkSession, *hash_cols: str | Column) -> Column:
    """Return a deterministic salt that spreads the rows of one key across all shuffle partitions."""
    return F.pmod(
        F.xxhash64(*hash_cols), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def repartition_by_keys(df: DataFrame, estimated_rows: int, *keys: str) -> DataFrame:
    """Hash-partition by `keys` when needed to keep partition size bounded as the row count grows.

    Intended for aggregations with few rows per key, which would otherwise hold a whole input split or
    shuffle partition in memory.
    """
    if estimated_rows <= _ROWS_PER_TASK:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        num_cores * math.ceil(estimated_rows / _ROWS_PER_TASK / num_cores), *keys
    )


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group in ascending order, with their one-based rank in `place`.

    Rows are ranked and filtered within salted subgroups first, so no task sorts a whole group.
    """
    for partition_keys in (
        [group_col, salt_column(df.sparkSession, *order_by)],
        [group_col],
    ):
        rank = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        df = df.withColumn("place", rank).filter(F.col("place") <= limit)
    return df


def materialize_part(items_df: DataFrame, key: str, cost_sql: str) -> MaterializedTable:
    """Materialize a batch of work items, recording its `first` and `last` key and its total cost as `work`."""
    return materialize_with_stats(
        items_df, first=f"min({key})", last=f"max({key})", work=f"sum({cost_sql})"
    )


def assign_parts(
    pending_df: DataFrame, key: str, target_cost: int, cost_sql: str
) -> tuple[DataFrame, list[int]]:
    """Add `PART_COLUMN` and return the resulting DataFrame with its sorted part IDs.

    Each part is a range of `key` whose total cost exceeds `target_cost` by at most one row's cost.
    """
    indexed_df = add_row_index(pending_df, [key], "_place").table
    costs_df = indexed_df.selectExpr(
        "*", f"_place DIV {_ROWS_PER_RANGE} AS _stretch", f"{cost_sql} AS _work"
    )
    range_costs_df = costs_df.groupBy("_stretch").agg(F.expr("sum(_work) AS _work"))
    range_offsets_df = range_costs_df.selectExpr(
        "_stretch", "sum(_work) OVER (ORDER BY _stretch) - _work AS _start"
    )
    preceding_cost_sql = (
        "_start + sum(_work) OVER (PARTITION BY _stretch ORDER BY _place) - _work"
    )
    part_col = F.expr(f"({preceding_cost_sql}) DIV {target_cost}").alias(PART_COLUMN)
    assigned_df = materialize(
        costs_df.join(range_offsets_df, "_stretch").select(
            *pending_df.columns, part_col
        )
    )
    return assigned_df, sorted(
        part_id for (part_id,) in assigned_df.select(PART_COLUMN).distinct().collect()
    )


def iter_parts(
    pending_df: DataFrame, key: str, target_cost: int, cost_sql: str = "1"
) -> Iterator[MaterializedTable]:
    """Yield work items in consecutive `key` ranges, each exceeding `target_cost` by at most one row's cost."""
    all_items = materialize_part(pending_df, key, cost_sql)
    if all_items.rows and all_items.totals["work"] <= target_cost:
        yield all_items
    elif all_items.rows:
        assigned_df, part_ids = assign_parts(
            all_items.table, key, target_cost, cost_sql
        )
        for part_id in part_ids:
            yield materialize_part(
                assigned_df.filter(F.col(PART_COLUMN) == part_id).drop(PART_COLUMN),
                key,
                cost_sql,
            )


def filter_to_part(
    df: DataFrame, column: str, part: MaterializedTable, key: str
) -> DataFrame:
    """Keep rows whose `column` matches a `key` value in `part`. The range predicate enables file skipping."""
    in_range_df = df.filter(
        F.col(column).between(part.totals["first"], part.totals["last"])
    )
    return in_range_df.join(
        part.lookup(part.table.select(key).toDF(column)), column, "left_semi"
    )


def repeated_keys(df: DataFrame, *keys: str) -> DataFrame:
    """The key values that occur more than once, with their `occurrences`."""
    return (
        df.groupBy(*keys)
        .agg(F.expr("count(*) AS occurrences"))
        .filter("occurrences > 1")
    )


def flag_duplicates(df: DataFrame, *keys: str, among: str = "true") -> DataFrame:
    """Add `repeated`: whether the row's key occurs more than once in the rows that satisfy `among`.

    Counting before joining, instead of a window, keeps a heavily repeated key out of a single task.
    """
    duplicates_df = repeated_keys(df.filter(among), *keys)
    joined_df = df.join(duplicates_df, list(keys), "left")
    return joined_df.withColumn("repeated", F.expr("occurrences IS NOT NULL")).drop(
        "occurrences"
    )


def with_derived_column(
    df: DataFrame,
    distinct_keys: MaterializedTable,
    key: str,
    output_col: str,
    expr: Column,
) -> DataFrame:
    """Add `output_col` from an expensive expression that depends only on `key`.

    If `distinct_keys` is small enough to broadcast, `expr` is evaluated once per key. Otherwise it is
    evaluated per row, which is still far cheaper than shuffling the table.
    """
    if distinct_keys.is_small:
        return df.join(
            distinct_keys.lookup(
                distinct_keys.table.select(key, expr.alias(output_col))
            ),
            key,
            "left",
        )
    return df.withColumn(output_col, expr)


def uniform_hash_sql(key: str, seed: int, salt: str) -> str:
    """Return a SQL expression that hashes a row's key to a pseudo-random number in [0, 1).

    Unlike `rand()`, the result is stable across task retries and repartitioning.
    Different salts give independent draws.
    """
    return f"(shiftrightunsigned(xxhash64({key}, {seed}, '{salt}'), 11) / {2**53}D)"
