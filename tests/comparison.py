"""Run queries and compare their results with each other or with a DuckDB query."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from cytobin.sources.study import TABLES


def run_sql(sql: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.execute("SET enable_progress_bar = false")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            file_glob = str(path / "*.parquet" if path.is_dir() else path)
            table = (
                connection.from_arrow(overrides[name])
                if name in overrides
                else connection.read_parquet(file_glob)
            )
            table.create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [value for value in row if not isinstance(value, float)]
        return repr(non_float_values), [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


@contextmanager
def run_queries_concurrently(
    spark: SparkSession, data_dir: str, queries: Iterable[Callable]
) -> Iterator[dict[Callable, Future]]:
    """Run the queries in a thread pool, since a single query would leave most cores idle."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            query: pool.submit(lambda query=query: query(spark, data_dir).toArrow())
            for query in queries
        }
    finally:
        pool.shutdown(cancel_futures=True)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        (tuple(row) for row in df.select(*columns or ["*"]).collect()), key=repr
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    return (
        df.mapInArrow(
            lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
            df.schema,
        ),
        rows_read,
    )


def iter_parquet_scans(df: DataFrame) -> Iterator:
    """Execute the query and yield its physical plan's Parquet scan nodes, whose metrics show what was read."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        children = node.children()
        stack += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
        if node.nodeName().startswith("Scan parquet"):
            yield node
