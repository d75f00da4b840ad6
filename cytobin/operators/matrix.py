"""The count matrix as one row per cell. Row length is bounded by the number of genomic bins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytobin.errors import DataQualityError
from cytobin.functions.cell_ids import canonical_cell_id
from cytobin.scaling.keys import add_row_index
from cytobin.scaling.lineage import MaterializedTable
from cytobin.sources.delimited import require_columns

# Maximum value of each unsigned integer dtype.
DTYPE_MAX_VALUES = {"uint16": 2**16 - 1, "uint32": 2**32 - 1, "uint64": 2**64 - 1}

ROW_ARRAY_COLUMNS = ("indices", "mc", "cov")

# SQL expressions for a row's number of covered regions and its total counts.
ROW_TOTAL_EXPRS = (
    "bigint(size(indices)) AS regions",
    *(
        f"aggregate({layer}, 0L, (total, count) -> total + count) AS total_{layer}"
        for layer in ("mc", "cov")
    ),
)

_INTEGER_ARRAY_TYPES = (
    "array<bigint>",
    "array<int>",
    "array<smallint>",
    "array<tinyint>",
)


def index_cells(selected_cells: DataFrame) -> MaterializedTable:
    """Assign `cell_index` in `cell_no` order, and add the canonical cell ID as the join key `match_id`."""
    cells = selected_cells.select(
        "cell_no", "cell_id", canonical_cell_id("cell_id").alias("match_id")
    )
    return add_row_index(cells, ["cell_no"], "cell_index")


def row_key() -> Column:
    """Build a sortable row key from the zero-padded `cell_index` and a hash of `cell_id`."""
    return F.expr(
        "concat(format_string('%06d', cell_index), '.', left(sha1(cell_id), 10))"
    )


def pack_rows(counts: DataFrame, *sum_columns: str) -> DataFrame:
    """Aggregate each cell's covered regions into the parallel arrays `indices`, `mc` and `cov`.

    The `sum_columns` are summed per cell in the same aggregation.
    """
    entries = F.expr(
        "sort_array(collect_list(IF(cov > 0, struct(feature_index, mc, cov), NULL))) AS entries"
    )
    return (
        counts.groupBy("cell_id")
        .agg(entries, *(F.sum(name).alias(name) for name in sum_columns))
        .selectExpr(
            "cell_id",
            "entries.feature_index AS indices",
            "entries.mc AS mc",
            "entries.cov AS cov",
            *sum_columns,
        )
    )


def build_sparse_rows(
    cells: DataFrame, counts: DataFrame, *sum_columns: str
) -> DataFrame:
    """Build one sparse row per indexed cell; cells that share a canonical ID get the same counts."""
    packed = pack_rows(counts, *sum_columns).withColumnRenamed("cell_id", "match_id")
    arrays = (f"coalesce({name}, array()) AS {name}" for name in ROW_ARRAY_COLUMNS)
    return (
        cells.join(packed, "match_id", "left")
        .selectExpr("cell_index", "cell_id", *arrays, *sum_columns)
        .fillna(0)
    )


def is_valid_row() -> Column:
    """Return a non-null predicate that checks a row's arrays have equal lengths and satisfy 0 <= mc <= cov."""
    return F.expr(
        """coalesce(array_size(indices) = array_size(mc) AND array_size(mc) = array_size(cov)
               AND forall(zip_with(mc, cov, (m, c) -> m BETWEEN 0 AND c), fits -> fits), false)"""
    )


def require_integer_layers(sparse_rows: DataFrame) -> None:
    """Raise an error unless `indices` and both count layers are present as integer arrays."""
    require_columns(sparse_rows, "the count matrix", *ROW_ARRAY_COLUMNS)
    for name, dtype in sparse_rows.select(*ROW_ARRAY_COLUMNS).dtypes:
        if dtype not in _INTEGER_ARRAY_TYPES:
            raise DataQualityError(
                f"the count matrix column {name} must hold integers, not {dtype}"
            )


def densify(sparse_rows: DataFrame, num_features: int) -> DataFrame:
    """Expand sparse rows into zero-filled `mc` and `cov` arrays, in one pass over each row."""

    def build_dense_expr(layer: str) -> str:
        gap_length = "int(place - coalesce(get(indices, i - 1), -1) - 1)"
        runs = f"transform(indices, (place, i) -> array_append(array_repeat(0L, {gap_length}), {layer}[i]))"
        tail_length = (
            f"int({num_features} - coalesce(try_element_at(indices, -1), -1) - 1)"
        )
        return f"concat(flatten({runs}), array_repeat(0L, {tail_length})) AS {layer}"

    return sparse_rows.selectExpr(
        "cell_index", "cell_id", build_dense_expr("mc"), build_dense_expr("cov")
    )


def summarize_counts(counts: DataFrame, cells: int, num_features: int) -> DataFrame:
    """Return one row with the matrix's shape, totals and maxima, and the smallest dtype that fits its counts."""
    totals = counts.selectExpr(
        f"{cells}L AS cells",
        f"{num_features}L AS features",
        "count(*) AS entries",
        "coalesce(sum(mc), 0) AS total_mc",
        "coalesce(sum(cov), 0) AS total_cov",
        "coalesce(max(mc), 0) AS max_mc",
        "coalesce(max(cov), 0) AS max_cov",
    )
    return totals.selectExpr(
        "*",
        f"""CASE WHEN max_cov <= {DTYPE_MAX_VALUES["uint16"]} THEN 'uint16'
                 WHEN max_cov <= {DTYPE_MAX_VALUES["uint32"]} THEN 'uint32' ELSE 'overflow' END AS count_width""",
    ).selectExpr(
        "*",
        "cells * features * 2 * CASE count_width WHEN 'uint16' THEN 2 WHEN 'uint32' THEN 4 END AS dense_bytes",
    )


def choose_count_dtype(max_cov: int, requested: str = "auto") -> str:
    """Return the requested dtype, or the smallest that fits for `auto`. Raise on overflow instead of clipping."""
    valid_dtypes = [
        dtype for dtype, max_value in DTYPE_MAX_VALUES.items() if max_cov <= max_value
    ]
    if requested == "auto":
        return valid_dtypes[0]
    if requested not in valid_dtypes:
        raise DataQualityError(
            f"a coverage of {max_cov} doesn't fit {requested}; {valid_dtypes[0]} would hold it"
        )
    return requested
