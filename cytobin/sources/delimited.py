"""CSV and TSV I/O for external exports and job outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cytobin.errors import DataQualityError

TEXT_EXTENSIONS = (".csv", ".tsv", ".csv.gz", ".tsv.gz")
_TSV_EXTENSIONS = (".tsv", ".tab", ".tsv.gz", ".tab.gz")

# RFC 4180 quoting, preserving leading and trailing whitespace.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _infer_separator(path: str) -> str:
    return "\t" if path.lower().rstrip("/").endswith(_TSV_EXTENSIONS) else ","


def require_columns(df: DataFrame, table_name: str, *columns: str) -> None:
    """Raise `DataQualityError` if `df` is missing any of the required columns."""
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise DataQualityError(
            f"{table_name} lacks the required column(s) {', '.join(missing_columns)}"
        )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain or gzipped CSV or TSV file as string columns, inferring the format from its extension."""
    return spark.read.options(
        **_LOSSLESS_CSV_OPTIONS, sep=_infer_separator(path), multiLine=True
    ).csv(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table as CSV or TSV if its extension matches, and as Parquet otherwise."""
    return (
        read_export(spark, path)
        if path.lower().rstrip("/").endswith(TEXT_EXTENSIONS)
        else spark.read.parquet(path)
    )


def write_delimited(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write part files with a header, inferring the separator and compression from the path's extension."""
    compression = "gzip" if path.endswith(".gz") else "none"
    writer = df.write.options(
        **_LOSSLESS_CSV_OPTIONS,
        sep=_infer_separator(path),
        lineSep="\n",
        compression=compression,
    )
    writer.partitionBy(*partition_by).csv(path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of `write_delimited` losslessly."""
    reader = spark.read.options(
        **_LOSSLESS_CSV_OPTIONS,
        sep=_infer_separator(path),
        lineSep="\n",
        multiLine=True,
    )
    # With a null sentinel that never occurs in the data, unquoted empty fields are null and quoted ones stay empty.
    return reader.options(nullValue="\uffff", mode="FAILFAST").schema(schema).csv(path)
