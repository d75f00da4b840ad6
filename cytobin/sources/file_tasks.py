"""List, read and rename files on executors, on any file system accessible to the session.

The session's Hadoop client, with its mount tables and credentials, is only available in the JVM, and Spark's
built-in readers collect file listings on the driver and skip empty and hidden files. These operations are
therefore small Java functions in `FileTask.java`. Spark's bundled Janino compiler builds them once per session,
so nothing has to be installed. A `location` is a Hadoop path string, with its scheme and without percent-encoding.
"""

import io
import threading
import zipfile
import zlib
from importlib.resources import files
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRY_SCHEMA = "location string, file_path string, size_bytes bigint, modified_ms bigint, is_folder boolean"
BLOCK_SCHEMA = "location string, size_bytes bigint, offset bigint, data binary"

# Keep blocks small to limit the size of each batch of rows sent to a Python worker.
BLOCK_BYTES = 2**13

_class_loader_lock = threading.Lock()
_class_loaders: WeakKeyDictionary[SparkSession, object] = WeakKeyDictionary()


def list_folders(folders_df: DataFrame) -> DataFrame:
    """List the folder at each `location` as `ENTRY_SCHEMA` rows, including empty and hidden entries.

    A folder that no longer exists yields no rows.
    """
    return _run_jvm_task("ListFolder", folders_df.select("location"), ENTRY_SCHEMA)


def read_blocks(files_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Read each file (`location`, `size_bytes`) in one task, as consecutive `data` blocks ordered by `offset`."""
    return _run_jvm_task(
        "ReadBlocks",
        files_df.select("location", "size_bytes", F.lit(block_bytes)),
        BLOCK_SCHEMA,
    )


def read_file_splits(splits_df: DataFrame) -> DataFrame:
    """Read the lines of each split (`location`, `start`, `length` in bytes), numbering them from 1 in `place`.

    Lines retain their split's `file_path` and `piece`. No lines are duplicated or dropped at split boundaries.
    A non-splittable file, such as a gzip file, is read in full by its first split.
    """
    input_df = splits_df.selectExpr(
        "location", "start", "length", "binary(file_path) AS file_path", "piece"
    )
    # Pass strings as binary to avoid decoding and re-encoding them.
    lines_df = _run_jvm_task(
        "ReadLines",
        input_df,
        "file_path binary, piece bigint, place bigint, line_text binary",
    )
    return lines_df.withColumns(
        {name: F.col(name).cast("string") for name in ("file_path", "line_text")}
    )


def rename_files(renames_df: DataFrame) -> int:
    """Rename each file from `location` to `target`, which must not exist, and return the number renamed."""
    return _run_jvm_task(
        "Rename",
        renames_df.select("location", "target"),
        "location string, target string",
    ).count()


def _run_jvm_task(class_name: str, df: DataFrame, schema: str) -> DataFrame:
    spark = df.sparkSession
    jvm_sql = df.sparkSession._jvm.org.apache.spark.sql
    with _class_loader_lock:
        if spark not in _class_loaders:
            _class_loaders[spark] = _compile_task_classes(spark)
    task = (
        _class_loaders[spark].loadClass(f"cytobin.FileTask${class_name}").newInstance()
    )
    task.configure(spark._jsparkSession.sessionState().newHadoopConf())
    return DataFrame(
        df._jdf.flatMap(
            task, jvm_sql.Encoders.row(jvm_sql.types.StructType.fromDDL(schema))
        ),
        spark,
    )


def _compile_task_classes(spark: SparkSession):
    """Compile the task classes, distribute them to the session's executors, and return their class loader."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    jar = io.BytesIO()
    compiler.setParentClassLoader(spark._jsparkSession.getClass().getClassLoader())
    compiler.cook(
        files(__package__).joinpath("FileTask.java").read_text(encoding="utf-8")
    )
    with zipfile.ZipFile(jar, "w") as archive:
        for class_name, bytecode in sorted(compiler.getBytecodes().items()):
            archive.writestr(
                zipfile.ZipInfo(f"{class_name.replace('.', '/')}.class"),
                bytes(bytecode),
            )
    spark._jsparkSession.addArtifact(
        jar.getvalue(), f"cytobin-file-tasks-{zlib.crc32(jar.getvalue()):08x}.jar"
    )
    return compiler.getClassLoader()
