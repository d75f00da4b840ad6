"""Read ingest or conversion output, where a later part can supersede files from earlier parts."""

from pyspark.sql import DataFrame

from cytobin.scaling.lineage import materialize_with_stats
from cytobin.sources.folders import Folder

# Path of the accepted site rows within each part.
ACCEPTED_SITES_PATH = "lines/outcome=accepted"

# Per-part table of the files whose earlier rows are superseded, with the superseded line counts.
REPLACED_FILES_TABLE = "replaced"
REPLACED_SCHEMA = "file_path string, lines bigint"


def read_current_rows(store: Folder, table_name: str, schema: str) -> DataFrame:
    """Read `table_name` across all parts, excluding rows whose `file_path` was replaced by a later part."""
    pending_paths: list[str] = []
    retained_df = store.read_all([], schema)
    for part in store.parts():
        if (part / REPLACED_FILES_TABLE).exists():
            replaced_files = materialize_with_stats(
                part.read(REPLACED_FILES_TABLE, REPLACED_SCHEMA).select("file_path")
            )
            combined_df = retained_df.union(store.read_all(pending_paths, schema))
            retained_df = combined_df.join(
                replaced_files.lookup(), "file_path", "left_anti"
            ).select(combined_df.columns)
            pending_paths = []
        if (part / table_name).exists():
            pending_paths.append(f"{part.name}/{table_name}")
    return retained_df.union(store.read_all(pending_paths, schema))
