"""Streaming jobs for file listing entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.config import DEFAULTS, Settings
from cytobin.functions.paths import INDEX_SUFFIX
from cytobin.functions.text import strip_suffix
from cytobin.operators.catalogs import find_raw_site_files
from cytobin.plans.whitelist import load_whitelist
from cytobin.sources.folders import Folder
from cytobin.sources.study import Study
from cytobin.streaming.sinks import RunningJob, UpsertTable, start

_READY_SCHEMA = (
    "file_path string, cell_id string, ready_at timestamp, stale_index boolean"
)


def start_indexed_files_stream(
    study: Study,
    out: Folder,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> RunningJob:
    """Add each raw site file to a manifest once both it and its non-empty index have arrived.

    Whichever arrives first is recorded in a table keyed by the site file's path, so the query is stateless.
    """
    files_and_indexes_df = (
        study["file_listing"]
        .withColumn("is_index", F.col("file_path").endswith(INDEX_SUFFIX))
        .filter("NOT is_index OR size_bytes > 0")
        .withColumn("file_path", strip_suffix("file_path", INDEX_SUFFIX))
    )
    key_columns = ["file_path", "cell_id"]
    arrival_filters = {"file_at": "NOT is_index", "index_at": "is_index"}
    schema = "file_path string, cell_id string, file_at timestamp, index_at timestamp"
    arrivals_table = UpsertTable(
        out / "seen", key_columns, schema, dict.fromkeys(arrival_filters, "max")
    )
    manifest_table = UpsertTable(out / "manifest", ["file_path"], _READY_SCHEMA)

    def update_manifest(batch_df: DataFrame, batch_id: int) -> None:
        arrival_exprs = (
            F.expr(f"max(modified_at) FILTER (WHERE {predicate}) AS {name}")
            for name, predicate in arrival_filters.items()
        )
        arrivals_table.upsert(
            batch_df.groupBy(key_columns).agg(*arrival_exprs), batch_id
        )
        ready_df = arrivals_table.touched(batch_id).dropna()
        status_exprs = (
            "greatest(file_at, index_at) AS ready_at",
            "index_at < file_at AS stale_index",
        )
        manifest_table.upsert(
            ready_df.selectExpr(*key_columns, *status_exprs), batch_id
        )

    writer = find_raw_site_files(
        files_and_indexes_df, settings.site_folder
    ).writeStream.foreachBatch(update_manifest)
    return RunningJob([start(writer, out / "progress", interval)], manifest_table.read)


def start_daily_arrivals_stream(
    study: Study,
    out: Folder,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> RunningJob:
    """Maintain total and whitelisted counts of incoming raw site files per sample and UTC day."""
    files_df = find_raw_site_files(study["file_listing"], settings.site_folder)
    whitelist_df = load_whitelist(study, settings)
    if whitelist_df is None:
        files_df = files_df.withColumn("whitelisted", F.lit(True))
    else:
        files_df = files_df.join(
            whitelist_df.selectExpr("cell_id", "true AS whitelisted"), "cell_id", "left"
        )
    utc_day = F.expr(
        "date_from_unix_date(int(floor(unix_seconds(modified_at) / 86400))) AS arrival_day"
    )
    daily_totals_df = files_df.groupBy(utc_day, "sample_id").agg(
        F.expr("count(*) AS files"),
        F.expr("sum(size_bytes) AS total_bytes"),
        F.expr("count(whitelisted) AS whitelisted_files"),
    )
    schema = "arrival_day date, sample_id string, files bigint, total_bytes bigint, whitelisted_files bigint"
    arrivals_table = UpsertTable(out / "arrivals", ["arrival_day", "sample_id"], schema)
    return RunningJob(
        [arrivals_table.follow(daily_totals_df, out / "progress", interval)],
        arrivals_table.read,
    )
