"""Streaming jobs for site calls and raw site lines."""

from pyspark.sql import DataFrame

from cytobin.config import DEFAULTS, Settings
from cytobin.functions.calls import context_matches
from cytobin.operators.cell_qc import build_coverage_bitmaps, evaluate_qc_from_bitmaps
from cytobin.operators.counts import select_canonical_ids, invalid_calls, sum_by_region
from cytobin.operators.regions import index_regions
from cytobin.plans.ingest import (
    read_retained_data,
    build_file_report,
    write_parsed_lines,
)
from cytobin.scaling.lineage import materialize_with_stats
from cytobin.sources.folders import Folder
from cytobin.sources.study import Study
from cytobin.streaming.sinks import (
    RunningJob,
    UpsertTable,
    is_due_for_snapshot,
    is_replay,
    start,
)


def start_region_counts_stream(
    study: Study,
    out: Folder,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> RunningJob:
    """Incrementally update the selected cells' region counts and quarantine their invalid calls.

    Each batch's sums are added to the stored totals, so the matrix is not duplicated in streaming state.
    Zero-coverage sums are stored too, so those calls are included in `sites` once coverage arrives.
    """
    context = settings.counts.context
    regions = index_regions(study["retained_regions"], settings.counts.bin_size)
    selected_cells = materialize_with_stats(
        select_canonical_ids(study["selected_cells"])
    )
    selected_calls_df = study["site_calls"].join(
        selected_cells.lookup(), "cell_id", "left_semi"
    )
    schema = "cell_id string, feature_index bigint, mc bigint, cov bigint, sites bigint"
    merge_functions = dict.fromkeys(("mc", "cov", "sites"), "sum")
    counts_table = UpsertTable(
        out / "counts", ["cell_id", "feature_index"], schema, merge_functions
    )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.upsert(sum_by_region(batch_df, regions), batch_id)

    context_calls_df = selected_calls_df.filter(context_matches(context)).select(
        "cell_id", "chrom", "pos", "mc", "cov"
    )
    invalid_df = invalid_calls(selected_calls_df, regions.chromosomes(), context)
    quarantine_writer = invalid_df.writeStream.format("parquet").option(
        "path", (out / "quarantine").path
    )
    queries = [
        start(
            context_calls_df.writeStream.foreachBatch(upsert_counts),
            out / "progress",
            interval,
        ),
        start(quarantine_writer, out / "quarantine_progress", interval),
    ]
    return RunningJob(queries, lambda: counts_table.read().filter("cov > 0"))


def start_cell_qc_stream(
    study: Study,
    out: Folder,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> RunningJob:
    """Incrementally update each cell's QC status.

    Covered positions are stored as bitmaps in a table, so the query itself is stateless. Each batch merges in
    its bitmaps, then QC is re-evaluated for the affected cells from their merged bitmaps.
    """
    schema = "cell_id string, chrom string, stretch bigint, covered bigint, mc bigint, cov bigint"
    merge_functions = {"covered": "bit_or", "mc": "sum", "cov": "sum"}
    bitmaps_table = UpsertTable(
        out / "masks", ["cell_id", "chrom", "stretch"], schema, merge_functions
    )
    schema = "cell_id string, sites bigint, meth_percent double, status string"
    qc_table = UpsertTable(out / "verdicts", ["cell_id"], schema)

    def update_cell_qc(batch_df: DataFrame, batch_id: int) -> None:
        bitmaps_table.upsert(
            build_coverage_bitmaps(batch_df, batch_df.count()), batch_id
        )
        qc_table.upsert(
            evaluate_qc_from_bitmaps(bitmaps_table.touched(batch_id), settings.qc),
            batch_id,
        )

    query = start(
        study["site_calls"].writeStream.foreachBatch(update_cell_qc),
        out / "progress",
        interval,
    )
    return RunningJob([query], qc_table.read)


def start_site_lines_stream(
    study: Study,
    out: Folder,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> RunningJob:
    """Append incoming lines to the site table or the quarantine. The job's result is a per-file report."""
    store = out / "sites"

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_replay(batch_df, batch_id, store):
            retained_data = (
                read_retained_data(store)
                if is_due_for_snapshot(store, batch_id)
                else None
            )
            with store.publish(addition=retained_data is None, number=batch_id) as part:
                write_parsed_lines(batch_df, part, settings.strict, retained_data)

    query = start(
        study["site_lines"].writeStream.foreachBatch(append_batch),
        out / "progress",
        interval,
    )
    return RunningJob([query], lambda: build_file_report(store))
