"""Remove long passages that occur more than once, in any documents, byte for byte.

A `SuffixIndex` tells which suffixes are tied. Only the few hundred bytes around those travel, to be
compared exactly with the surroundings of the suffixes they are tied with. A crowded tie is split over
several tasks. These settle what they can, and exchange 128-bit fingerprints of their distinct windows
for the rest.
"""

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.llm.corpus import (
    DOC_KEY_EXPRS,
    ROW_STRUCT_EXPR,
    Columns,
    arrow_schema,
    map_chunks,
    map_groups,
    with_salted_aggregates,
)
from cytobin.llm.passages import PassageLength
from cytobin.llm.storage import materialize_table
from cytobin.llm.suffix_index import LOCATION_SCHEMA, TEXT_BYTES_EXPR, SuffixIndex
from cytobin.llm.words import (
    sliding_byte_windows,
    to_flat_bytes,
    mix64,
    random_odd_multipliers,
    segment_positions,
    mark_run_starts,
)
from cytobin.sources.folders import temporary_folder

TIES_PER_TASK = 1024

_KEY_COLUMNS = ["doc", "version"]
_SPAN_SCHEMA = f"{LOCATION_SCHEMA}, by_bytes boolean"
_SPAN_ARRAY_TYPE = "array<struct<start: int, stop: int>>"
_REMOVAL_SCHEMA = f"spans {_SPAN_ARRAY_TYPE}, kept binary, passages {_SPAN_ARRAY_TYPE}"
_COMPARED_BYTES = 2**17

# Window record shuffled between the tasks of a skewed tie. `start` is -1 if it is already a known duplicate.
_WINDOW_DTYPE = np.dtype(
    [
        ("high", "<u8"),
        ("low", "<u8"),
        ("doc", "<i8"),
        ("version", "<i8"),
        ("start", "<i4"),
        ("length", "<u2"),
    ]
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    batches: int = 3,
    report_words: int | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed UTF-8 byte `spans`, the `kept` bytes and `passages` for each row.

    A byte is removed if it is part of a `min_bytes`-byte substring that also occurs at another position, even
    in the same document. `passages` covers those bytes and, if `report_words` is set, also repeats that reach
    that word count in fewer bytes, which are reported but not removed. Spans are maximal and half-open.
    Duplicate rows count as repeats. Documents are indexed in `batches` batches, which doesn't affect the result.
    """
    spans_df = _find_spans_in_batches(
        docs, PassageLength(min_bytes, report_words), batches
    )
    deduped_df = _remove_spans(
        docs, spans_df.withColumnRenamed("by_bytes", "goes"), whole_characters=False
    )
    return deduped_df.selectExpr(
        "row.doc_id", "bigint(length(data)) AS n_bytes", "spans", "kept", "passages"
    )


def cut_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    batches: int = 3,
    length_column: str = "n_chars",
    min_words: int | None = None,
) -> DataFrame:
    """Strip the passages found by `remove_repeats` from `text`, and recompute `length_column` if it exists.

    If `min_words` is set, repeated substrings with that many words (split on ASCII whitespace) are also removed,
    regardless of byte length. Spans are expanded to character boundaries. Documents left with no words are
    dropped; documents without repeats are unchanged, even if their text is null or empty.
    All occurrences of a passage are removed, so deduplicate rows first or every copy of a row will be lost.
    """
    spans_df = _find_spans_in_batches(
        docs, PassageLength(min_bytes, min_words), batches
    )
    deduped_df = _remove_spans(
        docs, spans_df.withColumn("goes", F.lit(True)), whole_characters=True
    )
    text = F.col("kept").cast("string")
    updated_row = F.col("row").withField("text", text)
    if length_column in docs.columns:
        updated_row = updated_row.withField(
            length_column, F.length(text).cast(docs.schema[length_column].dataType)
        )
    retained_df = deduped_df.filter((F.size("spans") == 0) | text.rlike(r"\S"))
    return retained_df.select(
        F.when(F.size("spans") > 0, updated_row).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def find_repeated_spans(
    index: SuffixIndex,
    docs: DataFrame,
    newest_only: bool = False,
    ties_per_task: int = TIES_PER_TASK,
) -> DataFrame:
    """Return the repeated spans in `docs` as rows of `doc`, `version`, `start` and `stop`.

    `docs` must be the documents added to `index`. Spans may overlap. Those with `by_bytes` false meet only the
    word count threshold. With `newest_only`, repeats that don't involve the latest batch may be omitted.
    """
    with temporary_folder(docs.sparkSession) as work_dir:
        return _resolve_ties(
            materialize_table(index.ties(newest_only), work_dir),
            docs,
            index.length,
            ties_per_task,
        )


def _find_spans_in_batches(
    docs: DataFrame, length: PassageLength, batches: int
) -> DataFrame:
    if batches < 1:
        raise ValueError("batches must be positive")
    with temporary_folder(docs.sparkSession) as work_dir:
        # Delete the index levels as soon as the ties are materialized, to free disk space.
        with temporary_folder(docs.sparkSession) as index_dir:
            index = SuffixIndex(index_dir, length.min_bytes, min_words=length.min_words)
            for batch in range(batches):
                index.add(docs.filter(f"pmod(xxhash64(doc_id), {batches}) = {batch}"))
            ties_df = materialize_table(index.ties(), work_dir)
        return _resolve_ties(ties_df, docs, length, TIES_PER_TASK)


def _resolve_ties(
    ties_df: DataFrame, docs: DataFrame, length: PassageLength, ties_per_task: int
) -> DataFrame:
    with temporary_folder(docs.sparkSession) as work_dir:
        candidates_df = (
            with_salted_aggregates(
                ties_df, "tie", "doc, version, start", members="sum(1)"
            )
            .groupBy(_KEY_COLUMNS)
            .agg(
                F.expr(
                    f"collect_list(struct(tie, ceil(members / {ties_per_task}) AS tasks, start, stop)) AS wanted"
                )
            )
        )
        texts_df = docs.selectExpr(*DOC_KEY_EXPRS, TEXT_BYTES_EXPR).join(
            candidates_df, _KEY_COLUMNS
        )
        contexts_df = map_chunks(
            texts_df,
            "data",
            _extract_contexts,
            f"{LOCATION_SCHEMA}, tie bigint, tasks bigint, data binary",
        )
        salted_df = contexts_df.withColumn(
            "group", F.expr("xxhash64(tie, pmod(xxhash64(doc, version, start), tasks))")
        )
        schema = f"{_SPAN_SCHEMA}, group bigint, windows binary"
        compared_df = materialize_table(
            map_groups(
                salted_df,
                "data",
                partial(_compare_contexts, length),
                schema,
                _COMPARED_BYTES,
            ),
            work_dir,
        )
        fingerprints_df = compared_df.filter("windows IS NOT NULL").select(
            "group", "windows"
        )
        cross_task_spans_df = map_groups(
            fingerprints_df, "windows", partial(_match_windows, length), _SPAN_SCHEMA
        )
        return materialize_table(
            compared_df.filter("group IS NULL")
            .drop("group", "windows")
            .union(cross_task_spans_df)
        )


def _extract_contexts(rows: pa.RecordBatch) -> Columns:
    candidates = rows["wanted"].flatten()
    row_indices = np.repeat(np.arange(len(rows)), rows["wanted"].value_lengths())
    columns = {
        field.name: values
        for field, values in zip(candidates.type, candidates.flatten())
    }
    texts = rows["data"].to_pylist()
    locations = zip(
        row_indices.tolist(),
        columns["start"].to_numpy().tolist(),
        columns["stop"].to_numpy().tolist(),
    )
    contexts = [texts[row][start:stop] for row, start, stop in locations]
    return {
        **{name: rows[name].take(row_indices) for name in _KEY_COLUMNS},
        **columns,
        "data": contexts,
    }


def _window_fingerprints(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    min_length: int,
    seed: int,
) -> np.ndarray:
    """Compute a 64-bit fingerprint for each window from the hashes of two blocks that cover it.

    Power-of-two blocks are hashed at every position by prefix doubling. Windows must have at least `min_length` bytes.
    """
    multipliers = iter(random_odd_multipliers(np.random.default_rng(seed), 16))
    block_size = 8 if min_length >= 8 else 1
    fingerprints = np.empty(len(starts), np.uint64)
    max_length = lengths.max(initial=0)
    block_hashes = sliding_byte_windows(data, f"<u{block_size}").astype(np.uint64)
    while block_size <= max_length:
        multiplier = next(multipliers)
        if min_length < 2 * block_size:
            window_indices = np.flatnonzero(
                (block_size <= lengths) & (lengths < 2 * block_size)
            )
            start = starts[window_indices]
            length = lengths[window_indices]
            prefix_hashes = (
                mix64(mix64(block_hashes[start]) + length.view(np.uint64)) * multiplier
            )
            fingerprints[window_indices] = (
                prefix_hashes + block_hashes[start + length - block_size]
            )
        if 2 * block_size <= max_length:
            prefix_hashes = block_hashes[:-block_size] ^ (
                block_hashes[:-block_size] >> 29
            )
            prefix_hashes *= multiplier
            prefix_hashes ^= prefix_hashes >> 32
            block_hashes = np.add(
                prefix_hashes, block_hashes[block_size:], out=prefix_hashes
            )
        block_size *= 2
    return fingerprints


def _find_repeated_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, length: PassageLength
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the duplicate windows and the index of one representative per distinct window.

    Within each block of `length.shortest` positions, the first and last duplicates of each type (byte or word
    threshold) cover those between them, so comparing only their bytes verifies the whole result. On a hash
    collision, retry with a new seed.
    """
    padded = np.append(data, np.zeros(length.min_bytes, np.uint8))
    byte_windows = np.lib.stride_tricks.sliding_window_view(padded, length.min_bytes)
    for seed in itertools.count():
        fingerprints = _window_fingerprints(
            data, starts, lengths, length.shortest, seed
        )
        order = np.argsort(fingerprints)
        is_first = mark_run_starts(fingerprints[order])
        later_ranks = np.flatnonzero(~is_first)
        match_indices = np.full(len(starts), -1)
        match_indices[order[later_ranks - 1]], match_indices[order[later_ranks]] = (
            order[later_ranks],
            order[later_ranks - 1],
        )
        duplicates = np.flatnonzero(match_indices >= 0)
        is_run_start = mark_run_starts(
            starts[duplicates] // length.shortest,
            lengths[duplicates] == length.min_bytes,
        )
        to_verify = duplicates[is_run_start | np.roll(is_run_start, -1)]
        mismatches = (
            byte_windows[starts[to_verify]]
            != byte_windows[starts[match_indices[to_verify]]]
        )
        common_prefix_lengths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), length.min_bytes
        )
        if (common_prefix_lengths >= lengths[to_verify]).all() and np.array_equal(
            lengths[to_verify], lengths[match_indices[to_verify]]
        ):
            return match_indices >= 0, order[is_first]


def _windows_to_spans(windows: Columns, min_bytes: int) -> Columns:
    """Merge consecutive windows of the same document and type into spans while they ascend and overlap or abut."""
    start = windows["start"]
    stop = windows["start"] + windows["length"]
    by_bytes = windows["length"] == min_bytes
    is_span_start = mark_run_starts(windows["doc"], windows["version"], by_bytes)
    is_span_start[1:] |= (
        (start[1:] > stop[:-1]) | (start[1:] < start[:-1]) | (stop[1:] < stop[:-1])
    )
    start_columns = {
        name: windows[name][is_span_start] for name in (*_KEY_COLUMNS, "start")
    }
    return {
        **start_columns,
        "stop": stop[np.roll(is_span_start, -1)],
        "by_bytes": by_bytes[is_span_start],
    }


def _compare_contexts(length: PassageLength, rows: pa.RecordBatch) -> Columns:
    """Return the spans repeated within these contexts, followed by serialized window records for skewed ties."""
    data, offsets = to_flat_bytes(rows["data"])
    doc, version, context_start, context_stop, tie, tasks = (
        rows[name].to_numpy()
        for name in (*_KEY_COLUMNS, "start", "stop", "tie", "tasks")
    )
    window_counts = context_stop - context_start - length.min_bytes + 1
    row_indices = np.repeat(np.arange(len(rows)), window_counts)
    positions = offsets[row_indices] + segment_positions(window_counts)
    window_indices, lengths = length.windows(data, positions, offsets[row_indices + 1])
    row_indices, positions = row_indices[window_indices], positions[window_indices]
    start = positions + (context_start - offsets[:-1])[row_indices]
    is_duplicate, distinct_indices = _find_repeated_windows(
        data, positions, lengths, length
    )
    context_rows = row_indices[is_duplicate]
    duplicates = {
        "doc": doc[context_rows],
        "version": version[context_rows],
        "start": start[is_duplicate],
        "length": lengths[is_duplicate],
    }
    spans = _windows_to_spans(duplicates, length.min_bytes)

    groups, payloads = [], []
    if len(
        skewed_indices := distinct_indices[tasks[row_indices[distinct_indices]] > 1]
    ):
        context_rows = row_indices[skewed_indices]
        high, low = (
            _window_fingerprints(
                data,
                positions[skewed_indices],
                lengths[skewed_indices],
                length.shortest,
                seed,
            )
            for seed in (0, 1)
        )
        unresolved_start = np.where(
            is_duplicate[skewed_indices], -1, start[skewed_indices]
        )
        fields = [
            high,
            low,
            doc[context_rows],
            version[context_rows],
            unresolved_start,
            lengths[skewed_indices],
        ]
        windows = np.rec.fromarrays(fields, _WINDOW_DTYPE)
        group_keys = (
            tie[context_rows] + mix64(high).view(np.int64) % tasks[context_rows]
        )
        order = np.argsort(group_keys)
        group_starts = np.flatnonzero(mark_run_starts(group_keys[order]))
        groups, payloads = group_keys[order[group_starts]].tolist(), [
            part.tobytes() for part in np.split(windows[order], group_starts[1:])
        ]
    padded_spans = {
        name: values.tolist() + [None] * len(groups) for name, values in spans.items()
    }
    nulls = [None] * len(spans["doc"])
    return {**padded_spans, "group": nulls + groups, "windows": nulls + payloads}


def _match_windows(length: PassageLength, rows: pa.RecordBatch) -> Columns:
    """Return the spans of windows whose fingerprint was emitted by more than one task."""
    windows = to_flat_bytes(rows["windows"])[0].view(_WINDOW_DTYPE)
    order = np.lexsort((windows["low"], windows["high"]))
    is_first = mark_run_starts(windows["high"][order], windows["low"][order])
    duplicates = windows[order[~(is_first & np.roll(is_first, -1))]]
    duplicates = duplicates[duplicates["start"] >= 0]
    sort_keys = [duplicates[name] for name in ("length", "start", "version", "doc")]
    return _windows_to_spans(
        duplicates[np.lexsort([*sort_keys, duplicates["length"] == length.min_bytes])],
        length.min_bytes,
    )


def _merge_spans(
    data: bytes, spans: list[dict], whole_characters: bool
) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted((span["start"], span["stop"]) for span in spans):
        while whole_characters and start and data[start] & 0xC0 == 0x80:
            start -= 1
        while whole_characters and stop < len(data) and data[stop] & 0xC0 == 0x80:
            stop += 1
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], stop)
        else:
            merged.append((start, stop))
    return merged


def _remove_spans_from_text(
    data: bytes, repeated_spans: list[dict], whole_characters: bool
) -> dict:
    removed_spans = _merge_spans(
        data, [span for span in repeated_spans if span["goes"]], whole_characters
    )
    boundaries = [0, *itertools.chain(*removed_spans), len(data)]
    retained_bytes = b"".join(
        data[start:stop] for start, stop in itertools.batched(boundaries, 2)
    )
    return {
        "spans": removed_spans,
        "kept": retained_bytes,
        "passages": _merge_spans(data, repeated_spans, whole_characters),
    }


def _remove_spans(
    docs: DataFrame, spans_df: DataFrame, whole_characters: bool
) -> DataFrame:
    """Remove spans flagged `goes`; return each `row`, its `data`, removed `spans`, `kept` bytes and all `passages`."""
    result_type = pa.struct(arrow_schema(_REMOVAL_SCHEMA))

    @F.arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = (
            (
                _remove_spans_from_text(
                    data.as_py(), doc_spans.as_py(), whole_characters
                )
                if doc_spans.is_valid
                else None
            )
            for data, doc_spans in zip(texts, span_lists)
        )
        return pa.array(results, result_type, size=len(texts))

    doc_spans_df = spans_df.groupBy(_KEY_COLUMNS).agg(
        F.expr("collect_set(struct(start, stop, goes)) AS found")
    )
    joined_df = docs.selectExpr(ROW_STRUCT_EXPR, *DOC_KEY_EXPRS).join(
        doc_spans_df, _KEY_COLUMNS, "left"
    )
    texts_df = joined_df.selectExpr("row", "found", "row.text").selectExpr(
        "row", "found", TEXT_BYTES_EXPR
    )
    results_df = texts_df.withColumn(
        "cut", remove_spans_udf(F.expr("if(found IS NULL, NULL, data)"), "found")
    )
    # Unpack the struct with a generator (`inline`) so downstream filters don't evaluate the UDF a second time.
    unchanged_expr = "struct(array() AS spans, data AS kept, array() AS passages)"
    return results_df.selectExpr(
        "row", "data", f"inline(array(coalesce(cut, {unchanged_expr})))"
    )
