"""Find and drop documents that contain a benchmark item, verbatim or lightly edited.

Texts are compared word by word, ignoring case, punctuation and whitespace. The benchmark is split into blocks,
which tasks index as hash tables of CGK embeddings. The indexes are broadcast one at a time. The corpus is scanned
once and never shuffled: with multiple blocks, that scan routes to each block the few texts that could match it.

A window shared by many items (an oversized bucket) is not paired with each of them. A text containing such a
window is instead searched for those items' rarest words, which introduces no false negatives.
"""

import logging
import pickle
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.llm import cgk, pigeonholes
from cytobin.llm.corpus import (
    DOC_KEY_EXPRS,
    TEXT_EXPR,
    ROW_STRUCT_EXPR,
    Columns,
    arrow_schema,
    map_chunks,
    apply_text_udf,
)
from cytobin.llm.storage import materialize_table
from cytobin.llm.words import WORD_NORMALIZATION_TABLE, Words, mark_run_starts
from cytobin.scaling.arrays import scoped_broadcast
from cytobin.sources.folders import Folder, temporary_folder

log = logging.getLogger(__name__)

_KEY_COLUMNS = ["doc", "version"]
_LEAK_SCHEMA = "doc bigint, version bigint, item_id bigint, edits int, item_words int, stop_word bigint"

# Each block's index is split into pieces numbered from 1 to keep rows small. Piece 0 is a header with the
# routing keys and the number of items skipped for being too short.
_INDEX_SCHEMA = "block bigint, piece int, data binary, left_out bigint"
_PIECE_BYTES = 2**17

# Non-ASCII punctuation and symbols.
_WIDE_PUNCTUATION = re.compile(
    r"[\u0080-\u00bf\u2000-\u206f\u3000-\u3003\u3008-\u3020]"
)

# Scripts written without spaces between words. Each of their characters is treated as one word.
_UNSPACED_SCRIPTS = {
    "Thai, Lao, Tibetan and Myanmar": r"\u0e00-\u109f",
    "Khmer": r"\u1780-\u17ff",
    "Tai": r"\u1950-\u19df\u1a20-\u1aaf",
    "Balinese and Javanese": r"\u1b00-\u1b7f\ua980-\ua9df",
    "kana and Bopomofo": r"\u3040-\u312f",
    "ideographs and Yi": r"\u3400-\ua4cf\uf900-\ufaff\U00020000-\U0003ffff",
}
_UNSPACED_LETTER = re.compile(f"[{''.join(_UNSPACED_SCRIPTS.values())}]")


@dataclass(frozen=True)
class LeakSearchSettings:
    """Match threshold and recall settings for leak detection.

    A leak is a passage whose word-level edit distance (insertions, deletions and substitutions) to an item is at
    most `edit_ratio` times the item's length. Verbatim leaks are always found, and `recall` is the fraction of the
    most heavily edited leaks found at every item length. Items with fewer than `min_words` words match too many
    texts by chance, so they are skipped: a warning reports their count, and `find_skipped_items` lists them. About
    `block_bytes` of benchmark text are searched at a time.
    """

    edit_ratio: float = 0.1
    recall: float = 0.95
    min_words: int = 3
    block_bytes: int = 2**22
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_ratio <= 0.2 and 0 < self.recall < 1 and self.min_words > 0
        ):
            raise ValueError(
                "edit_ratio must be in 0..0.2, recall between 0 and 1, and min_words positive"
            )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag, and its `leaks` sorted by edit distance, then by item.

    `benchmark` must have `item_id` and `text`. Each leak has the exact minimum edit distance (`edits`), the
    `item_id`, the item's length (`item_words`), and the exclusive end (`stop_word`) of the first passage at that
    distance. Items are deduplicated, null texts match nothing, and an empty benchmark flags no documents.
    """
    leak_expr = "struct(edits, item_id, item_words, stop_word)"
    doc_leaks = (
        _find_leaks(docs, benchmark, settings)
        .groupBy(_KEY_COLUMNS)
        .agg(F.expr(f"sort_array(collect_set({leak_expr})) AS leaks"))
    )
    flagged = docs.selectExpr("doc_id", *DOC_KEY_EXPRS).join(
        doc_leaks, _KEY_COLUMNS, "left"
    )
    return flagged.selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks, array()) AS leaks",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Return the documents that `flag_contaminated` does not flag."""
    contaminated_keys = _find_leaks(docs, benchmark, settings).select(_KEY_COLUMNS)
    return (
        docs.selectExpr(ROW_STRUCT_EXPR, *DOC_KEY_EXPRS)
        .join(contaminated_keys, _KEY_COLUMNS, "left_anti")
        .select("row.*")
    )


def find_skipped_items(
    benchmark: DataFrame, settings: LeakSearchSettings = LeakSearchSettings()
) -> DataFrame:
    """Return `item_id`, `text` and `item_words` for items too short to search for, including null and empty ones."""
    word_count = apply_text_udf(
        lambda texts: {"words": _normalize_words(texts.to_pylist()).counts},
        "words bigint",
    )["words"]
    return benchmark.select("item_id", "text", word_count.alias("item_words")).filter(
        f"item_words < {settings.min_words}"
    )


def _normalize_words(texts: list[str]) -> Words:
    def normalize(text: str) -> bytes:
        if not text.isascii():
            text = _WIDE_PUNCTUATION.sub(
                " ", unicodedata.normalize("NFKC", text).casefold()
            )
            text = _UNSPACED_LETTER.sub(r" \g<0> ", text)
        return text.encode().translate(WORD_NORMALIZATION_TABLE)

    return Words.of(
        pa.array([normalize(text) for text in texts], pa.binary()).view(pa.string())
    )


def _assign_blocks(benchmark: DataFrame, block_bytes: int) -> DataFrame:
    """Deduplicate the items and assign each to a `block` of about `block_bytes` of text.

    Items of similar size share a block, so each block needs only a few window widths. Each item size is
    allocated a byte range of the benchmark, and items of that size are distributed over the range by hash.
    """
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", f"{TEXT_EXPR} AS text"
    ).distinct()
    sized_items = items.withColumn("size", F.octet_length("text") + 1)
    bytes_by_size = sized_items.groupBy("size").agg(F.expr("sum(size) AS total"))
    byte_ranges = bytes_by_size.selectExpr(
        "*", "sum(total) OVER (ORDER BY size) - total AS start"
    )
    block_expr = (
        f"(start + pmod(xxhash64(item_id, text), total)) DIV {block_bytes} AS block"
    )
    return sized_items.join(F.broadcast(byte_ranges), "size").selectExpr(
        block_expr, "item_id", "text"
    )


def _build_block_indexes(blocks: DataFrame, settings: LeakSearchSettings) -> DataFrame:
    """Build each block's routing keys and, if any item is searchable, its pickled ids, items, hash tables and rarest words."""
    output_schema = arrow_schema(_INDEX_SCHEMA)

    def build_index(block: pa.Table) -> pa.Table:
        block = block.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words = _normalize_words(block["text"].to_pylist())
        pairs = zip(block["item_id"].to_pylist(), words.by_text(words.hashes()))
        searchable, pieces = [
            (item_id, item)
            for item_id, item in pairs
            if len(item) >= settings.min_words
        ], [b""]
        if searchable:
            item_ids, items = map(list, zip(*searchable))
            tables = cgk.index_items(
                items, settings.edit_ratio, settings.recall, settings.seed
            )
            overflow_items = np.unique(
                np.concatenate([table["crowd"] for table in tables])
            )
            data = pickle.dumps(
                (
                    item_ids,
                    items,
                    tables,
                    pigeonholes.rarest_words(
                        items, overflow_items, settings.edit_ratio
                    ),
                )
            )
            pieces = [pigeonholes.segment_keys(items, settings.edit_ratio).tobytes()]
            pieces += [
                data[start : start + _PIECE_BYTES]
                for start in range(0, len(data), _PIECE_BYTES)
            ]
        block_id, num_skipped = (
            pa.repeat(value, len(pieces))
            for value in (block["block"][0], len(block) - len(searchable))
        )
        return pa.table(
            [block_id, np.arange(len(pieces)), pieces, num_skipped],
            schema=output_schema,
        )

    return blocks.groupBy("block").applyInArrow(build_index, _INDEX_SCHEMA)


def _fetch_index(indexes: DataFrame, block_id: int) -> tuple:
    pieces = indexes.filter(f"block = {block_id} AND piece > 0").select("piece", "data")
    return pickle.loads(b"".join(data for _, data in sorted(pieces.toLocalIterator())))


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSearchSettings
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.selectExpr(*DOC_KEY_EXPRS, f"{TEXT_EXPR} AS text")
    leak_dfs = [spark.createDataFrame([], _LEAK_SCHEMA).limit(0)]
    with temporary_folder(spark) as temp_dir:
        indexes = materialize_table(
            _build_block_indexes(
                _assign_blocks(benchmark, settings.block_bytes), settings
            ),
            temp_dir,
        )
        headers = sorted(indexes.filter("piece = 0").collect())
        if num_skipped := sum(header.left_out for header in headers):
            log.warning(
                "%d benchmark items have under %d words and are not searched",
                num_skipped,
                settings.min_words,
            )
        routing_keys = {
            header.block: np.frombuffer(header.data, np.uint64)
            for header in headers
            if header.data
        }
        routed = (
            _route_to_blocks(texts, routing_keys, temp_dir)
            if len(routing_keys) > 1
            else None
        )
        for block_id in routing_keys:
            block_texts = (
                texts
                if routed is None
                else routed.filter(F.col("block") == block_id).drop("block")
            )
            leak_dfs.append(
                _scan_block(
                    block_texts, _fetch_index(indexes, block_id), settings.edit_ratio
                )
            )
    return reduce(DataFrame.union, leak_dfs)


def _route_to_blocks(
    texts: DataFrame, routing_keys: dict[int, np.ndarray], temp_dir: Folder
) -> DataFrame:
    """Write each text to every `block` partition whose routing keys it matches. It cannot match items of other blocks."""
    sorted_keys, key_blocks = pigeonholes.build_inverted_index(
        list(routing_keys.values()), list(routing_keys)
    )
    with scoped_broadcast(
        temp_dir.spark, np.stack([sorted_keys, key_blocks.view(np.uint64)])
    ) as broadcast_index:

        def route_batch(batch: pa.RecordBatch) -> Columns:
            words = _normalize_words(batch["text"].to_pylist())
            routes = set()
            for ngram_keys in pigeonholes.iter_ngram_keys(words.hashes()):
                for positions, matched_blocks in pigeonholes.probe_inverted_index(
                    broadcast_index.value, ngram_keys
                ):
                    routes.update(
                        zip(
                            (
                                np.searchsorted(words.bounds, positions, "right") - 1
                            ).tolist(),
                            matched_blocks.tolist(),
                        )
                    )
            row_indices, block_ids = (
                np.array(sorted(routes), np.int64).reshape(-1, 2).T.copy()
            )
            return {
                **{name: batch[name].take(row_indices) for name in batch.column_names},
                "block": block_ids,
            }

        schema = "doc bigint, version bigint, text string, block bigint"
        return temp_dir.write(
            "routed", map_chunks(texts, "text", route_batch, schema), ["block"]
        )


def _scan_block(texts: DataFrame, block_index: tuple, edit_ratio: float) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(block_index)

    def search_batch(batch: pa.RecordBatch) -> Columns:
        item_ids, items, tables, rare_word_index = broadcast_index.value
        words = _normalize_words(batch["text"].to_pylist())
        word_hashes, leaks = words.hashes(), {}
        for candidates in _iter_candidates(
            tables, rare_word_index, word_hashes, words.bounds
        ):
            for pair, best_match in _verify_candidates(
                candidates, items, word_hashes, words.bounds, edit_ratio
            ):
                leaks[pair] = min(best_match, leaks.get(pair, best_match))
        row_indices = np.array([text_idx for text_idx, _ in leaks], np.int64)
        return {
            **{name: batch[name].take(row_indices) for name in _KEY_COLUMNS},
            "item_id": [item_ids[item_idx] for _, item_idx in leaks],
            "edits": [edits for edits, _ in leaks.values()],
            "item_words": [len(items[item_idx]) for _, item_idx in leaks],
            "stop_word": [stop for _, stop in leaks.values()],
        }

    try:
        return materialize_table(map_chunks(texts, "text", search_batch, _LEAK_SCHEMA))
    finally:
        broadcast_index.destroy()


def _iter_candidates(
    tables: list[dict],
    rare_word_index: tuple,
    word_hashes: np.ndarray,
    bounds: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield candidate matches in bounded batches, as sorted arrays with rows for text index, item index and position."""
    collisions = cgk.find_candidates(tables, word_hashes, bounds)
    is_oversized = collisions[1] == cgk.OVERSIZED_BUCKET
    yield collisions[:, ~is_oversized]
    for text_idx in np.unique(collisions[0, is_oversized]).tolist():
        for positions, item_indices in pigeonholes.probe_inverted_index(
            rare_word_index, word_hashes[bounds[text_idx] : bounds[text_idx + 1]]
        ):
            yield np.stack(
                [
                    np.full(len(item_indices), text_idx),
                    item_indices,
                    bounds[text_idx] + positions,
                ]
            )[:, np.lexsort((positions, item_indices))]


def _verify_candidates(
    candidates: np.ndarray,
    items: list[np.ndarray],
    word_hashes: np.ndarray,
    bounds: np.ndarray,
    edit_ratio: float,
) -> Iterator[tuple[tuple[int, int], tuple[int, int]]]:
    """Align each item with the words around its candidate positions, and yield ((text, item), (edits, stop)) per match."""
    text_indices, item_indices, positions = candidates
    radius = np.array(
        [3 * len(items[item_idx]) // 2 for item_idx in item_indices.tolist()], np.int64
    )
    is_start = mark_run_starts(text_indices, item_indices)
    is_start[1:] |= np.diff(positions) > 2 * radius[1:]
    is_end = np.roll(is_start, -1)
    starts = np.maximum(positions - radius, bounds[text_indices])[is_start]
    stops = np.minimum(positions + radius, bounds[text_indices + 1])[is_end]
    for text_idx, item_idx, start, stop in zip(
        *(
            values.tolist()
            for values in (
                text_indices[is_start],
                item_indices[is_start],
                starts,
                stops,
            )
        )
    ):
        pattern, passage = items[item_idx].tolist(), word_hashes[start:stop].tolist()
        max_edits = int(edit_ratio * len(pattern))
        if len(set(pattern).difference(passage)) <= max_edits:
            first_end = start - int(bounds[text_idx]) + 1
            best_match = min(
                (edits, end)
                for end, edits in enumerate(
                    cgk.edit_distances(pattern, passage), first_end
                )
            )
            if best_match[0] <= max_edits:
                yield (text_idx, item_idx), best_match
