"""Incremental suffix index, stored as LSM-style levels of sparse suffix arrays.

At each position, the shortest passage selects one suffix that starts within it, based only on its content:
its minimizer. Identical passages therefore select suffixes with a common prefix, so it is enough to index
the sampled suffixes (about one per 0.4 passage lengths), sorted by a prefix of at most `min_bytes / 6`
bytes. Suffixes that share this prefix are *tied*. Every repeated passage produces a tie.

A level is a table bucketed and sorted by prefix. Each new batch is shuffled into its own level,
merge-joined with the existing levels without shuffling them, and then compacted with levels of similar
size. Both the number of levels and the number of times a suffix is rewritten are therefore logarithmic.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.errors import StoreConflictError
from cytobin.llm.corpus import DOC_KEY_EXPRS, Columns, map_chunks
from cytobin.llm.passages import MAX_PASSAGE_BYTES, PassageLength
from cytobin.llm.storage import PARQUET_OPTIONS, materialize_table
from cytobin.llm.words import GOLDEN_RATIO_64, sliding_byte_windows, mark_run_starts
from cytobin.scaling.preferences import eager_shuffle_cleanup
from cytobin.sources.folders import Folder, temporary_folder
from cytobin.sources.sorted_tables import SortedTable

TEXT_BYTES_EXPR = "binary(coalesce(string(text), '')) AS data"

# Suffix location: `start` is where the first passage selecting it starts; `stop` is the last one's start + `min_bytes`.
LOCATION_SCHEMA = "doc bigint, version bigint, start int, stop int"
_LOCATION_COLUMNS = ("doc", "version", "start", "stop")

# A level has one row per distinct prefix. The location is only meaningful while the prefix has a single suffix.
_LEVEL_SCHEMA = f"prefix binary, suffixes bigint, {LOCATION_SCHEMA}"

# Levels are compacted together unless the older one is more than this many times as large.
_GROWTH_FACTOR = 1.5

_POSITION_BITS = 17
_WINDOWS_PER_BATCH = MAX_PASSAGE_BYTES


class SuffixIndex:
    """Suffix index stored in `folder` and created by the first call to `add`.

    Detects repeats of `min_bytes` bytes and, if set, of `min_words` words. These settings and `shards`
    (default: the session's shuffle partition count) are fixed once the index is created. Each `add`
    commits atomically, so an interrupted call is safe to retry.
    """

    def __init__(
        self,
        folder: Folder,
        min_bytes: int = 400,
        shards: int | None = None,
        min_words: int | None = None,
    ) -> None:
        self.folder = folder
        self.length = PassageLength(min_bytes, min_words)
        metadata = folder.latest().read_json("index.json") if folder.versions() else {}
        if (
            metadata
            and (
                stored_length := PassageLength(
                    metadata["min_bytes"], metadata.get("min_words")
                )
            )
            != self.length
        ):
            raise StoreConflictError(
                f"{folder.path} indexes repeats of {stored_length}"
            )
        self.shards = (
            metadata.get("shards")
            or shards
            or int(folder.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self.levels: list[dict] = metadata.get("levels", [])

    def add(self, docs: DataFrame) -> None:
        """Index a batch of documents and record ties within the batch and with all earlier batches."""
        sample_fn = partial(_sample_suffixes, self.length)
        with self.folder.publish(addition=True) as batch_dir, temporary_folder(
            docs.sparkSession
        ) as temp_dir:
            texts = docs.selectExpr(*DOC_KEY_EXPRS, TEXT_BYTES_EXPR)
            suffixes = materialize_table(
                map_chunks(texts, "data", sample_fn, _LEVEL_SCHEMA), temp_dir
            )
            new_level = self._write_level(suffixes, batch_dir / "suffixes")
            materialize_table(
                self._merge_scan(suffixes, self._read_level(new_level), temp_dir),
                batch_dir,
                "ties",
            )

            levels, to_merge = list(self.levels), [new_level]
            while levels and levels[-1]["rows"] <= _GROWTH_FACTOR * sum(
                level["rows"] for level in to_merge
            ):
                to_merge.append(levels.pop())
            if len(to_merge) > 1:
                new_level = self._write_level(
                    reduce(DataFrame.union, map(self._read_level, to_merge)),
                    batch_dir / "merged",
                )
            levels.append(new_level)
            batch_dir.write_json(
                "index.json",
                {**vars(self.length), "shards": self.shards, "levels": levels},
            )
        self.levels = levels

    def ties(self, newest_only: bool = False) -> DataFrame:
        """Return the locations of all tied suffixes. Suffixes with the same prefix share a `tie` key.

        If `newest_only` is set, return only the ties that involve the latest batch.
        """
        ties = self.folder.read_parts(
            "ties", f"tie bigint, {LOCATION_SCHEMA}"
        ).distinct()
        if newest_only:
            return ties.join(
                self.folder.latest().read("ties").select("tie").distinct(),
                "tie",
                "left_semi",
            )
        return ties

    def _merge_scan(
        self, suffixes: DataFrame, new_level: DataFrame, temp_dir: Folder
    ) -> DataFrame:
        tie_expr = "xxhash64(prefix) AS tie"
        matches = [new_level.filter("suffixes > 1")]
        matches += [
            self._read_level(level).hint("merge").join(new_level, "prefix", "left_semi")
            for level in self.levels
        ]
        ties = materialize_table(
            reduce(DataFrame.union, matches).selectExpr(
                tie_expr, "suffixes", *_LOCATION_COLUMNS
            ),
            temp_dir,
        )
        batch_ties = suffixes.selectExpr(tie_expr, *_LOCATION_COLUMNS).join(
            ties, "tie", "left_semi"
        )
        return batch_ties.union(ties.filter("suffixes = 1").drop("suffixes"))

    def _write_level(self, entries: DataFrame, target: Folder) -> dict:
        """Write entries as a sorted level. Prefixes are partially aggregated before the shuffle to avoid skew."""
        agg_exprs = [
            F.sum("suffixes").alias("suffixes"),
            *(F.min(name).alias(name) for name in _LOCATION_COLUMNS),
        ]
        level_df = entries.groupBy("prefix").agg(*agg_exprs)
        with eager_shuffle_cleanup(target.spark):
            SortedTable(target, _LEVEL_SCHEMA, "prefix", self.shards).write(
                level_df, ["prefix"], **PARQUET_OPTIONS
            )
        name = target.path.removeprefix(self.folder.path).lstrip("/")
        return {"name": name, "rows": self.folder.read(name, _LEVEL_SCHEMA).count()}

    def _read_level(self, level: dict) -> DataFrame:
        return SortedTable(
            self.folder / level["name"], _LEVEL_SCHEMA, "prefix", self.shards
        ).read(["prefix"])


def _range_minima(values: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Return the minimum of `values[i : i + widths[i]]` for each `i`, using sparse-table doubling."""
    minima = np.empty(len(widths), values.dtype)
    span = 1
    min_width = widths.min()
    for _ in range(int(widths.max()).bit_length()):
        if min_width < 2 * span:
            indices = np.flatnonzero((span <= widths) & (widths < 2 * span))
            minima[indices] = np.minimum(
                values[indices], values[indices + widths[indices] - span]
            )
        values = np.minimum(values[:-span], values[span:])
        span = 2 * span
    return minima


def _iter_sampled_suffixes(
    text: bytes, length: PassageLength, prefix_len: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays of `prefix`, suffix count, `start` and `stop` for the text's minimizers, one chunk at a time."""
    rank_mask = np.uint64(2 ** (8 * min(prefix_len, 8)) - 1)
    for offset in range(0, len(text) - length.shortest + 1, _WINDOWS_PER_BATCH):
        chunk = text[offset : offset + _WINDOWS_PER_BATCH + length.min_bytes - 1]
        stops = length.earliest_stops(np.frombuffer(chunk, np.uint8))[
            :_WINDOWS_PER_BATCH
        ]
        if not (num_passages := stops.searchsorted(len(chunk), "right")):
            return
        prefixes = sliding_byte_windows(chunk, f"S{prefix_len}")
        ranks = (
            sliding_byte_windows(chunk + bytes(7), "<u8")[: len(prefixes)] & rank_mask
        ) * GOLDEN_RATIO_64
        ranks = ranks >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(ranks), dtype=np.uint64
        )
        minimizers = _range_minima(
            ranks,
            stops[:num_passages]
            - np.arange(prefix_len - 1, num_passages + prefix_len - 1),
        )
        run_starts = np.flatnonzero(mark_run_starts(minimizers))
        prefixes = prefixes[minimizers[run_starts] % 2**_POSITION_BITS]
        # Periodic text selects a new suffix in every period. These have the same prefix, so they can share an entry.
        entry_starts = np.flatnonzero(
            mark_run_starts(prefixes, run_starts // length.min_bytes)
        )
        counts = np.diff(entry_starts, append=len(run_starts))
        start = offset + run_starts[entry_starts]
        yield prefixes[entry_starts], counts, start, np.append(
            start[1:], offset + num_passages
        ) + length.min_bytes - 1


def _sample_suffixes(length: PassageLength, rows: pa.RecordBatch) -> Columns:
    prefix_len = min(length.min_bytes // 6, 2 * length.shortest // 3)
    parts = [(np.empty(0, int), np.empty(0, f"S{prefix_len}"), *np.empty((3, 0), int))]
    for row_idx, text in enumerate(rows["data"].to_pylist()):
        parts += [
            (np.full(len(part[0]), row_idx), *part)
            for part in _iter_sampled_suffixes(text, length, prefix_len)
        ]
    row_indices, prefixes, counts, start, stop = map(np.concatenate, zip(*parts))
    prefix = pa.Array.from_buffers(
        pa.binary(prefix_len), len(prefixes), [None, pa.py_buffer(prefixes.tobytes())]
    )
    keys = {name: rows[name].take(row_indices) for name in ("doc", "version")}
    return {
        "prefix": prefix.cast(pa.binary()),
        "suffixes": counts,
        **keys,
        "start": start,
        "stop": stop,
    }
