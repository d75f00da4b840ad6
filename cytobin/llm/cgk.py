"""Search word sequences for near-duplicates of known items, using CGK embeddings and bit-sampling LSH.

The embedding of Chakraborty, Goldenberg and Koucky (2016) is a random walk over a window: each step emits
the current word, then advances or stays according to a random bit that depends on the step and the word.
Walks over similar windows resynchronize after an edit, so a small edit distance becomes a small Hamming
distance, and a few sampled steps are likely to match.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from cytobin.llm.words import random_odd_multipliers, segment_positions, mark_run_starts

_TABLES_PER_WALK = 8
_SAMPLED_STEPS = 5
_MIN_FILTER_BITS = 18
_CALIBRATION_COPIES = 2000
_MAX_WALKS = 256

# A key with more items than this (e.g. from a shared instruction) is stored once, with the item `OVERSIZED_BUCKET`.
_MAX_BUCKET_SIZE = 8
OVERSIZED_BUCKET = -1


def window_width(n_words: int) -> int:
    """Return an item's window width: the largest power of two that leaves a fifth of the item to slide over."""
    return 1 << max((n_words * 4 // 5).bit_length() - 1, 0)


def _window_starts(
    offsets: np.ndarray, width: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and start position of every `stride`-th window of each sequence."""
    counts = np.maximum((np.diff(offsets) - width) // stride + 1, 0)
    seq_idx = np.repeat(np.arange(len(counts)), counts)
    return seq_idx, offsets[seq_idx] + stride * segment_positions(counts)


def _concat_with_offsets(
    sequences: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])


@dataclass(frozen=True)
class Walk:
    """A CGK embedding for windows of `width` words, with the steps sampled by each of its hash tables."""

    width: int
    coins: np.ndarray
    sampled: np.ndarray
    multipliers: np.ndarray

    @classmethod
    def draw(cls, width: int, seed: int) -> "Walk":
        """Generate a random walk. Each table's steps are stratified, so that it rarely samples a word twice."""
        rng = np.random.default_rng([width, seed])
        n_steps = 2 * width
        shape = (_SAMPLED_STEPS, _TABLES_PER_WALK)
        sampled_steps = (
            (np.arange(_SAMPLED_STEPS)[:, None] + rng.random(shape))
            * n_steps
            / _SAMPLED_STEPS
        )
        coins = random_odd_multipliers(rng, n_steps, np.uint32)
        multipliers = random_odd_multipliers(rng, shape, np.uint32)
        return cls(width, coins, sampled_steps.astype(int), multipliers)

    def embed(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the symbol emitted at each step (row) for each window (column), padded with 0 past its end."""
        embedding = np.empty((len(self.coins), len(starts)), np.uint32)
        pos = starts.copy()
        stops = starts + self.width
        for step, (row, coin) in enumerate(zip(embedding, self.coins)):
            symbols.take(pos, out=row, mode="clip")
            if step >= self.width:
                row *= pos < stops
            pos += row * coin >> 31
        return embedding

    def keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each window's hash key, with one row per table."""
        embedding = self.embed(symbols, starts)
        keys = np.zeros((_TABLES_PER_WALK, len(starts)), np.uint32)
        for steps, multipliers in zip(self.sampled, self.multipliers):
            keys += embedding[steps] * multipliers[:, None]
        return keys


def index_items(
    items: Sequence[np.ndarray], edit_ratio: float, recall: float, seed: int
) -> list[dict]:
    """Build hash tables over all windows of the items, which are arrays of 64-bit word hashes.

    Items with the same window width share walks, but short items are probed less often than long ones. Walks
    are therefore added until every item length reaches the target `recall` on simulated copies with the
    maximum number of random edits. Any single walk finds an exact copy.
    """
    rng, tables = np.random.default_rng(seed), []
    lengths = np.array([len(item) for item in items])
    widths = np.array([window_width(len(item)) for item in items])
    for width in np.unique(widths).tolist():
        item_ids = np.flatnonzero(widths == width)
        words, offsets = _concat_with_offsets([items[item_id] for item_id in item_ids])
        seq_idx, starts = _window_starts(offsets, width, 1)
        walk_seeds = rng.integers(2**32, size=_MAX_WALKS).tolist()
        walks = []
        for length in np.unique(lengths[item_ids]).tolist():
            source_ids = rng.choice(
                np.flatnonzero(lengths == length), _CALIBRATION_COPIES
            )
            copies = _simulate_edits(
                np.array([items[i] for i in source_ids], np.uint32),
                edit_ratio,
                width,
                rng,
            )
            missed = np.arange(len(copies))
            for walk_idx, walk_seed in enumerate(walk_seeds):
                if walk_idx == len(walks):
                    keys = Walk.draw(width, walk_seed).keys(
                        words.astype(np.uint32), starts
                    )
                    walks.append(
                        {
                            "width": width,
                            "seed": walk_seed,
                            **_build_hash_table(keys, item_ids[seq_idx]),
                        }
                    )
                copy_idx, hit_ids, _ = find_candidates(
                    [walks[walk_idx]],
                    *_concat_with_offsets([copies[i] for i in missed]),
                )
                expected_ids = source_ids[missed[copy_idx]]
                in_oversized_bucket = (hit_ids == OVERSIZED_BUCKET) & np.isin(
                    expected_ids, walks[walk_idx]["crowd"]
                )
                missed = np.delete(
                    missed, copy_idx[(hit_ids == expected_ids) | in_oversized_bucket]
                )
                if len(missed) <= _allowed_misses(recall):
                    break
            else:
                raise ValueError(
                    f"a recall of {recall} can't be reached with an edit ratio of {edit_ratio}"
                )
        tables += walks
    return tables


def _allowed_misses(recall: float) -> float:
    """Return the expected misses at `recall` minus three standard deviations, so noise can't end calibration early."""
    expected = _CALIBRATION_COPIES * (1 - recall)
    return max(expected - 3 * (expected * recall) ** 0.5, 0)


def _build_hash_table(keys: np.ndarray, item_ids: np.ndarray) -> dict:
    """Build sorted, deduplicated (`keys`, `item`) pairs and a bitmap filter that skips most lookups of absent keys.

    The filter is sized so that at most one in 16 of its bits is set. A key's high bits (`key >> shift`)
    select a byte, and its low three bits select a bit. `crowd` lists the items in oversized buckets.
    """
    pairs = np.sort(
        keys.astype(np.uint64) << 32 | item_ids.astype(np.uint64), axis=None
    )
    pairs = pairs[mark_run_starts(pairs)]
    keys = (pairs >> 32).astype(np.uint32)
    item_ids = pairs.astype(np.int32)
    bucket_sizes = np.diff(
        np.flatnonzero(is_bucket_start := mark_run_starts(keys)), append=len(keys)
    )
    is_oversized = np.repeat(bucket_sizes > _MAX_BUCKET_SIZE, bucket_sizes)
    oversized_items = np.unique(item_ids[is_oversized])
    keep_mask = is_bucket_start | ~is_oversized
    keys = keys[keep_mask]
    item_ids = np.where(is_oversized, np.int32(OVERSIZED_BUCKET), item_ids)[keep_mask]
    index_bits = max(len(keys).bit_length() + 1, _MIN_FILTER_BITS)
    bitmap = np.zeros(2**index_bits, np.uint8)
    np.bitwise_or.at(
        bitmap, keys >> (32 - index_bits), 1 << (keys.astype(np.uint8) & 7)
    )
    return {
        "keys": keys,
        "item": item_ids,
        "crowd": oversized_items,
        "present": bitmap,
        "shift": 32 - index_bits,
    }


def _probe_hash_table(table: dict, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up `keys` in the table, returning the key index and item id of every match."""
    passes_filter = (
        table["present"].take(keys >> table["shift"]) >> (keys.astype(np.uint8) & 7) & 1
    )
    key_idx = np.flatnonzero(passes_filter.view(bool))
    key_idx = key_idx[np.argsort(keys[key_idx])]
    bucket_starts = np.searchsorted(table["keys"], keys[key_idx])
    is_match = table["keys"].take(bucket_starts, mode="clip") == keys[key_idx]
    key_idx = key_idx[is_match]
    bucket_starts = bucket_starts[is_match]
    counts = np.searchsorted(table["keys"], keys[key_idx], "right") - bucket_starts
    return (
        np.repeat(key_idx, counts),
        table["item"][np.repeat(bucket_starts, counts) + segment_positions(counts)],
    )


def _simulate_edits(
    items: np.ndarray, edit_ratio: float, width: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Apply the maximum allowed number of random edits to each equal-length item and pad it with random words."""
    n_items, length = items.shape
    n_edits = int(edit_ratio * length)
    edit_ops = np.zeros(items.shape, np.int8)
    # Edit operation per word: keep (0), insert before (1), delete (2) or substitute (3).
    edit_ops[:, :n_edits] = rng.integers(1, 4, (n_items, n_edits))
    edit_ops = rng.permuted(edit_ops, axis=1)
    is_kept, (left_pad, right_pad) = edit_ops < 2, rng.integers(
        width, size=(2, n_items), dtype=np.int32
    )
    stops = left_pad[:, None] + np.cumsum(
        edit_ops % 2 + is_kept, axis=1, dtype=np.int32
    )
    sizes = stops[:, -1] + right_pad
    copies = rng.integers(2**32, size=(n_items, sizes.max()), dtype=np.uint32)
    copies[np.repeat(np.arange(n_items), is_kept.sum(axis=1)), stops[is_kept] - 1] = (
        items[is_kept]
    )
    return [copy[:size] for copy, size in zip(copies, sizes.tolist())]


def find_candidates(
    tables: Sequence[dict], words: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return sorted window hash collisions as three rows: sequence index, item id and window start.

    The tables index an item's windows at every offset, so the sequences only need a stride of a quarter
    of the width. The item `OVERSIZED_BUCKET` stands for any item in the tables' `crowd` arrays.
    """
    symbols = words.astype(np.uint32)
    matches = [np.empty((3, 0), np.int64)]
    windows = {
        width: _window_starts(offsets, width, max(width // 4, 1))
        for width in {t["width"] for t in tables}
    }
    for table in tables:
        seq_idx, starts = windows[table["width"]]
        keys = Walk.draw(table["width"], table["seed"]).keys(symbols, starts).ravel()
        key_idx, item_ids = _probe_hash_table(table, keys)
        pairs = np.sort(key_idx % max(len(starts), 1) << 32 | item_ids.view(np.uint32))
        pairs = pairs[mark_run_starts(pairs)]
        matches.append(
            np.stack(
                [seq_idx[pairs >> 32], pairs.astype(np.int32), starts[pairs >> 32]]
            )
        )
    collisions = np.concatenate(matches, axis=1)
    collisions = collisions[:, np.lexsort(collisions[::-1])]
    return collisions[:, mark_run_starts(*collisions)]


def edit_distances(item: Sequence[int], words: Sequence[int]) -> Iterator[int]:
    """Yield, for each word, the minimum edit distance from the item to a passage ending there (Myers, 1999)."""
    match_masks: dict[int, int] = {}
    for pos, word in enumerate(item):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    distance = len(item)
    high_bit = 1 << (len(item) - 1)
    v_pos, v_neg = (full_mask := 2 * high_bit - 1), 0
    for word in words:
        eq = match_masks.get(word, 0) | v_neg
        diag_zero = (((eq & v_pos) + v_pos) ^ v_pos) | eq
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        yield distance
