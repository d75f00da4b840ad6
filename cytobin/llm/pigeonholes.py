"""Two lossless candidate filters for near duplicates of items, which are arrays of 64-bit word hashes.

Both use the pigeonhole principle: at most k edits leave at least one of any k + 1 disjoint segments unchanged.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from cytobin.llm.words import mix64, segment_positions

_SEGMENT_WORDS = 5
_PAIRS_PER_BATCH = 2**18


def rarest_words(
    items: Sequence[np.ndarray], item_ids: np.ndarray, edit_ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build an inverted index of the words with the lowest document frequency in each item in `item_ids`.

    A near duplicate of an item contains at least one of its indexed words, however much the items overlap.
    """
    vocabulary, doc_freq = np.unique(
        np.concatenate([np.unique(item) for item in items]), return_counts=True
    )
    rare_words = [
        item[
            np.argsort(doc_freq[np.searchsorted(vocabulary, item)], kind="stable")[
                : int(edit_ratio * len(item)) + 1
            ]
        ]
        for item in map(items.__getitem__, item_ids)
    ]
    return build_inverted_index(rare_words, item_ids)


def segment_keys(items: Sequence[np.ndarray], edit_ratio: float) -> np.ndarray:
    """Return distinct keys of short n-grams from the items, such that every near duplicate contains at least one."""
    keys = [np.empty(0, np.uint64)]
    for item in items:
        n_segments = int(edit_ratio * len(item)) + 1
        *_, ngram_keys = iter_ngram_keys(
            item, min(len(item) // n_segments, _SEGMENT_WORDS)
        )
        keys.append(ngram_keys[:: len(item) // n_segments][:n_segments])
    return np.unique(np.concatenate(keys))


def iter_ngram_keys(
    words: np.ndarray, max_n: int = _SEGMENT_WORDS
) -> Iterator[np.ndarray]:
    """Yield an array of the n-gram keys at every position, for each n from 1 to `max_n`."""
    keys = words
    for n in range(1, max_n + 1):
        yield keys
        keys = mix64(keys[:-1]) + words[n:]


def build_inverted_index(
    keys: Sequence[np.ndarray], item_ids: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return all items' keys as one sorted array, with a parallel array of their item ids."""
    flat_keys = np.concatenate([np.empty(0, np.uint64), *keys])
    order = np.argsort(flat_keys)
    return (
        flat_keys[order],
        np.repeat(np.array(item_ids, np.int64), [len(item_keys) for item_keys in keys])[
            order
        ],
    )


def probe_inverted_index(
    index: tuple[np.ndarray, np.ndarray], probes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield probe positions and item ids for all matches in an index from `build_inverted_index`, in bounded batches."""
    keys, item_ids = index
    lower_bounds = np.searchsorted(keys, probes)
    positions = np.flatnonzero(lower_bounds < len(keys))
    positions = positions[keys[lower_bounds[positions]] == probes[positions]]
    counts = np.searchsorted(keys, probes[positions], "right") - lower_bounds[positions]
    batch_bounds = np.flatnonzero(np.diff(np.cumsum(counts) // _PAIRS_PER_BATCH)) + 1
    for start, stop in pairwise([0, *batch_bounds.tolist(), len(positions)]):
        batch_positions = np.repeat(positions[start:stop], counts[start:stop])
        yield batch_positions, item_ids[
            lower_bounds[batch_positions] + segment_positions(counts[start:stop])
        ]
