"""Shingling, one-permutation MinHash signatures, and exact Jaccard comparison within small groups."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cytobin.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    mix64,
    random_odd_multipliers,
    mark_run_starts,
)

_MAX_BINS = 2048


def _shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + len(hashes)]
    return mix64(hashes)


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and locality-sensitive hashing (LSH) parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of `width`-word shingles have a Jaccard similarity of at least
    `percent`. The band count keeps the false negative rate for a pair at that threshold within `miss_rate`.
    """

    percent: int = 80
    width: int = 5
    rows_per_band: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and 0 < self.miss_rate < 1
            and min(self.width, self.rows_per_band) > 0
        ):
            raise ValueError(
                "percent must be in 1..100, miss_rate between 0 and 1, and the sizes positive"
            )
        if self.bands * self.rows_per_band > _MAX_BINS:
            raise ValueError(
                f"a similarity of {self.percent}% needs {self.bands} bands; lower rows_per_band"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands. Each text is assigned to one bucket per band."""
        band_miss_rate = 1 - (self.percent / 100) ** self.rows_per_band
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    @cached_property
    def _probe_ranks(self) -> np.ndarray:
        """A [source, target] matrix of `rank * n_bins + source`, ranked by the target bin's random probe order."""
        n_bins = self.bands * self.rows_per_band
        priorities = np.random.default_rng(self.seed).random((n_bins, n_bins)) - np.eye(
            n_bins
        )
        return (
            priorities.argsort(axis=0).argsort(axis=0) * n_bins
            + np.arange(n_bins)[:, None]
        ).astype(np.uint32)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. Fewer than `width` words form one shingle."""
        words = Words.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = _shingle_hashes(hashes, self.width)
        sets = []
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start >= self.width:
                text_shingles = np.sort(shingles[start : stop - self.width + 1])
                sets.append(text_shingles[mark_run_starts(text_shingles)])
            else:
                sets.append(_shingle_hashes(hashes[start:stop], max(stop - start, 1)))
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one signature per set by one-permutation hashing with optimal densification (Shrivastava, 2017).

        The hash range is split into bins, each of which keeps its minimum hash. An empty bin copies the first
        non-empty bin in its probe sequence. Each bin has its own sequence, which is the same for all texts.
        """
        n_bins = len(self._probe_ranks)
        signatures = np.zeros((len(sets), n_bins), np.uint64)
        for signature, shingles in zip(signatures, sets):
            if len(shingles):
                bin_ids = ((shingles >> 32) * n_bins >> 32).view(np.int64)
                is_bin_min = mark_run_starts(bin_ids)
                filled_bins = bin_ids[is_bin_min]
                signature[filled_bins] = shingles[is_bin_min]
                signature[:] = signature[
                    self._probe_ranks[filled_bins].min(axis=0) % n_bins
                ]
        return signatures

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the LSH bucket key for each band of each set's signature."""
        shape = (self.bands, self.rows_per_band)
        weighted = self.signatures(sets).reshape(-1, *shape) * random_odd_multipliers(
            np.random.default_rng(self.seed), shape
        )
        return mix64(weighted.sum(axis=2)).view(np.int64)

    def connect(self, sets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """Merge near duplicates and sets with equal `labels` into components, each labelled by its first set.

        The first set acts as a hub and is compared with the others. Each later set is compared only with
        sets outside its component, so a group of mutual near duplicates needs just one pass.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        bitsets = _shared_shingle_bitsets(sets, sizes)
        root_by_label = {}
        roots = np.array(
            [
                root_by_label.setdefault(label, index)
                for index, label in enumerate(labels.tolist())
            ]
        )
        for hub in range(len(sets) - 1):
            candidates = hub + np.flatnonzero(roots[hub:] != roots[hub])
            if not len(candidates):
                break
            overlap = np.bitwise_count(bitsets[candidates] & bitsets[hub]).sum(
                axis=1, dtype=np.int64
            )
            matches = candidates[
                100 * overlap
                >= self.percent * (sizes[candidates] + sizes[hub] - overlap)
            ]
            if len(matches):
                is_merged = np.bincount(roots[[hub, *matches]], minlength=len(sets)) > 0
                roots[is_merged[roots]] = is_merged.argmax()
        return labels[roots]

    def rarest_shingles(
        self, sets: list[np.ndarray], sample: list[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield enough of each set's shingles, rarest in `sample` first, that near duplicates must share one.

        This is prefix filtering (Xiao et al., 2008). It is exact for any sample, provided all sets use the same one.
        """
        sample_shingles = np.sort(np.concatenate(sample))
        for shingles in sets:
            doc_freq = np.searchsorted(
                sample_shingles, shingles, "right"
            ) - np.searchsorted(sample_shingles, shingles)
            max_unshared = len(shingles) * (100 - self.percent) // 100
            yield shingles[
                np.argsort(doc_freq, kind="stable")[: max_unshared + 1]
            ].view(np.int64)


def _shared_shingle_bitsets(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Encode each set as a bitset, with one bit for each shingle that occurs in at least two sets."""
    _, shingle_ids, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (doc_freq > 1)[shingle_ids]
    row = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    bit = np.cumsum(doc_freq > 1)[shingle_ids[is_shared]]
    bitsets = np.zeros((len(sets), bit.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        row * bitsets.shape[1] + bit // 64,
        np.uint64(1) << (bit % 64).view(np.uint64),
    )
    return bitsets
