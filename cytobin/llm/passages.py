"""Minimum passage length, and the sliding windows that cover every passage in a text."""

from dataclasses import dataclass

import numpy as np

from cytobin.llm.words import segment_positions

MIN_PASSAGE_BYTES, MAX_PASSAGE_BYTES = 48, 2**15


@dataclass(frozen=True)
class PassageLength:
    """Length threshold for a passage: at least `min_bytes` bytes or, if set, `min_words` words of any length.

    Words are split on ASCII whitespace, and a partial word at either end of a string counts as a word.
    """

    min_bytes: int
    min_words: int | None = None

    def __post_init__(self) -> None:
        if not MIN_PASSAGE_BYTES <= self.min_bytes <= MAX_PASSAGE_BYTES:
            raise ValueError(
                f"min_bytes must be between {MIN_PASSAGE_BYTES} and {MAX_PASSAGE_BYTES}"
            )
        if self.min_words is not None and self.min_words < 2:
            raise ValueError("min_words must be at least 2")

    @property
    def shortest(self) -> int:
        """The minimum possible passage length in bytes."""
        return (
            min(self.min_bytes, 2 * self.min_words - 1)
            if self.min_words
            else self.min_bytes
        )

    def earliest_stops(self, data: np.ndarray) -> np.ndarray:
        """Return the exclusive end of the shortest passage starting at each byte; past `len(data)` if none exists."""
        stops = np.arange(self.min_bytes, len(data) + self.min_bytes)
        if self.min_words:
            in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
            is_word_start = in_word.copy()
            is_word_start[1:] &= ~in_word[:-1]
            last_word = np.cumsum(is_word_start) - in_word + (self.min_words - 1)
            np.minimum(
                stops,
                (np.append(np.flatnonzero(is_word_start), len(data)) + 1).take(
                    last_word, mode="clip"
                ),
                out=stops,
            )
        return stops

    def windows(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into `starts` and the length of each window that ends within its limit.

        Windows of `min_bytes` come first, followed by the shorter passages that are minimal on at least one side:
        trimming a byte there would put them below the threshold. Every passage is covered by windows it contains.
        Within each of the two groups, starts and stops are in ascending order.
        """
        full_indices = np.flatnonzero(starts + self.min_bytes <= limits)
        if not self.min_words:
            return full_indices, np.full(len(full_indices), self.min_bytes)
        stops = self.earliest_stops(data)
        first_stops = stops[starts]
        next_stops = stops[starts + 1]
        last_stops = np.minimum(
            np.maximum(first_stops, next_stops - 1),
            np.minimum(starts + self.min_bytes - 1, limits),
        )
        counts = np.maximum(last_stops - first_stops + 1, 0)
        short_indices = np.repeat(np.arange(len(starts)), counts)
        lengths = np.repeat(first_stops - starts, counts) + segment_positions(counts)
        return np.append(full_indices, short_indices), np.append(
            np.full(len(full_indices), self.min_bytes), lengths
        )
