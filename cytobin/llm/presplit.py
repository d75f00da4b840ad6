"""Vectorized pre-tokenization: split a batch of texts into the words that byte-level BPE encodes independently.

A word is an English contraction, a run of letters, digits or other symbols with at most one leading space,
or a run of whitespace. A whitespace run excludes its last character unless it is at the end of the text.
"""

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cytobin.llm.words import Words, to_flat_bytes, from_flat_bytes

LETTER, DIGIT, SPACE, OTHER = range(4)

# Contraction suffixes, without the leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def split_words(
    texts: pa.Array, char_classes: np.ndarray, special_tokens: Sequence[bytes] = ()
) -> Words:
    """Losslessly split valid UTF-8 texts into words, as bytes. `char_classes` maps each code point to its class.

    `special_tokens` are matched first (leftmost-longest). Each match is one word and ends the preceding text.
    """
    data, offsets = to_flat_bytes(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    special_spans = np.searchsorted(
        char_offsets, _find_reserved(data, offsets, special_tokens)
    )
    is_boundary = np.zeros(len(char_offsets), bool)
    is_boundary[np.searchsorted(char_offsets, offsets)] = is_boundary[special_spans] = (
        True
    )

    classes = char_classes[code_points]
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_word_start[:-2] |= (
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_boundary[1:-1]
    )
    _split_off_contractions(code_points, is_word_start, is_boundary)
    for start, stop in special_spans.tolist():
        is_word_start[start + 1 : stop] = False
    word_offsets = char_offsets[is_word_start]
    return Words(
        from_flat_bytes(data, word_offsets), np.searchsorted(word_offsets, offsets)
    )


def _find_reserved(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Sequence[bytes]
) -> np.ndarray:
    """Return one row of (start, stop) byte offsets per special token match."""
    spans = []
    if special_tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        spans = [
            match.span()
            for text_range in pairwise(offsets.tolist())
            for match in pattern.finditer(data, *text_range)
        ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _split_off_contractions(
    code_points: np.ndarray, is_word_start: np.ndarray, is_boundary: np.ndarray
) -> None:
    """Update `is_word_start` in place so a word-initial apostrophe and its contraction suffix form one word."""
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + distance]]
            matches = matches[code_points[matches + distance] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
