"""The bytes and words of many texts at once, as flat arrays, for the steps that run inside tasks."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A table for `bytes.translate` that lower-cases A-Z and turns other ASCII but letters and digits into spaces.
WORD_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

# The kinds of byte that are counted. Each character outside ASCII is one `wide` byte and some `trailing` ones.
_BYTE_CLASSES = {
    "punctuation": bytes(range(128)),
    "space": string.whitespace.encode(),
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": b"#*$%&|<>",
    "trailing": bytes(range(128, 192)),
    "wide": bytes(range(192, 256)),
}
_BYTE_CLASS_LOOKUP = np.array(
    [
        max(
            kind
            for kind, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        )
        for byte in range(256)
    ],
    np.uint8,
)

# The constants of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def random_odd_multipliers(
    random: np.random.Generator, shape: int | tuple, dtype: type = np.uint64
) -> np.ndarray:
    """Random multipliers for hashing."""
    return random.integers(np.iinfo(dtype).max, size=shape, dtype=dtype) | dtype(1)


def sliding_byte_windows(data: bytes | np.ndarray, dtype: str) -> np.ndarray:
    """A view with one value of `dtype` starting at each byte of `data` where a whole one fits."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of consecutive stretches of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the rows that differ from the row before them."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def to_flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings, one after the other, and the bounds between them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_flat_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of `flat_bytes`: the bytes of `data` between each two bounds."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def count_byte_classes(strings: pa.Array) -> dict[str, np.ndarray]:
    """For each kind of byte, how many each string has."""
    data, bounds = to_flat_bytes(strings)
    cells = np.repeat(np.arange(len(strings)) * len(_BYTE_CLASSES), np.diff(bounds))
    cells += _BYTE_CLASS_LOOKUP[data]
    counts = np.bincount(cells, minlength=len(strings) * len(_BYTE_CLASSES))
    return dict(zip(_BYTE_CLASSES, counts.reshape(-1, len(_BYTE_CLASSES)).T))


@dataclass(frozen=True)
class Words:
    """The words of consecutive texts: those of text `i` are `flat[bounds[i]:bounds[i + 1]]`."""

    flat: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts, none of them null, at ASCII white space."""
        lists = pc.ascii_split_whitespace(texts)
        real = pc.binary_length(lists.values).to_numpy() > 0
        return cls(
            lists.values.filter(real),
            np.append(0, np.cumsum(real))[lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def by_text(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Cut an array with a value per word into one array per text."""
        return (values[start:stop] for start, stop in pairwise(self.bounds.tolist()))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Add up an integer per word within each text."""
        return np.diff(np.append(0, np.cumsum(values))[self.bounds])

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's place among the distinct words, and those."""
        encoded = self.flat.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def variety(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From `numbered` words, each text's count of distinct words and of its most frequent one."""
        keys = np.sort(
            np.repeat(np.arange(len(self.counts)), self.counts) << 32 | numbers
        )
        firsts = np.flatnonzero(mark_run_starts(keys))
        text = keys[firsts] >> 32
        most = np.zeros(len(self.counts), np.int64)
        np.maximum.at(most, text, np.diff(firsts, append=len(keys)))
        return np.bincount(text, minlength=len(most)), most

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, which reads it eight bytes at a time."""
        data, bounds = to_flat_bytes(self.flat)
        blocks = (np.diff(bounds) + 7) // 8
        place = segment_positions(blocks)
        starts = np.repeat(bounds[:-1], blocks) + 8 * place
        beyond = 8 * np.maximum(starts + 8 - np.repeat(bounds[1:], blocks), 0)
        values = sliding_byte_windows(np.append(data, np.zeros(8, np.uint8)), "<u8")[
            starts
        ] << beyond.view(np.uint64)
        terms = mix64(
            mix64(values) + (64 * place + beyond + 1).view(np.uint64) * GOLDEN_RATIO_64
        )
        return np.diff(np.cumsum(terms)[np.cumsum(blocks) - 1], prepend=np.uint64(0))
