"""Transform texts for fill-in-the-middle (FIM) training (Bavarian et al., 2022), and restore the originals.

Texts are processed as UTF-8 bytes throughout. A sparse index of the multibyte characters converts between code
point and byte offsets, so ASCII text needs no index. All random choices are derived from a hash of the document
id, so the corpus is only scanned and a retried task splits each text at the same positions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytobin.llm.corpus import TEXT_EXPR, iter_chunks
from cytobin.llm.words import to_flat_bytes

UNITS = ("word", "character", "byte")

_SPLIT_COLUMNS = ("n", "prefix_chars", "middle_chars", "prefix_bytes", "middle_bytes")


@dataclass(frozen=True)
class InfillingSettings:
    """Sampling rates, split unit and sentinel tokens for the FIM transform.

    `percent` of the texts are transformed, and `suffix_first_percent` of those put the suffix first. Splits fall on
    unit boundaries. A `word` is a run of ASCII letters or any other single character. A `byte` split inside a
    character moves to the end of that character. Change `seed`, e.g. to the epoch number, to get different choices.
    """

    percent: int = 90
    suffix_first_percent: int = 20
    unit: str = "word"
    seed: int = 1
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self) -> None:
        if self.unit not in UNITS or not (
            0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100
        ):
            raise ValueError(
                f"unit must be one of {', '.join(UNITS)}, and percentages between 0 and 100"
            )
        for (i, sentinel), (j, other) in product(enumerate(self.marks), repeat=2):
            overlaps = any(
                other.startswith(sentinel[start:]) for start in range(1, len(sentinel))
            )
            if overlaps or (i != j and sentinel in other):
                raise ValueError(
                    f"the sentinels {sentinel!r} and {other!r} can overlap, so texts couldn't be restored"
                )

    @property
    def marks(self) -> tuple[str, str, str]:
        """The prefix, suffix and middle sentinels, in that order."""
        return self.prefix_mark, self.suffix_mark, self.middle_mark


class ExceptionIndex:
    """Sparse index that converts offsets between coarse and fine units, such as code points and bytes.

    Only the exceptions are stored: coarse units longer than one fine unit, each with its `start` offset and
    `excess` length in fine units. Between two exceptions, converting an offset just adds a constant.
    """

    def __init__(self, start: np.ndarray, excess: np.ndarray) -> None:
        self.excess_before = np.append(0, np.cumsum(excess))
        self.fine, self.coarse = start, start - self.excess_before[:-1]

    @classmethod
    def of_characters(cls, data: np.ndarray) -> "ExceptionIndex":
        """Build a code point to byte index for valid UTF-8, where the leading byte gives each character's length."""
        start = np.flatnonzero(data >= 0xC0)
        return cls(start, np.searchsorted([0xC0, 0xE0, 0xF0], data[start], "right"))

    def to_fine(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of fine units before each coarse offset."""
        return offsets + self.excess_before[np.searchsorted(self.coarse, offsets)]

    def to_coarse(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of coarse units that start before each fine offset."""
        num_preceding = np.searchsorted(self.fine, offsets)
        return np.maximum(
            offsets - self.excess_before[num_preceding],
            np.append(0, self.coarse + 1)[num_preceding],
        )


def apply_infilling(
    docs: DataFrame, settings: InfillingSettings = InfillingSettings()
) -> DataFrame:
    """Apply the FIM transform, returning each row's `doc_id`, unit count `n`, `form`, prefix and middle sizes, and `output`.

    The first four 32-bit words of the SHA-256 of `<seed>:<doc_id>` determine the two split points, whether to
    transform, and the order: `psm` is prefix, suffix, middle and `spm` is suffix, prefix, middle, each preceded by
    its sentinel. Equal split points give an empty middle. A text that is null, empty or contains a sentinel stays
    `plain`, with null `prefix_chars`, `middle_chars`, `prefix_bytes` and `middle_bytes`. Rows with the same id get
    the same random values, and a null id is hashed as an empty string.
    """

    @F.arrow_udf(", ".join(f"{name} bigint" for name in _SPLIT_COLUMNS))
    def split_texts(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, *draws in batches:
            for chunk_slice in iter_chunks(texts):
                sizes = _compute_splits(
                    texts[chunk_slice],
                    np.array([draw[chunk_slice].to_numpy() for draw in draws]),
                    settings.unit,
                )
                yield pa.StructArray.from_arrays(sizes, _SPLIT_COLUMNS)

    digest = F.sha2(F.concat_ws("", F.lit(f"{settings.seed}:"), "doc_id"), 256)
    split_draw_a, split_draw_b, fim_draw, order_draw = (
        F.conv(F.substring("digest", start, 8), 16, 10).cast("bigint")
        for start in range(1, 32, 8)
    )
    sentinels = [F.lit(sentinel) for sentinel in settings.marks]
    text = F.col("text")
    is_ineligible = (
        (text == "")
        | text.contains(sentinels[0])
        | text.contains(sentinels[1])
        | text.contains(sentinels[2])
    )
    form = (
        F.when(is_ineligible | (fim_draw % 100 >= settings.percent), "plain")
        .when(order_draw % 100 < settings.suffix_first_percent, "spm")
        .otherwise("psm")
    )
    spans = (
        "1, prefix_bytes",
        "prefix_bytes + middle_bytes + 1",
        "prefix_bytes + 1, middle_bytes",
    )
    prefix, suffix, middle = (
        F.concat(sentinel, F.expr(f"string(substr(binary(text), {span}))"))
        for sentinel, span in zip(sentinels, spans)
    )
    output = (
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(text)
    )
    size_cols = (
        F.expr(f"IF(form = 'plain', NULL, {name}) AS {name}")
        for name in _SPLIT_COLUMNS[1:]
    )
    return (
        docs.select("doc_id", F.expr(f"{TEXT_EXPR} AS text"), digest.alias("digest"))
        .select(
            "doc_id",
            "text",
            form.alias("form"),
            split_texts(text, split_draw_a, split_draw_b).alias("cuts"),
        )
        .select("doc_id", "text", "form", "cuts.*")
        .select("doc_id", "n", "form", *size_cols, output.alias("output"))
    )


def restore_text(
    settings: InfillingSettings = InfillingSettings(),
    output_col: str = "output",
    form_col: str = "form",
) -> Column:
    """Rebuild the original text from `output_col` and `form_col`. Returns null for a form `apply_infilling` never emits."""
    prefix_mark, suffix_mark, middle_mark = settings.marks

    def extract_between(start_mark: str, end_mark: str) -> Column:
        return F.substring_index(
            F.substring_index(output_col, end_mark, 1), start_mark, -1
        )

    middle = F.substring_index(output_col, middle_mark, -1)
    from_psm = F.concat(
        extract_between(prefix_mark, suffix_mark),
        middle,
        extract_between(suffix_mark, middle_mark),
    )
    from_spm = F.concat(
        extract_between(prefix_mark, middle_mark),
        middle,
        extract_between(suffix_mark, prefix_mark),
    )
    form = F.col(form_col)
    return (
        F.when(form == "plain", F.col(output_col))
        .when(form == "psm", from_psm)
        .when(form == "spm", from_spm)
    )


def _build_word_index(
    data: np.ndarray, bounds: np.ndarray, char_index: ExceptionIndex
) -> ExceptionIndex:
    """Build a word to code point index. The exceptions are runs of two or more ASCII letters."""
    is_letter = (data | 0x20) - ord("a") < 26
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_letter[:-1] & is_letter[1:]
    continues_word[bounds] = False
    first, last = (
        np.flatnonzero(continues_word[:-1] != continues_word[1:]).reshape(-1, 2).T
    )
    return ExceptionIndex(char_index.to_coarse(first), last - first)


def _compute_splits(texts: pa.Array, draws: np.ndarray, unit: str) -> list[np.ndarray]:
    """Return each text's unit count and its prefix and middle sizes in code points and bytes, given two random `draws` each."""
    data, bounds = to_flat_bytes(texts)
    char_index = ExceptionIndex.of_characters(data)
    char_bounds = char_index.to_coarse(bounds)
    if unit == "word":
        word_index = _build_word_index(data, bounds, char_index)
        unit_bounds = word_index.to_coarse(char_bounds)
        to_char_offsets = word_index.to_fine
    else:
        unit_bounds, to_char_offsets = (
            (bounds, char_index.to_coarse)
            if unit == "byte"
            else (char_bounds, np.asarray)
        )
    unit_counts = np.diff(unit_bounds)
    split_points = np.vstack(
        [
            char_bounds[:-1],
            to_char_offsets(
                unit_bounds[:-1] + np.sort(draws % (unit_counts + 1), axis=0)
            ),
        ]
    )
    return [
        unit_counts,
        *np.diff(split_points, axis=0),
        *np.diff(char_index.to_fine(split_points), axis=0),
    ]
