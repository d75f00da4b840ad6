import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cytobin.llm import queries
from cytobin.llm.infilling import (
    ExceptionIndex,
    InfillingSettings,
    apply_infilling,
    restore_text,
)
from cytobin.llm.statements import INFILLING_EXAMPLES_SQL
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.texts import (
    DOC_SCHEMA,
    EDGE_CASE_ROWS,
    run_sql,
    with_conflicting_columns,
)


def split_into_units(text, unit):
    if unit == "byte":
        return [
            part for char in text for part in (char, *[""] * (len(char.encode()) - 1))
        ]
    return re.findall("[A-Za-z]+|[^A-Za-z]", text) if unit == "word" else list(text)


def reference_infill_row(doc_id, text, rules):
    digest = hashlib.sha256(
        f"{rules.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hash_values = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    units = split_into_units(text, rules.unit)
    if (
        not text
        or any(sentinel in text for sentinel in rules.marks)
        or hash_values[2] % 100 >= rules.percent
    ):
        return doc_id, len(units), "plain", None, None, None, None, text, text
    middle_start, middle_end = sorted(
        value % (len(units) + 1) for value in hash_values[:2]
    )
    prefix, middle, suffix = (
        "".join(part)
        for part in (
            units[:middle_start],
            units[middle_start:middle_end],
            units[middle_end:],
        )
    )
    fim_format = "spm" if hash_values[3] % 100 < rules.suffix_first_percent else "psm"
    segments = {
        "p": rules.prefix_mark + prefix,
        "s": rules.suffix_mark + suffix,
        "m": rules.middle_mark + middle,
    }
    lengths = len(prefix), len(middle), len(prefix.encode()), len(middle.encode())
    return (
        doc_id,
        len(units),
        fim_format,
        *lengths,
        "".join(map(segments.get, fim_format)),
        text,
    )


@given(st.text())
@settings(database=None, deadline=None)
def test_index_stores_only_multibyte_characters_and_converts_offsets(text):
    index = ExceptionIndex.of_characters(np.frombuffer(text.encode(), np.uint8))
    char_starts = [len(text[:i].encode()) for i in range(len(text) + 1)]
    assert len(index.fine) == sum(not char.isascii() for char in text)
    assert index.to_fine(np.arange(len(char_starts))).tolist() == char_starts
    byte_offsets = np.arange(char_starts[-1] + 1)
    assert (
        index.to_coarse(byte_offsets).tolist()
        == np.searchsorted(char_starts, byte_offsets).tolist()
    )


@pytest.mark.parametrize(
    "rules",
    [
        InfillingSettings(),
        InfillingSettings(100, 50, "character", 7, "«pre»", "«suf»", "«mid»"),
        InfillingSettings(60, 100, "byte", seed=0),
    ],
)
def test_infilling_matches_reference_and_is_reversible(frame, rules):
    rng = random.Random(0)
    parts = [*"azAZ@[`{ <>PSM1\né日😀\u0301", "word", "<S", "P>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)] + [
        "a<M>b",
        "«mid»",
    ] * 5
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, -1000)]
    actual_df = apply_infilling(
        with_conflicting_columns(frame(DOC_SCHEMA, rows)), rules
    ).withColumn("restored", restore_text(rules))
    assert collect_sorted_rows(actual_df) == sorted(
        (reference_infill_row(doc_id, text or "", rules) for doc_id, text in rows),
        key=repr,
    )


@pytest.mark.parametrize(
    "marks",
    [
        ("<P>", "<P>", "<M>"),
        ("", "<S>", "<M>"),
        ("##", "<S>", "<M>"),
        ("ab", "bc", "x"),
    ],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        InfillingSettings(90, 20, "word", 1, *marks)


def test_handles_empty_input_and_null_text(frame, no_docs):
    assert apply_infilling(no_docs).collect() == []
    assert collect_sorted_rows(
        apply_infilling(frame(DOC_SCHEMA, [(1, None)])), "n", "form", "output"
    ) == [(0, "plain", "")]


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_sql(
        INFILLING_EXAMPLES_SQL,
        documents=queries.read_table(spark, small_dir, "documents").toArrow(),
    )
    assert_same_rows(queries.infilling_examples(spark, small_dir), expected)
