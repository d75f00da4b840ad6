import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cytobin.llm import queries
from cytobin.llm.licenses import Automaton, scan_licenses
from tests.llm.texts import (
    DOC_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    with_conflicting_columns,
)

LICENSE_PHRASES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}

BSD_NOTICE = """
 * Redistribution and use in source and binary forms, with or without modification, are permitted
 * provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions
 *    and the following disclaimer.
 * - Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
 *    the following disclaimer in the documentation and/or other materials provided with the distribution.
 * c) Neither the name of Made-Up Widgets Ltd nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""


def reference_result(text):
    words = [
        word.encode().lower().decode()
        for word in re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")
    ]
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
        if tuple(words[start : start + len(phrase)]) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("abcdx", max_size=8))
def test_automaton_matches_equivalent_regex(suffix):
    vocab, text = {}, "a" + suffix
    markup = """a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> <<var;name=any;words=2>>
        <<var;name=choice;match=c d|d|a>> <<beginOptional>>a b<<endOptional>>"""
    actual = Automaton(markup, vocab).match([vocab.get(char, -1) for char in text], 0)
    match_ends = [
        end
        for end in range(len(text) + 1)
        if re.fullmatch("a(bc?)?.{0,2}(cd|d|a)(ab)?", text[:end])
    ]
    assert (actual[0] if actual else None) == max(match_ends, default=None)


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>>b",
        "a <<endOptional>>",
        "a <<other>>",
        "<<var;name=first;words=2>> a",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Automaton(markup, {})


def test_required_license_text_must_match_exactly(frame):
    cases = {
        BSD_NOTICE: ["bsd-3-clause"],
        BSD_NOTICE.replace("must retain", "may retain"): [],
        BSD_NOTICE.replace("are permitted", "are not permitted"): [],
        BSD_NOTICE.replace("Ltd", "and many " * 10): [],
        "RELEASED under the\nMIT licence!": ["mit"],
        "The MIT License was not released under the same terms.": [],
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "Licensed under the Apache License, Version 1.1.": [],
        "Available under the terms of the GNU Lesser General Public License v2.1": [
            "lgpl-2.1",
            "gpl",
        ],
        "Creative Commons Attribution-ShareAlike 4.0 International": ["cc-by-sa-4.0"],
        "// SPDX-License-Identifier: MIT": ["mit"],
        "# SPDX-License-Identifier: (MIT OR Apache-2.0)": ["mit", "apache-2.0"],
        "SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl-2.1"],
        "SPDX-License-Identifier: Apache-1.1": [],
    }
    actual = scan_licenses(frame(DOC_SCHEMA, enumerate(cases))).collect()
    assert [[match.label for match in row.matches] for row in actual] == list(
        cases.values()
    )
    assert (
        actual[9].matches[0][1:] == (False, 0, 7, 1.0)
        and actual[6].matches[0].coverage < 0.5
    )


def test_phrase_detection_matches_reference_on_random_and_edge_case_rows(
    spark, frame, data_dir
):
    rng = random.Random(0)
    parts = [
        "CC ",
        "by-",
        "cc_by ",
        "all rights ",
        "Reserved.",
        "general\npublic ",
        "License ",
        "é",
        "1",
        "\u00a0",
    ]
    texts = [
        *("".join(rng.choices(parts, k=size % 30)) for size in range(300)),
        LONG_TEXT + " CC BY 4.0",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    actual = queries.license_labels(
        spark, data_dir(documents=with_conflicting_columns(frame(DOC_SCHEMA, rows)))
    ).collect()
    expected = [(doc_id, *reference_result(text)) for doc_id, text in rows]
    assert sorted((row[:6] for row in actual), key=repr) == sorted(expected, key=repr)
    assert all(
        set(row.base_labels.split(",")) <= set(row.labels.split(",")) for row in actual
    )
    assert {(row.labels, row.score) for row in actual if row.doc_id in (1, 400)} == {
        ("", 0),
        ("cc-by,cc-by-4.0", 0.9),
    }


def test_handles_empty_input(no_docs):
    assert scan_licenses(no_docs).collect() == []
