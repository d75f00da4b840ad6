import itertools
import random
from collections import Counter

import pytest

from cytobin.errors import StoreConflictError
from cytobin.llm import queries
from cytobin.llm.repeats import cut_repeats, remove_repeats, find_repeated_spans
from cytobin.llm.statements import REPEATED_PASSAGES_SQL
from cytobin.llm.suffix_index import SuffixIndex
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.texts import (
    DOC_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    random_text,
    run_sql,
    with_conflicting_columns,
)


def brute_force_masks(texts, length):
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[start : start + length])
        for data in encoded_texts
        for start in range(len(data) - length + 1)
    )
    masks = [bytearray(len(data)) for data in encoded_texts]
    for data, mask in zip(encoded_texts, masks):
        for start in range(len(data) - length + 1):
            if counts[hash(data[start : start + length])] > 1:
                mask[start : start + length] = b"\1" * length
    return masks


def brute_force_passages(texts, min_bytes, min_words):
    def iter_candidate_spans(text):
        for start, stop in itertools.combinations(range(len(text) + 1), 2):
            if stop - start == min_bytes or len(text[start:stop].split()) == min_words:
                yield start, stop

    encoded_texts = [text.encode() for text in texts]
    counts = Counter(
        data[start:stop]
        for data in encoded_texts
        for start, stop in iter_candidate_spans(data)
    )
    return [
        spans_to_mask(
            data,
            [(a, b) for a, b in iter_candidate_spans(data) if counts[data[a:b]] > 1],
        )
        for data in encoded_texts
    ]


def spans_to_mask(data, spans):
    mask = bytearray(len(data))
    for start, stop in spans:
        mask[start:stop] = b"\1" * (stop - start)
    return mask


def brute_force_rows(rows, length):
    for (doc_id, text), mask in zip(
        rows, brute_force_masks([text for _, text in rows], length)
    ):
        boundaries = [
            offset
            for offset, (a, b) in enumerate(itertools.pairwise([0, *mask, 0]))
            if a != b
        ]
        retained_bytes = bytes(
            byte for byte, removed in zip((text or "").encode(), mask) if not removed
        )
        yield doc_id, len(mask), list(itertools.batched(boundaries, 2)), retained_bytes


def build_span_masks(spans, texts):
    masks = [bytearray(len(text.encode())) for text in texts]
    for span in spans.collect():
        masks[span.doc][span.start : span.stop] = b"\1" * (span.stop - span.start)
    return masks


def test_cut_repeats_with_word_and_byte_thresholds_matches_brute_force(frame):
    rng = random.Random(0)
    fragments = ["a", "b", "ab", "c" * 19, " ", " ", " ", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]

    def get_candidate_spans(text):
        spans = itertools.combinations(range(len(text) + 1), 2)
        return [
            (start, stop)
            for start, stop in spans
            if stop - start == 48 or len(text[start:stop].split()) == 4
        ]

    counts = Counter(
        text[start:stop] for text in texts for start, stop in get_candidate_spans(text)
    )
    expected = {-1: None}
    for doc_id, text in enumerate(texts):
        removed_offsets = {
            i
            for start, stop in get_candidate_spans(text)
            if counts[text[start:stop]] > 1
            for i in range(start, stop)
        }
        retained_text = "".join(
            char for i, char in enumerate(text) if i not in removed_offsets
        )
        if retained_text.strip() or not removed_offsets:
            expected[doc_id] = retained_text
    docs = frame(DOC_SCHEMA, [(-1, None), *enumerate(texts)])
    assert (
        dict(
            collect_sorted_rows(cut_repeats(docs, min_bytes=48, batches=1, min_words=4))
        )
        == expected
    )


def test_word_threshold_repeats_are_indexed_and_reported_but_not_removed(frame, out):
    rng = random.Random(1)
    phrases = [
        "".join(rng.choices(["a ", "é\t", "bb  ", "c" * 17], k=rng.randint(2, 9)))
        for _ in range(25)
    ]
    texts = [
        "".join(rng.choices(phrases, k=3))[rng.randrange(5) :] + rng.choice("ax ")
        for _ in range(70)
    ]
    docs = frame(DOC_SCHEMA, enumerate(texts))
    expected = brute_force_passages(texts, 64, 9)
    actual = sorted(
        remove_repeats(docs, min_bytes=64, batches=1, report_words=9).collect()
    )
    assert [
        spans_to_mask(text.encode(), row.passages) for text, row in zip(texts, actual)
    ] == expected
    assert [
        spans_to_mask(text.encode(), row.spans) for text, row in zip(texts, actual)
    ] == brute_force_masks(texts, 64)
    assert sum(row.passages != row.spans for row in actual) > 10 and any(
        row.spans for row in actual
    )

    index = SuffixIndex(out, min_bytes=64, shards=2, min_words=9)
    index.add(docs)
    assert (
        build_span_masks(find_repeated_spans(index, docs, ties_per_task=2), texts)
        == expected
    )


def test_remove_repeats_matches_brute_force_on_injected_duplicates_and_edge_cases(
    frame, many_partitions
):
    passage = random_text(300, 1)
    ascii_text = random_text(300, 2, "abcdefgh")
    texts = [
        *(
            random_text(30, 10 + seed)
            + passage[seed * 50 :]
            + random_text(30, 20 + seed)
            for seed in range(4)
        ),
        *(f"{marker}{ascii_text[:400]}{marker}" for marker in "12"),
        *(f"{marker}{ascii_text[500:899]}{marker}" for marker in "34"),
        *(ascii_text[1000:1200], ascii_text[1200:1400], ascii_text[1000:1400]),
        f"{random_text(90, 3)} and again {random_text(90, 3)}",
        *(
            "x" * 400,
            "y" * 401,
            "\0" * 70_000,
            random_text(40, 4) + "period " * 60 + random_text(40, 5),
        ),
        LONG_TEXT[30_000:36_000],
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    actual = remove_repeats(with_conflicting_columns(frame(DOC_SCHEMA, rows))).collect()
    actual = [
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in actual
    ]
    assert sorted(actual, key=repr) == sorted(brute_force_rows(rows, 400), key=repr)


def test_skewed_prefix_groups_are_split_without_losing_repeats(
    frame, out, many_partitions
):
    rng = random.Random(0)
    line = "a line that a great many documents have."
    affixes = ["".join(rng.choices("ab", k=12)) for _ in range(400)]
    texts = [
        f"{prefix}{line}{suffix}" for prefix, suffix in itertools.batched(affixes, 2)
    ] + [random_text(30, 1)] * 20
    docs = frame(DOC_SCHEMA, enumerate(texts))
    index = SuffixIndex(out, min_bytes=50, shards=3)
    index.add(docs)
    expected = brute_force_masks(texts, 50)
    assert 20 < sum(map(any, expected[:200])) < 180
    assert (
        build_span_masks(find_repeated_spans(index, docs, ties_per_task=2), texts)
        == expected
    )


def test_index_merges_levels_geometrically_and_finds_repeats_across_batches(frame, out):
    texts = [random_text(150, seed) for seed in range(100)]
    texts[90] += texts[3][100:700]
    texts[25] += texts[5][:500]
    docs = frame(DOC_SCHEMA, enumerate(texts))
    level_counts = []
    for batch in range(5):
        index = SuffixIndex(out, shards=2)
        index.add(docs.filter(f"doc_id DIV 20 = {batch}"))
        level_counts.append(len(index.levels))
    assert level_counts == [1, 1, 2, 1, 2]
    assert build_span_masks(
        find_repeated_spans(index, docs), texts
    ) == brute_force_masks(texts, 400)
    assert {
        span.doc
        for span in find_repeated_spans(index, docs, newest_only=True).collect()
    } == {3, 90}
    with pytest.raises(StoreConflictError):
        SuffixIndex(out, min_bytes=200)

    level_rows = (
        out.read(index.levels[0]["name"])
        .selectExpr("_metadata.file_name AS shard", "prefix")
        .collect()
    )
    for _, entries in itertools.groupby(level_rows, lambda entry: entry.shard):
        prefixes = [bytes(entry.prefix) for entry in entries]
        assert prefixes == sorted(set(prefixes))


def test_cut_repeats_respects_utf8_boundaries_and_drops_only_emptied_documents(frame):
    passage = random_text(80, 1)
    duplicate = random_text(80, 2)
    rows = [
        (1, f"one é{passage}é two"),
        (2, f"three ĩ{passage}è four"),
        (3, duplicate),
        (3, duplicate),
        (4, None),
        (None, " "),
    ]
    docs = with_conflicting_columns(frame(DOC_SCHEMA, rows))
    deduplicated = cut_repeats(docs, batches=1)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text", "spans") == [
        (1, "one  two", "extra"),
        (2, "three  four", "extra"),
        (4, None, "extra"),
        (None, " ", "extra"),
    ]


def test_remove_repeats_handles_empty_input(no_docs):
    assert remove_repeats(no_docs, batches=2).collect() == []


def test_repeated_passages_matches_reference_sql(spark, small_dir):
    documents = queries.read_table(spark, small_dir, "documents").toArrow()
    assert_same_rows(
        queries.repeated_passages(spark, small_dir),
        run_sql(REPEATED_PASSAGES_SQL, documents=documents),
    )
