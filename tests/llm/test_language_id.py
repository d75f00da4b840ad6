import re
import zlib
from dataclasses import replace

import numpy as np
import pytest

from cytobin.llm import language_id, queries
from cytobin.llm.language_id import (
    design_codewords,
    identify_languages,
    train_language_model,
)
from tests.comparison import with_read_counter, collect_sorted_rows
from tests.llm.texts import (
    DOC_SCHEMA,
    EDGE_CASE_ROWS,
    random_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"

# Synthetic languages; adjacent ones have overlapping alphabets.
ALPHABETS = {
    f"l{i}": "abcdefghijklmnopqrstuvwxyzαβγδ"[3 * i : 3 * i + 8] for i in range(8)
}


@pytest.fixture(scope="module")
def model(frame):
    rows = [
        (random_text(200, seed, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(6)
    ]
    return train_language_model(
        with_conflicting_columns(
            frame(LABELLED_SCHEMA, [*rows, (None, "xx"), ("123", "yy"), ("abc", None)])
        )
    )


@pytest.fixture(scope="module")
def unseen(frame):
    return frame(
        DOC_SCHEMA,
        [
            (doc_id, random_text(40, 99, alphabet).upper())
            for doc_id, alphabet in enumerate(ALPHABETS.values())
        ],
    )


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (5, 8), (8, 13), (100, 19)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codewords = design_codewords(languages)
    hamming_distances = (codewords[:, None] != codewords[None]).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert (
        hamming_distances.min() >= distance and (np.ptp(codewords, axis=0) == 2).all()
    )


def test_identifies_language_of_unseen_texts(model, unseen):
    assert model.languages == list(ALPHABETS)
    predictions = collect_sorted_rows(
        identify_languages(unseen, model), "doc_id", "lang_pred", "ambiguous"
    )
    assert predictions == [
        (doc_id, lang, False) for doc_id, lang in enumerate(ALPHABETS)
    ]


def test_error_correcting_code_tolerates_inverted_classifiers(model, unseen):
    corrupted_model = replace(
        model,
        weights=model.weights * np.where(np.arange(model.weights.shape[1]) < 3, -1, 1),
    )
    assert collect_sorted_rows(
        identify_languages(unseen, corrupted_model), "doc_id", "lang_pred"
    ) == list(enumerate(ALPHABETS))


def reference_hash_buckets(text):
    normalized = (
        re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode()) + b".."
    )
    multipliers = language_id._NGRAM_MULTIPLIERS.ravel().tolist()
    return [
        int.from_bytes(normalized[start : start + size], "little") * multiplier % 2**32
        >> 15
        for start in range(len(normalized) - 3)
        for size, multiplier in zip((2, 3, 4), multipliers)
    ]


def test_training_and_decoding_match_reference_and_ignore_duplicates(frame):
    texts_by_lang = {
        lang: [random_text(9, seed, ALPHABETS[lang]) for seed in range(3)]
        for lang in ("l0", "l1", "l7")
    }
    texts_by_lang["l0"].append(texts_by_lang["l1"][0][:15])
    rows = [(text, lang) for lang, texts in texts_by_lang.items() for text in texts]
    labelled_df, rows_read = with_read_counter(
        frame(LABELLED_SCHEMA, rows + rows[:1] * 50)
    )
    model = train_language_model(labelled_df)
    codewords = design_codewords(3)
    assert rows_read.value == 2 * (len(rows) + 50)

    counts = [
        np.bincount(
            np.concatenate([*map(reference_hash_buckets, lang_texts)]), minlength=2**17
        )
        for lang_texts in texts_by_lang.values()
    ]
    frequencies = np.array(
        [lang_counts / lang_counts.sum() + 0.01 / 2**17 for lang_counts in counts]
    )
    log_odds = np.array(
        [
            np.log(
                frequencies[bit > 0].mean(axis=0) / frequencies[bit < 0].mean(axis=0)
            )
            for bit in codewords.T
        ]
    )

    def compute_margins(text):
        return (
            log_odds[:, reference_hash_buckets(text)].sum(axis=1)
            / (len(reference_hash_buckets(text)) + 1) ** 0.5
        )

    loss_weights = [
        0.01 + sum(compute_margins(text) * codeword > 0 for text in lang_texts)
        for codeword, lang_texts in zip(codewords, texts_by_lang.values())
    ]
    texts = ["Fed", "DEAF, αβ 12 hij", "q", random_text(5, 9, ALPHABETS["l1"])]
    for text, row in zip(
        texts, identify_languages(frame(DOC_SCHEMA, enumerate(texts)), model).collect()
    ):
        losses = [
            np.average(
                np.log1p(np.exp(-codeword * compute_margins(text))), weights=weights
            )
            for codeword, weights in zip(codewords, loss_weights)
        ]
        scores = np.exp(np.negative(losses))
        assert row.lang_pred == list(texts_by_lang)[scores.argmax()]
        assert row.score == pytest.approx(scores.max() / scores.sum(), 1e-4)


def test_tie_is_flagged_ambiguous_and_resolves_to_first_language(frame):
    tied_model = train_language_model(
        frame(LABELLED_SCHEMA, [("same text", "b"), ("same text", "a")])
    )
    assert collect_sorted_rows(
        identify_languages(frame(DOC_SCHEMA, [(1, "same")]), tied_model)
    ) == [(1, "a", 0.5, "b", True)]


def test_handles_edge_case_rows(model, odd_docs, frame):
    predictions = identify_languages(odd_docs, model).collect()
    assert [row.doc_id for row in predictions] == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert [row.lang_pred == "und" for row in predictions] == [
        not (text or "").strip() for _, text in EDGE_CASE_ROWS
    ]
    assert (
        all(0 <= row.score <= 1 for row in predictions)
        and predictions[6] == predictions[7]
    )
    assert collect_sorted_rows(
        identify_languages(frame(DOC_SCHEMA, [(1, "12 € – 😀")]), model)
    ) == [(1, "und", 0.0, None, True)]


def test_handles_empty_inputs_and_single_language(model, frame, no_docs):
    docs_df = frame(DOC_SCHEMA, [(1, "text")])
    assert identify_languages(no_docs, model).collect() == []
    assert collect_sorted_rows(
        identify_languages(docs_df, train_language_model(frame(LABELLED_SCHEMA, [])))
    ) == [(1, "und", 0.0, None, True)]
    monolingual_model = train_language_model(frame(LABELLED_SCHEMA, [("words", "en")]))
    assert collect_sorted_rows(identify_languages(docs_df, monolingual_model)) == [
        (1, "en", 1.0, None, False)
    ]


def test_holdout_accuracy_with_masked_holdout_labels(spark, medium_dir, data_dir):
    docs_df = queries.read_table(spark, medium_dir, "documents")
    true_labels = dict(docs_df.select("doc_id", "lang").collect())
    masked_df = docs_df.selectExpr(
        "doc_id", "text", f"if({queries.HOLDOUT_PREDICATE}, 'hidden', lang) AS lang"
    )
    predictions = queries.document_languages(
        spark, data_dir(documents=masked_df)
    ).collect()
    assert len(predictions) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
