import itertools
import re
from collections import Counter

import numpy as np
import pytest

from cytobin.llm import queries
from cytobin.llm.chain_crf import ChainCrf
from cytobin.llm.line_quality import score_quality, train_quality_model
from tests.comparison import collect_sorted_rows
from tests.llm.texts import (
    DOC_SCHEMA,
    EDGE_CASE_ROWS,
    random_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_spam_text(count, seed):
    """Generate synthetic spam by inserting dollar signs into random text."""
    return random_text(count, seed).replace(" ", "$$$ ")


def reference_features(text):
    """Return a feature matrix with one row per non-blank line, and the lengths of those lines."""
    lines, rows = [
        line for raw_line in text.split("\n") if (line := raw_line.strip(" \t\v\f\r"))
    ], []
    for i, line in enumerate(lines):
        words, char_classes = re.findall("[^ \t\v\f\r]+", line), (
            "[a-z\x80-\U0010ffff]",
            "[A-Z]",
            "[0-9]",
            "[#*$%&|<>]",
        )
        ratios = [
            len(re.findall(char_class, line)) / len(line) for char_class in char_classes
        ]
        char_features = [
            *ratios,
            len("".join(words)) / len(line) - sum(ratios),
            ratios[3] ** 0.5,
        ]
        repetition_stats = (
            len(set(words)),
            max(Counter(words).values()) - 1,
            sum(a == b for a, b in itertools.pairwise(words)),
        )
        log_lengths = np.log([len(line), len("".join(words)) / len(words)])
        rows.append(
            [
                *log_lengths,
                *char_features,
                *np.divide(repetition_stats, len(words)),
                line[-1] in ".!?",
                line not in lines[:i],
            ]
        )
    return np.array(rows), list(map(len, lines))


@pytest.fixture(scope="module")
def model(frame):
    rows = [
        (
            doc_id,
            (make_spam_text, random_text)[doc_id % 2](20 + 20 * (doc_id % 7), doc_id),
        )
        for doc_id in range(120)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(120)] + [
        (200, 0),
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return train_quality_model(
        with_conflicting_columns(frame(DOC_SCHEMA, [*rows, (200, None)])),
        with_conflicting_columns(frame(LABEL_SCHEMA, labels)),
    )


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    chain_lengths = [1, 7, 2, 5]
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(sum(chain_lengths), 3))
    marginals, transitions = [], np.zeros((2, 2))
    for logits in np.split(features @ crf.weights, np.cumsum(chain_lengths)[:-1]):
        paths = np.array(list(itertools.product((0, 1), repeat=len(logits))))
        path_probs = np.exp(
            paths @ logits + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        path_probs /= path_probs.sum()
        marginals.extend(path_probs @ paths)
        np.add.at(transitions, (paths[:, :-1], paths[:, 1:]), path_probs[:, None])
    actual = crf.marginals(
        features, np.concatenate([np.arange(length) == 0 for length in chain_lengths])
    )
    assert np.allclose(actual[0], marginals) and np.allclose(actual[1], transitions)


def test_crf_is_numerically_stable_on_long_chain_with_extreme_logits():
    features = np.where(np.arange(50_000) % 1000 < 500, 1e4, -1e4)[:, None]
    marginals, _ = ChainCrf(np.ones(1), 5 * np.eye(2)).marginals(
        features, np.arange(50_000) == 0
    )
    assert np.allclose(marginals, features[:, 0] > 0)


def test_document_score_is_length_weighted_mean_of_line_scores(model, frame):
    text = f"{random_text(80, 500)}\n\n{make_spam_text(80, 501)}"
    (row,) = score_quality(frame(DOC_SCHEMA, [(1, text)]), model).collect()
    assert (
        len(row.line_scores) == 8
        and min(row.line_scores[:3]) > 0.9
        and max(row.line_scores[-3:]) < 0.1
    )
    lengths = [len(line) for line in text.split("\n") if line]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_scores_match_brute_force_on_reference_features(model, frame):
    texts = [
        f"{random_text(25, 1)}\n \n{make_spam_text(9, 2)}\nOne ONE one 12 é€!\n\tla la la \nla la la",
        "x",
        f"{make_spam_text(30, 3)}\r\n{random_text(10, 4)}",
    ]
    for text, row in zip(
        texts, score_quality(frame(DOC_SCHEMA, enumerate(texts)), model).collect()
    ):
        features, lengths = reference_features(text)
        padded = np.pad((features - model.centre) / model.spread, [(1, 1), (0, 0)])
        logits = (
            np.column_stack(
                [padded[1:-1], padded[:-2], padded[2:], np.ones(len(features))]
            )
            @ model.crf.weights
        )
        paths = np.array(list(itertools.product((0, 1), repeat=len(features))))
        path_weights = np.exp(
            paths @ logits.clip(-30, 30)
            + model.crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals = path_weights @ paths / path_weights.sum()
        assert [*row.line_scores, row.score] == pytest.approx(
            [*marginals, np.average(marginals, weights=lengths)], abs=1e-4
        )


def test_training_uses_all_lines_of_validly_labelled_documents_only(frame, monkeypatch):
    captured_labels = []
    monkeypatch.setattr(
        ChainCrf, "fit", lambda features, labels, *_: captured_labels.append(labels)
    )
    long_text = random_text(20 * 300, 1)
    rows = [
        (1, long_text),
        (2, "in\nconflict"),
        (3, "null"),
        (4, "out of range"),
        (5, "b\nb\nb"),
        (5, "a"),
    ]
    labels = [(1, 1), (2, 1), (2, 0), (3, None), (4, 7), (5, 1), (6, 0)]
    trained_model = train_quality_model(
        frame(DOC_SCHEMA, rows), frame(LABEL_SCHEMA, labels)
    )
    assert Counter(captured_labels[0].tolist()) == {1: 301, 0: 2}
    line_features = np.vstack(
        [reference_features(text)[0] for text in (long_text, "in\nconflict", "a")]
    )
    assert trained_model.centre == pytest.approx(line_features.mean(axis=0), abs=1e-4)


def test_handles_edge_case_rows(model, odd_docs):
    actual = score_quality(odd_docs, model).collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert [row.score for row in actual[:3]] == [1 / 3] * 3 and all(
        0 <= row.score <= 1 for row in actual
    )
    assert len(actual[5].line_scores) == 9000 and actual[5].score > 0.9
    assert actual[6].score == pytest.approx(actual[7].score)


def test_handles_empty_inputs(model, frame, no_docs):
    docs_df = frame(DOC_SCHEMA, [(1, "some\nlines"), (2, None)])
    assert score_quality(no_docs, model).collect() == []
    assert collect_sorted_rows(
        score_quality(docs_df, train_quality_model(docs_df, frame(LABEL_SCHEMA, []))),
        "score",
    ) == [(0.5,), (0.5,)]


def test_holdout_recall_with_inverted_holdout_labels(spark, medium_dir, data_dir):
    docs_df, labels_df = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    inverted_labels_df = labels_df.selectExpr(
        "doc_id", f"if({queries.HOLDOUT_PREDICATE}, 1 - quality, quality) AS quality"
    )
    scores_df = queries.quality_scores(
        spark, data_dir(documents=docs_df, labels=inverted_labels_df)
    )
    assert scores_df.filter("predicted = int(score >= 0.7)").count() == docs_df.count()
    holdout_df = (
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .selectExpr("quality", "int(predicted = quality) AS right")
    )
    assert [
        recall >= 0.9
        for _, recall in holdout_df.groupBy("quality").avg("right").collect()
    ] == [True, True]
