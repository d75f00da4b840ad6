"""Score text quality line by line with a conditional random field (CRF).

Each non-blank line is classified as good or bad from its own features and those of the adjacent lines.
A document's score is the expected fraction of good text: the length-weighted mean of its lines'
forward-backward marginals.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.llm.chain_crf import ChainCrf
from cytobin.llm.corpus import Columns, apply_text_udf
from cytobin.llm.words import Words, count_byte_classes, mark_run_starts
from cytobin.scaling.arrays import flatten_values

_NUM_LINE_FEATURES = 13

# Lines inherit their document's label, so chain several documents to expose the model to label transitions.
_DOCUMENTS_PER_CHAIN = 4


@dataclass(frozen=True)
class QualityModel:
    """A line-level CRF, its feature means (`centre`) and scales (`spread`), and the score for blank texts."""

    crf: ChainCrf
    centre: np.ndarray
    spread: np.ndarray
    empty_score: float


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    penalty: float = 1.0,
    steps: int = 60,
) -> QualityModel:
    """Train a model from `labels`, which has columns `doc_id` and `quality` (1 for good, 0 for bad).

    Training uses all lines from a sample of at most `max_documents` documents. Labels that are null, neither
    0 nor 1, or have no matching document are ignored, and conflicting labels resolve to bad. If several texts
    share an id, the first in sort order is used. With no training data, every text scores 0.5.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("int(min(quality)) AS label"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("draw", F.xxhash64("doc_id"))
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(matched_labels.orderBy("draw").limit(max_documents)), "doc_id"
    )
    texts = sampled_docs.groupBy("draw", "label").agg(F.min("text").alias("text"))
    features_col = apply_text_udf(_extract_training_features, "features array<float>")[
        "features"
    ].alias("features")
    sample = texts.select("draw", "label", features_col).toArrow().sort_by("draw")

    line_features = flatten_values(sample["features"]).reshape(-1, _NUM_LINE_FEATURES)
    doc_labels = sample["label"].to_numpy()
    line_counts = (
        pc.list_value_length(sample["features"]).to_numpy() // _NUM_LINE_FEATURES
    )
    doc_index = np.repeat(np.arange(len(sample)), line_counts)
    scaling_sample = (
        line_features
        if len(line_features)
        else np.zeros((1, _NUM_LINE_FEATURES), np.float32)
    )
    mean = scaling_sample.mean(axis=0)
    scale = scaling_sample.std(axis=0) + 0.01
    features = _add_context_features(
        (line_features - mean) / scale, mark_run_starts(doc_index)
    )
    crf = ChainCrf.fit(
        features,
        doc_labels[doc_index],
        mark_run_starts(doc_index // _DOCUMENTS_PER_CHAIN),
        penalty,
        steps,
    )
    return QualityModel(
        crf,
        mean,
        scale,
        float(
            (doc_labels[line_counts == 0].sum() + 1) / (np.sum(line_counts == 0) + 2)
        ),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id`, its `score` from 0 to 1, and the `line_scores` of its non-blank lines.

    A blank text gets the smoothed fraction of blank training texts that were labelled good.
    """

    def score_batch(texts: pa.Array) -> Columns:
        line_features, doc_index, lengths = _extract_line_features(texts)
        is_doc_start = mark_run_starts(doc_index)
        p_good, _ = model.crf.marginals(
            _add_context_features(
                (line_features - model.centre) / model.spread, is_doc_start
            ),
            is_doc_start,
        )
        total_length, good_length = (
            np.bincount(doc_index, weights, len(texts))
            for weights in (lengths, lengths * p_good)
        )
        offsets = np.searchsorted(doc_index, np.arange(len(texts) + 1)).astype(np.int32)
        return {
            "score": np.where(
                total_length > 0,
                np.minimum(good_length / np.maximum(total_length, 1), 1),
                model.empty_score,
            ),
            "line_scores": pa.ListArray.from_arrays(offsets, p_good.astype(np.float32)),
        }

    scored = apply_text_udf(score_batch, "score double, line_scores array<float>")
    return docs.select("doc_id", scored.alias("scored")).select("doc_id", "scored.*")


def _extract_line_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, document index and length in characters of each non-blank line."""
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_by_doc.values)
    is_nonblank = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(is_nonblank)
    doc_index = np.repeat(np.arange(len(texts)), lines_by_doc.value_lengths())[
        is_nonblank
    ]
    byte_counts = count_byte_classes(lines)
    words = Words.of(lines)
    word_ids, _ = words.numbered()
    n_distinct, max_frequency = words.variety(word_ids)
    repeats_previous = ~mark_run_starts(word_ids)
    repeats_previous[words.bounds[:-1]] = False
    lengths = sum(byte_counts.values()) - byte_counts["trailing"]
    _, first_occurrences = np.unique(
        doc_index << 32 | lines.dictionary_encode().indices.to_numpy(),
        return_index=True,
    )
    features = [
        np.log(lengths),
        np.log((lengths - byte_counts["space"]) / words.counts),
        (byte_counts["lower"] + byte_counts["wide"]) / lengths,
        *(
            byte_counts[byte_class] / lengths
            for byte_class in ("upper", "digit", "symbol", "punctuation")
        ),
        np.sqrt(byte_counts["symbol"] / lengths),
        n_distinct / words.counts,
        (max_frequency - 1) / words.counts,
        words.total(repeats_previous) / words.counts,
        pc.not_equal(pc.ascii_rtrim(lines, ".!?"), lines).to_numpy(
            zero_copy_only=False
        ),
        np.bincount(first_occurrences, minlength=len(lines)),
    ]
    return np.column_stack(features).astype(np.float32), doc_index, lengths


def _add_context_features(features: np.ndarray, is_doc_start: np.ndarray) -> np.ndarray:
    """Append the features of the previous and next line in the same document, plus a bias term."""
    before = np.roll(features, 1, axis=0) * ~is_doc_start[:, None]
    after = np.roll(features * ~is_doc_start[:, None], -1, axis=0)
    return np.column_stack(
        [features, before, after, np.ones(len(features), features.dtype)]
    )


def _extract_training_features(texts: pa.Array) -> Columns:
    line_features, doc_index, _ = _extract_line_features(texts)
    offsets = np.searchsorted(doc_index, np.arange(len(texts) + 1)) * _NUM_LINE_FEATURES
    return {
        "features": pa.ListArray.from_arrays(
            offsets.astype(np.int32), line_features.ravel()
        )
    }
