"""Identify languages with error-correcting output codes.

Each language has a codeword, and each bit has a binary naive Bayes classifier over hashed byte
n-grams. A text is assigned the language whose codeword is nearest to its margins under loss-weighted
decoding (Escalera, Pujol and Radeva, 2010): for each language, a bit is weighted by its classifier's
accuracy on that language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytobin.llm.corpus import TEXT_EXPR, Columns, iter_chunks, apply_text_udf
from cytobin.llm.storage import materialize_table
from cytobin.llm.words import sliding_byte_windows
from cytobin.scaling.arrays import (
    broadcast_array,
    scoped_broadcast,
    sum_over_partitions,
)
from cytobin.scaling.keys import uniform_hash_sql
from cytobin.sources.folders import temporary_folder

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKET_BITS = 17
_SMOOTHING = 0.01
_BYTES_PER_BATCH = 2**15
_CODE_SEARCH_TRIALS = 200
_TEXTS_PER_TASK = 4000
_LETTER_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

# Bit masks that extract 2-, 3- and 4-byte n-grams from a 4-byte window, and a hash multiplier for each.
_NGRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_NGRAM_MULTIPLIERS = np.array([[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D]], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """`codewords` (+1/-1) and `trust` (bit reliability) have one row per language; `weights` has one per n-gram bucket."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def design_codewords(num_languages: int, seed: int = 0) -> np.ndarray:
    """Return a +1/-1 codeword per language: an exhaustive code for up to five, otherwise the best of many random codes."""
    if num_languages <= 5:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(seed)
    num_bits = math.ceil(10 * math.log2(num_languages))
    balanced_code = np.repeat(
        2 * (np.arange(num_languages)[:, None] % 2) - 1, num_bits, axis=1
    )
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(_CODE_SEARCH_TRIALS))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


def train_language_model(
    labelled: DataFrame, texts_per_language: int = 10_000, seed: int = 0
) -> LanguageModel:
    """Train on the `text` and `lang` of a random sample of about `texts_per_language` rows per language.

    Rows with a null `lang` or no letters are ignored. If no rows remain, the model has no languages. Duplicate
    texts are sampled together and deduplicated. The sample is materialized once and coalesced to a few partitions.
    """
    valid_df = labelled.selectExpr(
        f"{TEXT_EXPR} AS text", "string(lang) AS lang"
    ).filter("lang IS NOT NULL")
    valid_df = valid_df.filter(F.col("text").rlike(r"\p{L}"))
    lang_counts = dict(
        sorted(valid_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = list(lang_counts)
    codewords = design_codewords(len(lang_counts), seed)
    if len(languages) < 2:
        return LanguageModel(
            languages,
            codewords,
            np.zeros((2**_BUCKET_BITS, 0), np.float32),
            codewords * 0.0,
        )

    indexed = valid_df.withColumn(
        "number", F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
    )
    sample_rate = F.lit([texts_per_language / count for count in lang_counts.values()])[
        F.col("number")
    ]
    sampled = indexed.filter(
        F.expr(uniform_hash_sql("text", seed, "language sample")) < sample_rate
    ).select("number", "text")
    num_partitions = math.ceil(
        sum(min(count, texts_per_language) for count in lang_counts.values())
        / _TEXTS_PER_TASK
    )
    with temporary_folder(labelled.sparkSession) as temp_dir:
        train_df = materialize_table(sampled.distinct(), temp_dir).coalesce(
            num_partitions
        )
        weights = _train_bit_classifiers(train_df, codewords)
        return LanguageModel(
            languages,
            codewords,
            weights,
            _compute_bit_reliability(train_df, codewords, weights),
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Predict each row's language, returning `doc_id`, `lang_pred`, `score` (0 to 1), `runner_up` and `ambiguous`.

    A prediction is ambiguous if its score exceeds the runner-up's by less than `min_score_gap`. Ties go to
    the language that sorts first. If a text has no letters or the model has no languages, the prediction
    is `und` with score 0 and is marked ambiguous.
    """
    weights = broadcast_array(docs.sparkSession, model.weights)
    codewords = model.codewords
    reliability = model.trust
    lang_names = np.array([*model.languages, None, None], object)

    def predict(texts: pa.Array) -> Columns:
        margins = _compute_margins(texts, weights.value)
        losses = sum(
            np.einsum(
                "tb,lb->tl",
                np.logaddexp(0, -bit * margins),
                reliability * (codewords == bit),
            )
            for bit in (1, -1)
        )
        odds = np.exp(losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
        probs = np.pad(odds / odds.sum(axis=1, keepdims=True), ((0, 0), (0, 2)))
        best, runner_up = np.argsort(
            np.pad(losses, ((0, 0), (0, 2)), constant_values=np.inf), kind="stable"
        )[:, :2].T
        is_classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & (len(codewords) > 0)
        score, runner_up_score = (
            probs[np.arange(len(texts)), lang_idx] * is_classifiable
            for lang_idx in (best, runner_up)
        )
        return {
            "lang_pred": np.where(is_classifiable, lang_names[best], UNDETERMINED),
            "score": score,
            "runner_up": np.where(is_classifiable, lang_names[runner_up], None),
            "ambiguous": ~is_classifiable | (score - runner_up_score < min_score_gap),
        }

    prediction = apply_text_udf(
        predict, "lang_pred string, score double, runner_up string, ambiguous boolean"
    )
    return docs.select("doc_id", prediction.alias("decoded")).select(
        "doc_id", "decoded.*"
    )


def _iter_ngram_buckets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each text's row index with the hash buckets of its lowercased letter n-grams, in bounded batches."""
    for row_idx, text in enumerate(
        pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    ):
        data = np.frombuffer(b". " + text.translate(_LETTER_BYTES) + b" .", np.uint8)
        is_space = data == 32
        windows = sliding_byte_windows(
            np.append(data[1:][~(is_space[1:] & is_space[:-1])], data[:1]), "<u4"
        )
        for start in range(0, len(windows), _BYTES_PER_BATCH):
            batch = windows[start : start + _BYTES_PER_BATCH].copy()
            yield row_idx, (
                (batch & _NGRAM_MASKS) * _NGRAM_MULTIPLIERS >> (32 - _BUCKET_BITS)
            ).ravel()


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return each classifier's log odds for each text, scaled down because overlapping n-grams are not independent."""
    log_odds = np.zeros((len(texts), weights.shape[1]))
    ngram_counts = np.ones((len(texts), 1))
    for row_idx, buckets in _iter_ngram_buckets(texts):
        log_odds[row_idx] += np.ones(len(buckets), np.float32) @ weights.take(
            buckets, axis=0
        )
        ngram_counts[row_idx] += len(buckets)
    return log_odds / np.sqrt(ngram_counts)


def _iter_labelled_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    for batch in batches:
        for chunk_slice in iter_chunks(batch["text"]):
            yield batch["number"][chunk_slice].to_numpy(), batch["text"][chunk_slice]


def _train_bit_classifiers(train_df: DataFrame, codewords: np.ndarray) -> np.ndarray:
    """Return the log frequency ratio of the +1 to the -1 class per n-gram bucket and bit, weighting languages equally."""
    shape = (len(codewords), 2**_BUCKET_BITS)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(shape)
        for labels, texts in _iter_labelled_chunks(batches):
            for row_idx, buckets in _iter_ngram_buckets(texts):
                np.add.at(counts[labels[row_idx]], buckets, 1.0)
        return counts

    counts = sum_over_partitions(train_df, count_ngrams, math.prod(shape)).reshape(
        shape
    )
    frequencies = (
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        + _SMOOTHING / shape[1]
    )
    pos_freqs, neg_freqs = (
        frequencies.T @ (mask / mask.sum(axis=0))
        for mask in (codewords > 0, codewords < 0)
    )
    return np.log(pos_freqs / neg_freqs).astype(np.float32)


def _compute_bit_reliability(
    train_df: DataFrame, codewords: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each bit classifier's accuracy on each language, normalized to sum to one per language."""
    with scoped_broadcast(train_df.sparkSession, weights) as broadcast_weights:

        def count_correct_bits(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            correct = np.zeros(codewords.shape)
            for labels, texts in _iter_labelled_chunks(batches):
                np.add.at(
                    correct,
                    labels,
                    _compute_margins(texts, broadcast_weights.value) * codewords[labels]
                    > 0,
                )
            return correct

        correct = (
            sum_over_partitions(train_df, count_correct_bits, codewords.size).reshape(
                codewords.shape
            )
            + _SMOOTHING
        )
    return correct / correct.sum(axis=1, keepdims=True)
