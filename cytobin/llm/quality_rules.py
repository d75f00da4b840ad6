"""Heuristic quality filters backed by a per-document metrics table.

Metrics are computed once per text, and each failed rule sets one bit in a bitmask. Policies and ablations
only mask and count those bits, so they run on the metrics table without rescanning the texts.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytobin.llm.corpus import ROW_STRUCT_EXPR, Columns, apply_text_udf
from cytobin.llm.words import Words, count_byte_classes

# Words are delimited by ASCII whitespace and lines by line feeds. Blank lines are ignored.
MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines equal to an earlier line",
    "n_repeat_words": "words in three-word windows that occur more than once",
    "n_lines": "lines",
    "n_open_lines": "lines that don't end like a sentence",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
    "n_letters": "ASCII letters and all characters beyond ASCII",
    "n_capitals": "characters of A-Z",
    "n_digits": "characters of 0-9",
    "top_word_count": "occurrences of the most frequent word",
    "n_blocked_words": "words of the block list, in any case",
}

# SQL failure condition for each rule. A rule's position is its bit index, so append new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "few_letters": "100 * n_letters < 65 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "dominant_word": "100 * top_word_count > 30 * n_words",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "many_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "few_sentences": "100 * n_open_lines > 88 * n_lines",
    "many_digits": "100 * n_digits > 15 * word_chars",
    "abusive_words": "100 * n_blocked_words > n_words",
}

# Common English insults.
BLOCKED_WORDS = (
    "asshole",
    "bastard",
    "bitch",
    "disgusting",
    "dumb",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)

_SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?\"'”»。！？")
_BULLETS = tuple(mark.encode() for mark in "-*•‣◦")
_ELLIPSES = (b"...", "…".encode())


def rule_bitmask(rule_names: Iterable[str]) -> int:
    """Return the combined bitmask of the named rules."""
    if unknown := sorted(set(rule_names := list(rule_names)) - set(RULES)):
        raise ValueError(f"unknown rule(s) {', '.join(unknown)}")
    return sum(1 << bit for bit, name in enumerate(RULES) if name in rule_names)


@dataclass(frozen=True)
class QualityPolicy:
    """A filter policy that rejects texts failing any `hard` rule or more than `tolerance` `soft` rules."""

    version: str
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, bits_expr: str) -> str:
        """Return a SQL predicate that is true when the failure bitmask `bits_expr` passes this policy."""
        hard_mask = rule_bitmask(self.hard)
        soft_mask = rule_bitmask(self.soft)
        return f"(({bits_expr}) & {hard_mask}L = 0 AND bit_count(({bits_expr}) & {soft_mask}L) <= {self.tolerance})"


# Published policies are immutable; add a new version instead of editing one.
MINIMAL_POLICY = QualityPolicy("minimal-1", ("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    hard=(
        *MINIMAL_POLICY.hard,
        "odd_word_length",
        "many_symbols",
        "few_letters",
        "shouting",
        "dominant_word",
    ),
    soft=(
        "repeated_lines",
        "mostly_bullets",
        "many_ellipses",
        "few_sentences",
        "many_digits",
        "abusive_words",
    ),
    tolerance=1,
)
TRAINING_POLICY = QualityPolicy(
    "training-1",
    (*STANDARD_POLICY.hard, "abusive_words"),
    STANDARD_POLICY.soft,
    STANDARD_POLICY.tolerance,
)
STRICT_POLICY = QualityPolicy("strict-1", STANDARD_POLICY.hard + STANDARD_POLICY.soft)


def compute_quality_metrics(
    docs: DataFrame, blocked_words: Sequence[str] = BLOCKED_WORDS
) -> DataFrame:
    """Return `doc_id`, all `MEASUREMENTS` and the `failed_bits` of `RULES` per row. Materialize it for reuse.

    A null or empty text gets 0 for every metric and fails only `too_short`.
    """
    return _evaluate_rules(docs, "doc_id", blocked_words)


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the `kept` flag, the `policy` version and the comma-separated `failed_rules` to a metrics table."""
    failed_rule_names = (
        F.when(F.expr(f"getbit(failed_bits, {bit}) = 1"), name)
        for bit, name in enumerate(RULES)
    )
    policy_columns = {
        "kept": F.expr(policy.keeps("failed_bits")),
        "policy": F.lit(policy.version),
    }
    return metrics_df.withColumns(
        {**policy_columns, "failed_rules": F.concat_ws(",", *failed_rule_names)}
    )


def compute_ablations(
    metrics_df: DataFrame,
    policies: Sequence[QualityPolicy] = (
        MINIMAL_POLICY,
        STANDARD_POLICY,
        TRAINING_POLICY,
        STRICT_POLICY,
    ),
) -> DataFrame:
    """For each `policy` and `rule`, count failing documents and the effect of dropping or enforcing the rule.

    The metrics table is pre-aggregated to one row per distinct bitmask.
    """

    def build_ablation_struct(policy: QualityPolicy, rule_name: str) -> Column:
        mask = rule_bitmask([rule_name])
        return F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule_name).alias("rule"),
            F.expr(f"failed_bits & {mask}L != 0 AS fails"),
            F.expr(f"{policy.keeps('failed_bits')} AS kept"),
            F.expr(f"{policy.keeps(f'failed_bits & ~{mask}L')} AS kept_without"),
        )

    sum_exprs = {
        "docs_kept": "if(kept, docs, 0)",
        "docs_failing": "if(fails, docs, 0)",
        "docs_gained_if_dropped": "if(kept_without AND NOT kept, docs, 0)",
        "words_gained_if_dropped": "if(kept_without AND NOT kept, words, 0)",
        "docs_lost_if_enforced": "if(kept AND fails, docs, 0)",
    }
    bitmask_counts_df = metrics_df.groupBy("failed_bits").agg(
        F.expr("count(*) AS docs"), F.expr("sum(n_words) AS words")
    )
    ablations = F.inline(
        F.array(
            *(
                build_ablation_struct(policy, name)
                for policy in policies
                for name in RULES
            )
        )
    )
    by_rule = bitmask_counts_df.select("docs", "words", ablations).groupBy(
        "policy", "rule"
    )
    return by_rule.agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items())
    )


def filter_by_policy(
    docs: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Return the documents that pass the policy, in a single pass without a shuffle."""
    return (
        _evaluate_rules(docs, ROW_STRUCT_EXPR, blocked_words)
        .filter(policy.keeps("failed_bits"))
        .select("row.*")
    )


def _evaluate_rules(
    docs: DataFrame, passthrough_expr: str, blocked_words: Sequence[str]
) -> DataFrame:
    schema = ", ".join(f"{name} bigint" for name in MEASUREMENTS)
    metrics_df = docs.select(
        F.expr(passthrough_expr),
        apply_text_udf(partial(_measure_texts, tuple(blocked_words)), schema).alias(
            "measured"
        ),
    )
    bits_expr = " | ".join(
        f"if({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(RULES.values())
    )
    return metrics_df.select(metrics_df.columns[0], "measured.*").withColumn(
        "failed_bits", F.expr(bits_expr)
    )


def _line_counts(text: bytes) -> tuple[int, int, int, int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    stripped_lines = [line.strip() for line in lines]
    return (
        len(lines),
        len(lines) - len(set(lines)),
        sum(not line.endswith(_SENTENCE_ENDS) for line in stripped_lines),
        sum(line.startswith(_BULLETS) for line in stripped_lines),
        sum(line.endswith(_ELLIPSES) for line in stripped_lines),
    )


def _count_repeated_words(word_ids: np.ndarray, vocab_size: int) -> int:
    """Count the words covered by duplicate trigrams. All `word_ids` must be less than `vocab_size`."""
    bigrams = word_ids[:-2] * vocab_size + word_ids[1:-1]
    if vocab_size**3 >= 2**63:
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    trigrams = bigrams * vocab_size + word_ids[2:]
    sorted_trigrams = np.sort(trigrams)
    duplicates = sorted_trigrams[1:][sorted_trigrams[1:] == sorted_trigrams[:-1]]
    if not len(duplicates):
        return 0
    is_duplicate = (
        duplicates.take(np.searchsorted(duplicates, trigrams), mode="clip") == trigrams
    )
    return np.count_nonzero(np.convolve(is_duplicate, [True] * 3))


def _measure_texts(blocked_words: tuple[str, ...], texts: pa.Array) -> Columns:
    words = Words.of(texts)
    class_counts = count_byte_classes(texts)
    word_ids, vocabulary = words.numbered()
    normalized_vocab = pc.utf8_lower(pc.ascii_trim(vocabulary, ".,;:!?\"'()"))
    is_blocked = pc.is_in(
        normalized_vocab, pa.array(blocked_words, normalized_vocab.type)
    ).to_numpy(zero_copy_only=False)
    line_counts = np.array(
        [_line_counts(text) for text in texts.cast(pa.large_binary()).to_pylist()]
    ).reshape(-1, 5)
    return {
        "n_words": words.counts,
        "word_chars": sum(class_counts.values())
        - class_counts["space"]
        - class_counts["trailing"],
        "n_symbols": class_counts["symbol"],
        "n_repeat_words": [
            _count_repeated_words(doc_word_ids, len(vocabulary))
            for doc_word_ids in words.by_text(word_ids)
        ],
        **dict(
            zip(
                (
                    "n_lines",
                    "n_dup_lines",
                    "n_open_lines",
                    "n_bullet_lines",
                    "n_ellipsis_lines",
                ),
                line_counts.T,
            )
        ),
        "n_letters": class_counts["lower"]
        + class_counts["upper"]
        + class_counts["wide"],
        "n_capitals": class_counts["upper"],
        "n_digits": class_counts["digit"],
        "top_word_count": words.variety(word_ids)[1],
        "n_blocked_words": words.total(is_blocked[word_ids]),
    }
