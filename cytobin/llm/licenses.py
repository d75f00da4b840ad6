"""Detect licences and licence notices by matching texts against templates compiled to word-level automata."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cytobin.llm.corpus import Columns, apply_text_udf
from cytobin.llm.license_templates import PHRASES, TEMPLATES
from cytobin.llm.words import WORD_NORMALIZATION_TABLE, Words

_TAG_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_MATCH_SCHEMA = "struct<label: string, phrase: boolean, start: bigint, stop: bigint, coverage: double>"


def _tokenize(text: str) -> list[str]:
    return [
        word.decode()
        for word in text.encode().translate(WORD_NORMALIZATION_TABLE).split()
    ]


class Automaton:
    """A template compiled to an acyclic nondeterministic finite automaton (NFA) over the word ids in `lexicon`.

    State 0 is the start state and the last state is accepting. Every transition leads to a higher-numbered state.
    """

    def __init__(self, markup: str, lexicon: dict[str, int]) -> None:
        self._lexicon, self.last = lexicon, 0
        self._on_word: dict[tuple[int, int], list[int]] = defaultdict(list)
        self._on_nothing: dict[int, list[int]] = defaultdict(list)
        self._on_any: set[int] = set()
        self.mandatory: set[int] = set()
        self.wording = 0
        optional_stack: list[int] = []
        for index, part in enumerate(_TAG_PATTERN.split(markup)):
            if index % 2 == 0:
                self._spell(self.last, words := _tokenize(part))
                self.wording += len(words)
                self.mandatory.update(
                    () if optional_stack else (lexicon[word] for word in words)
                )
            elif part.startswith("beginOptional"):
                optional_stack.append(self.last)
            elif part == "endOptional" and optional_stack:
                self._join(optional_stack.pop(), self.last)
            elif part.startswith("var;"):
                self._replaceable(
                    dict(field.split("=", 1) for field in part.split(";")[1:])
                )
            else:
                raise ValueError(f"unexpected <<{part}>> in a template")
        initial_states = self._closure({0: 0})
        if (
            optional_stack
            or self.last in initial_states
            or self._on_any.intersection(initial_states)
        ):
            raise ValueError(
                "a template must close its optional regions, and begin with wording that it requires"
            )
        self.first_words = sorted(
            {word_id for state, word_id in self._on_word if state in initial_states}
        )

    def _spell(self, state: int, words: list[str]) -> int:
        for word in words:
            self.last += 1
            self._on_word[
                state, self._lexicon.setdefault(word, len(self._lexicon))
            ].append(self.last)
            state = self.last
        return state

    def _join(self, *states: int) -> None:
        self.last += 1
        for state in states:
            self._on_nothing[state].append(self.last)

    def _replaceable(self, fields: dict[str, str]) -> None:
        start = self.last
        if "match" in fields:
            choices = [_tokenize(choice) for choice in fields["match"].split("|")]
            self.wording += min(map(len, choices))
            self._join(*[self._spell(start, choice) for choice in choices])
        else:
            self.last += int(fields["words"])
            self._on_any.update(range(start, self.last))
            self._join(*range(start, self.last + 1))

    def _closure(self, reached: dict[int, int]) -> dict[int, int]:
        pending = list(reached)
        for state in pending:
            for target in self._on_nothing.get(state, ()):
                if reached.get(target, -1) < reached[state]:
                    reached[target] = reached[state]
                    pending.append(target)
        return reached

    def match(self, word_ids: Sequence[int], start: int) -> tuple[int, float] | None:
        """Return the exclusive end and template coverage of the longest match at `start`, or None."""
        active, longest_match = self._closure({0: 0}), None
        for position in range(start, len(word_ids)):
            reached = {
                state + 1: n_matched
                for state, n_matched in active.items()
                if state in self._on_any
            }
            for state, n_matched in active.items():
                reached.update(
                    dict.fromkeys(
                        self._on_word.get((state, word_ids[position]), ()),
                        n_matched + 1,
                    )
                )
            if not reached:
                break
            active = self._closure(reached)
            if self.last in active:
                longest_match = position + 1, min(active[self.last] / self.wording, 1.0)
        return longest_match


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
) -> DataFrame:
    """Match each row against the (label, markup) pairs and return `doc_id`, `n_words` and `matches`.

    Matches are sorted by start. Each has a `label`, a `phrase` flag that is true if it came from `phrases`,
    zero-based `start` and `stop` word offsets, and `coverage`, the fraction of the template's words matched,
    optional parts included. Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII
    characters. Matches may overlap, but a template matches at most once per start offset. Texts with no
    match, including null texts, get an empty list.
    """
    lexicon: dict[str, int] = {}
    automata = [
        (label, is_phrase, Automaton(markup, lexicon))
        for is_phrase, pairs in ((True, phrases), (False, templates))
        for label, markup in pairs
    ]
    scanned = apply_text_udf(
        partial(_scan_texts, automata, list(lexicon)),
        f"n_words bigint, matches array<{_MATCH_SCHEMA}>",
    )
    return docs.select("doc_id", scanned.alias("scanned")).select("doc_id", "scanned.*")


def _iter_matches(
    automaton: Automaton, word_ids: np.ndarray
) -> Iterator[tuple[int, int, float]]:
    for start in np.flatnonzero(
        (word_ids[:, None] == automaton.first_words).any(axis=1)
    ).tolist():
        if match := automaton.match(word_ids, start):
            yield start, *match


def _scan_texts(
    automata: list[tuple[str, bool, Automaton]], lexicon: list[str], texts: pa.Array
) -> Columns:
    """Run each automaton on the texts that contain all its required words and one of its possible first words."""
    normalized = [
        text.translate(WORD_NORMALIZATION_TABLE)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    words = Words.of(pa.array(normalized, pa.binary()).view(pa.string()))
    word_ids = (
        pc.index_in(words.flat, pa.array(lexicon, pa.string()))
        .fill_null(len(lexicon))
        .to_numpy()
    )
    has_word = np.zeros((len(lexicon) + 1, len(texts)), bool)
    has_word[word_ids, np.repeat(np.arange(len(texts)), words.counts)] = True
    matches: list[list[tuple]] = [[] for _ in normalized]
    for label, is_phrase, automaton in automata:
        is_candidate = has_word[list(automaton.mandatory)].all(axis=0) & has_word[
            automaton.first_words
        ].any(axis=0)
        for row in np.flatnonzero(is_candidate):
            row_word_ids = word_ids[words.bounds[row] : words.bounds[row + 1]]
            matches[row] += [
                (label, is_phrase, *match)
                for match in _iter_matches(automaton, row_word_ids)
            ]
    return {
        "n_words": words.counts,
        "matches": [
            sorted(row_matches, key=lambda match: match[2]) for row_matches in matches
        ],
    }
