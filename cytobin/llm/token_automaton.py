"""A DFA that accepts exactly the token sequences that byte-pair encoding (BPE) can produce.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from a single state with a
self-loop for every byte, and adds a gadget for each merge of `left` and `right`, in priority order:

- For each arc labelled `left`, add an arc for the merged token that leads to the target of `right`.
- Redirect the arcs labelled `left` to a copy of their target state that has no arc for `right`.

All arcs with the same label share a target, so a state is defined by its set of forbidden labels. Columns are
assigned so that a merged token's range is split off from its left token's range. The first step of a gadget
then changes no state, and the second forbids one column range. A state is stored as the bounds of those ranges.

Every state is accepting and each word matches exactly one path, so encoding a word means finding that path.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cytobin.llm.words import to_flat_bytes, segment_positions

# Token ids of a merge rule: (left, right, merged).
Merge = tuple[int, int, int]

# Sentinel for "no token". Token-indexed tables have an extra trailing entry for this index.
_NONE = -1

# Terminator appended to each word's bytes. No label starts with it.
_WORD_END = 256

# Approximate fixed cost of a vectorized step, measured in scalar single-word steps.
_JOINT_STEP_COST = 24


@dataclass(frozen=True)
class TokenAutomaton:
    """Lookup tables for the BPE automaton.

    Indexed by token: `label_bounds` (offsets into `label_bytes`), `target` (target state of its arcs), `column`
    and `shorter` (longest token that is a proper prefix). `closed` concatenates the bounds of every state's
    forbidden ranges. The labels also form a double-array trie: a byte leads from a node to `base + byte` if
    that child's `parent` is the node, and `spelled` is the longest token on the path to a node.
    """

    label_bytes: np.ndarray
    label_bounds: np.ndarray
    target: np.ndarray
    column: np.ndarray
    closed: np.ndarray
    shorter: np.ndarray
    base: np.ndarray
    parent: np.ndarray
    spelled: np.ndarray

    @classmethod
    def compile(
        cls, labels: Sequence[bytes], alphabet: Sequence[int], merges: Sequence[Merge]
    ) -> "TokenAutomaton":
        """Build the automaton from token `labels`, where `alphabet` lists the ids of the 256 single-byte tokens.

        Each merge must create a new token from previously defined ones, as trained merges do.
        """
        defined_tokens = set(alphabet)
        for left, right, merged in merges:
            if merged in defined_tokens or not {left, right} <= defined_tokens:
                raise ValueError(
                    f"the merge into {labels[merged]!r} doesn't make a new token from earlier ones"
                )
            defined_tokens.add(merged)
        column, forbidden_ranges = _add_gadgets(alphabet, merges, len(labels))
        states = {(): 0}
        target = np.zeros(len(labels) + 1, np.int64)
        for token, bounds in forbidden_ranges.items():
            target[token] = states.setdefault(bounds, len(states))
        key_type = np.min_scalar_type(len(states) * len(target))
        return cls(
            np.frombuffer(b"".join(labels), np.uint8),
            np.cumsum([0, *map(len, labels), 0]),
            (target * len(target)).astype(key_type),
            np.array([*column, 0], key_type),
            np.concatenate(
                [
                    np.array(bounds, key_type) + state * len(target)
                    for bounds, state in states.items()
                ]
            ),
            *_build_label_trie(labels, forbidden_ranges),
        )

    def has_arc(self, previous: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each token may follow its `previous` token, where -1 denotes the start state."""
        return (
            np.searchsorted(
                self.closed, self.target[previous] + self.column[tokens], "right"
            )
            & 1
            == 0
        )

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the offsets that delimit each word.

        The search is vectorized across words. Each word tries matching arcs, longest first, and backtracks
        when none remain. Only one path reaches any position, so it is backtracked from at most once.
        The last few unfinished words fall back to a scalar loop.
        """
        data, offsets = to_flat_bytes(words)
        symbols = np.insert(data.astype(np.int16), offsets[1:], _WORD_END)
        starts = offsets + np.arange(len(offsets))
        longest = self._longest_labels(symbols)
        lengths = np.diff(self.label_bounds)
        token_ending_at = np.full(len(symbols), _NONE, np.int32)
        pos = starts[:-1][np.diff(offsets) > 0]
        candidates = longest[pos]
        while len(pos) > _JOINT_STEP_COST:
            previous = token_ending_at[pos]
            backtrack = candidates == _NONE
            advance = self.has_arc(previous, candidates) & ~backtrack
            token_ending_at[pos[backtrack]] = _NONE
            candidates = np.where(backtrack, previous, candidates)
            pos = pos + lengths[candidates] * (advance.view(np.int8) - backtrack)
            token_ending_at[pos[advance]] = candidates[advance]
            active = symbols[pos] != _WORD_END
            pos, candidates = (
                pos[active],
                np.where(advance, longest[pos], self.shorter[candidates])[active],
            )
        for word_pos, candidate in zip(pos.tolist(), candidates.tolist()):
            self._finish_word(
                word_pos,
                candidate,
                *map(memoryview, (longest, lengths, token_ending_at)),
            )
        ends = np.flatnonzero(token_ending_at != _NONE)
        return token_ending_at[ends], np.searchsorted(ends, starts)

    def emit(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode tokens to concatenated bytes and per-token offsets. Unknown ids produce no bytes."""
        tokens = np.minimum(tokens, len(self.target) - 1)
        lengths = np.diff(self.label_bounds)[tokens]
        byte_indices = np.repeat(
            self.label_bounds[tokens], lengths
        ) + segment_positions(lengths)
        return self.label_bytes[byte_indices], np.append(0, np.cumsum(lengths))

    def _finish_word(
        self,
        pos: int,
        candidate: int,
        longest: memoryview,
        lengths: memoryview,
        token_ending_at: memoryview,
    ) -> None:
        """Encode the rest of one word from `pos`, trying `candidate` first. Record the path in `token_ending_at`."""
        target, column, closed, shorter = map(
            memoryview, (self.target, self.column, self.closed, self.shorter)
        )
        while longest[pos] != _NONE:
            previous = token_ending_at[pos]
            if candidate == _NONE:
                token_ending_at[pos] = _NONE
                pos = pos - lengths[previous]
                candidate = shorter[previous]
            elif bisect_right(closed, target[previous] + column[candidate]) % 2:
                candidate = shorter[candidate]
            else:
                pos += lengths[candidate]
                token_ending_at[pos], candidate = candidate, longest[pos]

    def _longest_labels(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest matching token that starts at each position."""
        deepest_node = np.zeros(len(symbols), np.int32)
        start = np.flatnonzero(symbols != _WORD_END)
        node, depth = deepest_node[start], 0
        while len(start):
            child = self.base[node] + symbols[depth:][start]
            matched = np.flatnonzero(self.parent.take(child, mode="clip") == node)
            start = start[matched]
            node = child[matched]
            depth = depth + 1
            deepest_node[start] = node
        return self.spelled[deepest_node]


def _add_gadgets(
    alphabet: Sequence[int], merges: Sequence[Merge], vocab_size: int
) -> tuple[list[int], dict[int, tuple]]:
    """Return each token's column and, for tokens with arcs, the bounds of their target state's forbidden ranges."""
    subtree_size = [1] * vocab_size
    for left, _, merged in reversed(merges):
        subtree_size[left] += subtree_size[merged]
    # Each token reserves the columns from its own up to `end` for the tokens that later merges extend it into.
    column = [0] * vocab_size
    end = [0] * vocab_size
    next_column = 0
    for token in alphabet:
        column[token], end[token] = next_column, (
            next_column := next_column + subtree_size[token]
        )
    forbidden_ranges = dict.fromkeys(alphabet, ())
    for left, right, merged in merges:
        start, stop = column[right], end[right]
        column[merged], end[merged] = end[left] - subtree_size[merged], end[left]
        end[left] = column[merged]
        # A merge whose tokens can never be adjacent adds no arc.
        if (
            left in forbidden_ranges
            and right in forbidden_ranges
            and bisect_right(forbidden_ranges[left], start) % 2 == 0
        ):
            forbidden_ranges[merged] = forbidden_ranges[right]
            forbidden_ranges[left] = _close_range(forbidden_ranges[left], start, stop)
    return column, forbidden_ranges


def _close_range(bounds: tuple, start: int, stop: int) -> tuple:
    lo = bisect_left(bounds, start)
    hi = bisect_right(bounds, stop)
    return (
        bounds[:lo] + (start,) * (lo % 2 == 0) + (stop,) * (hi % 2 == 0) + bounds[hi:]
    )


def _build_label_trie(
    labels: Sequence[bytes], tokens: Sequence[int]
) -> tuple[np.ndarray, ...]:
    """Build the `shorter`, `base`, `parent` and `spelled` tables for the given tokens. Node 0 is the root."""
    token_by_label = {labels[token]: token for token in tokens}
    next_bytes = {}
    for label in token_by_label:
        for depth, byte in enumerate(label):
            next_bytes.setdefault(label[:depth], set()).add(byte)
    num_slots = 2 + sum(max(edges) - min(edges) + 1 for edges in next_bytes.values())
    shorter, (base, parent, spelled) = [_NONE] * (len(labels) + 1), (
        [_NONE] * num_slots for _ in range(3)
    )
    stack, next_free = [(b"", 0)], 1
    while stack:
        prefix, node = stack.pop()
        if prefix in token_by_label:
            shorter[token_by_label[prefix]], spelled[node] = (
                spelled[node],
                token_by_label[prefix],
            )
        if edges := next_bytes.get(prefix):
            base[node], next_free = (
                next_free - min(edges),
                next_free + max(edges) - min(edges) + 1,
            )
            for byte in edges:
                parent[base[node] + byte], spelled[base[node] + byte] = (
                    node,
                    spelled[node],
                )
                stack.append((prefix + bytes([byte]), base[node] + byte))
    return tuple(
        np.array(table, np.int32) for table in (shorter, base, parent, spelled)
    )
