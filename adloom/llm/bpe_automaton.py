"""A BPE tokenization DFA that accepts exactly the token sequences a list of merges can produce.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adloom.llm.words import offsets, concat_ranges

# Longer words are tokenized individually, so a single outlier doesn't keep the vectorized loop running.
MAX_VECTORIZED_LENGTH = 256
_WORD_END = 256


class Automaton(NamedTuple):
    """A deterministic automaton over tokens in which every state is accepting.

    All arcs for a token lead to the same state, so a state is identified by the last token read, and the
    initial state by `START`. Most arcs exist, so the transition table stores only the missing ones, as
    intervals over the tokens' `columns`.
    """

    labels: list[bytes]
    columns: array
    rows: array
    gaps: array
    arcs: dict[bytes, int]
    special: dict[str, int]

    START = -1

    def has_arc(self, state: int, token: int) -> bool:
        """Return whether `state` has a transition on `token`."""
        return (
            not bisect_right(
                self.gaps,
                self.columns[token],
                self.rows[state + 1],
                self.rows[state + 2],
            )
            & 1
        )

    def path(self, word: bytes) -> list[int]:
        """Tokenize `word` by finding the unique path whose labels concatenate to it.

        Tries the longest match first and backtracks. At most one path matches a given prefix, so no
        position is reached twice and the running time is linear in the word length.
        """
        arcs = self.arcs
        has_arc = self.has_arc
        length = len(word)
        path, position, end = [self.START], 0, None
        while position < length:
            if end is None:
                end = position + 1
                while end < length and word[position : end + 1] in arcs:
                    end += 1
            token = arcs[word[position:end]]
            if token >= 0 and has_arc(path[-1], token):
                path.append(token)
                position, end = end, None
                continue
            end -= 1
            while end == position:
                position, end = position - len(self.labels[path.pop()]), position - 1
        return path[1:]


def compile_merges(
    labels: list[bytes],
    merges: Sequence[tuple[int, int, int]],
    special_tokens: dict[str, int],
) -> Automaton:
    """Build the automaton from merges (left, right, merged), given in priority order.

    Starts from a single state with a self-loop for every byte. Each merge adds a `merged` arc parallel to
    every `left right` path, and redirects the `left` arcs to a copy of their target state without `right`.
    """
    columns, widths = _order_columns(len(labels), merges)
    byte_tokens = {
        token for token, label in enumerate(labels) if len(label) == 1
    } - set(special_tokens.values())
    gaps_by_state = {token: array("i") for token in byte_tokens}
    if len(gaps_by_state) != 256:
        raise ValueError("the vocabulary needs one token for each byte")
    for (left, right, merged), width in zip(merges, widths):
        if (
            left in gaps_by_state
            and right in gaps_by_state
            and not bisect_right(gaps_by_state[left], columns[right]) & 1
        ):
            gaps_by_state[merged] = gaps_by_state[right]
            gaps_by_state[left] = _merge_interval(
                gaps_by_state[left], columns[right], columns[right] + width
            )

    gap_rows = [
        array("i"),
        *(gaps_by_state.get(token, array("i")) for token in range(len(labels))),
    ]
    # A label prefix that is not itself a label maps to -1, so the longest-match search knows to continue.
    arcs = {
        labels[token][:length]: -1
        for token in gaps_by_state
        for length in range(1, len(labels[token]))
    }
    arcs.update((labels[token], token) for token in gaps_by_state)
    row_offsets = array("i", accumulate(map(len, gap_rows), initial=0))
    return Automaton(
        labels,
        columns,
        row_offsets,
        array("i", b"".join(gap_rows)),
        arcs,
        special_tokens,
    )


def _order_columns(
    vocab_size: int, merges: Sequence[tuple[int, int, int]]
) -> tuple[array, list[int]]:
    """Return a column order in which each merge removes one contiguous interval, and each interval's width.

    A state without a `right` arc never gains an arc for a later merged token that starts with `right`.
    Each token is therefore followed by the tokens that extend it, latest merge first. When a token merges
    with itself, the interval includes the merged token, because the first two of three equal tokens merge.
    """
    subtree_sizes = [1] * vocab_size
    relative_offsets = {}
    widths = []
    for left, right, merged in reversed(merges):
        if (
            merged in relative_offsets
            or left in relative_offsets
            or right in relative_offsets
        ):
            raise ValueError("every merge must make a new token out of earlier ones")
        relative_offsets[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        widths.append(subtree_sizes[right])
    columns = array("i", [0] * vocab_size)
    next_column = 0
    for token in range(vocab_size):
        if token not in relative_offsets:
            columns[token], next_column = (
                next_column,
                next_column + subtree_sizes[token],
            )
    for left, _, merged in merges:
        columns[merged] = columns[left] + relative_offsets[merged]
    return columns, widths[::-1]


def _merge_interval(intervals: array, start: int, stop: int) -> array:
    """Merge [start, stop) into sorted, disjoint intervals stored as alternating starts and stops."""
    low = bisect_left(intervals, start)
    high = bisect_right(intervals, stop)
    return (
        intervals[:low]
        + array("i", [start][low & 1 :] + [stop][high & 1 :])
        + intervals[high:]
    )


class VectorizedAutomaton:
    """An array-backed automaton that runs `Automaton.path` on a batch of words at once.

    Labels are matched with a byte trie. Its rows are trimmed to the byte range they use and concatenated,
    so a lookup can fall into another row and is valid only if the resulting node has the expected parent.
    """

    def __init__(self, automaton: Automaton):
        self.automaton = automaton
        prefixes = [b"", *sorted(automaton.arcs, key=len)]
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = [-1]
        longest = [-1]
        shorter = [-1] * len(automaton.labels)
        for prefix in prefixes[1:]:
            parent = node_ids[prefix[:-1]]
            token = automaton.arcs[prefix]
            parents.append(parent)
            longest.append(token if token >= 0 else longest[parent])
            if token >= 0:
                shorter[token] = longest[parent]
        self.parents, self.longest, self.shorter = (
            np.array(table, np.int32) for table in (parents, longest, shorter)
        )
        self.lengths = np.array([len(label) for label in automaton.labels], np.int32)

        last_bytes = np.array([prefix[-1] for prefix in prefixes[1:]])
        min_bytes = np.full(len(node_ids), 255)
        max_bytes = np.zeros(len(node_ids), int)
        np.minimum.at(min_bytes, self.parents[1:], last_bytes)
        np.maximum.at(max_bytes, self.parents[1:], last_bytes)
        self.rows = (
            _WORD_END
            + offsets(np.maximum(max_bytes - min_bytes + 1, 0))[:-1]
            - min_bytes
        )
        self.children = np.zeros(self.rows.max() + _WORD_END + 1, np.int32)
        self.children[self.rows[self.parents[1:]] + last_bytes] = np.arange(
            1, len(node_ids)
        )

    def paths(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize `words` and return the flattened tokens and per-word offsets, including the final end offset."""
        word_lengths = pc.binary_length(words).to_numpy()
        word_offsets = offsets(word_lengths + 1)
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), pa.scalar(b"", words.type)
        )
        data = np.full(word_offsets[-1], _WORD_END, np.int16)
        data[concat_ranges(word_offsets[:-1], word_lengths)] = np.frombuffer(
            joined[0].as_py(), np.uint8
        )
        # The state at each position on a path, i.e. the token that ends there.
        states = np.full(len(data), Automaton.START, np.int32)

        special_paths = {
            text.encode(): [token] for text, token in self.automaton.special.items()
        }
        needs_fallback = (word_lengths > MAX_VECTORIZED_LENGTH) | pc.is_in(
            words, pa.array(list(special_paths), words.type)
        ).to_numpy(False)
        for word, start in zip(
            words.filter(needs_fallback).to_pylist(), word_offsets[:-1][needs_fallback]
        ):
            path = special_paths.get(word) or self.automaton.path(word)
            states[start + self.lengths[path].cumsum()] = path
        self._walk(
            data, states, word_offsets[:-1][~needs_fallback & (word_lengths > 0)]
        )
        token_ends = np.flatnonzero(states != Automaton.START)
        return states[token_ends], token_ends.searchsorted(word_offsets)

    def _walk(
        self, data: np.ndarray, states: np.ndarray, positions: np.ndarray
    ) -> None:
        tokens = self._longest_labels(data, positions)
        while len(positions):
            has_arc = self._have_arcs(states[positions], tokens)
            next_positions = (positions + self.lengths.take(tokens))[has_arc]
            states[next_positions] = tokens[has_arc]
            next_positions = next_positions[data[next_positions] != _WORD_END]

            # Where there is no arc, try a shorter label, backtracking until one is available.
            positions = positions[~has_arc]
            tokens = self.shorter.take(tokens[~has_arc])
            while len(exhausted := np.flatnonzero(tokens < 0)):
                prev_tokens = states[positions[exhausted]]
                states[positions[exhausted]] = Automaton.START
                positions[exhausted] -= self.lengths[prev_tokens]
                tokens[exhausted] = self.shorter[prev_tokens]
            positions = np.append(positions, next_positions)
            tokens = np.append(tokens, self._longest_labels(data, next_positions))

    def _longest_labels(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        deepest_nodes = np.zeros(len(positions), int)
        active = np.arange(len(positions))
        while len(active):
            nodes = deepest_nodes[active]
            children = self.children[self.rows[nodes] + data[positions]]
            matched = np.flatnonzero(self.parents.take(children) == nodes)
            active = active[matched]
            positions = positions[matched] + 1
            deepest_nodes[active] = children[matched]
        return self.longest[deepest_nodes]

    def _have_arcs(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        arc_keys = pc.dictionary_encode(
            states.astype(np.int64) << 32
            | np.asarray(self.automaton.columns).take(tokens)
        )
        return (
            self._gaps.searchsorted(arc_keys.dictionary.to_numpy(), "right") & 1 == 0
        ).take(arc_keys.indices.to_numpy())

    @cached_property
    def _gaps(self) -> np.ndarray:
        """The missing arcs of all states as one sorted array, built lazily in the task to avoid serializing it."""
        row_sizes = np.diff(self.automaton.rows)
        gaps = np.repeat((np.arange(len(row_sizes)) + Automaton.START) << 32, row_sizes)
        gaps |= np.asarray(self.automaton.gaps)
        return gaps
