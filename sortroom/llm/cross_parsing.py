"""Cross-parsing of texts into the longest phrases found in a sample (Ziv and Merhav, 1993)."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sortroom.llm import batches

# Parsing is vectorised across lanes. Long texts span several and are corrected at lane boundaries.
LANE_BYTES = 4096

_ASCII_NON_LETTERS = bytes([*range(0x61), *range(0x7B, 0x80)])
_SPACE = ord(" ")
_NORMALISATION_TABLE = np.where(
    batches.build_word_byte_mask(_ASCII_NON_LETTERS), np.arange(256), _SPACE
).astype("u1")


def normalise(texts: pa.Array) -> pa.Array:
    """Convert to lowercase UTF-8 and collapse the ASCII non-letters after each word to a space."""
    data, offsets = batches.to_byte_buffers(pc.utf8_lower(texts))
    data = _NORMALISATION_TABLE[data]
    follows_non_space = np.append(False, data != _SPACE)
    follows_non_space[offsets] = False
    extra_spaces = np.flatnonzero((data == _SPACE) & ~follows_non_space[:-1])
    offsets = offsets - np.searchsorted(extra_spaces, offsets)
    return batches.from_byte_buffers(np.delete(data, extra_spaces), offsets)


def suffix_automaton(sample: bytes) -> np.ndarray:
    """Build the sample's suffix automaton as rows of (state, byte, next state).

    It accepts all substrings, starts in state 0 and has fewer than three edges per sample byte.
    """
    edges = [{}]
    max_lengths = [0]
    suffix_links = [-1]
    last = 0

    def add_state(outgoing: dict[int, int], length: int, link: int) -> int:
        edges.append(outgoing)
        max_lengths.append(length)
        suffix_links.append(link)
        return len(edges) - 1

    for byte in sample:
        state, last = last, add_state({}, max_lengths[last] + 1, 0)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = add_state(
                dict(edges[target]), max_lengths[state] + 1, suffix_links[target]
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state].get(byte) == target:
                edges[state][byte] = clone
                state = suffix_links[state]
    rows = [
        (state, *edge)
        for state, outgoing in enumerate(edges)
        for edge in outgoing.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


def count_phrases(
    texts: pa.Array, automata: Iterable[np.ndarray], lane_bytes: int = LANE_BYTES
) -> np.ndarray:
    """Count the phrases in the greedy longest-match parse for each automaton and text.

    A byte missing from the sample counts as its own phrase. `lane_bytes` only affects performance.
    """
    data, offsets = batches.to_byte_buffers(texts)
    n_lanes = -(-np.diff(offsets) // lane_bytes)
    text_idx = batches.lengths_to_run_ids(n_lanes)
    lane_idx = batches.concat_ranges(0, n_lanes)
    starts = offsets[text_idx] + lane_idx * lane_bytes
    ends = np.minimum(starts + lane_bytes, offsets[text_idx + 1])

    # Sort lanes by descending length so that the active lanes form a prefix at every step.
    order = np.argsort(starts - ends)
    sorted_starts = starts[order]
    lengths = (ends - starts)[order]
    n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    steps = [data[sorted_starts[:count] + step] for step, count in enumerate(n_active)]

    counts = []
    for parser in map(_Parser, automata):
        n_phrases, last_state = np.empty((2, len(order)), np.int64)
        n_phrases[order], last_state[order] = parser.parse_afresh(steps, len(order))
        for lane in np.flatnonzero(lane_idx):
            lane_data = data[starts[lane] : ends[lane]]
            count_delta, last_state[lane] = parser.resume(
                lane_data, *last_state[lane - 1 : lane + 1]
            )
            n_phrases[lane] += count_delta
        counts.append(np.bincount(text_idx, n_phrases, len(texts)))
    return np.array(counts, np.int64).reshape(-1, len(texts))


class _Parser:
    """Greedy parser for one automaton. States are row offsets in the flattened transition table."""

    def __init__(self, automaton: np.ndarray):
        self._symbol_of, table = _build_transition_table(automaton)
        n_symbols = table.shape[1]
        self._next = table.ravel()
        self._next *= n_symbols
        self._opens_below = n_symbols * n_symbols

    def parse_afresh(
        self, steps: list[np.ndarray], n_lanes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Parse each lane as a standalone text and return the phrase counts and final states."""
        n_phrases, states = np.zeros((2, n_lanes), np.int32)
        for step_bytes in steps:
            active = slice(len(step_bytes))
            states[active] = next_states = self._next.take(
                states[active] + self._symbol_of.take(step_bytes)
            )
            n_phrases[active] += next_states < self._opens_below
        return n_phrases, states

    def resume(
        self, lane_data: np.ndarray, start_state: int, standalone_end_state: int
    ) -> tuple[int, int]:
        """Reparse a lane from `start_state` and return its phrase count delta and final state.

        The resumed and standalone parses run until they converge, which takes a few words in prose.
        """
        byte_to_symbol = memoryview(self._symbol_of)
        transitions = memoryview(self._next)
        state = int(start_state)
        standalone_state = 0
        count_delta = 0
        for byte in memoryview(lane_data):
            state = transitions[state + byte_to_symbol[byte]]
            standalone_state = transitions[standalone_state + byte_to_symbol[byte]]
            if state == standalone_state:
                return count_delta, standalone_end_state
            count_delta += (state < self._opens_below) - (
                standalone_state < self._opens_below
            )
        return count_delta, state


def _build_transition_table(automaton: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the byte-to-symbol map and a dense transition table where a mismatch starts a phrase.

    Symbol 0 represents any byte missing from the sample. The automaton's states are preceded by
    one extra state per symbol, meaning "a new phrase has just started with this symbol".
    """
    state, byte, target = automaton.T
    in_sample = np.bincount(byte, minlength=256) > 0
    byte_to_symbol = (np.cumsum(in_sample) * in_sample).astype(np.int32)
    n_symbols = int(in_sample.sum()) + 1
    n_states = n_symbols + target.max(initial=0) + 1
    table = np.tile(np.arange(n_symbols, dtype=np.int32), (n_states, 1))
    table[n_symbols + state, byte_to_symbol[byte]] = n_symbols + target
    table[:n_symbols] = table[table[n_symbols]]
    return byte_to_symbol, table
