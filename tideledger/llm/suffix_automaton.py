"""Suffix automaton construction and vectorized cross-parsing against a reference text.

The suffix automaton of a reference text (Blumer et al., 1985) has a path for exactly its substrings, using
at most 2n states and 3n edges. Cross-parsing (Ziv and Merhav, 1993) greedily splits another text into the
longest such substrings. Fewer phrases mean that the reference predicts the text better.
"""

from __future__ import annotations

import numpy as np


def build_edges(reference: bytes) -> np.ndarray:
    """Build the suffix automaton as int32 rows of (state, byte, next state). State 0 is the initial state."""
    edges, lengths, links, last = [{}], [0], [-1], 0

    def add_state(outgoing: dict[int, int], length: int, link: int) -> int:
        edges.append(outgoing)
        lengths.append(length)
        links.append(link)
        return len(edges) - 1

    for byte in reference:
        state, last = last, add_state({}, lengths[last] + 1, 0)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = links[state]
        if state < 0:
            continue
        target = edges[state][byte]
        if lengths[target] == lengths[state] + 1:
            links[last] = target
            continue
        clone = add_state(dict(edges[target]), lengths[state] + 1, links[target])
        links[target] = links[last] = clone
        while state >= 0 and edges[state][byte] == target:
            edges[state][byte] = clone
            state = links[state]

    rows = [
        (state, byte, target)
        for state, outgoing in enumerate(edges)
        for byte, target in outgoing.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


def count_phrases(edges: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Count the phrases in each passage. ``passages`` has one zero-padded column of bytes per passage.

    A byte that doesn't occur in the reference text counts as its own phrase.
    """
    byte_to_column, transitions, width = _parsing_table(edges)
    state = np.full(passages.shape[1], len(transitions) - width, np.intp)
    phrase_counts = np.zeros(passages.shape[1], np.int32)
    for symbols in passages:
        transition = transitions.take(state + byte_to_column.take(symbols))
        phrase_counts += transition & 1
        state = transition >> 1
    return phrase_counts


def _parsing_table(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the byte-to-column mapping, a flattened transition table with one row per state, and the row width.

    Each entry is the next row's offset shifted left by one, with the low bit set if the byte starts a new phrase.
    Column 0 is for padding and column 1 for unknown bytes. The last row is a state where no phrase can be extended.
    """
    states, symbols, targets = edges.T
    alphabet = np.flatnonzero(np.bincount(symbols, minlength=256))
    width = len(alphabet) + 2
    reset_state = targets.max(initial=0) + 1
    byte_to_column = np.ones(256, np.intp)
    byte_to_column[alphabet] = np.arange(2, width)

    is_root_edge = states == 0
    fallback_row = np.full(width, 2 * reset_state * width + 1, np.int32)
    fallback_row[byte_to_column[symbols[is_root_edge]]] = (
        2 * targets[is_root_edge] * width + 1
    )
    fallback_row[0] -= 1
    transitions = np.tile(fallback_row, reset_state + 1)
    transitions[states * width + byte_to_column[symbols]] = 2 * targets * width
    byte_to_column[0] = 0
    return byte_to_column, transitions, width
