"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and longest common prefix (LCP) arrays.

Each suffix is S-type (smaller than its successor) or L-type (larger). The leftmost S-type (LMS) suffixes are
sorted by ranking their substrings and recursing; two scans then induce the order of the rest. Each scan step
processes a batch of entries up to the first unfilled slot, so the work can be vectorized with NumPy.
"""

from __future__ import annotations

import numpy as np

from tideledger.llm.batches import lengths_to_offsets, concat_ranges, run_starts
from tideledger.llm.text import eight_byte_words

_PENDING = -1
_LOOK_AHEAD = 1024


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a non-negative integer array, in lexicographic order."""
    return _sort_suffixes(np.append(symbols.astype(np.int32) + 1, np.int32(0)))[1:]


def permuted_lcp(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, for each byte position, the LCP length of its suffix and the preceding suffix in sorted order.

    If both suffixes are preceded by the same byte, the LCP is one less than at the previous position. Only the
    remaining (irreducible) pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009), eight bytes at a time.
    """
    size = len(data)
    predecessor = np.full(size, size, np.int32)
    predecessor[order[1:]] = order[:-1]
    prev_byte = np.concatenate([[-1], data[:-1], [-2]], dtype=np.int16)
    active = np.flatnonzero(prev_byte[:size] != prev_byte[predecessor])

    words = eight_byte_words(data)
    match_end = np.zeros(size, np.int32)
    left, right = active, predecessor[active]
    while len(active):
        difference = words[left] ^ words[right]
        equal_bytes = np.bitwise_count(~difference & (difference - np.uint64(1))) // 8
        step = np.minimum(equal_bytes, size - np.maximum(left, right))
        match_end[active] = left + step
        still_matching = np.flatnonzero(step == 8)
        active = active[still_matching]
        left = left[still_matching] + 8
        right = right[still_matching] + 8
    return np.maximum.accumulate(match_end) - np.arange(size, dtype=np.int32)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    runs = run_starts(text)
    is_s_type = np.append(
        np.repeat(text[runs[:-1]] < text[runs[1:]], np.diff(runs)), True
    )
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    initial_order = _induce(
        text, is_s_type, lms_positions[_stable_sort(text[lms_positions])[1]]
    )
    sorted_lms = initial_order[is_lms[initial_order]]
    ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[_sort_suffixes(ranks)]
    return _induce(text, is_s_type, sorted_lms)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the rank of each LMS substring (one LMS position through the next), in text order."""
    by_position = np.ones(len(text), np.int32)
    by_position[lms_positions[:-1]] = np.diff(lms_positions) + 1
    lengths = by_position[sorted_lms]
    differs = lengths[1:] != lengths[:-1]
    ties = np.flatnonzero(~differs)
    positions = concat_ranges(sorted_lms[ties], lengths[ties])
    mismatches = (
        text[positions]
        != text[
            positions
            + np.repeat(sorted_lms[ties + 1] - sorted_lms[ties], lengths[ties])
        ]
    )
    differs[
        ties[
            lengths_to_offsets(lengths[ties]).searchsorted(
                np.flatnonzero(mismatches), "right"
            )
            - 1
        ]
    ] = True
    by_position[sorted_lms] = lengths_to_offsets(differs)
    return by_position[lms_positions]


def _induce(
    text: np.ndarray, is_s_type: np.ndarray, lms_suffixes: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from ``lms_suffixes``. Partially sorted input gives a partial sort."""
    counts = np.bincount(2 * text + is_s_type, minlength=2 * text.max() + 2)
    bucket_offsets = lengths_to_offsets(counts)
    is_s_slot = np.repeat(np.arange(len(counts)) % 2 == 1, counts)

    # Fill the slots that the first scan must skip with suffix 0, which induces nothing.
    order = is_s_slot.astype(np.int32) + _PENDING
    _append_to_buckets(
        order, bucket_offsets[1::2].copy(), text[lms_suffixes], lms_suffixes
    )
    _scan(order, bucket_offsets[:-1:2].copy(), text, ~is_s_type)
    is_s_slot[0] = False
    order[is_s_slot] = _PENDING
    _scan(order[::-1], len(text) - bucket_offsets[2::2], text, is_s_type)
    return order


def _scan(
    order: np.ndarray, heads: np.ndarray, text: np.ndarray, type_mask: np.ndarray
) -> None:
    """Scan ``order`` and, for each suffix ``i``, append suffix ``i - 1`` to its bucket if ``type_mask`` selects it."""
    prev_symbol = np.roll(text * type_mask, 1)
    position, look_ahead = 0, _LOOK_AHEAD
    while position < len(order):
        batch = order[position : position + look_ahead]
        min_index = batch.argmin()
        if batch[min_index] == _PENDING:
            batch = batch[:min_index]
        position = position + len(batch)
        look_ahead = 2 * len(batch) + _LOOK_AHEAD
        symbols = prev_symbol.take(batch)
        inducing = (symbols > 0).nonzero()[0]
        symbols, sort_indices = _stable_sort(symbols[inducing])
        _append_to_buckets(order, heads, symbols, batch[inducing[sort_indices]] - 1)


def _append_to_buckets(
    order: np.ndarray, heads: np.ndarray, symbols: np.ndarray, suffixes: np.ndarray
) -> None:
    """Write suffixes, presorted by first symbol, to the next free slots of their buckets and advance ``heads``."""
    indices = np.arange(len(symbols))
    group_starts = indices.copy()
    group_starts[1:] *= symbols[1:] != symbols[:-1]
    slots = heads[symbols] + indices - np.maximum.accumulate(group_starts)
    order[slots] = suffixes
    np.add.at(heads, symbols, 1)


def _stable_sort(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted symbols and their original indices."""
    keys = symbols.astype(np.int64) << 32 | np.arange(len(symbols))
    keys.sort()
    return keys >> 32, keys & 0xFFFFFFFF
