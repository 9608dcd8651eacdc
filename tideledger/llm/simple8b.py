"""Simple-8b encoding of unsigned 32-bit ids (Anh and Moffat, "Index compression using 64-bit words").

A 64-bit word holds a 4-bit selector and 60 bits of equal-width slots. Ids are encoded in independent
blocks, so packing is vectorized across blocks and each can be decoded separately. A large outlier would
widen every slot in its word, so it is replaced by an escape code and stored in an exception list.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tideledger.llm.batches import lengths_to_offsets

BLOCK_IDS = 1024

# Slots per word and slot width in bits, indexed by selector. The first two selectors encode runs of zeros.
SLOTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
_SELECTOR_SHIFT = np.uint64(60)


class PackedIds(NamedTuple):
    """Encoded ids. Each offset array holds the start of every block, followed by the end of the last."""

    escape: int
    words: np.ndarray
    word_offsets: np.ndarray
    exceptions: np.ndarray
    exception_offsets: np.ndarray


def pack(ids: np.ndarray) -> PackedIds:
    """Encode a uint32 array."""
    bit_lengths = np.frexp(ids)[1].astype(np.uint8)
    escape_bits = _cheapest_escape_width(bit_lengths)
    escape = 2**escape_bits - 1
    escaped = np.flatnonzero(ids >= escape)
    values = np.minimum(ids, np.uint32(escape))

    best_selectors = _densest_selectors(np.minimum(bit_lengths, np.uint8(escape_bits)))
    starts = _word_starts(best_selectors)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        id_offsets = starts[word_indices]
        payload = words[word_indices]
        for slot in range(SLOTS[selector]):
            payload |= values[id_offsets + slot].astype(np.uint64) << np.uint64(
                slot * WIDTHS[selector]
            )
        words[word_indices] = payload

    boundaries = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    return PackedIds(
        escape,
        words,
        starts.searchsorted(boundaries),
        ids[escaped],
        escaped.searchsorted(boundaries),
    )


def unpack(packed: PackedIds, start: int, end: int) -> np.ndarray:
    """Return the ids at positions ``[start, end)``, decoding only the blocks that contain them."""
    first_block = start // BLOCK_IDS
    end_block = -(-end // BLOCK_IDS)
    words = packed.words[
        packed.word_offsets[first_block] : packed.word_offsets[end_block]
    ]
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    starts = lengths_to_offsets(np.array(SLOTS)[selectors])
    ids = np.empty(starts[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        width = WIDTHS[selector]
        id_offsets = starts[word_indices]
        payload = words[word_indices]
        for slot in range(SLOTS[selector]):
            ids[id_offsets + slot] = (payload >> np.uint64(slot * width)) & np.uint64(
                2**width - 1
            )
    exception_slice = slice(
        packed.exception_offsets[first_block], packed.exception_offsets[end_block]
    )
    ids[ids == packed.escape] = packed.exceptions[exception_slice]
    return ids[start - first_block * BLOCK_IDS : end - first_block * BLOCK_IDS]


def _cheapest_escape_width(bit_lengths: np.ndarray) -> int:
    """Return the slot width that minimizes the estimated total size of the words and 32-bit exceptions."""
    histogram = np.bincount(bit_lengths, minlength=33)
    costs = {
        width: 64 / slots * len(bit_lengths) + 32 * histogram[width + 1 :].sum()
        for slots, width in zip(SLOTS, WIDTHS, strict=True)
        if 8 <= width <= 32
    }
    return min(costs, key=costs.get)


def _densest_selectors(bit_lengths: np.ndarray) -> np.ndarray:
    """For each position, return the selector with the most slots that can be filled from there within the block."""
    sentinel = max(WIDTHS) + 1
    blocks = np.pad(
        bit_lengths, (0, -len(bit_lengths) % BLOCK_IDS), constant_values=sentinel
    ).reshape(-1, BLOCK_IDS)
    lookahead = np.pad(blocks, ((0, 0), (0, max(SLOTS))), constant_values=sentinel)
    selectors = np.full(blocks.shape, len(SLOTS), np.uint8)
    max_bits = np.zeros_like(blocks)
    n_scanned = 0
    for slots, width in zip(SLOTS[::-1], WIDTHS[::-1], strict=True):
        for slot in range(n_scanned, slots):
            np.maximum(max_bits, lookahead[:, slot : slot + BLOCK_IDS], out=max_bits)
        fits, n_scanned = max_bits <= width, slots
        if not fits.any():
            break
        selectors -= fits
    return selectors.ravel()[: len(bit_lengths)]


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the positions where greedy packing starts a new word, vectorized across blocks."""
    is_start = np.zeros(len(selectors), bool)
    slots = np.array(SLOTS)
    cursors = np.arange(0, len(selectors), BLOCK_IDS)
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + slots[selectors[cursors]]
        cursors = cursors[(cursors % BLOCK_IDS != 0) & (cursors < len(selectors))]
    return np.flatnonzero(is_start)
