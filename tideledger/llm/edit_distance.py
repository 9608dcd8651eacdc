"""Approximate substring matching: the edit distance from a pattern to the closest substring of a text."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tideledger.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

_CHUNK_SIZE = 64
_MAX_BOUNDED_TEXT_LENGTH = 4_096


def closest_substring_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``.

    Each column of the dynamic programming table is stored as bit vectors (Myers, 1999): ``vp``/``vn`` mark
    positive/negative vertical deltas, ``hp``/``hn`` horizontal deltas, and ``d0`` zero diagonal deltas.
    """
    if pattern in text:
        return 0
    byte_masks = [0] * 256
    for position, byte in enumerate(pattern):
        byte_masks[byte] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vp = full_mask
    vn = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for byte in text:
        matches = byte_masks[byte] | vn
        d0 = ((matches & vp) + vp ^ vp) | matches
        hp, hn = vn | (d0 | vp) ^ full_mask, vp & d0
        if hp & high_bit:
            distance += 1
        elif hn & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        hp <<= 1
        vp = (hn << 1 | (d0 | hp) ^ full_mask) & full_mask
        vn = hp & d0 & full_mask
    return min_distance


def distance_lower_bounds(
    patterns: Sequence[bytes], texts: Sequence[bytes]
) -> np.ndarray:
    """Return a lower bound on the substring edit distance of each pair; 0 if the text is too long to vectorize.

    Each pattern is split into chunks that fit in a machine word, and their distances to the text are summed.
    """
    texts = [text if len(text) <= _MAX_BOUNDED_TEXT_LENGTH else b"" for text in texts]
    lengths = np.array(list(map(len, patterns)))
    width = max(map(len, texts))
    padded_texts = np.frombuffer(
        b"".join(text.ljust(width, b"\0") for text in texts), np.uint8
    )
    offsets = lengths_to_offsets(-(-lengths // _CHUNK_SIZE))
    pair_ids, (chunk_ids, bits) = offsets_to_parent_indices(offsets), np.divmod(
        concat_ranges(offsets[:-1] * _CHUNK_SIZE, lengths), _CHUNK_SIZE
    )
    byte_masks = np.zeros(len(pair_ids) * 256, np.int64)
    mask_offsets = np.arange(len(pair_ids)) * 256
    np.add.at(
        byte_masks,
        chunk_ids * 256 + np.frombuffer(b"".join(patterns), np.uint8),
        1 << bits,
    )

    distance = min_distance = np.bincount(chunk_ids)
    vp = np.full(len(pair_ids), -1)
    vn = np.zeros(len(pair_ids), np.int64)
    high_bit_index = distance - 1
    for column in padded_texts.reshape(len(texts), width).T:
        matches = byte_masks[mask_offsets + column[pair_ids]] | vn
        d0 = ((matches & vp) + vp ^ vp) | matches
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance = distance + (hp >> high_bit_index & 1) - (hn >> high_bit_index & 1)
        min_distance = np.minimum(min_distance, distance)
        hp = hp << 1
        vp, vn = hn << 1 | ~(d0 | hp), hp & d0
    return np.bincount(pair_ids, min_distance, len(texts)) * np.array(
        list(map(bool, texts))
    )
