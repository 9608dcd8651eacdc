"""Batch text tokenization, normalization and hashing."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tideledger.llm.batches import flatten_bytes, flatten_lists

SPACE = ord(" ")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text on ASCII whitespace, dropping empty tokens."""
    tokens, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    is_empty = pc.binary_length(tokens).to_numpy() == 0
    encoded = (
        tokens.filter(~is_empty) if is_empty.any() else tokens
    ).dictionary_encode()
    offsets = offsets - np.searchsorted(np.flatnonzero(is_empty), offsets)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def fold(texts: pa.Array, keep_digits: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Case-fold the texts and strip punctuation, returning UTF-8 bytes and offsets.

    Keeps runs of letters, marks and (if ``keep_digits``) digits, each followed by a single space.
    """
    word_chars = r"\p{L}\p{M}\p{N}" if keep_digits else r"\p{L}\p{M}"
    lowered = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(lowered, rf"[^\x00-\x7f{word_chars}]", " ")
    )
    data = np.insert(data, offsets[1:], SPACE)
    offsets = offsets + np.arange(len(offsets))

    in_word = (data >= 0x80) | (data - np.uint8(ord("a")) < 26)
    if keep_digits:
        in_word |= data - np.uint8(ord("0")) < 10
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    normalized = np.maximum(data * in_word, SPACE)[keep_mask]
    return normalized, offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def eight_byte_words(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, including ``len(data)``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
