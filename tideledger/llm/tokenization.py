"""Tokenizer loading and corpus encoding with a per-word token cache."""

from __future__ import annotations

import json
import os
import re
import string
import sys
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from tideledger.llm.batches import (
    apply_batched_udf,
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    sanitized_text,
)
from tideledger.llm.text import split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
_CACHE_BYTES = 32 * 2**20
_ADDED_TOKEN_MARKER = chr(sys.maxunicode)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

_LATIN1_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
# An apostrophe may start a contraction, and an angle bracket may start a special token.
_TRAILING_PUNCTUATION = "".join(char for char in string.punctuation if char not in "'<")
_PLAIN_WORD_PATTERN = f"^[{_LATIN1_LETTERS}]+[{re.escape(_TRAILING_PUNCTUATION)}]*$"


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file as a JSON string, defaulting to the word-level tokenizer in ``$TOKENIZER_DIR``.

    The file is only read on the driver.
    """
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    for token in json.loads(tokenizer_json)["added_tokens"]:
        if any(token[option] for option in _UNSUPPORTED_TOKEN_OPTIONS):
            raise ValueError(
                f"unsupported matching options for the added token {token['content']}"
            )
    return tokenizer_json


def bytes_to_unicode() -> dict[int, str]:
    """Return the byte-level alphabet: visible Latin-1 bytes map to themselves, the rest to U+0100 and up."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {byte: chr(byte) for byte in range(256)} | {
        byte: chr(256 + n) for n, byte in enumerate(remapped_bytes)
    }


def encode_with_tokenizers(tokenizer_path: str | None = None) -> Column:
    """Encode the full ``text`` as token IDs using the ``tokenizers`` library, without adding special tokens."""
    tokenizer_json = read_tokenizer(tokenizer_path)

    def create_encoder():
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenize = tokenizer.model.tokenize
        return TextEncoder(
            tokenizer, lambda word: [token.id for token in tokenize(word)]
        )

    return apply_batched_udf(sanitized_text(), "array<int>", create_encoder)


class TextEncoder:
    """Encode texts as token IDs by pre-tokenizing them and caching ``encode_word`` for each distinct word.

    Two fast paths are enabled if probing shows that they match the tokenizer's output. If whitespace is
    only a delimiter, each distinct whitespace-separated chunk is encoded once. If Latin letters are only
    lowercased, plain words and their trailing punctuation skip the normalizer and pre-tokenizer.
    Intermediate IDs are stored as packed int32 bytes so that Arrow can concatenate them.
    """

    def __init__(
        self, tokenizer: Tokenizer, encode_word: Callable[[str], list[int]]
    ) -> None:
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._spelling = pa.array(bytes_to_unicode().values())
        added_tokens = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        marked_token_ids = {
            _ADDED_TOKEN_MARKER + content: [token_id]
            for content, token_id in added_tokens.items()
        }
        self._word_ids = _TokenCache(
            lambda word: marked_token_ids.get(word) or encode_word(word)
        )
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._by_stretch = self._drops_white_space(added_tokens)
        self._knows_plain_words = self._only_lowers_plain_words(added_tokens)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._by_stretch:
            chunks = split_words(texts)
            data, offsets = flatten_bytes(
                self._encode(chunks.distinct).take(chunks.codes)
            )
            offsets = offsets[chunks.offsets]
        else:
            data, offsets = flatten_bytes(self._encode(texts))
        return list_array(data.view(np.int32), offsets // 4)

    def _encode(self, strings: pa.Array) -> pa.Array:
        is_plain = pc.and_(
            pc.match_substring_regex(strings, _PLAIN_WORD_PATTERN),
            self._knows_plain_words,
        )
        plain_words = pc.if_else(is_plain, strings, "")
        needs_fallback = pc.invert(is_plain)
        letters = self._spelled(
            pc.utf8_lower(pc.utf8_rtrim(plain_words, _TRAILING_PUNCTUATION))
        )
        ids = self._word_ids(
            pa.concat_arrays(
                [letters, pc.utf8_ltrim(plain_words, _LATIN1_LETTERS).cast(pa.string())]
            )
        )
        plain_ids = pc.binary_join_element_wise(
            ids[: len(plain_words)], ids[len(plain_words) :], b""
        )

        parts = [
            self._parts(text)
            for text in strings.filter(needs_fallback).to_numpy(zero_copy_only=False)
        ]
        words, offsets = flatten_lists(pa.array(parts, pa.list_(pa.string())))
        fallback_ids = pc.binary_join(list_array(self._word_ids(words), offsets), b"")
        return pc.replace_with_mask(plain_ids, needs_fallback, fallback_ids)

    def _parts(self, text: str) -> list[str]:
        """Split text into words and added tokens, prefixing each added token with ``_ADDED_TOKEN_MARKER``."""
        parts = []
        for i, segment in enumerate(self._added_pattern.split(text)):
            parts += [_ADDED_TOKEN_MARKER + segment] if i % 2 else self._words(segment)
        return parts

    def _words(self, text: str) -> list[str]:
        text = self._normalizer.normalize_str(text) if self._normalizer else text
        if not text:
            return []
        return (
            [word for word, _ in self._splitter.pre_tokenize_str(text)]
            if self._splitter
            else [text]
        )

    def _spelled(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        mapped_bytes, byte_offsets = flatten_bytes(self._spelling.take(data))
        return binary_array(mapped_bytes, byte_offsets[offsets]).view(pa.string())

    def _drops_white_space(self, added_tokens: Iterable[str]) -> bool:
        probe = " One two,\t3  .\n\n! four\x0b\x0c\r"
        chunk_words = [word for chunk in probe.split() for word in self._words(chunk)]
        return self._words(probe) == chunk_words and all(
            token.split() == [token] for token in added_tokens
        )

    def _only_lowers_plain_words(self, added_tokens: Iterable[str]) -> bool:
        (letters,) = self._spelled(pa.array([_LATIN1_LETTERS.lower()])).to_pylist()
        suffixes = [*_TRAILING_PUNCTUATION, _TRAILING_PUNCTUATION]
        plain_chars = set(_LATIN1_LETTERS + _TRAILING_PUNCTUATION)
        splits_match = all(
            self._words(_LATIN1_LETTERS + suffix) == [letters, suffix]
            for suffix in suffixes
        )
        return splits_match and not any(
            plain_chars.issuperset(token) for token in added_tokens
        )


class _TokenCache:
    """Cache of each word's token IDs as packed int32 bytes, cleared when it exceeds ``_CACHE_BYTES``."""

    def __init__(self, encode_word: Callable[[str], list[int]]) -> None:
        self._encode_word = encode_word
        self._words = pa.array([""])
        self._ids = pa.array([b""])

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._words, self._ids = self._words[:1], self._ids[:1]
        requested = words.dictionary_encode()
        # Find each requested word's cache index, building the hash table on the smaller (requested) side.
        cache_indices = np.full(len(requested.dictionary) + 1, -1)
        cache_indices[pc.index_in(self._words, requested.dictionary).fill_null(-1)] = (
            np.arange(len(self._words))
        )
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = requested.dictionary.take(cache_misses)
        ids = [
            array("i", self._encode_word(word)).tobytes()
            for word in new_words.to_numpy(zero_copy_only=False)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, pa.array(ids, pa.binary())])
        return self._ids.take(cache_indices[requested.indices])
