"""Byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

Each word is first split into characters. A segment tree stores the merge rank of every adjacent pair, so
its root is always the leftmost pair with the lowest rank. Merging that pair updates three leaves, each in
logarithmic time, so a word of n characters takes O(n log n) regardless of its length.

Neither encoding nor decoding requires a shuffle. Each task encodes each distinct word only once.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tideledger.llm.batches import (
    apply_batched_udf,
    flatten_lists,
    list_array,
    struct_array,
    sanitized_text,
    with_struct_fields,
)
from tideledger.llm.tokenization import TextEncoder, bytes_to_unicode, read_tokenizer

_POSITION_BITS = 32
_NO_MERGE = 1 << 62
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize ``text`` into ``token_ids`` without truncation, matching the ``tokenizers`` library.

    No special tokens are added, but those present in the text are encoded. Null or empty text produces
    an empty array. Rows are encoded independently, so duplicates are preserved. Other columns may have
    any type, and an existing ``token_ids`` column is overwritten.
    """
    tokenizer_json = _validate_tokenizer(read_tokenizer(tokenizer_path))
    return docs.withColumn(
        "token_ids",
        apply_batched_udf(
            sanitized_text(), "array<int>", lambda: _build_encoder(tokenizer_json)
        ),
    )


def decode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode ``token_ids``, including special tokens, adding or overwriting the ``decoded`` column.

    Null and unknown IDs are skipped. A null or empty array produces an empty string.
    """
    tokenizer_json = _validate_tokenizer(read_tokenizer(tokenizer_path))
    return docs.withColumn(
        "decoded",
        apply_batched_udf(col("token_ids"), "string", lambda: Decoder(tokenizer_json)),
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Compute ``decode(encode(docs))`` using one Python worker per task instead of two."""
    tokenizer_json = _validate_tokenizer(read_tokenizer(tokenizer_path))

    def init_task():
        encoder = _build_encoder(tokenizer_json)
        decoder = Decoder(tokenizer_json)

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return struct_array(token_ids=ids, decoded=decoder(ids))

        return round_trip

    return with_struct_fields(
        docs,
        apply_batched_udf(
            sanitized_text(), "struct<token_ids array<int>, decoded string>", init_task
        ),
    )


def merge_symbols(
    symbols: list[int], merges: Mapping[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Merge adjacent symbols until no merge applies. ``merges`` maps each pair to ``(rank, merged_id)``."""
    num_symbols = len(symbols)
    if num_symbols < 2:
        return symbols
    symbols = [*symbols, None]
    next_index = list(range(1, num_symbols + 2))
    prev_index = list(range(-1, num_symbols))

    # Leaf num_symbols + i packs (rank, i) for the pair starting at i. Each parent is the minimum of its children.
    tree = [_NO_MERGE] * (2 * num_symbols)
    for position, pair in enumerate(pairwise(symbols)):
        if merge := merges.get(pair):
            tree[num_symbols + position] = merge[0] << _POSITION_BITS | position
    for node in range(num_symbols - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update_tree(position: int, merge: tuple[int, int] | None) -> None:
        node = num_symbols + position
        min_key = merge[0] << _POSITION_BITS | position if merge else _NO_MERGE
        while node and tree[node] != min_key:
            tree[node] = min_key
            if tree[node ^ 1] < min_key:
                min_key = tree[node ^ 1]
            node >>= 1

    while tree[1] != _NO_MERGE:
        left = tree[1] % (1 << _POSITION_BITS)
        right = next_index[left]
        predecessor = prev_index[left]
        successor = next_index[right]
        merged_id = merges[symbols[left], symbols[right]][1]
        symbols[left], symbols[right] = merged_id, None
        next_index[left], prev_index[successor] = successor, left
        update_tree(right, None)
        update_tree(left, merges.get((merged_id, symbols[successor])))
        if predecessor >= 0:
            update_tree(predecessor, merges.get((symbols[predecessor], merged_id)))
    return [symbol for symbol in symbols if symbol is not None]


class WordMerger:
    """Encode a single word as token IDs. Out-of-vocabulary characters are dropped."""

    def __init__(self, tokenizer_json: str) -> None:
        model = json.loads(tokenizer_json)["model"]
        self._ids = vocab = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }

    def __call__(self, word: str) -> list[int]:
        characters = [*word[:-1], word[-1:] + self._word_end]
        return merge_symbols(
            [self._ids[char] for char in characters if char in self._ids], self._merges
        )


class Decoder:
    """Decode token IDs to text. Byte-level tokens are concatenated; otherwise tokens are joined with spaces."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self._byte_level = config["decoder"] is not None
        char_to_byte = {char: byte for byte, char in bytes_to_unicode().items()}
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if self._byte_level
                else token.encode()
            )
            for token, token_id in config["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._tokens = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        null_indices = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
        token_lists = list_array(
            tokens.drop_null(), offsets - np.searchsorted(null_indices, offsets)
        )
        if not self._byte_level:
            return pc.binary_join(token_lists, b" ").cast(pa.string())
        joined_bytes = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array(
            [data.decode(errors="replace") for data in joined_bytes], pa.string()
        )


def _build_encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(Tokenizer.from_str(tokenizer_json), WordMerger(tokenizer_json))


def _validate_tokenizer(tokenizer_json: str) -> str:
    """Fail fast on the driver if the settings would make results differ from the ``tokenizers`` library."""
    config = json.loads(tokenizer_json)
    unsupported = [
        option for option in _UNSUPPORTED_OPTIONS if config["model"].get(option)
    ]
    if config["model"]["type"] != "BPE":
        unsupported.append("model")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append("decoder")
    if unsupported:
        raise ValueError(f"unsupported tokenizer settings: {', '.join(unsupported)}")
    return tokenizer_json
