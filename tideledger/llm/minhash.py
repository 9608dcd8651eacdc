"""Word shingle sets and their MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from tideledger.llm.batches import (
    apply_batched_udf,
    list_array,
    lengths_to_offsets,
    run_starts,
    struct_array,
    sanitized_text,
)
from tideledger.llm.text import hash_strings, mix64, split_words

SYMBOL_BYTES = 2
_SHINGLE_BATCH_SIZE = 1024


def shingle_set(shingle_words: int) -> Column:
    """Return the sorted 64-bit hashes of the distinct ``shingle_words``-word shingles in ``text``.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer words yields one
    shingle, and a text with no words yields none.
    """

    def shingle_batch(texts: pa.Array) -> pa.Array:
        sets = list(_shingle_sets(texts, shingle_words))
        return list_array(
            np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
        )

    return apply_batched_udf(sanitized_text(), "array<long>", lambda: shingle_batch)


def sketch(shingle_words: int, num_hashes: int) -> Column:
    """Return the shingle set's size ``n_shingles``, 128-bit ``digest`` and ``signature`` (16 bits per hash)."""
    multipliers, offsets = (
        np.random.default_rng(0).integers(2**32, size=(2, num_hashes), dtype=np.uint32)
        | 1
    )

    def compute_signature(shingles: np.ndarray) -> bytes:
        hashes32 = shingles.astype(np.uint32)[:, None]
        min_hashes = np.full(num_hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
            permuted = hashes32[start : start + _SHINGLE_BATCH_SIZE] * multipliers
            permuted += offsets
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes.astype("<u2").tobytes()

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = list(_shingle_sets(texts, shingle_words))
        return struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            signature=pa.array(map(compute_signature, sets), pa.binary()),
        )

    return apply_batched_udf(
        sanitized_text(),
        "struct<n_shingles long, digest binary, signature binary>",
        lambda: sketch_batch,
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    # ngram_hashes[n][i] is the hash of the (n + 1)-gram starting at word i.
    ngram_hashes = [hash_strings(words.distinct)[words.codes]]
    for length in range(1, shingle_words):
        ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + ngram_hashes[0][length:])
    for start, end in pairwise(words.offsets.tolist()):
        length = min(max(end - start, 1), shingle_words)
        shingles = np.sort(
            ngram_hashes[length - 1][start : end - length + 1].view(np.int64)
        )
        yield shingles[run_starts(shingles)]
