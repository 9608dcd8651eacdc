"""Order MinHash (Marçais et al., 2019): locality-sensitive hashing for edit distance.

Each token k-mer is tagged with its occurrence number, so repeats count. For each signature slot, the
k-mers with the smallest hashes are selected, sorted by their position in the text, and hashed as a
tuple. Two texts match in a slot if they contain those k-mers in the same order. Plain MinHash, by
contrast, doesn't detect moved or repeated paragraphs.

Each hash function fills several slots, one per bin of the hash range, so k-mers are sorted once per
permutation rather than once per slot. Everything runs row-wise with built-in functions and needs no shuffle.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tideledger.llm.arrays import count_below, let

# Thai, Lao, kana and Han are written without spaces, so each of their characters is a token.
_UNSPACED_SCRIPTS = r"\u0E00-\u0EFF\u3040-\u9FFF"
WORDS = rf"[^\s{_UNSPACED_SCRIPTS}]+|[{_UNSPACED_SCRIPTS}]"
CHARACTERS = r"(?s)."

# Each k-mer is packed into a long: its hash in the high bits and its text position in the low bits.
_POSITION_BITS = 31
_EMPTY_SLOT = "--------"


@dataclass(frozen=True)
class OrderMinHash:
    """Builds signatures of ``permutations * bins`` slots, each hashing ``tuple_size`` k-mers of ``k`` tokens."""

    k: int = 2
    tuple_size: int = 2
    permutations: int = 4
    bins: int = 16
    token_pattern: str = WORDS

    def with_signature(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "signature"
    ) -> DataFrame:
        """Add or replace ``output_col`` with the signature (one int per slot) of the full text in ``text_col``.

        A slot whose bin has no k-mers is null, as are all slots of a null, empty or blank text. A text with
        fewer than ``k`` tokens yields one k-mer. Signatures are deterministic across rows and sessions.
        """
        temp_cols = [f"step_{uuid.uuid4().hex}" for _ in range(3 + self.permutations)]
        tokens, kmers, numbered, *permutations = map(col, temp_cols)
        tokenized = regexp_extract_all(
            coalesce(text_col, lit("")), lit(self.token_pattern), 0
        )
        slots = [let(permutation, self._slots) for permutation in permutations]
        return (
            docs.withColumn(temp_cols[0], tokenized)
            .withColumn(temp_cols[1], sort_array(self._kmers(tokens)))
            .withColumn(temp_cols[2], _number_occurrences(kmers))
            .withColumns(
                {
                    name: _permute(numbered, seed)
                    for seed, name in enumerate(temp_cols[3:])
                }
            )
            # The generator blocks predicate pushdown, which would re-evaluate every step for each element.
            .withColumn(output_col, explode(array(concat(*slots))))
            .drop(*temp_cols)
        )

    def _kmers(self, tokens: Column) -> Column:
        def build_kmer(first_token: Column, position: Column) -> Column:
            next_tokens = [
                get(tokens, position + offset) for offset in range(1, self.k)
            ]
            return _pack_kmer(xxhash64(first_token, *next_tokens), position)

        return transform(
            F.slice(tokens, 1, greatest(size(tokens) - self.k + 1, lit(1))), build_kmer
        )

    def _slots(self, sorted_kmers: Column) -> Column:
        """Compute one signature slot for each equal-width bin of the hash range."""
        bounds = [
            (2**64 * n // self.bins >> _POSITION_BITS << _POSITION_BITS) - 2**63
            for n in range(self.bins)
        ]
        bin_starts = lit(bounds)
        bin_ends = lit([bound - 1 for bound in (*bounds[1:], 2**63)])

        def compute_slot(bin_start: Column, index: Column) -> Column:
            def take_from(start: Column) -> Column:
                return array(
                    *[
                        get(sorted_kmers, start + offset)
                        for offset in range(self.tuple_size)
                    ]
                )

            min_kmers = F.filter(
                let(count_below(sorted_kmers, bin_start), take_from),
                lambda kmer: kmer <= bin_ends[index],
            )
            return let(min_kmers, _hash_in_text_order)

        return transform(bin_starts, compute_slot)


def signature_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching slots among those non-null in either signature, or 1 for two empty texts."""
    num_matching = size(
        F.filter(zip_with(a, b, lambda x, y: x == y), lambda is_match: is_match)
    )
    num_non_null = size(array_compact(zip_with(a, b, lambda x, y: coalesce(x, y))))
    return coalesce(try_divide(num_matching, num_non_null), lit(1.0))


def signature_to_hex(signature: Column) -> Column:
    """Format a signature as eight hex digits per slot, with dashes for null slots."""
    digits = transform(
        signature, lambda slot: lpad(F.hex(slot.bitwiseAND(2**32 - 1)), 8, "0")
    )
    return lower(array_join(digits, "", _EMPTY_SLOT))


def _pack_kmer(hash_value: Column, position: Column) -> Column:
    return shiftleft(hash_value, _POSITION_BITS).bitwiseOR(position)


def _kmer_hash(kmer: Column) -> Column:
    return shiftrightunsigned(kmer, _POSITION_BITS)


def _kmer_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(2**_POSITION_BITS - 1)


def _number_occurrences(kmers: Column) -> Column:
    """Rehash each repeat of a k-mer with its occurrence number. ``kmers`` must be sorted so repeats are adjacent."""

    def rehash_if_repeat(kmer: Column, index: Column) -> Column:
        occurrence = index - count_below(kmers, kmer - _kmer_position(kmer))
        is_repeat = _kmer_hash(get(kmers, index - 1)) == _kmer_hash(kmer)
        return when(
            is_repeat,
            _pack_kmer(xxhash64(_kmer_hash(kmer), occurrence), _kmer_position(kmer)),
        ).otherwise(kmer)

    return transform(kmers, rehash_if_repeat)


def _permute(kmers: Column, seed: int) -> Column:
    def rehash(kmer: Column) -> Column:
        return _pack_kmer(
            xxhash64(_kmer_hash(kmer).bitwiseOR(seed << 40)), _kmer_position(kmer)
        )

    return sort_array(transform(kmers, rehash))


def _hash_in_text_order(kmers: Column) -> Column:
    by_position = sort_array(
        transform(kmers, lambda kmer: array(_kmer_position(kmer), _kmer_hash(kmer)))
    )
    return when(size(kmers) > 0, F.hash(transform(by_position, lambda pair: pair[1])))
