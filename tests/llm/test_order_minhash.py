"""Test Order MinHash against a Python reference and check its sensitivity to edits."""

import random
import struct
from collections import Counter

import xxhash
from pyspark.sql.functions import col, size

from tests.llm.support import documents, random_text, with_edge_case_rows
from tests.support import create_df, get_physical_plan
from tideledger.llm.order_minhash import (
    CHARACTERS,
    OrderMinHash,
    signature_to_hex,
    signature_similarity,
)


def reference_hash(*values):
    """Return the low 33 bits of Spark's xxhash64 over the encoded values."""
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(value, seed)
    return seed % 2**33


def selected_tuples(text, sketch):
    """Return the ranks of the occurrence-numbered k-mers that each signature slot should select, in text order."""
    tokens = (text or "").encode().split()
    occurrences = Counter()
    kmers = []
    slots = []
    for start in range(max(len(tokens) - sketch.k + 1, bool(tokens))):
        kmer = reference_hash(*tokens[start : start + sketch.k])
        kmers.append(
            reference_hash(
                struct.pack("<q", kmer), struct.pack("<i", occurrences[kmer])
            )
            if occurrences[kmer]
            else kmer
        )
        occurrences[kmer] += 1
    for seed in range(sketch.permutations):
        ranks = [
            reference_hash(struct.pack("<q", kmer | seed << 40)) ^ 2**32
            for kmer in kmers
        ]
        bins = [[] for _ in range(sketch.bins)]
        for pos in sorted(range(len(ranks)), key=ranks.__getitem__):
            bins[ranks[pos] * sketch.bins >> 33].append(pos)
        slots += [
            tuple(ranks[pos] for pos in sorted(positions[: sketch.tuple_size]))
            for positions in bins
        ]
    return slots


def compute_similarities(spark, sketch, text, other_texts):
    pairs = create_df(
        spark,
        "text string, other string",
        [(text, other_text) for other_text in other_texts],
    )
    signatures = sketch.with_signature(
        sketch.with_signature(pairs), "other", "of_other"
    )
    return [
        row[0]
        for row in signatures.select(
            signature_similarity(col("signature"), col("of_other"))
        ).collect()
    ]


def test_signature_slots_map_one_to_one_to_reference_tuples(spark):
    rng, sketch = random.Random(0), OrderMinHash()
    rows = with_edge_case_rows(
        (i, " ".join(rng.choices("abcdé", k=rng.randrange(1, 60)))) for i in range(150)
    )
    signatures = sketch.with_signature(documents(spark, rows)).filter(
        size("signature") == 64
    )
    result = signatures.select(
        "doc_id", "text", "signature", signature_to_hex(col("signature"))
    ).collect()
    assert Counter(row[:2] for row in result) == Counter(rows) and {
        len(row[3]) for row in result
    } == {512}
    pairs = {
        pair
        for row in result
        for pair in zip(selected_tuples(row.text, sketch), row.signature, strict=True)
    }
    assert (
        len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
        and ((), None) in pairs
    )
    assert "Python" not in get_physical_plan(signatures)
    assert sketch.with_signature(documents(spark, [])).collect() == []


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    words = random_text(1, 2_000).split()
    edited_variants = [
        [word if i % step else f"new{i}" for i, word in enumerate(words)]
        for step in (100, 12, 4)
    ]
    variants = [
        words,
        *edited_variants,
        random_text(2, 2_000).split(),
        [],
        words[1_000:] + words[:1_000],
        words * 2,
    ]
    *edit_scores, empty_score, swapped_score, doubled_score = compute_similarities(
        spark, OrderMinHash(bins=64), " ".join(words), map(" ".join, variants)
    )
    assert edit_scores == sorted(set(edit_scores), reverse=True) and (
        edit_scores[0],
        edit_scores[-1],
        empty_score,
    ) == (1, 0, 0)
    assert 0.4 < swapped_score < 0.6 and 0.15 < doubled_score < 0.35


def test_handles_short_unsegmented_and_empty_texts(spark):
    cjk_text = "".join(map(chr, range(0x4E00, 0x4F00)))
    assert (
        compute_similarities(spark, OrderMinHash(), cjk_text, [cjk_text[1:]])[0] > 0.9
    )
    assert compute_similarities(spark, OrderMinHash(), None, ["", "word"]) == [1, 0]
    genome = random_text(3, 200, "acgt").replace(" ", "")
    assert (
        compute_similarities(
            spark, OrderMinHash(k=8, token_pattern=CHARACTERS), genome, [f"a{genome}"]
        )[0]
        > 0.9
    )
