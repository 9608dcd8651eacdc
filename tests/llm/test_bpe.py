"""Test byte-pair encoding against the ``tokenizers`` library, using synthetic edge-case text."""

import os
import random
from collections import Counter
from itertools import pairwise

import pytest
from tokenizers import Tokenizer

from tests.llm.support import documents, random_text, with_edge_case_rows
from tests.support import create_df
from tideledger.llm import bpe

TEXT_FRAGMENTS = [
    *"aAzéÉßİıΣσǅµª×'.,!<>|0٤青😀 \t\n\x0b\x1c\x00",
    *map(
        chr, [0x85, 0xA0, 0x301, 0x30C, 0x338, 0x958, 0x2028, 0x3000, 0xFEFF, 0x10FFFF]
    ),
    *[
        "'s",
        "'LL",
        "the",
        " The",
        "J",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ],
]


def reference_merge_symbols(symbols, merges):
    while candidates := [
        (merges[pair], pos)
        for pos, pair in enumerate(pairwise(symbols))
        if pair in merges
    ]:
        (_, merged), pos = min(candidates)
        symbols = [*symbols[:pos], merged, *symbols[pos + 2 :]]
    return symbols


def test_merges_leftmost_lowest_rank_pair_first():
    rng = random.Random(0)
    for _ in range(500):
        pairs = rng.sample([(a, b) for a in range(4) for b in range(4)], 7)
        merges = {pair: (rank, rng.randrange(4)) for rank, pair in enumerate(pairs)}
        symbols = rng.choices(range(3), k=rng.randrange(40))
        assert bpe.merge_symbols(symbols, merges) == reference_merge_symbols(
            symbols, merges
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(spark, name):
    rng = random.Random(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(4_000)
    ]
    rows = with_edge_case_rows(
        enumerate([*texts, random_text(0, 20_000).replace(" ", ""), "a" * 50_001])
    )
    encoded_rows = bpe.encode_and_decode(documents(spark, rows), path).collect()
    assert Counter((row.doc_id, row.text) for row in encoded_rows) == Counter(rows)
    reference_tokenizer = Tokenizer.from_file(path)
    for row in encoded_rows:
        assert (
            row.token_ids
            == reference_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        ), row.text
        assert (row.decoded, row.score) == (
            reference_tokenizer.decode(row.token_ids, skip_special_tokens=False),
            "extra",
        )


def test_encode_and_decode_work_independently_and_skip_invalid_ids(spark):
    assert bpe.encode(documents(spark, [(1, "A b")])).first().token_ids == [320, 321]
    token_ids_df = create_df(
        spark, "token_ids array<int>", [([320, None, -1, 10**6, 321],), ([],), (None,)]
    )
    assert [row.decoded for row in bpe.decode(token_ids_df).collect()] == [
        "a</w> b</w>",
        "",
        "",
    ]
    assert bpe.decode(bpe.encode(documents(spark, []))).collect() == []
