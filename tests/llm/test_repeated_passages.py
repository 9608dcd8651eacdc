"""Test suffix arrays against naive sorting, and passage deduplication against a brute-force window index."""

import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, random_text, with_edge_case_rows
from tideledger.llm import repeated_passages
from tideledger.llm.induced_sorting import permuted_lcp, suffix_array
from tideledger.llm.repeated_passages import remove_repeats


def reference_remove_repeats(rows, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[start : start + length], doc_id)
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[start : start + length]] < doc_id:
                removal_mask[start : start + length] = b"x" * length
        removed_spans = tuple(
            match.span() for match in re.finditer(b"x+", removal_mask)
        )
        yield doc_id, removed_spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def test_suffix_array_and_lcp_match_naive_reference():
    rng, fibonacci = random.Random(0), [b"a", b"ab"]
    for _ in range(14):
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        bytes(rng.choices(b"\0a\xff"[: 1 + i % 3], k=1 + i % 70)) for i in range(300)
    ]
    for text in [
        *texts,
        *fibonacci,
        rng.randbytes(5_000),
        random_text(0, 300).encode() * 2,
    ]:
        data = np.frombuffer(text, np.uint8)
        order = suffix_array(data)
        assert order.tolist() == sorted(
            range(len(text)), key=lambda start: text[start:]
        )
        expected_lcp = [
            len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairwise(order)
        ]
        assert permuted_lcp(data, order)[order].tolist() == [0, *expected_lcp]


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(50, 2**21), (50, 20_000), (9, 20_000)]
)
def test_remove_repeats_matches_brute_force_reference(spark, length, shard_bytes):
    rng = random.Random(1)
    source = random_text("source", 300, "abcdé青")
    boilerplate = random_text("motto", 7)

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(90)]

    runs = [rng.choice("xy") * rng.randrange(30) for _ in range(400)]
    texts = [
        f"{sample_excerpt()}{random_text(n, 2)}{boilerplate}{run}{sample_excerpt()}"
        for n, run in enumerate(runs)
    ]
    texts += [
        "q" * (length - 1),
        "q" * length,
        "q" * length,
        "q" * 3_000,
        "ab" * 500,
        "ba" * 40,
        random_text("own", 30) * 3,
    ]
    texts += [random_text("copied", 40)] * 200
    rows = with_edge_case_rows(enumerate(rng.sample(texts, len(texts)), -5))
    rows += [
        (None, source),
        (8_000, random_text("tie", 30)),
        (8_000, random_text("tie", 40)),
    ]
    result = remove_repeats(documents(spark, rows), length, shard_bytes).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept)) for row in result
    )
    assert actual == Counter(reference_remove_repeats(rows, length))
    assert {row.text_hash for row in result} == {"extra"}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_inputs_shorter_than_window_are_unchanged(spark, rows):
    result = remove_repeats(documents(spark, rows)).orderBy("doc_id").collect()
    assert [(row.removed, row.kept) for row in result] == [
        ([], (text or "").encode()) for _, text in rows
    ]


def test_suffix_array_excludes_segments_sharing_only_a_short_phrase(monkeypatch):
    rng, input_sizes = random.Random(2), []
    segments = [
        rng.randbytes(20) + b"one phrase in all segments" + rng.randbytes(20)
        for _ in range(500)
    ]
    segments += [segments[7][5:] + b"other", segments[9]]
    columns = {"doc_id": range(len(segments)), "segment": segments}
    for name, value in {"shard": 0, "text_hash": 0, "start": 100, "end": 166}.items():
        columns[name] = np.full(len(segments), value, np.int32)

    def suffix_array_spy(data):
        input_sizes.append(len(data))
        return suffix_array(data)

    monkeypatch.setattr(repeated_passages, "suffix_array", suffix_array_spy)
    matches = repeated_passages._search_shard(pa.table(columns), 50).drop_columns(
        "text_hash"
    )
    assert sorted(tuple(row.values()) for row in matches.to_pylist()) == [
        (500, 100, 161),
        (501, 100, 166),
    ]
    assert input_sizes == [2 * 66]
