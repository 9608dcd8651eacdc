"""Test benchmark leak detection against a dynamic programming reference, using synthetic items and edits."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.support import documents, random_text, with_edge_case_rows
from tests.support import create_df
from tideledger import workspace
from tideledger.llm.cgk import CGKEmbedding
from tideledger.llm.decontamination import LeakIndex, LeakSearchConfig, find_leaks
from tideledger.llm.edit_distance import (
    closest_substring_distance,
    distance_lower_bounds,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_substring_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_byte in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_byte in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_byte != text_byte),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def corrupt_text(text, n_edits, rng):
    chars = list(text)
    for pos in rng.sample(
        [pos for pos, char in enumerate(text) if char != " "], n_edits
    ):
        chars[pos] = rng.choice(["", "0", chars[pos] + "0"])
    return " ".join("".join(chars).split())


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(0)
    patterns, texts = (
        [bytes(rng.choices(b"abc", k=rng.randrange(1, 140))) for _ in range(300)]
        for _ in range(2)
    )
    for pattern, text, lower_bound in zip(
        patterns, texts, distance_lower_bounds(patterns, texts), strict=True
    ):
        distance = reference_substring_distance(pattern, text)
        assert closest_substring_distance(pattern, text) == distance
        assert (
            lower_bound == distance if len(pattern) <= 64 else lower_bound <= distance
        )


def test_cgk_embedding_keeps_hamming_distance_small_after_insertion():
    text = random_text(0, 30)[:100].encode()
    rng = np.random.default_rng(0)
    data = np.frombuffer(text + text[:5] + b"0" + text[5:], np.uint8)
    embeddings = [
        CGKEmbedding.draw(rng, 100, 1, 1).embed(data, np.array([0, 100]))
        for _ in range(50)
    ]
    assert (
        np.median(
            [(embedding[:, 0] != embedding[:, 1]).mean() for embedding in embeddings]
        )
        < 0.1
    )
    assert (data[:100] != data[100:200]).mean() > 0.8


def test_finds_edited_items_with_target_recall_and_exact_distances():
    rng = random.Random(1)
    items = [random_text(i, 15 + i % 40) for i in range(300)]
    edited_items = [
        corrupt_text(item, rng.randint(len(item) // 10, len(item) // 4), rng)
        for item in items
    ]
    texts = [
        f"{random_text(f'before{i}', 9)} {edited} {random_text(f'after{i}', 9)}"
        for i, edited in enumerate(edited_items)
    ]
    index = LeakIndex(
        pa.table({"item_id": range(len(items)), "text": items}), LeakSearchConfig()
    )
    leaks_per_doc = index.leaks(pa.array(texts)).to_pylist()
    actual = {
        (i, *leak.values()) for i, leaks in enumerate(leaks_per_doc) for leak in leaks
    }
    distances = [
        closest_substring_distance(f"{item} ".encode(), text.encode())
        for item, text in zip(items, texts)
    ]
    expected = {
        (i, i, distance)
        for i, distance in enumerate(distances)
        if distance <= len(items[i]) // 5
    }
    assert (
        actual <= expected
        and len(actual) >= 0.97 * len(expected)
        and 150 < len(expected) < 280
    )


def test_finds_leaks_regardless_of_case_punctuation_and_block_size(spark):
    item = random_text("item", 30) + " straße"
    cjk_item = "天地玄黄宇宙洪荒日月盈昃辰宿列张"
    items = [
        (1, item),
        (1, item),
        (2, "Short one"),
        (3, cjk_item),
        (4, None),
        (5, "?!"),
        (None, random_text("anon", 20)),
    ]
    expected_ids_by_text = {
        f"{random_text(1, 40_000)} {item}": [1],
        item.upper().replace(" ", "!!\n") + " (short, one)": [1, 2],
        f"寒来暑往{cjk_item}秋收冬藏": [3],
        items[-1][1]: [None],
        item[:80]: [],
    }
    rows = with_edge_case_rows(enumerate(expected_ids_by_text))
    for block_bytes in (10**6, 200):
        result = find_leaks(
            documents(spark, rows),
            create_df(spark, ITEMS_SCHEMA, items),
            block_bytes=block_bytes,
        ).collect()
        assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
        assert all(
            [leak.item_id for leak in row.leaks]
            == expected_ids_by_text.get(row.text, [])
            for row in result
        )


def test_multi_block_benchmark_does_not_materialize_corpus(
    spark, tmp_path, monkeypatch
):
    items = [(i, random_text(f"item{i}", 30)) for i in range(8)]
    rows = [(i, f"{random_text(i, 2_000)} {items[i % 8][1]}") for i in range(40)]
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    result = find_leaks(
        documents(spark, rows), create_df(spark, ITEMS_SCHEMA, items), block_bytes=400
    ).collect()
    assert {row.doc_id: row.leaks for row in result} == {
        i: [(i % 8, 0)] for i in range(40)
    }
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < len(
        rows[0][1]
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_leaks(documents(spark, [(1, "text")]), create_df(spark, ITEMS_SCHEMA, []))
        .first()
        .leaks
        == []
    )
    assert (
        find_leaks(
            documents(spark, []), create_df(spark, ITEMS_SCHEMA, [(1, "text")])
        ).collect()
        == []
    )
    index = LeakIndex(pa.table({"item_id": [1], "text": ["a"]}), LeakSearchConfig())
    assert index.leaks(pa.array(["", "."])).to_pylist() == [[], []]
