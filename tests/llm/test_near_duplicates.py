"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.support import documents, random_text, with_edge_case_rows
from tests.support import create_df, collect_rows
from tideledger.llm.lsh_forest import LSHForest
from tideledger.llm.near_duplicates import near_duplicate_groups


def brute_force_groups(rows, width):
    token_lists = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in token_lists
    ]
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for ((a, _), shingles_a), ((b, _), shingles_b) in combinations(
        zip(rows, shingle_sets), 2
    ):
        overlap = len(shingles_a & shingles_b)
        if (
            None not in (a, b)
            and roots[a] != roots[b]
            and 0 < 4 * (len(shingles_a) + len(shingles_b) - overlap) <= 5 * overlap
        ):
            new_root, old_root = sorted((roots[a], roots[b]))
            roots = {
                doc_id: new_root if root == old_root else root
                for doc_id, root in roots.items()
            }
    return Counter(
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    )


def edit_words(text, n_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = random_text(rng.random(), 1)
    return " ".join(words)


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force(spark, width):
    rng = random.Random(width)
    chain_words = random_text("chain", 400).split()
    prefix_words = random_text("line", 40).split()
    texts = [
        edit_words(random_text("crowd", 60 * width), rng.randint(2, 7), rng)
        for _ in range(400)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{random_text('boilerplate', 60)} {random_text(i, 12)}" for i in range(100)
    ]
    texts += [
        " ".join(prefix_words[: width - 1 + n_shingles]) for n_shingles in (16, 20, 26)
    ]
    texts += ["copy of a text"] * 50 + ["One", "one\n", "É", "é", "one one"]
    rows = with_edge_case_rows(enumerate(rng.sample(texts, len(texts)), -100))
    expected = brute_force_groups(rows, width)
    assert 120 < sum(is_kept for *_, is_kept in expected) < 450
    assert (
        collect_rows(near_duplicate_groups(documents(spark, rows), width)) == expected
    )


def test_duplicate_ids_link_groups_and_null_ids_stay_ungrouped(spark):
    text_a = random_text(1, 100)
    text_b = random_text(2, 100)
    rows = [
        (1, text_a),
        (2, text_b),
        (3, f"{text_a} more"),
        (3, f"{text_b} more"),
        (3, ""),
        (4, ""),
        (None, text_a),
    ]
    assert collect_rows(
        near_duplicate_groups(documents(spark, rows))
    ) == brute_force_groups(rows, 5)
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_lsh_forest_splits_only_oversized_buckets(spark):
    labels = ["aaa", "abb", "acc", "baa", "bab", "bac", "bba", "bbb", "ccc"]
    signatures = create_df(
        spark,
        "doc_id long, signature binary",
        enumerate(label.encode("utf-16-le") for label in labels),
    )
    pairs = LSHForest(trees=1, min_depth=1, max_depth=3, leaf_size=3).neighbours(
        signatures
    )
    assert set(collect_rows(pairs.filter("crowd IS NULL"), "a", "b")) == {
        (0, 1),
        (0, 2),
        (1, 2),
    }
    assert set(collect_rows(pairs.dropna(), "a", "b", "depth")) == {
        (3, 4, 2),
        (3, 5, 2),
        (4, 5, 2),
        (5, 6, 1),
        (6, 7, 2),
    }
