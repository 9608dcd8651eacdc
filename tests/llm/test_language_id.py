"""Test cross-parsing against substring search, and language identification on held-out synthetic text."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import documents, random_text, with_edge_case_rows
from tideledger.llm import language_id
from tideledger.llm.suffix_automaton import build_edges, count_phrases

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def reference_phrase_count(training_text, text):
    count = 0
    while text:
        match_length = max(
            length for length in range(len(text) + 1) if text[:length] in training_text
        )
        count, text = count + 1, text[max(match_length, 1) :]
    return count


def generate_language_text(language, seed):
    """Generate text in a synthetic language. Languages share an alphabet, but each has its own syllables."""
    rng = random.Random(seed)
    syllables = [word[:3] for word in random_text(language, 25, "aeiouéklmnst").split()]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(12)
    )


def test_suffix_automaton_finds_longest_matches():
    rng = random.Random(0)
    for _ in range(60):
        training_text = bytes(rng.choices(b"abc", k=rng.randrange(200)))
        texts = [bytes(rng.choices(b"aabbccd", k=rng.randrange(41))) for _ in range(20)]
        passages = np.array([list(text.ljust(40, b"\0")) for text in texts], np.uint8).T
        edges = build_edges(training_text)
        assert len(edges) <= 3 * len(training_text)
        assert count_phrases(edges, passages).tolist() == [
            reference_phrase_count(training_text, text) for text in texts
        ]


def test_classifies_held_out_texts_despite_class_imbalance(spark):
    class_sizes = {"big": 3_000, "mid": 100, "tiny": 8}
    training_rows = [
        (seed, generate_language_text(language, seed), language)
        for language, size in class_sizes.items()
        for seed in range(size)
    ]
    training_rows += [
        (None, "no label", None),
        (1, None, "void"),
        (2, "123", "void"),
        *[training_rows[-1]] * 2_000,
    ]
    model = language_id.fit(documents(spark, training_rows, LABELLED_SCHEMA))
    assert model.languages == ("big", "mid", "tiny")

    expected_labels = {
        generate_language_text(language, -seed - 10**6).upper(): language
        for language in class_sizes
        for seed in range(50)
    }
    expected_labels |= dict.fromkeys([None, "", " \t\n", "12 + 3 = ¼ 😀"], "und")
    rows = with_edge_case_rows(enumerate(expected_labels))
    predictions = model.predict(documents(spark, rows)).collect()
    assert Counter((row.doc_id, row.text) for row in predictions) == Counter(rows)
    assert all(
        row.lang_pred == expected_labels[row.text]
        for row in predictions
        if row.text in expected_labels
    )
    assert all(
        1 / 3 <= row.score <= 1 if row.lang_pred != "und" else row.score == 0
        for row in predictions
    )


def test_handles_ties_empty_training_set_and_too_many_languages(spark):
    same_text_docs = documents(
        spark, [(1, "same", "b"), (2, "same", "a")], LABELLED_SCHEMA
    )
    assert {
        (row.lang_pred, row.score)
        for row in language_id.fit(same_text_docs).predict(same_text_docs).collect()
    } == {("a", 0.5)}
    untrained_model = language_id.fit(documents(spark, [], LABELLED_SCHEMA))
    assert untrained_model.predict(same_text_docs).first().lang_pred == "und"
    assert untrained_model.predict(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="more than 1"):
        language_id.fit(same_text_docs, max_languages=1)
