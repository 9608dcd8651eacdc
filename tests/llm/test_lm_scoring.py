"""Test token counts against a Python reference, and the neural model's normalization and held-out scores."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import documents, random_text, with_edge_case_rows
from tideledger.llm import lm_scoring
from tideledger.llm.log_bilinear import BOUNDARY_ID, LogBilinear, ModelConfig

WORDS = random_text(0, 40).split()


def generate_markov_text(seed):
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng = random.Random(seed)
    word_ids = [seed % len(WORDS)]
    for _ in range(80):
        word_ids.append((3 * word_ids[-1] + rng.randrange(2)) % len(WORDS))
    return " ".join(WORDS[word_id] for word_id in word_ids)


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def test_probabilities_sum_to_one_and_context_resets_at_document_boundary():
    rng = np.random.default_rng(0)
    model = LogBilinear(np.arange(23, 0, -1), ModelConfig())
    model.train(np.arange(300_000) * 5 % 23, rng)
    next_word_log_probs = np.array(
        [
            model.log10_probabilities(np.array([21, 3, 8, word_id]))[-1]
            for word_id in range(23)
        ]
    )
    assert (10**next_word_log_probs).sum() == pytest.approx(
        1, abs=1e-5
    ) and 10 ** next_word_log_probs[13] > 0.8
    multi_doc_log_probs = model.log10_probabilities(
        np.array([7, 9, BOUNDARY_ID, 21, 3, 8, 13])
    )
    assert multi_doc_log_probs[-1] == pytest.approx(next_word_log_probs[13], abs=1e-5)


def test_token_counts_are_exact_and_model_learns_word_order(spark):
    training_rows = [
        (i, f"{generate_markov_text(i)} Rare{i % 400} É") for i in range(1_000)
    ] + [(1, None)]
    model = lm_scoring.fit(
        documents(spark, training_rows), model_words=45, listed_words=60
    )
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    assert model.vocabulary.tokens == counts.total()

    held_out_text = generate_markov_text(5_000)
    rows = with_edge_case_rows(
        [
            (1, held_out_text),
            (2, " ".join(reversed(held_out_text.split()))),
            (3, "RARE7 rare7 É é unseen"),
        ]
    )
    scored_rows = model.score(documents(spark, rows)).collect()
    texts_by_id = dict(rows)
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        token_frequencies = [
            counts[token] for token in tokenize(texts_by_id[row.doc_id])
        ]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_frequencies
        )
        assert (row.n_tokens, row.n_known, row.base_score) == (
            len(token_frequencies),
            np.count_nonzero(token_frequencies),
            pytest.approx(base_score),
        )
        assert -math.inf < row.score < 0
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert (
        rows_by_id[1].score > rows_by_id[1].base_score / 2
        and rows_by_id[2].score < rows_by_id[2].base_score
    )


def test_model_fit_on_empty_input_has_no_known_tokens(spark):
    model = lm_scoring.fit(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    (row,) = model.score(documents(spark, [(1, "two words")])).collect()
    assert row[:4] == (1, 3, 0, 0.0) and -math.inf < row.score < 0
