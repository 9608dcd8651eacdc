"""Test the label model against a known distribution and the classifier on held-out rows. All toxic text is synthetic."""

import random
from collections import Counter

import numpy as np

from tests.llm.support import documents, random_text, with_edge_case_rows
from tests.support import create_df
from tideledger.llm import toxicity
from tideledger.llm.label_model import fit_label_model

LABELS_SCHEMA = "doc_id long, toxic int"


def make_corpus(slurs):
    """Generate (doc_id, text) rows in which every fifth document contains three sampled slurs."""
    rng = random.Random(0)
    vocabulary = random_text(0, 2_000).split()
    word_lists = [
        rng.choices(vocabulary, k=60) + rng.choices(slurs, k=3 * (doc_id % 5 == 0))
        for doc_id in range(600)
    ]
    return [
        (doc_id, " ".join(rng.sample(words, len(words))))
        for doc_id, words in enumerate(word_lists)
    ]


def test_label_model_recovers_accuracies_and_correlated_voter_without_labels():
    rng, num_rows = np.random.default_rng(0), 100_000
    y_true = rng.random(num_rows) < 0.3
    rates = np.where(
        y_true[:, None], [0.8, 0.7, 0.6, 0.7, 0.5], [0.05, 0.1, 0.02, 0.05, 0.3]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(num_rows) < 0.02)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), patterns.mean(axis=1)
    )
    assert np.allclose(
        model.accuracies, [y_true[vote_mask].mean() for vote_mask in votes.T], atol=0.04
    )
    assert (
        model.parents[5] == 4
        and model.correlations[4, 5] > 0.9
        and abs(model.correlations[0, 1]) < 0.1
    )
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > (
        (votes.mean(axis=1) >= 0.5) == y_true
    ).mean() + 0.05


def test_labelled_rows_correct_posterior_for_rare_vote_pattern():
    votes = np.array([[1] * 6, [0] * 6, [1, 0, 0, 0, 0, 0], [1, 0, 0, 0, 0, 0]], bool)
    counts = np.array([1_000, 9_000, 30, 20])
    labels = np.array([np.nan, np.nan, np.nan, 1])
    model = fit_label_model(votes, counts, labels, votes.mean(axis=1))
    corrected = model.posterior_given_labels(votes)
    assert corrected[2] > 0.95 and np.allclose(
        corrected[:2], model.posterior(votes)[:2]
    )


def test_classifier_learns_out_of_lexicon_slurs_and_scores_all_rows(spark):
    rows = with_edge_case_rows(
        make_corpus([f"grönk{suffix}" for suffix in random_text(1, 25).split()])
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (0, 0),
        (None, 1),
        (301, None),
    ]
    docs_df = documents(spark, rows)
    scored = (
        toxicity.fit(docs_df, create_df(spark, LABELS_SCHEMA, labels))
        .score(docs_df)
        .collect()
    )
    assert Counter((row.doc_id, row.text) for row in scored) == Counter(rows)
    assert {row.doc_id for row in scored if row.score >= 0.5} == set(range(0, 600, 5))
    assert all(0 <= row.score <= 1 for row in scored)
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {text or "" for _, text in rows}
    )


def test_classifier_trains_on_weak_labels_only(spark):
    docs_df = documents(
        spark, make_corpus(["IDIOT!", "stupid", "scum", "loser", "worthless", "trash"])
    )
    flagged_df = (
        toxicity.fit(docs_df, create_df(spark, LABELS_SCHEMA, []))
        .score(docs_df)
        .filter("score >= 0.5")
    )
    assert {row.doc_id for row in flagged_df.collect()} == set(range(0, 600, 5))


def get_flagged_texts(spark, model, texts):
    return [
        row.text
        for row in model.score(documents(spark, list(enumerate(texts))))
        .filter("score >= 0.5")
        .collect()
    ]


def test_benign_words_in_toxic_near_duplicates_are_not_flagged(spark):
    benign_text = random_text("bystanders", 80)
    near_duplicates = [
        (1_000 + i, f"{benign_text} stupid scum {random_text(i, 1)}") for i in range(60)
    ]
    rows = make_corpus(["stupid", "scum", "loser"]) + near_duplicates
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 1_000)) for doc_id, _ in rows]
    model = toxicity.fit(
        documents(spark, rows), create_df(spark, LABELS_SCHEMA, labels)
    )
    assert get_flagged_texts(spark, model, [benign_text, near_duplicates[0][1]]) == [
        near_duplicates[0][1]
    ]


def test_words_sharing_a_prefix_with_slurs_are_not_flagged(spark):
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    )
    model = toxicity.fit(
        documents(spark, make_corpus(["worthless", "pathetic", "disgusting", "trash"])),
        labels_df,
    )
    texts = [
        "a path worth walking, in disguise or in transit",
        "pathetic and worthless",
    ]
    assert get_flagged_texts(spark, model, texts) == texts[1:]


def test_lexicon_expands_with_cooccurring_slurs_from_unlabelled_text(spark):
    rows = make_corpus(["idiot", "stupid", "scum", "loser", "grönk", "blarf"])
    model = toxicity.fit(documents(spark, rows), create_df(spark, LABELS_SCHEMA, []))
    assert {"grönk", "blarf"} <= set(model.voters.lexicons[-1].entries)


def test_model_trained_on_empty_input_flags_nothing(spark):
    model = toxicity.fit(documents(spark, []), create_df(spark, LABELS_SCHEMA, []))
    assert model.score(documents(spark, [])).collect() == []
    assert all(
        row.score < 0.5
        for row in model.score(documents(spark, [(1, "a text"), (2, None)])).collect()
    )
