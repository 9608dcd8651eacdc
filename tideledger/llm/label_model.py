"""A generative model of noisy, correlated labelling functions (LFs), fitted with few or no labels.

Each LF either fires or abstains. Given the latent class, an LF depends on at most one other: the
dependencies form a Chow-Liu tree over the LFs' conditional mutual information. Expectation maximisation
(EM) jointly estimates the tree, firing rates and class balance, so redundant LFs are not double-counted.
Fitting needs only the count of each vote pattern, regardless of corpus size.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field, replace

import numpy as np

_PRIOR_ROWS = 1.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class LabelModel:
    """Parameters of a fitted label model.

    ``rates[lf, class, parent fired]`` is the probability that an LF fires; a root's parent is -1.
    ``accuracies`` holds the probability of class 1 given that each LF fires, and ``correlations`` the
    within-class correlations between LFs. ``labelled`` counts the labelled rows by vote pattern and class.
    """

    balance: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray
    labelled: Counter[tuple[bytes, int]] = field(default_factory=Counter)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of votes."""
        lf_indices = np.arange(votes.shape[1])
        parent_fired = _parent_votes(votes, self.parents).astype(int)
        neg_rates, pos_rates = (
            self.rates[lf_indices, label, parent_fired] for label in (0, 1)
        )
        likelihood_ratios = np.where(
            votes, pos_rates / neg_rates, (1 - pos_rates) / (1 - neg_rates)
        )
        return sigmoid(
            np.log(likelihood_ratios).sum(axis=1)
            + np.log(self.balance / (1 - self.balance))
        )

    def posterior_given_labels(self, votes: np.ndarray) -> np.ndarray:
        """Return :meth:`posterior` updated with each vote pattern's label counts, as a tree fits some poorly."""
        num_neg, num_pos = (
            np.array([self.labelled[row.tobytes(), label] for row in votes])
            for label in (0, 1)
        )
        return (num_pos + _PRIOR_ROWS * self.posterior(votes)) / (
            num_neg + num_pos + _PRIOR_ROWS
        )


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    guess: np.ndarray,
    max_iter: int = 50,
) -> LabelModel:
    """Fit a label model to distinct rows of boolean ``votes``, weighted by ``counts``.

    ``labels`` is 0, 1 or NaN for unlabelled rows. ``guess`` is the initial probability of class 1 for
    unlabelled rows, and also breaks the symmetry between the classes. The LFs are first fitted as independent;
    otherwise their agreement would be attributed to dependencies rather than to the class.
    """
    probs = np.where(np.isnan(labels), guess, labels)
    for with_dependencies in (False, True):
        for _ in range(max_iter):
            model = _most_likely_model(
                votes,
                np.stack([counts * (1 - probs), counts * probs]),
                with_dependencies,
            )
            prev_probs = probs
            probs = np.where(np.isnan(labels), model.posterior(votes), labels)
            if np.allclose(probs, prev_probs, atol=1e-4):
                break
    label_counts = Counter()
    for row in np.flatnonzero(~np.isnan(labels)):
        label_counts[votes[row].tobytes(), int(labels[row])] += int(counts[row])
    return replace(model, labelled=label_counts)


def _most_likely_model(
    votes: np.ndarray, weights: np.ndarray, with_dependencies: bool
) -> LabelModel:
    """Estimate the model parameters from each row's weight in the two classes (the M-step)."""
    one_hot = np.stack([~votes, votes]).astype(float)
    total = weights.sum()
    # Axes: class, first vote, second vote, first LF, second LF.
    joint = (
        np.array(
            [
                [[(a.T * row_weights) @ b for b in one_hot] for a in one_hot]
                for row_weights in weights
            ]
        )
        + 1e-9
    )
    marginal_a = joint.sum(axis=2, keepdims=True)
    marginal_b = joint.sum(axis=1, keepdims=True)
    independent = marginal_a * marginal_b / joint.sum(axis=(1, 2), keepdims=True)
    # A dependency's log-likelihood gain must exceed the BIC penalty for its two parameters.
    gains = (joint * np.log(joint / independent)).sum(axis=(0, 1, 2)) - np.log(
        total + 2
    )
    parents = _spanning_forest(gains * with_dependencies)

    parent_fired = _parent_votes(votes, parents)
    base_rates = (weights.sum(axis=0) @ votes + 0.5) / (total + 1)
    rates = [
        (weights @ (votes & parent_mask) + _PRIOR_ROWS * base_rates)
        / (weights @ parent_mask + _PRIOR_ROWS)
        for parent_mask in (~parent_fired, parent_fired)
    ]
    covariance = (joint - independent)[:, 1, 1].sum(axis=0)
    fire_counts = weights @ votes + 1e-9
    std = np.sqrt(np.maximum(covariance.diagonal(), 1e-6))
    return LabelModel(
        balance=(weights[1].sum() + 0.5) / (total + 2),
        parents=parents,
        rates=np.transpose(rates),
        accuracies=fire_counts[1] / fire_counts.sum(axis=0),
        correlations=covariance / np.outer(std, std),
    )


def _spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest over positive gains, using Prim's algorithm."""
    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gains, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] & (parents >= 0)
