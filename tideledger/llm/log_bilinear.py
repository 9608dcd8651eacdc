"""A log-bilinear language model (Mnih and Hinton, 2007) trained by noise-contrastive estimation.

Context word embeddings are projected by position-specific matrices and summed into a predicted vector. A
word's score is its dot product with that vector. The softmax is factored into a word class and a word
within the class (Baltescu and Blunsom, 2015), so exact normalisation takes two matrix products of width
sqrt(vocabulary size). Scores are relative to the unigram distribution, which is also the noise distribution.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tideledger.llm.batches import lengths_to_offsets, concat_ranges, run_starts
from tideledger.llm.label_model import sigmoid

BOUNDARY_ID = 0

# Number of same-class tokens that share noise samples, so the samples can be scored with one matrix product.
_GROUP_SIZE = 32
_ROW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions and training hyperparameters."""

    dimensions: int = 16
    context: int = 3
    noise_samples: int = 8
    batch_tokens: int = 2048
    learning_rate: float = 0.15


class LogBilinear:
    """Language model over token IDs ``0 .. len(frequencies) - 1``. All weights are views of one flat vector."""

    def __init__(
        self,
        frequencies: np.ndarray,
        config: ModelConfig,
        weights: np.ndarray | None = None,
    ) -> None:
        self._shape = config
        self._width = math.isqrt(len(frequencies) - 1) + 1
        freqs = np.pad(
            frequencies.astype(float), (0, -len(frequencies) % self._width)
        ).reshape(-1, self._width)
        self._class_noise = freqs.sum(axis=1) / freqs.sum()
        self._word_noise = freqs / freqs.sum(axis=1)[:, None]

        # The last element of each output vector is its bias. Class vectors are stored after the word vectors.
        dim = config.dimensions
        self._first_class = freqs.size
        shapes = [
            (freqs.size, dim),
            (config.context * dim, dim),
            (freqs.size + len(freqs), dim + 1),
        ]
        offsets = lengths_to_offsets([rows * columns for rows, columns in shapes])
        self.weights = (
            np.zeros(offsets[-1], np.float32) if weights is None else weights.copy()
        )
        parts = zip(np.split(self.weights, offsets[1:-1]), shapes, strict=True)
        self._inputs, self._mixing, self._outputs = (
            part.reshape(shape) for part, shape in parts
        )
        if weights is None:
            rng = np.random.default_rng(0)
            self._inputs[:] = rng.normal(0, 0.1, self._inputs.shape)
            self._mixing[:] = np.tile(np.eye(dim), (config.context, 1)) / math.sqrt(
                config.context
            )
        self._squares = [np.full(rows, 0.1, np.float32) for rows, _ in shapes]

    def log10_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's conditional log10 probability. ``BOUNDARY_ID`` ends a text and resets the context."""
        classes, word_indices = np.divmod(tokens, self._width)
        order = classes.astype(np.uint16).argsort(kind="stable")
        contexts = self._contexts(tokens)
        log_probs = np.empty(len(tokens))
        class_vectors = self._with_noise(
            self._outputs[self._first_class :], self._class_noise
        )
        for start, end in pairwise([*run_starts(classes[order]), len(tokens)]):
            class_id = classes[order[start]]
            word_vectors = self._with_noise(
                self._outputs[class_id * self._width :][: self._width],
                self._word_noise[class_id],
            )
            for batch_start in range(start, end, _ROW_BATCH_SIZE):
                rows = order[batch_start : min(batch_start + _ROW_BATCH_SIZE, end)]
                predicted = self._predict(contexts.take(rows, axis=0))[1].T
                class_log_probs = _log_softmax(class_vectors @ predicted, classes[rows])
                log_probs[rows] = class_log_probs + _log_softmax(
                    word_vectors @ predicted, word_indices[rows]
                )
        return log_probs / math.log(10)

    def train(
        self, tokens: np.ndarray, rng: np.random.Generator, pace: float = 1.0
    ) -> None:
        """Run one AdaGrad epoch over shuffled groups of same-class tokens. ``pace`` scales the learning rate."""
        classes = (tokens // self._width).astype(np.uint16)
        counts = np.bincount(classes)
        offsets = lengths_to_offsets(counts + -counts % _GROUP_SIZE)
        groups = np.full(offsets[-1], -1)
        groups[concat_ranges(offsets[:-1], counts)] = classes.argsort(kind="stable")
        groups = rng.permutation(groups.reshape(-1, _GROUP_SIZE))
        contexts = self._contexts(tokens)
        for batch in np.array_split(
            groups, groups.size // self._shape.batch_tokens + 1
        ):
            self._step(
                contexts.take(batch.ravel(), axis=0),
                tokens[batch],
                batch >= 0,
                rng,
                pace,
            )

    def _step(
        self, contexts, words, valid_mask, rng: np.random.Generator, pace: float
    ) -> None:
        """Apply one NCE update, contrasting classes with noise classes and words with same-class noise words."""
        context_vectors, predicted = self._predict(contexts)
        predicted = predicted.reshape(*words.shape, -1)
        classes = words[:, :1] // self._width
        draws = rng.random((2, len(words), self._shape.noise_samples))
        noise_classes = self._class_noise.cumsum()[:-1].searchsorted(draws[0])
        noise_words = (
            self._word_noise[classes].cumsum(axis=2)[..., :-1] < draws[1][..., None]
        ).sum(axis=2)
        shared_ids = np.hstack(
            [
                self._first_class + classes,
                self._first_class + noise_classes,
                classes * self._width + noise_words,
            ]
        )

        shared_vectors = self._outputs.take(shared_ids, axis=0)
        word_vectors = self._outputs.take(words, axis=0)
        log_odds = math.log(self._shape.noise_samples)
        shared_errors = -sigmoid(
            predicted @ shared_vectors.transpose(0, 2, 1) - log_odds
        )
        shared_errors[..., 0] += 1
        shared_errors *= valid_mask[..., None]
        word_scores = np.einsum("gtd,gtd->gt", predicted, word_vectors)
        word_errors = (sigmoid(log_odds - word_scores) * valid_mask)[..., None]
        predicted_grads = (
            shared_errors @ shared_vectors + word_errors * word_vectors
        ).reshape(words.size, -1)[:, :-1]

        output_grads = np.hstack(
            [word_errors * predicted, shared_errors.transpose(0, 2, 1) @ predicted]
        )
        updates = [
            (self._inputs, *_sum_by_row(contexts, predicted_grads @ self._mixing.T)),
            (
                self._mixing,
                np.arange(len(self._mixing)),
                context_vectors.T @ predicted_grads,
            ),
            (self._outputs, *_sum_by_row(np.hstack([words, shared_ids]), output_grads)),
        ]
        for (params, rows, gradients), sum_squares in zip(
            updates, self._squares, strict=True
        ):
            sum_squares[rows] += (
                np.einsum("rd,rd->r", gradients, gradients) / params.shape[1]
            )
            params[rows] += (
                gradients
                * (pace * self._shape.learning_rate / np.sqrt(sum_squares[rows]))[
                    :, None
                ]
            )

    def _contexts(self, tokens: np.ndarray) -> np.ndarray:
        contexts = np.full((len(tokens), self._shape.context), BOUNDARY_ID, np.int32)
        contexts[1:, 0] = tokens[:-1]
        for lag in range(1, self._shape.context):
            contexts[1:, lag] = np.where(
                tokens[:-1] == BOUNDARY_ID, BOUNDARY_ID, contexts[:-1, lag - 1]
            )
        return contexts

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings, and the predicted vectors with a trailing 1 for the bias."""
        context_vectors = self._inputs.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = np.ones((len(contexts), self._shape.dimensions + 1), np.float32)
        np.matmul(context_vectors, self._mixing, out=predicted[:, :-1])
        return context_vectors, predicted

    @staticmethod
    def _with_noise(vectors: np.ndarray, noise_probs: np.ndarray) -> np.ndarray:
        biased = vectors.copy()
        biased[:, -1] += np.log(
            noise_probs, out=np.full(len(noise_probs), -1e4), where=noise_probs > 0
        )
        return biased


def _log_softmax(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the log-probability of the target row in each column. Overwrites ``logits``."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


def _sum_by_row(rows: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique row indices and the sum of the vectors for each index."""
    unique_rows, inverse = np.unique(rows.ravel(), return_inverse=True)
    dim = vectors.size // rows.size
    sums = np.zeros(len(unique_rows) * dim, np.float32)
    np.add.at(sums, (inverse[:, None] * dim + np.arange(dim)).ravel(), vectors.ravel())
    return unique_rows, sums.reshape(-1, dim)
