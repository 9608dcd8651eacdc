"""Locality-sensitive hashing for edit distance, using the CGK embedding and bit sampling.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string: each step
emits the current byte, and a random bit derived from the step and the byte decides whether to advance.
Walks over two strings that are misaligned by an edit quickly resynchronize, so a small edit distance maps
to a small Hamming distance, which can be detected by sampling output positions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_WINDOW_BATCH_SIZE = 2**15
_HASH_BATCH_SIZE = 2**10


@dataclass(frozen=True)
class CGKEmbedding:
    """A CGK embedding for windows of ``span`` bytes, with several random samples of its output positions.

    Each row of ``weights`` is one sample, with random values at the sampled positions and zeros elsewhere.
    """

    span: int
    coin_factors: np.ndarray
    coin_shifts: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(
        cls, rng: np.random.Generator, span: int, num_samples: int, sample_size: int
    ) -> CGKEmbedding:
        num_steps = 2 * span
        is_sampled = np.array(
            [rng.permutation(num_steps) < sample_size for _ in range(num_samples)]
        )
        return cls(
            span,
            coin_factors=rng.integers(256, size=num_steps, dtype=np.uint8) | 1,
            coin_shifts=rng.integers(256, size=num_steps, dtype=np.uint8),
            weights=is_sampled
            * (rng.integers(2**32, size=is_sampled.shape) | 1).astype(float),
        )

    def embed(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Embed the window at each start offset as one output column. Walks stop advancing at the window's last byte."""
        embeddings = np.empty((len(self.coin_factors), len(starts)), np.uint8)
        offsets = np.zeros(len(starts), np.uint8)
        positions = np.empty_like(starts)
        for row, factor, shift in zip(
            embeddings, self.coin_factors, self.coin_shifts, strict=True
        ):
            data.take(np.add(starts, offsets, out=positions), out=row, mode="clip")
            offsets += ((row * factor + shift >= 128) & (offsets < self.span - 1)).view(
                np.uint8
            )
        return embeddings

    def keys(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return 32-bit hashes of the sampled embeddings, with one row per sample and one column per window."""
        keys = np.empty((len(self.weights), len(starts)), np.uint32)
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            embeddings = self.embed(
                data, starts[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            )
            for offset in range(0, embeddings.shape[1], _HASH_BATCH_SIZE):
                # The sums stay below 2^53, so float64 represents them exactly.
                sums = self.weights @ embeddings[
                    :, offset : offset + _HASH_BATCH_SIZE
                ].astype(float)
                keys[
                    :, batch_start + offset : batch_start + offset + _HASH_BATCH_SIZE
                ] = sums.astype(np.int64)
        return keys
