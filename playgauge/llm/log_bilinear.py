"""A log-bilinear trigram model trained with noise-contrastive estimation (NCE).

The two context embeddings are projected by position-specific matrices and summed into a predicted vector. A
symbol's score is its log frequency plus the dot product of its output embedding with that prediction (Mnih and
Teh, A Fast and Simple Algorithm for Training Neural Probabilistic Language Models, 2012).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_BATCH_SIZE = 2048
# Each group of _GROUP examples shares the same _NOISE noise samples.
_GROUP, _NOISE = 16, 8
_LEARNING_RATE = 0.1


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class LogBilinear:
    """Log-bilinear model parameters and AdaGrad state.

    ``weights`` stacks the input embeddings, the output embeddings and the two context matrices. ``squares``
    holds the accumulated squared gradients. ``frequencies`` also serves as the noise distribution.
    """

    frequencies: np.ndarray
    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def initial(cls, frequencies: np.ndarray, dim: int, seed: int) -> LogBilinear:
        """Create an untrained model. Its output embeddings are zero, so it predicts ``frequencies``."""
        rng = np.random.default_rng(seed)
        num_symbols = len(frequencies)
        inputs = rng.normal(0, 0.1, (num_symbols, dim))
        context = rng.normal(0, dim**-0.5, (2 * dim, dim))
        weights = np.vstack([inputs, np.zeros((num_symbols, dim)), context]).astype(
            np.float32
        )
        return cls(frequencies, weights, np.ones_like(weights))

    def _parts(self) -> list[np.ndarray]:
        return np.split(
            self.weights, [len(self.frequencies), 2 * len(self.frequencies)]
        )

    def gradient(self, examples: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Compute the NCE loss gradient for each example's target symbol against its group's noise samples.

        ``examples`` has shape ``(num_groups, group_size, 3)`` and ``noise`` has shape ``(num_groups, num_samples)``.
        """
        inputs, outputs, context = self._parts()
        (num_groups, group_size, _), dim = examples.shape, context.shape[1]
        history = inputs.take(examples[..., :2], axis=0).reshape(-1, 2 * dim)
        predicted = (history @ context).reshape(num_groups, group_size, dim)
        # Adding a constant to dimension 0 makes that dimension of the output embeddings act as a bias.
        predicted[..., 0] += 1
        positives = outputs.take(examples[..., 2], axis=0)
        negatives = outputs.take(noise, axis=0)
        # The log frequency in the score cancels with that of the noise distribution.
        log_num_samples = float(np.log(noise.shape[1]))
        pos_error = (
            _sigmoid(np.einsum("gmw,gmw->gm", predicted, positives) - log_num_samples)[
                ..., None
            ]
            - 1
        )
        neg_error = _sigmoid(predicted @ negatives.transpose(0, 2, 1) - log_num_samples)
        predicted_grad = (pos_error * positives + neg_error @ negatives).reshape(
            -1, dim
        )

        rows = np.concatenate(
            [examples[..., :2], examples[..., 2] + len(inputs), noise + len(inputs)],
            axis=None,
        )
        row_grads = [
            predicted_grad @ context.T,
            pos_error * predicted,
            neg_error.transpose(0, 2, 1) @ predicted,
        ]
        grads_by_dim = np.concatenate(row_grads, axis=None).reshape(-1, dim).T
        gradient = np.array(
            [np.bincount(rows, grad, len(self.weights)) for grad in grads_by_dim],
            self.weights.dtype,
        ).T
        gradient[2 * len(inputs) :] = history.T @ predicted_grad
        return gradient

    def train(self, examples: np.ndarray, rng: np.random.Generator) -> None:
        """Run one AdaGrad epoch over the shuffled trigram rows, updating the model in place."""
        examples = examples.take(rng.permutation(len(examples)), axis=0)
        noise_cdf = np.cumsum(self.frequencies)[:-1]
        num_grouped = len(examples) // _GROUP * _GROUP
        flat_batches = np.split(
            examples[:num_grouped], range(_BATCH_SIZE, num_grouped, _BATCH_SIZE)
        )
        batches = [batch.reshape(-1, _GROUP, 3) for batch in flat_batches]
        for batch in filter(np.size, [*batches, examples[None, num_grouped:]]):
            gradient = self.gradient(
                batch, np.searchsorted(noise_cdf, rng.random((len(batch), _NOISE)))
            )
            self.squares[:] += gradient**2
            self.weights[:] -= _LEARNING_RATE * gradient / np.sqrt(self.squares)

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lookup tables for the logits from each context position and the log normaliser of each context.

        The two logits are additive, so one matrix product of their exponentials yields all the normalisers.
        """
        inputs, outputs, context = self._parts()
        first_logits, second_logits = (
            (inputs @ matrix) @ outputs.T for matrix in np.split(context, 2)
        )
        second_logits += outputs[:, 0] + np.log(
            self.frequencies, dtype=second_logits.dtype
        )
        for logits in (first_logits, second_logits):
            logits -= logits.max(axis=1, keepdims=True)
        return (
            first_logits,
            second_logits,
            np.log(np.exp(first_logits) @ np.exp(second_logits).T),
        )

    def log_chances(self, examples: np.ndarray) -> np.ndarray:
        """Return the exactly normalised natural log-probability of each row's third symbol given its first two."""
        (first_logits, second_logits, log_normalisers), (first, second, target) = (
            self._tables,
            examples.T,
        )
        num_symbols = len(self.frequencies)
        logits = first_logits.take(first * num_symbols + target) + second_logits.take(
            second * num_symbols + target
        )
        return logits - log_normalisers.take(first * num_symbols + second)
