"""Multinomial logistic regression kernels: per-block loss and gradient, and an L-BFGS optimizer.

The last input column is all ones. Weights have one row per class, with the unpenalized intercept last.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Generator, Sequence

import numpy as np

_LBFGS_HISTORY_SIZE = 20
# Convergence is tested on the objective's improvement over this many iterations.
_CONVERGENCE_PATIENCE = 5
_STEP_SIZES = 0.5 ** np.arange(30)
_SUFFICIENT_DECREASE = 1e-4


def compute_losses_and_gradients(
    inputs: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return one row per model in ``weights``: the summed log loss followed by its flattened gradient."""
    row_idx = np.arange(len(inputs))
    logits = (weights.reshape(-1, inputs.shape[1]) @ inputs.T).reshape(
        *weights.shape[:2], -1
    )
    logits -= logits.max(axis=1, keepdims=True)
    residuals = np.exp(logits)
    exp_sums = residuals.sum(axis=1)
    losses = (np.log(exp_sums) - logits[:, targets, row_idx]).sum(axis=1)
    residuals /= exp_sums[:, None]
    residuals[:, targets, row_idx] -= 1
    return np.column_stack(
        [
            losses,
            (residuals.reshape(-1, len(row_idx)) @ inputs).reshape(len(weights), -1),
        ]
    )


class LbfgsOptimizer:
    """L-BFGS optimizer for ``c * log_loss + ||weights||^2 / 2``, advanced one data pass at a time.

    It is preconditioned with the Hessian at zero weights, derived from ``gram_matrix``, so correlated features
    need no extra iterations. ``trial`` holds the next weights to evaluate, or None once optimization has finished.
    """

    def __init__(
        self,
        gram_matrix: np.ndarray,
        classes: int,
        c: float,
        max_iter: int,
        tolerance: float,
    ):
        self._c = c
        self._penalized = np.append(np.ones(len(gram_matrix) - 1), 0)
        eigenvalues, eigenvectors = np.linalg.eigh(
            c / classes * gram_matrix + np.diag(self._penalized)
        )
        self._scaling = (
            eigenvectors
            / np.maximum(eigenvalues, 1e-15 * eigenvalues[-1])
            @ eigenvectors.T
        )
        self.weights = np.zeros((classes, len(gram_matrix)))
        self.objective = np.inf
        self._steps = self._descend(max_iter, tolerance)
        self.trial = next(self._steps)

    def advance(self, loss_and_gradient: np.ndarray) -> None:
        """Advance using the :func:`compute_losses_and_gradients` row for ``trial``, summed over all blocks."""
        penalized = self.trial * self._penalized
        objective = float(
            self._c * loss_and_gradient[0] + np.vdot(penalized, penalized) / 2
        )
        self.trial = self._steps.send(
            (
                objective,
                self._c * loss_and_gradient[1:].reshape(penalized.shape) + penalized,
            )
        )

    def _descend(
        self, max_iter: int, tolerance: float
    ) -> Generator[np.ndarray | None, tuple, None]:
        self.objective, gradient = yield self.weights
        history = deque(maxlen=_LBFGS_HISTORY_SIZE)
        recent_objectives = deque(maxlen=_CONVERGENCE_PATIENCE)
        for _ in range(max_iter):
            direction = self._direction(gradient, history)
            for step_size in _STEP_SIZES:
                step = step_size * direction
                objective, new_gradient = yield self.weights + step
                if objective <= self.objective + _SUFFICIENT_DECREASE * np.vdot(
                    step, gradient
                ):
                    break
            else:
                break
            if (curvature := np.vdot(step, new_gradient - gradient)) > 0:
                history.append((step, new_gradient - gradient, curvature))
            recent_objectives.append(self.objective)
            self.weights, self.objective, gradient = (
                self.weights + step,
                objective,
                new_gradient,
            )
            if recent_objectives[0] - objective <= tolerance * objective:
                break
        yield None

    def _direction(self, gradient: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
        """Compute the search direction with the two-loop recursion of Nocedal (1980)."""
        direction, alphas = -gradient, []
        for step, gradient_delta, curvature in reversed(history):
            alphas.append(np.vdot(step, direction) / curvature)
            direction -= alphas[-1] * gradient_delta
        direction = direction @ self._scaling
        for step, gradient_delta, curvature in history:
            direction += (
                alphas.pop() - np.vdot(gradient_delta, direction) / curvature
            ) * step
        return direction
