"""A binary linear-chain conditional random field (Lafferty et al., 2001), vectorized over many chains.

The score of a label sequence is the sum of the ``unary`` scores of its positive (good) lines, plus
``transition_weight`` for each adjacent pair with the same label. With two labels and features that mark the ends of a
chain, any transition matrix reduces to this form. Each forward or backward message is then a single log-odds value.
"""

from collections.abc import Callable

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class LinearChains:
    """A batch of non-empty chains of lines, concatenated and delimited by ``offsets``."""

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        self._firsts = offsets[:-1][order]
        self._lasts = offsets[1:][order] - 1
        # Chains are sorted by descending length, so those still active at any step form a prefix.
        self._n_active = np.searchsorted(
            -lengths[order], -np.arange(1, lengths.max(initial=0))
        )
        self._inner = np.delete(np.arange(offsets[-1]), self._lasts)

    def _sweep(
        self,
        unary: np.ndarray,
        transition_weight: float,
        start_indices: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Run a forward or backward pass, returning each line's log-odds given itself and the lines already visited."""
        log_odds = unary.copy()
        for step, n_active in enumerate(self._n_active):
            indices = start_indices[:n_active] + step * direction
            incoming = log_odds[indices]
            log_odds[indices + direction] += np.logaddexp(
                incoming + transition_weight, 0
            ) - np.logaddexp(incoming, transition_weight)
        return log_odds

    def _messages(
        self, unary: np.ndarray, transition_weight: float
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._sweep(unary, transition_weight, self._firsts, 1), self._sweep(
            unary, transition_weight, self._lasts, -1
        )

    def marginals(self, unary: np.ndarray, transition_weight: float) -> np.ndarray:
        """Return each line's marginal probability of the positive label, given its whole chain."""
        forward, backward = self._messages(unary, transition_weight)
        return sigmoid(forward + backward - unary)

    def loss(
        self, unary: np.ndarray, transition_weight: float, labels: np.ndarray
    ) -> tuple[float, np.ndarray, float]:
        """Return the negative log-likelihood of ``labels`` and its gradients w.r.t. ``unary`` and ``transition_weight``."""
        forward, backward = self._messages(unary, transition_weight)
        left_message = forward[self._inner]
        right_message = backward[self._inner + 1]
        log_partition = (
            np.logaddexp(left_message, transition_weight).sum()
            + np.logaddexp(forward[self._lasts], 0).sum()
        )
        n_same_label = (labels[self._inner] == labels[self._inner + 1]).sum()
        expected_same_label = sigmoid(
            transition_weight
            + np.logaddexp(left_message + right_message, 0)
            - np.logaddexp(left_message, right_message)
        ).sum()
        loss = log_partition - unary @ labels - transition_weight * n_same_label
        return (
            loss,
            sigmoid(forward + backward - unary) - labels,
            expected_same_label - n_same_label,
        )


def minimise_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    tolerance: float,
) -> np.ndarray:
    """Minimise a strictly convex function with BFGS, stopping when a step's predicted decrease is below ``tolerance``."""
    params = np.zeros(n_params)
    inverse_hessian = np.eye(n_params)
    value, gradient = objective(params)
    while True:
        step = -inverse_hessian @ gradient
        while -(step @ gradient) >= tolerance:
            new_value, new_gradient = objective(params + step)
            if new_value <= value + 1e-4 * (step @ gradient):
                break
            step /= 4
        else:
            return params
        gradient_delta = new_gradient - gradient
        projection = np.eye(n_params) - np.outer(step, gradient_delta) / (
            step @ gradient_delta
        )
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (step @ gradient_delta)
        params = params + step
        value = new_value
        gradient = new_gradient
