"""Numerical helpers for fitting linear models to a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    iterations: int = 300,
) -> np.ndarray:
    """Return the parameters that minimize a convex function, using L-BFGS initialized at zero.

    ``objective`` must return the function's value and gradient.
    """
    params = np.zeros(n_params)
    loss, gradient = objective(params)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(iterations):
        step = -_times_inverse_hessian(gradient, history)
        for _ in range(50):
            new_loss, new_gradient = objective(params + step)
            if new_loss < loss + _SUFFICIENT_DECREASE * (gradient @ step):
                break
            step /= 2
        if loss - new_loss <= 1e-8 * abs(loss):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to a probability distribution."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _times_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction = gradient.copy()
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
