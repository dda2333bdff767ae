"""L-BFGS optimizer for small models fitted on a bounded sample."""

from __future__ import annotations

import logging
from collections.abc import Callable

import numpy as np

_log = logging.getLogger(__name__)

_HISTORY_SIZE = 10


def dot(a: np.ndarray, b: np.ndarray) -> float:
    """Return the inner product. Avoids ``@``, whose threading overhead far outweighs the gain at this vector size."""
    return np.einsum("i,i", a, b)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    param_count: int,
    tolerance: float = 1e-5,
    max_iterations: int = 1000,
) -> np.ndarray:
    """Find the parameters that minimize a smooth convex ``objective``, which returns (loss, gradient), using L-BFGS."""
    params = np.zeros(param_count)
    loss, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iterations):
        direction = _compute_descent_direction(gradient, history)
        step_size = 1.0
        while (trial := objective(params + step_size * direction))[
            0
        ] > loss + 1e-4 * step_size * dot(gradient, direction):
            step_size /= 2
        step = step_size * direction
        gradient_delta = trial[1] - gradient
        params = params + step
        if loss - trial[0] <= tolerance * abs(loss):
            return params
        if dot(step, gradient_delta) > 0:
            history = [*history[1 - _HISTORY_SIZE :], (step, gradient_delta)]
        loss, gradient = trial
    _log.warning("The fit had not converged after %d steps", max_iterations)
    return params


def _compute_descent_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction from recent steps and gradient deltas using the L-BFGS two-loop recursion."""
    if not history:
        return -gradient / max(dot(gradient, gradient) ** 0.5, 1e-12)
    direction, alphas = -gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(dot(step, direction) / dot(step, gradient_delta))
        direction = direction - alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= dot(step, gradient_delta) / dot(gradient_delta, gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - dot(gradient_delta, direction) / dot(step, gradient_delta)
        ) * step
    return direction
