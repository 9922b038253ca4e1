"""Driver-side limited-memory BFGS (L-BFGS) optimiser for gradients computed on the cluster."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 10
# Stop early when the relative loss improvement over the last PATIENCE steps is below TOLERANCE.
TOLERANCE, PATIENCE = 2e-3, 3


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_evaluations: int,
) -> np.ndarray:
    """Return the best parameters found for a smooth, positive objective that returns its loss and gradient."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history = deque(maxlen=HISTORY_SIZE)
    losses = deque([np.inf, loss], maxlen=PATIENCE + 1)
    step_size = 1.0
    for _ in range(max_evaluations - 1):
        if np.linalg.norm(gradient) < 1e-9 or losses[0] - loss < TOLERANCE * loss:
            break
        step = -step_size * _apply_inverse_hessian(gradient, history)
        new_loss, new_gradient = objective(params + step)
        if not new_loss <= loss + 1e-4 * gradient @ step:
            step_size /= 4
            continue
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
        step_size = 1.0
        losses.append(loss)
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
