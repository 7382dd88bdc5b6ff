"""Optimisation routines for fitting small models on bounded-size samples."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]
LinearOperator = Callable[[np.ndarray], np.ndarray]

_L2_PENALTY = 0.1
_LBFGS_HISTORY_SIZE = 8
_MIN_STEP_SIZE = 1e-10


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    matvec: LinearOperator,
    rmatvec: LinearOperator,
    labels: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression to labels in [0, 1], L2-regularised towards ``initial_weights``.

    The feature matrix is given implicitly: ``matvec`` maps weights to per-example logits, and
    ``rmatvec`` applies its transpose.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = matvec(weights)
        delta = weights - initial_weights
        loss = (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + _L2_PENALTY * _dot(delta, delta) / 2
        )
        return loss, rmatvec(sigmoid(logits) - labels) + _L2_PENALTY * delta

    return minimize(objective, initial_weights, steps=200)


def minimize(
    objective: Objective,
    initial_params: np.ndarray,
    steps: int = 80,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a smooth convex function using L-BFGS. ``objective`` returns (value, gradient)."""
    params, (value, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(steps):
        direction = -_apply_inverse_hessian(gradient, history)
        step_size = 1.0
        while True:
            new_value, new_gradient = objective(params + step_size * direction)
            if new_value <= value + 1e-4 * step_size * _dot(gradient, direction):
                break
            if (step_size := step_size / 2) < _MIN_STEP_SIZE:
                return params
        step = step_size * direction
        grad_delta = new_gradient - gradient
        if _dot(step, grad_delta) > 0:
            history.append((step, grad_delta))
        improvement = value - new_value
        params = params + step
        value = new_value
        gradient = new_gradient
        if improvement <= tolerance * max(abs(value), 1):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.sqrt(_dot(gradient, gradient)), 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, result) / _dot(step, grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - _dot(grad_delta, result) / _dot(step, grad_delta)) * step
    return result


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product so the result is reproducible across machines."""
    return float(np.einsum("i,i", left, right))
