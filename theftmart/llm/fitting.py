"""Lightweight L-BFGS and FISTA optimisers for models fitted on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    steps: int,
    stiffness: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Minimise a smooth convex loss using L-BFGS with backtracking line search.

    ``objective`` returns the loss and its gradient. ``stiffness`` is a preconditioner: an estimate
    of the Hessian's diagonal, up to a scale factor. A good estimate speeds up convergence.
    """
    params, history = initial_params, deque(maxlen=12)
    loss, gradient = objective(params)
    for _ in range(steps):
        step = -_apply_inverse_hessian(gradient, history, stiffness)
        if -step @ gradient < 1e-9 * (1 + abs(loss)):
            break
        new_loss, new_gradient = objective(params + step)
        while new_loss > loss + 1e-4 * (step @ gradient):
            step /= 2
            new_loss, new_gradient = objective(params + step)
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque, stiffness: np.ndarray | float
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        return gradient / stiffness / max(np.abs(gradient / stiffness).max(), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ (grad_diff / stiffness)) / stiffness
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - (grad_diff @ direction) / (step @ grad_diff)) * step
    return direction


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 400
) -> tuple[float, np.ndarray]:
    """Fit an L1-regularised logistic regression and return its intercept and weights.

    Minimises the mean log loss plus ``penalty`` times the weights' L1 norm using accelerated
    proximal gradient descent (FISTA), so uninformative weights shrink to exactly zero.
    """
    feature_means = features.mean(0, dtype=np.float32)
    design = np.column_stack(
        [np.ones(len(labels), np.float32), features - feature_means]
    )
    step_size = 4 * len(labels) / float(np.linalg.eigvalsh(design.T @ design)[-1])
    thresholds = np.full(design.shape[1], step_size * penalty, np.float32)
    thresholds[0] = 0
    targets = labels.astype(np.float32)
    weights = lookahead = np.zeros_like(thresholds)
    for step in range(steps):
        updated = lookahead - step_size / len(labels) * (
            (sigmoid(design @ lookahead) - targets) @ design
        )
        thresholded = np.sign(updated) * np.maximum(np.abs(updated) - thresholds, 0)
        weights, lookahead = thresholded, thresholded + step / (step + 3) * (
            thresholded - weights
        )
    return float(weights[0] - feature_means @ weights[1:]), weights[1:].astype(
        np.float64
    )
