"""Proximal Newton steps (Lee, Sun and Saunders, 2014), vectorised across models."""

import numpy as np

_ROWS_PER_PRODUCT = 250
_MAX_PIVOTS = 500
_GRADIENT_TOLERANCE = 1e-12


def n_sums(n_weights: int) -> int:
    """Return the packed length of one model's loss, gradient and upper-triangular Hessian."""
    return (n_weights + 1) * (n_weights + 2) // 2


def loss_sums(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum the log loss, gradient and Hessian over the records for each row of ``weights``."""
    n_weights = design.shape[1]
    triu_i, triu_j = np.triu_indices(n_weights)
    sums = np.zeros((len(weights), n_sums(n_weights)))
    for start in range(0, len(design), _ROWS_PER_PRODUCT):
        rows = slice(start, start + _ROWS_PER_PRODUCT)
        signed_x = design[rows] * (1.0 - 2.0 * labels[rows, None])
        neg_margins = weights @ signed_x.T
        odds = np.exp(-np.abs(neg_margins))
        p_max = 1 / (1 + odds)
        p_min = odds * p_max
        sums[:, 0] += (np.maximum(neg_margins, 0) - np.log(p_max)).sum(axis=1)
        sums[:, 1 : 1 + n_weights] += np.where(neg_margins > 0, p_max, p_min) @ signed_x
        sums[:, 1 + n_weights :] += (p_max * p_min) @ (
            signed_x[:, triu_i] * signed_x[:, triu_j]
        )
    return sums


def unpack_loss_sums(
    sums: np.ndarray, n_weights: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack the output of ``loss_sums`` into losses, gradients and Hessians."""
    triu_i, triu_j = np.triu_indices(n_weights)
    hessians = np.empty((len(sums), n_weights, n_weights))
    hessians[:, triu_i, triu_j] = hessians[:, triu_j, triu_i] = sums[:, 1 + n_weights :]
    return sums[:, 0], sums[:, 1 : 1 + n_weights], hessians


def solve_newton_subproblems(
    weights: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, lasso: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise each model's quadratic approximation plus the L1 penalty ``lasso * |weight|``.

    Return the new weights and the predicted decrease in the objective.

    Uses feature-sign search (Lee, Battle, Raina and Ng, 2007). With the signs fixed, the problem is
    a linear system. Step towards its solution, stopping if a weight reaches zero. At the solution,
    activate the zero weight that most violates the optimality conditions. Repeat until none does.
    """
    new_weights = weights.copy()
    signs = np.sign(weights)
    linear = np.matvec(hessians, weights) - gradients
    pending = np.arange(len(weights))
    for _ in range(_MAX_PIVOTS):
        new_weights[pending], signs[pending], unconverged = _pivot(
            new_weights[pending],
            signs[pending],
            hessians[pending],
            linear[pending],
            lasso[pending],
        )
        pending = pending[unconverged]
        if not len(pending):
            break
    steps = new_weights - weights
    smooth_change = np.vecdot(steps, gradients + np.matvec(hessians, steps) / 2)
    return (
        new_weights,
        np.vecdot(lasso, np.abs(weights) - np.abs(new_weights)) - smooth_change,
    )


def _pivot(
    weights: np.ndarray,
    signs: np.ndarray,
    hessians: np.ndarray,
    linear: np.ndarray,
    lasso: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one feature-sign step and return the weights, signs and a mask of unconverged models."""
    active = (signs != 0) | (lasso == 0)
    system = np.where(
        active[:, :, None] & active[:, None, :], hessians, np.eye(weights.shape[1])
    )
    solutions = np.linalg.solve(
        system, ((linear - lasso * signs) * active)[:, :, None]
    )[:, :, 0]

    crosses_zero = (lasso > 0) & (solutions * signs < 0)
    step_limits = np.divide(
        weights, weights - solutions, out=np.ones_like(solutions), where=crosses_zero
    )
    step_size = step_limits.min(axis=1, keepdims=True)
    at_zero = crosses_zero & (step_limits == step_size)
    weights = np.where(at_zero, 0, weights + step_size * (solutions - weights))
    signs = np.where(at_zero, 0, signs)

    neg_gradients = linear - np.matvec(hessians, weights)
    violations = np.where(active, 0, np.abs(neg_gradients) - lasso)
    step_truncated = crosses_zero.any(axis=1)
    should_activate = ~step_truncated & (violations.max(axis=1) > _GRADIENT_TOLERANCE)
    entering_index = should_activate, violations[should_activate].argmax(axis=1)
    signs[entering_index] = np.sign(neg_gradients[entering_index])
    return weights, signs, step_truncated | should_activate
