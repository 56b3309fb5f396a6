"""Fit regularised logistic regression to records with ``line_id``, ``label`` and ``features``.

Each model minimises the mean log loss plus ``reg_param`` times an elastic net penalty: a mix of the
L1 norm and half the squared L2 norm of the coefficients, each scaled by its feature's standard
deviation. One pass over the records aggregates the loss, gradient and Hessian of every unconverged
model. Newton steps are computed from these sums, whose size is independent of the record count.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tablelearn.operators.blocks import Block, sum_blocks
from tablelearn.operators.logistic import newton
from tablelearn.operators.logistic.census import FeatureStats
from tablelearn.operators.logistic.model import LogisticModel
from tablelearn.operators.logistic.record_blocks import (
    RecordBlocks,
    iter_fold_slices,
    open_records,
)

MAX_ITERATIONS = 100

# A model has converged when the predicted decrease in its objective falls below this threshold.
_TOLERANCE = 1e-12

# Keeps the Hessian invertible when features are collinear, without changing the minimum.
_DAMPING = 1e-10


class Hyperparams(NamedTuple):
    """Hyperparameters that define the objective. ``elastic_net`` is the L1 ratio."""

    reg_param: float
    elastic_net: float = 0.0
    fit_intercept: bool = True


class FitSpec(NamedTuple):
    """Hyperparameters for one fit, with an optional fold to exclude from training."""

    setting: Hyperparams
    held_out: int | None = None


class FitResult(NamedTuple):
    """A fitted model and its objective value."""

    model: LogisticModel
    objective: float


def fit_logistic(
    records: DataFrame,
    settings: Sequence[Hyperparams],
    stats: FeatureStats | None = None,
) -> list[FitResult]:
    """Fit one model per setting on materialised records. Return [] unless both labels occur."""
    stats = stats or FeatureStats.of(records)
    if not stats.has_both_labels:
        return []
    with open_records(records, stats) as record_blocks:
        optimiser = NewtonOptimiser(
            record_blocks, [FitSpec(setting) for setting in settings]
        )
        return optimiser.advance_to(MAX_ITERATIONS)


class NewtonOptimiser:
    """Optimises multiple models together, sharing one pass over the records per iteration.

    Uses backtracking line search: if a step does not lower the objective, the weights are left
    unchanged and the next iteration tries half the step.
    """

    def __init__(self, records: RecordBlocks, problems: Sequence[FitSpec]):
        self._records = records
        self._problems = problems
        self._iteration = -1
        reg_param, elastic_net, fit_intercept = np.array(
            [p.setting for p in problems], float
        ).T
        train_stats = {
            fold: records.census.outside(fold)
            for fold in {p.held_out for p in problems}
        }
        stddevs = {fold: stats.moments()[1] for fold, stats in train_stats.items()}
        self._n_records = np.array(
            [train_stats[p.held_out].n_records for p in problems]
        )
        n_positives = np.array([train_stats[p.held_out].n_positives for p in problems])

        # The last weight is the intercept, which is not penalised.
        scaled_std = np.array(
            [np.append(stddevs[p.held_out] / records.scale, 0) for p in problems]
        )
        self._lasso = (reg_param * elastic_net)[:, None] * scaled_std
        self._ridge = (reg_param * (1 - elastic_net))[:, None] * scaled_std**2

        # Map each model's weights onto the standardised design matrix. Constant features are
        # masked out. Without an intercept, the constant column's weight must undo the centring.
        self._effect = np.eye(scaled_std.shape[1]) * (scaled_std > 0)[:, None, :]
        centring_offset = (scaled_std > 0) * np.append(
            records.centre / records.scale, 0
        )
        self._effect[:, -1] = np.where(fit_intercept[:, None], 0, centring_offset)
        self._effect[:, -1, -1] = fit_intercept

        self._weights = np.zeros_like(scaled_std)
        self._weights[:, -1] = fit_intercept * np.log(
            n_positives / (self._n_records - n_positives)
        )
        self._objective = np.full(len(problems), np.inf)
        self._proposal = self._weights.copy()
        self._promised_gain = np.full(len(problems), np.inf)

    def advance_to(self, max_iter: int) -> list[FitResult]:
        """Run until convergence or ``max_iter`` total iterations, and return the current fits."""
        while self._iteration < max_iter and (self._promised_gain > _TOLERANCE).any():
            self._try_proposals(np.flatnonzero(self._promised_gain > _TOLERANCE))
            self._iteration += 1
        return [
            FitResult(
                self._records.to_model(weights, problem.setting.fit_intercept),
                float(objective),
            )
            for problem, weights, objective in zip(
                self._problems, self._weights, self._objective
            )
        ]

    def _try_proposals(self, active: np.ndarray) -> None:
        objective, gradients, hessians = self._evaluate(active)
        improved = objective < self._objective[active]
        accepted = active[improved]
        rejected = active[~improved]
        self._proposal[rejected] = (
            self._proposal[rejected] + self._weights[rejected]
        ) / 2
        self._promised_gain[rejected] /= 2
        self._weights[accepted], self._objective[accepted] = (
            self._proposal[accepted],
            objective[improved],
        )
        self._proposal[accepted], self._promised_gain[accepted] = (
            newton.solve_newton_subproblems(
                self._weights[accepted],
                gradients[improved],
                hessians[improved],
                self._lasso[accepted],
            )
        )

    def _evaluate(
        self, active: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Evaluate the objective and its smooth part's derivatives at the proposed weights."""
        weights = self._proposal[active]
        transform = self._effect[active]
        ridge = self._ridge[active]
        held_out = [self._problems[index].held_out for index in active]
        n_weights = weights.shape[1]
        sum_losses = partial(_block_loss_sums, np.matvec(transform, weights), held_out)
        sums = sum_blocks(
            self._records.blocks, sum_losses, len(active) * newton.n_sums(n_weights)
        )
        means = sums.reshape(len(active), -1) / self._n_records[active, None]
        loss, gradients, hessians = newton.unpack_loss_sums(means, n_weights)
        return (
            loss
            + np.vecdot(self._lasso[active], np.abs(weights))
            + np.vecdot(ridge, weights**2) / 2,
            np.vecmat(gradients, transform) + ridge * weights,
            transform.mT @ hessians @ transform
            + np.eye(n_weights) * (ridge + _DAMPING)[:, None, :],
        )


def _block_loss_sums(
    weights: np.ndarray, held_out: Sequence[int | None], block: Block
) -> np.ndarray:
    """Compute each model's ``loss_sums`` over a block, excluding its held-out fold."""
    total = np.zeros((len(weights), newton.n_sums(weights.shape[1])))
    for fold, rows in iter_fold_slices(block):
        trains_on_fold = np.array([fold != excluded for excluded in held_out])
        design = block["design"][rows]
        labels = block["labels"][rows]
        total[trains_on_fold] += newton.loss_sums(
            design, labels, weights[trains_on_fold]
        )
    return total.ravel()
