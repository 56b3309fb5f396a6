"""Tune logistic regression hyperparameters by cross-validated ROC AUC."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, product
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablelearn.operators import metrics
from tablelearn.operators.logistic.census import FeatureStats
from tablelearn.operators.logistic.fitting import NewtonOptimiser, FitSpec, Hyperparams
from tablelearn.operators.logistic.fold_auc import compute_held_out_aucs
from tablelearn.operators.logistic.model import LogisticModel
from tablelearn.operators.logistic.record_blocks import RecordBlocks, open_records
from tablelearn.sources.tables import create_report_df

_REPORT_SCHEMA = (
    "setting_no INT, max_iter INT, reg_param DOUBLE, fit_intercept BOOLEAN, elastic_net DOUBLE, "
    "n_folds INT, cv_auc DOUBLE, is_best BOOLEAN"
)


@dataclass(frozen=True)
class ParamGrid:
    """Hyperparameter values for a grid search, with 128 combinations by default."""

    max_iters: Sequence[int] = (1, 5, 10, 15)
    reg_params: Sequence[float] = (0.01, 0.03, 0.05, 0.1)
    fit_intercepts: Sequence[bool] = (False, True)
    elastic_nets: Sequence[float] = (0.0, 0.5, 0.8, 1.0)

    def settings(self) -> list[Hyperparams]:
        """Return every ``Hyperparams`` combination, with ``elastic_nets`` varying fastest."""
        combinations = product(self.reg_params, self.fit_intercepts, self.elastic_nets)
        return [
            Hyperparams(reg, l1_ratio, intercept)
            for reg, intercept, l1_ratio in combinations
        ]


class Search(NamedTuple):
    """A report with one row per setting, plus the best row and its full-data model, if any."""

    report: DataFrame
    best: dict | None
    model: LogisticModel | None


class _CrossValidationResult(NamedTuple):
    cv_auc: float | None
    model: LogisticModel | None


def search_by_folds(records: DataFrame, grid: ParamGrid = ParamGrid()) -> Search:
    """Cross-validate every setting using the ``fold`` column and select the highest mean AUC.

    A fold is used only if its training and validation sets each contain both labels. The records
    are read twice, so materialise them first.
    """
    stats = FeatureStats.of(records)
    folds = stats.usable_folds()
    candidates = list(product(grid.max_iters, grid.settings()))
    cv_results = dict.fromkeys(candidates, _CrossValidationResult(None, None))
    if folds:
        with open_records(records, stats) as record_blocks:
            cv_results = _cross_validate(record_blocks, grid, folds)
    best_index = metrics.argmax_ignoring_none(
        cv_results[candidate].cv_auc for candidate in candidates
    )
    rows = [
        {
            "setting_no": setting_no,
            "max_iter": max_iter,
            **setting._asdict(),
            "n_folds": len(folds),
            "cv_auc": cv_results[max_iter, setting].cv_auc,
            "is_best": setting_no == best_index,
        }
        for setting_no, (max_iter, setting) in enumerate(candidates)
    ]
    report = create_report_df(records.sparkSession, rows, _REPORT_SCHEMA)
    if best_index is None:
        return Search(report, None, None)
    return Search(report, rows[best_index], cv_results[candidates[best_index]].model)


def _cross_validate(
    records: RecordBlocks, grid: ParamGrid, folds: list[int]
) -> dict[tuple, _CrossValidationResult]:
    """Return the cross-validation result for each ``(max_iter, setting)`` pair.

    Every setting is also fitted to the full dataset in the same passes, which is cheaper than
    refitting the best one afterwards. Each iteration limit is a snapshot of the same training run.
    """
    settings = grid.settings()
    max_iters = sorted(set(grid.max_iters))
    problems = [
        FitSpec(setting, fold) for setting in settings for fold in [*folds, None]
    ]
    optimiser = NewtonOptimiser(records, problems)
    models = {
        (max_iter, *problem): fit.model
        for max_iter in max_iters
        for problem, fit in zip(problems, optimiser.advance_to(max_iter))
    }
    cv_keys = list(product(max_iters, settings, folds))
    aucs = compute_held_out_aucs(
        records, [models[key] for key in cv_keys], [key[-1] for key in cv_keys]
    )
    return {
        candidate: _CrossValidationResult(
            metrics.mean_ignoring_none(fold_aucs), models[*candidate, None]
        )
        for candidate, fold_aucs in zip(
            product(max_iters, settings), batched(aucs, len(folds))
        )
    }
