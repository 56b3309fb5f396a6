"""Evaluation metrics for ALS models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablelearn.operators import metrics
from tablelearn.operators.als.settings import ALSConfig, Trial


class ErrorMetrics(dict[tuple[Trial, int, int], dict]):
    """Results of ``metrics.compute_rating_metrics``, keyed by trial, iteration and data split.

    ``objective`` is what the split would contribute to the training objective. Splits with no
    ratings return empty metrics.
    """

    def __missing__(self, key: tuple[Trial, int, int]) -> dict:
        return metrics.EMPTY_METRICS | {"objective": 0.0}


def collect_errors(
    error_sums: DataFrame, trials: Sequence[Trial], config: ALSConfig
) -> ErrorMetrics:
    """Aggregate error sums into metrics, collecting only one row per trial, iteration and split."""
    objective = (
        f"coalesce(sum(squared_error) + {config.penalty}D * sum(squared_lengths), 0)"
    )
    keys = ["trial_no", "iteration", "part"]
    rows = metrics.compute_rating_metrics(
        error_sums, keys, f"{objective} AS objective"
    ).collect()
    return ErrorMetrics(
        {(trials[row.trial_no], row.iteration, row.part): row.asDict() for row in rows}
    )
