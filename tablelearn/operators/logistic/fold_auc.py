"""Compute the exact ROC AUC of hundreds of models, each on its held-out fold.

Each block scores its records from every fold and pre-aggregates label counts by score. Spark then
sorts those counts once for all models.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np

from tablelearn.operators import roc
from tablelearn.operators.blocks import Block, Columns, unpack_blocks
from tablelearn.operators.logistic.model import LogisticModel
from tablelearn.operators.logistic.record_blocks import RecordBlocks, iter_fold_slices
from tablelearn.operators.ordering import get_range_count

_SCORE_COUNTS_SCHEMA = "model_no INT, score DOUBLE, positives INT, negatives INT"

# Sampling this many scores per range is enough to balance the range partitions.
_SAMPLED_PER_RANGE = 200


def compute_held_out_aucs(
    records: RecordBlocks, models: Sequence[LogisticModel], folds: Sequence[int]
) -> list[float | None]:
    """Return each model's ROC AUC on the corresponding fold in ``folds``."""
    weights = np.array([model.coefficients for model in models]) * records.scale
    # Deduplicate, since a converged fit yields the same model at every later iteration limit.
    unique_models, model_indices = np.unique(
        np.column_stack([folds, weights]), axis=0, return_inverse=True
    )
    blocks = records.blocks.frame
    n_scores = len(unique_models) * records.census.n_records // len(set(folds))
    counts, sample = (
        unpack_blocks(
            blocks, partial(_count_by_score, unique_models, step), _SCORE_COUNTS_SCHEMA
        )
        for step in (
            1,
            max(1, n_scores // (_SAMPLED_PER_RANGE * get_range_count(blocks))),
        )
    )
    aucs = roc.auc_from_counts(counts, "score", ["model_no"], sample)
    auc_by_model = dict(aucs.select("model_no", "auc").collect())
    return [auc_by_model.get(model_index) for model_index in model_indices]


def _count_by_score(models: np.ndarray, step: int, block: Block) -> Iterator[Columns]:
    """Count labels by model and score, using every ``step``-th held-out record in the block."""
    for fold, rows in iter_fold_slices(block):
        rows = slice(rows.start, rows.stop, step)
        labels, features = block["labels"][rows], block["design"][rows, :-1].T.copy()
        model_counts = []
        for model_index in np.flatnonzero(models[:, 0] == fold):
            # Sum term by term: a matrix product may round differently for identical features.
            scores = sum(map(np.multiply, models[model_index, 1:], features))
            unique_scores, inverse = np.unique(scores, return_inverse=True)
            counts = (
                np.bincount(inverse, mask).astype(np.int32)
                for mask in (labels, 1 - labels)
            )
            model_counts.append(
                (
                    np.full(len(unique_scores), model_index, np.int32),
                    unique_scores,
                    *counts,
                )
            )
        if model_counts:
            columns = map(np.concatenate, zip(*model_counts))
            yield dict(zip(["model_no", "score", "positives", "negatives"], columns))
