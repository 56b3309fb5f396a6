"""Labelled records cached on the executors, standardised and sorted by fold within each block."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablelearn.operators.blocks import (
    Block,
    Blocks,
    compute_block_count,
    cached_blocks,
    to_matrix,
)
from tablelearn.operators.logistic.census import FeatureStats, with_default_fold
from tablelearn.operators.logistic.model import LogisticModel

_RECORDS_PER_BLOCK = 200_000
_BLOCK_SCHEMA = "design BINARY, labels BINARY, folds BINARY"


class RecordBlocks(NamedTuple):
    """Blocks whose ``design`` matrix is ``(features - centre) / scale``, then a column of ones."""

    blocks: Blocks
    census: FeatureStats
    centre: np.ndarray
    scale: np.ndarray

    def to_model(self, weights: np.ndarray, fit_intercept: bool) -> LogisticModel:
        """Convert design matrix weights to a model on the original feature scale."""
        coefficients = weights[:-1] / self.scale
        intercept = weights[-1] - coefficients @ self.centre if fit_intercept else 0
        return LogisticModel(float(intercept), coefficients.tolist())


@contextmanager
def open_records(records: DataFrame, census: FeatureStats) -> Iterator[RecordBlocks]:
    """Pack records into cached blocks for repeated passes. The input must not be empty."""
    centre, stddev = census.moments()
    scale = np.where(stddev > 0, stddev, 1)
    df = with_default_fold(records).select("line_id", "fold", "label", "features")
    n_cores = records.sparkSession.sparkContext.defaultParallelism
    n_blocks = compute_block_count(census.n_records, _RECORDS_PER_BLOCK, n_cores)
    with cached_blocks(
        df, "line_id", n_blocks, partial(_pack_block, centre, scale), _BLOCK_SCHEMA
    ) as blocks:
        yield RecordBlocks(blocks, census, centre, scale)


def iter_fold_slices(block: Block) -> Iterator[tuple[int, slice]]:
    """Yield ``(fold, row_slice)`` for each fold present in the block."""
    for fold, start, size in zip(
        *np.unique(block["folds"], return_index=True, return_counts=True)
    ):
        yield int(fold), slice(start, start + size)


def _pack_block(centre: np.ndarray, scale: np.ndarray, records: pa.Table) -> Block:
    records = records.sort_by([("fold", "ascending"), ("line_id", "ascending")])
    standardised = (to_matrix(records["features"], len(centre)) - centre) / scale
    return {
        "design": np.column_stack([standardised, np.ones(len(records))]),
        "labels": records["label"].to_numpy().astype(np.int8),
        "folds": records["fold"].to_numpy().astype(np.int16),
    }
