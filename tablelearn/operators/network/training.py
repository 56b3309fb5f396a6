"""Distributed training by iterative parameter mixing (McDonald, Hall and Mann, 2010).

In each iteration, every block of rows runs one epoch of Adam from the same weights, and the results
are averaged, weighted by block size. This takes one pass and shuffles no rows. Each pass also
evaluates its starting weights, so the learning curves cost only one extra pass in total.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablelearn.operators.blocks import (
    Block,
    Blocks,
    compute_block_count,
    cached_blocks,
    sum_blocks,
    to_matrix,
)
from tablelearn.operators.metrics import PROBABILITY_FLOOR
from tablelearn.operators.network.layers import (
    Layers,
    adam_epoch,
    forward,
    split_into_chunks,
    init_layers,
)
from tablelearn.operators.network.model import Network

# The block count is independent of the cluster, so training is reproducible across clusters.
_ROWS_PER_BLOCK = 250_000
_BLOCK_MULTIPLE = 8
_BLOCK_SCHEMA = "features BINARY, labels BINARY"

_STEPS_PER_EPOCH = 32
_MIN_BATCH_SIZE = 2

# Distance between the 10% and 90% quantiles of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563
_QUANTILES = (0, 0.1, 0.5, 0.9, 1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and early stopping settings.

    An iteration that fails to improve the best loss by more than ``min_gain`` halves the learning
    rate. Training stops after ``patience`` consecutive such iterations.
    """

    hidden_units: Sequence[int] = (32, 32, 16)
    max_iterations: int = 100
    patience: int = 3
    min_gain: float = 1e-3
    learning_rate: float = 0.005
    seed: int = 0


class IterationMetrics(NamedTuple):
    """Cross-entropy and accuracy over all training rows after an iteration."""

    iteration: int
    n_train: int
    loss: float
    accuracy: float


class TrainingResult(NamedTuple):
    """The training history and the network from its last iteration."""

    network: Network
    history: list[IterationMetrics]


def train_network(
    train_df: DataFrame,
    key_col: str,
    label_col: str,
    n_features: int,
    config: TrainingConfig = TrainingConfig(),
) -> TrainingResult | None:
    """Train on rows with a unique key, ``features`` and a label. Return None for empty input.

    The key determines the blocks and batches, so the result is independent of partitioning and
    row order. Each class is an output unit, so class names are collected as part of the model.
    """
    class_counts = train_df.groupBy(label_col).count().toArrow().sort_by(label_col)
    if not len(class_counts):
        return None
    classes = class_counts[label_col].to_pylist()
    n_train = pc.sum(class_counts["count"]).as_py()
    rows = train_df.selectExpr(f"{key_col} AS key", f"{label_col} AS label", "features")
    n_blocks = compute_block_count(n_train, _ROWS_PER_BLOCK, _BLOCK_MULTIPLE)
    pack_fn = partial(_pack_block, classes, n_features)
    with cached_blocks(rows, "key", n_blocks, pack_fn, _BLOCK_SCHEMA) as blocks:
        quantiles = (
            sum_blocks(blocks, _block_weighted_quantiles, len(_QUANTILES) * n_features)
            / n_train
        )
        centre, scale = _fit_robust_scaler(quantiles.reshape(-1, n_features))
        layers = init_layers(
            [n_features, *config.hidden_units, len(classes)], config.seed
        )
        layers, history = _run_training_loop(
            blocks, n_train, (centre, scale), layers, config
        )
    # Fold the standardisation into the first layer so the network accepts unscaled features.
    weights = layers[0][:-1] / scale[:, None]
    first_layer = np.vstack([weights, layers[0][-1] - centre @ weights])
    return TrainingResult(Network(classes, [first_layer, *layers[1:]]), history)


def _run_training_loop(
    blocks: Blocks,
    n_train: int,
    standardisation: tuple,
    layers: Layers,
    config: TrainingConfig,
) -> tuple[Layers, list[IterationMetrics]]:
    def run_pass(
        layers: Layers, iteration: int, rate: float
    ) -> tuple[IterationMetrics, Layers]:
        block_fn = partial(
            _evaluate_and_train_block,
            layers,
            standardisation,
            rate,
            (config.seed, iteration),
        )
        end_offsets = np.cumsum([layer.size for layer in layers])
        means = sum_blocks(blocks, block_fn, 2 + end_offsets[-1]) / n_train
        layer_updates = zip(np.split(means[2:], end_offsets), layers)
        metrics = IterationMetrics(iteration, n_train, *means[:2].tolist())
        return metrics, [
            flat_weights.reshape(layer.shape) for flat_weights, layer in layer_updates
        ]

    history, n_no_improvement, rate = [], 0, config.learning_rate
    _, next_layers = run_pass(layers, 0, rate)
    while len(history) < config.max_iterations and n_no_improvement < config.patience:
        layers = next_layers
        metrics, next_layers = run_pass(layers, len(history) + 1, rate)
        if all(metrics.loss < previous.loss - config.min_gain for previous in history):
            n_no_improvement = 0
        else:
            n_no_improvement, rate = n_no_improvement + 1, rate / 2
        history.append(metrics)
    return layers, history


def _pack_block(classes: list[str], n_features: int, rows: pa.Table) -> Block:
    rows = rows.sort_by("key")
    return {
        "features": to_matrix(rows["features"], n_features),
        "labels": pc.index_in(
            rows["label"], pa.array(classes, rows["label"].type)
        ).to_numpy(),
    }


def _block_weighted_quantiles(block: Block) -> np.ndarray:
    quantiles = np.quantile(block["features"], _QUANTILES, axis=0, method="nearest")
    return len(block["features"]) * quantiles.ravel()


def _fit_robust_scaler(quantiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a per-feature centre and scale that are robust to outliers."""
    minimum, p10, median, p90, maximum = quantiles
    widths = np.select(
        [p90 > p10, maximum > minimum],
        [p90 - p10, maximum - minimum],
        _NORMAL_INTERDECILE_RANGE,
    )
    return median, widths / _NORMAL_INTERDECILE_RANGE


def _evaluate_and_train_block(
    layers: Layers,
    standardisation: tuple,
    rate: float,
    seed: tuple[int, int],
    block: Block,
) -> np.ndarray:
    """Evaluate the network on a block, then train it for one epoch.

    Returns a flat array of the total loss, the number of correct predictions and the updated
    weights multiplied by the block size.
    """
    centre, scale = standardisation
    features = (block["features"] - centre) / scale
    labels = block["labels"]
    n_batches = max(1, min(_STEPS_PER_EPOCH, len(labels) // _MIN_BATCH_SIZE))
    batches = np.array_split(
        np.random.default_rng(seed).permutation(len(labels)), n_batches
    )
    metric_sums = sum(_evaluate_batches(layers, features, labels, batches))
    trained_layers = adam_epoch(layers, features, labels, batches, rate)
    return np.concatenate(
        [metric_sums, *(len(labels) * layer.ravel() for layer in trained_layers)]
    )


def _evaluate_batches(
    layers: Layers, features: np.ndarray, labels: np.ndarray, batches: list[np.ndarray]
) -> Iterator[np.ndarray]:
    for batch in chain.from_iterable(
        split_into_chunks(layers, batch) for batch in batches
    ):
        probs = forward(layers, features[batch])[-1]
        label_probs = probs[np.arange(len(batch)), labels[batch]]
        loss = -np.log(np.maximum(label_probs, PROBABILITY_FLOOR)).sum()
        yield np.array([loss, (probs.argmax(axis=1) == labels[batch]).sum()])
