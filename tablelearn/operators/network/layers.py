"""Forward pass, backpropagation and Adam updates for a dense classifier on one block of rows.

A network is a list of weight matrices, one per layer, with a row per input and a final bias row.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

Layers = list[np.ndarray]

# Decay rates of the first and second gradient moments in Adam (Kingma and Ba, 2015).
_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.999

# Limits how many class probabilities a task holds in memory, regardless of the number of classes.
_MAX_PROBABILITIES_PER_CHUNK = 1 << 20


def activation_names(n_layers: int) -> list[str]:
    """Return each layer's activation. The first is bounded to limit the effect of outliers."""
    hidden = ["tanh", *["relu"] * n_layers][: n_layers - 1]
    return [*hidden, "softmax"]


def init_layers(layer_sizes: Sequence[int], seed: int) -> Layers:
    """Initialise Glorot-uniform weights and zero biases for the given sizes, input layer first."""
    rng = np.random.default_rng(seed)
    weights = (
        rng.uniform(-1, 1, shape) * (6 / sum(shape)) ** 0.5
        for shape in pairwise(layer_sizes)
    )
    return [np.pad(matrix, ((0, 1), (0, 0))) for matrix in weights]


def split_into_chunks(layers: Layers, rows: np.ndarray) -> list[np.ndarray]:
    """Split rows or row indices into chunks to bound the memory used by the network's outputs."""
    chunk_size = max(1, _MAX_PROBABILITIES_PER_CHUNK // layers[-1].shape[1])
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def forward(layers: Layers, features: np.ndarray) -> list[np.ndarray]:
    """Return the features followed by each layer's output, ending with the class probabilities."""
    outputs = [features]
    for layer, activation in zip(layers, activation_names(len(layers))):
        z = outputs[-1] @ layer[:-1] + layer[-1]
        if activation == "softmax":
            exp_z = np.exp(z - z.max(axis=1, keepdims=True))
            outputs.append(exp_z / exp_z.sum(axis=1, keepdims=True))
        else:
            outputs.append(np.tanh(z) if activation == "tanh" else np.maximum(z, 0))
    return outputs


def compute_gradients(
    layers: Layers, features: np.ndarray, labels: np.ndarray
) -> Layers:
    """Compute the gradient of the mean cross-entropy for every layer by backpropagation."""
    *inputs, delta = forward(layers, features)
    delta[np.arange(len(labels)), labels] -= 1
    delta /= len(labels)
    input_activations = [None, *activation_names(len(layers))]
    grads = []
    for layer, x, activation in reversed(list(zip(layers, inputs, input_activations))):
        grads.append(np.vstack([x.T @ delta, delta.sum(axis=0)]))
        if activation is not None:
            delta = delta @ layer[:-1].T * (1 - x**2 if activation == "tanh" else x > 0)
    return grads[::-1]


def adam_epoch(
    layers: Layers,
    features: np.ndarray,
    labels: np.ndarray,
    batches: Sequence[np.ndarray],
    learning_rate: float,
) -> Layers:
    """Run one Adam step per mini-batch of row indices and return the updated layers."""
    layers = [layer.copy() for layer in layers]
    first_moments = [np.zeros_like(layer) for layer in layers]
    second_moments = [np.zeros_like(layer) for layer in layers]
    for step, batch in enumerate(batches, start=1):
        step_size = (
            learning_rate * (1 - _ADAM_BETA2**step) ** 0.5 / (1 - _ADAM_BETA1**step)
        )
        grads = _batch_gradients(layers, features, labels, batch)
        for layer, grad, m, v in zip(layers, grads, first_moments, second_moments):
            m += (1 - _ADAM_BETA1) * (grad - m)
            v += (1 - _ADAM_BETA2) * (grad * grad - v)
            layer -= step_size * m / (np.sqrt(v) + 1e-8)
    return layers


def _batch_gradients(
    layers: Layers, features: np.ndarray, labels: np.ndarray, batch: np.ndarray
) -> Layers:
    total = [0.0] * len(layers)
    for chunk in split_into_chunks(layers, batch):
        grads = compute_gradients(layers, features[chunk], labels[chunk])
        total = [
            acc + len(chunk) / len(batch) * grad for acc, grad in zip(total, grads)
        ]
    return total
