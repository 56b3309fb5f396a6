"""Numerical routines for language identification: n-gram hashing, FTRL updates and softmax."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS

# Beyond this many languages, features share weights to keep the model size bounded.
_MAX_STRIDE = 32

_MAX_NGRAM_LENGTH = 3
_CHARACTERS_AT_ONCE = 1 << 20
_WEIGHTS_PER_BATCH = 1 << 22

# Multiplicative hashing constant: an odd number close to 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

Vector = tuple[np.ndarray, np.ndarray]


def count_ngrams(text: str) -> Vector:
    """Return the distinct hashed character 1- to 3-grams of the lower-cased text, with counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    if len(code_points) <= _CHARACTERS_AT_ONCE:
        return np.unique(_hash_ngrams(code_points, 0), return_counts=True)
    starts = range(0, len(code_points), _CHARACTERS_AT_ONCE)
    counts = sum(
        np.bincount(_hash_ngrams(code_points, start), minlength=N_FEATURES)
        for start in starts
    )
    return np.flatnonzero(counts), counts[counts > 0]


def tf_idf(text: str, idf: np.ndarray) -> Vector:
    """Return feature indices and L2-normalised TF-IDF values, using sublinear term frequency."""
    features, counts = count_ngrams(text)
    features = features.astype(np.intp)
    values = (1 + np.log(counts.astype(np.float32))) * idf[features]
    return features, values / np.linalg.norm(values)


@dataclass(frozen=True)
class WeightLayout:
    """Layout of a flat weight array that stores each feature's per-class weights contiguously."""

    n_classes: int

    @property
    def stride(self) -> int:
        """The offset between the first weights of consecutive features."""
        return min(self.n_classes, _MAX_STRIDE)

    @property
    def size(self) -> int:
        """The length of the flat array."""
        return N_FEATURES * self.stride + self.n_classes - self.stride

    def by_feature(self, flat: np.ndarray) -> np.ndarray:
        """Return a strided view of the flat array with one row per feature."""
        strides = self.stride * flat.itemsize, flat.itemsize
        return np.ndarray(
            (N_FEATURES, self.n_classes), flat.dtype, flat, strides=strides
        )

    def parts(self, vector: Vector) -> list[Vector]:
        """Split a sparse vector into chunks to bound the memory used by each weight lookup."""
        chunk_size = max(1, _WEIGHTS_PER_BATCH // self.n_classes)
        starts = range(0, len(vector[0]), chunk_size)
        return [
            (vector[0][i : i + chunk_size], vector[1][i : i + chunk_size])
            for i in starts
        ]


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser with an elastic net penalty (McMahan et al., 2013).

    ``alpha`` and ``beta`` control the per-coordinate learning rate. A weight stays at exactly 0
    until its accumulated gradient exceeds ``l1`` in magnitude, and ``l2`` shrinks non-zero weights.
    """

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, examples: Iterable[tuple[Vector, int]], layout: WeightLayout
    ) -> np.ndarray:
        """Run one multinomial log loss update per example and return the flat ``z`` and ``n``."""
        state = np.zeros((2, layout.size), np.float32)
        z, n = map(layout.by_feature, state)
        for vector, label in examples:
            chunks = layout.parts(vector)
            errors = softmax(
                sum(values @ self.weights(z[idx], n[idx]) for idx, values in chunks)
            )
            errors[label] -= 1
            for idx, values in chunks:
                z_prev = z[idx]
                n_prev = n[idx]
                gradient = np.outer(values, errors)
                n[idx] = n_new = n_prev + gradient**2
                sigma = (np.sqrt(n_new) - np.sqrt(n_prev)) / self.alpha
                z[idx] = z_prev + gradient - sigma * self.weights(z_prev, n_prev)
        return state


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _hash_ngrams(code_points: np.ndarray, first: int) -> np.ndarray:
    """Return the feature indices of the n-grams that start in the chunk at offset ``first``."""
    code_points = code_points[
        first : first + _CHARACTERS_AT_ONCE + _MAX_NGRAM_LENGTH - 1
    ]
    hashes = code_points * _HASH_MULTIPLIER
    ngram_hashes = [hashes[:_CHARACTERS_AT_ONCE]]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ code_points[length:]) * _HASH_MULTIPLIER
        ngram_hashes.append(hashes[:_CHARACTERS_AT_ONCE])
    return np.concatenate(ngram_hashes) >> 32 - FEATURE_BITS
