"""Word shingles of texts and their fast similarity sketches, computed inside tasks."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablelearn.llm.rows import iter_text_slices

_EMPTY_BIN = np.uint64(2**64 - 1)

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted 64-bit hashes of its distinct runs of ``width`` words.

    Words lie between ASCII white space, with A-Z lower-cased. Fewer words than ``width`` make one
    shingle, and a text without words has none.
    """
    weights = _generate_hash_constants(width, seed=0) | np.uint64(1)
    for part in iter_text_slices(texts):
        for words in _hash_words(part):
            if not len(words):
                yield words
                continue
            hashes = np.sort(np.correlate(words, weights[: len(words)]))
            yield hashes[np.append(True, hashes[1:] != hashes[:-1])]


class SimilaritySketcher:
    """Fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017), cut into bands.

    In each of the first ``size`` passes every element falls into a hashed bin with a hashed value.
    Each of the next ``size`` passes sends all elements to one bin, so that no bin can stay empty.
    A bin holds the least value of the earliest pass that reached it, and the passes stop once all
    bins are filled: after about ``n + size * log(size)`` hashes instead of ``n * size``. Two sets
    agree in a bin with the probability of their Jaccard similarity, and the number of such bins
    obeys the Chernoff bounds of independent MinHash values.
    """

    def __init__(self, n_bands: int, band_size: int, seed: int):
        self.size = n_bands * band_size
        self._pass_seeds = _generate_hash_constants(2 * self.size, seed + 1)[:, None]
        self._passes = np.arange(2 * self.size, dtype=np.uint64)[:, None]
        self._band_weights = _generate_hash_constants(self.size, seed + 2).reshape(
            n_bands, -1
        ) | np.uint64(1)

    def sketch(self, elements: np.ndarray) -> np.ndarray:
        """The bins of a set that is not empty. A value has its pass in the top 16 bits."""
        size = self.size
        bins = np.full(size, _EMPTY_BIN)
        at_once = math.ceil(size * (math.log(size) + 2) / len(elements))
        for first in range(0, 2 * size, at_once):
            passes = self._passes[first : first + at_once]
            hashes = _mix64(elements ^ self._pass_seeds[first : first + at_once])
            places = (hashes >> 40) * np.uint64(size) >> 24
            if first + at_once > size:
                places = np.where(passes < size, places, passes - np.uint64(size))
            values = passes << 48 | hashes & np.uint64(2**40 - 1)
            np.minimum.at(bins, places.view(np.int64).ravel(), values.ravel())
            if bins.max() != _EMPTY_BIN:
                break
        return bins

    def band_keys(self, elements: np.ndarray) -> np.ndarray:
        """One hash per band of the sketch, and none for an empty set."""
        if not len(elements):
            return elements
        bands = self.sketch(elements).reshape(self._band_weights.shape)
        return (bands * self._band_weights).sum(axis=1)


def _hash_words(texts: pa.Array) -> Iterator[np.ndarray]:
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    words = split.flatten().dictionary_encode()
    distinct = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    codes = words.indices.to_numpy()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[codes]
    for first, end in pairwise(split.offsets.to_numpy()):
        # Arrow splits an empty text into one empty word.
        yield hashes[first : end if distinct[codes[first]] else first]


def _generate_hash_constants(count: int, seed: int) -> np.ndarray:
    start = _mix64(np.array([seed % 2**64], np.uint64))
    return _mix64(start + _GAMMA * np.arange(1, count + 1, dtype=np.uint64))


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31
