"""Configuration and factor initialisation for ALS training."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

REG_PARAM = 0.1
SEED = 42

# Moduli used by ``fixed_start``, one per component.
FIXED_START_MODULI = (7, 11, 13, 17)

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_CONSTANTS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def seeded_start(movie_ids: np.ndarray, rank: int, seed: int = SEED) -> np.ndarray:
    """Initialise vectors to a common direction plus noise hashed from the movie id and seed.

    Ratings share a large mean. Vectors that already reflect it converge in fewer iterations than
    vectors with random signs, and they also suit non-negative fits.
    """
    movie_hashes = _splitmix64(
        _splitmix64(movie_ids.astype(np.uint64)) + np.uint64(seed)
    )
    noise = (
        _splitmix64(movie_hashes[:, None] + np.arange(rank, dtype=np.uint64)) / 2.0**64
    )
    return (1.5 + noise) / rank**0.5


def fixed_start(movie_ids: np.ndarray, rank: int) -> np.ndarray:
    """Initialise vectors to ``((movie_id mod p) + 1) / p``, easily reproduced in other tools."""
    if rank != len(FIXED_START_MODULI):
        raise ValueError(
            f"the fixed start has rank {len(FIXED_START_MODULI)}, not {rank}"
        )
    moduli = np.array(FIXED_START_MODULI)
    return (movie_ids[:, None] % moduli + 1) / moduli


@dataclass(frozen=True)
class ALSConfig:
    """Settings shared by all trials of a fit.

    ``start`` initialises the movie vectors. Each iteration then solves for all users followed by
    all movies, in double precision.
    """

    penalty: float = REG_PARAM
    nonnegative: bool = False
    start: Callable[[np.ndarray, int], np.ndarray] = seeded_start

    def __post_init__(self) -> None:
        if self.penalty <= 0:
            raise ValueError(
                "the penalty must be positive, or rare ids have no unique vector"
            )


class Trial(NamedTuple):
    """One model to fit: its rank and the values of the ``part`` column to train on."""

    rank: int
    training_parts: tuple[int, ...] = (0,)

    @property
    def n_sums(self) -> int:
        """The number of normal sums per user or movie."""
        return (self.rank + 1) * (self.rank + 2) // 2

    @property
    def is_training(self) -> str:
        """The SQL predicate that selects the trial's training ratings."""
        return f"part IN ({', '.join(map(str, self.training_parts))})"


def _splitmix64(values: np.ndarray) -> np.ndarray:
    increment, first_multiplier, second_multiplier = map(np.uint64, _SPLITMIX_CONSTANTS)
    values = values + increment
    values = (values ^ values >> 30) * first_multiplier
    values = (values ^ values >> 27) * second_multiplier
    return values ^ values >> 31
