"""Deterministic hash-based splits and folds.

Rows are assigned by an MD5 hash of the seed and the row key. Unlike with ``randomSplit``,
assignments are reproducible across runs and clusters and remain stable when rows are added.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from tablelearn.functions import literals

SPLIT_BUCKETS = 10_000


def digest(keys: Sequence[str], seed: int | str) -> str:
    """Return the 32-character MD5 hex digest of ``seed|key|key...``."""
    parts = [literals.string(str(seed)), *(f"string({key})" for key in keys)]
    return f"md5(concat_ws('|', {', '.join(parts)}))"


def hash_bucket(keys: Sequence[str], seed: int | str, n_buckets: int) -> str:
    """Return a bucket from 0 to ``n_buckets - 1`` based on the digest's first eight hex digits."""
    if n_buckets < 1:
        raise ValueError(f"the number of buckets must be positive, got {n_buckets}")
    return (
        f"int(bigint(conv(substr({digest(keys, seed)}, 1, 8), 16, 10)) % {n_buckets})"
    )


def split_name(
    keys: Sequence[str], seed: int | str, weights: Mapping[str, float]
) -> str:
    """Hash the key into ``SPLIT_BUCKETS`` buckets and return its split name. Weights are relative.

    The name is looked up in an array with one element per equal-width bucket range. With a CASE
    expression, a filter on the name would recompute the digest for every split.
    """
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(
            f"shares must not be negative or all zero, got {dict(weights)}"
        )
    upper_bounds = [
        round(SPLIT_BUCKETS * end / total) for end in accumulate(weights.values())
    ]
    step = math.gcd(*upper_bounds)
    name_arrays = (
        f"array_repeat({literals.string(name)}, {(end - start) // step})"
        for name, (start, end) in zip(weights, pairwise([0, *upper_bounds]))
    )
    return f"concat({', '.join(name_arrays)})[int({hash_bucket(keys, seed, SPLIT_BUCKETS)} div {step})]"
