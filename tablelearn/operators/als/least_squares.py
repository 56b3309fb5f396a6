"""Batched solvers for the small least-squares problems that ALS solves within a task.

An *owner* is the user or movie whose vector is being solved for; its *partners* are the movies or
users on the other side of its ratings. The owner's vector minimises its squared rating errors plus
``penalty`` times its rating count times its squared L2 norm. The solvers keep owners on the last
array axis, so that each step is one vectorised operation over thousands of owners.
"""

from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np

from tablelearn.operators.als.settings import ALSConfig

# Ratings per batched matrix product, and linear systems per batched solve.
_RATINGS_PER_BATCH = 8_000
_SYSTEMS_PER_SOLVE = 2_000

# Up to this many ratings, the dual system (one unknown per rating) is cheaper than the primal
# system (one unknown per component).
_FEW_RATINGS = 4

_FULL_EXCHANGES = 12
_MAX_EXCHANGES = 500


class RatingBatch(NamedTuple):
    """Owners with similar rating counts, one per row, padded with partner -1 and rating 0."""

    owners: np.ndarray
    counts: np.ndarray
    partners: np.ndarray
    ratings: np.ndarray


def batch_ratings(
    owners: np.ndarray, partners: np.ndarray, ratings: np.ndarray
) -> Iterator[RatingBatch]:
    """Group ratings, already sorted by owner, into padded batches at least two thirds full."""
    starts = np.flatnonzero(np.diff(owners, prepend=-1))
    counts = np.diff(starts, append=len(owners))
    size_buckets = np.ceil(2 * np.log2(counts))
    partners = np.append(partners, -1)
    ratings = np.append(ratings, 0)
    for size_bucket in np.unique(size_buckets):
        members = np.flatnonzero(size_buckets == size_bucket)
        columns = np.arange(counts[members].max())
        batch_size = min(max(1, _RATINGS_PER_BATCH // len(columns)), _SYSTEMS_PER_SOLVE)
        for rows in np.split(members, range(batch_size, len(members), batch_size)):
            indices = np.where(
                columns < counts[rows, None], starts[rows, None] + columns, -1
            )
            yield RatingBatch(
                owners[starts[rows]], counts[rows], partners[indices], ratings[indices]
            )


def pad_vectors(vectors: np.ndarray) -> np.ndarray:
    """Pad partner vectors with a zero row for partner -1 and an extra column for the rating."""
    result = np.zeros(np.add(vectors.shape, 1), vectors.dtype)
    result[:-1, :-1] = vectors
    return result


def build_rating_terms(
    partners: np.ndarray, ratings: np.ndarray, partner_vectors: np.ndarray
) -> np.ndarray:
    """Return each partner's vector with the rating appended. Expects ``pad_vectors`` output."""
    terms = partner_vectors.take(partners, axis=0)
    terms[..., -1] = ratings
    return terms


def normal_sum_indices(rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of the products in an owner's *normal sums*.

    The normal sums are the coefficients of the normal equations, followed by the rating count.
    With a partner's vector at positions 0 to ``rank - 1`` and the rating at position ``rank``,
    each coefficient sums the product of two positions over the owner's ratings. Partial sums are
    additive, so an owner's ratings can be spread across tasks.
    """
    return np.nonzero(np.arange(rank)[:, None] <= np.arange(rank + 1))


def compute_normal_sums(batch: RatingBatch, partner_vectors: np.ndarray) -> np.ndarray:
    """Compute the normal sums of each owner in a batch. Expects ``pad_vectors`` output."""
    terms = build_rating_terms(batch.partners, batch.ratings, partner_vectors)
    # With a single rating this is an outer product, which NumPy computes faster by broadcasting.
    product_fn = np.multiply if terms.shape[1] == 1 else np.matmul
    products = product_fn(terms[:, :, :-1].mT, terms)
    upper_triangle = [products[:, i, i:] for i in range(products.shape[1])]
    return np.concatenate(
        [*upper_triangle, batch.counts[:, None]], axis=1, dtype=products.dtype
    )


def solve_sums(
    sums: np.ndarray,
    rank: int,
    config: ALSConfig,
    initial_guess: np.ndarray | None = None,
) -> np.ndarray:
    """Solve for one vector per row of normal sums. ``initial_guess`` only speeds up convergence."""
    vectors = np.empty((len(sums), rank), sums.dtype)
    for start in range(0, len(sums), _SYSTEMS_PER_SOLVE):
        rows = slice(start, start + _SYSTEMS_PER_SOLVE)
        systems = sums[rows, :-1].T.copy()
        systems /= config.penalty * sums[rows, -1]
        free = np.ones((rank, systems.shape[1]), bool)
        if config.nonnegative and initial_guess is not None:
            free &= initial_guess[rows].T != 0
        vectors[rows] = _minimise(_solve_primal_system, systems, free, config).T
    return vectors


def solve_batches(
    batches: list[RatingBatch], partner_vectors: np.ndarray, config: ALSConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield owners and their solved vectors.

    The batches must contain all ratings of each owner, and ``partner_vectors`` must come from
    ``pad_vectors``.
    """
    rank = partner_vectors.shape[1] - 1
    owners, sums = [], []
    for batch in batches:
        if batch.partners.shape[1] <= _FEW_RATINGS:
            yield batch.owners, _solve_dual_batch(batch, partner_vectors, config)
            continue
        owners.append(batch.owners)
        sums.append(compute_normal_sums(batch, partner_vectors))
        if batch is batches[-1] or sum(map(len, owners)) >= 4 * _SYSTEMS_PER_SOLVE:
            yield np.concatenate(owners), solve_sums(np.concatenate(sums), rank, config)
            owners, sums = [], []


def _solve_dual_batch(
    batch: RatingBatch, partner_vectors: np.ndarray, config: ALSConfig
) -> np.ndarray:
    terms = build_rating_terms(batch.partners, batch.ratings, partner_vectors)
    scale = np.sqrt(config.penalty * batch.counts).astype(terms.dtype)
    terms = np.divide(terms.transpose(1, 2, 0), scale, order="C")
    free = np.ones((terms.shape[1] - 1, len(scale)), bool)
    return _minimise(_solve_dual_system, terms, free, config).T


def _solve_primal_system(systems: np.ndarray, free: np.ndarray) -> np.ndarray:
    """Solve normal equations with 1 added to the diagonal, by symmetric Gaussian elimination."""
    size, n_systems = free.shape
    # With an extremely large rating, adding just 1 would be lost to rounding and leave the system
    # singular.
    min_ridge_ratio = 1_000 * np.finfo(systems.dtype).eps
    reduced = np.empty((size, size + 1, n_systems), systems.dtype)
    inverse_pivots, residuals, solution = np.empty((3, size, n_systems), systems.dtype)
    for i in range(size):
        row = systems[: size + 1 - i]
        systems = systems[size + 1 - i :]
        correction = np.einsum(
            "kn,kjn->jn", reduced[:i, i] * inverse_pivots[:i], reduced[:i, i:]
        )
        np.subtract(row, correction, out=reduced[i, i:])
        inverse_pivots[i] = free[i] / (
            reduced[i, i] + np.maximum(1, min_ridge_ratio * row[0])
        )
    for i in reversed(range(size)):
        correction = np.einsum("jn,jn->n", reduced[i, i + 1 : -1], solution[i + 1 :])
        residuals[i] = reduced[i, -1] - correction
        solution[i] = residuals[i] * inverse_pivots[i]
    return solution if free.all() else solution + ~free * residuals


def _solve_dual_system(terms: np.ndarray, free: np.ndarray) -> np.ndarray:
    """Solve the equivalent dual system, which has one unknown per rating."""
    design, ratings = terms[:, :-1], terms[:, -1:]
    masked = design if free.all() else design * free
    rows = [
        (np.einsum("kn,jkn->jn", masked[i], design[i:]), ratings[i])
        for i in range(len(terms))
    ]
    systems = np.concatenate(list(chain.from_iterable(rows)))
    residuals = _solve_primal_system(systems, np.ones(ratings[:, 0].shape, bool))
    return np.einsum("ikn,in->kn", design, residuals)


def _minimise(
    solve_fn: Callable[..., np.ndarray],
    problems: np.ndarray,
    free: np.ndarray,
    config: ALSConfig,
) -> np.ndarray:
    """Solve each problem, using block principal pivoting (Judice and Pires, 1994) for NNLS.

    ``solve_fn`` solves with all non-free components fixed at zero. It returns the solution for
    free components and the negative gradient for fixed ones, so a solution is optimal when exactly
    the free components have positive values. Exchanging all infeasible components is fast;
    exchanging only the first prevents cycling.
    """
    vectors = values = solve_fn(problems, free)
    if not config.nonnegative:
        return vectors
    tolerance = np.finfo(problems.dtype).eps ** 0.5
    pending = np.arange(free.shape[1])
    for exchange in range(_MAX_EXCHANGES):
        infeasible = (free & (values < -tolerance)) | (~free & (values > tolerance))
        unsolved = np.flatnonzero(infeasible.any(axis=0))
        if not len(unsolved):
            break
        if exchange >= _FULL_EXCHANGES:
            infeasible &= infeasible.cumsum(axis=0) == 1
        pending, free, problems = (
            array.take(unsolved, axis=-1)
            for array in (pending, free ^ infeasible, problems)
        )
        vectors[:, pending] = values = solve_fn(problems, free)
    return np.maximum(vectors, 0)
