"""Top-k maximum inner product search (MIPS) over movies for a block of users, within one task.

A user's movie ranking depends only on the direction of the user's vector, so users with similar
directions are grouped into a cone and searched together. A movie's score against the nearest
direction in the cone is an upper bound for all of them. Movies are scanned in descending order of
this bound, and a user's search stops once no remaining movie can enter the top k (Abuzaid et al.,
2019).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_USERS_PER_CONE = 2_048
_MOVIES_PER_PRODUCT = 128

# Margin in radians added to every cone; larger than the rounding error of an angle.
_ANGLE_MARGIN = 1e-6


class TopKLists(NamedTuple):
    """Each user's top scores and their movie indices; a score of -inf marks an empty slot."""

    scores: np.ndarray
    movies: np.ndarray


def search(
    users: np.ndarray,
    rated: tuple[np.ndarray, np.ndarray],
    movies: np.ndarray,
    k: int,
    unproven_share: float = 0,
) -> TopKLists:
    """Return each user's top ``k`` movies, excluding ``rated`` (user indices, movie indices).

    Ties are broken by the lower movie index. The search of a cone stops early once the fraction of
    its lists that could still change is at most ``unproven_share``.
    """
    top_k = _empty_top_k(len(users), k)
    cones = list(_partition_by_direction(_normalise_rows(users), np.arange(len(users))))
    cone_ids, row_in_cone = np.empty((2, len(users)), np.int64)
    for cone_id, members in enumerate(cones):
        cone_ids[members], row_in_cone[members] = cone_id, np.arange(len(members))
    rated_users, rated_movies = rated
    rating_counts = np.bincount(cone_ids[rated_users], minlength=len(cones))
    rating_idx_by_cone = np.split(
        np.argsort(cone_ids[rated_users]), rating_counts.cumsum()
    )
    movie_directions = _normalise_rows(movies)
    movie_norms = np.linalg.norm(movies, axis=1)
    for members, rating_idx in zip(cones, rating_idx_by_cone):
        excluded = row_in_cone[rated_users[rating_idx]], rated_movies[rating_idx]
        bounds = movie_norms * _cosine_upper_bounds(users[members], movie_directions)
        cone_top_k = _search_cone(
            users[members], excluded, movies, bounds, k, unproven_share
        )
        top_k.scores[members], top_k.movies[members] = cone_top_k
    return top_k


def _empty_top_k(n_users: int, k: int) -> TopKLists:
    return TopKLists(np.full((n_users, k), -np.inf), np.zeros((n_users, k), np.int64))


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 0)


def _partition_by_direction(
    directions: np.ndarray, rows: np.ndarray
) -> Iterator[np.ndarray]:
    """Recursively bisect rows on the highest-variance component until each group fits a cone."""
    if len(rows) <= _USERS_PER_CONE:
        yield rows
        return
    split_dim = directions[rows].var(axis=0).argmax()
    for half in np.array_split(rows[np.argsort(directions[rows, split_dim])], 2):
        yield from _partition_by_direction(directions, half)


def _cosine_upper_bounds(users: np.ndarray, movie_directions: np.ndarray) -> np.ndarray:
    """Return an upper bound on each movie's cosine similarity with any of the users."""
    directions = _normalise_rows(users)
    axis = _normalise_rows(directions.sum(axis=0))
    user_angles, movie_angles = (
        np.arccos(np.clip(d @ axis, -1, 1)) for d in (directions, movie_directions)
    )
    min_angles = np.maximum(
        movie_angles - user_angles.max(initial=0) - _ANGLE_MARGIN, 0
    )
    return np.cos(min_angles) + _ANGLE_MARGIN


def _search_cone(
    users: np.ndarray,
    rated: tuple[np.ndarray, np.ndarray],
    movies: np.ndarray,
    bounds: np.ndarray,
    k: int,
    unproven_share: float,
) -> TopKLists:
    order = np.argsort(-bounds)
    user_norms = np.linalg.norm(users, axis=1)
    scan_positions = np.empty_like(order)
    scan_positions[order] = np.arange(len(order))
    rated_users = rated[0]
    rated_positions = scan_positions[rated[1]]
    best = _empty_top_k(len(users), k)
    for start in range(0, len(movies), _MOVIES_PER_PRODUCT):
        is_active = user_norms * bounds[order[start]] >= best.scores[:, -1]
        rows = np.flatnonzero(is_active)
        if (
            len(rows) <= unproven_share * len(users)
            and (best.scores[rows] > -np.inf).all()
        ):
            break
        candidates = order[start : start + _MOVIES_PER_PRODUCT]
        scores = movies[candidates] @ users[rows].T
        is_pending = is_active[rated_users] & (rated_positions >= start)
        rated_users = rated_users[is_pending]
        rated_positions = rated_positions[is_pending]
        in_batch = rated_positions < start + len(candidates)
        scores[
            rated_positions[in_batch] - start,
            np.searchsorted(rows, rated_users[in_batch]),
        ] = -np.inf
        _admit(best, rows, candidates, scores)
    return best


def _admit(
    best: TopKLists, rows: np.ndarray, tried: np.ndarray, scores: np.ndarray
) -> None:
    """Merge candidate scores, one row per movie, into the top-k lists of the users in ``rows``."""
    id_order = np.argsort(tried)
    update_idx = np.flatnonzero(scores.max(axis=0) >= best.scores[rows, -1])
    rows = rows[update_idx]
    tried = tried[id_order]
    scores = scores.T[update_idx].take(id_order, axis=1)
    for _ in range(best.scores.shape[1]):
        column = scores.argmax(axis=1)[:, None]
        score = np.take_along_axis(scores, column, 1)
        movie = tried[column]
        np.put_along_axis(scores, column, -np.inf, 1)
        top_scores = best.scores[rows]
        top_movies = best.movies[rows]
        outranked = (score > top_scores) | (
            (score == top_scores) & (movie < top_movies)
        )
        best.scores[rows] = _insert_sorted(top_scores, score, outranked)
        best.movies[rows] = _insert_sorted(top_movies, movie, outranked)
        rows = rows[outranked[:, -1]]
        scores = scores[outranked[:, -1]]
        if not len(rows):
            break


def _insert_sorted(
    entries: np.ndarray, new_entry: np.ndarray, outranked: np.ndarray
) -> np.ndarray:
    """Insert each row's new entry before the first one it outranks, dropping the last entry."""
    shifted = np.hstack([new_entry, np.where(outranked, entries, new_entry)[:, :-1]])
    return np.where(outranked, shifted, entries)
