"""Executor-side functions for block-based ALS training, and their output schemas.

Within a block, movies are identified by their index in the catalogue, which is sorted by descending
rating count, and users by their index in ``user_ids``.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from tablelearn.operators.als import least_squares
from tablelearn.operators.als.least_squares import RatingBatch
from tablelearn.operators.als.settings import ALSConfig, Trial
from tablelearn.operators.blocks import Block, Columns, to_vectors

RATING_BLOCK_SCHEMA = "user_ids BINARY, users BINARY, movies BINARY, ratings BINARY, parts BINARY, by_movie BINARY"
MOVIE_PARTIALS_SCHEMA = (
    "group_no BIGINT, summed BOOLEAN, movies BINARY, evidence BINARY"
)
MOVIE_VECTORS_SCHEMA = "trial_no BIGINT, movies BINARY, vectors BINARY"
USER_FACTORS_SCHEMA = "user_id BIGINT, n_ratings BIGINT, factors ARRAY<DOUBLE>"
ERROR_SUMS_SCHEMA = (
    "trial_no BIGINT, iteration BIGINT, part BIGINT, n_requested BIGINT, n_scored BIGINT, "
    "absolute_error DOUBLE, squared_error DOUBLE, actual_sum DOUBLE, actual_squares DOUBLE, "
    "actual_min DOUBLE, actual_max DOUBLE, squared_lengths DOUBLE"
)

_RATINGS_PER_PRODUCT = 16_384


class IterationContext(NamedTuple):
    """State shared by all tasks in one iteration.

    ``vectors`` holds each trial's movie factors. The first ``n_popular`` movies are *popular* and
    the rest are *rare*. The movie at index p belongs to shard ``p % n_shards``. Each (trial, shard)
    pair is a *group*, which is solved by one task. ``teams`` maps a block's ``team_no`` to the
    indices of the trials to train on that block.
    """

    trials: Sequence[Trial]
    teams: Sequence[Sequence[int]]
    method: ALSConfig
    vectors: Broadcast
    n_popular: int
    n_shards: int


def pack_ratings(movie_ids: np.ndarray, ratings: pa.Table) -> Block:
    """Pack ratings into a block sorted by user; ``by_movie`` is the sort index for movie order."""
    user_ids, users = np.unique(ratings["user_id"].to_numpy(), return_inverse=True)
    movies = (
        pc.index_in(ratings["movie_id"], pa.array(movie_ids))
        .to_numpy()
        .astype(np.int64)
    )
    order = np.argsort(users * len(movie_ids) + movies)
    users, movies = users[order], movies[order]
    return {
        "user_ids": user_ids,
        "users": users.astype(np.int32),
        "movies": movies.astype(np.int32),
        "ratings": ratings["rating"].to_numpy()[order],
        "parts": ratings["part"].to_numpy()[order].astype(np.int16),
        "by_movie": np.argsort(movies * len(user_ids) + users).astype(np.int32),
    }


def movie_evidence(step: IterationContext, blocks: Iterable[Block]) -> Iterator[Block]:
    """Solve for user factors and emit the partial results each group needs to update its movies.

    A popular movie gets one row of normal equation sums, aggregated over all the blocks. A rare
    movie gets one row per rating (user factors followed by the rating), which shuffles less data.
    """

    def build_partial(trial_no: int, shard: int, **fields) -> Block:
        return {"group_no": trial_no * step.n_shards + shard, **fields}

    totals = {}
    for block in blocks:
        assigned_trials = step.teams[block["team_no"]]
        for trial_no in assigned_trials - totals.keys():
            totals[trial_no] = np.zeros((step.n_popular, step.trials[trial_no].n_sums))
        for trial_nos, train_mask in _iter_training_sets(
            block, step.trials, assigned_trials
        ):
            user_batches = _build_user_batches(block, train_mask)
            popular_batches = _build_movie_batches(
                block, train_mask & (block["movies"] < step.n_popular)
            )
            rare_shards = _split_by_shard(
                block, train_mask & (block["movies"] >= step.n_popular), step.n_shards
            )
            for trial_no in trial_nos:
                user_factors = _solve_users(
                    block, user_batches, step.vectors.value[trial_no], step.method
                )
                padded_factors = least_squares.pad_vectors(user_factors)
                for batch in popular_batches:
                    totals[trial_no][batch.owners] += least_squares.compute_normal_sums(
                        batch, padded_factors
                    )
                for shard, users, movies, ratings in rare_shards:
                    terms = least_squares.build_rating_terms(
                        users, ratings, padded_factors
                    )
                    yield build_partial(
                        trial_no, shard, summed=False, movies=movies, evidence=terms
                    )
    for trial_no, total in totals.items():
        for shard in range(min(step.n_shards, step.n_popular)):
            rated = shard + step.n_shards * np.flatnonzero(
                total[shard :: step.n_shards, -1]
            )
            yield build_partial(
                trial_no, shard, summed=True, movies=rated, evidence=total[rated]
            )


def solve_movies(step: IterationContext, arriving: Iterable[Block]) -> Iterator[Block]:
    """Merge the shuffled partial results by group and solve for the movie factors."""
    totals, rare_partials = {}, defaultdict(list)
    for partial in arriving:
        group_no = partial["group_no"]
        terms = partial["evidence"]
        if not partial["summed"]:
            rare_partials[group_no].append(partial)
            continue
        if group_no not in totals:
            n_rows = step.n_popular // step.n_shards + 1
            totals[group_no] = np.zeros((n_rows, terms.shape[1]), terms.dtype)
        totals[group_no][partial["movies"] // step.n_shards] += terms
    yield from (_solve_popular(step, *group) for group in totals.items())
    yield from (_solve_rare(step, *group) for group in rare_partials.items())


def user_rows(
    trial: Trial, method: ALSConfig, movies: Broadcast, block: Block
) -> Iterator[Columns]:
    """Yield factors for the users in a block who have at least one training rating."""
    batches = _build_user_batches(block, np.isin(block["parts"], trial.training_parts))
    user_factors = _solve_users(block, batches, movies.value, method)
    counts = np.zeros(len(user_factors), np.int64)
    for batch in batches:
        counts[batch.owners] = batch.counts
    yield {
        "user_id": block["user_ids"][counts > 0],
        "n_ratings": counts[counts > 0],
        "factors": to_vectors(user_factors[counts > 0]),
    }


def error_rows(
    trials: Sequence[Trial],
    method: ALSConfig,
    snapshots: Broadcast,
    centre: float,
    block: Block,
) -> Iterator[Columns]:
    """Yield a block's error sums by trial, snapshot iteration and data split (``part``)."""
    rows, chunks = [], list(_split_by_part(block))
    for trial_nos, train_mask in _iter_training_sets(block, trials, range(len(trials))):
        user_batches = _build_user_batches(block, train_mask)
        for trial_no in trial_nos:
            for iteration, (prev_factors, movie_factors) in snapshots.value[
                trial_no
            ].items():
                user_factors = _solve_users(block, user_batches, prev_factors, method)
                rows += (
                    {"trial_no": trial_no, "iteration": iteration, "part": part}
                    | error_sums(
                        ratings,
                        user_factors.take(users, 0),
                        movie_factors.take(movies, 0),
                        centre,
                    )
                    for part, users, movies, ratings in chunks
                )
    yield {name: [row[name] for row in rows] for name in rows[0]}


def error_sums(
    ratings: np.ndarray, users: np.ndarray, movies: np.ndarray, centre: float
) -> dict:
    """Aggregate the terms of ``metrics.error_terms_sql`` from ratings and row-aligned factors.

    Ratings are centred on ``centre``, a typical rating, to keep their variance numerically stable.
    """
    errors = ratings - np.einsum("ij,ij->i", users, movies)
    squared_norms = np.einsum("ij,ij->i", users, users) + np.einsum(
        "ij,ij->i", movies, movies
    )
    is_scored = ~np.isnan(errors)
    errors = errors[is_scored]
    actual = ratings[is_scored] - centre
    return {
        "n_requested": len(ratings),
        "n_scored": len(actual),
        "absolute_error": np.abs(errors).sum(),
        "squared_error": errors @ errors,
        "actual_sum": actual.sum(),
        "actual_squares": actual @ actual,
        "actual_min": actual.min(initial=np.inf),
        "actual_max": actual.max(initial=-np.inf),
        "squared_lengths": squared_norms[is_scored].sum(dtype=float),
    }


def _iter_training_sets(
    block: Block, trials: Sequence[Trial], selected_trial_nos: Iterable[int]
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Group the selected trials by training set and yield (trial indices, training mask) pairs."""
    trials_by_parts = defaultdict(list)
    for trial_no in selected_trial_nos:
        trials_by_parts[trials[trial_no].training_parts].append(trial_no)
    for parts, trial_nos in trials_by_parts.items():
        yield trial_nos, np.isin(block["parts"], parts, kind="sort")


def _ratings_at(
    block: Block, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return block["users"][rows], block["movies"][rows], block["ratings"][rows]


def _build_user_batches(block: Block, mask: np.ndarray) -> list[RatingBatch]:
    return list(least_squares.batch_ratings(*_ratings_at(block, np.flatnonzero(mask))))


def _build_movie_batches(block: Block, mask: np.ndarray) -> list[RatingBatch]:
    order = block["by_movie"]
    users, movies, ratings = _ratings_at(block, order.compress(mask[order]))
    return list(least_squares.batch_ratings(movies, users, ratings))


def _split_by_shard(block: Block, mask: np.ndarray, n_shards: int) -> list[tuple]:
    """Split the selected ratings into one (shard, users, movies, ratings) tuple per shard."""
    rows = np.flatnonzero(mask)
    rows = rows[np.argsort(block["movies"][rows] % n_shards, kind="stable")]
    shards, starts = np.unique(block["movies"][rows] % n_shards, return_index=True)
    rows_by_shard = zip(shards.tolist(), np.split(rows, starts[1:]))
    return [
        (shard, *_ratings_at(block, shard_rows)) for shard, shard_rows in rows_by_shard
    ]


def _solve_popular(step: IterationContext, group_no: int, sums: np.ndarray) -> Block:
    trial_no, shard = divmod(group_no, step.n_shards)
    rated = np.flatnonzero(sums[:, -1])
    movies = shard + step.n_shards * rated
    prev_factors = step.vectors.value[trial_no][movies]
    vectors = least_squares.solve_sums(
        sums[rated], prev_factors.shape[1], step.method, prev_factors
    )
    return {"trial_no": trial_no, "movies": movies, "vectors": vectors}


def _solve_rare(step: IterationContext, group_no: int, partials: list[Block]) -> Block:
    movies, terms = (
        np.concatenate([p[name] for p in partials]) for name in ("movies", "evidence")
    )
    order = np.argsort(movies, kind="stable")
    batches = list(least_squares.batch_ratings(movies[order], order, terms[order, -1]))
    solutions = least_squares.solve_batches(
        batches, least_squares.pad_vectors(terms[:, :-1]), step.method
    )
    movies, vectors = map(np.concatenate, zip(*solutions))
    return {"trial_no": group_no // step.n_shards, "movies": movies, "vectors": vectors}


def _solve_users(
    block: Block, batches: list[RatingBatch], movies: np.ndarray, method: ALSConfig
) -> np.ndarray:
    """Solve for the block's user factors. Users with no training ratings get NaN."""
    user_factors = np.full((len(block["user_ids"]), movies.shape[1]), np.nan)
    for users, vectors in least_squares.solve_batches(
        batches, least_squares.pad_vectors(movies), method
    ):
        user_factors[users] = vectors
    return user_factors


def _split_by_part(block: Block) -> Iterator[tuple]:
    """Yield size-limited (part, users, movies, ratings) chunks for each data split in a block."""
    for part in np.unique(block["parts"]).tolist():
        rows = np.flatnonzero(block["parts"] == part)
        for start in range(0, len(rows), _RATINGS_PER_PRODUCT):
            yield part, *_ratings_at(block, rows[start : start + _RATINGS_PER_PRODUCT])
