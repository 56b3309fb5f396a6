"""ALS for any number of ratings and users, when the catalogue is small enough to broadcast.

Ratings are shuffled once into blocks partitioned by user. Each iteration then has two stages. In
the first, each task solves for its user factors from the broadcast movie factors and accumulates
normal equation sums per movie. Only those sums are shuffled, one set per task and movie regardless
of the movie's popularity. The second stage uses them to solve for the movie factors.

The sums for a full parameter grid are large, so work is parallelized by trial first and by ratings
second: each task runs one group of trials on one partition of the blocks. A trial's sums are then
shuffled once per partition, and a few partitions are enough to keep all cores busy.

A user has at most one rating per movie, so per-user data is bounded by the catalogue size, which is
checked. User factors are derived from the movie factors and stored only for the final model.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tablelearn.operators.als import block_tasks
from tablelearn.operators.als.errors import ErrorMetrics, collect_errors
from tablelearn.operators.als.model import FactorModel
from tablelearn.operators.als.settings import ALSConfig, Trial
from tablelearn.operators.blocks import (
    Blocks,
    compute_block_count,
    broadcast_value,
    cached_blocks,
    collect_blocks,
    map_blocks,
    small_batches,
    to_vectors,
    unpack_blocks,
)
from tablelearn.sources.scratch import materialize

# A task's working arrays are several times the size of the block it is processing.
_RATINGS_PER_BLOCK = 250_000

# Larger partitions would make task retries expensive.
_MAX_RATINGS_PER_PARTITION = 64_000_000

# Below this workload (ratings x trials), a task takes longer to start than to run.
_MIN_WORK_PER_TASK = 120_000

# Approximate minimum shard size when splitting a task's sums.
_LEAST_SHARD_BYTES = 128 << 10

# A movie is rare if its ratings are less data than its sums from all partitions (up to this many).
_MOST_SUMS_SPARED = 8


class Catalogue(NamedTuple):
    """Rated movies in descending order of popularity, with one rating count column per data split.

    ``n_ratings`` also includes splits that no trial trains on, which may have no column.
    """

    movie_ids: np.ndarray
    counts: np.ndarray
    n_ratings: int
    typical_rating: float
    saved_vectors: np.ndarray | None

    def first_vectors(self, method: ALSConfig, rank: int) -> np.ndarray:
        """Return initial factors, using ``method.start`` where saved values are missing or NaN."""
        initial = method.start(self.movie_ids, rank)
        saved = self.saved_vectors
        return initial if saved is None else np.where(np.isnan(saved), initial, saved)


class _BlockPartitioning(NamedTuple):
    """Blocks tagged with a ``team_no``, in ``n_shares`` partitions per trial group."""

    frame: DataFrame
    teams: list[list[int]]
    n_shares: int


def bytes_per_movie(trial: Trial, n_snapshots: int) -> int:
    """Return a trial's memory usage per movie: its sums plus two vectors per snapshot."""
    return 8 * (trial.n_sums + 2 * n_snapshots * trial.rank)


class BlockTrainer:
    """Fits as many trials in the same passes as ``max_bytes`` of memory per task allow."""

    def __init__(
        self, blocks: Blocks, catalogue: Catalogue, method: ALSConfig, max_bytes: int
    ):
        self._spark = blocks.frame.sparkSession
        self._blocks = blocks
        self._catalogue = catalogue
        self._n_movies = len(catalogue.movie_ids)
        self._method = method
        self._max_bytes = max_bytes
        # Movie factors before and after each snapshot iteration, for the most recent trials.
        self._snapshots: dict[tuple[Trial, int], tuple[np.ndarray, np.ndarray]] = {}

    def model(self, trial: Trial, iterations: int) -> FactorModel:
        """Return a trial's model after ``iterations``, fitting it only if no snapshot exists."""
        if (trial, iterations) not in self._snapshots:
            self._alternate([trial], [iterations])
        prev_factors, factors = self._snapshots[trial, iterations]
        with broadcast_value(self._spark, prev_factors) as factors_bc:
            solve = partial(block_tasks.user_rows, trial, self._method, factors_bc)
            users = materialize(
                unpack_blocks(
                    self._blocks.frame, solve, block_tasks.USER_FACTORS_SCHEMA
                )
            )
        counts = self._catalogue.counts[:, trial.training_parts].sum(axis=1)
        movies = pa.table(
            {
                "movie_id": self._catalogue.movie_ids[counts > 0],
                "n_ratings": counts[counts > 0],
                "factors": to_vectors(factors[counts > 0]),
            }
        )
        return FactorModel(trial.rank, users, self._spark.createDataFrame(movies))

    def errors(
        self, trials: Sequence[Trial], snapshot_iters: Sequence[int]
    ) -> ErrorMetrics:
        """Compute error metrics for every trial and data split at each snapshot iteration."""
        errors = ErrorMetrics()
        for trial_batch in self._within_memory(trials, len(snapshot_iters)):
            self._snapshots.clear()
            errors.update(self._fit_and_measure(trial_batch, snapshot_iters))
        return errors

    def _within_memory(
        self, trials: Sequence[Trial], n_snapshots: int
    ) -> Iterator[list[Trial]]:
        batch, batch_bytes = [], 0
        for trial in trials:
            trial_bytes = self._n_movies * bytes_per_movie(trial, n_snapshots)
            if batch and batch_bytes + trial_bytes > self._max_bytes:
                yield batch
                batch, batch_bytes = [], 0
            batch.append(trial)
            batch_bytes += trial_bytes
        yield batch

    def _fit_and_measure(
        self, trials: Sequence[Trial], snapshot_iters: Sequence[int]
    ) -> ErrorMetrics:
        self._alternate(trials, snapshot_iters)
        snapshots = [
            {i: self._snapshots[trial, i] for i in snapshot_iters} for trial in trials
        ]
        with broadcast_value(self._spark, snapshots) as snapshots_bc:
            centre = self._catalogue.typical_rating
            evaluate = partial(
                block_tasks.error_rows, trials, self._method, snapshots_bc, centre
            )
            sums = unpack_blocks(
                self._blocks.frame, evaluate, block_tasks.ERROR_SUMS_SCHEMA
            )
            return collect_errors(sums, trials, self._method)

    def _alternate(
        self, trials: Sequence[Trial], snapshot_iters: Sequence[int]
    ) -> None:
        prev_factors = [
            self._catalogue.first_vectors(self._method, trial.rank) for trial in trials
        ]
        partitioning = self._divide(trials)
        for iteration in range(1, max(snapshot_iters) + 1):
            factors = (
                self._iterate(trials, partitioning, prev_factors)
                if self._n_movies
                else prev_factors
            )
            if iteration in snapshot_iters:
                for trial, old, new in zip(trials, prev_factors, factors):
                    self._snapshots[trial, iteration] = (old, new)
            prev_factors = factors

    def _divide(self, trials: Sequence[Trial]) -> _BlockPartitioning:
        """Use the fewest partitions that keep the highest-rank trial from becoming a straggler."""
        parallelism = min(
            self._blocks.n_tasks, self._spark.sparkContext.defaultParallelism
        )
        ranks = [trial.rank for trial in trials]
        min_partitions = max(2, math.ceil(parallelism * max(ranks) / sum(ranks)))
        trial_groups = _balance_trial_groups(
            ranks, max(1, parallelism // min_partitions)
        )
        n_partitions = compute_block_count(
            self._catalogue.n_ratings, _MAX_RATINGS_PER_PARTITION, min_partitions
        )
        blocks_df = self._blocks.frame.coalesce(n_partitions)
        group_dfs = (
            blocks_df.withColumn("team_no", lit(i)) for i in range(len(trial_groups))
        )
        return _BlockPartitioning(
            reduce(lambda acc, df: acc.union(df), group_dfs), trial_groups, n_partitions
        )

    def _iterate(
        self,
        trials: Sequence[Trial],
        partitioning: _BlockPartitioning,
        vectors: list[np.ndarray],
    ) -> list[np.ndarray]:
        """Run one iteration and return movie factors. Movies with no training ratings get NaN."""
        blocks, trial_groups, n_partitions = partitioning
        task_bytes = self._n_movies * sum(bytes_per_movie(trial, 0) for trial in trials)
        n_reducers = min(
            self._blocks.n_tasks, math.ceil(task_bytes / _LEAST_SHARD_BYTES)
        )
        n_shards = math.ceil(n_reducers / len(trials))
        n_popular = self._n_popular(trials, n_partitions)
        with broadcast_value(self._spark, vectors) as factors_bc:
            step = block_tasks.IterationContext(
                trials, trial_groups, self._method, factors_bc, n_popular, n_shards
            )
            partials = map_blocks(
                blocks,
                partial(block_tasks.movie_evidence, step),
                block_tasks.MOVIE_PARTIALS_SCHEMA,
            )
            by_group = partials.repartitionById(n_reducers, expr("int(group_no)"))
            solve = partial(block_tasks.solve_movies, step)
            solutions = collect_blocks(
                map_blocks(by_group, solve, block_tasks.MOVIE_VECTORS_SCHEMA)
            )
        result = [np.full_like(matrix, np.nan) for matrix in vectors]
        for solution in solutions:
            result[solution["trial_no"]][solution["movies"]] = solution["vectors"]
        return result

    def _n_popular(self, trials: Sequence[Trial], n_partitions: int) -> int:
        break_even_ratings = sum(t.n_sums for t in trials) / sum(
            t.rank + 1 for t in trials
        )
        threshold = break_even_ratings * min(n_partitions, _MOST_SUMS_SPARED)
        return int(np.count_nonzero(self._catalogue.counts.sum(axis=1) > threshold))


@contextmanager
def open_block_trainer(
    ratings: DataFrame,
    catalogue: Catalogue,
    n_trials: int,
    method: ALSConfig,
    max_bytes: int,
) -> Iterator[BlockTrainer]:
    """Pack the ratings into blocks and yield a trainer. The blocks stay cached until exit."""
    n_cores = ratings.sparkSession.sparkContext.defaultParallelism
    parallelism = max(
        2, min(n_cores, math.ceil(catalogue.n_ratings * n_trials / _MIN_WORK_PER_TASK))
    )
    n_blocks = compute_block_count(catalogue.n_ratings, _RATINGS_PER_BLOCK, parallelism)
    pack = partial(block_tasks.pack_ratings, catalogue.movie_ids)
    with (
        small_batches(ratings.sparkSession),
        cached_blocks(
            ratings, "user_id", n_blocks, pack, block_tasks.RATING_BLOCK_SCHEMA
        ) as blocks,
    ):
        yield BlockTrainer(blocks, catalogue, method, max_bytes)


def _balance_trial_groups(ranks: Sequence[int], n_groups: int) -> list[list[int]]:
    """Assign trial indices to groups of roughly equal total rank to balance the workload."""
    groups = [[] for _ in range(n_groups)]
    for trial_no in sorted(range(len(ranks)), key=lambda i: -ranks[i]):
        min(groups, key=lambda group: sum(ranks[i] for i in group)).append(trial_no)
    return groups
