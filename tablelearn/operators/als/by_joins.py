"""Join-based ALS for catalogues of any size. Factors are never collected to the driver.

Each user or movie factor table has an ``id``, its rating ``counts`` per trial, and its ``vectors``
concatenated across trials, so that all trials share each join and shuffle. A vector is NaN if the
trial has no training ratings for that ID.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr, lit

from tablelearn.operators.als import block_tasks, least_squares
from tablelearn.operators.als.errors import ErrorMetrics, collect_errors
from tablelearn.operators.als.model import FactorModel
from tablelearn.operators.als.settings import ALSConfig, Trial
from tablelearn.operators.blocks import (
    compute_block_count,
    group_into_blocks,
    to_matrix,
    to_vectors,
)
from tablelearn.operators.lookup import join_lookup
from tablelearn.sources.scratch import new_folder, materialize_to_parquet
from tablelearn.sources.tables import Table

_SOLUTION_SCHEMA = "id BIGINT, counts ARRAY<DOUBLE>, vectors BINARY, sums BINARY"

# Target size of a block of ratings with their joined factors. An ID whose ratings exceed
# 1 / _PIECES_PER_BLOCK of a block is treated as skewed and salted across several blocks.
_BYTES_PER_BLOCK = 32 << 20
_PIECES_PER_BLOCK = 4


class JoinTrainer:
    """Fits all trials together, retaining only the snapshot iterations in storage."""

    def __init__(
        self, ratings: DataFrame, method: ALSConfig, start_from: DataFrame | None = None
    ):
        self._ratings = ratings
        self._method = method
        self._start_from = start_from
        self._fitted: dict[tuple[Trial, int], tuple] = {}

    def model(self, trial: Trial, iterations: int) -> FactorModel:
        """Return a trial's model after ``iterations``, fitting it only if no snapshot exists."""
        if (trial, iterations) not in self._fitted:
            self._alternate([trial], [iterations])
        trials, users, movies = self._fitted[trial, iterations]
        sides = (users, "user_id"), (movies, "movie_id")
        return FactorModel(
            trial.rank,
            *(
                materialize_to_parquet(_select_trial_factors(*side, trials, trial))
                for side in sides
            ),
        )

    def errors(
        self, trials: Sequence[Trial], snapshot_iters: Sequence[int]
    ) -> ErrorMetrics:
        """Compute error metrics for every trial and data split at each snapshot iteration."""
        self._alternate(trials, snapshot_iters)
        centre = self._ratings.selectExpr(
            "nvl(percentile_approx(rating, 0.5, 100), 0)"
        ).first()[0]
        errors = ErrorMetrics()
        for iteration in snapshot_iters:
            sums = _compute_error_rows(
                self._ratings, *self._fitted[trials[0], iteration], iteration, centre
            )
            errors.update(collect_errors(sums, trials, self._method))
        return errors

    def _alternate(
        self, trials: Sequence[Trial], snapshot_iters: Sequence[int]
    ) -> None:
        training = self._ratings.filter(
            " OR ".join({trial.is_training for trial in trials})
        )
        user_side, movie_side = (
            _FactorSide(training, id_col, trials, self._method)
            for id_col in ("user_id", "movie_id")
        )
        prev_table = _new_table(training)
        movies = prev_table.write(self._first_vectors(training, trials))
        for iteration in range(1, max(snapshot_iters) + 1):
            table = _new_table(training)
            users = user_side.solve(movies, table)
            movies = movie_side.solve(users, table)
            if iteration - 1 not in snapshot_iters:
                prev_table.prune(keep=0)
            prev_table = table
            if iteration in snapshot_iters:
                self._fitted |= {
                    (trial, iteration): (trials, users, movies) for trial in trials
                }

    def _first_vectors(self, training: DataFrame, trials: Sequence[Trial]) -> DataFrame:
        method = self._method

        @arrow_udf("BINARY")
        def init_factors(ids: pa.Array) -> pa.Array:
            return _pack(
                np.hstack(
                    [method.start(np.asarray(ids), trial.rank) for trial in trials]
                )
            )

        movies = training.selectExpr("movie_id AS id").distinct()
        if self._start_from is None:
            return movies.withColumn("vectors", init_factors("id"))
        warm_start = movies.join(
            _pack_factors(self._start_from, "movie_id", trials[0].rank), "id", "left"
        )
        return warm_start.withColumn("vectors", coalesce("vectors", init_factors("id")))


def solve_users(
    ratings: DataFrame, movies: DataFrame, rank: int, method: ALSConfig
) -> DataFrame:
    """Solve for user factors given fixed movie factors, ignoring movies that have no factors."""
    trials = [Trial(rank)]
    side = _FactorSide(ratings.withColumn("part", lit(0)), "user_id", trials, method)
    solved = side.solve(_pack_factors(movies, "movie_id", rank), _new_table(ratings))
    return _select_trial_factors(solved, "user_id", trials, trials[0])


class _FactorSide:
    """Ratings prepared for solving one side of the factorization, either users or movies.

    Most IDs are solved within a single block. Skewed IDs are salted and pre-aggregated into normal
    equation sums, so even an ID with a third of all ratings does not overload a task.
    """

    def __init__(
        self,
        ratings: DataFrame,
        id_col: str,
        trials: Sequence[Trial],
        method: ALSConfig,
    ):
        fixed_id_col = "movie_id" if id_col == "user_id" else "user_id"
        pairs = ratings.selectExpr(
            f"bigint({id_col}) AS owner",
            f"bigint({fixed_id_col}) AS id",
            "double(rating)",
            "part",
        )
        rows_per_block = max(
            1, _BYTES_PER_BLOCK // (64 + 8 * sum(trial.rank for trial in trials))
        )
        n_salts = expr(
            f"ceil(count(*) * {_PIECES_PER_BLOCK} / {rows_per_block}) AS n_pieces"
        )
        skewed_keys = materialize_to_parquet(
            pairs.groupBy("owner").agg(n_salts).filter("n_pieces > 1")
        )
        self._pairs = materialize_to_parquet(
            join_lookup(pairs, skewed_keys, "owner", "left").selectExpr(
                *pairs.columns,
                "n_pieces IS NOT NULL AS is_crowded",
                "xxhash64(owner, pmod(hash(id), n_pieces)) AS piece",
            )
        )
        n_cores = ratings.sparkSession.sparkContext.defaultParallelism
        self._n_blocks = compute_block_count(
            self._pairs.count(), rows_per_block, n_cores
        )
        self._any_crowded = not skewed_keys.isEmpty()
        self._trials, self._method = trials, method

    def solve(self, fixed_factors: DataFrame, table: Table) -> DataFrame:
        """Solve for this side's factors with the other fixed, writing versions of ``table``."""
        trials, method = self._trials, self._method

        def solve_block(block: pa.Table) -> pa.Table:
            return _solve_block(block, trials, method)

        def solve_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _solve_partial_sums(batches, trials, method).to_batches()

        joined = join_lookup(self._pairs, fixed_factors.select("id", "vectors"), "id")
        blocks = group_into_blocks(joined, "piece", self._n_blocks)
        solved = table.write(blocks.applyInArrow(solve_block, _SOLUTION_SCHEMA))
        if not self._any_crowded:
            return solved
        partial_sums = solved.filter("sums IS NOT NULL").drop("vectors").groupBy("id")
        merged = table.write(
            partial_sums.applyInArrow(solve_partial_sums, _SOLUTION_SCHEMA)
        )
        return solved.filter("vectors IS NOT NULL").union(merged)


def _solve_block(
    block: pa.Table, trials: Sequence[Trial], method: ALSConfig
) -> pa.Table:
    """Return factors for a block's non-skewed IDs and normal equation sums for its skewed IDs."""
    fixed_factors = _unpack(block["vectors"])
    tables = []
    ids, fixed_ids, ratings, parts, skew_mask = (
        block[name].to_numpy()
        for name in ("owner", "id", "rating", "part", "is_crowded")
    )
    order = np.lexsort([fixed_ids, ids])
    for is_skewed in np.unique(skew_mask):
        rows = order[skew_mask[order] == is_skewed]
        unique_ids, id_indices = np.unique(ids[rows], return_inverse=True)
        counts, results = [], []
        for trial, columns in zip(
            trials, _widths_to_slices(trial.rank for trial in trials)
        ):
            train_mask = np.isin(parts[rows], trial.training_parts)
            batches = list(
                least_squares.batch_ratings(
                    id_indices[train_mask], rows[train_mask], ratings[rows[train_mask]]
                )
            )
            vectors = least_squares.pad_vectors(fixed_factors[:, columns])
            if is_skewed:
                result = np.zeros((len(unique_ids), trial.n_sums))
                batch_results = (
                    (b.owners, least_squares.compute_normal_sums(b, vectors))
                    for b in batches
                )
            else:
                result = np.full((len(unique_ids), trial.rank), np.nan)
                batch_results = least_squares.solve_batches(batches, vectors, method)
            for indices, values in batch_results:
                result[indices] = values
            counts.append(
                np.bincount(id_indices[train_mask], minlength=len(unique_ids))
            )
            results.append(result)
        tables.append(
            _build_solution_table(
                unique_ids, np.column_stack(counts), np.hstack(results), is_skewed
            )
        )
    return pa.concat_tables(tables)


def _solve_partial_sums(
    batches: Iterator[pa.RecordBatch], trials: Sequence[Trial], method: ALSConfig
) -> pa.Table:
    sums = counts = 0
    for batch in batches:
        sums = sums + _unpack(batch["sums"]).sum(axis=0, keepdims=True)
        counts = counts + to_matrix(batch["counts"], len(trials)).sum(
            axis=0, keepdims=True
        )
    vectors = [
        (
            least_squares.solve_sums(sums[:, columns], trial.rank, method)
            if count
            else np.full((1, trial.rank), np.nan)
        )
        for trial, columns, count in zip(
            trials, _widths_to_slices(t.n_sums for t in trials), counts[0]
        )
    ]
    return _build_solution_table(
        batch["id"][:1], counts, np.hstack(vectors), are_sums=False
    )


def _build_solution_table(
    ids: np.ndarray, counts: np.ndarray, values: np.ndarray, are_sums: bool
) -> pa.Table:
    packed = _pack(values)
    nulls = pa.nulls(len(ids), pa.binary())
    vectors, sums = (nulls, packed) if are_sums else (packed, nulls)
    return pa.table(
        {"id": ids, "counts": to_vectors(counts), "vectors": vectors, "sums": sums}
    )


def _compute_error_rows(
    ratings: DataFrame,
    trials: Sequence[Trial],
    users: DataFrame,
    movies: DataFrame,
    iteration: int,
    centre: float,
) -> DataFrame:
    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch["part"].unique().to_pylist():
                part_batch = batch.filter(batch["part"].to_numpy() == part)
                actual, user_factors, movie_factors = part_batch[
                    "rating"
                ].to_numpy(), *map(_unpack, part_batch.columns[-2:])
                rows = [
                    {"trial_no": trial_no, "iteration": iteration, "part": part}
                    | block_tasks.error_sums(
                        actual,
                        user_factors[:, columns],
                        movie_factors[:, columns],
                        centre,
                    )
                    for trial_no, columns in enumerate(
                        _widths_to_slices(trial.rank for trial in trials)
                    )
                ]
                yield pa.RecordBatch.from_pylist(rows)

    nan_vectors = lit(np.full(sum(trial.rank for trial in trials), np.nan).tobytes())
    for side, table in [("user", users), ("movie", movies)]:
        vectors = table.selectExpr(f"id AS {side}_id", f"vectors AS of_{side}")
        ratings = join_lookup(ratings, vectors, f"{side}_id", "left")
    factor_cols = (
        coalesce(name, nan_vectors).alias(name) for name in ("of_user", "of_movie")
    )
    return ratings.select("part", "rating", *factor_cols).mapInArrow(
        evaluate, block_tasks.ERROR_SUMS_SCHEMA
    )


def _select_trial_factors(
    side: DataFrame, key: str, trials: Sequence[Trial], trial: Trial
) -> DataFrame:
    """Select one trial's user or movie factors in the ``FactorModel`` schema."""
    trial_no = trials.index(trial)
    columns = _widths_to_slices(t.rank for t in trials)[trial_no]

    @arrow_udf("ARRAY<DOUBLE>")
    def extract_factors(vectors: pa.Array) -> pa.Array:
        return to_vectors(_unpack(vectors)[:, columns])

    with_counts = side.selectExpr(
        f"id AS {key}", f"bigint(counts[{trial_no}]) AS n_ratings", "vectors"
    )
    rated = with_counts.filter("n_ratings > 0")
    return rated.select(key, "n_ratings", extract_factors("vectors").alias("factors"))


def _pack_factors(side: DataFrame, key: str, rank: int) -> DataFrame:
    @arrow_udf("BINARY")
    def serialize(factors: pa.Array) -> pa.Array:
        return _pack(to_matrix(factors, rank))

    return side.select(
        expr(f"bigint({key}) AS id"), serialize("factors").alias("vectors")
    )


def _new_table(df: DataFrame) -> Table:
    return Table(df.sparkSession, new_folder(df.sparkSession, "vectors"))


def _widths_to_slices(widths: Iterable[int]) -> list[slice]:
    return [slice(*bounds) for bounds in pairwise([0, *accumulate(widths)])]


def _pack(matrix: np.ndarray) -> pa.Array:
    buffer = pa.py_buffer(np.ascontiguousarray(matrix, np.float64))
    rows = pa.Array.from_buffers(
        pa.binary(8 * matrix.shape[1]), len(matrix), [None, buffer]
    )
    return rows.cast(pa.binary())


def _unpack(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_numpy(zero_copy_only=False))).reshape(
        len(rows), -1
    )
