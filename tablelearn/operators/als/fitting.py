"""Fit ALS factor models, choosing block-based or join-based training by catalogue size."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablelearn.operators.als.by_blocks import (
    BlockTrainer,
    Catalogue,
    bytes_per_movie,
    open_block_trainer,
)
from tablelearn.operators.als.by_joins import JoinTrainer, solve_users
from tablelearn.operators.als.model import FactorModel
from tablelearn.operators.als.settings import ALSConfig, Trial
from tablelearn.operators.blocks import to_matrix
from tablelearn.sources.scratch import materialize

CATALOGUE_LIMIT_KEY = "tablelearn.als.maxCatalogueBytes"
_DEFAULT_CATALOGUE_BYTES = 384 << 20

Trainer = BlockTrainer | JoinTrainer


def get_catalogue_limit(ratings: DataFrame) -> int:
    """Return the per-task memory limit, in bytes, for movie vectors and normal sums."""
    return int(
        ratings.sparkSession.conf.get(
            CATALOGUE_LIMIT_KEY, str(_DEFAULT_CATALOGUE_BYTES)
        )
    )


@contextmanager
def open_trainer(
    ratings: DataFrame,
    part: str,
    trials: Sequence[Trial],
    marks: Sequence[int],
    method: ALSConfig,
    start_from: DataFrame | None = None,
) -> Iterator[Trainer]:
    """Yield a trainer for cleaned ratings, split into numbered parts by SQL expression ``part``.

    The catalogue is collected and broadcast only if it fits ``tablelearn.als.maxCatalogueBytes``
    for every trial. Otherwise the same models are fitted using joins, in the same number of
    iterations. Both strategies read the ratings more than once, so materialize them first. Movies
    in ``start_from`` are warm-started from its ``factors`` column instead of ``method.start``.
    """
    if min(marks) < 1 or min(trial.rank for trial in trials) < 1:
        raise ValueError("ranks and numbers of iterations must be positive")
    ratings = ratings.selectExpr(
        "bigint(user_id)", "bigint(movie_id)", "double(rating)", f"int({part}) AS part"
    )
    max_bytes = get_catalogue_limit(ratings)
    max_movies = max_bytes // max(
        bytes_per_movie(trial, len(marks)) for trial in trials
    )
    n_parts = 1 + max(max(trial.training_parts) for trial in trials)
    counts_df = _count_by_movie(ratings, n_parts)
    if start_from is not None:
        counts_df = counts_df.join(
            start_from.select("movie_id", "factors"), "movie_id", "left"
        )
    movies = counts_df.limit(max_movies + 1).toArrow()
    if len(movies) > max_movies:
        yield JoinTrainer(ratings, method, start_from)
        return
    movies = movies.sort_by([("n_ratings", "descending"), ("movie_id", "ascending")])
    catalogue = Catalogue(
        movies["movie_id"].to_numpy(),
        to_matrix(movies["counts"], n_parts),
        int(movies["n_ratings"].to_numpy().sum()),
        float(np.median(movies["mean_rating"])) if len(movies) else 0.0,
        (
            None
            if start_from is None
            else _load_saved_vectors(movies["factors"], trials[0].rank)
        ),
    )
    with open_block_trainer(
        ratings, catalogue, len(trials), method, max_bytes
    ) as trainer:
        yield trainer


def fit_factors(
    ratings: DataFrame,
    rank: int,
    iterations: int,
    method: ALSConfig = ALSConfig(),
    start_from: DataFrame | None = None,
) -> FactorModel:
    """Fit one model to materialized, deduplicated ratings, with an optional warm start."""
    trial = Trial(rank)
    with open_trainer(
        ratings, "0", [trial], [iterations], method, start_from
    ) as trainer:
        return trainer.model(trial, iterations)


def fold_in_users(
    model: FactorModel, ratings: DataFrame, method: ALSConfig = ALSConfig()
) -> FactorModel:
    """Return a model of only the new users, solved from their ratings of movies in ``model``."""
    users_df = solve_users(ratings, model.movies, model.rank, method)
    return replace(
        model, users=materialize(users_df.join(model.users, "user_id", "left_anti"))
    )


def _count_by_movie(ratings: DataFrame, n_parts: int) -> DataFrame:
    counts_sql = ", ".join(f"count_if(part = {part_id})" for part_id in range(n_parts))
    return ratings.groupBy("movie_id").agg(
        expr("count(*) AS n_ratings"),
        expr(f"array({counts_sql}) AS counts"),
        expr("avg(rating) AS mean_rating"),
    )


def _load_saved_vectors(factors: pa.ChunkedArray, rank: int) -> np.ndarray:
    vectors = np.full((len(factors), rank), np.nan)
    vectors[factors.is_valid().to_numpy()] = to_matrix(factors.drop_null(), rank)
    return vectors
