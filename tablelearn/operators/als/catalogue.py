"""Top-k recommendations of unrated movies from the full catalogue, without scoring all pairs.

A single shuffle co-locates each user's factors and rated movies in the same block. Movie factors
are broadcast if they fit in one task's memory. Score bounds let the search stop early for most
users, after scoring only a few percent of the movies.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablelearn.operators.als import top_products
from tablelearn.operators.als.fitting import get_catalogue_limit
from tablelearn.operators.als.model import FactorModel
from tablelearn.operators.blocks import (
    compute_block_count,
    group_into_blocks,
    to_matrix,
)
from tablelearn.operators.titles import DEFAULT_TOP_K, top_k_per_user

_ROWS_PER_BLOCK = 1_000_000

_RECOMMENDATION_SCHEMA = (
    "user_id BIGINT, place INT, movie_id BIGINT, score DOUBLE, n_ratings BIGINT"
)


def recommend_top_k(
    model: FactorModel,
    rated_pairs: DataFrame,
    k: int = DEFAULT_TOP_K,
    exact_share: float = 1.0,
) -> DataFrame:
    """Return each user's top ``k`` movies, excluding the model's training pairs, ``rated_pairs``.

    The search stops once results are provably exact for a fraction ``exact_share`` of users. The
    remaining users, who would take longest to search, get the best movies found so far. Scores are
    exact either way. ``n_candidates`` is the number of movies the user has not rated.

    A catalogue larger than ``tablelearn.als.maxCatalogueBytes`` is never collected. It is split
    into slices of that size, each (user block, slice) tile is searched separately, and the results
    are merged per user.
    """
    n_movies, n_ratings = model.movies.selectExpr(
        "count(*)", "coalesce(sum(n_ratings), 0)"
    ).first()
    n_slices = math.ceil(
        n_movies * 8 * (model.rank + 1) / get_catalogue_limit(rated_pairs)
    )
    # Use empty arrays: Spark takes quadratic time to convert consecutive null arrays to Arrow.
    rated = rated_pairs.selectExpr("user_id", "bigint(movie_id)", "array() AS factors")
    users = model.users.select("user_id", "n_ratings", "factors")
    rows = users.unionByName(rated, allowMissingColumns=True)
    if n_slices <= 1:
        top_k = _search_in_blocks(model, rows, n_ratings, k, 1 - exact_share)
    else:
        top_k = _search_in_tiles(
            model, rows, n_ratings, n_slices, k, (1 - exact_share) / n_slices
        )
    return top_k.selectExpr(
        "* EXCEPT (n_ratings)", f"{n_movies}L - n_ratings AS n_candidates"
    )


def _search_in_blocks(
    model: FactorModel, rows: DataFrame, n_ratings: int, k: int, approx_fraction: float
) -> DataFrame:
    sc = rows.sparkSession.sparkContext
    rank = model.rank
    n_blocks = compute_block_count(n_ratings, _ROWS_PER_BLOCK, sc.defaultParallelism)
    movies = model.movies.selectExpr("bigint(movie_id)", "factors")
    movies_bc = sc.broadcast(movies.toArrow().sort_by("movie_id"))

    def search_block(block: pa.Table) -> pa.Table:
        return _recommend_for_block(block, movies_bc.value, rank, k, approx_fraction)

    return group_into_blocks(rows, "user_id", n_blocks).applyInArrow(
        search_block, _RECOMMENDATION_SCHEMA
    )


def _search_in_tiles(
    model: FactorModel,
    rows: DataFrame,
    n_ratings: int,
    n_slices: int,
    k: int,
    approx_fraction: float,
) -> DataFrame:
    """Search by tile. Users are replicated per slice and movies per block, but ratings are not."""
    sc = rows.sparkSession.sparkContext
    rank = model.rank
    rows_per_slice = model.users.count() + n_ratings // n_slices
    min_blocks = math.ceil(sc.defaultParallelism / n_slices)
    n_blocks = compute_block_count(rows_per_slice, _ROWS_PER_BLOCK, min_blocks)
    n_tiles = n_blocks * n_slices
    first_tile = f"pmod(hash(user_id), {n_blocks}) * {n_slices}"
    slice_no = f"int(pmod(xxhash64(bigint(movie_id)), {n_slices}))"
    slices = f"if(movie_id IS NULL, sequence(0, {n_slices - 1}), array({slice_no}))"
    tiled_users = rows.selectExpr(
        "*", f"explode(transform({slices}, at -> {first_tile} + at)) AS tile"
    )
    tiled_movies = model.movies.selectExpr(
        "bigint(movie_id) AS film",
        "factors AS vector",
        f"explode(sequence({slice_no}, {n_tiles - 1}, {n_slices})) AS tile",
    )

    def search_tile(block: pa.Table, movie_slice: pa.Table) -> pa.Table:
        movies = pa.table(
            {"movie_id": movie_slice["film"], "factors": movie_slice["vector"]}
        )
        return _recommend_for_block(
            block, movies.sort_by("movie_id"), rank, k, approx_fraction
        )

    left, right = (
        df.repartitionById(n_tiles, "tile").groupBy("tile")
        for df in (tiled_users, tiled_movies)
    )
    return top_k_per_user(
        left.cogroup(right).applyInArrow(search_tile, _RECOMMENDATION_SCHEMA), k
    )


def _recommend_for_block(
    block: pa.Table, movies: pa.Table, rank: int, k: int, approx_fraction: float
) -> pa.Table:
    """Return top-k recommendations for a block with one row per user and one row per rating."""
    users = block.filter(block["movie_id"].is_null())
    rated = block.select(["user_id", "movie_id"]).drop_null()
    rated_indices = pa.table(
        {
            "user": pc.index_in(rated["user_id"], users["user_id"]),
            "movie": pc.index_in(rated["movie_id"], movies["movie_id"]),
        }
    ).drop_null()
    top_k = top_products.search(
        to_matrix(users["factors"], rank),
        (rated_indices["user"].to_numpy(), rated_indices["movie"].to_numpy()),
        to_matrix(movies["factors"], rank),
        k,
        approx_fraction,
    )
    user_indices, positions = np.nonzero(top_k.scores > -np.inf)
    return pa.table(
        {
            "user_id": users["user_id"].take(user_indices),
            "place": (positions + 1).astype(np.int32),
            "movie_id": movies["movie_id"].take(top_k.movies[user_indices, positions]),
            "score": top_k.scores[user_indices, positions],
            "n_ratings": users["n_ratings"].take(user_indices),
        }
    )
