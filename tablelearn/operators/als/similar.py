"""Find each movie's nearest neighbours by cosine similarity of the factor vectors."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tablelearn.functions.numeric import dot, vector_elements
from tablelearn.operators.als.model import FactorModel
from tablelearn.operators.blocks import to_matrix
from tablelearn.operators.metrics import TIE_DECIMALS
from tablelearn.operators.ordering import top_per_group
from tablelearn.operators.titles import DEFAULT_TOP_K

_FILMS_PER_BLOCK = 2_048

# Vectors with a smaller norm have no meaningful direction.
_MIN_NORM = 1e-9

_NEIGHBOURS_SCHEMA = "movie_id BIGINT, similar_id BIGINT, similarity DOUBLE, n_ratings BIGINT, merit DOUBLE"


def similar_movies(model: FactorModel, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours, ranked by ``place``.

    Each neighbour has a ``similar_id``, ``similarity`` and ``n_ratings``. The search is exact:
    every pair of movie blocks forms a tile, and each tile returns only its top ``k`` per movie.
    Similarities equal to nine decimal places are tie-broken by id.
    """
    rank = model.rank
    vector = vector_elements("factors", model.rank)
    movies_df = model.movies.filter(f"sqrt({dot(vector, vector)}) >= {_MIN_NORM}D")
    n_blocks = max(1, math.ceil(movies_df.count() / _FILMS_PER_BLOCK))
    block_sql = f"pmod(hash(movie_id), {n_blocks})"
    all_blocks_sql = f"explode(sequence(0, {n_blocks - 1}))"
    queries_df = movies_df.selectExpr(
        "bigint(movie_id) AS id",
        "factors AS ours",
        f"{block_sql} i",
        f"{all_blocks_sql} j",
    )
    candidates_df = movies_df.selectExpr(
        "bigint(movie_id) AS other",
        "n_ratings AS n",
        "factors AS theirs",
        f"{all_blocks_sql} i",
        f"{block_sql} j",
    )

    def find_top_k_in_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("other")
        cosines = (
            _to_unit_vectors(queries["ours"], rank)
            @ _to_unit_vectors(candidates["theirs"], rank).T
        )
        scores = cosines.round(TIE_DECIMALS)
        scores[
            np.equal.outer(queries["id"].to_numpy(), candidates["other"].to_numpy())
        ] = -np.inf
        query_idx, candidate_idx = _top_k_per_row(scores, k)
        return pa.table(
            {
                "movie_id": queries["id"].take(query_idx),
                "similar_id": candidates["other"].take(candidate_idx),
                "similarity": cosines[query_idx, candidate_idx],
                "n_ratings": candidates["n"].take(candidate_idx),
                "merit": cosines[query_idx, candidate_idx].round(TIE_DECIMALS),
            }
        )

    tiles = queries_df.groupBy("i", "j").cogroup(candidates_df.groupBy("i", "j"))
    neighbours_df = tiles.applyInArrow(find_top_k_in_tile, _NEIGHBOURS_SCHEMA)
    return top_per_group(
        neighbours_df, ["movie_id"], [desc("merit"), "similar_id"], k
    ).drop("merit")


def _to_unit_vectors(vectors: pa.ChunkedArray, rank: int) -> np.ndarray:
    matrix = to_matrix(vectors, rank)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _top_k_per_row(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the row and column indices of each row's ``k`` largest finite entries.

    Ties are broken by the lowest column index.
    """
    rows = np.arange(len(scores))
    indices = [np.empty((2, 0), np.intp)]
    for _ in range(min(k, scores.shape[1])):
        columns = scores.argmax(axis=1)
        indices.append(np.stack([rows, columns])[:, scores[rows, columns] > -np.inf])
        scores[rows, columns] = -np.inf
    return np.hstack(indices)
