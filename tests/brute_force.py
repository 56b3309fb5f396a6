"""Brute-force reference implementations of the models and metrics, for small datasets."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

REG_PARAM = 0.1


class Factors(NamedTuple):
    """User and movie latent factors, keyed by ID."""

    users: dict[int, np.ndarray]
    movies: dict[int, np.ndarray]

    def score(self, pairs: pd.DataFrame) -> pd.DataFrame:
        """Add a ``score`` to each user-movie pair, or NaN if either factor vector is missing."""
        scores = [
            (
                self.users[u] @ self.movies[m]
                if u in self.users and m in self.movies
                else np.nan
            )
            for u, m in zip(pairs.user_id, pairs.movie_id)
        ]
        return pairs.assign(score=np.array(scores, float))


def extract_factors(factors_df: pd.DataFrame) -> Factors:
    """Build ``Factors`` from a DataFrame with ``side``, ``entity_id`` and ``factors`` columns."""
    side_dfs = (factors_df[factors_df.side == side] for side in ("user", "movie"))
    return Factors(
        *(dict(zip(df.entity_id, map(np.array, df.factors))) for df in side_dfs)
    )


def solve_ridge(
    fixed_factors: np.ndarray, ratings: np.ndarray, nonnegative: bool
) -> np.ndarray:
    """Solve a ridge regression, running coordinate descent to convergence for a non-negative fit."""
    gram = fixed_factors.T @ fixed_factors + REG_PARAM * len(ratings) * np.eye(
        fixed_factors.shape[1]
    )
    rhs = fixed_factors.T @ ratings
    solution = np.linalg.solve(gram, rhs)
    if not nonnegative or solution.min() >= 0:
        return solution
    previous = np.inf
    while np.abs(solution - previous).max() > 1e-11:
        previous = solution.copy()
        for i in range(len(solution)):
            solution[i] = max(
                0, solution[i] + (rhs[i] - gram[i] @ solution) / gram[i, i]
            )
    return solution


def solve_factors(
    ratings: pd.DataFrame, id_col: str, fixed_factors: dict, nonnegative=False
) -> dict:
    """Solve for all user or movie factors, holding the other side's factors fixed."""
    fixed_col = "movie_id" if id_col == "user_id" else "user_id"
    return {
        key: solve_ridge(
            np.array([fixed_factors[i] for i in group[fixed_col]]),
            group.rating,
            nonnegative,
        )
        for key, group in ratings.groupby(id_col)
    }


def modular_start(movie_id: int) -> np.ndarray:
    """Return deterministic initial factors for a movie."""
    return np.array([(movie_id % p + 1) / p for p in (7, 11, 13, 17)])


def iterate_als(
    ratings: pd.DataFrame,
    iterations: int,
    initializer: Callable = modular_start,
    nonnegative=False,
) -> Iterator[Factors]:
    """Yield the factors after each ALS iteration."""
    movie_factors = {
        movie_id: initializer(movie_id) for movie_id in set(ratings.movie_id)
    }
    for _ in range(iterations):
        user_factors = solve_factors(ratings, "user_id", movie_factors, nonnegative)
        movie_factors = solve_factors(ratings, "movie_id", user_factors, nonnegative)
        yield Factors(user_factors, movie_factors)


def compute_regression_metrics(scored_df: pd.DataFrame) -> tuple[int, float, float]:
    """Return the number of scored pairs, the mean absolute error and R2."""
    scored_df = scored_df.dropna(subset="score")
    residuals = scored_df.rating - scored_df.score
    return (
        len(scored_df),
        residuals.abs().mean(),
        1 - (residuals**2).mean() / scored_df.rating.var(ddof=0),
    )


def top_five_per_user(scored_df: pd.DataFrame) -> pd.DataFrame:
    """Return the five highest-scoring pairs per user, with ``place`` and ``n_candidates``."""
    ranked_df = scored_df.dropna(subset="score").assign(
        merit=lambda df: -df.score.round(9)
    )
    ranked_df = ranked_df.sort_values(["user_id", "merit", "movie_id"])
    by_user = ranked_df.groupby("user_id").movie_id
    ranked_df = ranked_df.assign(
        place=by_user.cumcount() + 1, n_candidates=by_user.transform("size")
    )
    return ranked_df[ranked_df.place <= 5]


def list_quality(
    holdout_df: pd.DataFrame, ranker_scores: dict[str, pd.Series], k: int
) -> pd.DataFrame:
    """Compute each ranker's mean top-``k`` ranking metrics over users with more than ``k`` ratings."""

    def compute_dcg(ratings) -> float:
        return sum(
            max(rating, 0) / np.log2(i + 2) for i, rating in enumerate(ratings[:k])
        )

    rows = []
    for ranker, scores in {**ranker_scores, "ideal": holdout_df.rating}.items():
        ranked_df = holdout_df.assign(merit=-scores.round(9)).sort_values(
            ["merit", "movie_id"]
        )
        user_ratings = [
            group.to_numpy()
            for _, group in ranked_df.groupby("user_id").rating
            if len(group) > k
        ]
        if user_ratings:
            top_k = np.array([r[:k] for r in user_ratings])
            ndcg = [
                compute_dcg(r) / compute_dcg(np.sort(r)[::-1])
                for r in user_ratings
                if r.max() > 0
            ]
            rows.append(
                (
                    ranker,
                    len(user_ratings),
                    top_k.mean(),
                    (top_k >= 4).mean(),
                    np.mean(ndcg),
                )
            )
    return pd.DataFrame(
        rows, columns=["ranker", "n_users", "mean_rating", "liked_share", "ndcg"]
    )


def compute_roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC AUC by comparing all positive-negative pairs."""
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2


def margins(features: np.ndarray, intercept: float, coefficients) -> np.ndarray:
    """Compute linear margins column by column, so identical rows get exactly equal results."""
    return intercept + sum(
        weight * column for weight, column in zip(coefficients, features.T)
    )
