"""Movie-mean predictions and recommendations, the baseline for evaluating factorization models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from tablelearn.operators import baseline, titles
from tablelearn.operators.lookup import join_lookup
from tablelearn.operators.ratings import get_unrated_pairs
from tablelearn.plans.ratings import (
    ratings_folds,
    read_clean_ratings,
    read_split_ratings,
    materialize_split,
)
from tablelearn.sources.inputs import read_input

__all__ = [
    "baseline_predictions",
    "baseline_error_metrics",
    "baseline_grid_report",
    "baseline_cv_report",
    "baseline_top5_per_user",
    "top5_movies_overall",
]


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out rating as the movie's mean training rating."""
    return baseline.predict_held_out(materialize_split(spark, data_dir))


def baseline_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, R2 and coverage of the movie-mean baseline for each split."""
    return baseline.evaluate_by_split(read_split_ratings(spark, data_dir))


def baseline_grid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation metrics for four damping values, and test metrics for the best one."""
    return baseline.tune_on_validation(read_split_ratings(spark, data_dir))


def baseline_cv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-fold errors for four damping values using three-fold cross-validation."""
    return baseline.tune_by_cross_validation(ratings_folds(spark, data_dir))


def baseline_top5_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five unrated movies in each personal list by damped mean, with titles."""
    candidates = get_unrated_pairs(read_input(spark, data_dir, "personal_ratings"))
    scored = join_lookup(
        candidates,
        baseline.compute_movie_scores(read_clean_ratings(spark, data_dir)),
        "movie_id",
    )
    top_movies = titles.top_k_per_user(scored, by="merit")
    recommendations = titles.with_titles(top_movies, read_titles(spark, data_dir))
    return recommendations.select("user_id", "place", "movie_id", "title", "score")


def top5_movies_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five movies by damped mean, as recommendations for cold-start users."""
    sort_cols = [desc("merit"), "movie_id"]
    scores = baseline.compute_movie_scores(read_clean_ratings(spark, data_dir))
    top_movies = scores.orderBy(*sort_cols).limit(titles.DEFAULT_TOP_K)
    rank = row_number().over(Window.orderBy(*sort_cols))
    return (
        titles.with_titles(
            top_movies.withColumn("place", rank), read_titles(spark, data_dir)
        )
        .select("place", "movie_id", "title", "score", "n_ratings")
        .orderBy("place")
    )


def read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie catalogue from ``data_dir``, deduplicated to one title per movie."""
    return titles.get_min_titles(read_input(spark, data_dir, "movies"))
