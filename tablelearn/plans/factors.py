"""Train, tune and apply ALS matrix factorization models on the ratings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablelearn.operators import baseline, ranking, titles
from tablelearn.operators.als import tuning
from tablelearn.operators.als.catalogue import recommend_top_k
from tablelearn.operators.als.fitting import fit_factors, fold_in_users
from tablelearn.operators.als.model import FactorModel
from tablelearn.operators.als.serving import ServingModel
from tablelearn.operators.als.settings import FIXED_START_MODULI, ALSConfig, fixed_start
from tablelearn.operators.als.similar import similar_movies
from tablelearn.operators.lookup import join_lookup
from tablelearn.operators.metrics import TIE_DECIMALS
from tablelearn.operators.ratings import (
    PAIR_KEY,
    clean_ratings,
    max_rating_per_pair,
    merge_ratings,
    get_unrated_pairs,
)
from tablelearn.plans.baseline import read_titles
from tablelearn.plans.outputs import Outputs
from tablelearn.plans.ratings import cleaning, read_clean_ratings, materialize_split
from tablelearn.sources.inputs import read_input
from tablelearn.sources.scratch import materialize, materialize_to_parquet
from tablelearn.streaming.backfill import read_input_stream
from tablelearn.streaming.runs import Schedule
from tablelearn.streaming.sinks import append_transformed_batches

__all__ = [
    "als_factors",
    "als_nonnegative_factors",
    "als_fixed_start_factors",
    "als_predict_pairs",
    "als_grid_holdout_report",
    "als_grid_cv_report",
    "als_error_by_round",
    "als_error_by_user_history",
    "als_list_quality",
    "als_recommend_catalogue",
    "als_catalogue_top5_approx",
    "als_new_user_top5",
    "als_similar_movies",
    "als_stream_score_candidates",
    "recommender_refresh_job",
]

# Default hyperparameters, used when no grid search is run.
RANK = 8
ITERATIONS = 10

# A small model with deterministic initialization, so its results are reproducible.
_FIXED_START_CONFIG = ALSConfig(start=fixed_start)
_FIXED_RANK = len(FIXED_START_MODULI)
_FIXED_ITERATIONS = 5

# Fraction of users for whom the approximate search guarantees the exact top-k.
_EXACT_SHARE = 0.95


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user and movie factors of a rank-8 model fitted on all clean ratings."""
    return fit_factors(
        _materialize_clean_ratings(spark, data_dir), RANK, ITERATIONS
    ).vectors()


def als_nonnegative_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factors of a non-negative rank-8 model, whose scores are never negative."""
    ratings = _materialize_clean_ratings(spark, data_dir)
    return fit_factors(ratings, RANK, ITERATIONS, ALSConfig(nonnegative=True)).vectors()


def als_fixed_start_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factors of a rank-4 model after five iterations from a fixed initialization."""
    return _fit_from_fixed_start(_materialize_clean_ratings(spark, data_dir)).vectors()


def als_predict_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a model on the training split, save and reload it, and predict held-out ratings."""
    outputs = Outputs(spark, output_dir)
    split_df = materialize_split(spark, data_dir)
    fit_factors(split_df.filter("split_name = 'train'"), RANK, ITERATIONS).save(
        outputs.path("model")
    )
    model = FactorModel.load(spark, outputs.path("model"))
    scored = outputs.write(
        "predictions", model.score(split_df.filter("split_name <> 'train'"))
    )
    coverage_aggs = [expr("count(*) AS n_requested"), expr("count(score) AS n_scored")]
    outputs.report("coverage", scored.groupBy("split_name").agg(*coverage_aggs))
    return scored.filter("score IS NOT NULL").selectExpr(
        *PAIR_KEY, "split_name", "rating", "score AS prediction"
    )


def als_grid_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation errors for 28 hyperparameter combinations and test errors for the best."""
    with tuning.search_on_validation(materialize_split(spark, data_dir)) as search:
        return search.report


def als_grid_cv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-fold cross-validation errors for 28 non-negative ALS configurations."""
    train = materialize_split(spark, data_dir, "split_name = 'train'")
    with tuning.search_by_folds(train) as search:
        return search.report


def als_error_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objective, training error and validation error for each of 20 iterations."""
    split_df = materialize_split(spark, data_dir)
    curve = tuning.learning_curve(
        split_df, _FIXED_RANK, max(tuning.ITERATIONS), _FIXED_START_CONFIG
    )
    return curve.withColumnRenamed("iteration", "round_no")


def als_error_by_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation errors of ALS and the movie-mean baseline by user rating count."""
    return baseline.compare_by_user_activity(*_score_validation(spark, data_dir))


def als_list_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-5 ranking metrics for ALS and two baselines on each user's validation movies."""
    scored, _ = _score_validation(spark, data_dir)
    rankers = {
        "factor_model": "score",
        "film_mean": "prediction",
        "most_rated": "n_support",
    }
    return ranking.compute_ranking_metrics(scored, rankers)


def als_recommend_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's top five unrated movies from the full catalogue, with titles."""
    ratings = _materialize_clean_ratings(spark, data_dir)
    top_k = recommend_top_k(fit_factors(ratings, RANK, ITERATIONS), ratings)
    recommendations = titles.with_titles(top_k, read_titles(spark, data_dir))
    return Outputs(spark, output_dir).write(
        "recommendations",
        recommendations.select(
            "user_id", "place", "movie_id", "title", "score", "n_candidates"
        ),
    )


def als_catalogue_top5_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top five unrated movies, guaranteed exact for 95% of users."""
    ratings = _materialize_clean_ratings(spark, data_dir)
    top_k = recommend_top_k(
        _fit_from_fixed_start(ratings), ratings, exact_share=_EXACT_SHARE
    )
    return top_k.select("user_id", "place", "movie_id", "score")


def als_new_user_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in new users without retraining and return the top five of their unrated candidates."""
    personal = materialize(
        max_rating_per_pair(read_input(spark, data_dir, "personal_ratings"))
    )
    model = _fit_from_fixed_start(_materialize_clean_ratings(spark, data_dir))
    fold_in_model = fold_in_users(model, personal.filter("rating <> 0"))
    scored = fold_in_model.score(
        personal.filter("rating = 0").select(*PAIR_KEY)
    ).filter("score IS NOT NULL")
    top_k = titles.top_k_per_user(scored, by=f"round(score, {TIE_DECIMALS})")
    rating_counts = fold_in_model.users.selectExpr("user_id", "n_ratings AS n_rated")
    return join_lookup(top_k, rating_counts, "user_id").select(
        "user_id", "place", "movie_id", "score", "n_rated"
    )


def als_similar_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each movie's five most similar movies, for cold-start recommendations."""
    neighbours = similar_movies(
        _fit_from_fixed_start(_materialize_clean_ratings(spark, data_dir))
    )
    title_lookup = read_titles(spark, data_dir).selectExpr(
        "movie_id AS similar_id", "title"
    )
    recommendations = join_lookup(neighbours, title_lookup, "similar_id", "left")
    return Outputs(spark, output_dir).write(
        "similar_movies",
        recommendations.select(
            "movie_id", "place", "similar_id", "title", "similarity", "n_ratings"
        ),
    )


def als_stream_score_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a model, then score the unrated movies in the personal ratings stream."""
    model = _fit_from_fixed_start(_materialize_clean_ratings(spark, data_dir))
    ratings_stream = read_input_stream(spark, data_dir, "personal_ratings")
    return run_candidate_scorer(
        ratings_stream, model, Outputs(spark, output_dir).path("scores")
    )


def run_candidate_scorer(
    ratings_stream: DataFrame,
    model: FactorModel,
    output_dir: str,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Append a score for each streamed row with rating 0 and return all scores written so far."""
    candidates = ratings_stream.filter("rating = 0").select(*PAIR_KEY).dropna()
    return append_transformed_batches(
        candidates,
        ServingModel(model).score,
        "user_id BIGINT, movie_id BIGINT, score DOUBLE",
        output_dir,
        schedule,
    )


def recommender_refresh_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a model, then retrain with the personal ratings and refresh recommendations."""
    outputs = Outputs(spark, output_dir)
    ratings = _materialize_clean_ratings(spark, data_dir)
    _fit_from_fixed_start(ratings).save(outputs.path("model"))
    tables = (
        read_input(spark, data_dir, name) for name in ("personal_ratings", "movies")
    )
    return run_refresh(
        ratings, *tables, outputs.path("model"), outputs.folder, _FIXED_START_CONFIG
    )


def run_refresh(
    ratings: DataFrame,
    personal: DataFrame,
    movies: DataFrame,
    model_dir: str,
    output_dir: str | None,
    method: ALSConfig = ALSConfig(),
    iterations: int = _FIXED_ITERATIONS,
) -> DataFrame:
    """Merge personal ratings into the clean ratings and retrain, warm-starting from a saved model.

    The saved model is replaced only once the new one is complete. Returns the top five unrated
    movies in each user's personal ratings, with the previous model's score as ``old_score``.
    """
    outputs = Outputs(ratings.sparkSession, output_dir)
    old_model = FactorModel.load(ratings.sparkSession, model_dir)
    merged = outputs.write("ratings", merge_ratings(ratings, clean_ratings(personal)))
    model = fit_factors(
        merged, old_model.rank, iterations, method, start_from=old_model.movies
    )
    new_id_counts = {
        "n_new_users": model.users.join(
            old_model.users, "user_id", "left_anti"
        ).count(),
        "n_new_movies": model.movies.join(
            old_model.movies, "movie_id", "left_anti"
        ).count(),
    }
    outputs.report_rows(
        "newcomers", [new_id_counts], "n_new_users BIGINT, n_new_movies BIGINT"
    )
    model.save(model_dir)

    scored = model.score(materialize(get_unrated_pairs(personal))).filter(
        "score IS NOT NULL"
    )
    top_k = titles.top_k_per_user(scored, by=f"round(score, {TIE_DECIMALS})")
    comparison = old_model.score(
        materialize(top_k.withColumnRenamed("score", "new_score"))
    )
    recommendations = titles.with_titles(
        comparison, titles.get_min_titles(movies)
    ).selectExpr(
        "user_id",
        "place",
        "movie_id",
        "title",
        "new_score AS score",
        "score AS old_score",
    )
    return outputs.write("recommendations", recommendations)


def _materialize_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    with cleaning(spark, data_dir):
        return materialize_to_parquet(
            read_clean_ratings(spark, data_dir).drop("n_rows")
        )


def _fit_from_fixed_start(ratings: DataFrame) -> FactorModel:
    return fit_factors(ratings, _FIXED_RANK, _FIXED_ITERATIONS, _FIXED_START_CONFIG)


def _score_validation(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return validation rows scored by both ALS and the movie-mean baseline, and training rows."""
    split_df = materialize_split(spark, data_dir, "split_name <> 'test'")
    train = split_df.filter("split_name = 'train'")
    scored = fit_factors(train, RANK, ITERATIONS).score(
        baseline.predict_held_out(split_df)
    )
    return scored.filter("score IS NOT NULL"), train
