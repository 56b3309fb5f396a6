"""End-to-end recommender pipeline: from raw ratings to the top five movies per personal list.

Each run writes ``recommendations``, the ``model`` and several ``reports/`` to its output directory.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablelearn.functions import literals
from tablelearn.operators import ratings, titles
from tablelearn.operators.als import tuning
from tablelearn.operators.als.model import FactorModel
from tablelearn.operators.als.settings import ALSConfig
from tablelearn.operators.concurrency import run_concurrently
from tablelearn.plans import factors
from tablelearn.plans.outputs import Outputs
from tablelearn.plans.rating_files import PARSERS
from tablelearn.sources.inputs import input_path, read_input, read_lines
from tablelearn.sources.scratch import materialize, materialize_to_parquet

__all__ = ["recommender_holdout_job", "recommender_cv_job", "recommend_from_tables"]

SearchFactory = Callable[[DataFrame], AbstractContextManager[tuning.Search]]


class RecommenderResult(NamedTuple):
    """The stored recommendations and reported metrics of a run."""

    lists: DataFrame
    figures: dict


def recommender_holdout_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend from the text files, tuning hyperparameters on the validation set."""
    paths = [input_path(data_dir, name) for name in PARSERS]
    result = run_recommender(spark, *paths, output_dir, tuning.search_on_validation)
    return _with_run_metrics(
        result,
        "model_rank INT, iterations INT, n_train BIGINT, n_test_scored BIGINT, "
        "test_mae DOUBLE, test_r2 DOUBLE",
    )


def recommender_cv_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend from the text files, tuning a non-negative ALS model by cross-validation."""
    paths = [input_path(data_dir, name) for name in PARSERS]
    result = run_recommender(spark, *paths, output_dir, tuning.search_by_folds)
    return _with_run_metrics(
        result,
        "model_rank INT, iterations INT, n_ratings BIGINT, n_validation_scored BIGINT, "
        "n_test_scored BIGINT, validation_mae DOUBLE, test_mae DOUBLE",
    )


def recommend_from_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend from the loaded tables with a single non-negative ALS model, without tuning."""
    tables = [
        read_input(spark, data_dir, t)
        for t in ("ratings", "personal_ratings", "movies")
    ]
    result = run_recommender_on_tables(*tables, output_dir)
    return _with_run_metrics(result, "test_mae DOUBLE", ["n_candidates"])


def run_recommender(
    spark: SparkSession,
    ratings_path: str,
    personal_path: str,
    movies_path: str,
    output_dir: str | None,
    search: SearchFactory = tuning.search_on_validation,
    k: int = titles.DEFAULT_TOP_K,
) -> RecommenderResult:
    """Tune and evaluate ALS on the ``::``-delimited inputs and recommend ``k`` movies per user.

    ``search`` is ``tuning.search_on_validation`` or ``tuning.search_by_folds``; use
    ``functools.partial`` to override the ranks or iteration counts. Each input is stored as typed
    rows, with its malformed lines in a quarantine partition.
    """
    outputs = Outputs(spark, output_dir)
    FactorModel.check_target(spark, outputs.path("model"))
    ratings_df, personal, movies = _load_inputs(
        spark,
        outputs,
        rating_lines=ratings_path,
        personal_lines=personal_path,
        movie_lines=movies_path,
    )
    with ratings.small_pair_tasks(ratings_df):
        splits_df = outputs.write(
            "splits", ratings.split_ratings(ratings.clean_ratings(ratings_df))
        )

    def tune_model() -> tuning.Winner:
        with search(splits_df) as search_result:
            outputs.report("settings", search_result.report)
            return search_result.fit_winner()

    def report_counts() -> dict:
        return outputs.report("counts", _summarise_splits(splits_df)).first().asDict()

    best_fit, counts = run_concurrently(spark, tune_model, report_counts)
    recommendations_df, metrics = _publish_results(
        best_fit, personal, titles.get_latest_titles(movies), k, outputs
    )
    return RecommenderResult(recommendations_df, counts | metrics)


def run_recommender_on_tables(
    ratings_df: DataFrame,
    personal: DataFrame,
    movies: DataFrame,
    output_dir: str | None,
    columns: Mapping[str, str] | None = None,
    rank: int = factors.RANK,
    iterations: int = factors.ITERATIONS,
    k: int = titles.DEFAULT_TOP_K,
) -> RecommenderResult:
    """Clean and split ratings, fit and evaluate one model, and recommend ``k`` movies per user.

    ``columns`` maps ``user_id``, ``movie_id``, ``rating`` and ``title`` to the source column names,
    e.g. ``{"user_id": "customer"}``. IDs must be integers of up to 64 bits.
    """
    outputs = Outputs(ratings_df.sparkSession, output_dir)
    FactorModel.check_target(ratings_df.sparkSession, outputs.path("model"))

    def select_columns(df: DataFrame, *names: str) -> DataFrame:
        return df.select(
            *(df[(columns or {}).get(name, name)].alias(name) for name in names)
        )

    ratings_df, personal = (
        select_columns(df, *ratings.PAIR_KEY, "rating") for df in (ratings_df, personal)
    )
    with ratings.small_pair_tasks(ratings_df):
        splits_df = materialize_to_parquet(
            ratings.split_ratings(ratings.clean_ratings(ratings_df))
        )
    fit_result = tuning.fit_and_test(
        splits_df, rank, iterations, ALSConfig(nonnegative=True)
    )
    movie_titles = titles.get_min_titles(select_columns(movies, "movie_id", "title"))
    return _publish_results(fit_result, personal, movie_titles, k, outputs)


def run_saved_recommender(
    spark: SparkSession,
    model_dir: str,
    personal_path: str,
    movies_path: str,
    output_dir: str | None,
    k: int = titles.DEFAULT_TOP_K,
) -> DataFrame:
    """Recommend ``k`` movies per user from new personal lists using a previously saved model."""
    outputs = Outputs(spark, output_dir)
    model = FactorModel.load(spark, model_dir)
    personal, movies = _load_inputs(
        spark, outputs, personal_lines=personal_path, movie_lines=movies_path
    )
    return _recommend(model, personal, titles.get_latest_titles(movies), k, outputs)


def _load_inputs(
    spark: SparkSession, outputs: Outputs, **paths: str
) -> list[DataFrame]:
    """Parse and store text inputs concurrently and return their accepted rows."""

    def load_input(name: str) -> DataFrame:
        return outputs.load(name, PARSERS[name](read_lines(spark, paths[name])))

    return run_concurrently(spark, *(partial(load_input, name) for name in paths))


def _summarise_splits(splits_df: DataFrame) -> DataFrame:
    return splits_df.selectExpr(
        "count(*) AS n_ratings",
        "count(DISTINCT user_id) AS n_users",
        "count(DISTINCT movie_id) AS n_movies",
        *(
            f"count_if(split_name = '{name}') AS n_{name}"
            for name in ratings.SPLIT_FRACTIONS
        ),
    )


def _publish_results(
    best_fit: tuning.Winner,
    personal: DataFrame,
    movie_titles: DataFrame,
    k: int,
    outputs: Outputs,
) -> RecommenderResult:
    recommendations_df, metrics = run_concurrently(
        personal.sparkSession,
        lambda: _recommend(best_fit.model, personal, movie_titles, k, outputs),
        lambda: _save_best_model(best_fit, outputs),
    )
    return RecommenderResult(recommendations_df, metrics)


def _save_best_model(best_fit: tuning.Winner, outputs: Outputs) -> dict:
    """Save the model and report its hyperparameters, error metrics and unscored pair counts."""
    best_fit.model.save(outputs.path("model"))
    metrics = {"model_rank": best_fit.model.rank, "iterations": best_fit.iterations}
    schema_fields = ["model_rank INT, iterations INT"]
    for name, split_metrics in [
        ("validation", best_fit.validation),
        ("test", best_fit.test),
    ]:
        metrics |= {
            f"n_{name}_scored": split_metrics["n_scored"],
            f"n_{name}_unscored": split_metrics["n_requested"]
            - split_metrics["n_scored"],
            f"{name}_mae": split_metrics["mae"],
            f"{name}_r2": split_metrics["r2"],
        }
        schema_fields += [f"n_{name}_scored BIGINT, n_{name}_unscored BIGINT"]
        schema_fields += [f"{name}_mae DOUBLE, {name}_r2 DOUBLE"]
    outputs.report_rows("winner", [metrics], ", ".join(schema_fields))
    return metrics


def _recommend(
    model: FactorModel,
    personal: DataFrame,
    movie_titles: DataFrame,
    k: int,
    outputs: Outputs,
) -> DataFrame:
    """Write each user's top ``k`` unrated movies and report scoring coverage."""
    unrated_df = materialize(ratings.get_unrated_pairs(personal))
    candidates_df = outputs.write("candidates", model.score(unrated_df))
    coverage_df = candidates_df.selectExpr(
        "count(*) AS n_requested", "count(score) AS n_scored"
    )
    scored_df = candidates_df.filter("score IS NOT NULL")
    # Count separately from ranking so both can reduce long lists map-side, before the shuffle.
    counts_df = (
        scored_df.groupBy("user_id").count().withColumnRenamed("count", "n_candidates")
    )
    top_k_df = (
        titles.with_titles(
            titles.top_k_per_user(scored_df, k).join(counts_df, "user_id"), movie_titles
        )
        .select("user_id", "place", "movie_id", "title", "score", "n_candidates")
        .sortWithinPartitions("user_id", "place")
    )
    recommendations_df, _ = run_concurrently(
        personal.sparkSession,
        lambda: outputs.write("recommendations", top_k_df),
        lambda: outputs.report("candidates", coverage_df),
    )
    return recommendations_df


def _with_run_metrics(
    result: RecommenderResult, schema: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the recommendations with the run metrics in ``schema`` added as constant columns."""
    metrics_sql = literals.nested(result.figures, f"STRUCT<{schema}>")
    return result.lists.selectExpr("*", f"{metrics_sql} AS figures").select(
        "user_id", "place", "movie_id", "title", "score", *keep, "figures.*"
    )
