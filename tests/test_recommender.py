"""End-to-end recommender tests: recommendations and metrics must match the saved model."""

import pytest

from tablelearn.operators.als.model import FactorModel
from tablelearn.plans import rating_files_sql, ratings_sql, recommender
from tablelearn.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    parametrize_data_dirs,
    collect_sorted_rows,
    run_sql_to_pandas,
    to_pandas,
)

SPLIT_RATING_LINES_SQL = f"""
WITH ratings AS ({rating_files_sql.TYPED_RATING_LINES}) FROM ({ratings_sql.SPLIT_RATINGS})
"""


def expected_recommendations(spark, output_dir, split_ratings, candidates, titles):
    factors_df = FactorModel.load(spark, f"{output_dir}/model").vectors()
    model = brute_force.extract_factors(to_pandas(factors_df))
    train = split_ratings[split_ratings.split_name == "train"]
    assert set(model.users) == set(train.user_id) and set(model.movies) == set(
        train.movie_id
    )
    metrics = {"n_ratings": len(split_ratings), "n_train": len(train)}
    for name in ("validation", "test"):
        scored = model.score(split_ratings[split_ratings.split_name == name]).dropna()
        metric_names = f"n_{name}_scored", f"{name}_mae", f"{name}_r2"
        metrics |= dict(
            zip(metric_names, brute_force.compute_regression_metrics(scored))
        )
        metrics[f"{name}_mae_of_mean"] = (
            (scored.rating - train.rating.mean()).abs().mean()
        )
    top_movies = brute_force.top_five_per_user(model.score(candidates)).merge(
        titles, "left", "movie_id"
    )
    assert len(top_movies) > 0
    return top_movies.assign(**metrics)


@pytest.mark.parametrize(
    "job", [recommender.recommender_holdout_job, recommender.recommender_cv_job]
)
def test_jobs_on_text_files(spark, medium_dir, tmp_path, job):
    actual_df = job(spark, medium_dir, str(tmp_path))
    split_ratings = run_sql_to_pandas(SPLIT_RATING_LINES_SQL, medium_dir)
    candidates = run_sql_to_pandas(rating_files_sql.PERSONAL_LISTS, medium_dir).query(
        "is_candidate"
    )
    titles = run_sql_to_pandas(rating_files_sql.LATEST_TITLES, medium_dir)
    expected = expected_recommendations(
        spark, tmp_path, split_ratings, candidates, titles
    )

    tuning_results = read_table(spark, f"{tmp_path}/reports/settings").collect()
    (best,) = (row for row in tuning_results if row.is_best)
    expected = expected.assign(model_rank=best.model_rank, iterations=best.iterations)
    assert len(tuning_results) == 28
    assert_same_rows(actual_df.select(actual_df.columns[:5]), expected)
    metric_cols = actual_df.columns[5:]
    distinct_metrics = collect_sorted_rows(actual_df.select(metric_cols).distinct())
    assert distinct_metrics == [pytest.approx(tuple(expected[metric_cols].max()))]
    assert (expected.test_mae < 0.85 * expected.test_mae_of_mean).all()
    assert (expected.validation_mae < 0.85 * expected.validation_mae_of_mean).all()

    counts = read_table(spark, f"{tmp_path}/reports/counts").first()
    assert (counts.n_users, counts.n_movies) == (
        split_ratings.user_id.nunique(),
        split_ratings.movie_id.nunique(),
    )
    malformed = run_sql_to_pandas(rating_files_sql.MALFORMED_LINES, medium_dir)
    for name, lines in malformed.groupby("source_name"):
        quarantined_df = read_table(spark, f"{tmp_path}/{name}").where(
            "status = 'quarantined'"
        )
        assert_same_rows(quarantined_df.select("line_id", "line_text", "reason"), lines)


@parametrize_data_dirs("odd", "medium")
def test_job_on_tables(spark, data_dir, tmp_path):
    actual_df = recommender.recommend_from_tables(spark, data_dir, str(tmp_path))
    split_ratings = run_sql_to_pandas(ratings_sql.SPLIT_RATINGS, data_dir)
    candidates = run_sql_to_pandas(
        f"{ratings_sql.WITH_PREPARED_RATINGS} FROM candidates", data_dir
    )
    titles_sql = "SELECT movie_id, min(title) AS title FROM movies WHERE movie_id NOTNULL GROUP BY ALL"
    expected = expected_recommendations(
        spark,
        tmp_path,
        split_ratings,
        candidates,
        run_sql_to_pandas(titles_sql, data_dir),
    )
    assert_same_rows(actual_df, expected)
    assert expected.score.min() >= 0
    n_scored = expected[expected.place == 1].n_candidates.sum()
    coverage_df = read_table(spark, f"{tmp_path}/reports/candidates")
    assert collect_sorted_rows(coverage_df) == [(len(candidates), n_scored)]


@pytest.mark.parametrize("name", recommender.__all__)
def test_empty_ratings_produce_no_recommendations(spark, empty_dir, name):
    assert getattr(recommender, name)(spark, empty_dir).isEmpty()


def test_supports_custom_column_names_and_types(spark, tmp_path):
    schema = "customer INT, product INT, stars INT"
    ratings_df = create_df(
        spark, [(c, p, 1 + p) for c in range(20) for p in range(4)], schema
    )
    personal_df = create_df(
        spark, [(3, 0, 0), (3, 3, 0), (3, 1, 0), (3, 99, 0), (99, 1, 0)], schema
    )
    products_df = create_df(spark, [(3, "Best")], "product INT, name STRING")
    column_map = {
        "user_id": "customer",
        "movie_id": "product",
        "rating": "stars",
        "title": "name",
    }
    result = recommender.run_recommender_on_tables(
        ratings_df,
        personal_df,
        products_df,
        str(tmp_path),
        column_map,
        rank=2,
        iterations=2,
        k=2,
    )
    assert collect_sorted_rows(result.lists.drop("score")) == [
        (3, 1, 3, "Best", 3),
        (3, 2, 1, None, 3),
    ]
