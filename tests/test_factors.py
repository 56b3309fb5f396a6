"""Test every ALS fitting strategy against a brute-force reference implementation."""

from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tablelearn.operators.als import by_blocks, by_joins, serving, similar
from tablelearn.operators.als.catalogue import recommend_top_k
from tablelearn.operators.als.fitting import CATALOGUE_LIMIT_KEY, fit_factors
from tablelearn.operators.als.model import FactorModel
from tablelearn.operators.als.settings import ALSConfig, fixed_start, seeded_start
from tablelearn.operators.ranking import compute_ranking_metrics
from tablelearn.operators.ratings import PAIR_KEY
from tablelearn.plans import factors, ratings_sql
from tablelearn.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    parametrize_data_dirs,
    collect_sorted_rows,
    run_sql,
    run_sql_to_pandas,
    to_pandas,
)

LISTED_SQL = f"{ratings_sql.WITH_PREPARED_RATINGS} SELECT * FROM listed"
TITLES_SQL = "SELECT movie_id, min(title) AS title FROM movies WHERE movie_id NOTNULL GROUP BY ALL"


def load_clean_ratings(data_dir):
    return run_sql_to_pandas(ratings_sql.CLEAN_RATINGS, data_dir)


def load_splits(data_dir):
    ratings = run_sql_to_pandas(ratings_sql.SPLIT_RATINGS, data_dir)
    return [
        ratings[ratings.split_name == name] for name in ("train", "validation", "test")
    ]


def fit_seeded_models(ratings, rank, iterations, nonnegative=False):
    def init_factors(movie_id):
        return seeded_start(np.array([movie_id]), rank)[0]

    return list(brute_force.iterate_als(ratings, iterations, init_factors, nonnegative))


def fit_fixed_init_model(ratings, iterations=5):
    return list(brute_force.iterate_als(ratings, iterations))[-1]


def factors_to_pandas(model, ratings):
    rows = [
        (side, entity_id, count, vectors[entity_id].tolist())
        for side, vectors in zip(["user", "movie"], model)
        for entity_id, count in ratings[f"{side}_id"].value_counts().items()
    ]
    return pd.DataFrame(rows, columns=["side", "entity_id", "n_ratings", "factors"])


def score_unrated_pairs(model, rated):
    unrated = set(product(model.users, model.movies)) - set(
        zip(rated.user_id, rated.movie_id)
    )
    return model.score(pd.DataFrame(unrated, columns=["user_id", "movie_id"]))


@parametrize_data_dirs("odd", "small", "empty")
def test_fixed_init_factors_match_reference_als(spark, data_dir):
    ratings = load_clean_ratings(data_dir)
    actual = factors.als_fixed_start_factors(spark, data_dir)
    assert_same_rows(actual, factors_to_pandas(fit_fixed_init_model(ratings), ratings))


@pytest.mark.parametrize(
    "sums_spared", [0, 3, 16], ids=["all popular", "mixed", "mostly rare"]
)
def test_factors_are_independent_of_block_and_shard_size(
    spark, odd_dir, monkeypatch, sums_spared
):
    monkeypatch.setattr(by_blocks, "_RATINGS_PER_BLOCK", 8)
    monkeypatch.setattr(by_blocks, "_LEAST_SHARD_BYTES", 1_000)
    monkeypatch.setattr(by_blocks, "_MOST_SUMS_SPARED", sums_spared)
    ratings = load_clean_ratings(odd_dir)
    ratings_df = spark.createDataFrame(run_sql(ratings_sql.CLEAN_RATINGS, odd_dir))
    model = fit_factors(ratings_df, 4, 2, ALSConfig(start=fixed_start))
    assert_same_rows(
        model.vectors(), factors_to_pandas(fit_fixed_init_model(ratings, 2), ratings)
    )


def test_fit_recovers_from_checkpoint_after_cache_loss(spark, odd_dir, monkeypatch):
    collect_blocks = by_blocks.collect_blocks

    def clear_cache_and_collect(blocks):
        spark.catalog.clearCache()
        return collect_blocks(blocks)

    monkeypatch.setattr(by_blocks, "collect_blocks", clear_cache_and_collect)
    ratings = load_clean_ratings(odd_dir)
    actual = factors.als_fixed_start_factors(spark, odd_dir)
    assert_same_rows(actual, factors_to_pandas(fit_fixed_init_model(ratings), ratings))


@pytest.mark.parametrize(
    ("query", "nonnegative"),
    [(factors.als_factors, False), (factors.als_nonnegative_factors, True)],
)
def test_movie_factors_are_optimal_and_fit_ratings(
    spark, medium_dir, query, nonnegative
):
    ratings = load_clean_ratings(medium_dir)
    vectors = to_pandas(query(spark, medium_dir))
    model = brute_force.extract_factors(vectors)
    assert set(model.users) == set(ratings.user_id) and set(model.movies) == set(
        ratings.movie_id
    )
    for movie_id, optimum in brute_force.solve_factors(
        ratings, "movie_id", model.users, nonnegative
    ).items():
        assert model.movies[movie_id] == pytest.approx(optimum, abs=1e-6)
    assert (np.stack(vectors.factors).min() >= 0) == nonnegative
    baseline_mae = (ratings.rating - ratings.rating.mean()).abs().mean()
    assert (
        brute_force.compute_regression_metrics(model.score(ratings))[1]
        < 0.6 * baseline_mae
    )


@parametrize_data_dirs("odd", "empty")
def test_reloaded_model_predicts_all_scorable_held_out_pairs(spark, data_dir, tmp_path):
    train, *held_out = load_splits(data_dir)
    scored = fit_seeded_models(train, 8, 10)[-1].score(pd.concat(held_out))
    actual = factors.als_predict_pairs(spark, data_dir, str(tmp_path))
    assert_same_rows(actual, scored.dropna().rename(columns={"score": "prediction"}))
    coverage = scored.groupby("split_name").score.agg(
        n_requested="size", n_scored="count"
    )
    assert_same_rows(
        read_table(spark, f"{tmp_path}/reports/coverage"), coverage.reset_index()
    )


@parametrize_data_dirs("odd", "empty")
def test_learning_curve_matches_reference_at_each_iteration(spark, data_dir):
    train, validation, _ = load_splits(data_dir)
    rows = []
    for iteration, model in enumerate(brute_force.iterate_als(train, 20), start=1):
        fitted, vectors = model.score(train), factors_to_pandas(model, train)
        l2_penalty = sum(
            n * np.dot(v, v) for n, v in zip(vectors.n_ratings, vectors.factors)
        )
        objective = ((fitted.rating - fitted.score) ** 2).sum() + 0.1 * l2_penalty
        n_scored, validation_mae, _ = brute_force.compute_regression_metrics(
            model.score(validation)
        )
        rows.append(
            (
                iteration,
                objective,
                brute_force.compute_regression_metrics(fitted)[1],
                validation_mae,
                n_scored,
            )
        )
    actual = factors.als_error_by_round(spark, data_dir)
    assert_same_rows(actual, pd.DataFrame(rows, columns=actual.columns))


def test_errors_by_user_history(spark, odd_dir):
    train, validation, _ = load_splits(odd_dir)
    scored = fit_seeded_models(train, 8, 10)[-1].score(validation).dropna()
    movie_means = scored.movie_id.map(train.groupby("movie_id").rating.mean())
    errors_by_bucket = scored.assign(
        least_ratings=2
        ** np.log2(scored.user_id.map(train.user_id.value_counts())).astype(int),
        model_mae=(scored.rating - scored.score).abs(),
        film_mean_mae=(scored.rating - movie_means).abs(),
    ).groupby("least_ratings")
    expected = (
        errors_by_bucket[["model_mae", "film_mean_mae"]]
        .mean()
        .assign(n_scored=errors_by_bucket.size())
    )
    assert_same_rows(
        factors.als_error_by_user_history(spark, odd_dir), expected.reset_index()
    )


@parametrize_data_dirs("odd", "small", "empty")
def test_ranking_metrics_match_brute_force(spark, data_dir):
    train, validation, _ = load_splits(data_dir)
    ratings_by_movie = train.groupby("movie_id").rating
    scored = fit_seeded_models(train, 8, 10)[-1].score(validation).dropna()
    scores_by_ranker = {
        "factor_model": scored.score,
        "film_mean": scored.movie_id.map(ratings_by_movie.mean()),
        "most_rated": scored.movie_id.map(ratings_by_movie.size()),
    }
    expected = brute_force.list_quality(scored, scores_by_ranker, 5)
    assert_same_rows(factors.als_list_quality(spark, data_dir), expected)


def test_ranking_metrics_handle_ties_short_lists_and_zero_gain(spark):
    ratings = {
        1: [1.0, 5.0, 4.0, 0.5],
        2: [5.0, 5.0],
        3: [-1.0, -1.0, -2.0],
        4: [2.0, -1.0, 10.0],
    }
    rows = [
        (u, m, rating, m // 2)
        for u, user_ratings in ratings.items()
        for m, rating in enumerate(user_ratings)
    ]
    scored = create_df(
        spark, rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE, score BIGINT"
    )
    held_out = to_pandas(scored)
    expected = brute_force.list_quality(held_out, {"model": held_out.score}, 2)
    assert expected.n_users.tolist() == [3, 3]
    assert_same_rows(compute_ranking_metrics(scored, {"model": "score"}, 2), expected)


def test_cv_grid_search_beats_mean_baseline(spark, medium_dir):
    train = load_splits(medium_dir)[0]
    report = to_pandas(factors.als_grid_cv_report(spark, medium_dir))
    assert len(report) == 28
    assert report[report.is_best].cv_mae.tolist() == [report.cv_mae.min()]
    assert report.cv_mae.min() < 0.9 * (train.rating - train.rating.mean()).abs().mean()


@pytest.mark.parametrize(
    "query", [factors.als_grid_holdout_report, factors.als_grid_cv_report]
)
def test_grid_search_selects_smallest_hyperparams_on_empty_input(
    spark, empty_dir, query
):
    report = sorted(query(spark, empty_dir).collect())
    assert [(row.is_best, row.n_scored) for row in report] == [(True, 0)] + [
        (False, 0)
    ] * 27


@parametrize_data_dirs("odd", "small", "empty")
def test_catalogue_recommendations_match_brute_force(spark, data_dir):
    ratings = load_clean_ratings(data_dir)
    top_five = brute_force.top_five_per_user(
        score_unrated_pairs(fit_seeded_models(ratings, 8, 10)[-1], ratings)
    )
    expected = top_five.merge(
        run_sql_to_pandas(TITLES_SQL, data_dir), "left", "movie_id"
    )
    assert_same_rows(factors.als_recommend_catalogue(spark, data_dir), expected)


@parametrize_data_dirs("odd", "small")
def test_approximate_top_k_has_all_ranks_exact_scores_and_high_recall(spark, data_dir):
    ratings = load_clean_ratings(data_dir)
    scored = score_unrated_pairs(fit_fixed_init_model(ratings), ratings)
    top_five = brute_force.top_five_per_user(scored)
    actual = to_pandas(factors.als_catalogue_top5_approx(spark, data_dir))
    assert set(zip(actual.user_id, actual.place)) == set(
        zip(top_five.user_id, top_five.place)
    )
    exact_scores = actual.merge(scored, "left", ["user_id", "movie_id"]).score_y
    assert actual.score.tolist() == pytest.approx(exact_scores.tolist())
    assert len(actual.merge(top_five, on=["user_id", "movie_id"])) >= 0.95 * len(actual)


def test_sharded_catalogue_with_tied_scores_matches_brute_force(spark, configure):
    configure(CATALOGUE_LIMIT_KEY, 4_000)
    rng = np.random.default_rng(0)
    factor_maps = (
        dict(enumerate(rng.integers(-2, 3, (size, 2)) / 2)) for size in (12, 400)
    )
    model = brute_force.Factors(*factor_maps)
    pairs = [(user, movie) for user in range(12) for movie in range(400 - 3 * user**2)]
    rated = pd.DataFrame(pairs, columns=["user_id", "movie_id"])
    vectors = create_df(
        spark,
        factors_to_pandas(model, rated).itertuples(index=False),
        "side STRING, entity_id BIGINT, n_ratings BIGINT, factors ARRAY<DOUBLE>",
    )
    users, movies = (
        vectors.where(vectors.side == side).withColumnRenamed("entity_id", f"{side}_id")
        for side in ("user", "movie")
    )
    rated_df = create_df(spark, pairs, "user_id BIGINT, movie_id BIGINT")
    actual = recommend_top_k(FactorModel(2, users, movies), rated_df)
    assert_same_rows(
        actual, brute_force.top_five_per_user(score_unrated_pairs(model, rated))
    )


@pytest.mark.parametrize(
    "n_users, n_movies, limit", [(40, 300, 2_000), (1, 6, 24), (1, 9, 120)]
)
def test_large_catalogue_search_does_not_collect_factors(
    spark, configure, monkeypatch, n_users, n_movies, limit
):
    configure(CATALOGUE_LIMIT_KEY, limit)
    rng = np.random.default_rng(1)
    factor_maps = [
        dict(enumerate(rng.normal(size=(size, 2)))) for size in (n_users, n_movies)
    ]
    users, movies = (
        create_df(
            spark,
            [(entity_id, 1, vector.tolist()) for entity_id, vector in vectors.items()],
            f"{side}_id BIGINT, n_ratings BIGINT, factors ARRAY<DOUBLE>",
        )
        for side, vectors in zip(("user", "movie"), factor_maps)
    )
    rated_df = users.selectExpr("user_id", "user_id AS movie_id")
    with monkeypatch.context() as patch:
        patch.setattr(
            type(movies), "toArrow", lambda _: pytest.fail("vectors were collected")
        )
        actual = recommend_top_k(FactorModel(2, users, movies), rated_df)
    scored = score_unrated_pairs(brute_force.Factors(*factor_maps), to_pandas(rated_df))
    assert_same_rows(actual, brute_force.top_five_per_user(scored))


@parametrize_data_dirs("odd", "empty")
def test_new_users_are_folded_in_from_their_ratings(spark, data_dir):
    model = fit_fixed_init_model(load_clean_ratings(data_dir))
    personal_ratings = run_sql_to_pandas(LISTED_SQL, data_dir)
    personal_ratings = personal_ratings[
        personal_ratings.movie_id.isin(model.movies)
        & ~personal_ratings.user_id.isin(model.users)
    ]
    rated = personal_ratings[personal_ratings.rating != 0]
    fold_in_model = model._replace(
        users=brute_force.solve_factors(rated, "user_id", model.movies)
    )
    top_five = brute_force.top_five_per_user(
        fold_in_model.score(personal_ratings[personal_ratings.rating == 0])
    )
    expected = top_five.assign(
        n_rated=top_five.user_id.map(rated.user_id.value_counts())
    )
    assert_same_rows(factors.als_new_user_top5(spark, data_dir), expected)


@parametrize_data_dirs("odd", "empty")
def test_streamed_requests_are_scored_exactly_once_across_restart(
    spark, data_dir, tmp_path
):
    requests = run_sql_to_pandas(
        "FROM personal_ratings WHERE rating = 0 AND user_id NOTNULL AND movie_id NOTNULL",
        data_dir,
    )
    expected = fit_fixed_init_model(load_clean_ratings(data_dir)).score(requests)
    for _ in range(2):
        actual = factors.als_stream_score_candidates(spark, data_dir, str(tmp_path))
        assert_same_rows(actual, expected)


def test_join_based_grid_search_shares_iterations_and_retains_only_grid_checkpoints(
    spark, odd_dir, configure, monkeypatch, tmp_path
):
    broadcast_rows = collect_sorted_rows(
        factors.als_grid_holdout_report(spark, odd_dir)
    )
    configure(CATALOGUE_LIMIT_KEY, 100)
    configure("spark.sql.shuffle.partitions", 2)
    checkpoint_dirs = (str(tmp_path / str(i)) for i in range(99))
    monkeypatch.setattr(by_joins, "new_folder", lambda *_: next(checkpoint_dirs))
    actual = collect_sorted_rows(factors.als_grid_holdout_report(spark, odd_dir))
    assert len(actual) == 28 and actual == [
        pytest.approx(row, abs=1e-7) for row in broadcast_rows
    ]
    assert len(list(tmp_path.iterdir())) == 1 + 20
    assert {int(path.parent.name) for path in tmp_path.glob("*/version-*")} == {
        5,
        10,
        15,
        20,
    }


def test_small_batch_reads_only_matching_user_buckets(spark, monkeypatch):
    monkeypatch.setattr(serving, "_BUCKET_BYTES", 4_000)
    users, movies = (
        spark.range(1_000).selectExpr(
            f"id AS {side}_id", "array(double(id)) AS factors"
        )
        for side in ("user", "movie")
    )
    model = serving.ServingModel(FactorModel(1, users, movies))
    pairs = create_df(
        spark, [(7, 2), (7, 3), (-1, 3)], "user_id BIGINT, movie_id BIGINT"
    )
    batch_users, _ = model.users_of(pairs)
    scanned_dirs = {
        Path(name).parent
        for (name,) in collect_sorted_rows(batch_users.selectExpr("input_file_name()"))
    }
    assert len(scanned_dirs) <= 2 and len(batch_users.inputFiles()) > 10
    assert collect_sorted_rows(model.score(pairs)) == [
        (-1, 3, None),
        (7, 2, 14),
        (7, 3, 21),
    ]


@parametrize_data_dirs("odd", "small", "empty")
def test_similar_movies_match_brute_force(spark, data_dir, monkeypatch):
    monkeypatch.setattr(similar, "_FILMS_PER_BLOCK", 400)
    ratings = load_clean_ratings(data_dir)
    vectors = {
        movie_id: v
        for movie_id, v in fit_fixed_init_model(ratings).movies.items()
        if np.linalg.norm(v) >= 1e-9
    }
    ids = np.array(sorted(vectors), np.int64)
    unit_vectors = np.reshape(
        [vectors[movie_id] / np.linalg.norm(vectors[movie_id]) for movie_id in ids],
        (-1, 4),
    )
    rows = []
    for movie_id, cosines in zip(ids, unit_vectors @ unit_vectors.T):
        ranked = [
            i
            for i in np.argsort(-cosines.round(9), stable=True)[:6]
            if ids[i] != movie_id
        ]
        rows += [
            (movie_id, rank + 1, ids[i], cosines[i])
            for rank, i in enumerate(ranked[:5])
        ]
    expected = pd.DataFrame(
        rows, columns=["movie_id", "place", "similar_id", "similarity"]
    )
    expected["title"] = expected.similar_id.map(
        run_sql_to_pandas(TITLES_SQL, data_dir).set_index("movie_id").title
    )
    expected["n_ratings"] = expected.similar_id.map(ratings.movie_id.value_counts())
    assert_same_rows(factors.als_similar_movies(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("data_dir", "catalogue_bytes"),
    [("odd_dir", 1 << 28), ("odd_dir", 100), ("empty_dir", 1 << 28)],
    indirect=["data_dir"],
)
def test_refresh_warm_starts_from_saved_model(
    spark, data_dir, catalogue_bytes, configure, tmp_path
):
    configure(CATALOGUE_LIMIT_KEY, catalogue_bytes)
    saved_model = fit_fixed_init_model(load_clean_ratings(data_dir))
    merged_ratings = run_sql_to_pandas(ratings_sql.MERGED_RATINGS, data_dir)
    *_, refreshed_model = brute_force.iterate_als(
        merged_ratings,
        5,
        lambda movie_id: saved_model.movies.get(
            movie_id, brute_force.modular_start(movie_id)
        ),
    )
    personal_ratings = run_sql_to_pandas(LISTED_SQL, data_dir)
    top_five = brute_force.top_five_per_user(
        refreshed_model.score(personal_ratings[personal_ratings.rating == 0])
    )
    top_five = top_five.assign(old_score=saved_model.score(top_five).score)
    actual = factors.recommender_refresh_job(spark, data_dir, str(tmp_path))
    assert_same_rows(
        actual,
        top_five.merge(run_sql_to_pandas(TITLES_SQL, data_dir), "left", "movie_id"),
    )
    active_model = FactorModel.load(spark, f"{tmp_path}/model")
    assert_same_rows(
        active_model.vectors(), factors_to_pandas(refreshed_model, merged_ratings)
    )
    new_entity_counts = tuple(
        len(new.keys() - old.keys()) for new, old in zip(refreshed_model, saved_model)
    )
    assert collect_sorted_rows(read_table(spark, f"{tmp_path}/reports/newcomers")) == [
        new_entity_counts
    ]
