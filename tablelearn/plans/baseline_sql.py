"""DuckDB reference queries for the movie-mean baseline."""

from tablelearn.plans.ratings_sql import WITH_PREPARED_RATINGS

_ERROR_METRICS = """
    count(prediction) AS n_scored,
    avg(abs(rating - prediction)) AS mae,
    1 - avg((rating - prediction) ** 2)
        / nullif(var_pop(rating) FILTER (prediction IS NOT NULL), 0) AS r2"""

_WITH_PREDICTIONS = f"""{WITH_PREPARED_RATINGS},
dampings AS (SELECT unnest([0, 5, 10, 20]) AS damping),
means AS (
    SELECT damping, movie_id, count(*) AS n_support,
           (sum(rating) + damping * (SELECT avg(rating) FROM train)) / (count(*) + damping)
               AS prediction
    FROM train, dampings GROUP BY damping, movie_id
),
errors AS (
    SELECT damping, split_name, count(rating) AS n_requested, {_ERROR_METRICS}
    FROM (SELECT * FROM dampings, split_names)
    LEFT JOIN split USING (split_name) LEFT JOIN means USING (damping, movie_id)
    GROUP BY damping, split_name
)"""

_WITH_MOVIE_SCORES = f"""{WITH_PREPARED_RATINGS},
titles AS (SELECT movie_id, min(title) AS title FROM movies GROUP BY movie_id),
scores AS (
    SELECT movie_id, count(*) AS n_ratings,
           (sum(rating) + 10 * (SELECT avg(rating) FROM clean)) / (count(*) + 10) AS score
    FROM clean GROUP BY movie_id
)"""

HELD_OUT_PREDICTIONS = f"""{_WITH_PREDICTIONS}
SELECT user_id, movie_id, split_name, rating, prediction, n_support
FROM split JOIN means USING (movie_id) WHERE damping = 0 AND split_name <> 'train'
"""

ERRORS_BY_SPLIT = f"""{_WITH_PREDICTIONS}
SELECT split_name, n_requested, n_scored, mae, r2 FROM errors WHERE damping = 0
"""

ERRORS_BY_DAMPING = f"""{_WITH_PREDICTIONS}
SELECT damping, v.n_scored, v.mae AS validation_mae, v.r2 AS validation_r2,
       row_number() OVER (ORDER BY round(v.mae, 9) NULLS LAST, damping) = 1 AS is_best,
       if(is_best, t.mae, NULL) AS test_mae, if(is_best, t.r2, NULL) AS test_r2
FROM errors v JOIN errors t USING (damping)
WHERE v.split_name = 'validation' AND t.split_name = 'test'
"""

ERRORS_BY_DAMPING_AND_FOLD = f"""{_WITH_PREDICTIONS},
folds AS (SELECT unnest([0, 1, 2]) AS fold),
other_folds AS (
    SELECT folds.fold, movie_id, rating, avg(rating) OVER (PARTITION BY folds.fold) AS overall
    FROM folds JOIN train ON folds.fold <> train.fold
),
fold_means AS (
    SELECT damping, fold, movie_id,
           (sum(rating) + damping * any_value(overall)) / (count(*) + damping) AS prediction
    FROM other_folds, dampings GROUP BY damping, fold, movie_id
),
fold_errors AS (
    SELECT damping, fold, {_ERROR_METRICS}, avg(mae) OVER (PARTITION BY damping) AS cv_mae
    FROM (SELECT * FROM dampings, folds)
    LEFT JOIN train USING (fold) LEFT JOIN fold_means USING (damping, fold, movie_id)
    GROUP BY damping, fold
)
SELECT damping, fold, n_scored, mae AS fold_mae, cv_mae,
       rank() OVER (ORDER BY round(cv_mae, 9) NULLS LAST, damping) = 1 AS is_best
FROM fold_errors
"""

TOP_PERSONAL_MOVIES = f"""{_WITH_MOVIE_SCORES}
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INT
           AS place,
       movie_id, title, score
FROM candidates JOIN scores USING (movie_id) LEFT JOIN titles USING (movie_id)
QUALIFY place <= 5
"""

TOP_MOVIES_OVERALL = f"""{_WITH_MOVIE_SCORES}
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, movie_id)::INT AS place,
       movie_id, title, score, n_ratings
FROM scores LEFT JOIN titles USING (movie_id)
QUALIFY place <= 5
"""
