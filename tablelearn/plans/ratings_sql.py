"""DuckDB reference SQL for the ratings preparation queries."""

_IS_VALID = "user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)"


def _pairs(table: str) -> str:
    return f"""
        SELECT user_id, movie_id, max(rating)::DOUBLE AS rating, count(*) AS n_rows
        FROM {table} WHERE {_IS_VALID} GROUP BY user_id, movie_id"""


def _pair_hash_sql(seed: str) -> str:
    return f"('0x' || md5('{seed}|' || user_id || '|' || movie_id)[:8])::BIGINT"


# Shared WITH clause for the ratings queries, which may append further CTEs.
WITH_PREPARED_RATINGS = f"""
WITH pairs AS ({_pairs("ratings")}),
listed AS ({_pairs("personal_ratings")}),
clean AS (SELECT * FROM pairs WHERE rating <> 0),
candidates AS (SELECT user_id, movie_id FROM listed WHERE rating = 0),
split_names AS (SELECT unnest(['train', 'validation', 'test']) AS split_name),
split AS (
    SELECT user_id, movie_id, rating,
           CASE WHEN bucket < 7000 THEN 'train' WHEN bucket < 9000 THEN 'validation'
                ELSE 'test' END AS split_name
    FROM (SELECT *, {_pair_hash_sql("42")} % 10000 AS bucket FROM clean)
),
train AS (
    SELECT user_id, movie_id, rating, ({_pair_hash_sql("42|fold")} % 3)::INT AS fold
    FROM split WHERE split_name = 'train'
)"""

CLEAN_RATINGS = f"{WITH_PREPARED_RATINGS} SELECT * FROM clean"

SPLIT_RATINGS = f"{WITH_PREPARED_RATINGS} SELECT * FROM split"

TRAINING_FOLDS = f"{WITH_PREPARED_RATINGS} SELECT * FROM train"

LATEST_RATINGS = f"""
SELECT user_id, movie_id,
       first(rating ORDER BY rated_at DESC NULLS LAST, rating DESC)::DOUBLE AS rating,
       max(rated_at) AS rated_at,
       count(DISTINCT rating) AS n_distinct_ratings
FROM ratings WHERE {_IS_VALID} AND rating <> 0 GROUP BY user_id, movie_id
"""

RATING_COUNTS = f"""{WITH_PREPARED_RATINGS}
SELECT (SELECT count(*) FROM ratings) AS n_rows,
       (SELECT count(*) FROM ratings WHERE ({_IS_VALID}) IS NOT TRUE) AS n_unusable,
       (SELECT count(*) FROM ratings WHERE {_IS_VALID}) - (SELECT count(*) FROM pairs) AS n_repeats,
       (SELECT count(*) FROM pairs WHERE rating = 0) AS n_unrated,
       count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies
FROM clean
"""

SPLIT_COVERAGE = f"""{WITH_PREPARED_RATINGS},
marked AS (
    SELECT *, user_id IN (SELECT user_id FROM train) AS user_known,
              movie_id IN (SELECT movie_id FROM train) AS movie_known
    FROM split
)
SELECT split_name, count(rating) AS n_ratings,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(*) FILTER (user_known AND movie_known) AS n_scorable,
       count(*) FILTER (NOT user_known AND movie_known) AS n_cold_user,
       count(*) FILTER (user_known AND NOT movie_known) AS n_cold_movie,
       count(*) FILTER (NOT user_known AND NOT movie_known) AS n_cold_both
FROM split_names LEFT JOIN marked USING (split_name) GROUP BY split_name
"""

UNRATED_CANDIDATES = f"""{WITH_PREPARED_RATINGS}
SELECT user_id, movie_id,
       user_id IN (SELECT user_id FROM clean) AS user_known,
       movie_id IN (SELECT movie_id FROM clean) AS movie_known,
       rating IS NOT NULL AS rated_elsewhere
FROM candidates LEFT JOIN clean USING (user_id, movie_id)
"""

MERGED_RATINGS = f"""{WITH_PREPARED_RATINGS},
incoming AS (SELECT * FROM listed WHERE rating <> 0)
SELECT user_id, movie_id, coalesce(incoming.rating, clean.rating) AS rating,
       clean.rating AS old_rating,
       CASE WHEN clean.rating IS NULL THEN 'inserted'
            WHEN incoming.rating <> clean.rating THEN 'updated' ELSE 'kept' END AS outcome
FROM clean FULL JOIN incoming USING (user_id, movie_id)
"""
