"""DuckDB reference SQL for the queries on the recommender's text files."""

from tablelearn.plans.text_sql import fields, parse_integer_sql, number


def _parse_ratings_sql(table: str, invalid_length_condition: str) -> str:
    return f"""(
        SELECT line_id, line_text,
               {parse_integer_sql("f[1]")} AS user_id,
               {parse_integer_sql("f[2]")} AS movie_id,
               {number("f[3]")} AS rating,
               CASE WHEN len(f) {invalid_length_condition} THEN 'wrong number of fields'
                    WHEN user_id IS NULL THEN 'bad value: user id is not an integer'
                    WHEN movie_id IS NULL THEN 'bad value: movie id is not an integer'
                    WHEN rating IS NULL THEN 'bad value: rating is not a number' END AS reason
        FROM (SELECT *, {fields("line_text")} AS f FROM {table})
    )"""


_RATINGS = _parse_ratings_sql("rating_lines", "< 3")
_PERSONAL = _parse_ratings_sql("personal_lines", "<> 3")
_MOVIES = f"""(
    SELECT line_id, line_text,
           {parse_integer_sql("f[1]")} AS movie_id, nullif(f[2], '') AS title, nullif(f[3], '') AS genre,
           CASE WHEN len(f) < 2 THEN 'wrong number of fields'
                WHEN movie_id IS NULL THEN 'bad value: movie id is not an integer' END AS reason
    FROM (SELECT *, {fields("line_text")} AS f FROM movie_lines)
)"""

TYPED_RATING_LINES = f"""
SELECT line_id, user_id, movie_id, rating FROM {_RATINGS} WHERE reason IS NULL
"""

PERSONAL_LISTS = f"""
SELECT user_id, movie_id, max(rating) AS rating, count(*) AS n_lines,
       max(rating) = 0 AS is_candidate
FROM {_PERSONAL} WHERE reason IS NULL GROUP BY user_id, movie_id
"""

LATEST_TITLES = f"""
SELECT movie_id, title, genre, count(*) OVER (PARTITION BY movie_id) AS n_lines
FROM {_MOVIES} WHERE reason IS NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id)
"""

MALFORMED_LINES = f"""
SELECT * FROM (
    SELECT 'rating_lines' AS source_name, line_id, line_text, reason FROM {_RATINGS}
    UNION ALL SELECT 'personal_lines', line_id, line_text, reason FROM {_PERSONAL}
    UNION ALL SELECT 'movie_lines', line_id, line_text, reason FROM {_MOVIES}
) WHERE reason IS NOT NULL
"""

CLEAN_RATINGS_FROM_LINES = f"""
SELECT user_id, movie_id, max(rating) AS rating, count(*) AS n_lines
FROM {_RATINGS} WHERE reason IS NULL GROUP BY user_id, movie_id HAVING max(rating) <> 0
"""
