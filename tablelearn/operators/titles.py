"""Movie title deduplication, title lookups and top-k ranking."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablelearn.operators.lookup import join_lookup
from tablelearn.operators.ordering import top_per_group

DEFAULT_TOP_K = 5


def get_latest_titles(movie_rows: DataFrame) -> DataFrame:
    """Return each movie's latest title and genre by ``line_id``, as corrections appear later."""
    return (
        movie_rows.groupBy("movie_id")
        .agg(
            expr("max_by(struct(title, genre), line_id) AS last"),
            expr("count(*) AS n_lines"),
        )
        .selectExpr("movie_id", "last.title", "last.genre", "n_lines")
    )


def get_min_titles(movies: DataFrame) -> DataFrame:
    """Return each movie's minimum title in byte order, for deduplicating unordered tables."""
    return (
        movies.filter("movie_id IS NOT NULL AND title IS NOT NULL")
        .groupBy("movie_id")
        .agg(expr("min(title) AS title"))
    )


def with_titles(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Left join each movie's ``title`` (null if unmatched), preserving the row count."""
    return join_lookup(df, titles.select("movie_id", "title"), "movie_id", "left")


def top_k_per_user(
    scored: DataFrame, k: int = DEFAULT_TOP_K, by: str = "score"
) -> DataFrame:
    """Return each user's top ``k`` movies ranked on ``by``, breaking ties by lowest movie ID."""
    return top_per_group(scored, ["user_id"], [expr(by).desc(), "movie_id"], k)
