"""Clean, profile, split and merge tables of ``user_id``, ``movie_id`` and ``rating``.

A rating of 0 means "not rated". Tables are grouped by the full (user, movie) key to avoid skew
from popular movies and highly active users.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tablelearn.functions.numeric import is_finite
from tablelearn.operators.lookup import join_lookup
from tablelearn.operators.options import session_option, cap_size_option
from tablelearn.operators.parsing import ValidatedRows, rejection_reason_sql
from tablelearn.operators.splitting import hash_folds, hash_split, split_names_table
from tablelearn.sources.scratch import materialize, materialize_to_parquet

PAIR_KEY = ["user_id", "movie_id"]

SEED = 42
SPLIT_FRACTIONS = {"train": 0.7, "validation": 0.2, "test": 0.1}
N_FOLDS = 3

_VALIDATION_RULES = {
    "user id is missing": "user_id IS NOT NULL",
    "movie id is missing": "movie_id IS NOT NULL",
    "rating is missing or not finite": is_finite("rating"),
}
_IS_VALID = " AND ".join(_VALIDATION_RULES.values())

# Distinct-count sketches keep 2^14 hashes: exact below that, with a standard error of 0.8% above.
_SKETCH_BITS = 14

# A pair takes about 10 bytes in a file or shuffle, but about 100 in memory during aggregation.
_PAIRS_PER_TASK = 1_000_000
_PAIR_BYTES_PER_TASK = 8 << 20


def validate_ratings(ratings: DataFrame) -> ValidatedRows:
    """Validate that each row has both ids and a finite rating."""
    validated_df = ratings.selectExpr(
        "*", f"{rejection_reason_sql(_VALIDATION_RULES)} AS reason"
    )
    return ValidatedRows(validated_df, ratings.columns, ratings.columns)


def max_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """Return each pair's highest valid ``rating`` and its valid row count, ``n_rows``."""
    return (
        ratings.filter(_IS_VALID)
        .groupBy(*PAIR_KEY)
        .agg(expr("double(max(rating)) AS rating"), expr("count(*) AS n_rows"))
    )


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate by pair, keeping the highest valid rating, then drop unrated pairs."""
    return max_rating_per_pair(ratings).filter("rating <> 0")


@contextmanager
def small_pair_tasks(ratings: DataFrame) -> Iterator[None]:
    """Temporarily limit partition sizes for jobs that group these ratings by pair.

    Duplicate pairs are rare, so a task holds nearly all its rows in memory on both sides of the
    shuffle. Spark sizes partitions by compressed bytes and would let them grow until both spill.
    """
    spark = ratings.sparkSession
    partitions_key = "spark.sql.shuffle.partitions"
    n_partitions = max(
        int(spark.conf.get(partitions_key)),
        math.ceil(ratings.count() / _PAIRS_PER_TASK),
    )
    max_bytes = _PAIR_BYTES_PER_TASK
    with (
        cap_size_option(spark, "spark.sql.files.maxPartitionBytes", max_bytes),
        cap_size_option(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", max_bytes
        ),
        session_option(spark, partitions_key, n_partitions),
    ):
        yield


def get_unrated_pairs(personal_ratings: DataFrame) -> DataFrame:
    """Return the recommendation candidates: pairs marked as unrated in personal lists."""
    return max_rating_per_pair(personal_ratings).filter("rating = 0").select(*PAIR_KEY)


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """Return the latest non-zero rating for each pair.

    Null timestamps count as oldest, and ties go to the highest rating.
    """
    return (
        ratings.filter(f"{_IS_VALID} AND rating <> 0")
        .groupBy(*PAIR_KEY, "rating")
        .agg(expr("max(rated_at) AS rated_at"))
        .groupBy(*PAIR_KEY)
        .agg(expr("max(struct(rated_at, rating)) AS latest"), expr("count(*) AS n"))
        .selectExpr(
            *PAIR_KEY,
            "double(latest.rating) AS rating",
            "latest.rated_at",
            "n AS n_distinct_ratings",
        )
    )


def profile_ratings(ratings: DataFrame) -> DataFrame:
    """Return a one-row breakdown of the input into invalid, duplicate, unrated and clean rows.

    Also counts the distinct users and movies in the clean ratings.
    """
    pairs_df = (
        ratings.selectExpr(
            *(f"if({_IS_VALID}, {name}, NULL) {name}" for name in [*PAIR_KEY, "rating"])
        )
        .groupBy(*PAIR_KEY)
        .agg(expr("max(rating) AS rating"), expr("count(*) AS n"))
    )
    return pairs_df.selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        "coalesce(sum(n) FILTER (WHERE rating IS NULL), 0) AS n_unusable",
        "coalesce(sum(n - 1) FILTER (WHERE rating IS NOT NULL), 0) AS n_repeats",
        "count_if(rating = 0) AS n_unrated",
        "count_if(rating <> 0) AS n_ratings",
        "count(DISTINCT if(rating <> 0, user_id, NULL)) AS n_users",
        "count(DISTINCT if(rating <> 0, movie_id, NULL)) AS n_movies",
    )


def estimate_profile(ratings: DataFrame) -> DataFrame:
    """Estimate distinct users, movies and pairs in one scan that shuffles only sketches.

    A theta sketch keeps the smallest hashes, so duplicates and row order do not affect it.
    """
    keys = {
        "users": "user_id",
        "movies": "movie_id",
        "pairs": "xxhash64(user_id, movie_id)",
    }
    return ratings.filter(f"{_IS_VALID} AND rating <> 0").selectExpr(
        "count(*) AS n_rows",
        *(
            f"theta_sketch_estimate(theta_sketch_agg({key}, {_SKETCH_BITS})) AS approx_{name}"
            for name, key in keys.items()
        ),
    )


def split_ratings(
    clean_df: DataFrame,
    fractions: Mapping[str, float] = SPLIT_FRACTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each clean rating a ``split_name`` by hashing its pair."""
    return hash_split(clean_df.select(*PAIR_KEY, "rating"), PAIR_KEY, fractions, seed)


def assign_rating_folds(
    split_df: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a cross-validation ``fold`` that is independent of the split."""
    return hash_folds(split_df, PAIR_KEY, n_folds, f"{seed}|fold")


def compute_split_coverage(split_df: DataFrame) -> DataFrame:
    """Compute each split's size and cold-start counts (pairs whose user or movie is not in train).

    Cold-start users are identified by aggregation, so only movies need a lookup join.
    """
    split_df = materialize_to_parquet(split_df.select(*PAIR_KEY, "split_name"))
    movies_df = materialize(_counts_per_split(split_df, "movie_id", n="true"))
    flagged_df = join_lookup(
        split_df, movies_df.selectExpr("movie_id", "known AS movie_known"), "movie_id"
    )
    users_df = _counts_per_split(
        flagged_df, "user_id", warm="movie_known", cold="NOT movie_known"
    )
    user_counts_df = users_df.selectExpr("known", "inline(splits)").selectExpr(
        "split_name",
        "warm + cold AS n_ratings",
        "bigint(warm + cold > 0) AS n_users",
        "0L AS n_movies",
        "if(known, warm, 0) AS n_scorable",
        "if(known, 0, warm) AS n_cold_user",
        "if(known, cold, 0) AS n_cold_movie",
        "if(known, 0, cold) AS n_cold_both",
    )
    movie_counts_df = movies_df.selectExpr("inline(splits)").selectExpr(
        "split_name", "int(n > 0) n_movies"
    )
    return (
        user_counts_df.unionByName(movie_counts_df, allowMissingColumns=True)
        .unionByName(
            split_names_table(split_df.sparkSession, SPLIT_FRACTIONS),
            allowMissingColumns=True,
        )
        .groupBy("split_name")
        .agg(
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in user_counts_df.columns[1:]
            )
        )
    )


def with_known_flags(pairs_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Flag whether each pair's user, its movie and the pair itself appear in the clean ratings."""
    rated_df = materialize_to_parquet(clean_df.select(*PAIR_KEY))
    flagged_df = pairs_df
    for join_key, flag in [("movie_id", "movie_known"), ("user_id", "user_known")]:
        known_ids_df = materialize(rated_df.select(join_key).distinct()).withColumn(
            flag, lit(True)
        )
        flagged_df = join_lookup(flagged_df, known_ids_df, join_key, "left")
    flagged_df = flagged_df.join(
        rated_df.withColumn("rated_elsewhere", lit(True)), PAIR_KEY, "left"
    )
    flags = ["user_known", "movie_known", "rated_elsewhere"]
    return flagged_df.selectExpr(
        *PAIR_KEY, *(f"{flag} IS TRUE AS {flag}" for flag in flags)
    )


def merge_ratings(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert clean ratings by pair, recording each row's ``old_rating`` and merge ``outcome``."""
    return (
        existing_df.selectExpr(*PAIR_KEY, "rating AS old_rating")
        .join(
            incoming_df.selectExpr(*PAIR_KEY, "rating AS new_rating"), PAIR_KEY, "full"
        )
        .selectExpr(
            *PAIR_KEY,
            "coalesce(new_rating, old_rating) AS rating",
            "old_rating",
            """CASE WHEN old_rating IS NULL THEN 'inserted'
                    WHEN new_rating <> old_rating THEN 'updated'
                    ELSE 'kept' END AS outcome""",
        )
    )


def _counts_per_split(df: DataFrame, key_col: str, **conditions: str) -> DataFrame:
    """Count the rows matching each condition per key and split, and flag keys present in train."""

    def build_counts_sql(split_name: str) -> str:
        struct_fields = (
            f"count_if(split_name = '{split_name}' AND {condition}) AS {name}"
            for name, condition in conditions.items()
        )
        return f"struct('{split_name}' AS split_name, {', '.join(struct_fields)})"

    return df.groupBy(key_col).agg(
        expr("bool_or(split_name = 'train') AS known"),
        expr(f"array({', '.join(map(build_counts_sql, SPLIT_FRACTIONS))}) AS splits"),
    )
