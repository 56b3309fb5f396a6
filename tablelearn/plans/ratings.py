"""Prepare the ratings table for training: cleaning, profiling, splitting and merging."""

from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tablelearn.operators import ratings
from tablelearn.operators.concurrency import run_concurrently
from tablelearn.plans.outputs import Outputs
from tablelearn.sources.inputs import read_input
from tablelearn.sources.scratch import materialize_to_parquet
from tablelearn.sources.tables import Table

__all__ = [
    "ratings_clean",
    "ratings_keep_latest",
    "ratings_profile",
    "ratings_profile_approx",
    "ratings_split",
    "ratings_split_coverage",
    "ratings_folds",
    "unrated_candidates",
    "ratings_merge_personal",
]


def ratings_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one valid rating per user and movie, and quarantine rows missing an ID or rating."""
    outputs = Outputs(spark, output_dir)
    raw_df = read_input(spark, data_dir, "ratings")
    with ratings.small_pair_tasks(raw_df):
        clean_df, _ = run_concurrently(
            spark,
            lambda: outputs.write("clean_ratings", ratings.clean_ratings(raw_df)),
            lambda: outputs.quarantine(
                "ratings", ratings.validate_ratings(raw_df).rejected
            ),
        )
    return clean_df


def ratings_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by user and movie, keeping the latest rating instead of the highest."""
    return ratings.latest_rating_per_pair(read_input(spark, data_dir, "ratings"))


def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of ratings, users, movies and rows removed by cleaning."""
    return ratings.profile_ratings(read_input(spark, data_dir, "ratings"))


def ratings_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, movie and pair counts in a single scan, for model sizing."""
    return ratings.estimate_profile(read_input(spark, data_dir, "ratings"))


def ratings_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shares: Mapping[str, float] = ratings.SPLIT_FRACTIONS,
    seed: int = ratings.SEED,
) -> DataFrame:
    """Write the clean ratings partitioned into training, validation and test sets."""
    splits_df = ratings.split_ratings(read_clean_ratings(spark, data_dir), shares, seed)
    with cleaning(spark, data_dir):
        return Outputs(spark, output_dir).write(
            "splits", splits_df, partition_by=["split_name"]
        )


def ratings_split_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's size and how many pairs a model fitted on the training set can score."""
    return ratings.compute_split_coverage(read_split_ratings(spark, data_dir))


def ratings_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a cross-validation fold to each training rating."""
    train_df = (
        read_split_ratings(spark, data_dir)
        .filter("split_name = 'train'")
        .drop("split_name")
    )
    return ratings.assign_rating_folds(train_df)


def unrated_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrated personal-list pairs, flagging users, movies and pairs found in the ratings."""
    candidates_df = ratings.get_unrated_pairs(
        read_input(spark, data_dir, "personal_ratings")
    )
    return ratings.with_known_flags(candidates_df, read_clean_ratings(spark, data_dir))


def ratings_merge_personal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean ratings table and upsert the personal ratings into it."""
    outputs = Outputs(spark, output_dir)
    with cleaning(spark, data_dir):
        outputs.write("ratings", read_clean_ratings(spark, data_dir).drop("n_rows"))
    personal = read_input(spark, data_dir, "personal_ratings")
    return run_personal_merge(personal, outputs.path("ratings"))


def run_personal_merge(personal: DataFrame, table_path: str) -> DataFrame:
    """Upsert personal ratings into a stored ratings table, which stays readable on failure."""
    table = Table(personal.sparkSession, table_path)
    existing_df = table.read("user_id BIGINT, movie_id BIGINT, rating DOUBLE")
    return table.write(
        ratings.merge_ratings(existing_df, ratings.clean_ratings(personal))
    )


def read_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the ratings in ``data_dir``."""
    return ratings.clean_ratings(read_input(spark, data_dir, "ratings"))


def read_split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the ratings in ``data_dir`` and assign each a ``split_name``."""
    return ratings.split_ratings(read_clean_ratings(spark, data_dir))


def cleaning(spark: SparkSession, data_dir: str) -> AbstractContextManager[None]:
    """Return a context manager that sizes tasks for writing the clean ratings of ``data_dir``."""
    return ratings.small_pair_tasks(read_input(spark, data_dir, "ratings"))


def materialize_split(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    """Filter ``read_split_ratings`` by a SQL condition and materialize the result for reuse."""
    with cleaning(spark, data_dir):
        return materialize_to_parquet(
            read_split_ratings(spark, data_dir).filter(condition)
        )
