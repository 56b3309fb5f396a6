"""Deterministic train/validation/test splits and cross-validation folds."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tablelearn.functions import hashing
from tablelearn.operators.ordering import number_rows
from tablelearn.sources.tables import create_report_df


def hash_split(
    df: DataFrame, keys: Sequence[str], fractions: Mapping[str, float], seed: int | str
) -> DataFrame:
    """Add a ``split_name`` column determined only by the seed and row key, without a shuffle."""
    return df.selectExpr(
        "*", f"{hashing.split_name(keys, seed, fractions)} AS split_name"
    )


def split_names_table(spark: SparkSession, fractions: Mapping[str, float]) -> DataFrame:
    """Return one row per split name, so reports can include empty splits."""
    return create_report_df(
        spark, ({"split_name": name} for name in fractions), "split_name STRING"
    )


def hash_folds(
    df: DataFrame, keys: Sequence[str], n_folds: int, seed: int | str
) -> DataFrame:
    """Add a zero-based ``fold`` column determined only by the seed and row key."""
    return df.selectExpr("*", f"{hashing.hash_bucket(keys, seed, n_folds)} AS fold")


def exact_split(
    df: DataFrame, keys: Sequence[str], train_share: float, seed: int | str
) -> DataFrame:
    """Assign a one-based ``shuffle_no`` in seeded hash order and split at exactly ``train_share``.

    Unlike ``hash_split``, this requires a sort, and adding rows moves the split boundary.
    """
    train_fraction = Fraction(train_share).limit_denominator(hashing.SPLIT_BUCKETS)
    hashed = df.selectExpr("*", f"{hashing.digest(keys, seed)} AS _digest")
    shuffled, n_rows = number_rows(hashed, ["_digest", *keys], "shuffle_no", first=1)
    return shuffled.selectExpr(
        "* EXCEPT (_digest)",
        f"if(shuffle_no <= {int(train_fraction * n_rows)}, 'train', 'test') AS split_name",
    )
