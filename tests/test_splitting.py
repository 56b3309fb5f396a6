"""Tests for dataset splits with custom weights and seeds."""

import hashlib

import pytest

from tablelearn.operators import splitting
from tablelearn.plans import ratings
from tablelearn.sources.tables import Table
from tests.support import collect_sorted_rows


def test_split_uses_custom_weights_and_seed_and_partitions_output(
    spark, odd_dir, tmp_path
):
    weights = {"it's $mall": 1, "none": 0, "large": 3}
    rows = collect_sorted_rows(
        ratings.ratings_split(spark, odd_dir, str(tmp_path), weights, seed=7)
    )
    for user_id, movie_id, _, split_name in rows:
        bucket = (
            int(hashlib.md5(f"7|{user_id}|{movie_id}".encode()).hexdigest()[:8], 16)
            % 10_000
        )
        assert split_name == ("it's $mall" if bucket < 2_500 else "large")
    large_df = spark.read.parquet(
        f"{Table(spark, f'{tmp_path}/splits').location()}/split_name=large"
    )
    assert collect_sorted_rows(large_df) == [
        row[:3] for row in rows if row[3] == "large"
    ]


@pytest.mark.parametrize("shares", [{"a": 0}, {"a": 2, "b": -1}])
def test_hash_split_rejects_invalid_weights(spark, shares):
    with pytest.raises(ValueError, match="shares"):
        splitting.hash_split(spark.range(1), ["id"], shares, seed=0)


def test_exact_split_is_robust_to_floating_point_rounding(spark):
    split_df = splitting.exact_split(spark.range(100), ["id"], train_share=0.29, seed=1)
    assert collect_sorted_rows(split_df.groupBy("split_name").count()) == [
        ("test", 71),
        ("train", 29),
    ]
