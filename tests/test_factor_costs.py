"""Test the shuffle size and memory usage of blockwise ALS fitting. All ratings are synthetic."""

import math
from functools import partial

import pyarrow as pa
import pytest

from tablelearn.operators.als import block_tasks, by_blocks
from tablelearn.operators.als.fitting import fit_factors
from tablelearn.operators.als.settings import Trial
from tablelearn.operators.ratings import split_ratings
from tablelearn.plans import factors, recommender
from tablelearn.plans.rating_files import PARSERS
from tablelearn.sources.inputs import input_path
from tests.support import write_data_folder

N_MOVIES = 30


def create_dense_ratings(spark, n_users):
    return spark.range(n_users * N_MOVIES).selectExpr(
        f"id div {N_MOVIES} AS user_id",
        f"id % {N_MOVIES} AS movie_id",
        "double(1 + pmod(hash(id), 5)) AS rating",
    )


def recommend(spark, base_dir, search_fn):
    rating_rows = create_dense_ratings(spark, 600).collect()
    tables = {
        "rating_lines": [
            (i, "::".join(map(str, row))) for i, row in enumerate(rating_rows)
        ],
        "personal_lines": [(movie, f"0::{movie}::0") for movie in range(N_MOVIES)],
    }
    data_dir = write_data_folder(base_dir, tables)
    paths = (input_path(data_dir, name) for name in PARSERS)
    return recommender.run_recommender(
        spark, *paths, None, partial(search_fn, iterations=[1])
    )


def allowed_bytes(spark, ranks):
    """Return the shuffle budget in bytes.

    Allows one copy of all trials' partial sums for each split that the largest trial needs
    to keep all cores busy.
    """
    n_splits = max(
        2, math.ceil(spark.sparkContext.defaultParallelism * max(ranks) / sum(ranks))
    )
    return 1.05 * n_splits * N_MOVIES * sum(8 * Trial(rank).n_sums for rank in ranks)


@pytest.fixture
def shuffled(monkeypatch):
    """Record shuffle bytes per iteration, using blocks small enough that every task gets some."""
    original_map_blocks = by_blocks.map_blocks
    bytes_per_iteration = []

    def map_and_measure(blocks_df, func, schema):
        mapped_df = original_map_blocks(blocks_df, func, schema)
        if schema == block_tasks.MOVIE_PARTIALS_SCHEMA:
            bytes_per_iteration.append(
                mapped_df.selectExpr("sum(length(evidence))").first()[0]
            )
        return mapped_df

    monkeypatch.setattr(by_blocks, "_RATINGS_PER_BLOCK", 1_000)
    monkeypatch.setattr(by_blocks, "map_blocks", map_and_measure)
    return bytes_per_iteration


def test_task_loads_one_small_block_at_a_time(spark, monkeypatch):
    original_map_blocks = by_blocks.map_blocks
    batch_sizes = []

    def measure_batch_sizes(batches):
        yield pa.record_batch({"n_bytes": [batch.nbytes for batch in batches]})

    def measure_and_map(blocks_df, func, schema):
        if schema == block_tasks.MOVIE_PARTIALS_SCHEMA:
            sizes_df = blocks_df.mapInArrow(measure_batch_sizes, "n_bytes BIGINT")
            batch_sizes.extend(row.n_bytes for row in sizes_df.collect())
        return original_map_blocks(blocks_df, func, schema)

    monkeypatch.setattr(by_blocks, "map_blocks", measure_and_map)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    batch_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    model = fit_factors(create_dense_ratings(spark, 50_000), 2, 1)
    assert model.users.selectExpr("sum(n_ratings)").first()[0] == 50_000 * N_MOVIES
    assert max(batch_sizes) < 8 << 20
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == batch_limit
