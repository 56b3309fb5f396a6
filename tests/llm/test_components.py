"""Tests for utilities shared by several operators: connected components, row IDs and sampling."""

import random
from itertools import pairwise

import pytest

from tablelearn.llm.components import connected_components
from tablelearn.llm.rows import wrap_with_row_id, text_of, unwrap_rows
from tablelearn.llm.sampling import sample_stratified, sample_by_hash
from tests.llm.corpus import min_id_per_component
from tests.support import create_df, get_physical_plan, collect_sorted_rows


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *pairwise(range(60, 100)),
        *((199, leaf) for leaf in range(100, 200)),
        *((rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)),
    ]
    roots = enumerate(min_id_per_component(list(range(400)), edges))
    result_df = connected_components(create_df(spark, edges * 2, "a BIGINT, b BIGINT"))
    assert collect_sorted_rows(result_df) == [
        (node, root) for node, root in roots if node != root
    ]


def test_unique_integer_ids_skip_checkpoint(spark):
    assert "ExistingRDD" not in get_physical_plan(
        wrap_with_row_id(spark.range(5), "id")
    )


@pytest.mark.parametrize("ids", [["a", "b"], ["1", "01"], [None, "1"]])
def test_string_ids_get_surrogate_row_ids(spark, ids):
    df = create_df(spark, [(key,) for key in ids], "name STRING")
    wrapped_df = wrap_with_row_id(df, "name")
    assert (
        len(collect_sorted_rows(wrapped_df.select("row_id").dropna().distinct())) == 2
    )
    assert collect_sorted_rows(unwrap_rows(wrapped_df)) == collect_sorted_rows(df)


def test_sanitise_text_replaces_invalid_utf8(spark):
    # Deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert collect_sorted_rows(malformed_df.select(text_of("text"))) == [("a�b",)]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(30_000).selectExpr(
        "id % 1000 value", "if(value < 5, 'rare', 'usual') kind"
    )
    first, second = (
        collect_sorted_rows(sample_stratified(df.repartition(n), "kind", 20, 1))
        for n in (1, 5)
    )
    assert first == second
    assert len({value for value, *_ in first}) == 20
    assert sum(kind == "rare" for _, kind, *_ in first) == 5
    hashes = collect_sorted_rows(df.selectExpr("xxhash64(1, value, kind)").distinct())
    assert collect_sorted_rows(sample_by_hash(df, 20, 1).select("draw")) == hashes[:20]
