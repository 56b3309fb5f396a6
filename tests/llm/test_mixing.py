"""Tests for mixture budgets and sampling against worked examples and iterative redistribution."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, length

from tablelearn.llm import queries
from tablelearn.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    apply_mixture,
    mix_sources,
    plan_mixture,
)
from tablelearn.llm.tokens import token_count
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import create_df, get_physical_plan, collect_sorted_rows

SIZED_DOCUMENT_SCHEMA = (
    "doc_id BIGINT, domain STRING, lang STRING, source STRING, n BIGINT"
)


def allocate_budget(budget, capacities, levels, depth=0):
    """Allocate a budget recursively, redistributing any excess over a child's capacity to its siblings."""
    if depth == len(levels):
        return dict.fromkeys(capacities, budget)
    children = defaultdict(dict)
    for path, capacity in capacities.items():
        children[path[depth]][path] = capacity
    weights = {
        name: levels[depth].weights.get(name, levels[depth].default)
        for name in children
    }
    allocated = dict.fromkeys(children, 0.0)
    for _ in children:
        unsaturated = [
            name for name in children if allocated[name] < sum(children[name].values())
        ]
        rate = (budget - sum(allocated.values())) / (
            sum(weights[name] for name in unsaturated) or 1
        )
        for name in unsaturated:
            allocated[name] = min(
                sum(children[name].values()), allocated[name] + rate * weights[name]
            )
    shares = (
        allocate_budget(allocated[name], subtree, levels, depth + 1)
        for name, subtree in children.items()
    )
    return {
        path: share
        for subtree_shares in shares
        for path, share in subtree_shares.items()
    }


def test_shortfall_is_redistributed_within_parent_first(spark):
    doc_counts = {
        ("a", "short"): 5,
        ("a", "sibling"): 100,
        ("b", "cousin"): 100,
        ("b", "unwanted"): 9,
    }
    paths = [
        path for path, n_documents in doc_counts.items() for _ in range(n_documents)
    ]
    docs_df = create_df(
        spark,
        [(i, d, "en", s, 10) for i, (d, s) in enumerate(paths)],
        SIZED_DOCUMENT_SCHEMA,
    )
    config = MixtureConfig(
        [MixtureLevel("domain"), MixtureLevel("source", {"unwanted": 0})], budget=1_000
    )
    mixed_df = mix_sources(docs_df, config, col("n"))
    assert collect_sorted_rows(mixed_df.groupBy("source", "epoch").agg(F.sum("n"))) == [
        ("cousin", 0, 500),
        ("short", 0, 50),
        ("short", 1, 50),
        ("sibling", 0, 400),
    ]
    assert "hashpartitioning" not in get_physical_plan(mixed_df)


def test_random_tree_matches_reference_allocation_and_samples_in_hash_order(spark):
    rng = random.Random(0)

    def sample_skewed(names):
        return rng.choices(names, [4**-rank for rank in range(len(names))])[0]

    rows = [
        (
            i,
            sample_skewed("abc"),
            sample_skewed(["en", "de", None]),
            sample_skewed("wxyz"),
            rng.randint(1, 40),
        )
        for i in range(4_000)
    ]
    levels = [
        MixtureLevel("domain", {"a": 2, "b": 1.5}),
        MixtureLevel("lang", {"en": 1}, 0.5),
        MixtureLevel("source"),
    ]
    config = MixtureConfig(levels, budget=90_000, max_epochs=3)
    docs_df = create_df(spark, rows, SIZED_DOCUMENT_SCHEMA)
    plan_df = plan_mixture(docs_df, config, col("n"))
    counts = Counter(
        doc_id
        for doc_id, *_ in collect_sorted_rows(
            apply_mixture(docs_df.repartition(5), config, plan_df)
        )
    )
    docs_by_leaf = defaultdict(list)
    hashes_col = array(*(expr(f"xxhash64(42, {epoch}L, doc_id)") for epoch in range(4)))
    for doc_id, *path, size, hashes in collect_sorted_rows(
        docs_df.select("*", hashes_col)
    ):
        docs_by_leaf[tuple(path)].append((doc_id, size, hashes))
    capacities = {
        path: 3 * sum(size for _, size, _ in leaf_docs)
        for path, leaf_docs in docs_by_leaf.items()
    }
    expected_budgets = allocate_budget(90_000, capacities, levels)
    for leaf in plan_df.collect():
        assert leaf.budget == pytest.approx(
            expected_budgets[tuple(leaf.path)], abs=0.501
        )
        cumulative_tokens = leaf.full_epochs * leaf.tokens
        for doc_id, size, _ in sorted(
            docs_by_leaf[tuple(leaf.path)], key=lambda doc: doc[2][leaf.full_epochs]
        ):
            assert counts[doc_id] == leaf.full_epochs + (
                cumulative_tokens + size / 2 <= leaf.budget
            )
            cumulative_tokens += size
    assert set(counts.values()) == {1, 2, 3} and len(counts) < len(rows)


def test_budget_above_capacity_selects_all_edge_case_rows_in_every_epoch(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    config = MixtureConfig(
        [MixtureLevel("lang"), MixtureLevel("source")], budget=10**15
    )
    mixed_df = mix_sources(
        corpus.with_conflicting_columns(docs_df, "EPOCH", "path"), config, token_count()
    )
    actual = collect_sorted_rows(mixed_df.select(*docs_df.columns, "epoch"))
    assert Counter(actual) == Counter(
        (*row, epoch) for row in EDGE_CASE_ROWS for epoch in (0, 1)
    )
    assert corpus.preserves_conflicting_columns(mixed_df)


def test_query_matches_domain_weights(spark, medium_dir):
    mixed_df = queries.source_mixture(spark, medium_dir)
    totals = dict(
        collect_sorted_rows(mixed_df.groupBy("domain").agg(F.sum("n_tokens")))
    )
    shares = {domain: total / sum(totals.values()) for domain, total in totals.items()}
    assert shares == pytest.approx(queries.MIXTURE.levels[0].weights, abs=0.01)


def test_handles_empty_input(spark):
    assert mix_sources(
        create_documents_df(spark, []), queries.MIXTURE, length("text")
    ).isEmpty()


@pytest.mark.parametrize("weight", [-1, float("nan"), float("inf")])
def test_rejects_invalid_weights(weight):
    with pytest.raises(ValueError, match="weights"):
        MixtureLevel("source", {"a": weight})
