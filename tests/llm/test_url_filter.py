"""Test URL verdicts against brute-force rule matching, and digest array collision handling."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tablelearn.llm import digest_array, queries, queries_sql
from tablelearn.llm.url_filter import RULES_SCHEMA, apply_url_rules
from tablelearn.sources.tables import create_report_df
from tests.llm import corpus
from tests.llm.corpus import query_duckdb
from tests.support import (
    assert_same_table,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

PAGE_SCHEMA = "page_id BIGINT, url STRING"

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?x=/en/",
    "http://example.com/en",
    "http://example.com/EN/",
    "HTTP://WWW.Example.COM/en/É#top",
    "http://a.www.example.com/en/1?to=http://example.net/es/",
    "http://notexample.com/en/",
    "http://example.com:80/en/",
    "http://Éxample.net/fr/\nnext",
    "http://net/es/",
    "http://.net/es/",
    "http://example.net./es/",
    "http://" + "a." * 50_000 + "example.com/en/" + "b" * 100_000,
]


def test_query_matches_sql_without_shuffling_pages(spark, medium_dir):
    result_df = queries.url_verdicts(spark, medium_dir)
    pages_df = queries.read_corpus_table(spark, medium_dir, "pages")
    assert_same_table(result_df, query_duckdb(queries_sql.URL_VERDICTS, pages=pages_df))
    assert "Exchange" not in get_physical_plan(
        result_df
    ) and "html" not in get_physical_plan(result_df)


@pytest.mark.parametrize("max_index_bytes", [1 << 30, 0], ids=["mapped", "joined"])
def test_handles_edge_case_urls_and_conflicting_columns(spark, max_index_bytes):
    pages_df = create_df(
        spark,
        [*enumerate(EDGE_CASE_URLS), *enumerate(EDGE_CASE_URLS), (None, None)],
        PAGE_SCHEMA,
    )
    rules_df = create_report_df(spark, queries.URL_RULES, RULES_SCHEMA)
    conflicting_df = corpus.with_conflicting_columns(pages_df, "Host", "match")
    result_df = apply_url_rules(
        conflicting_df, rules_df, max_index_bytes=max_index_bytes
    )
    expected = query_duckdb(queries_sql.URL_VERDICTS, pages=pages_df)
    assert_same_table(result_df.select(expected.column_names), expected)
    assert corpus.preserves_conflicting_columns(result_df)


@pytest.mark.parametrize(
    "max_index_bytes", [1 << 30, 0], ids=["in many shards", "joined"]
)
def test_random_rules_with_ties_match_brute_force(spark, monkeypatch, max_index_bytes):
    monkeypatch.setattr(digest_array, "SHARD_BYTES", 1_000)
    rng = random.Random(0)

    def generate_host_and_path(max_parts):
        host = ".".join(rng.choices("abcd", k=rng.randint(1, max_parts)))
        return host, "/" + "".join(rng.choices("xé/", k=rng.randint(0, max_parts)))

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    url_parts = [generate_host_and_path(4) for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected.append((page_id, *max(matching_rules, default=(None, "block"))[-2:]))
    pages_df = create_df(
        spark,
        enumerate(f"http://{host}{path}" for host, path in url_parts),
        PAGE_SCHEMA,
    )
    result_df = apply_url_rules(
        pages_df, create_df(spark, rules, RULES_SCHEMA), "block", "url", max_index_bytes
    )
    assert (
        collect_sorted_rows(result_df.select("page_id", "rule", "verdict")) == expected
    )


def test_shard_lookup_resolves_digest_collisions():
    entries = {
        "key": list("abc"),
        "value": list("123"),
        "digest": [7, 7, -9],
        "shard": [0] * 3,
    }
    shard = digest_array.Shard(
        digest_array.pack_shard(pa.table(entries))["content"][0].as_py()
    )
    matches = shard.find(
        [b"b", b"z", b"a", b"c", b"c"], np.array([7, 7, 7, -9, 8]), np.arange(5)
    )
    assert matches == {0: "2", 2: "1", 3: "3"}


def test_handles_empty_rules_and_pages(spark):
    rules_df = create_df(spark, [], RULES_SCHEMA)
    pages_df = create_df(spark, [(1, "http://a/b")], PAGE_SCHEMA)
    assert collect_sorted_rows(apply_url_rules(pages_df, rules_df).drop("url")) == [
        (1, "a", "/b", None, "allow")
    ]
    assert apply_url_rules(create_df(spark, [], PAGE_SCHEMA), rules_df).isEmpty()


@pytest.mark.parametrize(
    "rule", [(None, "/", "block"), ("a", "b", "block"), ("a", "/", "deny")]
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(ValueError, match="not a valid rule"):
        apply_url_rules(
            create_df(spark, [], PAGE_SCHEMA), create_df(spark, [rule], RULES_SCHEMA)
        )
