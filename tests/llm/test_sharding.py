"""Tests that shards are balanced, contiguous and deterministic, and preserve the source distribution."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tablelearn.llm import queries
from tablelearn.llm.sharding import interleave_into_shards, write_shards
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import get_physical_plan, collect_sorted_rows


def assert_balanced_and_contiguous(sharded_df, n_shards):
    assignments = collect_sorted_rows(sharded_df.select("shard", "slot"))
    sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(n_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert assignments == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_shards_and_slices_preserve_source_distribution_regardless_of_partitioning(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = spark.range(3_001).selectExpr(
        "id AS doc_id", "string(int(log2(id))) AS source"
    )
    sharded_df = interleave_into_shards(docs_df, 7)
    assert_balanced_and_contiguous(sharded_df, 7)
    rows = collect_sorted_rows(sharded_df.select("shard", "slot", "source", "doc_id"))
    totals = Counter(row[2] for row in rows)
    for subset in [
        rows[1_000:1_100],
        *([r for r in rows if r[0] == shard_id] for shard_id in range(7)),
    ]:
        counts = Counter(row[2] for row in subset)
        assert all(
            abs(counts[source] - n * len(subset) / len(rows)) < 3
            for source, n in totals.items()
        )
    assert collect_sorted_rows(
        interleave_into_shards(docs_df.repartition(5), 7)
    ) == collect_sorted_rows(sharded_df)
    assert collect_sorted_rows(
        interleave_into_shards(docs_df, 7, seed=1)
    ) != collect_sorted_rows(sharded_df)


def test_preserves_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    sharded_df = interleave_into_shards(
        corpus.with_conflicting_columns(docs_df, "Shard", "position"), 4
    )
    assert_balanced_and_contiguous(sharded_df, 4)
    assert "Shard" not in sharded_df.columns and corpus.preserves_conflicting_columns(
        sharded_df
    )
    assert collect_sorted_rows(
        write_shards(sharded_df, str(tmp_path)).select(docs_df.columns)
    ) == collect_sorted_rows(docs_df)


def test_shard_files_are_written_in_slot_order(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = spark.range(600).selectExpr("id AS doc_id", "'src0' AS source")
    write_shards(interleave_into_shards(docs_df, 2), str(tmp_path))
    files = sorted(tmp_path.glob("*/shard=1/*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) > 1 and slots == list(range(300))


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, n_rows):
    sharded_df = interleave_into_shards(
        create_documents_df(spark, EDGE_CASE_ROWS[:n_rows]), 8
    )
    assert_balanced_and_contiguous(sharded_df, 8)
    assert sharded_df.count() == n_rows


def test_query_shards_every_document_without_python_udfs(spark, small_dir):
    result_df = queries.interleaved_shards(spark, small_dir)
    assert_balanced_and_contiguous(result_df, 8)
    texts = collect_sorted_rows(
        queries.read_documents(spark, small_dir).select("doc_id", "text")
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(result_df.select("doc_id", "size", "text_crc32"))
        == expected
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
