"""Tests that sampling matches a full sort by hash and bounds the rows ranked per task."""

from collections import Counter

from pyspark.sql.functions import lit, xxhash64

from tablelearn.llm import sampling
from tests.support import collect_sorted_rows


def test_stratified_sample_ranks_bounded_subset_of_large_stratum(spark, monkeypatch):
    group_sizes = []
    original_top_per_group = sampling.top_per_group

    def record_group_sizes(candidates_df, group_by, *args):
        group_sizes.extend(
            size
            for _, size in collect_sorted_rows(candidates_df.groupBy(*group_by).count())
        )
        return original_top_per_group(candidates_df, group_by, *args)

    monkeypatch.setattr(sampling, "top_per_group", record_group_sizes)
    stratum_expr = (
        "CASE WHEN id < 30 THEN 'rare' WHEN id < 20000 THEN 'copied' ELSE 'large' END"
    )
    df = spark.range(60_000).selectExpr(
        f"{stratum_expr} AS stratum", "if(stratum = 'copied', id % 100, id) AS value"
    )
    sample_df = sampling.sample_stratified(df, "stratum", 1_200, seed=7)

    rank_by_stratum, ranked_rows = Counter(), []
    for row_hash, stratum, value in sorted(
        set(collect_sorted_rows(df.select(xxhash64(lit(7), "*"), "*")))
    ):
        rank_by_stratum[stratum] += 1
        ranked_rows.append((rank_by_stratum[stratum], row_hash, stratum, value))
    assert (
        collect_sorted_rows(sample_df.select("place", "draw", "stratum", "value"))
        == sorted(ranked_rows)[:1_200]
    )
    assert max(group_sizes) < 3_000
