"""Bounded training samples, deterministic for given rows and seed regardless of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, xxhash64

from tablelearn.operators.lookup import join_lookup
from tablelearn.operators.ordering import top_per_group
from tablelearn.sources.scratch import materialize_to_parquet


def sample_by_hash(rows: DataFrame, n_rows: int, seed: int) -> DataFrame:
    """Sample up to ``n_rows`` distinct rows with the lowest seeded hashes, added as ``draw``.

    Rows whose expected rank is far beyond the sample size are filtered out before the shuffle.
    """
    hashed_df = _with_sample_hash(rows, seed)
    estimated_distinct = rows.count()
    while True:
        candidates_df = hashed_df.filter(
            _is_sample_candidate(n_rows, lit(estimated_distinct))
        )
        sample_df = materialize_to_parquet(
            candidates_df.distinct().orderBy("draw").limit(n_rows)
        )
        if estimated_distinct <= n_rows or sample_df.count() == n_rows:
            return sample_df
        # Most rows are duplicates, so the distinct count was overestimated. Lower it and retry.
        estimated_distinct //= 16


def sample_stratified(
    rows: DataFrame, stratum_column: str, n_rows: int, seed: int
) -> DataFrame:
    """Sample like ``sample_by_hash``, but round-robin across the values of a non-null column.

    ``place`` is a row's 1-based rank within its stratum. Selection uses only the hashes, and only
    about ``2 * n_rows`` per stratum are ranked, regardless of its size.
    """
    hashed_df = _with_sample_hash(rows, seed)
    keys_df = materialize_to_parquet(
        hashed_df.select(stratum_column, "draw").distinct()
    )
    with_counts_df = join_lookup(
        keys_df,
        keys_df.groupBy(stratum_column).agg(count("*").alias("n_draws")),
        stratum_column,
    )
    candidates_df = with_counts_df.filter(_is_sample_candidate(n_rows, col("n_draws")))
    ranked_df = top_per_group(candidates_df, [stratum_column], ["draw"], n_rows)
    selected_df = materialize_to_parquet(
        ranked_df.orderBy("place", "draw").limit(n_rows).select("draw", "place")
    )
    return materialize_to_parquet(
        join_lookup(hashed_df, selected_df, "draw")
        .select(*hashed_df.columns, "place")
        .distinct()
    )


def _is_sample_candidate(n_rows: int, population_size: Column) -> Column:
    """Return whether a hash's expected rank is within the sample size plus a safety margin.

    The probability that the margin is too small is below 1e-13.
    """
    return (col("draw") / 2.0**64 + 0.5) * population_size <= 2 * n_rows + 32


def _with_sample_hash(rows: DataFrame, seed: int) -> DataFrame:
    return rows.withColumn("draw", xxhash64(lit(seed), *rows.columns))
