"""Seeded sharding that preserves the corpus's source proportions in every shard. Spark SQL only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tablelearn.llm.rows import group_key, wrap_with_row_id, unwrap_rows
from tablelearn.operators.lookup import join_lookup
from tablelearn.operators.ordering import number_rows
from tablelearn.sources.scratch import materialize_to_parquet
from tablelearn.sources.tables import Table


def interleave_into_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 42,
    source_column: str = "source",
    id_column: str = "doc_id",
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    The rows of each source are shuffled, and row ``r`` of ``n`` gets the fractional rank
    ``(r + phase) / n``. Sorting by that rank spreads every source evenly over a global order, which
    is split into shards whose row counts differ by at most one. Every shard, and every contiguous
    range within one, therefore preserves the source proportions. The seeded per-source phase
    prevents small sources from clustering in the middle.

    Only keys are sorted, using range partitioning that splits large sources across tasks; the other
    columns are shuffled once. Null sources form one group, and texts of any length pass through
    unchanged. Rows with null or duplicate ids each get their own slot, in unspecified relative
    order. With fewer rows than shards, some shards stay empty, and empty input gives empty output.
    Existing ``shard`` and ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError(f"the number of shards must be positive, got {n_shards}")
    wrapped_df = wrap_with_row_id(docs, id_column, source=group_key(col(source_column)))
    keys_df = wrapped_df.selectExpr(
        "row_id", "source", f"xxhash64({seed}L, id) AS draw"
    )
    shuffled_df, n_rows = number_rows(keys_df, ["source", "draw", "row_id"], "number")
    source_stats_df = materialize_to_parquet(
        shuffled_df.groupBy("source").agg(
            F.min("number").alias("first"), count("*").alias("size")
        )
    )
    phase_expr = f"pmod(xxhash64({seed}L, source), {1 << 32}) / {1 << 32}"
    ranked_df = join_lookup(shuffled_df, source_stats_df, "source").selectExpr(
        "row_id", "source", f"(number - first + {phase_expr}) / size AS fraction"
    )
    assignments_df = number_rows(
        ranked_df, ["fraction", "source"], "position"
    ).rows.selectExpr(
        "row_id",
        f"int(position * {n_shards} div {max(n_rows, 1)}) AS shard",
        f"position - (shard * {n_rows}L + {n_shards - 1}) div {n_shards} AS slot",
    )
    return unwrap_rows(wrapped_df.join(assignments_df, "row_id"), "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write rows partitioned by shard, so that reading a shard's files by name gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return Table(sharded_df.sparkSession, path).write(sorted_df, partition_by=["shard"])
