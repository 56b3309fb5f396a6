"""Ranks, row numbers and running totals that avoid shuffling a whole group to one task."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, zeroifnull

from tablelearn.functions import literals
from tablelearn.operators.lookup import join_lookup
from tablelearn.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# Ranges are hash-partitioned across tasks, so each task needs several to balance the load.
_RANGES_PER_TASK = 8


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its row count."""

    rows: DataFrame
    n_rows: int


def top_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit on both sides of the shuffle, so a task sends at most ``k`` rows per
    group regardless of group size. This optimisation only applies for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default); for a larger ``k``,
    pre-filter the groups.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(f"place <= {int(k)}")


def number_rows(
    rows: DataFrame, order_by: SortOrder, output_col: str, first: int = 0
) -> NumberedRows:
    """Add a BIGINT column of consecutive row numbers in the given sort order.

    Rows are range-partitioned and sorted in parallel. Only one count per partition is collected.
    """
    sorted_df = materialize(
        rows.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _position",
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(count("*"), F.min("_position")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    n_rows = 0
    for partition_id, size, first_position in partition_stats:
        offsets[partition_id] = first + n_rows - first_position
        n_rows += size
    row_number = expr(
        f"_position + {literals.nested(offsets, 'ARRAY<BIGINT>')}[_range]"
    )
    return NumberedRows(
        sorted_df.withColumn(output_col, row_number).drop("_range", "_position"), n_rows
    )


def get_range_count(rows: DataFrame) -> int:
    """Return the target number of ranges for ``with_range_no``."""
    return _RANGES_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def with_range_no(
    rows: DataFrame, key_expr: str, sample_df: DataFrame | None = None
) -> DataFrame:
    """Bucket rows by the numeric ``key_expr`` into an ascending ``range_no``, without a shuffle.

    Boundaries are quantiles of ``sample_df`` (all rows by default), so the ranges are roughly equal
    in size. A window over them then needs no exchange other than its own.
    """
    n_ranges = get_range_count(rows)
    levels = literals.nested(
        [step / n_ranges for step in range(1, n_ranges)], "ARRAY<DOUBLE>"
    )
    quantiles_sql = f"percentile_approx(double({key_expr}), {levels}, {4 * n_ranges})"
    quantiles = (rows if sample_df is None else sample_df).selectExpr(
        quantiles_sql
    ).first()[0] or []
    splits = sorted({-math.inf, 0.0, math.inf, *filter(math.isfinite, quantiles)})
    bucketizer = Bucketizer(
        splits=splits, inputCol="_key", outputCol="_range", handleInvalid="keep"
    )
    # Adding zero normalises -0.0 to 0.0 so that they are the same key.
    bucketed_df = bucketizer.transform(
        rows.selectExpr("*", f"double({key_expr}) + 0D AS _key")
    )
    return bucketed_df.selectExpr(
        "* EXCEPT (_key, _range)", "nvl(int(_range), -1) AS range_no"
    )


def with_running_totals(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<column>`` and the group's ``total_<column>``.

    ``order_by`` holds SQL expressions; the first must be numeric and is bucketed into ranges. Each
    range is summed independently and then offset by the totals of the preceding ranges. The rows
    are checkpointed and shuffled once.
    """
    range_keys = [*group_by, "range_no"]
    bucketed_df = with_range_no(materialize(rows), order_by[0])
    group_window = Window.partitionBy(*group_by).orderBy("range_no")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = materialize(
        bucketed_df.groupBy(*range_keys)
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            *range_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"running_{name}")
                for name in columns
            ),
            *(F.sum(name).over(full_window).alias(f"total_{name}") for name in columns),
        )
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*map(expr, order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": zeroifnull(f"running_{name}")
        + F.sum(name).over(running_window)
        for name in columns
    }
    return (
        join_lookup(bucketed_df, offsets_df, range_keys)
        .withColumns(running_totals)
        .drop("range_no")
    )
