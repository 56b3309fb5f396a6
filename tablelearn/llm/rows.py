"""Helpers to pass input rows through an operator regardless of their ids and column names."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tablelearn.sources.scratch import materialize

# Limit the text a task processes at once, since intermediate arrays are several times its size.
_SLICE_BYTES = 2 << 20


def wrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add working columns without name clashes."""
    working_columns = (column.alias(name) for name, column in columns.items())
    return rows.select(struct("*").alias("row"), *working_columns)


def wrap_with_row_id(rows: DataFrame, id_column: str, **columns: Column) -> DataFrame:
    """Apply ``wrap_rows``, adding the input id as ``id`` and a unique BIGINT ``row_id``.

    Ids that are unique integers are reused. Otherwise surrogate ids are generated and the rows are
    checkpointed, because those ids are not stable across re-evaluations of the input.
    """
    wrapped_df = wrap_rows(rows, id=col(id_column), **columns)
    keyed_df = wrapped_df.withColumn("row_id", col("id").try_cast("bigint"))
    if (
        keyed_df.groupBy("row_id")
        .count()
        .filter("row_id IS NULL OR count > 1")
        .isEmpty()
    ):
        return keyed_df
    return materialize(wrapped_df.withColumn("row_id", monotonically_increasing_id()))


def unwrap_rows(rows: DataFrame, *output_names: str) -> DataFrame:
    """Flatten ``row`` and append the output columns, dropping input columns of the same name."""
    input_names = rows.schema["row"].dataType.names
    replaced_names = {name.lower() for name in output_names}
    names = [*input_names, *output_names]
    flat_df = rows.select("row.*", *output_names).toDF(
        *(f"c{i}" for i in range(len(names)))
    )
    selected_indices = (
        i
        for i, name in enumerate(names)
        if i >= len(input_names) or name.lower() not in replaced_names
    )
    return flat_df.select([col(f"c{i}").alias(names[i]) for i in selected_indices])


def text_of(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def group_key(*columns: Column) -> Column:
    """Return a null-safe 64-bit hash key for the given columns."""
    return xxhash64(lit(len(columns)), *(struct(c.isNull(), c) for c in columns))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each a few megabytes unless one text is larger.

    Unused Arrow memory is released to the operating system after each slice is processed.
    """
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    slice_starts = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES, prepend=-1))
    for start, end in zip(slice_starts, [*slice_starts[1:], len(texts)]):
        yield texts[start:end]
        pa.default_memory_pool().release_unused()
