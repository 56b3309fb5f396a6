"""Pack rows into blocks of NumPy arrays for iterative fits that scan the same data many times.

A block is one row of a regular DataFrame, with a whole array in each BINARY column, stored as an
Arrow tensor. Spark partitions, caches and shuffles these rows like any others, and tasks read the
arrays zero-copy instead of converting them value by value on every pass.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, SparkSession

from tablelearn.sources.scratch import materialize

Block = dict[str, Any]
Columns = Mapping[str, Any]

# A task emits one set of partial sums regardless of its block count, so use a few large tasks per
# pass, capped in size to keep retries cheap.
_TASKS_PER_CORE = 2
_MAX_BLOCKS_PER_TASK = 32

# A task sorts the rows of all its blocks before emitting the first, and large sorts spill to disk.
_MAX_BLOCKS_PER_SORT = 4

# Partial sums up to this total size are collected; larger ones are shuffled and aggregated first.
COLLECTED_BYTES = 32 << 20

_ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2 << 20


class Blocks(NamedTuple):
    """A cached DataFrame of blocks and the number of tasks per pass over it."""

    frame: DataFrame
    n_tasks: int


def compute_block_count(n_rows: int, rows_per_block: int, multiple_of: int) -> int:
    """Return the number of blocks needed, rounded up to a multiple so they distribute evenly."""
    return multiple_of * max(1, math.ceil(n_rows / (rows_per_block * multiple_of)))


def group_into_blocks(rows: DataFrame, key: str, n_blocks: int) -> GroupedData:
    """Group rows by ``block_no``, a hash of the key, spreading blocks evenly, a few per task."""
    spark = rows.sparkSession
    n_sort_tasks = compute_block_count(
        n_blocks, _MAX_BLOCKS_PER_SORT, _tasks_per_pass(spark)
    )
    max_tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_sort_tasks)
    bucketed_df = rows.selectExpr("*", f"pmod(hash({key}), {n_blocks}) AS block_no")
    return bucketed_df.repartitionById(min(n_blocks, max_tasks), "block_no").groupBy(
        "block_no"
    )


@contextmanager
def cached_blocks(
    rows: DataFrame,
    key: str,
    n_blocks: int,
    pack: Callable[[pa.Table], Block],
    schema: str,
) -> Iterator[Blocks]:
    """Hash-partition rows by key, pack each group into a block and yield the cached blocks.

    The blocks are checkpointed before caching, so a lost executor only requires re-reading them.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        return pa.table(_encode_block(pack(group)))

    packed_df = materialize(
        group_into_blocks(rows, key, n_blocks).applyInArrow(pack_group, schema)
    )
    min_tasks = math.ceil(n_blocks / _MAX_BLOCKS_PER_TASK)
    n_tasks = min(n_blocks, max(min_tasks, _tasks_per_pass(rows.sparkSession)))
    cached_df = packed_df.coalesce(n_tasks).persist()
    try:
        yield Blocks(cached_df, n_tasks)
    finally:
        cached_df.unpersist()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batch size so that Python receives full blocks one at a time.

    Spark would otherwise put many blocks in one Arrow batch, increasing task memory usage.
    """
    previous_limit = spark.conf.get(_ARROW_BATCH_CONF_KEY)
    spark.conf.set(_ARROW_BATCH_CONF_KEY, _ARROW_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_CONF_KEY, previous_limit)


def map_blocks(
    blocks: DataFrame, work: Callable[[Iterator[Block]], Iterable[Block]], schema: str
) -> DataFrame:
    """Apply ``work`` to the blocks of each non-empty partition and return the resulting blocks."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_blocks = _decode_blocks(batches)
        if first := next(input_blocks, None):
            yield from map(_encode_block, work(chain([first], input_blocks)))

    return blocks.mapInArrow(map_partition, schema)


def unpack_blocks(
    blocks: DataFrame, unpack: Callable[[Block], Iterable[Columns]], schema: str
) -> DataFrame:
    """Convert blocks back to regular rows, using the columns ``unpack`` yields for each block."""

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _decode_blocks(batches):
            yield from map(pa.record_batch, unpack(block))

    return blocks.mapInArrow(unpack_partition, schema)


def collect_blocks(blocks: DataFrame) -> list[Block]:
    """Collect blocks to the driver. Use only for model-sized results, not the full dataset."""
    return list(_decode_blocks(blocks.toArrow().to_batches()))


def sum_blocks(
    blocks: Blocks, summarise: Callable[[Block], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``summarise`` returns for each block."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(summarise, _decode_blocks(batches)), np.zeros(size))
        yield pa.record_batch({"sums": to_vectors(total[None, :])})

    partial_sums_df = blocks.frame.mapInArrow(sum_partition, "sums ARRAY<DOUBLE>")
    if blocks.n_tasks * size * 8 <= COLLECTED_BYTES:
        return to_matrix(partial_sums_df.toArrow()["sums"], size).sum(axis=0)
    totals_df = partial_sums_df.selectExpr("posexplode(sums)").groupBy("pos").sum("col")
    return totals_df.toArrow().sort_by("pos")["sum(col)"].to_numpy()


@contextmanager
def broadcast_value(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast a value for the duration of the context. The caller must check its size."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length vectors to a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column of ARRAY<DOUBLE>."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(float).ravel())


def _tasks_per_pass(spark: SparkSession) -> int:
    return _TASKS_PER_CORE * spark.sparkContext.defaultParallelism


def _encode_block(block: Block) -> pa.RecordBatch:
    return pa.record_batch({name: _encode_cell(cell) for name, cell in block.items()})


def _encode_cell(cell: Any) -> pa.Array:
    if not isinstance(cell, np.ndarray):
        return pa.array([cell])
    tensor = pa.Tensor.from_numpy(np.ascontiguousarray(cell))
    buffer = pa.allocate_buffer(pa.ipc.get_tensor_size(tensor))
    pa.ipc.write_tensor(tensor, pa.FixedSizeBufferWriter(buffer))
    offsets = pa.py_buffer(np.array([0, buffer.size], np.int32))
    return pa.Array.from_buffers(pa.binary(), 1, [None, offsets, buffer])


def _decode_cell(cell: pa.Scalar) -> Any:
    if isinstance(cell, pa.BinaryScalar):
        return pa.ipc.read_tensor(pa.BufferReader(cell.as_buffer())).to_numpy()
    return cell.as_py()


def _decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for cells in zip(*batch.columns):
            yield dict(zip(batch.column_names, map(_decode_cell, cells)))
