"""Upsert micro-batches into a large table without a full rewrite on every batch."""

from collections import deque
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tablelearn.sources.tables import BatchTable, Schema, Table

# Number of superseded segments written by a run that are retained for in-flight readers.
_KEPT_FOR_READERS = 32


class UpsertTable:
    """A table with one row per key, stored as segments with LSM-style compaction.

    ``merge`` reduces rows to one per key and must be associative and commutative. Segments are
    compacted like carries in a binary counter: the fourth batch compacts the first three, the
    sixth compacts only the fifth, and so on. After n batches, a row has been rewritten at most
    log2(n) times, and a read merges at most about that many segments.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self._pieces = BatchTable(spark, path)
        self._schema = schema
        self._merge = merge
        self._own: dict[int, Table] = {}
        self._absorbed: deque[Table] = deque()

    def upsert(self, batch_no: int, updates_df: DataFrame) -> None:
        """Upsert a batch idempotently. Batch numbers must be consecutive, starting from 0."""
        if self._pieces.batch(batch_no).exists():
            return
        to_compact = set(_active_segments(batch_no - 1)) - set(
            _active_segments(batch_no)
        )
        dfs = [
            updates_df,
            *(self._pieces.batch(segment).read(self._schema) for segment in to_compact),
        ]
        merged_df = self._merge(reduce(DataFrame.unionByName, dfs))
        self._own[batch_no] = self._pieces.append(batch_no, merged_df)
        self._absorbed += (
            self._own.pop(segment) for segment in to_compact if segment in self._own
        )
        while len(self._absorbed) > _KEPT_FOR_READERS:
            self._absorbed.popleft().prune(keep=0)

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        segments = _active_segments(self._pieces.last_batch_no())
        dfs = [self._pieces.batch(segment).read(self._schema) for segment in segments]
        if len(dfs) > 1:
            return self._merge(reduce(DataFrame.unionByName, dfs))
        return dfs[0] if dfs else self._pieces.read(self._schema)


def _active_segments(batch_no: int) -> Iterator[int]:
    """Yield the batch numbers of the segments that make up the table after ``batch_no``."""
    n_batches = batch_no + 1
    while n_batches:
        yield n_batches - 1
        n_batches &= n_batches - 1
