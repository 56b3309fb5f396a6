"""Packing tokenised documents into training sequences by best-fit decreasing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tablelearn.llm.rows import text_of, iter_text_slices, unwrap_rows, wrap_rows
from tablelearn.llm.tokens import WordCachingEncoder, read_tokenizer
from tablelearn.operators.ordering import number_rows
from tablelearn.sources.scratch import materialize_to_parquet

SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = "piece INT, start BIGINT, length BIGINT, token_ids BINARY"
_PLACEMENT_SCHEMA = "key BIGINT, sequence_id BIGINT, offset BIGINT"


def tokenise_and_split(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise documents, append ``eos_token_id``, and split those longer than ``capacity``.

    Each row has the document id, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, ``token_ids`` (little-endian uint32) and a unique ``piece_key``. Every piece after a
    document's first has exactly ``capacity`` tokens, regardless of text length. A null or empty
    text yields one piece containing only the EOS token. Duplicate rows and null ids are processed
    normally, and other columns are ignored. Empty input yields empty output. The result is
    materialised so that losing an executor does not trigger retokenisation.
    """
    _check_capacity(capacity)
    tokenizer_definition = read_tokenizer(tokenizer_file)

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = WordCachingEncoder(tokenizer_definition)
        for batch in batches:
            row_offset = 0
            for texts in iter_text_slices(batch["text"]):
                doc_indices, columns = _pieces(
                    *encoder.encode(texts), capacity, eos_token_id
                )
                yield pa.record_batch(
                    {"id": batch["id"].take(row_offset + doc_indices), **columns}
                )
                row_offset += len(texts)

    texts = docs.select(col(id_column).alias("id"), text_of(text_column).alias("text"))
    pieces = texts.mapInArrow(
        tokenise_partition, f"id {dict(texts.dtypes)['id']}, {_PIECE_SCHEMA}"
    )
    keyed_df = pieces.withColumn("piece_key", monotonically_increasing_id())
    return materialize_to_parquet(keyed_df).withColumnRenamed("id", id_column)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pool_size: int = 100_000,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``tokenise_and_split`` output and drop ``piece_key``.

    Pieces are assigned, longest first, to the best-fitting sequence across the whole corpus. Up to
    ``pool_size`` pieces are packed in a single task; larger inputs are packed in parallel with the
    same result. Offsets have no gaps. Length ties are broken by id, and duplicates by input
    position, so the output is deterministic for the same input files. Empty input yields empty
    output, and existing columns with the output names are overwritten.
    """
    _check_capacity(capacity)
    lengths = pieces.select(col(id_column).alias("id"), "piece", "piece_key", "length")
    pack_fn = _pack_in_single_task if pieces.count() <= pool_size else _pack_by_rank
    placements = pack_fn(lengths, capacity)
    packed_df = wrap_rows(pieces, key=col("piece_key")).join(placements, "key")
    return unwrap_rows(packed_df, "sequence_id", "offset").drop("piece_key")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with ``token_ids``, and ``piece_lengths`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (whole, part) -> concat(whole, part)) AS token_ids",
            "pieces.length AS piece_lengths",
        )
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Run best-fit bin packing in input order and return each item's bin and offset."""
    if lengths and not 0 < min(lengths) <= max(lengths) <= capacity:
        raise ValueError(f"lengths must be between 1 and {capacity}")
    open_bins = _OpenBins(capacity)
    placements = np.empty((2, len(lengths)), np.int64)
    n_bins = 0
    for i, length in enumerate(lengths):
        if free_space := open_bins.tightest_room(length):
            bin_id = open_bins.take(free_space)
        else:
            bin_id = n_bins
            free_space = capacity
            n_bins = n_bins + 1
        placements[:, i] = bin_id, capacity - free_space
        if free_space > length:
            open_bins.add(bin_id, free_space - length)
    return placements[0], placements[1]


def best_fit_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Compute a run-length encoded best-fit decreasing packing from item counts per length.

    The result matches ``best_fit`` on items sorted by decreasing length. A bin remains the best fit
    until the current length no longer fits, so a range of equally full bins is filled in one step.
    Each output column describes one such run: first item rank, first bin, bin step, items per bin,
    first offset and item length. The bound on the number of runs depends on the capacity, not on
    the number of items.
    """
    if counts and not 0 < min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must be between 1 and {capacity}")
    open_bins, runs = _OpenBins(capacity), []
    n_bins = n_items = 0
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            if free_space := open_bins.tightest_room(length):
                bins = open_bins.take(free_space)[::-1]
            else:
                bins = range(n_bins, n_bins + n_remaining)
                free_space = capacity
            n_per_bin = min(free_space // length, n_remaining)
            used = bins[: n_remaining // n_per_bin]
            unused = bins[n_remaining // n_per_bin :]
            if free_space == capacity:
                n_bins += len(used)
            elif unused:
                open_bins.add(unused[::-1], free_space)
            if free_space > n_per_bin * length:
                open_bins.add(used, free_space - n_per_bin * length)
            runs.append(
                (
                    n_items,
                    used.start,
                    used.step,
                    n_per_bin,
                    capacity - free_space,
                    length,
                )
            )
            n_items = n_items + n_per_bin * len(used)
            n_remaining = n_remaining - n_per_bin * len(used)
    return np.array(runs, np.int64).reshape(-1, 6).T


def locate_in_runs(
    runs: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up the bin and offset for each item rank in the output of ``best_fit_runs``."""
    run_indices = np.searchsorted(runs[0], ranks, side="right") - 1
    first_rank, first_bin, step, n_per_bin, first_offset, length = runs[:, run_indices]
    bin_indices, item_indices = np.divmod(ranks - first_rank, n_per_bin)
    return first_bin + step * bin_indices, first_offset + length * item_indices


def _pack_in_single_task(lengths: DataFrame, capacity: int) -> DataFrame:
    def assign_bins(pieces: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in ("id", "piece", "piece_key")]
        pieces = pieces.sort_by([("length", "descending"), *tie_breakers])
        bins, offsets = best_fit(pieces["length"].to_pylist(), capacity)
        return pa.table(
            {"key": pieces["piece_key"], "sequence_id": bins, "offset": offsets}
        )

    return (
        lengths.withColumn("pool", lit("all"))
        .groupBy("pool")
        .applyInArrow(assign_bins, _PLACEMENT_SCHEMA)
    )


def _pack_by_rank(lengths: DataFrame, capacity: int) -> DataFrame:
    """Pack pieces by their rank in a distributed sort, collecting only one count per length."""
    runs = best_fit_runs(dict(lengths.groupBy("length").count().collect()), capacity)

    def assign_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ranks = batch.columns
            bins, offsets = locate_in_runs(runs, ranks.to_numpy())
            yield pa.record_batch({"key": keys, "sequence_id": bins, "offset": offsets})

    order = [desc("length"), asc_nulls_last("id"), "piece", "piece_key"]
    ranked_df, _ = number_rows(lengths, order, "rank")
    return ranked_df.select("piece_key", "rank").mapInArrow(
        assign_bins, _PLACEMENT_SCHEMA
    )


class _OpenBins:
    """Open bins, or bin ranges, indexed by a segment tree with one leaf per free space value.

    Each node stores the maximum free space of any open bin in its range, or 0. Every operation is
    O(log capacity), regardless of the number of open bins.
    """

    def __init__(self, capacity: int):
        self._n_leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._n_leaves)
        self._bins: dict[int, list[int | range]] = {}

    def tightest_room(self, length: int) -> int:
        """Return the smallest free space that is at least ``length``, or 0 if no bin has enough."""
        largest, node = self._largest, 1
        if largest[node] < length:
            return 0
        while node < self._n_leaves:
            node = 2 * node + (largest[2 * node] < length)
        return largest[node]

    def add(self, bin_id: int | range, free_space: int) -> None:
        self._bins.setdefault(free_space, []).append(bin_id)
        self._refresh(free_space)

    def take(self, free_space: int) -> int | range:
        bin_id = self._bins[free_space].pop()
        self._refresh(free_space)
        return bin_id

    def _refresh(self, free_space: int) -> None:
        largest = self._largest
        node = self._n_leaves + free_space
        value = free_space if self._bins[free_space] else 0
        while node and largest[node] != value:
            largest[node] = value
            value = max(value, largest[node ^ 1])
            node //= 2


def _pieces(
    token_ids: np.ndarray, doc_offsets: np.ndarray, capacity: int, eos_token_id: int
) -> tuple[np.ndarray, dict]:
    """Split tokenised documents and return each piece's document index and the piece columns."""
    ids_with_eos = np.insert(token_ids, doc_offsets[1:], eos_token_id).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(doc_offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    ends = doc_lengths[doc_indices] - capacity * (
        piece_counts[doc_indices] - 1 - piece_indices
    )
    lengths = np.minimum(ends, capacity)
    byte_offsets = (4 * np.append(0, np.cumsum(lengths))).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids_with_eos)]
    return doc_indices, {
        "piece": piece_indices.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
        "token_ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
    }


def _check_capacity(capacity: int) -> None:
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, got {capacity}")
