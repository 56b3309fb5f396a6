"""A read-only, memory-mapped string map indexed by sorted 64-bit digests.

A shard file starts with little-endian 64-bit words: the shard id, the entry count ``n``, ``n``
sorted xxHash digests, and ``2n + 1`` offsets. The interleaved UTF-8 keys and values follow. Python
workers on an executor share the mapped pages and load only those that a lookup accesses.
"""

import math
import mmap
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from tablelearn.sources.files import Folder, join_path
from tablelearn.sources.scratch import new_folder

SHARD_BYTES = 32 << 20

# Must match the seed used by Spark's xxhash64.
_SPARK_SEED = 42


@dataclass(frozen=True)
class DigestFiles:
    """Shard files of a digest map, which every executor downloads to local disk."""

    names: tuple[str, ...]
    n_shards: int


def estimate_size_bytes(entries: DataFrame) -> int:
    """Estimate the total shard file size for the ``key`` and ``value`` string columns."""
    size_expr = "nvl(sum(24 + octet_length(key) + octet_length(value)), 0)"
    return entries.selectExpr(size_expr).first()[0]


def distribute_digest_map(entries: DataFrame, n_bytes: int) -> DigestFiles:
    """Write a digest map to shared storage and distribute it to the executors.

    Keys must be unique. Each shard is built within a single task.
    """
    spark = entries.sparkSession
    n_shards = max(1, math.ceil(n_bytes / SHARD_BYTES))
    folder = Folder(spark, new_folder(spark, "digests"))
    hashed_df = entries.selectExpr(
        "*", "xxhash64(key) AS digest", f"pmod(digest, {n_shards}) AS shard"
    )
    shards_df = hashed_df.groupBy("shard").applyInArrow(pack_shard, "content BINARY")
    # The text writer preserves a string's raw bytes; readers ignore the trailing newline.
    writer = shards_df.selectExpr("string(content)").write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(folder.path, compression="none")
    file_names = tuple(folder.find("part-*"))
    for name in file_names:
        spark.sparkContext.addFile(join_path(folder.path, name))
    return DigestFiles(file_names, n_shards)


def pack_shard(entries: pa.Table) -> pa.Table:
    """Serialise the ``digest``, ``key`` and ``value`` of one ``shard`` into binary ``content``."""
    entries = entries.sort_by([("digest", "ascending"), ("key", "ascending")])
    keys, values = (
        entries[name].cast(pa.binary()).to_pylist() for name in ("key", "value")
    )
    strings = list(chain.from_iterable(zip(keys, values)))
    header = [entries["shard"][0].as_py(), len(entries)]
    words = np.concatenate(
        [header, entries["digest"], np.cumsum([0, *map(len, strings)])]
    )
    return pa.table({"content": [b"".join([words.astype("<i8").tobytes(), *strings])]})


class DigestArray:
    """Executor-side reader for a digest map."""

    def __init__(self, files: DigestFiles):
        self._n_shards = files.n_shards
        self._shards = []
        for name in files.names:
            with open(SparkFiles.get(name), "rb") as file:
                if file.read(1):
                    self._shards.append(
                        Shard(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
                    )

    def find(self, keys: Sequence[str]) -> dict[int, str]:
        """Return the value of each matched key, indexed by its position in ``keys``."""
        encoded_keys = [key.encode() for key in keys]
        hashes = (xxhash.xxh64_intdigest(key, _SPARK_SEED) for key in encoded_keys)
        digests = np.fromiter(hashes, np.uint64, len(encoded_keys)).view(np.int64)
        shard_ids = digests % self._n_shards
        matches = {}
        for shard in self._shards:
            matches |= shard.find(
                encoded_keys, digests, np.flatnonzero(shard_ids == shard.number)
            )
        return matches


class Shard:
    """Zero-copy view of a single shard file."""

    def __init__(self, content: bytes | mmap.mmap):
        self.number, n_entries = np.frombuffer(content, "<i8", 2).tolist()
        self._digests = np.frombuffer(content, "<i8", n_entries, 16)
        self._offsets = np.frombuffer(
            content, "<i8", 2 * n_entries + 1, 16 + 8 * n_entries
        )
        self._strings = memoryview(content)[24 + 24 * n_entries :]

    def find(
        self, keys: Sequence[bytes], digests: np.ndarray, positions: np.ndarray
    ) -> dict[int, str]:
        """Batch-search the digests at ``positions``, then compare keys to rule out collisions."""
        starts = np.searchsorted(self._digests, digests[positions], "left")
        ends = np.searchsorted(self._digests, digests[positions], "right")
        hits = np.stack([positions, starts, ends], axis=1)[starts < ends]
        return {
            position: str(self._string(2 * entry + 1), "utf-8")
            for position, start, end in hits.tolist()
            for entry in range(start, end)
            if self._string(2 * entry) == keys[position]
        }

    def _string(self, index: int) -> memoryview:
        return self._strings[self._offsets[index] : self._offsets[index + 1]]
