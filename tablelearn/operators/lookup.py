"""Skew-tolerant joins to lookup tables of any size with one row per join key."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, pmod, spark_partition_id, xxhash64

BROADCAST_CONF_KEY = "tablelearn.broadcast.maxBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20

# Keys with at least this fraction of the rows are salted. There are at most 1,000 such keys.
_HOT_KEY_FRACTION = 0.001

# Salt budget shared among all hot keys by frequency, so the lookup table barely grows.
_SALTS_PER_TASK = 64

# Approximate size of the right-side chunk that a cross join task holds in memory at a time.
_CHUNK_BYTES = 1 << 20


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    n_bytes: int | None = None,
) -> DataFrame:
    """Add the columns of ``lookup`` to ``df`` with an inner or left join.

    The lookup table is scanned to estimate its size, so materialise it unless it is cheap to
    compute, or pass an earlier estimate as ``n_bytes``. Up to ``tablelearn.broadcast.maxBytes``, it
    is broadcast to avoid a shuffle. Above that, both sides are shuffled and hot keys are salted.
    Detecting hot keys takes an extra scan of ``df``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, got {how!r}")
    keys = [keys] if isinstance(keys, str) else list(keys)
    broadcast_limit = int(
        df.sparkSession.conf.get(BROADCAST_CONF_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    if (size_in_bytes(lookup) if n_bytes is None else n_bytes) <= broadcast_limit:
        return df.join(broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, how)


def chunked_cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join two DataFrames, for example to score every row with every model.

    ``right`` is split into chunks of bounded size, and each ``left`` row is joined to every chunk.
    """
    n_bytes = size_in_bytes(right)
    n_chunks = max(1, math.ceil(n_bytes / _CHUNK_BYTES))
    replicated = left.selectExpr("*", f"explode(sequence(0, {n_chunks - 1})) AS _part")
    chunks = right.selectExpr("*", f"pmod(hash(*), {n_chunks}) AS _part")
    return join_lookup(replicated, chunks, "_part", n_bytes=n_bytes).drop("_part")


def size_in_bytes(frame: DataFrame) -> int:
    """Estimate the join hash table size of a DataFrame of scalars, strings and numeric arrays."""
    terms = [f"{32 + 8 * len(frame.columns)}L"]
    for name, data_type in frame.dtypes:
        if data_type in ("string", "binary"):
            terms.append(f"coalesce(octet_length(`{name}`), 0)")
        elif data_type.startswith("array"):
            terms.append(f"coalesce(16L + 8L * array_size(`{name}`), 0)")
    return frame.selectExpr(f"coalesce(sum({' + '.join(terms)}), 0)").collect()[0][0]


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Sort-merge join to a lookup table that is known to be large, salting any hot keys."""
    key_types = dict(df.dtypes)
    key_hash = f"xxhash64({', '.join(f'try_cast(`{key}` AS {key_types[key]})' for key in keys)})"
    hot_key_salts = _estimate_hot_key_salts(df, key_hash)
    if not hot_key_salts:
        return df.join(lookup.hint("merge"), keys, how)
    is_hot = f"{key_hash} IN ({', '.join(f'{key}L' for key in hot_key_salts)})"
    salt_map = f"map({', '.join(f'{key}L, {n_salts}' for key, n_salts in hot_key_salts.items())})"
    salt_count = f"if({is_hot}, element_at({salt_map}, {key_hash}), 1)"
    # The partition ID spreads duplicate rows across salts and is stable across task retries.
    row_hash = xxhash64(spark_partition_id(), *_hashable_columns(df))
    salted = df.withColumn("_salt", pmod(row_hash, expr(salt_count)).cast("int"))
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0, {salt_count} - 1)) AS _salt"
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _hashable_columns(df: DataFrame) -> list[str]:
    """Return the quoted names of columns Spark can hash: no maps or variants at any depth."""
    names = (
        name
        for name, data_type in df.dtypes
        if not re.search("map<|variant", data_type)
    )
    return [f"`{name.replace('`', '``')}`" for name in names]


def _estimate_hot_key_salts(df: DataFrame, key_hash: str) -> dict[int, int]:
    """Map each hot key's hash to its salt count, estimated from an approximate top-k sketch."""
    sketch = f"approx_top_k({key_hash}, {round(1 / _HOT_KEY_FRACTION)})"
    n_rows, top_keys = df.selectExpr("count(*)", sketch).first()
    n_salts = _SALTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return {
        key: math.ceil(n_salts * count / n_rows)
        for key, count in top_keys
        if count >= _HOT_KEY_FRACTION * n_rows
    }
