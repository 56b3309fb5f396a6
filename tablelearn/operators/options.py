"""Temporary Spark session config overrides, scoped to one step of a job."""

import re
import threading
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_SIZE_UNITS = ["", "k", "m", "g", "t", "p"]

# Maps (session, option) to the original value and the overrides of all open contexts.
_active_overrides: dict[tuple[SparkSession, str], tuple[str | None, list[int]]] = {}
_overrides_lock = threading.Lock()


@contextmanager
def session_option(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Override a session option for the jobs run inside the context.

    Contexts in different threads may overlap. The last one to exit restores the original value.
    """
    with _overrides_lock:
        original_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        original_value, overrides = _active_overrides.setdefault(
            (spark, name), (original_value, [])
        )
        overrides.append(value)
    try:
        yield
    finally:
        with _overrides_lock:
            overrides.remove(value)
            if not overrides:
                del _active_overrides[spark, name]
            if (next_value := overrides[-1] if overrides else original_value) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, next_value)


def cap_size_option(
    spark: SparkSession, name: str, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap a byte-size option, with a value such as ``64MB``, at ``max_bytes``."""
    size, unit = re.match(r"\s*(\d+)([kmgtp]?)", spark.conf.get(name).lower()).groups()
    return session_option(
        spark, name, min(max_bytes, int(size) * 1024 ** _SIZE_UNITS.index(unit))
    )
