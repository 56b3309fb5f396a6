"""Streaming query lifecycle: start, await, and stop gracefully between micro-batches."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablelearn.sources.files import join_path

_POLL_SECONDS = 0.1

# Shutdown grace period for the in-flight batch. An interrupted batch is reprocessed on restart.
_GRACE_SECONDS = 60


@dataclass(frozen=True)
class Schedule:
    """Trigger settings for a live run: a micro-batch every ``interval_seconds`` for ``run_seconds``.

    An idle query does not stop early unless ``max_batches`` is set, because Spark's idle progress
    updates count towards that limit.
    """

    interval_seconds: float = 2
    run_seconds: float = 240
    max_batches: int | None = None


# Callback invoked while a query is running. The run lasts at least until it returns.
QueryCallback = Callable[[StreamingQuery], None]


def run_stream(
    writer: DataStreamWriter,
    checkpoint_dir: str,
    schedule: Schedule | None = None,
    meanwhile: QueryCallback | None = None,
) -> None:
    """Run a query checkpointed under ``checkpoint_dir``, raising its exception if it fails.

    Without a schedule, the query processes all available data and then terminates.
    """
    await_query(
        start_stream(writer, checkpoint_dir, schedule), schedule, meanwhile=meanwhile
    )


def start_stream(
    writer: DataStreamWriter, checkpoint_dir: str, schedule: Schedule | None
) -> StreamingQuery:
    """Start a query, resuming from the checkpoint under ``checkpoint_dir`` if there is one."""
    if schedule is None:
        writer = writer.trigger(availableNow=True)
    else:
        interval_ms = round(schedule.interval_seconds * 1000)
        writer = writer.trigger(processingTime=f"{interval_ms} milliseconds")
    return writer.start(checkpointLocation=join_path(checkpoint_dir, "progress"))


def await_query(
    query: StreamingQuery,
    schedule: Schedule | None,
    is_done: Callable[[], bool] = lambda: False,
    meanwhile: QueryCallback | None = None,
) -> None:
    """Block until the run ends. The query is always stopped, even on error."""
    start_time = time.monotonic()
    try:
        if meanwhile:
            meanwhile(query)
        if schedule is None:
            query.awaitTermination()
            return
        _wait_until(
            query,
            start_time + schedule.run_seconds - time.monotonic(),
            lambda: is_done() or _has_completed_batches(query, schedule.max_batches),
        )
        last_completed = _last_batch_no(query)
        _wait_until(
            query,
            _GRACE_SECONDS,
            lambda: not query.status["isTriggerActive"]
            or _last_batch_no(query) != last_completed,
        )
    finally:
        query.stop()


def _wait_until(
    query: StreamingQuery, timeout_seconds: float, condition: Callable[[], bool]
) -> None:
    deadline = time.monotonic() + timeout_seconds
    while query.isActive and time.monotonic() < deadline and not condition():
        time.sleep(_POLL_SECONDS)
    if error := query.exception():
        raise error


def _has_completed_batches(query: StreamingQuery, n_batches: int | None) -> bool:
    if n_batches is None:
        return False
    return len(query.recentProgress) >= n_batches


def _last_batch_no(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return None if progress is None else progress.batchId
