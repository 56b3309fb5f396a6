"""Replay the lines of a file to a topic at a fixed rate to simulate live traffic."""

import math
import threading
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tablelearn.operators.ordering import number_rows
from tablelearn.sources.files import Folder, join_path
from tablelearn.sources.tables import BatchTable
from tablelearn.streaming.runs import Schedule, await_query, start_stream
from tablelearn.streaming.topics import DeliveryId, Topic

_FINISHED = "finished"


@dataclass(frozen=True)
class Pace:
    """A rate of one message every ``seconds_per_message``, accelerated by a factor of ``speedup``."""

    seconds_per_message: int = 2
    speedup: float = 1
    messages_per_batch: int = 1

    @property
    def batch_seconds(self) -> float:
        """The wall-clock interval between batches, in seconds."""
        return self.messages_per_batch * self.seconds_per_message / self.speedup


def replay(
    messages: DataFrame,
    topic: Topic,
    state_dir: str,
    rate: Pace = Pace(),
    run_seconds: float = math.inf,
    on_delivery: Callable[[int], None] = lambda n_messages: None,
) -> None:
    """Publish messages in ``line_id`` order, each with its ``sequence_no`` and ``due_second``.

    The numbered messages are written to ``state_dir`` as a sorted replay plan. A rate source then
    generates sequence numbers, and each micro-batch publishes the matching range, using Parquet
    statistics to skip the rest. Rerunning with the same directory resumes from the first undelivered
    message and appends any new lines. ``on_delivery`` receives the size of each acknowledged batch.
    """
    spark = messages.sparkSession
    deadline = time.monotonic() + run_seconds
    plans = BatchTable(spark, join_path(state_dir, "timetables"))
    _schedule_new_messages(messages, plans, rate)
    sender = Folder(spark, state_dir).remember("sender", uuid.uuid4().hex)
    for plan_no in range(plans.last_batch_no() + 1):
        checkpoint = Folder(spark, join_path(state_dir, f"timetable-{plan_no}"))
        if not checkpoint.find(_FINISHED):
            schedule = Schedule(rate.batch_seconds, deadline - time.monotonic())
            send = partial(_send_batch, topic, f"{sender}-{plan_no}", on_delivery)
            if not _replay_batches(
                plans.batch(plan_no).read(), send, checkpoint.path, rate, schedule
            ):
                return
            checkpoint.write_text(_FINISHED)


def _schedule_new_messages(messages: DataFrame, plans: BatchTable, rate: Pace) -> None:
    planned_df = plans.read("line_id BIGINT")
    new_df = messages.join(planned_df, "line_id", "left_anti")
    numbered_df, n_new = number_rows(
        new_df, ["line_id"], "sequence_no", first=planned_df.count()
    )
    if n_new:
        plan_df = numbered_df.selectExpr(
            "*", f"sequence_no * {rate.seconds_per_message} AS due_second"
        )
        plans.append(plans.last_batch_no() + 1, plan_df)


def _replay_batches(
    plan_df: DataFrame,
    send: Callable,
    checkpoint_dir: str,
    rate: Pace,
    schedule: Schedule,
) -> bool:
    """Publish a replay plan in micro-batches and return whether it finished before the timeout."""
    base_sequence_no, n_messages = plan_df.selectExpr(
        "min(sequence_no)", "count(*)"
    ).first()
    finished = threading.Event()

    def publish_batch(ticks_df: DataFrame, batch_no: int) -> None:
        if finished.is_set():
            return
        first, last = ticks_df.selectExpr("min(value)", "max(value)").first()
        if first < n_messages:
            due = plan_df.filter(
                f"sequence_no BETWEEN {base_sequence_no + first} AND {base_sequence_no + last}"
            )
            send(due, batch_no, min(last + 1, n_messages) - first)
        if last + 1 >= n_messages:
            finished.set()

    reader = plan_df.sparkSession.readStream.format("rate-micro-batch")
    rate_stream = reader.load(rowsPerBatch=rate.messages_per_batch)
    query = start_stream(
        rate_stream.writeStream.foreachBatch(publish_batch), checkpoint_dir, schedule
    )
    await_query(query, schedule, finished.is_set)
    return finished.is_set()


def _send_batch(
    topic: Topic,
    sender: str,
    on_delivery: Callable,
    due: DataFrame,
    batch_no: int,
    size: int,
) -> None:
    topic.publish(due, DeliveryId(sender, batch_no))
    on_delivery(size)
