"""Relay stored messages to a folder topic in multiple deliveries to simulate live traffic."""

import math
import time

from pyspark.sql import DataFrame, SparkSession

from tablelearn.sources.files import SUCCESS_MARKER, Folder, join_path
from tablelearn.sources.tables import BatchTable
from tablelearn.streaming.runs import run_stream
from tablelearn.streaming.topics import FolderTopic

_WAITING, _RELAYED = "_waiting", "relayed"


class TopicRelay:
    """Publishes messages to a topic, preserving their partitions, offsets and timestamps.

    Spark streams whole files, so a table with one large file would be a single micro-batch. The
    relay ingests each new file once, splits it into deliveries in a hidden staging directory, and
    publishes them one at a time. Both steps are safe to interrupt and rerun.
    """

    def __init__(self, spark: SparkSession, topic: FolderTopic):
        self._topic = Folder(spark, topic.path)
        self._waiting = BatchTable(spark, join_path(topic.path, _WAITING))

    def take_in(
        self, messages: DataFrame, n_deliveries: int, checkpoint_dir: str
    ) -> None:
        """Stage each new micro-batch as equal-sized deliveries, checkpointing in ``checkpoint_dir``."""

        def stage_batch(batch_df: DataFrame, batch_no: int) -> None:
            if not (staging_table := self._waiting.batch(batch_no)).exists():
                delivery_expr = (
                    f"pmod(monotonically_increasing_id(), {n_deliveries}) AS delivery"
                )
                staging_table.write(
                    batch_df.selectExpr("*", delivery_expr), partition_by=["delivery"]
                )

        run_stream(messages.writeStream.foreachBatch(stage_batch), checkpoint_dir)

    def release(self, duration_seconds: float = 0) -> None:
        """Publish all staged deliveries, evenly spaced over ``duration_seconds``."""
        markers = self._topic.find(join_path(_WAITING, "*", "*", SUCCESS_MARKER))
        committed_tables = (marker.removesuffix(SUCCESS_MARKER) for marker in markers)
        staged_paths = [
            path
            for table in committed_tables
            for path in self._topic.find(f"{table}delivery=*")
        ]
        start_time = time.monotonic()
        for i, path in enumerate(staged_paths):
            time.sleep(
                max(
                    0,
                    start_time
                    + duration_seconds * i / len(staged_paths)
                    - time.monotonic(),
                )
            )
            _, batch, _, delivery = path.split("/")
            self._topic.move(
                path, join_path(_RELAYED, f"{batch}-{delivery.partition('=')[2]}")
            )

    def files_per_delivery(self) -> int:
        """Return the average file count per published delivery, rounded down and at least 1."""
        deliveries = self._topic.find(join_path(_RELAYED, "*"))
        files = self._topic.find(join_path(_RELAYED, "*", "*.parquet"))
        return max(1, math.floor(len(files) / max(1, len(deliveries))))
