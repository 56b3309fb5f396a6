"""Message topics backed by Kafka, or by a directory when no broker is available.

Both publish rows with a binary ``payload`` as unkeyed messages. Any additional columns, such as
the source ``line_id``, must be integers and are sent as headers. Both are consumed from the
earliest offset and return ``partition_no``, ``msg_offset``, ``sent_at``, ``payload`` and the
requested headers.
"""

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablelearn.sources import schemas
from tablelearn.sources.files import Folder, join_path
from tablelearn.streaming.backfill import file_stream_reader

# Kafka partitions with more new messages than this are split across tasks. Also the per-core
# message limit for a micro-batch.
_MESSAGES_PER_TASK = 500_000


class DeliveryId(NamedTuple):
    """An idempotency key for a sender's batch, which lets a topic detect duplicate deliveries."""

    sender: str
    batch_no: int


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(
        self, messages: DataFrame, delivery_id: DeliveryId | None = None
    ) -> None:
        """Publish from all tasks and block until all in-sync replicas acknowledge every message.

        Kafka does not deduplicate on ``delivery_id``, so delivery is at-least-once.
        """
        to_kafka_records(messages).write.format("kafka").options(
            **self.write_options()
        ).save()

    def publish_new(self, messages: DataFrame, sender: str) -> None:
        """Publish all messages, since Kafka cannot tell which ones a sender has already sent."""
        self.publish(messages)

    def stream(self, spark: SparkSession, headers: Sequence[str] = ()) -> DataFrame:
        """Read the topic as a streaming DataFrame."""
        batch_size = _MESSAGES_PER_TASK * spark.sparkContext.defaultParallelism
        reader = spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", batch_size
        )
        return from_kafka_records(reader.options(**self.read_options()).load(), headers)

    def write_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        defaults = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            "kafka.acks": "all",
        }
        return defaults | dict(self.options)

    def read_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        defaults = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
        }
        return defaults | dict(self.options)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files.

    Each sender has its own partition, with ``line_id`` as the offset. A delivery is written to a
    hidden staging directory and committed by rename, so readers see it in full exactly once or not
    at all. Like Spark's streaming checkpoints, this requires a file system with atomic renames.
    """

    path: str
    files_per_batch: int | None = None

    def publish(
        self, messages: DataFrame, delivery_id: DeliveryId | None = None
    ) -> None:
        """Write messages and block until they are committed. Duplicate deliveries are ignored."""
        topic_dir = Folder(messages.sparkSession, self.path)
        sender, batch_no = delivery_id or DeliveryId(uuid.uuid4().hex, 0)
        partition_no, partition_dir = _get_sender_partition(topic_dir, sender)
        target_dir = join_path(partition_dir, f"batch-{batch_no:09d}")
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        if topic_dir.find(target_dir):
            return
        records_df = messages.selectExpr(
            f"int({partition_no}) AS partition_no",
            "bigint(line_id) AS msg_offset",
            f"{_to_utc_ntz_sql('current_timestamp()')} AS sent_at",
            "payload",
            *(f"bigint({name})" for name in _header_columns(messages)),
        )
        records_df.write.parquet(join_path(self.path, staging_dir))
        topic_dir.move(staging_dir, target_dir)

    def publish_new(self, messages: DataFrame, sender: str) -> None:
        """Publish only the messages whose ``line_id`` this sender has not already published."""
        spark = messages.sparkSession
        topic_dir = Folder(messages.sparkSession, self.path)
        if sent_batches := topic_dir.find(
            join_path(_get_sender_partition(topic_dir, sender)[1], "batch-*")
        ):
            sent_df = self._read(spark, sent_batches).selectExpr(
                "msg_offset AS line_id"
            )
            messages = messages.join(sent_df, "line_id", "left_anti")
        self.publish(messages, DeliveryId(sender, len(sent_batches)))

    def stream(self, spark: SparkSession, headers: Sequence[str] = ()) -> DataFrame:
        """Read the topic as a streaming DataFrame. The stream may start before the first delivery."""
        Folder(spark, self.path).make()
        reader = file_stream_reader(
            spark, _message_schema(headers), self.files_per_batch
        )
        return reader.parquet(str(self.path), recursiveFileLookup=True)

    def delivered(self, spark: SparkSession, headers: Sequence[str] = ()) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        return self._read(
            spark, Folder(spark, self.path).find("[^_]*/batch-*"), headers
        )

    def _read(
        self, spark: SparkSession, batch_dirs: list[str], headers: Sequence[str] = ()
    ):
        paths = (join_path(self.path, batch_dir) for batch_dir in batch_dirs)
        return spark.read.schema(_message_schema(headers)).parquet(*paths)


Topic = KafkaTopic | FolderTopic


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    headers_expr = ", ".join(
        f"struct('{name}' AS key, binary(string({name})) AS value)"
        for name in _header_columns(messages)
    )
    return messages.selectExpr(
        "payload AS value",
        f"CAST(array({headers_expr}) AS ARRAY<STRUCT<key STRING, value BINARY>>) AS headers",
    )


def from_kafka_records(records_df: DataFrame, headers: Sequence[str] = ()) -> DataFrame:
    """Convert Kafka source records to messages. Missing or non-integer headers become null."""
    header_exprs = {
        name: f"get(filter(headers, h -> h.key = '{name}'), 0).value"
        for name in headers
    }
    return records_df.selectExpr(
        "partition AS partition_no",
        "offset AS msg_offset",
        f"{_to_utc_ntz_sql('timestamp')} AS sent_at",
        "value AS payload",
        *(
            f"try_cast(string({expr}) AS BIGINT) AS {name}"
            for name, expr in header_exprs.items()
        ),
    )


def _get_sender_partition(topic_dir: Folder, sender: str) -> tuple[int, str]:
    """Return the partition number and directory name for a sender."""
    if not re.fullmatch(r"[\w.-]+", sender):
        raise ValueError(f"a sender's name must be fit for a folder, got {sender!r}")
    senders = [name.split("-", 2)[2] for name in topic_dir.find("partition-*-*")]
    partition_no = [*senders, sender].index(sender)
    return partition_no, f"partition-{partition_no:06d}-{sender}"


def _header_columns(messages: DataFrame) -> list[str]:
    return [name for name in messages.columns if name != "payload"]


def _message_schema(headers: Sequence[str]) -> str:
    return ", ".join([schemas.MESSAGES_SCHEMA, *(f"{name} BIGINT" for name in headers)])


def _to_utc_ntz_sql(timestamp_expr: str) -> str:
    return f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({timestamp_expr}) * INTERVAL '0.000001' SECOND"
