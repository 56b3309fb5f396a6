"""Streaming tests covering multiple micro-batches, restarts and crash recovery."""

import time
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tablelearn.operators.logistic.model import LogisticModel
from tablelearn.plans import biosignals, biosignals_sql, rating_files, rating_files_sql
from tablelearn.sources.tables import BatchTable
from tablelearn.streaming import backfill, topics, upserts
from tablelearn.streaming.replay import Pace, replay
from tablelearn.streaming.runs import Schedule
from tablelearn.streaming.topics import FolderTopic, KafkaTopic
from tests.support import assert_same_table, create_df, collect_sorted_rows, run_sql


def crash_before_last_commit(output_dir):
    """Simulate a crash between writing and committing the last batch; return its batch number."""
    (commits_dir,) = Path(output_dir).glob("*/progress/commits")
    last_batch_no = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_no), f".{last_batch_no}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    return last_batch_no


def create_messages_df(spark, line_ids):
    rows = [(line_id, str(line_id).encode()) for line_id in line_ids]
    return create_df(spark, rows, "line_id BIGINT, payload BINARY")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (biosignals.biosignal_scoring_job, biosignals_sql.MESSAGE_SCORES),
        (biosignals.biosignal_stream_rejects, biosignals_sql.INVALID_MESSAGES),
        (
            biosignals.biosignal_stream_model_switch,
            biosignals_sql.SCORES_BY_ACTIVE_MODEL,
        ),
        (biosignals.biosignal_stream_profile, biosignals_sql.MESSAGE_PROFILE),
        (biosignals.biosignal_stream_hourly_risk, biosignals_sql.HOURLY_RISK),
        (biosignals.mortality_stream_accuracy, biosignals_sql.CONFUSION_CELLS),
        (
            rating_files.rating_lines_stream_merge,
            rating_files_sql.CLEAN_RATINGS_FROM_LINES,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_reprocessing_batch_after_crash_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch, query, statement
):
    monkeypatch.setattr(backfill, "_BYTES_PER_CORE", 1)
    query(spark, odd_dir, str(tmp_path))
    assert crash_before_last_commit(tmp_path) == 2
    assert_same_table(query(spark, odd_dir, str(tmp_path)), run_sql(statement, odd_dir))
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert not spark.streams.active


def test_rating_merge_quarantines_malformed_lines(spark, small_dir, tmp_path):
    rating_files.rating_lines_stream_merge(spark, small_dir, str(tmp_path), n_batches=2)
    quarantine = BatchTable(spark, f"{tmp_path}/merge/quarantine")
    expected_sql = f"""SELECT line_id, line_text, reason FROM ({rating_files_sql.MALFORMED_LINES})
                 WHERE source_name = 'rating_lines'"""
    assert quarantine.last_batch_no() == 1
    assert_same_table(quarantine.read(), run_sql(expected_sql, small_dir))


def test_upserts_remain_correct_across_compaction_and_cleanup(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "_KEPT_FOR_READERS", 1)

    def open_table():
        return upserts.UpsertTable(
            spark,
            str(tmp_path),
            "id BIGINT, n BIGINT",
            lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        )

    for run_batches in ([0, 1, 2, 3], [3, 4, 5, 6]):
        table = open_table()
        for batch_no in run_batches:
            table.upsert(
                batch_no, spark.range(batch_no + 1).selectExpr("id", "1L AS n")
            )
    assert collect_sorted_rows(open_table().read()) == [
        (key, 7 - key) for key in range(7)
    ]
    assert not BatchTable(spark, str(tmp_path)).batch(0).exists()


def test_live_scorer_prints_batches_and_stops_after_run_duration(
    spark, tmp_path, capsys
):
    topic = FolderTopic(f"{tmp_path}/topic")
    model_dir = f"{tmp_path}/model"
    LogisticModel(0.0, [1.0]).save(spark, model_dir)

    def run_scorer(seconds):
        schedule = Schedule(interval_seconds=0.5, run_seconds=seconds)
        return biosignals.run_topic_scorer(
            spark, topic, model_dir, f"{tmp_path}/o", schedule, True
        )

    assert run_scorer(1).isEmpty()
    topic.publish(create_messages_df(spark, [-1, 0]))
    topic.publish(create_messages_df(spark, [1]))
    start_time = time.monotonic()
    scores_df = run_scorer(3)
    assert time.monotonic() - start_time >= 3
    assert collect_sorted_rows(scores_df.select("line_id", "prediction")) == [
        (-1, 0),
        (0, 0),
        (1, 1),
    ]
    assert "0.7310585786300049" in capsys.readouterr().out
    assert not spark.streams.active


def test_replay_preserves_order_and_rate_and_resumes_after_failure(spark, tmp_path):
    publish_attempts = []

    class FlakyTopic(FolderTopic):
        def publish(self, batch, delivery=None):
            super().publish(batch, delivery)
            publish_attempts.append(
                [line_id for (line_id,) in collect_sorted_rows(batch.select("line_id"))]
            )
            if len(publish_attempts) == 2:
                raise ConnectionError("made to fail")

    line_ids = [50, 7, 9, 8, 30, 31, 90, 2, 3, 4, 100]
    topic = FlakyTopic(f"{tmp_path}/topic")
    rate = Pace(speedup=4, messages_per_batch=2)
    with pytest.raises(StreamingQueryException, match="made to fail"):
        replay(create_messages_df(spark, line_ids), topic, f"{tmp_path}/replay", rate)
    assert topic.delivered(spark).count() == 4
    start_time = time.monotonic()
    replay(create_messages_df(spark, line_ids), topic, f"{tmp_path}/replay", rate)
    assert time.monotonic() - start_time >= 3 * rate.batch_seconds
    assert publish_attempts == [
        [2, 3],
        [4, 7],
        [4, 7],
        [8, 9],
        [30, 31],
        [50, 90],
        [100],
    ]
    headers = ["line_id", "sequence_no", "due_second"]
    expected = [
        (line_id, seq_no, 2 * seq_no) for seq_no, line_id in enumerate(sorted(line_ids))
    ]
    assert (
        collect_sorted_rows(topic.delivered(spark, headers).select(headers)) == expected
    )


def test_kafka_reads_from_earliest_offset_and_writes_with_acks_all():
    topic = KafkaTopic("broker:9092", "biosignals", {"kafka.security.protocol": "SSL"})
    assert topic.read_options()["startingOffsets"] == "earliest"
    assert topic.write_options()["kafka.acks"] == "all"
    assert (
        topic.read_options()["subscribe"]
        == topic.write_options()["topic"]
        == "biosignals"
    )
    assert topic.write_options()["kafka.security.protocol"] == "SSL"


def test_messages_round_trip_through_kafka_record_schema(spark):
    records_df = topics.to_kafka_records(create_messages_df(spark, [2**40]))
    assert records_df.columns == ["value", "headers"]
    sent_at = datetime(2025, 3, 9, 2, 30, 0, 1)
    metadata = {"partition": 3, "offset": 5, "timestamp": sent_at.replace(tzinfo=UTC)}
    received_df = records_df.withColumns(
        {name: lit(value) for name, value in metadata.items()}
    )
    actual_df = topics.from_kafka_records(received_df, ["line_id", "absent"])
    assert collect_sorted_rows(actual_df) == [
        (3, 5, sent_at, str(2**40).encode(), 2**40, None)
    ]
