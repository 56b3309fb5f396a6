"""Jobs that publish biosignal messages to a topic, then score and monitor the stream."""

import logging
import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablelearn.functions import text
from tablelearn.operators import metrics, profiling
from tablelearn.operators.logistic.fitting import fit_logistic
from tablelearn.operators.parsing import (
    parse_messages,
    parse_records,
    to_unlabelled_messages,
)
from tablelearn.plans.icu import TEST, TRAIN, read_records
from tablelearn.plans.mortality import RIDGE_PARAMS, read_model_history
from tablelearn.plans.outputs import Outputs
from tablelearn.sources.inputs import input_path, read_input, read_lines
from tablelearn.sources.tables import create_report_df
from tablelearn.streaming import scoring
from tablelearn.streaming.backfill import read_input_stream
from tablelearn.streaming.relay import TopicRelay
from tablelearn.streaming.replay import Pace, replay
from tablelearn.streaming.runs import Schedule
from tablelearn.streaming.sinks import (
    append_rows,
    append_transformed_batches,
    write_streaming_totals,
    create_aggregation_session,
)
from tablelearn.streaming.topics import FolderTopic, Topic

__all__ = [
    "biosignal_publish_job",
    "biosignal_paced_replay",
    "biosignal_scoring_job",
    "biosignal_timed_run",
    "biosignal_scoring_restart",
    "biosignal_live_job",
    "biosignal_alarm_reasons",
    "biosignal_stream_rejects",
    "biosignal_stream_model_switch",
    "biosignal_stream_profile",
    "biosignal_stream_hourly_risk",
    "biosignal_drift",
    "mortality_stream_accuracy",
    "mortality_train_publish_score",
]

_MESSAGES_TABLE = "biosignal_messages"
_MESSAGE_KEY = ["partition_no", "msg_offset"]

# Number of batches in which simulated runs deliver their messages, unless a replay rate is given.
_N_DELIVERIES = 3

_log = logging.getLogger("tablelearn")


def run_publisher(
    spark: SparkSession,
    lines_path: str,
    topic: Topic,
    separator: str | None = None,
    sender: str | None = None,
) -> None:
    """Strip the label from each line of a file and publish it to a topic, without rate limiting.

    Blocks until all deliveries are acknowledged. Lines are split on whitespace unless
    ``separator`` is given. If ``sender`` is set, a folder topic skips lines already published by
    that sender, so the call is idempotent and can be rerun after lines are appended to the file.
    """
    messages = to_unlabelled_messages(read_lines(spark, lines_path), separator)
    if sender is None:
        topic.publish(messages)
    else:
        topic.publish_new(messages, sender)


def run_replay(
    spark: SparkSession,
    lines_path: str,
    topic: Topic,
    folder: str,
    pace: Pace = Pace(),
    separator: str | None = None,
    run_seconds: float = math.inf,
) -> None:
    """Publish like ``run_publisher``, but rate-limited and in file order.

    Progress is checkpointed in ``folder``.
    """
    messages = to_unlabelled_messages(read_lines(spark, lines_path), separator)
    replay(messages, topic, folder, pace, run_seconds)


def run_topic_scorer(
    spark: SparkSession,
    topic: Topic,
    model_dir: str,
    output_dir: str,
    schedule: Schedule | None = Schedule(),
    show: bool = False,
) -> DataFrame:
    """Score a topic from the earliest offset, or resume from a previous run's checkpoint.

    By default, triggers a micro-batch every 2 seconds for 240 seconds. With ``schedule=None``,
    stops once the backlog is processed. Returns both scored and quarantined messages,
    distinguished by the ``outcome`` column.
    """
    messages = topic.stream(spark, headers=["line_id"])
    return scoring.run_scorer(messages, model_dir, output_dir, schedule, show)


def biosignal_publish_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the test file to a folder topic without labels and return the topic's messages."""
    topic = FolderTopic(Outputs(spark, output_dir).path("topic"))
    run_publisher(spark, input_path(data_dir, TEST), topic, sender=TEST)
    return topic.delivered(spark, headers=["line_id"]).selectExpr(
        "line_id", "payload", f"size({text.tokens('string(payload)')}) AS n_tokens"
    )


def biosignal_paced_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Replay the test file to a folder topic, by default in three unthrottled batches."""
    outputs = Outputs(spark, output_dir)
    if pace is None:
        n_lines = read_input(spark, data_dir, TEST).count()
        pace = Pace(speedup=math.inf, messages_per_batch=max(1, math.ceil(n_lines / 3)))
    topic = FolderTopic(outputs.path("topic"))
    run_replay(spark, input_path(data_dir, TEST), topic, outputs.path("replay"), pace)
    headers = ["line_id", "sequence_no", "due_second"]
    return topic.delivered(spark, headers).select(*headers, "payload")


def biosignal_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule | None = None,
    show: bool = False,
) -> DataFrame:
    """Score the stored messages as a stream with the current model; quarantine invalid ones."""
    outputs = Outputs(spark, output_dir)
    messages = read_input_stream(spark, data_dir, _MESSAGES_TABLE)
    model_dir = _publish_current_model(spark, data_dir, outputs)
    outcomes = scoring.run_scorer(
        messages, model_dir, outputs.path("scorer"), schedule, show
    )
    return _select_scores(outcomes, _MESSAGE_KEY)


def biosignal_timed_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Score a live topic and print each micro-batch, by default every 2 seconds for 240 seconds.

    The stored messages are delivered to the topic during the first half of the run.
    """
    outputs = Outputs(spark, output_dir)
    model_dir = _publish_current_model(spark, data_dir, outputs)
    publish_seconds = schedule.run_seconds / 2
    n_deliveries = max(1, round(publish_seconds / schedule.interval_seconds))
    topic, relay = _create_message_relay(spark, data_dir, outputs, n_deliveries)
    outcomes = scoring.run_scorer(
        topic.stream(spark),
        model_dir,
        outputs.path("scorer"),
        schedule,
        show=True,
        meanwhile=lambda query: relay.release(publish_seconds),
    )
    return _select_scores(outcomes, _MESSAGE_KEY)


def biosignal_scoring_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate recovery: stop the scorer with a backlog, resume twice and return all outcomes."""
    outputs = Outputs(spark, output_dir)
    model_dir = _publish_current_model(spark, data_dir, outputs)
    topic, relay = _create_message_relay(spark, data_dir, outputs, _N_DELIVERIES)
    relay.release()

    def score_topic(topic: FolderTopic, schedule: Schedule | None = None) -> DataFrame:
        return scoring.run_scorer(
            topic.stream(spark), model_dir, outputs.path("scorer"), schedule
        )

    # The first batch starts immediately; the long trigger interval lets the query stop before the
    # second one.
    single_batch_schedule = Schedule(interval_seconds=86_400, max_batches=1)
    score_topic(
        replace(topic, files_per_batch=relay.files_per_delivery()),
        single_batch_schedule,
    )
    score_topic(topic)
    return score_topic(topic).select(
        *_MESSAGE_KEY, "outcome", "probability", "prediction"
    )


def biosignal_live_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace | None = None,
    interval_seconds: float = Schedule.interval_seconds,
) -> DataFrame:
    """Replay the test file to a topic while the scorer runs, and return each line's outcome.

    By default, lines are published unthrottled, a third of the file at a time. The producer blocks
    after each of its first two deliveries until the scorer commits it, which verifies the pipeline
    end to end. Deliveries and committed batches are logged with timestamps and written to
    ``reports/events``.
    """
    outputs = Outputs(spark, output_dir)
    model_dir = _publish_current_model(spark, data_dir, outputs)
    lines = read_input(spark, data_dir, TEST)
    topic = FolderTopic(outputs.path("topic"))
    max_batch_size = max(1, lines.count() // _N_DELIVERIES)
    pace = pace or Pace(speedup=math.inf, messages_per_batch=max_batch_size)
    pace = replace(
        pace, messages_per_batch=min(pace.messages_per_batch, max_batch_size)
    )
    delivery_events, batch_events = [], {}

    def produce_messages(query: StreamingQuery) -> None:
        def record_committed_batches() -> None:
            for progress in query.recentProgress:
                if progress.numInputRows and progress.batchId not in batch_events:
                    start_seconds = datetime.fromisoformat(
                        progress.timestamp
                    ).timestamp()
                    end_time = datetime.fromtimestamp(
                        start_seconds + progress.batchDuration / 1000, UTC
                    )
                    batch_events[progress.batchId] = _make_event(
                        "stored", end_time, progress.numInputRows
                    )

        def on_delivery(n_messages: int) -> None:
            delivery_events.append(
                _make_event("delivered", datetime.now(UTC), n_messages)
            )
            if len(delivery_events) < _N_DELIVERIES:
                query.processAllAvailable()
            record_committed_batches()

        messages = to_unlabelled_messages(lines)
        replay(messages, topic, outputs.path("replay"), pace, on_delivery=on_delivery)
        query.processAllAvailable()
        record_committed_batches()

    outcomes = scoring.run_scorer(
        topic.stream(spark, headers=["line_id"]),
        model_dir,
        outputs.path("scorer"),
        Schedule(interval_seconds, run_seconds=0),
        meanwhile=produce_messages,
    )
    schema = "event STRING, at TIMESTAMP, n_messages BIGINT"
    outputs.report(
        "events",
        create_report_df(spark, [*delivery_events, *batch_events.values()], schema),
    )
    return outcomes.select(
        "line_id", "outcome", "features", "probability", "prediction"
    )


def biosignal_alarm_reasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Append each alarm's top three feature contributions, relative to the training means."""
    feature_values = profiling.explode_features(read_records(spark, data_dir, TRAIN))
    profile = profiling.summarise(feature_values, ["feature_no"], "n_records")
    train_means = [
        mean for _, mean in sorted(profile.select("feature_no", "mean_value").collect())
    ]
    valid_messages = parse_messages(
        read_input_stream(spark, data_dir, _MESSAGES_TABLE)
    ).accepted
    reasons = scoring.explain_alarms(
        valid_messages, read_model_history(spark, data_dir).current, train_means
    )
    columns = [
        "place",
        "feature_no",
        "feature_value",
        "train_mean",
        "contribution",
        "probability",
    ]
    sink_dir = Outputs(spark, output_dir).path("reasons")
    return append_rows(reasons.select(*_MESSAGE_KEY, *columns), sink_dir, schedule)


def biosignal_stream_rejects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Append invalid messages to a quarantine sink, preserving their raw payloads."""
    rejected = parse_messages(
        read_input_stream(spark, data_dir, _MESSAGES_TABLE)
    ).rejected
    return append_rows(
        rejected, Outputs(spark, output_dir).path("quarantine"), schedule
    )


def biosignal_stream_model_switch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Score each message with the model version that was active when it was sent.

    The model history is reloaded every micro-batch, so models saved during the run are picked up.
    """

    def score_batch(batch_df: DataFrame) -> DataFrame:
        scored = read_model_history(batch_df.sparkSession, data_dir).score_as_of(
            batch_df, "sent_at"
        )
        return scored.select(*_MESSAGE_KEY, "model_id", "probability", "prediction")

    return append_transformed_batches(
        parse_messages(read_input_stream(spark, data_dir, _MESSAGES_TABLE)).accepted,
        score_batch,
        "partition_no INT, msg_offset BIGINT, model_id BIGINT, probability DOUBLE, prediction INT",
        Outputs(spark, output_dir).path("scores"),
        schedule,
    )


def biosignal_stream_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Maintain each biosignal's running mean, stddev, min and max to compare with training data."""
    valid_messages = parse_messages(
        read_input_stream(create_aggregation_session(spark), data_dir, _MESSAGES_TABLE)
    ).accepted
    profile = profiling.summarise(
        profiling.explode_features(valid_messages), ["feature_no"], "n_messages"
    )
    return write_streaming_totals(
        profile, Outputs(spark, output_dir).path("profile"), schedule
    )


def biosignal_stream_hourly_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Maintain hourly counts of received, scored and high-risk messages."""
    messages = read_input_stream(
        create_aggregation_session(spark), data_dir, _MESSAGES_TABLE
    )
    outcomes = scoring.score_messages(
        messages, read_model_history(spark, data_dir).current
    )
    sink_dir = Outputs(spark, output_dir).path("hourly_risk")
    return write_streaming_totals(scoring.hourly_risk(outcomes), sink_dir, schedule)


def biosignal_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the messages and training data to indicate when to retrain."""
    valid_messages = parse_messages(
        read_input(spark, data_dir, _MESSAGES_TABLE)
    ).accepted
    return profiling.compute_feature_drift(
        read_records(spark, data_dir, TRAIN), valid_messages
    )


def mortality_stream_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Maintain the current model's confusion matrix over a stream of labelled test records."""
    test_stream = parse_records(
        read_input_stream(create_aggregation_session(spark), data_dir, TEST)
    ).accepted
    confusion_matrix = metrics.confusion_cells(
        read_model_history(spark, data_dir).current.score(test_stream)
    )
    return write_streaming_totals(
        confusion_matrix, Outputs(spark, output_dir).path("accuracy"), schedule
    )


def mortality_train_publish_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline: fit and save a model, publish the test file and score the stream.

    Each model version scores the topic from the earliest offset into its own output directory.
    """
    outputs = Outputs(spark, output_dir)
    train = outputs.load("records", parse_records(read_input(spark, data_dir, TRAIN)))
    fit_results = fit_logistic(train, [RIDGE_PARAMS])
    if not fit_results:
        schema = (
            "line_id BIGINT, features ARRAY<DOUBLE>, probability DOUBLE, prediction INT"
        )
        return create_report_df(spark, [], schema)
    model_dir = outputs.path("model")
    topic = FolderTopic(outputs.path("topic"))
    version = fit_results[0].model.save(spark, model_dir)
    run_publisher(spark, input_path(data_dir, TEST), topic, sender=TEST)
    scorer_dir = outputs.path(f"scorer-{version}")
    return _select_scores(
        run_topic_scorer(spark, topic, model_dir, scorer_dir, schedule=None),
        ["line_id"],
    )


def _create_message_relay(
    spark: SparkSession, data_dir: str, outputs: Outputs, n_deliveries: int
) -> tuple[FolderTopic, TopicRelay]:
    """Create a topic and a relay that stages the stored messages not yet published to it."""
    topic = FolderTopic(outputs.path("topic"))
    relay = TopicRelay(spark, topic)
    relay.take_in(
        read_input_stream(spark, data_dir, _MESSAGES_TABLE),
        n_deliveries,
        outputs.path("relay"),
    )
    return topic, relay


def _make_event(event_type: str, at: datetime, n_messages: int) -> dict:
    _log.info("%s %d messages at %s", event_type, n_messages, at.isoformat())
    return {"event": event_type, "at": at, "n_messages": n_messages}


def _publish_current_model(spark: SparkSession, data_dir: str, outputs: Outputs) -> str:
    read_model_history(spark, data_dir).current.save(spark, outputs.path("model"))
    return outputs.path("model")


def _select_scores(outcomes: DataFrame, key: Sequence[str]) -> DataFrame:
    scored = outcomes.filter("outcome = 'scored'")
    return scored.select(*key, "features", "probability", "prediction")
