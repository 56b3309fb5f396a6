"""Test streaming queries that receive new input between or during runs."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tablelearn.operators.parsing import to_unlabelled_messages
from tablelearn.plans import (
    biosignals,
    biosignals_sql,
    icu,
    rating_files,
    rating_files_sql,
)
from tablelearn.sources.files import Folder
from tablelearn.sources.schemas import LINES_SCHEMA
from tablelearn.sources.tables import read_table
from tablelearn.streaming import scoring
from tablelearn.streaming.runs import Schedule
from tablelearn.streaming.sinks import append_rows, create_aggregation_session
from tablelearn.streaming.topics import DeliveryId, FolderTopic
from tests.odd_tables import TABLES
from tests.support import (
    add_input_file,
    assert_same_table,
    create_df,
    collect_sorted_rows,
    run_sql,
    write_data_folder,
)

MESSAGES_TABLE = "biosignal_messages"
MERGE_CASE = (
    rating_files.rating_lines_stream_merge,
    rating_files_sql.CLEAN_RATINGS_FROM_LINES,
)
RESTART_CASE = biosignals.biosignal_scoring_restart, biosignals_sql.MESSAGE_OUTCOMES


def write_partial_input(table, tmp_path, n_files=1):
    return write_data_folder(
        tmp_path / "in", TABLES | {table: TABLES[table][:40]}, n_files
    )


@pytest.mark.parametrize(
    ("query", "statement", "table", "n_files"),
    [
        *((*MERGE_CASE, "rating_lines", n_files) for n_files in (1, 2, 3)),
        *((*RESTART_CASE, MESSAGES_TABLE, n_files) for n_files in (1, 2, 3)),
        (
            biosignals.biosignal_publish_job,
            biosignals_sql.UNLABELLED_MESSAGES,
            icu.TEST,
            1,
        ),
        (
            biosignals.biosignal_paced_replay,
            biosignals_sql.REPLAY_SCHEDULE,
            icu.TEST,
            1,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", str(value).strip()[:4]),
)
def test_rerun_ingests_new_file_without_duplicates(
    spark, tmp_path, query, statement, table, n_files
):
    data_dir = write_partial_input(table, tmp_path, n_files)
    assert_same_table(
        query(spark, data_dir, f"{tmp_path}/out"), run_sql(statement, data_dir)
    )
    add_input_file(data_dir, table, TABLES[table][40:])
    assert_same_table(
        query(spark, data_dir, f"{tmp_path}/out"), run_sql(statement, data_dir)
    )


def test_resumed_merge_keeps_original_slice_count(spark, tmp_path):
    query, statement = MERGE_CASE
    data_dir = write_partial_input("rating_lines", tmp_path)
    query(spark, data_dir, f"{tmp_path}/out", n_batches=2)
    add_input_file(data_dir, "rating_lines", TABLES["rating_lines"][40:])
    actual = query(spark, data_dir, f"{tmp_path}/out", n_batches=1)
    assert_same_table(actual, run_sql(statement, data_dir))


def test_scoring_restart_stops_with_backlog_and_ends_with_noop_run(
    spark, tmp_path, monkeypatch
):
    run_scorer, counts = scoring.run_scorer, []

    def run_and_record_counts(*args):
        outcomes = run_scorer(*args)
        topic_messages = FolderTopic(f"{tmp_path}/out/topic").delivered(spark)
        counts.append((outcomes.count(), topic_messages.count()))
        return outcomes

    monkeypatch.setattr(scoring, "run_scorer", run_and_record_counts)
    data_dir = write_partial_input(MESSAGES_TABLE, tmp_path)
    for _ in range(2):
        biosignals.biosignal_scoring_restart(spark, data_dir, f"{tmp_path}/out")
    assert 0 < counts[0][0] < counts[0][1] == 40
    assert counts[1:] == [(40, 40)] * 5


def test_timed_run_processes_live_input_and_runs_for_full_duration(
    spark, odd_dir, capsys
):
    assert biosignals.biosignal_timed_run.__defaults__[-1] == Schedule(2, 240)
    start_time = time.monotonic()
    actual = biosignals.biosignal_timed_run(spark, odd_dir, schedule=Schedule(1, 16))
    assert 16 <= time.monotonic() - start_time < 60
    assert capsys.readouterr().out.count("Batch ") >= 3
    assert_same_table(actual, run_sql(biosignals_sql.MESSAGE_SCORES, odd_dir))


def test_live_scorer_writes_batches_while_producer_is_publishing(spark, tmp_path):
    data_dir = write_partial_input(icu.TEST, tmp_path)
    output_dir = f"{tmp_path}/out"
    biosignals.biosignal_live_job(spark, data_dir, output_dir, interval_seconds=0.1)
    events = read_table(spark, f"{output_dir}/reports/events").collect()
    delivered, stored = (
        [e for e in events if e.event == name] for name in ("delivered", "stored")
    )
    assert (
        sum(e.n_messages for e in delivered) == sum(e.n_messages for e in stored) == 40
    )
    assert sum(batch.at < max(e.at for e in delivered) for batch in stored) >= 2

    add_input_file(data_dir, icu.TEST, TABLES[icu.TEST][40:])
    actual = biosignals.biosignal_live_job(
        spark, data_dir, output_dir, interval_seconds=0.1
    )
    assert_same_table(actual, run_sql(biosignals_sql.LINE_OUTCOMES, data_dir))


def test_retrained_pipeline_scores_each_line_once_with_new_model(
    spark, odd_dir, tmp_path
):
    pipeline = biosignals.mortality_train_publish_score
    data_dir = write_partial_input(icu.TRAIN, tmp_path)
    initial_scores = collect_sorted_rows(
        pipeline(spark, data_dir, f"{tmp_path}/out").select("line_id", "probability")
    )
    add_input_file(data_dir, icu.TRAIN, TABLES[icu.TRAIN][40:])
    rescored_df = pipeline(spark, data_dir, f"{tmp_path}/out")
    assert_same_table(rescored_df, pipeline(spark, odd_dir).toArrow())
    assert (
        collect_sorted_rows(rescored_df.select("line_id", "probability"))
        != initial_scores
    )


def test_retried_publish_is_consumed_exactly_once(spark, tmp_path, monkeypatch):
    topic = FolderTopic(f"{tmp_path}/topic")
    messages = spark.range(10).selectExpr(
        "id AS line_id", "binary(string(id)) AS payload"
    )

    def consume_and_count():
        return append_rows(topic.stream(spark), f"{tmp_path}/reader").count()

    def raise_connection_error(*_):
        raise ConnectionError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "move", raise_connection_error)
        topic.publish(messages, DeliveryId("ward", 0))
    assert list(Path(topic.path).rglob("*.parquet")) and consume_and_count() == 0
    for _ in range(2):
        topic.publish(messages, DeliveryId("ward", 0))
    assert consume_and_count() == topic.delivered(spark).count() == 10


@pytest.mark.parametrize(
    ("separator", "line"),
    [
        (" ", " 1 2  3"),
        ("\t", "\t1 2\t\t3 "),
        ("", "1 2 3"),
        (",", " ,1, 2,,3"),
        (", ", "1,2 , 3"),
    ],
)
def test_label_is_stripped_for_any_separator(spark, separator, line):
    messages = to_unlabelled_messages(
        create_df(spark, [(0, line)], LINES_SCHEMA), separator
    )
    assert collect_sorted_rows(messages) == [(0, b"2 3")]


def test_model_saved_mid_run_scores_subsequent_messages(spark, tmp_path):
    (*_, sent_at, payload), model = (
        TABLES[MESSAGES_TABLE][3],
        TABLES["mortality_models"][0],
    )
    tables = {MESSAGES_TABLE: [(0, 0, sent_at, payload)], "mortality_models": [model]}
    data_dir = write_data_folder(tmp_path / "in", tables, 1)
    batches_dir = tmp_path / "scores/batches"

    def wait_for_batches(n_batches):
        while (
            len(list(batches_dir.glob("*/*/_SUCCESS"))) < n_batches
            and not future.done()
        ):
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        args = (
            spark,
            data_dir,
            str(tmp_path),
            Schedule(0.2, run_seconds=120, max_batches=2),
        )
        future = pool.submit(biosignals.biosignal_stream_model_switch, *args)
        wait_for_batches(1)
        add_input_file(data_dir, "mortality_models", [(1, sent_at, 0.0, [0.0] * 21)])
        add_input_file(data_dir, MESSAGES_TABLE, [(0, 1, sent_at, payload)])
    assert collect_sorted_rows(future.result().select("msg_offset", "model_id")) == [
        (0, model[0]),
        (1, 1),
    ]


def test_aggregation_session_is_isolated_and_inherits_config(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    agg_session = create_aggregation_session(spark)
    assert agg_session.conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"
    assert [
        s.conf.get("spark.sql.shuffle.partitions") for s in (agg_session, spark)
    ] == ["2", "8"]


def test_aggregation_session_is_created_after_builder_changes_static_config(
    spark, tmp_path
):
    config_key = "spark.checkpoint.dir"
    original_value = spark.conf.get(config_key)
    try:
        modified_session = spark.builder.config(config_key, str(tmp_path)).getOrCreate()
        assert (
            create_aggregation_session(modified_session).conf.get(
                "spark.sql.shuffle.partitions"
            )
            == "2"
        )
    finally:
        spark.builder.config(config_key, original_value).getOrCreate()
