"""Tests that tables and models are replaced atomically and pre-existing files are never deleted."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tablelearn.operators.logistic.model import LogisticModel
from tablelearn.operators.network.model import Network
from tablelearn.plans import (
    icu,
    icu_sql,
    mortality,
    rating_files,
    rating_files_sql,
    ratings,
)
from tablelearn.sources import scratch
from tablelearn.sources.inputs import input_path, read_input
from tablelearn.sources.tables import BatchTable, Table, read_table
from tests import odd_tables
from tests.support import (
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    run_sql_to_pandas,
)


def snapshot_files(directory):
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def test_temporary_tables_cleans_up_only_its_own_scope(spark):
    existing_df = scratch.materialize_to_parquet(spark.range(1))
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.temporary_tables(spark):
        outer_df = scratch.materialize_to_parquet(spark.range(2))
        with pytest.raises(InterruptedError), scratch.temporary_tables(spark):
            scratch.materialize_to_parquet(spark.range(3))
            raise InterruptedError
        assert (
            len(set(checkpoint_dir.iterdir()) - paths_before) == 1
            and outer_df.count() == 2
        )
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert collect_sorted_rows(scratch.materialize_to_parquet(existing_df)) == [(0,)]


def test_table_overwrite_is_atomic(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(5))
    table.write(spark.range(2))
    with pytest.raises(PySparkException, match="made to fail"):
        table.write(
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('made to fail')) AS id"
            )
        )
    assert collect_sorted_rows(read_table(spark, str(tmp_path))) == [(0,), (1,)]
    assert (
        collect_sorted_rows(table.write(spark.range(1)))
        == collect_sorted_rows(table.read())
        == [(0,)]
    )


def test_prune_deletes_only_versions_written_by_same_instance(spark, tmp_path):
    Table(spark, str(tmp_path)).write(spark.range(1))
    reopened_table = Table(spark, str(tmp_path))
    reopened_table.write(spark.range(2))
    reopened_table.write(spark.range(3))
    reopened_table.prune(keep=1)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "version-000001",
        "version-000003",
    ]


def test_batch_append_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    assert table.read("id BIGINT").isEmpty()
    for batch_no in (0, 1, 1):
        table.append(batch_no, spark.range(batch_no, batch_no + 1))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_load_overwrites_previous_load_and_retains_all_lines(
    spark, small_dir, odd_dir, tmp_path
):
    for data_dir in (small_dir, odd_dir):
        icu.icu_records_load(spark, data_dir, str(tmp_path))
    stored_df = read_table(spark, f"{tmp_path}/records")
    sql_by_status = {"accepted": icu_sql.RECORDS, "quarantined": icu_sql.INVALID_LINES}
    for status, statement in sql_by_status.items():
        expected = run_sql(statement, odd_dir)
        assert_same_table(
            stored_df.where(stored_df.status == status).select(expected.column_names),
            expected,
        )
    counts_sql = f"SELECT source_name, count(*) AS n_records FROM ({icu_sql.RECORDS}) GROUP BY ALL"
    counts_df = read_table(spark, f"{tmp_path}/reports/record_counts")
    assert_same_table(counts_df, run_sql(counts_sql, odd_dir))


def test_accepted_and_rejected_lines_are_counted_per_input(spark, odd_dir, tmp_path):
    rating_files.recommender_rejected_lines(spark, odd_dir, str(tmp_path))
    rejected_counts = run_sql_to_pandas(
        rating_files_sql.MALFORMED_LINES, odd_dir
    ).source_name.value_counts()
    expected = [
        (name, len(odd_tables.TABLES[name]) - n, n)
        for name, n in rejected_counts.items()
    ]
    assert collect_sorted_rows(
        read_table(spark, f"{tmp_path}/reports/line_counts")
    ) == sorted(expected)


def test_invalid_ratings_are_quarantined(spark, odd_dir, tmp_path):
    ratings.ratings_clean(spark, odd_dir, str(tmp_path))
    reasons_df = (
        read_table(spark, f"{tmp_path}/quarantine/ratings").groupBy("reason").count()
    )
    assert dict(collect_sorted_rows(reasons_df)) == {
        "user id is missing": 2,
        "movie id is missing": 1,
        "rating is missing or not finite": 4,
    }


def test_personal_ratings_merge_is_idempotent(spark, odd_dir, tmp_path):
    merged_rows = collect_sorted_rows(
        ratings.ratings_merge_personal(spark, odd_dir, str(tmp_path))
    )
    personal_df = read_input(spark, odd_dir, "personal_ratings")
    rerun_df = ratings.run_personal_merge(personal_df, f"{tmp_path}/ratings")
    assert collect_sorted_rows(rerun_df) == [
        (*row[:3], row[2], "kept") for row in merged_rows
    ]


def test_model_save_rejects_path_with_unrelated_files(spark, odd_dir, tmp_path):
    (tmp_path / "train.txt").write_text("precious")
    files_before = snapshot_files(tmp_path)
    model = LogisticModel(0.0, [1.0])
    for target in (tmp_path, tmp_path / "train.txt"):
        with pytest.raises(FileExistsError):
            model.save(spark, str(target))
    with pytest.raises(FileExistsError):
        paths = [input_path(odd_dir, name) for name in icu.SOURCES]
        mortality.run_training(spark, *paths, None, model_dir=str(tmp_path))
    assert snapshot_files(tmp_path) == files_before


def test_model_load_requires_committed_version_of_matching_type(spark, tmp_path):
    first = LogisticModel(0.1 + 0.2, [1e-300, 0.0])
    second = LogisticModel(2.0, [3.0])
    with pytest.raises(FileNotFoundError):
        LogisticModel.load(spark, str(tmp_path))
    first.save(spark, str(tmp_path))
    second.save(spark, str(tmp_path))
    assert LogisticModel.load(spark, str(tmp_path)) == second
    (tmp_path / "logistic-000002" / "_SUCCESS").unlink()
    assert LogisticModel.load(spark, str(tmp_path)) == first
    with pytest.raises(FileNotFoundError):
        Network.load(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        Network.check_target(spark, str(tmp_path))


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_CONF_KEY)
    paths_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    assert scratch.materialize(spark.range(3)).count() == 3
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) > paths_before
    assert scratch.new_folder(spark, "output").startswith(checkpoint_dir)


def test_cluster_requires_configured_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_CONF_KEY):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=stub_context, conf={}))
