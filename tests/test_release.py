"""Tests for mortality model promotion after retraining and for export to Spark ML."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from tablelearn.operators.logistic.model import LogisticModel
from tablelearn.operators.logistic.tuning import ParamGrid
from tablelearn.plans import icu, icu_sql, mortality, mortality_release, mortality_sql
from tests import brute_force, odd_tables
from tests.support import (
    assert_same_table,
    parametrize_data_dirs,
    run_sql,
    run_sql_to_pandas,
    write_data_folder,
)

UNSEEN_RECORDS_SQL = f"""{icu_sql.WITH_RECORDS} FROM test
             WHERE line_id NOT IN (SELECT line_id FROM ({icu_sql.OVERLAPPING_RECORDS}))"""


@pytest.fixture(scope="module")
def useless_model_dir(spark, tmp_path_factory):
    models = {"mortality_models": [(1, odd_tables.DST_START_DATE, 0.0, [0.0] * 21)]}
    stays = (
        odd_tables.assign_line_ids(odd_tables.generate_stay_lines(300, seed))
        for seed in (1, 2)
    )
    tables = models | dict(zip(icu.SOURCES, stays))
    return write_data_folder(tmp_path_factory.mktemp("useless"), tables)


@parametrize_data_dirs("odd", "medium", "useless_model")
def test_promotion_matches_pairwise_auc_on_unseen_records(spark, data_dir, tmp_path):
    (row,) = mortality_release.mortality_retrain_promote_job(
        spark, data_dir, tmp_path
    ).collect()
    history = mortality.read_model_history(spark, data_dir)
    unseen = run_sql_to_pandas(UNSEEN_RECORDS_SQL, data_dir)
    candidate = LogisticModel(row.intercept, row.coefficients)
    features = np.stack(unseen.features)
    died = unseen.label.to_numpy() == 1
    models = candidate, history.current
    margins = (brute_force.margins(features, 0, model.coefficients) for model in models)
    new_concordance, old_concordance = (
        (np.sign(np.subtract.outer(m[died], m[~died])) + 1) / 2 for m in margins
    )
    auc_diffs = [(new_concordance - old_concordance).mean(axis) for axis in (0, 1)]
    std_error = sum(diffs.var(ddof=1) / len(diffs) for diffs in auc_diffs) ** 0.5
    n_overlapping = len(run_sql_to_pandas(icu_sql.OVERLAPPING_RECORDS, data_dir))
    assert row[:3] == (history.current_id, len(unseen), n_overlapping)
    assert row[5:8] == pytest.approx(
        (new_concordance.mean(), old_concordance.mean(), std_error)
    )
    assert row.promoted == (
        new_concordance.mean() - old_concordance.mean() > 1.96 * std_error
    )
    assert row.promoted or any(history.current.coefficients)
    assert LogisticModel.load(spark, tmp_path / "candidate") == candidate
    active_model = LogisticModel.load(spark, tmp_path / "model")
    assert active_model == (candidate if row.promoted else history.current)


def test_keeps_current_model_when_there_is_no_candidate(spark, empty_dir, tmp_path):
    assert mortality_release.mortality_retrain_promote_job(
        spark, empty_dir, tmp_path
    ).isEmpty()
    current_model = mortality.read_model_history(spark, empty_dir).current
    assert LogisticModel.load(spark, tmp_path / "model") == current_model


@parametrize_data_dirs("odd", "empty")
def test_exported_model_produces_same_scores_in_spark_ml(spark, data_dir):
    (row,) = mortality_release.mortality_model_export_job(spark, data_dir).collect()
    model_id, _, intercept, coefficients = odd_tables.TABLES["mortality_models"][0]
    assert row[:6] == (model_id, 2, 21, 0.5, intercept, coefficients)
    totals_sql = f"""SELECT count(*), count(*) FILTER (prediction = 1),
                        count(*) FILTER (prediction = label), avg(probability)
                 FROM ({mortality_sql.TEST_SCORES})"""
    assert row[6:] == pytest.approx(
        tuple(run_sql(totals_sql, data_dir).to_pylist()[0].values())
    )


def test_export_overwrites_previous_export_but_not_unrelated_files(
    spark, odd_dir, tmp_path
):
    export_dir = f"{tmp_path}/export"
    LogisticModel(1.0, [2.0]).export(spark, export_dir)
    paths = (f"{odd_dir}/{name}.parquet" for name in icu.SOURCES)
    grid = ParamGrid([1], [0.1], [True], [0])
    (best,) = mortality.run_training(
        spark, *paths, None, grid=grid, export_dir=export_dir
    ).collect()
    assert (
        list(LogisticRegressionModel.load(export_dir).coefficients) == best.coefficients
    )
    assert LogisticModel.load(spark, export_dir) == LogisticModel(
        best.intercept, best.coefficients
    )

    (tmp_path / "inputs" / "data").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        LogisticModel(1.0, [2.0]).export(spark, f"{tmp_path}/inputs")
    assert [path.name for path in (tmp_path / "inputs").iterdir()] == ["data"]


def test_repeated_saves_prune_old_versions_and_report_all_models(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(mortality, "_TERMS_PER_BATCH", 200)
    models = [
        (model_id, odd_tables.DST_START_DATE, model_id / 7, [model_id / 3] * 21)
        for model_id in range(30)
    ]
    data_dir = write_data_folder(tmp_path / "in", {"mortality_models": models})
    actual_df = mortality.mortality_model_save_load(spark, data_dir, str(tmp_path))
    assert_same_table(actual_df, run_sql(mortality_sql.MODEL_WEIGHTS, data_dir))
    assert len(list((tmp_path / "model").iterdir())) < 10


def test_each_loaded_model_is_materialized_as_one_row(spark, tmp_path):
    models = [
        (model_id, odd_tables.DST_START_DATE, -1.5, [i / 7 for i in range(21)])
        for model_id in range(3)
    ]
    data_dir = write_data_folder(tmp_path / "in", {"mortality_models": models})
    actual_df = mortality.mortality_model_save_load(spark, data_dir, str(tmp_path))
    assert_same_table(actual_df, run_sql(mortality_sql.MODEL_WEIGHTS, data_dir))
    assert spark.read.parquet(*actual_df.inputFiles()).count() == len(models)
