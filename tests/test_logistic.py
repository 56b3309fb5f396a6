"""Test logistic regression optimality conditions, parity with Spark ML, and the training job."""

from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from tablelearn.operators import blocks
from tablelearn.operators.logistic import fold_auc
from tablelearn.operators.logistic.census import FeatureStats
from tablelearn.operators.logistic.fitting import Hyperparams, fit_logistic
from tablelearn.operators.logistic.model import LogisticModel
from tablelearn.operators.logistic.record_blocks import open_records
from tablelearn.operators.records import SharedRecordsError
from tablelearn.plans import biosignals, biosignals_sql, icu, icu_sql, mortality
from tablelearn.sources.tables import read_table
from tests import brute_force, odd_tables
from tests.support import (
    parametrize_data_dirs,
    run_sql,
    run_sql_to_pandas,
    to_pandas,
    write_data_folder,
)

TRAIN, TEST = (f"{icu_sql.WITH_RECORDS} FROM {name}" for name in ("train", "test"))


def load_training_arrays(statement, data_dir):
    records = run_sql_to_pandas(statement, data_dir)
    return np.stack(records.features), records.label.to_numpy(), records.fold.to_numpy()


def fit_l2_logistic(features, labels, reg_param):
    """Return the intercept and coefficients of an L2-regularised fit using Newton's method."""
    design = np.column_stack(
        [np.ones(len(labels)), features * (np.ptp(features, axis=0) > 0)]
    )
    ridge = np.diag(reg_param * design.var(axis=0, ddof=1))
    weights = np.zeros(design.shape[1])
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        hessian = (
            design.T * (probabilities * (1 - probabilities)) @ design / len(labels)
            + ridge
        )
        gradient = (probabilities - labels) @ design / len(labels) + ridge @ weights
        weights -= np.linalg.lstsq(hessian, gradient)[0]
    return weights[0], weights[1:]


def assert_optimal(fit, reg_param, elastic_net, features, labels):
    stddevs = features.std(axis=0, ddof=1)
    margins = fit.intercept + features @ fit.coefficients
    scaled_coefs = fit.coefficients * stddevs
    l1_reg = reg_param * elastic_net
    penalty = (
        l1_reg * np.abs(scaled_coefs).sum()
        + (reg_param - l1_reg) * scaled_coefs @ scaled_coefs / 2
    )
    loss = np.logaddexp(0, margins * (1 - 2 * labels)).mean()
    assert fit.objective == pytest.approx(loss + penalty, abs=1e-10)

    residuals = 1 / (1 + np.exp(-margins)) - labels
    has_variance = stddevs > 0
    assert not np.any(np.array(fit.coefficients)[~has_variance])
    assert residuals.mean() == pytest.approx(0, abs=1e-5)
    standardised = (features - features.mean(axis=0))[:, has_variance] / stddevs[
        has_variance
    ]
    gradient = (
        residuals @ standardised / len(labels)
        + (reg_param - l1_reg) * scaled_coefs[has_variance]
    )
    expected_gradient = np.where(
        scaled_coefs[has_variance],
        -l1_reg * np.sign(scaled_coefs[has_variance]),
        gradient.clip(-l1_reg, l1_reg),
    )
    assert gradient == pytest.approx(expected_gradient, abs=1e-5)


@parametrize_data_dirs("odd", "medium")
def test_ridge_fit_is_optimal(spark, data_dir):
    features, labels, _ = load_training_arrays(TRAIN, data_dir)
    (fit,) = mortality.logistic_ridge_fit(spark, data_dir).collect()
    assert (fit.n_records, fit.n_positives) == (len(labels), labels.sum())
    assert_optimal(fit, 0.01, 0, features, labels)


@parametrize_data_dirs("odd", "medium")
def test_regularisation_path_fits_are_optimal(spark, data_dir):
    features, labels, _ = load_training_arrays(TRAIN, data_dir)
    fits = sorted(mortality.logistic_penalty_path(spark, data_dir).collect())
    assert [fit[1:3] for fit in fits] == list(
        product([0.01, 0.03, 0.05, 0.1], [0, 0.5, 0.8, 1])
    )
    for fit in fits:
        assert fit.n_nonzero == np.count_nonzero(fit.coefficients)
        assert_optimal(fit, fit.reg_param, fit.elastic_net, features, labels)


def test_fits_match_models_loaded_from_spark_ml(spark, small_dir, tmp_path):
    records = spark.createDataFrame(run_sql(TRAIN, small_dir))
    param_grid = [Hyperparams(0.05, 0.5), Hyperparams(0.1, fit_intercept=False)]
    vectors = records.withColumn(
        "features", array_to_vector(records.features)
    ).coalesce(1)
    for i, (params, fit) in enumerate(
        zip(param_grid, fit_logistic(records, param_grid))
    ):
        options = dict(zip(["regParam", "elasticNetParam", "fitIntercept"], params))
        LogisticRegression(**options, tol=1e-10).fit(vectors).save(f"{tmp_path}/{i}")
        spark_ml_model = LogisticModel.load(spark, f"{tmp_path}/{i}")
        assert fit.model.coefficients == pytest.approx(
            spark_ml_model.coefficients, rel=1e-2, abs=1e-4
        )
        assert fit.model.intercept == pytest.approx(spark_ml_model.intercept, rel=1e-2)


def test_partial_sums_over_collect_limit_are_aggregated_by_shuffle(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(blocks, "COLLECTED_BYTES", 0)
    (fit,) = mortality.logistic_ridge_fit(spark, odd_dir).collect()
    assert_optimal(fit, 0.01, 0, *load_training_arrays(TRAIN, odd_dir)[:2])


@parametrize_data_dirs("odd", "medium")
def test_cross_validation_matches_per_fold_fits(spark, data_dir):
    features, labels, folds = load_training_arrays(TRAIN, data_dir)
    report = sorted(mortality.logistic_cv_report(spark, data_dir).collect())
    param_grid = product(
        [1, 5, 10, 15], [0.01, 0.03, 0.05, 0.1], [False, True], [0, 0.5, 0.8, 1]
    )
    assert [row[:5] for row in report] == [
        (i, *params) for i, params in enumerate(param_grid)
    ]
    assert [row for row in report if row.is_best] == [
        max(report, key=lambda row: row.cv_auc)
    ]
    holdout_masks = [
        folds == fold for fold in range(10) if len(set(labels[folds == fold])) == 2
    ]
    assert {row.n_folds for row in report} == {len(holdout_masks)}
    for row in report:
        if (row.max_iter, row.fit_intercept, row.elastic_net) == (15, True, 0):
            fits = [
                fit_l2_logistic(features[~mask], labels[~mask], row.reg_param)
                for mask in holdout_masks
            ]
            aucs = [
                brute_force.compute_roc_auc(
                    labels[mask], brute_force.margins(features[mask], *fit)
                )
                for mask, fit in zip(holdout_masks, fits)
            ]
            assert row.cv_auc == pytest.approx(np.mean(aucs), abs=2e-5)


@pytest.mark.parametrize(
    ("n_tasks", "sampled_per_range"), [(1, 1), (1, 1_000), (40, 1_000)]
)
def test_held_out_aucs_are_exact_for_any_score_partitioning(
    spark, odd_dir, monkeypatch, configure, n_tasks, sampled_per_range
):
    configure("spark.sql.shuffle.partitions", n_tasks)
    monkeypatch.setattr(fold_auc, "_SAMPLED_PER_RANGE", sampled_per_range)
    features, labels, folds = load_training_arrays(TRAIN, odd_dir)
    records = spark.createDataFrame(run_sql(TRAIN, odd_dir))
    stats = FeatureStats.of(records)
    models = [
        LogisticModel(0, row[-1]) for row in odd_tables.TABLES["mortality_models"]
    ]
    cases = list(product(models, stats.usable_folds()))
    with open_records(records, stats) as record_blocks:
        actual = fold_auc.compute_held_out_aucs(record_blocks, *zip(*cases))
    for auc, (model, fold) in zip(actual, cases, strict=True):
        scores = brute_force.margins(features[folds == fold], 0, model.coefficients)
        assert auc == pytest.approx(
            brute_force.compute_roc_auc(labels[folds == fold], scores)
        )


@parametrize_data_dirs("odd", "medium")
def test_training_job_saves_best_model_and_evaluates_on_test_set(
    spark, data_dir, tmp_path
):
    (row,) = mortality.mortality_training_job(spark, data_dir, str(tmp_path)).collect()
    saved_model = LogisticModel.load(spark, f"{tmp_path}/model")
    assert saved_model == LogisticModel(row.intercept, row.coefficients)
    best = read_table(spark, f"{tmp_path}/reports/settings").where("is_best").first()
    assert row[2:7] == (*best[1:5], best.cv_auc)

    train, (features, labels, _) = load_training_arrays(TRAIN, data_dir)[
        :2
    ], load_training_arrays(TEST, data_dir)
    margins = brute_force.margins(features, row.intercept, row.coefficients)
    assert (row.n_train, row.n_test) == (len(train[1]), len(labels))
    assert row.accuracy == pytest.approx(np.mean((margins > 0) == labels))
    assert row.true_negative_share == pytest.approx(
        np.mean((margins <= 0) & (labels == 0))
    )
    assert row.test_auc == pytest.approx(brute_force.compute_roc_auc(labels, margins))
    if row.n_train >= 2_000:
        ridge_margins = brute_force.margins(features, *fit_l2_logistic(*train, 0.01))
        assert row.test_auc >= brute_force.compute_roc_auc(labels, ridge_margins) - 0.03


def test_pipeline_scores_all_valid_messages_with_optimal_model(spark, odd_dir):
    scores = to_pandas(biosignals.mortality_train_publish_score(spark, odd_dir))
    expected_sql = f"""
        WITH biosignal_messages AS (
            SELECT 0 AS partition_no, line_id AS msg_offset, 0 AS sent_at, payload
            FROM ({biosignals_sql.UNLABELLED_MESSAGES})
        ) FROM ({biosignals_sql.MESSAGE_SCORES}) ORDER BY msg_offset"""
    expected = run_sql_to_pandas(expected_sql, odd_dir)
    scores = scores.sort_values("line_id")
    assert scores.line_id.tolist() == expected.msg_offset.tolist()
    assert (np.stack(scores.features) == np.stack(expected.features)).all()
    optimum = fit_l2_logistic(*load_training_arrays(TRAIN, odd_dir)[:2], 0.01)
    margins = brute_force.margins(np.stack(expected.features), *optimum)
    assert scores.probability.to_numpy() == pytest.approx(
        1 / (1 + np.exp(-margins)), abs=1e-4
    )
    assert (scores.prediction == (scores.probability > 0.5)).all()


@pytest.mark.parametrize(
    "query",
    [
        mortality.logistic_ridge_fit,
        mortality.logistic_penalty_path,
        mortality.mortality_training_job,
        biosignals.mortality_train_publish_score,
    ],
)
@pytest.mark.parametrize("n_survivors", [0, 30])
def test_no_model_is_fitted_without_both_classes(spark, tmp_path, query, n_survivors):
    lines = odd_tables.assign_line_ids(
        [f"0{line[1:]}" for line in odd_tables.generate_stay_lines(n_survivors, 0)]
    )
    data_dir = write_data_folder(tmp_path, dict.fromkeys(icu.SOURCES, lines))
    assert query(spark, data_dir).isEmpty()


def test_no_hyperparams_are_selected_without_usable_folds(spark, empty_dir):
    report = mortality.logistic_cv_report(spark, empty_dir).collect()
    assert [row[5:] for row in report] == [(0, None, False)] * 128


def test_train_test_overlap_raises_when_refuse_is_set(spark, odd_dir):
    with pytest.raises(SharedRecordsError):
        icu.icu_train_test_overlap(spark, odd_dir, refuse=True)
