"""Train logistic regression mortality models on the ICU data and evaluate saved models."""

from collections.abc import Iterator
from dataclasses import asdict
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col, explode, expr, lit

from tablelearn.operators import metrics, records, roc
from tablelearn.operators.concurrency import run_concurrently
from tablelearn.operators.logistic.census import FeatureStats
from tablelearn.operators.logistic.fitting import Hyperparams, fit_logistic
from tablelearn.operators.logistic.model import (
    LogisticModel,
    ModelHistory,
    logistic_model_folder,
)
from tablelearn.operators.logistic.tuning import ParamGrid, search_by_folds
from tablelearn.plans.icu import (
    SOURCES,
    TEST,
    TRAIN,
    load_records,
    read_train_and_test,
    read_records,
)
from tablelearn.plans.outputs import Outputs
from tablelearn.sources.inputs import input_path, read_input, read_lines
from tablelearn.sources.scratch import materialize, new_folder
from tablelearn.sources.tables import BatchTable, create_report_df

__all__ = [
    "mortality_training_job",
    "logistic_ridge_fit",
    "logistic_penalty_path",
    "logistic_cv_report",
    "mortality_model_save_load",
    "mortality_batch_scores",
    "mortality_confusion_matrix",
    "mortality_calibration",
    "mortality_auc_exact",
    "mortality_auc_approx",
    "mortality_roc_curve",
    "mortality_alarm_levels",
    "mortality_best_model_by_folds",
]

# Default hyperparameters, used when no grid search is run.
RIDGE_PARAMS = Hyperparams(reg_param=0.01)

# Target sensitivities (fraction of deaths detected) for the alarm thresholds.
SENSITIVITIES = (0.5, 0.8, 0.9, 0.95, 0.99)

_TERMS_PER_BATCH = 100_000

_WEIGHTS_SCHEMA = "intercept DOUBLE, coefficients ARRAY<DOUBLE>"
_BEST_MODEL_SCHEMA = (
    "n_train BIGINT, n_test BIGINT, max_iter INT, reg_param DOUBLE, fit_intercept BOOLEAN, "
    f"elastic_net DOUBLE, cv_auc DOUBLE, {_WEIGHTS_SCHEMA}, "
    "accuracy DOUBLE, true_negative_share DOUBLE, test_auc DOUBLE"
)


def mortality_training_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune with ten-fold cross-validation, save the best model and evaluate it on the test set."""
    return run_training(
        spark, *(input_path(data_dir, name) for name in SOURCES), output_dir
    )


def run_training(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_dir: str | None,
    model_dir: str | None = None,
    grid: ParamGrid = ParamGrid(),
    refuse_shared: bool = False,
    export_dir: str | None = None,
) -> DataFrame:
    """Tune on the training set, save the best model and return its parameters and test metrics.

    Saves the model to ``model_dir`` (default: ``model`` in the output directory). If no fold has
    both labels, no model is selected and the result is empty. ``refuse_shared`` fails the run on
    train/test overlap. If ``export_dir`` is set, the model is exported there in Spark ML format.
    """
    outputs = Outputs(spark, output_dir)
    model_dir = model_dir or outputs.path("model")
    LogisticModel.check_target(spark, model_dir)
    if export_dir:
        LogisticModel.check_export_target(spark, export_dir)
    lines = [read_lines(spark, path) for path in (train_path, test_path)]
    records_df, counts = load_records(*lines, outputs)
    train, test = (records_df.filter(col("source_name") == name) for name in SOURCES)
    if refuse_shared:
        records.refuse_shared(train, test)

    search = search_by_folds(records.assign_record_folds(train), grid)
    outputs.report("settings", search.report)
    if search.model is None:
        return outputs.report_rows("winner", [], _BEST_MODEL_SCHEMA)
    search.model.save(spark, model_dir)
    if export_dir:
        search.model.export(spark, export_dir)

    scored = search.model.score(test)
    confusion, auc_row = run_concurrently(
        spark,
        metrics.confusion_counts(scored).first,
        roc.exact_area(scored, "risk", ["source_name"]).first,
    )
    summary = {
        "n_train": counts[TRAIN],
        "n_test": counts[TEST],
        **search.best,
        **asdict(search.model),
        **confusion.asDict(),
        "test_auc": auc_row and auc_row.auc,
    }
    return outputs.report_rows("winner", [summary], _BEST_MODEL_SCHEMA)


def logistic_ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model to convergence on the training set with a small L2 penalty."""
    train = materialize(read_records(spark, data_dir, TRAIN))
    stats = FeatureStats.of(train)
    counts = {"n_records": stats.n_records, "n_positives": stats.n_positives}
    rows = (
        {**counts, "objective": fit.objective, **asdict(fit.model)}
        for fit in fit_logistic(train, [RIDGE_PARAMS], stats)
    )
    schema = (
        f"n_records BIGINT, n_positives BIGINT, objective DOUBLE, {_WEIGHTS_SCHEMA}"
    )
    return create_report_df(spark, rows, schema)


def logistic_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularization path: converged weights and sparsity for the 16 grid penalties."""
    param_sets = ParamGrid(fit_intercepts=[True]).settings()
    fits = fit_logistic(materialize(read_records(spark, data_dir, TRAIN)), param_sets)
    rows = (
        {
            "setting_no": setting_no,
            **params._asdict(),
            "objective": fit.objective,
            "n_nonzero": sum(coef != 0 for coef in fit.model.coefficients),
            **asdict(fit.model),
        }
        for setting_no, (params, fit) in enumerate(zip(param_sets, fits))
    )
    return create_report_df(
        spark,
        rows,
        "setting_no INT, reg_param DOUBLE, elastic_net DOUBLE, objective DOUBLE, n_nonzero INT, "
        + _WEIGHTS_SCHEMA,
    )


def logistic_cv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean ten-fold cross-validation ROC AUC for 128 hyperparameter combinations."""
    train_with_folds = materialize(
        records.assign_record_folds(read_records(spark, data_dir, TRAIN))
    )
    return search_by_folds(train_with_folds).report


def mortality_model_save_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each saved model to the scorer's directory, reload it and return its weights."""
    model_dir = Outputs(spark, output_dir).path("model")
    model_folder = logistic_model_folder(spark, model_dir)
    history = read_model_history(spark, data_dir)

    def round_trip_models() -> Iterator[dict]:
        for model_id, model in history:
            model_folder.save(asdict(model))
            yield {"model_id": model_id, **asdict(LogisticModel.load(spark, model_dir))}

    schema = f"model_id BIGINT, {_WEIGHTS_SCHEMA}"
    models_per_batch = max(
        1, _TERMS_PER_BATCH // (1 + len(history.current.coefficients))
    )
    weights_table = BatchTable(spark, new_folder(spark, "loaded"))
    for batch_id, rows in enumerate(batched(round_trip_models(), models_per_batch)):
        weights_table.append(batch_id, create_report_df(spark, rows, schema))
    return (
        weights_table.read(schema)
        .selectExpr("model_id", "posexplode(array_prepend(coefficients, intercept))")
        .selectExpr("model_id", "pos - 1 AS term_no", "col AS weight")
    )


def mortality_batch_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every test record with the current model and write the results."""
    scored = read_model_history(spark, data_dir).current.score(
        read_records(spark, data_dir, TEST)
    )
    return Outputs(spark, output_dir).write(
        "scores",
        scored.select("line_id", "label", "margin", "probability", "prediction"),
    )


def mortality_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's confusion matrix and accuracy on the test set."""
    history = read_model_history(spark, data_dir)
    scored = history.score_with_each(read_records(spark, data_dir, TEST))
    all_model_scores = metrics.with_empty_groups(scored, history.ids)
    return metrics.confusion_counts(all_model_scores, ["model_id"])


def mortality_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's calibration: predicted vs. observed mortality on the test set."""
    scored = read_model_history(spark, data_dir).score_with_each(
        read_records(spark, data_dir, TEST)
    )
    return metrics.compute_calibration(scored, ["model_id"])


def mortality_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's exact ROC AUC on the test set."""
    history = read_model_history(spark, data_dir)
    scored = history.score_with_each(read_records(spark, data_dir, TEST))
    all_model_scores = metrics.with_empty_groups(scored, history.ids)
    return roc.exact_area(all_model_scores, "risk", ["model_id"])


def mortality_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each saved model's training and test ROC AUC to within 0.003 in a single scan."""
    history = read_model_history(spark, data_dir)
    scored = history.score_with_each(read_train_and_test(spark, data_dir).accepted)
    groups = history.ids.withColumn("source_name", explode(lit(list(SOURCES))))
    return roc.estimate_auc(
        metrics.with_empty_groups(scored, groups), "risk", groups.columns
    )


def mortality_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's full test set ROC curve, for choosing an alarm threshold."""
    history = read_model_history(spark, data_dir)
    scored = history.current.score(read_records(spark, data_dir, TEST))
    with_model_id = scored.withColumn("model_id", lit(history.current_id))
    return roc.curve(with_model_id, "margin", ["model_id"]).drop("model_id")


def mortality_alarm_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's margin thresholds and false alarms at 50-99% test sensitivity."""
    scored = read_model_history(spark, data_dir).score_with_each(
        read_records(spark, data_dir, TEST)
    )
    return roc.find_alarm_thresholds(scored, "margin", SENSITIVITIES, ["model_id"])


def mortality_best_model_by_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each saved model's ROC AUC across ten training folds and flag the best model."""
    history = read_model_history(spark, data_dir)
    scored = history.score_with_each(
        records.assign_record_folds(read_records(spark, data_dir, TRAIN))
    )
    groups = history.ids.selectExpr("*", "0 AS fold")
    summaries = materialize(
        roc.exact_area(
            metrics.with_empty_groups(scored, groups), "risk", groups.columns
        )
        .groupBy("model_id")
        .agg(
            expr("int(count(auc)) AS n_folds"),
            expr("avg(auc) AS mean_auc"),
            expr("min(auc) AS min_auc"),
            expr("max(auc) AS max_auc"),
        )
    )
    rounded_auc = bround("mean_auc", metrics.TIE_DECIMALS)
    best = (
        summaries.filter("n_folds > 0").orderBy(rounded_auc.desc(), "model_id").first()
    )
    return summaries.withColumn(
        "is_best", col("model_id").eqNullSafe(best and best.model_id)
    )


def read_model_history(spark: SparkSession, data_dir: str) -> ModelHistory:
    """Read the saved mortality models from ``data_dir``."""
    return ModelHistory(read_input(spark, data_dir, "mortality_models"))
