"""Mortality model release jobs: retraining, promotion and export to Spark ML."""

from dataclasses import asdict

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr

from tablelearn.operators import records, roc
from tablelearn.operators.logistic.fitting import fit_logistic
from tablelearn.operators.logistic.model import LogisticModel, ModelHistory
from tablelearn.plans.icu import SOURCES, TEST, load_records, read_records
from tablelearn.plans.mortality import RIDGE_PARAMS, read_model_history
from tablelearn.plans.outputs import Outputs
from tablelearn.sources.inputs import input_path, read_lines
from tablelearn.sources.scratch import materialize

__all__ = ["mortality_retrain_promote_job", "mortality_model_export_job"]

# AUC improvement required for promotion, in standard errors (one-sided 2.5% significance level).
PROMOTION_Z_THRESHOLD = 1.96

_COMPARISON_SCHEMA = (
    "current_id BIGINT, n_test BIGINT, n_overlap BIGINT, intercept DOUBLE, "
    "coefficients ARRAY<DOUBLE>, candidate_auc DOUBLE, current_auc DOUBLE, std_error DOUBLE, "
    "promoted BOOLEAN"
)
_EXPORT_SCHEMA = (
    "model_id BIGINT, n_classes INT, n_features INT, threshold DOUBLE, intercept DOUBLE, "
    "coefficients ARRAY<DOUBLE>, n_records BIGINT, n_flagged BIGINT, n_correct BIGINT, "
    "mean_probability DOUBLE"
)


def mortality_retrain_promote_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a candidate and promote it only if it significantly improves the test AUC."""
    paths = (input_path(data_dir, name) for name in SOURCES)
    return run_retraining(
        spark, *paths, read_model_history(spark, data_dir), output_dir
    )


def run_retraining(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    history: ModelHistory,
    output_dir: str | None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a candidate and return a one-row ROC AUC comparison with the current model.

    Test records that also occur in the training set are excluded, since the leakage would favour
    the candidate. The candidate and the comparison are saved regardless of promotion. The serving
    directory ``model_dir`` (default: ``model`` in the output directory) receives the current model,
    then the candidate if promoted. The result is empty unless the training set has both classes.
    """
    outputs = Outputs(spark, output_dir)
    model_dir = model_dir or outputs.path("model")
    LogisticModel.check_target(spark, model_dir)
    lines = [read_lines(spark, path) for path in (train_path, test_path)]
    records_df, counts = load_records(*lines, outputs)
    train_df, test_df = (
        records_df.filter(col("source_name") == name) for name in SOURCES
    )
    fits = fit_logistic(train_df, [RIDGE_PARAMS])
    history.current.save(spark, model_dir)
    if not fits:
        return outputs.report_rows("comparison", [], _COMPARISON_SCHEMA)
    candidate = fits[0].model
    candidate.save(spark, outputs.path("candidate"))

    scored_df = test_df.join(
        records.find_overlapping_records(train_df, test_df), "line_id", "left_anti"
    )
    for name, model in [
        ("candidate_risk", candidate),
        ("current_risk", history.current),
    ]:
        scored_df = model.score(scored_df).selectExpr(
            *scored_df.columns, f"risk AS {name}"
        )
    holdout_df = materialize(
        scored_df.select("label", "candidate_risk", "current_risk")
    )
    candidate_auc, current_auc, std_error = roc.compare_aucs(
        holdout_df, "candidate_risk", "current_risk"
    ).first()
    n_test = holdout_df.count()
    promoted = (
        std_error is not None
        and candidate_auc - current_auc > PROMOTION_Z_THRESHOLD * std_error
    )
    comparison = {
        "current_id": history.current_id,
        "n_test": n_test,
        "n_overlap": counts[TEST] - n_test,
        **asdict(candidate),
        "candidate_auc": candidate_auc,
        "current_auc": current_auc,
        "std_error": std_error,
        "promoted": promoted,
    }
    if promoted:
        candidate.save(spark, model_dir)
    return outputs.report_rows("comparison", [comparison], _COMPARISON_SCHEMA)


def mortality_model_export_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Export the current model in Spark ML format, then reload it and score the test set."""
    outputs = Outputs(spark, output_dir)
    history = read_model_history(spark, data_dir)
    export_dir = export_dir or outputs.path("export")
    history.current.export(spark, export_dir)
    model = LogisticRegressionModel.load(str(export_dir))
    test_df = read_records(spark, data_dir, TEST)
    metrics_df = model.transform(
        test_df.withColumn("features", array_to_vector(col("features")))
    ).agg(
        expr("count(*) AS n_records"),
        expr("count_if(prediction = 1) AS n_flagged"),
        expr("count_if(prediction = label) AS n_correct"),
        avg(vector_to_array(col("probability"))[1]).alias("mean_probability"),
    )
    metadata = {
        "model_id": history.current_id,
        "n_classes": model.numClasses,
        "n_features": model.numFeatures,
        "threshold": model.getThreshold(),
        "intercept": model.intercept,
        "coefficients": model.coefficients.toArray().tolist(),
    }
    return outputs.report_rows(
        "export", [metadata | metrics_df.first().asDict()], _EXPORT_SCHEMA
    )
