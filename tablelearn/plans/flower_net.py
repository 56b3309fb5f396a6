"""Train, evaluate, save and apply the neural network flower classifier."""

from pyspark.sql import DataFrame, SparkSession

from tablelearn.operators.metrics import multiclass_confusion_matrix
from tablelearn.operators.network.model import LAYER_SCHEMA, Network
from tablelearn.operators.network.training import (
    TrainingResult,
    TrainingConfig,
    train_network,
)
from tablelearn.operators.parsing import validate_flowers
from tablelearn.plans.flowers import metrics_by_split, read_valid_flowers, split_flowers
from tablelearn.plans.outputs import Outputs
from tablelearn.sources.inputs import input_path, read_flowers, read_input
from tablelearn.sources.schemas import MEASURES
from tablelearn.sources.tables import create_report_df

__all__ = [
    "flower_classifier_job",
    "flower_net_predictions",
    "flower_net_confusion",
    "flower_net_history",
    "flower_net_layers",
]

_PREVIEW_ROWS = 10

_HISTORY_SCHEMA = "iteration INT, n_train BIGINT, loss DOUBLE, accuracy DOUBLE"
_SUMMARY_SCHEMA = (
    "n_train BIGINT, n_test BIGINT, n_unseen BIGINT, n_classes INT, n_weights INT, iterations INT, "
    "train_loss DOUBLE, test_loss DOUBLE, test_accuracy DOUBLE"
)


def flower_classifier_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and save the network using a 70/30 train/test split."""
    return run_flower_classifier(spark, input_path(data_dir, "flowers"), output_dir)


def run_flower_classifier(
    spark: SparkSession,
    flowers_path: str,
    output_dir: str | None,
    model_dir: str | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Preview, validate and split the input, then train, evaluate and save the network.

    Saves the network to ``model_dir`` (default: ``model`` in the output directory) and writes its
    learning curves and layers to ``reports/``. Returns one summary row. If the training split is
    empty, no network is saved and the summary is empty.
    """
    outputs = Outputs(spark, output_dir)
    model_dir = model_dir or outputs.path("model")
    Network.check_target(spark, model_dir)
    flowers = read_flowers(spark, flowers_path)
    flowers.orderBy("sample_id").show(_PREVIEW_ROWS)
    validated = validate_flowers(flowers)
    outputs.quarantine("flowers", validated.rejected)

    trained = _train(validated.accepted, training)
    outputs.report("history", _build_history_table(spark, trained))
    outputs.report("layers", _build_layers_table(spark, trained))
    if trained is None:
        return outputs.report_rows("summary", [], _SUMMARY_SCHEMA)
    network = trained.network
    last_step = trained.history[-1]
    network.save(spark, model_dir)

    split_metrics = metrics_by_split(
        network.judge(split_flowers(validated.accepted), "species")
    )
    test_metrics = split_metrics.filter("split_name = 'test'").first()
    summary = {
        "n_train": last_step.n_train,
        "n_test": test_metrics.n_rows,
        "n_unseen": test_metrics.n_unseen,
        "n_classes": len(network.classes),
        "n_weights": network.n_weights,
        "iterations": last_step.iteration,
        "train_loss": last_step.loss,
        "test_loss": test_metrics.cross_entropy,
        "test_accuracy": test_metrics.accuracy,
    }
    return outputs.report_rows("summary", [summary], _SUMMARY_SCHEMA)


def run_saved_classifier(
    spark: SparkSession, flowers_path: str, model_dir: str, output_dir: str | None
) -> DataFrame:
    """Classify new flowers with a saved network and write the ``predictions`` table.

    Species labels are optional. Rows with a missing measurement are quarantined.
    """
    outputs = Outputs(spark, output_dir)
    network = Network.load(spark, model_dir)
    validated = validate_flowers(read_flowers(spark, flowers_path), need_species=False)
    outputs.quarantine("flowers", validated.rejected)
    predictions = network.classify(validated.accepted)
    return outputs.write(
        "predictions",
        predictions.withColumnRenamed("predicted_class", "predicted_species"),
    )


def flower_net_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and reload the network, then classify every flower with valid measurements."""
    valid_df = validate_flowers(
        read_input(spark, data_dir, "flowers"), need_species=False
    ).accepted
    flowers = split_flowers(valid_df)
    trained = _train(read_valid_flowers(spark, data_dir))
    if trained is None:
        predictions = flowers.selectExpr(
            "*",
            "CAST(array() AS ARRAY<DOUBLE>) probabilities",
            "string(NULL) predicted_class",
        )
    else:
        model_dir = Outputs(spark, output_dir).path("model")
        trained.network.save(spark, model_dir)
        predictions = Network.load(spark, model_dir).classify(flowers)
    return predictions.selectExpr(
        "sample_id",
        "if(species <> '', split_name, 'unlabelled') AS split_name",
        "species",
        "probabilities",
        "predicted_class AS predicted_species",
    )


def flower_net_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test confusion matrix, which shows the per-species errors that accuracy hides."""
    test = flower_net_predictions(spark, data_dir).filter("split_name = 'test'")
    predictions = test.selectExpr("species", "predicted_species AS predicted_class")
    confusion = multiclass_confusion_matrix(predictions, "species")
    return confusion.toDF("species", "predicted_species", "n_flowers", "species_share")


def flower_net_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's learning curves: training loss and accuracy per iteration."""
    return _build_history_table(spark, _train(read_valid_flowers(spark, data_dir)))


def flower_net_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trained network's layers, with everything needed to run inference elsewhere."""
    return _build_layers_table(spark, _train(read_valid_flowers(spark, data_dir)))


def _train(
    valid_df: DataFrame, training: TrainingConfig = TrainingConfig()
) -> TrainingResult | None:
    train = split_flowers(valid_df).filter("split_name = 'train'")
    return train_network(train, "sample_id", "species", len(MEASURES), training)


def _build_history_table(
    spark: SparkSession, trained: TrainingResult | None
) -> DataFrame:
    rows = [iteration._asdict() for iteration in trained.history] if trained else []
    return create_report_df(spark, rows, _HISTORY_SCHEMA)


def _build_layers_table(
    spark: SparkSession, trained: TrainingResult | None
) -> DataFrame:
    return (
        trained.network.describe(spark)
        if trained
        else create_report_df(spark, [], LAYER_SCHEMA)
    )
