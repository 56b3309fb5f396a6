"""Test the neural network's reports and its held-out accuracy against a nearest-centroid baseline."""

import numpy as np
import pytest

from tablelearn.operators.network.training import TrainingConfig, train_network
from tablelearn.plans import flower_net, flowers, flowers_sql
from tablelearn.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    parametrize_data_dirs,
    collect_sorted_rows,
    run_sql_to_pandas,
    to_pandas,
    write_data_folder,
)

MEASUREMENTS_SQL = f"""
SELECT sample_id, flowers.species, species_index, coalesce(split_name, 'unlabelled') AS split_name,
       [sepal_length, sepal_width, petal_length, petal_width] AS features
FROM flowers LEFT JOIN ({flowers_sql.ONE_HOT_SPECIES}) USING (sample_id)
WHERE isfinite(sepal_length + sepal_width + petal_length + petal_width) ORDER BY sample_id
"""

ACTIVATIONS = {
    "tanh": np.tanh,
    "relu": lambda x: x.clip(0),
    "softmax": lambda x: np.exp(x - np.logaddexp.reduce(x, axis=1, keepdims=True)),
}


def forward_pass(layers, samples):
    activations = np.stack(samples.features)
    for layer in sorted(layers):
        weights = np.reshape(layer.weights, (layer.n_inputs, layer.n_outputs))
        activations = ACTIVATIONS[layer.activation](
            activations @ weights + layer.biases
        )
    return activations


def loss_and_accuracy(layers, samples):
    probabilities = forward_pass(layers, samples)
    labels = samples.species_index.to_numpy(int)
    is_known_class = labels < probabilities.shape[1]
    loss = -np.log(
        probabilities[is_known_class, labels[is_known_class]].clip(1e-15)
    ).mean()
    return loss, np.mean(probabilities.argmax(axis=1) == labels)


@parametrize_data_dirs("medium", "odd")
def test_all_reports_describe_same_network(spark, data_dir, tmp_path):
    (summary,) = flower_net.flower_classifier_job(
        spark, data_dir, str(tmp_path)
    ).collect()
    layers = sorted(flower_net.flower_net_layers(spark, data_dir).collect())
    history = sorted(flower_net.flower_net_history(spark, data_dir).collect())
    assert layers == sorted(read_table(spark, f"{tmp_path}/reports/layers").collect())
    assert history == sorted(read_table(spark, f"{tmp_path}/reports/history").collect())

    samples = run_sql_to_pandas(MEASUREMENTS_SQL, data_dir)
    train, test = (samples[samples.split_name == name] for name in ("train", "test"))
    classes = sorted(set(train.species), key=str.encode)
    shapes = [(4, 32), (32, 32), (32, 16), (16, len(classes))]
    assert [layer[1:4] for layer in layers] == [(i, o, (i + 1) * o) for i, o in shapes]
    assert [row[:2] for row in history] == [
        (i + 1, len(train)) for i in range(len(history))
    ]
    assert history[-1][2:] == pytest.approx(loss_and_accuracy(layers, train))
    counts = len(train), len(test), sum(~test.species.isin(classes)), len(classes)
    sizes = 1744 + 17 * len(classes), len(history)
    metrics = history[-1].loss, *loss_and_accuracy(layers, test)
    assert tuple(summary) == pytest.approx((*counts, *sizes, *metrics))

    actual = to_pandas(
        flower_net.flower_net_predictions(spark, data_dir).orderBy("sample_id")
    )
    probabilities = forward_pass(layers, samples)
    columns = ["sample_id", "split_name", "species"]
    assert actual[columns].equals(samples[columns])
    assert np.stack(actual.probabilities) == pytest.approx(probabilities, abs=1e-9)
    assert actual.predicted_species.tolist() == [
        classes[i] for i in probabilities.argmax(axis=1)
    ]

    confusion = actual[actual.split_name == "test"].value_counts(
        ["species", "predicted_species"]
    )
    confusion = confusion.rename("n_flowers").reset_index()
    confusion["species_share"] = confusion.n_flowers / confusion.species.map(
        test.species.value_counts()
    )
    assert_same_rows(flower_net.flower_net_confusion(spark, data_dir), confusion)

    if len(train) >= 1_000:
        baseline = run_sql_to_pandas(
            flowers_sql.NEAREST_MEAN_METRICS, data_dir
        ).set_index("split_name")
        assert history[-1].loss < history[0].loss
        assert history[-1].accuracy >= baseline.accuracy["train"]
        assert summary.test_accuracy >= baseline.accuracy["test"]


def test_training_stops_on_loss_plateau_or_max_iterations(spark, small_dir):
    valid_df = flowers.read_valid_flowers(spark, small_dir)
    stalled_fit = train_network(
        valid_df, "sample_id", "species", 4, TrainingConfig(learning_rate=0)
    )
    capped_fit = train_network(
        valid_df, "sample_id", "species", 4, TrainingConfig(max_iterations=2)
    )
    assert (len(stalled_fit.history), len(capped_fit.history)) == (1 + 3, 2)


def test_training_is_independent_of_partitioning(spark, small_dir):
    valid_df = flowers.read_valid_flowers(spark, small_dir)
    config = TrainingConfig(max_iterations=2)
    first, second = (
        train_network(valid_df.repartition(n), "sample_id", "species", 4, config)
        for n in (1, 7)
    )
    assert first.history == second.history


def test_empty_training_set_produces_no_model(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, {"flowers": [(1, 1.0, 1.0, 1.0, 1.0, None)]})
    assert flower_net.flower_classifier_job(spark, data_dir).isEmpty()
    assert flower_net.flower_net_history(spark, data_dir).isEmpty()
    assert flower_net.flower_net_layers(spark, data_dir).isEmpty()
    assert flower_net.flower_net_confusion(spark, data_dir).isEmpty()
    predictions = flower_net.flower_net_predictions(spark, data_dir)
    assert collect_sorted_rows(predictions) == [(1, "unlabelled", None, [], None)]
