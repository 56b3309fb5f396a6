"""A trained neural network and its ordered class labels."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tablelearn.operators.blocks import to_matrix, to_vectors
from tablelearn.operators.network.layers import (
    Layers,
    activation_names,
    forward,
    split_into_chunks,
)
from tablelearn.sources.models import ModelFolder
from tablelearn.sources.tables import create_report_df

_MODEL_KIND = "network"

LAYER_SCHEMA = (
    "layer_no INT, n_inputs INT, n_outputs INT, n_weights INT, activation STRING, "
    "weights ARRAY<DOUBLE>, biases ARRAY<DOUBLE>"
)


@dataclass(frozen=True)
class Network:
    """A classifier over unscaled features whose output units correspond to ``classes``."""

    classes: list[str]
    layers: Layers

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the current network from a model folder."""
        params = ModelFolder(spark, path, _MODEL_KIND).load().parameters
        return cls(params["classes"], [np.array(layer) for layer in params["layers"]])

    @staticmethod
    def check_target(spark: SparkSession, path: str) -> None:
        """Fail fast, before a long training run, if ``save`` would reject the path."""
        ModelFolder(spark, path, _MODEL_KIND).check_target()

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this network as the current model in a folder that contains only networks."""
        layers = [layer.tolist() for layer in self.layers]
        ModelFolder(spark, path, _MODEL_KIND).save(
            {"classes": self.classes, "layers": layers}
        )

    @property
    def n_weights(self) -> int:
        """The number of weights, including biases."""
        return sum(layer.size for layer in self.layers)

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities`` and ``predicted_class`` to rows with ``features``."""
        layers = self.layers
        classes = pa.array(self.classes, pa.string())

        @arrow_udf("probabilities ARRAY<DOUBLE>, predicted_class STRING")
        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for features in batches:
                for chunk in split_into_chunks(
                    layers, to_matrix(features, len(layers[0]) - 1)
                ):
                    probs = forward(layers, chunk)[-1]
                    columns = to_vectors(probs), classes.take(probs.argmax(axis=1))
                    yield pa.StructArray.from_arrays(
                        columns, ["probabilities", "predicted_class"]
                    )

        return df.withColumn("_outputs", predict_batches("features")).select(
            *df.columns, "_outputs.*"
        )

    def judge(self, df: DataFrame, label_col: str) -> DataFrame:
        """Evaluate each row's prediction against its label.

        Adds ``chance``, the predicted probability of the true label (null for an unseen label),
        and ``is_right``, whether the prediction is correct. Unlike ``classify``, this returns
        two values per row regardless of the number of classes.
        """
        layers = self.layers
        classes = pa.array(self.classes, pa.string())

        @arrow_udf("chance DOUBLE, is_right BOOLEAN")
        def evaluate_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for features, labels in batches:
                matrix = to_matrix(features, len(layers[0]) - 1)
                label_ids = pc.index_in(labels, classes).fill_null(-1).to_numpy()
                for chunk, targets in zip(
                    split_into_chunks(layers, matrix),
                    split_into_chunks(layers, label_ids),
                ):
                    probs = forward(layers, chunk)[-1]
                    label_probs = pa.array(
                        probs[np.arange(len(targets)), targets], mask=targets < 0
                    )
                    is_correct = pa.array(probs.argmax(axis=1) == targets)
                    yield pa.StructArray.from_arrays(
                        [label_probs, is_correct], ["chance", "is_right"]
                    )

        evaluated_df = df.withColumn(
            "_verdict", evaluate_batches("features", label_col)
        )
        return evaluated_df.select(*df.columns, "_verdict.*")

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per layer. The weight from input i to output j is at ``i * n_outputs + j``."""
        rows = (
            {
                "layer_no": index + 1,
                "n_inputs": len(layer) - 1,
                "n_outputs": layer.shape[1],
                "n_weights": layer.size,
                "activation": activation_names(len(self.layers))[index],
                "weights": layer[:-1].ravel().tolist(),
                "biases": layer[-1].tolist(),
            }
            for index, layer in enumerate(self.layers)
        )
        return create_report_df(spark, rows, LAYER_SCHEMA)
