"""Logistic regression models, with batch and streaming scoring in plain Spark SQL."""

import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tablelearn.functions import literals
from tablelearn.functions.numeric import dot, vector_elements, floor_index, sigmoid
from tablelearn.operators.lookup import chunked_cross_join, join_lookup
from tablelearn.operators.ordering import number_rows
from tablelearn.sources.files import Folder, join_path
from tablelearn.sources.models import ModelFolder
from tablelearn.sources.scratch import materialize

# Subfolders of a saved Spark ML model, and the prefix of export staging folders.
_SPARK_ML_PARTS = ["data", "metadata"]
_EXPORT_PREFIX = "_export-"

# Maximum number of periods in the model history. Their start times are inlined in the query plan.
_MAX_PERIODS = 2_048


def logistic_model_folder(spark: SparkSession, path: str) -> ModelFolder:
    """Return the ``ModelFolder`` for logistic models at ``path``."""
    return ModelFolder(spark, path, "logistic")


@dataclass(frozen=True)
class LogisticModel:
    """An intercept and coefficients on the original feature scale."""

    intercept: float
    coefficients: Sequence[float]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a folder's current model, or a binary classifier saved there by Spark ML."""
        if _list_exported_parts(Folder(spark, path)) == _SPARK_ML_PARTS:
            spark_model = LogisticRegressionModel.load(str(path))
            return cls(
                spark_model.intercept, spark_model.coefficients.toArray().tolist()
            )
        return cls(**logistic_model_folder(spark, path).load().parameters)

    @staticmethod
    def check_target(spark: SparkSession, path: str) -> None:
        """Fail fast, before a long training run, if ``save`` would reject the path."""
        logistic_model_folder(spark, path).check_target()

    @staticmethod
    def check_export_target(spark: SparkSession, path: str) -> None:
        """Raise if the path contains anything other than a logistic model in Spark ML format."""
        folder = Folder(spark, path)
        if folder.is_file():
            raise FileExistsError(f"{path} is a file, not a model folder")
        parts = _list_exported_parts(folder)
        metadata = "".join(map(folder.read_text, folder.find("metadata/part-*")))
        if parts and (
            set(parts) - set(_SPARK_ML_PARTS) or "LogisticRegression" not in metadata
        ):
            raise FileExistsError(
                f"{path} holds other files than an exported logistic model"
            )

    def save(self, spark: SparkSession, path: str) -> str:
        """Save this as the folder's current model and return its version."""
        return logistic_model_folder(spark, path).save(asdict(self))

    def export(self, spark: SparkSession, path: str) -> None:
        """Export the model in the format read by Spark ML's ``LogisticRegressionModel.load``.

        The model is written to a hidden staging subfolder and then swapped with any previous
        export, which is kept in that subfolder for rollback.
        """
        self.check_export_target(spark, path)
        folder = Folder(spark, path)
        staging_dir = f"{_EXPORT_PREFIX}{uuid.uuid4().hex}"
        # Spark ML only creates models through fitting, so construct the JVM object directly.
        java_model = LogisticRegressionModel._new_java_obj(
            "org.apache.spark.ml.classification.LogisticRegressionModel",
            "logistic",
            Vectors.dense(self.coefficients),
            float(self.intercept),
        )
        LogisticRegressionModel(java_model).save(join_path(path, staging_dir, "new"))
        for part in _list_exported_parts(folder):
            folder.move(part, join_path(staging_dir, "earlier", part))
        for part in reversed(_SPARK_ML_PARTS):
            folder.move(join_path(staging_dir, "new", part), part)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``risk``, ``margin``, ``probability`` and ``prediction`` to rows with ``features``.

        ``risk`` is the margin without the intercept. It gives the same ranking but avoids
        precision loss when the intercept is large.
        """
        coefficients = [literals.double(value) for value in self.coefficients]
        return _score(df, literals.double(self.intercept), coefficients)


class ModelHistory:
    """A table of saved models: ``model_id``, ``saved_at``, ``intercept`` and ``coefficients``.

    The table can be any size. ``current`` is the model with the highest ID, ``current_id``.
    """

    def __init__(self, models: DataFrame):
        latest = models.orderBy(desc("model_id")).drop("saved_at").first()
        if latest is None:
            raise ValueError("there is no saved model")
        self._models = models
        self._weights = models.select("model_id", "intercept", "coefficients")
        self.ids = models.select("model_id")
        self.current_id = latest.model_id
        self.current = LogisticModel(latest.intercept, latest.coefficients)

    def __iter__(self) -> Iterator[tuple[int, LogisticModel]]:
        """Yield ``(model_id, model)`` in ascending ID order, fetching one partition at a time."""
        for row in self._weights.orderBy("model_id").toLocalIterator():
            yield row.model_id, LogisticModel(row.intercept, row.coefficients)

    def score_with_each(self, df: DataFrame) -> DataFrame:
        """Score every row with every model, adding ``model_id`` and the score columns."""
        return self._score(chunked_cross_join(df, self._weights))

    def score_as_of(self, df: DataFrame, time_col: str) -> DataFrame:
        """Score each row with the model active at ``time_col``, or nulls if none existed yet.

        A binary search finds the row's period. One lookup join fetches the few model changes in
        that period and another fetches the weights, so per-row cost barely grows with the history.
        """
        active_models = self._models.groupBy("saved_at").agg(
            F.max("model_id").alias("model_id")
        )
        changes, n_changes = number_rows(active_models, ["saved_at"], "change_no")
        period = expr(
            f"int(change_no div {math.ceil(n_changes / _MAX_PERIODS)}) AS _period"
        )
        sorted_changes = expr(
            "sort_array(collect_list(struct(saved_at, model_id))) AS _changes"
        )
        periods = materialize(changes.groupBy(period).agg(sorted_changes))
        period_starts = sorted(
            periods.selectExpr("_period", "string(_changes[0].saved_at)").collect()
        )
        starts_sql = literals.nested(
            [start for _, start in period_starts], "ARRAY<TIMESTAMP_NTZ>"
        )
        with_period = df.selectExpr(
            "*", f"{floor_index(starts_sql, time_col)} AS _period"
        )
        with_model_id = join_lookup(with_period, periods, "_period", "left").selectExpr(
            *df.columns,
            f"get(_changes, {floor_index('_changes.saved_at', time_col)}).model_id AS model_id",
        )
        return self._score(
            join_lookup(with_model_id, self._weights, "model_id", "left")
        )

    def _score(self, with_weights: DataFrame) -> DataFrame:
        coefficients = vector_elements("coefficients", len(self.current.coefficients))
        return _score(with_weights, "intercept", coefficients).drop(
            "intercept", "coefficients"
        )


def _list_exported_parts(folder: Folder) -> list[str]:
    return [name for name in folder.find("*") if not name.startswith(_EXPORT_PREFIX)]


def _score(df: DataFrame, intercept: str, coefficients: Sequence[str]) -> DataFrame:
    risk = dot(coefficients, vector_elements("features", len(coefficients)))
    margin = f"{intercept} + risk"
    return df.selectExpr("*", f"{risk} AS risk").selectExpr(
        "*",
        f"{margin} AS margin",
        f"{sigmoid(margin)} AS probability",
        f"int({margin} > 0) AS prediction",
    )
