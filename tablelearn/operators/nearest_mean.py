"""Nearest-mean classifier, fitted in one aggregation and used as the neural network's baseline."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tablelearn.functions.numeric import dot, vector_elements
from tablelearn.operators.lookup import chunked_cross_join, join_lookup
from tablelearn.sources.scratch import materialize


@dataclass(frozen=True)
class NearestMeanClassifier:
    """Assigns probabilities proportional to ``class size * exp(-squared distance to centroid)``.

    The centroids are kept in the ``centres`` DataFrame to support any number of classes.
    """

    centres: DataFrame
    n_features: int

    @classmethod
    def fit(cls, train: DataFrame, label_col: str, n_features: int) -> Self:
        """Compute the size and the mean ``features`` vector of every class."""
        means = ", ".join(
            f"avg({element})" for element in vector_elements("features", n_features)
        )
        centres = train.groupBy(col(label_col).alias("class_name")).agg(
            expr("ln(count(*)) AS log_size"), expr(f"array({means}) AS centre")
        )
        return cls(materialize(centres), n_features)

    def judge(self, df: DataFrame, label_col: str) -> DataFrame:
        """Replace ``features`` with ``chance`` (true-class probability) and an ``is_right`` flag.

        The other columns must uniquely identify a row. Unseen labels get a null ``chance``. Ties
        go to the class that sorts first in byte order.
        """
        diffs = [f"(features[{i}] - centre[{i}])" for i in range(self.n_features)]
        logit = f"log_size - {dot(diffs, diffs)}"
        label_centres = self.centres.withColumnRenamed("class_name", label_col)
        with_true_logit = join_lookup(df, label_centres, label_col, "left").selectExpr(
            *df.columns, f"{logit} AS own_logit"
        )
        # Subtract the true-class logit to keep the softmax stable even for extreme outliers.
        relative_logits = chunked_cross_join(with_true_logit, self.centres).selectExpr(
            "*", f"{logit} - own_logit AS lead"
        )
        return relative_logits.groupBy(*df.drop("features").columns).agg(
            expr("try_divide(1, sum(exp(lead))) AS chance"),
            expr(
                f"bool_and(lead < 0 OR lead = 0 AND class_name >= {label_col}) IS TRUE AS is_right"
            ),
        )
