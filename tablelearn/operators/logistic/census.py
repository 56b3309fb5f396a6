"""Summary statistics of labelled records that can be combined for any set of folds."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col


@dataclass(frozen=True)
class FeatureStats:
    """Count, mean, variance and range of the features, grouped by fold and label."""

    groups: list[Row]

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Compute the statistics in a single scan."""
        summarizer = Summarizer.metrics("count", "mean", "variance", "min", "max")
        summary = summarizer.summary(array_to_vector(col("features"))).alias("summary")
        stats_df = with_default_fold(df).groupBy("fold", "label").agg(summary)
        return cls(sorted(stats_df.select("fold", "label", "summary.*").collect()))

    def inside(self, fold: int) -> Self:
        """Return the statistics for the given fold."""
        return replace(
            self, groups=[group for group in self.groups if group.fold == fold]
        )

    def outside(self, fold: int | None) -> Self:
        """Return the statistics for all folds except the given one."""
        return replace(
            self, groups=[group for group in self.groups if group.fold != fold]
        )

    @property
    def n_records(self) -> int:
        """The number of records."""
        return sum(group["count"] for group in self.groups)

    @property
    def n_positives(self) -> int:
        """The number of records with label 1."""
        return sum(group["count"] for group in self.groups if group.label == 1)

    @property
    def has_both_labels(self) -> bool:
        """Whether both positive and negative records are present."""
        return 0 < self.n_positives < self.n_records

    def usable_folds(self) -> list[int]:
        """Return the folds whose held-out and training sets each contain both labels."""
        return [
            fold
            for fold in sorted({group.fold for group in self.groups})
            if self.inside(fold).has_both_labels and self.outside(fold).has_both_labels
        ]

    def moments(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's mean and sample standard deviation (exactly 0 if constant)."""
        counts = np.array([group["count"] for group in self.groups])
        means, variances, mins, maxs = (
            np.array([group[name].toArray() for group in self.groups])
            for name in ("mean", "variance", "min", "max")
        )
        mean = counts @ means / counts.sum()
        sum_of_squares = (counts - 1) @ variances + counts @ (means - mean) ** 2
        has_variance = mins.min(axis=0) < maxs.max(axis=0)
        return mean, np.where(
            has_variance, np.sqrt(sum_of_squares / max(counts.sum() - 1, 1)), 0
        )


def with_default_fold(df: DataFrame) -> DataFrame:
    """Add a ``fold`` column set to 0 if the DataFrame does not already have one."""
    return df if "fold" in df.columns else df.selectExpr("*", "0 AS fold")
