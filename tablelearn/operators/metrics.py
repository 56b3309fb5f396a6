"""Evaluation metrics and model selection helpers.

Every metric is a plain aggregation with partial sums per task. Undefined metrics are null.
"""

from collections.abc import Iterable, Sequence
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablelearn.functions import literals

# Scores and errors equal to this many decimals are tied; later digits depend on summation order.
TIE_DECIMALS = 9

# Probabilities are clipped to this minimum to keep cross-entropy finite.
PROBABILITY_FLOOR = 1e-15

# The result of `compute_rating_metrics` for an empty group.
EMPTY_METRICS = {"n_requested": 0, "n_scored": 0, "mae": None, "r2": None}


def error_terms_sql(actual: str, predicted: str, weight: str = "1L") -> list[str]:
    """Build SQL expressions for the error terms of a row that represents ``weight`` ratings.

    A row with a null prediction counts as requested but not as scored. Centre both values on a
    typical rating first to avoid catastrophic cancellation in R2.
    """
    scored_actual = f"if({predicted} IS NULL, NULL, {actual})"
    return [
        f"{weight} AS n_requested",
        f"if({predicted} IS NULL, 0, {weight}) AS n_scored",
        f"{weight} * abs({actual} - {predicted}) AS absolute_error",
        f"{weight} * pow({actual} - {predicted}, 2) AS squared_error",
        f"{weight} * {scored_actual} AS actual_sum",
        f"{weight} * pow({scored_actual}, 2) AS actual_squares",
        f"{scored_actual} AS actual_min",
        f"{scored_actual} AS actual_max",
    ]


def compute_rating_metrics(
    error_terms: DataFrame, group_by: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Compute coverage, mean absolute error and R2 per group from ``error_terms_sql`` columns."""
    total_sum_squares = (
        "sum(actual_squares) - pow(sum(actual_sum), 2) / greatest(sum(n_scored), 1)"
    )
    r2 = f"1 - try_divide(sum(squared_error), {total_sum_squares})"
    metric_aggs = [
        "coalesce(sum(n_requested), 0) AS n_requested",
        "coalesce(sum(n_scored), 0) AS n_scored",
        "try_divide(sum(absolute_error), sum(n_scored)) AS mae",
        f"if(min(actual_min) < max(actual_max), {r2}, NULL) AS r2",
    ]
    return error_terms.groupBy(*group_by).agg(*map(expr, [*metric_aggs, *extra_aggs]))


def confusion_counts(predictions: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute binary confusion matrix counts and two ratios from ``label`` and ``prediction``.

    ``true_negative_share`` is true negatives divided by all records. It is easily mistaken for
    accuracy, so both are reported.
    """
    counts = predictions.groupBy(*group_by).agg(
        expr("count(label) AS n_records"),
        expr("count_if(label = 0 AND prediction = 0) AS true_negatives"),
        expr("count_if(label = 0 AND prediction = 1) AS false_positives"),
        expr("count_if(label = 1 AND prediction = 0) AS false_negatives"),
        expr("count_if(label = 1 AND prediction = 1) AS true_positives"),
    )
    return counts.selectExpr(
        "*",
        "try_divide(true_negatives + true_positives, n_records) AS accuracy",
        "try_divide(true_negatives, n_records) AS true_negative_share",
    )


def confusion_cells(predictions: DataFrame) -> DataFrame:
    """Unpivot the confusion matrix into exactly four rows, each with its share of the records."""
    return (
        confusion_counts(predictions)
        .selectExpr(
            "n_records AS n_all",
            """stack(4, 0, 0, true_negatives, 0, 1, false_positives,
                        1, 0, false_negatives, 1, 1, true_positives)
               AS (label, prediction, n_records)""",
        )
        .selectExpr("* EXCEPT (n_all)", "try_divide(n_records, n_all) AS record_share")
    )


def compute_calibration(
    predictions: DataFrame, group_by: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the mean ``probability`` and positive label rate per equal-width probability bin."""
    bin_index = expr(f"int(least(floor(probability * {n_bins}), {n_bins - 1})) AS band")
    return predictions.groupBy(*group_by, bin_index).agg(
        expr("count(*) AS n_records"),
        expr("avg(probability) AS mean_probability"),
        expr("avg(label) AS positive_share"),
    )


def compute_classification_metrics(
    predictions: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Compute accuracy and cross-entropy from ``is_right`` and ``chance`` (true-class probability).

    A row whose label is not among the model's classes has a null ``chance`` and is *unseen*. It
    counts as incorrect for accuracy and is excluded from cross-entropy.
    """
    clipped = f"greatest(chance, {literals.double(PROBABILITY_FLOOR)})"
    return predictions.groupBy(*group_by).agg(
        expr("count(is_right) AS n_rows"),
        expr("count(is_right) - count(chance) AS n_unseen"),
        expr("try_divide(count_if(is_right), count(is_right)) AS accuracy"),
        expr(f"avg(-ln({clipped})) FILTER (WHERE chance IS NOT NULL) AS cross_entropy"),
    )


def multiclass_confusion_matrix(predictions: DataFrame, label_col: str) -> DataFrame:
    """Count rows by label and ``predicted_class``, with each count's share of the label total."""
    counts = predictions.groupBy(label_col, "predicted_class").agg(
        expr("count(*) AS n_rows")
    )
    return counts.selectExpr(
        "*", f"n_rows / sum(n_rows) OVER (PARTITION BY {label_col}) AS label_share"
    )


def with_empty_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Add a row of nulls for every expected group, so that aggregations include empty groups."""
    return df.unionByName(groups, allowMissingColumns=True)


def mean_ignoring_none(values: Iterable[float | None]) -> float | None:
    """Return the mean of the non-None values, or None if there are none."""
    non_null = [value for value in values if value is not None]
    return fmean(non_null) if non_null else None


def argmin_ignoring_none(
    values: Iterable[float | None], decimals: int | None = None
) -> int | None:
    """Return the index of the first minimum, or None if there are no non-None values."""
    candidates = [
        (value if decimals is None else round(value, decimals), index)
        for index, value in enumerate(values)
        if value is not None
    ]
    return min(candidates)[1] if candidates else None


def argmax_ignoring_none(
    values: Iterable[float | None], decimals: int | None = None
) -> int | None:
    """Return the index of the first maximum, or None if there are no non-None values."""
    return argmin_ignoring_none(
        (None if value is None else -value for value in values), decimals
    )
