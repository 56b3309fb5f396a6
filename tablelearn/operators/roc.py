"""ROC curves and AUC for rows with a binary ``label`` (0 or 1) and a score.

AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties
counting as half. Pairs are never materialized, and rows are pre-aggregated by score before any
shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tablelearn.functions import literals
from tablelearn.operators.lookup import join_lookup
from tablelearn.operators.ordering import with_running_totals, with_range_no
from tablelearn.sources.scratch import materialize

# Approximate AUC uses this many quantiles per label, with relative rank error 1 / _SKETCH_ACCURACY.
_N_QUANTILES = 500
_SKETCH_ACCURACY = 2_000

# The quantiles approximate each label's score distribution to within half their spacing plus the
# sketch error. The AUC error is bounded by the sum of that error over both labels.
AUC_ERROR_BOUND = 2 * (0.5 / _N_QUANTILES + 1 / _SKETCH_ACCURACY)


def exact_area(
    scored: DataFrame, score: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_positives``, ``n_negatives`` and the exact ``auc`` per group.

    ``auc`` is null unless the group contains both labels.
    """
    return auc_from_counts(
        materialize(_count_by_score(scored, score, group_by)), score, group_by
    )


def auc_from_counts(
    counts: DataFrame,
    score: str,
    group_by: Sequence[str],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Compute AUC from ``positives`` and ``negatives`` counts; a score may span multiple rows.

    Scores are bucketed into ranges, using the quantiles of ``sample`` if provided. The ranges are
    sorted with a single shuffle and aggregated in parallel to one row each.
    """
    range_keys = [*group_by, "range_no"]
    running_window = Window.partitionBy(*range_keys).orderBy(score)
    running_counts = {
        f"{name}_up_to": F.sum(name).over(running_window)
        for name in ("positives", "negatives")
    }
    # `lead` is concordant pairs minus discordant pairs; ties cancel out.
    lead_expr = "sum(double(positives) * negatives_up_to - double(negatives) * positives_up_to) AS lead"
    total_exprs = "sum(positives) AS positives", "sum(negatives) AS negatives"
    range_totals = (
        with_range_no(counts, score, sample)
        .withColumns(running_counts)
        .groupBy(*range_keys)
        .agg(*map(expr, [*total_exprs, lead_expr]))
    )
    running_negatives = F.sum("negatives").over(
        Window.partitionBy(*group_by).orderBy("range_no")
    )
    u_statistic_expr = (
        "sum(lead / 2 + positives * (negatives_up_to - negatives / 2)) AS won"
    )
    return (
        range_totals.withColumn("negatives_up_to", running_negatives)
        .groupBy(*group_by)
        .agg(*map(expr, [*total_exprs, u_statistic_expr]))
        .selectExpr(
            *group_by,
            "coalesce(positives, 0) AS n_positives",
            "coalesce(negatives, 0) AS n_negatives",
            "try_divide(won, double(positives) * negatives) AS auc",
        )
    )


def compare_aucs(scored: DataFrame, first_score: str, second_score: str) -> DataFrame:
    """Return one row with the AUCs of two score columns and the standard error of their difference.

    ``scored`` should already be materialized. A row's *placement value* is the fraction of
    opposite-label rows it is correctly ranked against. ``first_auc`` and ``second_auc`` are mean
    placement values, and ``std_error`` is derived from the per-label variance of the placement
    differences (DeLong, DeLong and Clarke-Pearson, 1988).
    """
    row_placements = scored.select("label", first_score, second_score)
    for prefix, score in [("first", first_score), ("second", second_score)]:
        counts = _count_by_score(scored, score, [])
        score_placements = with_running_totals(
            counts, [], [score], ["positives", "negatives"]
        ).selectExpr(
            score,
            "try_divide(running_negatives - negatives / 2, total_negatives) AS of_positive",
            "1 - try_divide(running_positives - positives / 2, total_positives) AS of_negative",
        )
        row_placements = join_lookup(
            row_placements, materialize(score_placements), score
        ).selectExpr(
            *row_placements.columns,
            f"if(label = 1, of_positive, of_negative) AS {prefix}_placement",
        )
    variance_exprs = (
        f"var_samp(if(label = {label}, first_placement - second_placement, NULL))"
        f" / greatest(count_if(label = {label}), 1)"
        for label in (0, 1)
    )
    return row_placements.selectExpr(
        "avg(if(label = 1, first_placement, NULL)) AS first_auc",
        "avg(if(label = 1, second_placement, NULL)) AS second_auc",
        f"sqrt({' + '.join(variance_exprs)}) AS std_error",
    )


def estimate_auc(scored: DataFrame, score: str, group_by: Sequence[str]) -> DataFrame:
    """Approximate AUC per group from per-label score quantiles.

    Returns ``n_records``, ``auc_estimate`` and the guaranteed bounds ``auc_low`` and ``auc_high``.
    Scans the input once and shuffles only quantile sketches.
    """
    percentiles = ", ".join(
        f"{(step + 0.5) / _N_QUANTILES}D" for step in range(_N_QUANTILES)
    )
    sketch_expr = (
        f"percentile_approx({score}, array({percentiles}), {_SKETCH_ACCURACY})"
    )
    quantiles = (
        scored.groupBy(*group_by, "label")
        .agg(expr("count(label) AS n"), expr(f"{sketch_expr} AS quantiles"))
        .selectExpr(
            *group_by, "label", "n", "posexplode_outer(quantiles) AS (step, quantile)"
        )
    )
    # The running count of negatives includes ties, so subtract half of the tied negatives.
    running_window = Window.partitionBy(*group_by).orderBy("quantile")
    negatives = F.sum(1 - col("label"))
    ties_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    negatives_below = negatives.over(running_window) - negatives.over(ties_window) / 2
    estimates = (
        quantiles.withColumn("beaten", negatives_below)
        .groupBy(*group_by)
        .agg(
            expr("sum(if(step = 0, n, 0)) AS n_records"),
            expr(
                "try_divide(sum(label * beaten), sum(label) * sum(1 - label)) AS auc_estimate"
            ),
        )
    )
    return estimates.selectExpr(
        "*",
        f"auc_estimate - least(auc_estimate, {AUC_ERROR_BOUND}D) AS auc_low",
        f"auc_estimate + least(1 - auc_estimate, {AUC_ERROR_BOUND}D) AS auc_high",
    )


def curve(scored: DataFrame, score: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC curve, with one point per distinct score threshold, numbered highest first."""
    points = _count_by_score(scored, score, group_by).selectExpr("*", "1L AS points")
    totals = with_running_totals(
        points, group_by, [f"-{score}"], ["points", "positives", "negatives"]
    )
    return totals.selectExpr(
        *group_by,
        "running_points AS point_no",
        score,
        "running_positives AS true_positives",
        "running_negatives AS false_positives",
        "try_divide(running_positives, total_positives) AS true_positive_rate",
        "try_divide(running_negatives, total_negatives) AS false_positive_rate",
    )


def find_alarm_thresholds(
    scored: DataFrame,
    score: str,
    sensitivities: Sequence[float],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Find the highest score threshold that reaches each target sensitivity.

    Also returns the alarm count, precision, and true and false positive rates at that threshold.
    """
    targets_expr = f"explode({literals.nested(list(sensitivities), 'ARRAY<DOUBLE>')})"
    return (
        curve(scored, score, group_by)
        .selectExpr("*", f"{targets_expr} AS wanted_sensitivity")
        .filter("true_positive_rate >= wanted_sensitivity")
        .groupBy(*group_by, "wanted_sensitivity")
        .agg(
            expr(f"max({score}) AS least_{score}"),
            expr("min(true_positives + false_positives) AS n_alarms"),
            expr(
                "min(true_positives) / min(true_positives + false_positives) AS precision"
            ),
            expr("min(true_positive_rate) AS true_positive_rate"),
            expr("min(false_positive_rate) AS false_positive_rate"),
        )
    )


def _count_by_score(
    scored: DataFrame, score: str, group_by: Sequence[str]
) -> DataFrame:
    return scored.groupBy(*group_by, score).agg(
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    )
