"""The movie-mean predictor: a baseline for factor models and a fallback for cold-start users.

A movie's prediction is the damped mean ``(S + d * G) / (N + d)``: its ``N`` ratings, which sum to
``S``, averaged with ``d`` pseudo-ratings at the global mean ``G``. The damping ``d`` shrinks movies
with few ratings towards the global mean.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablelearn.functions import literals
from tablelearn.operators import metrics
from tablelearn.operators.lookup import join_lookup
from tablelearn.operators.ratings import N_FOLDS, PAIR_KEY, SPLIT_FRACTIONS
from tablelearn.sources.scratch import materialize
from tablelearn.sources.tables import create_report_df

DAMPINGS = (0, 5, 10, 20)
DAMPING = 10


def compute_movie_scores(ratings: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute each movie's damped mean as ``score``, rounded for comparisons as ``merit``."""
    totals_df = materialize(
        ratings.groupBy("movie_id").agg(
            expr("sum(rating) total"), expr("count(*) n_ratings")
        )
    )
    global_mean = totals_df.selectExpr(
        "try_divide(sum(total), sum(n_ratings))"
    ).first()[0]
    score_sql = _damped_mean_sql(literals.double(damping), literals.double(global_mean))
    rounded_sql = f"round({score_sql}, {metrics.TIE_DECIMALS})"
    return totals_df.selectExpr(
        "movie_id", f"{score_sql} AS score", f"{rounded_sql} AS merit", "n_ratings"
    )


def predict_held_out(split_df: DataFrame) -> DataFrame:
    """Join each held-out rating of a materialized split to its movie's training mean, if any."""
    means_df = materialize(
        split_df.filter("split_name = 'train'")
        .groupBy("movie_id")
        .agg(expr("avg(rating) AS prediction"), expr("count(*) AS n_support"))
    )
    held_out_df = join_lookup(
        split_df.filter("split_name <> 'train'"), means_df, "movie_id"
    )
    return held_out_df.select(
        *PAIR_KEY, "split_name", "rating", "prediction", "n_support"
    )


def compare_by_user_activity(scored_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compare the MAE of a model's ``score`` and the movie-mean ``prediction`` by user activity.

    Users are bucketed by training rating count, from ``least_ratings`` to just under twice that.
    """
    user_counts_df = materialize(
        train_df.groupBy("user_id").agg(expr("count(*) AS n_rated"))
    )
    return (
        join_lookup(scored_df, user_counts_df, "user_id")
        .groupBy(expr("shiftleft(1L, length(bin(n_rated)) - 1) AS least_ratings"))
        .agg(
            expr("count(*) AS n_scored"),
            expr("avg(abs(rating - score)) AS model_mae"),
            expr("avg(abs(rating - prediction)) AS film_mean_mae"),
        )
    )


def evaluate_by_split(split_df: DataFrame) -> DataFrame:
    """Report coverage, mean absolute error and R2 of the undamped training means on each split."""
    errors = _compute_error_metrics(
        split_df, "split_name", ["split_name = 'train'"], [0]
    )
    return create_report_df(
        split_df.sparkSession,
        ({"split_name": name, **errors[0, 0, name]} for name in SPLIT_FRACTIONS),
        "split_name STRING, n_requested BIGINT, n_scored BIGINT, mae DOUBLE, r2 DOUBLE",
    )


def tune_on_validation(
    split_df: DataFrame, dampings: Sequence[int] = DAMPINGS
) -> DataFrame:
    """Report validation metrics for every damping value, and test metrics for the best one only."""
    errors = _compute_error_metrics(
        split_df, "split_name", ["split_name = 'train'"], dampings
    )
    validation = [errors[0, damping, "validation"] for damping in dampings]
    best_idx = (
        metrics.argmin_ignoring_none(
            (row["mae"] for row in validation), metrics.TIE_DECIMALS
        )
        or 0
    )
    report = [
        {
            "damping": damping,
            "n_scored": row["n_scored"],
            "validation_mae": row["mae"],
            "validation_r2": row["r2"],
            "is_best": False,
        }
        for damping, row in zip(dampings, validation)
    ]
    test = errors[0, dampings[best_idx], "test"]
    report[best_idx] |= {
        "is_best": True,
        "test_mae": test["mae"],
        "test_r2": test["r2"],
    }
    return create_report_df(
        split_df.sparkSession,
        report,
        "damping INT, n_scored BIGINT, validation_mae DOUBLE, validation_r2 DOUBLE, "
        "is_best BOOLEAN, test_mae DOUBLE, test_r2 DOUBLE",
    )


def tune_by_cross_validation(
    folds_df: DataFrame, dampings: Sequence[int] = DAMPINGS, n_folds: int = N_FOLDS
) -> DataFrame:
    """Report the per-fold and mean cross-validation MAE for every damping value."""
    folds = range(n_folds)
    errors = _compute_error_metrics(
        folds_df, "fold", [f"fold <> {fold}" for fold in folds], dampings
    )
    cv_maes = [
        metrics.mean_ignoring_none(errors[fold, damping, fold]["mae"] for fold in folds)
        for damping in dampings
    ]
    best_damping = dampings[
        metrics.argmin_ignoring_none(cv_maes, metrics.TIE_DECIMALS) or 0
    ]
    report = (
        {
            "damping": damping,
            "fold": fold,
            "n_scored": errors[fold, damping, fold]["n_scored"],
            "fold_mae": errors[fold, damping, fold]["mae"],
            "cv_mae": cv_mae,
            "is_best": damping == best_damping,
        }
        for damping, cv_mae in zip(dampings, cv_maes)
        for fold in folds
    )
    return create_report_df(
        folds_df.sparkSession,
        report,
        "damping INT, fold INT, n_scored BIGINT, fold_mae DOUBLE, cv_mae DOUBLE, is_best BOOLEAN",
    )


def _damped_mean_sql(damping: str, global_mean: str) -> str:
    return f"((total + {damping} * {global_mean}) / (n_ratings + {damping}))"


def _compute_error_metrics(
    ratings: DataFrame,
    split_col: str,
    train_predicates: Sequence[str],
    dampings: Sequence[int],
) -> dict[tuple, dict]:
    """Compute error metrics keyed by training set index, damping and ``split_col`` value.

    The ratings are scanned once and aggregated to a count per movie, split and rating value. All
    training sets, given as SQL predicates on ``split_col``, and all dampings are evaluated on
    those counts.
    """
    counts_df = materialize(
        ratings.groupBy("movie_id", split_col, "rating").agg(expr("count(*) AS n"))
    )
    exploded_df = counts_df.selectExpr(
        "*",
        f"posexplode(array({', '.join(train_predicates)})) AS (set_no, is_training)",
    )
    sum_exprs = [expr("sum(n * rating) AS total"), expr("sum(n) AS n_ratings")]
    train_df = exploded_df.filter("is_training")
    global_means = [None] * len(train_predicates)
    for set_no, total, n_ratings in (
        train_df.groupBy("set_no").agg(*sum_exprs).collect()
    ):
        global_means[set_no] = total / n_ratings
    join_keys = ["set_no", "movie_id"]
    scored_df = join_lookup(
        exploded_df, train_df.groupBy(*join_keys).agg(*sum_exprs), join_keys, "left"
    ).selectExpr(
        "*",
        f"{literals.nested(global_means, 'ARRAY<DOUBLE>')}[set_no] AS overall",
        f"explode({literals.nested(list(dampings), 'ARRAY<INT>')}) AS damping",
    )
    # Centring on the global mean leaves the errors unchanged and keeps the sums of squares small.
    prediction_sql = f"({_damped_mean_sql('damping', 'overall')} - overall)"
    group_cols = ["set_no", "damping", split_col]
    terms_df = scored_df.selectExpr(
        *group_cols, *metrics.error_terms_sql("(rating - overall)", prediction_sql, "n")
    )
    report = {
        row[:3]: row.asDict()
        for row in metrics.compute_rating_metrics(terms_df, group_cols).collect()
    }
    return defaultdict(metrics.EMPTY_METRICS.copy, report)
