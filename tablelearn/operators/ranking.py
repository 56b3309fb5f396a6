"""Top-k ranking metrics. Users see the order of recommendations, not the prediction error."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tablelearn.functions import literals
from tablelearn.operators.metrics import TIE_DECIMALS
from tablelearn.operators.ordering import top_per_group
from tablelearn.operators.titles import DEFAULT_TOP_K

# Minimum rating for a movie to count as relevant (liked).
RELEVANCE_THRESHOLD = 4


def compute_ranking_metrics(
    holdout_df: DataFrame, rankers: Mapping[str, str], k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Evaluate each ranker's top ``k`` movies among each user's held-out ratings.

    ``rankers`` maps names to score columns. An additional ``ideal`` ranker uses the true ratings.
    Users with ``k`` or fewer ratings are excluded, as every ranker would select all their movies.
    ``ndcg`` is the normalised discounted cumulative gain, which is 1 for a perfect ranking.
    """
    stack_args = [
        f"{literals.string(name)}, round(double({score_col}), {TIE_DECIMALS})"
        for name, score_col in {**rankers, "ideal": "rating"}.items()
    ]
    unpivot_sql = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (ranker, merit)"
    )
    scores_df = holdout_df.selectExpr("user_id", "movie_id", "rating", unpivot_sql)
    top_k_filter = f"FILTER (WHERE place <= {k})"
    user_metrics_df = (
        top_per_group(
            scores_df, ["user_id", "ranker"], [desc("merit"), "movie_id"], k + 1
        )
        .groupBy("user_id", "ranker")
        .agg(
            expr(f"count(*) > {k} AS had_a_choice"),
            expr(f"avg(rating) {top_k_filter} AS mean_rating"),
            expr(
                f"avg(int(rating >= {RELEVANCE_THRESHOLD})) {top_k_filter} AS liked_share"
            ),
            expr(f"sum(greatest(rating, 0) / log2(place + 1)) {top_k_filter} AS gain"),
        )
        .filter("had_a_choice")
        .withColumn("ideal_gain", F.max("gain").over(Window.partitionBy("user_id")))
    )
    return user_metrics_df.groupBy("ranker").agg(
        expr("count(*) AS n_users"),
        expr("avg(mean_rating) AS mean_rating"),
        expr("avg(liked_share) AS liked_share"),
        expr("avg(try_divide(gain, ideal_gain)) AS ndcg"),
    )
