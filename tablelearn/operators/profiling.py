"""Per-group profiling of numeric features for summary tables and plots.

All statistics use map-side partial aggregation, so they tolerate skewed groups.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablelearn.functions.numeric import vector_elements
from tablelearn.operators.lookup import join_lookup
from tablelearn.sources.scratch import materialize

# Quartiles have a relative rank error of at most 1 / _QUARTILE_ACCURACY.
_QUARTILE_ACCURACY = 1_000

# Density estimation uses bins 1 / _BINS_PER_BANDWIDTH bandwidths wide and truncates the kernel at
# _KERNEL_CUTOFF bandwidths. The combined error is under 0.2% of the peak density.
_BINS_PER_BANDWIDTH = 100
_KERNEL_CUTOFF = 10


def explode_features(df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Explode ``features`` into one row per element, as ``feature_no`` and ``value``."""
    return df.selectExpr(
        *passthrough_cols, "posexplode(features) AS (feature_no, value)"
    )


def by_name(
    df: DataFrame, feature_names: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Unpivot ``features`` into one row per element, as ``measure_name`` and ``value``."""
    stack_args = ", ".join(
        f"'{name}', features[{index}]" for index, name in enumerate(feature_names)
    )
    return df.selectExpr(
        *passthrough_cols,
        f"stack({len(feature_names)}, {stack_args}) AS (measure_name, value)",
    )


def explode_feature_pairs(
    df: DataFrame, feature_names: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode ``features`` into one row per pair: ``x_name``, ``y_name``, ``x`` and ``y``."""
    stack_args = [
        f"'{x_name}', '{y_name}', features[{x}], features[{y}]"
        for (x, x_name), (y, y_name) in combinations(enumerate(feature_names), 2)
    ]
    return df.selectExpr(
        *passthrough_cols,
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (x_name, y_name, x, y)",
    )


def summarise(df: DataFrame, group_by: Sequence[str], count_col: str) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max of ``value``. Supports streams."""
    return df.groupBy(*group_by).agg(
        expr(f"count(*) AS {count_col}"),
        expr("avg(value) AS mean_value"),
        expr("stddev_samp(value) AS std_value"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
    )


def compute_feature_drift(train_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Compare each feature's mean and standard deviation between training and live data.

    ``mean_shift`` is the change in the mean and ``spread_ratio`` is the live standard deviation,
    both in units of the training standard deviation.
    """
    combined_df = train_df.selectExpr("features", "false AS is_live").unionByName(
        live_df.selectExpr("features", "true AS is_live")
    )
    agg_exprs = (
        expr(f"{stat}(value) FILTER (WHERE {condition}) AS {dataset}_{stat}")
        for dataset, condition in [("train", "NOT is_live"), ("live", "is_live")]
        for stat in ("mean", "std")
    )
    return (
        explode_features(combined_df, ["is_live"])
        .groupBy("feature_no")
        .agg(*agg_exprs)
        .selectExpr(
            "feature_no",
            "train_mean",
            "live_mean",
            "try_divide(live_mean - train_mean, train_std) AS mean_shift",
            "try_divide(live_std, train_std) AS spread_ratio",
        )
    )


def estimate_quartiles(
    df: DataFrame, group_by: Sequence[str], count_col: str
) -> DataFrame:
    """Compute the exact count and approximate quartiles of ``value``, which are observed values."""
    quartiles_sql = (
        f"percentile_approx(value, array(0.25D, 0.5D, 0.75D), {_QUARTILE_ACCURACY})"
    )
    return (
        df.groupBy(*group_by)
        .agg(expr(f"count(*) AS {count_col}"), expr(f"{quartiles_sql} AS q"))
        .selectExpr(*group_by, count_col, "q[0] AS q25", "q[1] AS q50", "q[2] AS q75")
    )


def histogram_2d(
    pairs_df: DataFrame, group_by: Sequence[str], bin_width: float, count_col: str
) -> DataFrame:
    """Compute a 2D histogram of ``x`` and ``y`` with square bins, omitting empty bins."""
    bin_exprs = [f"floor({axis} / {float(bin_width)}D) AS {axis}_bin" for axis in "xy"]
    return (
        pairs_df.selectExpr(*group_by, *bin_exprs)
        .groupBy(*group_by, "x_bin", "y_bin")
        .agg(expr(f"count(*) AS {count_col}"))
    )


def correlate(
    df: DataFrame, feature_names: Sequence[str], group_by: Sequence[str], count_col: str
) -> DataFrame:
    """Compute the Pearson ``correlation`` of each feature pair, keyed by ``x_name`` and ``y_name``.

    The correlation is null if either feature is constant.
    """
    pair_structs = [
        f"""struct('{x_name}' AS x_name, '{y_name}' AS y_name, count(*) AS {count_col},
                   if(min({x}) < max({x}) AND min({y}) < max({y}),
                      try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})),
                      NULL) AS correlation)"""
        for (x_name, x), (y_name, y) in combinations(
            zip(feature_names, vector_elements("features", len(feature_names))), 2
        )
    ]
    aggregated_df = df.groupBy(*group_by).agg(
        expr(f"array({', '.join(pair_structs)}) AS cells")
    )
    return aggregated_df.selectExpr(*group_by, "inline(cells)")


def estimate_density_curves(
    df: DataFrame, group_by: Sequence[str], n_points: int = 200
) -> DataFrame:
    """Estimate the Gaussian kernel density of ``value`` for each non-constant group.

    The bandwidth follows Scott's rule. Each curve runs from three bandwidths below the minimum to
    three above the maximum. Values are binned first, and each bin contributes only to grid points
    within the kernel cutoff, so the kernel is evaluated per bin rather than per row.
    """
    grid_params_df = materialize(
        summarise(df, group_by, "n")
        .filter("min_value < max_value AND std_value > 0")
        .selectExpr("*", "std_value * pow(n, -0.2D) AS bandwidth")
        .selectExpr(
            *group_by,
            "n",
            "bandwidth",
            "min_value - 3 * bandwidth AS origin",
            f"(max_value - min_value + 6 * bandwidth) / {n_points - 1} AS spacing",
        )
    )
    bins_df = (
        join_lookup(df, grid_params_df, group_by)
        .selectExpr(
            "*", f"floor((value - origin) / bandwidth * {_BINS_PER_BANDWIDTH}) AS bin"
        )
        .groupBy(*grid_params_df.columns, "bin")
        .agg(expr("count(*) AS weight"), expr("avg(value - origin) AS centre"))
    )
    first_point = (
        f"int(greatest(floor((centre - {_KERNEL_CUTOFF} * bandwidth) / spacing), 0))"
    )
    last_point = f"int(least(ceil((centre + {_KERNEL_CUTOFF} * bandwidth) / spacing), {n_points - 1}))"
    kernel = (
        "exp(-pow((point_no * spacing - centre) / bandwidth, 2) / 2) / sqrt(2 * pi())"
    )
    contributions_df = bins_df.selectExpr(
        "*", f"explode(sequence({first_point}, {last_point})) AS point_no"
    ).selectExpr(*group_by, "point_no", f"weight * {kernel} / (n * bandwidth) AS share")
    grid_df = grid_params_df.selectExpr(
        "*", f"explode(sequence(0, {n_points - 1})) AS point_no"
    ).selectExpr(
        *group_by, "point_no", "0D AS share", "origin + point_no * spacing AS x_value"
    )
    return (
        grid_df.unionByName(contributions_df, allowMissingColumns=True)
        .groupBy(*group_by, "point_no")
        .agg(expr("max(x_value) AS x_value"), expr("sum(share) AS density"))
    )
