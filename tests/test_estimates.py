"""Test that sketch-based and binned estimates stay within their documented error bounds."""

import numpy as np
import pytest

from tablelearn.operators import profiling, roc
from tablelearn.operators.ratings import estimate_profile
from tablelearn.plans import flowers, flowers_sql, icu_sql, mortality, ratings
from tablelearn.sources.schemas import MEASURES
from tests import brute_force
from tests.support import (
    parametrize_data_dirs,
    collect_sorted_rows,
    run_sql,
    run_sql_to_pandas,
    to_pandas,
)


def measurements_by_group(data_dir):
    valid_flowers = run_sql_to_pandas(flowers_sql.VALIDATED_FLOWERS, data_dir).query(
        "is_valid"
    )
    return {
        (species, name): column
        for species, group in valid_flowers.groupby("species")
        for name, column in zip(MEASURES, np.stack(group.features).T)
    }


def assert_valid_density(curve, values):
    curve = curve.sort_values("point_no")
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    points = np.linspace(
        values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200
    )
    kernels = np.exp(-((np.subtract.outer(points, values) / bandwidth) ** 2) / 2)
    density = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
    assert curve.point_no.tolist() == list(range(200))
    assert curve.x_value.to_numpy() == pytest.approx(points, abs=1e-9)
    assert curve.density.to_numpy() == pytest.approx(density, abs=0.002 * density.max())
    assert curve.density.min() >= 0


@parametrize_data_dirs("medium", "odd", "empty")
def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts_sql = """
        SELECT count(*), count(DISTINCT user_id), count(DISTINCT movie_id),
               count(DISTINCT (user_id, movie_id))
        FROM ratings
        WHERE user_id NOTNULL AND movie_id NOTNULL AND isfinite(rating) AND rating <> 0"""
    n_rows, *distinct_counts = (
        run_sql(exact_counts_sql, data_dir).to_pylist()[0].values()
    )
    (profile,) = collect_sorted_rows(ratings.ratings_profile_approx(spark, data_dir))
    assert profile[0] == n_rows
    assert profile[1:] == pytest.approx(distinct_counts, rel=0.05)


def test_duplicates_and_partitioning_do_not_change_distinct_counts(spark):
    ratings_df = spark.range(200_000).selectExpr(
        "id % 70001 AS user_id", "id AS movie_id", "1F rating"
    )
    duplicated_df = ratings_df.union(ratings_df.where("user_id < 9000")).repartition(3)
    assert (
        estimate_profile(ratings_df).first()[1:]
        == estimate_profile(duplicated_df).first()[1:]
    )


@parametrize_data_dirs("medium", "odd", "empty")
def test_auc_bounds_contain_exact_auc(spark, data_dir):
    records = run_sql_to_pandas(icu_sql.RECORDS, data_dir)
    coefficients = (
        run_sql_to_pandas("FROM mortality_models", data_dir)
        .set_index("model_id")
        .coefficients
    )
    rows = mortality.mortality_auc_approx(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 2 * len(coefficients)
    for row in rows:
        source_records = records[records.source_name == row.source_name]
        assert row.n_records == len(source_records)
        if source_records.empty:
            assert row[3:] == (None, None, None)
            continue
        scores = brute_force.margins(
            np.stack(source_records.features), 0, coefficients[row.model_id]
        )
        assert (
            0
            <= row.auc_low
            <= brute_force.compute_roc_auc(source_records.label, scores)
            <= row.auc_high
            <= 1
        )
        assert row.auc_high - 0.005 <= row.auc_estimate <= row.auc_low + 0.005


def test_auc_is_undefined_for_single_class(spark):
    scored_df = spark.range(50).selectExpr(
        "id % 2 AS model_id", "int(id % 2) label", "id / 7 score"
    )
    assert collect_sorted_rows(roc.exact_area(scored_df, "score", ["model_id"])) == [
        (0, 0, 25, None),
        (1, 25, 0, None),
    ]
    estimates = collect_sorted_rows(roc.estimate_auc(scored_df, "score", ["model_id"]))
    assert estimates == [(model_id, 25, None, None, None) for model_id in (0, 1)]


@parametrize_data_dirs("medium", "odd", "empty")
def test_quartiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = measurements_by_group(data_dir)
    rows = collect_sorted_rows(flowers.flower_quartiles_approx(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(groups)
    for species, name, n_flowers, *quartiles in rows:
        values = groups[species, name]
        assert n_flowers == len(values)
        for probability, value in zip([0.25, 0.5, 0.75], quartiles, strict=True):
            assert value in values
            assert (
                np.mean(values < value) - 0.01
                <= probability
                <= np.mean(values <= value) + 0.01
            )


@parametrize_data_dirs("medium", "odd", "empty")
def test_density_curves_match_exact_kde(spark, data_dir):
    groups = measurements_by_group(data_dir)
    curves = to_pandas(flowers.flower_density_curves(spark, data_dir))
    curves = dict(list(curves.groupby(["species", "measure_name"])))
    assert set(curves) == {key for key, values in groups.items() if np.ptp(values) > 0}
    for key, curve in curves.items():
        assert_valid_density(curve, groups[key])


def test_density_stays_accurate_when_outliers_widen_grid(spark):
    value_expr = (
        "CASE id WHEN 0 THEN 9e5 WHEN 1 THEN -4e5 ELSE 100 * sin(id) END AS value"
    )
    values_df = spark.range(20_000).selectExpr("'all' AS name", value_expr)
    curve = to_pandas(profiling.estimate_density_curves(values_df, ["name"]))
    assert_valid_density(curve, to_pandas(values_df).value.to_numpy())
