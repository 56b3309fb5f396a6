"""Tests for executor-side numerical routines, run without a Spark session."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from tablelearn.operators.als import block_tasks, least_squares, top_products
from tablelearn.operators.als.settings import ALSConfig, seeded_start
from tablelearn.operators.logistic import newton
from tablelearn.operators.network import layers
from tests import brute_force

RATING_COUNTS = [1, 1, 2, 3, 4, 5, 6, 9, 23, 24, 70, 9_000]


def test_task_functions_unpickle_without_importing_package(tmp_path):
    tasks = [
        block_tasks.movie_evidence,
        top_products.search,
        newton.loss_sums,
        layers.adam_epoch,
    ]
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); exit('tablelearn' in sys.modules)"
    command = [sys.executable, "-c", script]
    subprocess.run(
        command, input=cloudpickle.dumps(tasks), cwd=tmp_path, check=True, timeout=120
    )


def solve_all(dst_ids, src_ids, ratings, src_factors, config):
    batches = list(least_squares.batch_ratings(dst_ids, src_ids, ratings))
    padded_factors = least_squares.pad_vectors(src_factors)
    dst_factors = np.full((dst_ids.max() + 1, src_factors.shape[1]), np.nan)
    for solved_ids, solved_factors in least_squares.solve_batches(
        batches, padded_factors, config
    ):
        dst_factors[solved_ids] = solved_factors
    return dst_factors


@pytest.mark.parametrize("rank", [1, 4, 22])
@pytest.mark.parametrize("nonnegative", [False, True])
def test_batched_solver_matches_individual_ridge_regressions(rank, nonnegative):
    rng = np.random.default_rng(rank)
    src_factors = rng.normal(0.2, 0.5, (50, rank))
    dst_ids = np.repeat(np.arange(3 * len(RATING_COUNTS)), RATING_COUNTS * 3)
    src_ids = rng.integers(0, 50, len(dst_ids))
    ratings = rng.uniform(-1, 5, len(dst_ids))
    config = ALSConfig(nonnegative=nonnegative)
    for dst_id, actual in enumerate(
        solve_all(dst_ids, src_ids, ratings, src_factors, config)
    ):
        mask = dst_ids == dst_id
        expected = brute_force.solve_ridge(
            src_factors[src_ids[mask]], ratings[mask], nonnegative
        )
        assert actual == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize("nonnegative", [False, True])
def test_solution_is_finite_for_extreme_ratings_and_identical_factors(nonnegative):
    dst_ids = np.repeat([0, 1], [3, 30])
    ratings = np.full(len(dst_ids), 3e38)
    src_ids = np.zeros_like(dst_ids)
    config = ALSConfig(nonnegative=nonnegative)
    assert np.isfinite(
        solve_all(dst_ids, src_ids, ratings, np.full((1, 8), 1e19), config)
    ).all()


def test_initial_factors_depend_only_on_movie_id():
    movie_ids = np.array([0, -5, 2**63 - 1, 17])
    assert (seeded_start(movie_ids, 8)[::-1] == seeded_start(movie_ids[::-1], 8)).all()
    assert len(np.unique(seeded_start(movie_ids, 8))) == 32


def test_als_config_rejects_zero_penalty():
    with pytest.raises(ValueError, match="penalty"):
        ALSConfig(penalty=0)


@pytest.mark.parametrize("k", [1, 5, 40])
@pytest.mark.parametrize("kind", ["tied", "any direction", "one direction", "opposed"])
def test_pruned_top_k_search_matches_full_sort(monkeypatch, kind, k):
    monkeypatch.setattr(top_products, "_USERS_PER_CONE", 20)
    monkeypatch.setattr(top_products, "_MOVIES_PER_PRODUCT", 16)
    rng = np.random.default_rng(k)
    user_factors, movie_factors = {
        "tied": rng.integers(-1, 2, (2, 300, 3)) / 2,
        "any direction": rng.normal(0, 1, (2, 300, 3)),
        "one direction": rng.normal(1, 0.1, (2, 300, 3)),
        "opposed": rng.normal([[[1]], [[-1]]], 0.1, (2, 300, 3)),
    }[kind]
    is_rated = rng.random((300, 300)) < np.linspace(0, 1, 300)[:, None]
    scores = np.where(is_rated, -np.inf, user_factors @ movie_factors.T)
    expected_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    actual = top_products.search(user_factors, np.nonzero(is_rated), movie_factors, k)
    assert actual.scores == pytest.approx(
        np.take_along_axis(scores, expected_indices, 1)
    )
    assert (actual.movies == expected_indices)[actual.scores > -np.inf].all()


def test_approximate_search_takes_fewer_steps_on_large_catalogue(monkeypatch):
    score_counts = []
    original_admit = top_products._admit

    def count_scores(top_k, rows, candidates, scores):
        score_counts[-1].append(scores.size)
        original_admit(top_k, rows, candidates, scores)

    def search(approx_fraction):
        score_counts.append([])
        return top_products.search(
            user_factors, np.empty((2, 0), int), movie_factors, 5, approx_fraction
        )

    monkeypatch.setattr(top_products, "_admit", count_scores)
    rng = np.random.default_rng(0)
    user_factors, movie_factors = (
        rng.normal([1.8, 0, 0, 0], 0.3, (n, 4)) for n in (8_000, 300_000)
    )
    exact, approx = search(0), search(0.05)
    assert (approx.scores >= exact.scores[:, -1:]).mean() > 0.99
    assert len(score_counts[1]) < len(score_counts[0]) / 2
    assert (
        sum(score_counts[1])
        < sum(score_counts[0])
        < 0.02 * len(user_factors) * len(movie_factors)
    )


def numerical_gradient(func, point, step=1e-6):
    deltas = step * np.eye(point.size).reshape(-1, *point.shape)
    return np.array(
        [(func(point + delta) - func(point - delta)) / (2 * step) for delta in deltas]
    )


def test_log_loss_gradient_and_hessian_match_finite_differences():
    rng = np.random.default_rng(0)
    design_matrix = rng.normal(size=(700, 4))
    labels = rng.integers(0, 2, 700)

    def evaluate(weights):
        return [
            p[0]
            for p in newton.unpack_loss_sums(
                newton.loss_sums(design_matrix, labels, weights[None]), 4
            )
        ]

    weights = rng.normal(size=4)
    loss, gradient, hessian = evaluate(weights)
    assert loss == pytest.approx(
        np.logaddexp(0, design_matrix @ weights * (1 - 2 * labels)).sum()
    )
    assert gradient == pytest.approx(
        numerical_gradient(lambda w: evaluate(w)[0], weights), abs=1e-5
    )
    assert hessian == pytest.approx(
        numerical_gradient(lambda w: evaluate(w)[1], weights), abs=1e-5
    )
    assert np.isfinite(evaluate(1e6 * weights)[0])


def test_newton_subproblem_solutions_satisfy_optimality_conditions():
    rng = np.random.default_rng(1)
    factors = rng.normal(size=(200, 9, 6))
    hessians, (weights, gradients) = factors.mT @ factors, rng.normal(size=(2, 200, 6))
    l1_penalty = rng.choice([0, 0.5, 5], (200, 6))
    solutions, improvements = newton.solve_newton_subproblems(
        weights, gradients, hessians, l1_penalty
    )
    smooth_grads = gradients + np.matvec(hessians, solutions - weights)
    assert np.where(
        solutions == 0, 0, smooth_grads + l1_penalty * np.sign(solutions)
    ) == pytest.approx(0, abs=1e-9)
    assert (np.abs(smooth_grads) <= l1_penalty + 1e-9).all()
    assert (improvements > 0).all() and (solutions == 0).any()


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(2)
    net = [layer + 0.01 for layer in layers.init_layers([4, 5, 5, 4, 3], seed=0)]
    features = rng.normal(size=(20, 4))
    labels = rng.integers(0, 3, 20)
    for layer_idx, gradient in enumerate(
        layers.compute_gradients(net, features, labels)
    ):

        def loss(layer, layer_idx=layer_idx):
            perturbed_net = [*net[:layer_idx], layer, *net[layer_idx + 1 :]]
            return -np.log(
                layers.forward(perturbed_net, features)[-1][range(20), labels]
            ).mean()

        assert gradient.ravel() == pytest.approx(
            numerical_gradient(loss, net[layer_idx]), abs=1e-7
        )
