"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from collections import Counter
from math import inf, nan

import numpy as np

from tablelearn.llm import embedding_dedup, queries
from tablelearn.llm.embedding_dedup import (
    VectorSearchConfig,
    find_near_duplicate_vectors,
)
from tablelearn.llm.quantiser import Quantiser, normalise_rows
from tests.llm import corpus
from tests.support import create_df, collect_sorted_rows

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def rotate_vectors(vectors, cosine, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalise_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(matrix):
    adjacency = normalise_rows(matrix) @ normalise_rows(matrix).T >= 0.9
    roots = corpus.min_id_per_component(
        list(range(len(matrix))), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]


def search(spark, matrix, **config_kwargs):
    vectors_df = create_df(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    return collect_sorted_rows(
        find_near_duplicate_vectors(vectors_df, VectorSearchConfig(**config_kwargs))
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    anchors = normalise_rows(rng.standard_normal((1_500, 64)))
    neighbours = rotate_vectors(anchors[:1_000], 0.9001, rng), rotate_vectors(
        anchors[1_000:], 0.8999, rng
    )
    matrix = np.vstack([anchors, *neighbours]) * rng.uniform(0.1, 10, (3_000, 1))
    actual, expected = (
        np.array(rows)[:, 1]
        for rows in (search(spark, matrix), brute_force_dedup(matrix))
    )
    assert expected.sum() == 2_000 and (actual <= expected).all()
    assert actual.sum() >= 0.98 * expected.sum()


def test_skewed_inverted_list_matches_brute_force_with_small_tiles(spark):
    rng = np.random.default_rng(1)
    background = normalise_rows(rng.standard_normal((300, 30)))
    cluster = rotate_vectors(np.tile(background[0], (200, 1)), 0.95, rng)
    matrix = np.vstack(
        [background, cluster, cluster[:5], np.tile(background[1], (100, 1))]
    )
    assert search(spark, matrix, recall=1.0, block_rows=48) == brute_force_dedup(matrix)


def test_dense_cluster_is_counted_without_all_pairs_comparison(spark, monkeypatch):
    rng = np.random.default_rng(4)
    original_tiles = embedding_dedup._tiles
    pair_counts = []

    def count_pairs(*args):
        sides = original_tiles(*args)
        keys = ["list_no", "tile_row", "tile_column"]
        member_counts, query_counts = (
            Counter(collect_sorted_rows(side.select(keys))) for side in sides
        )
        pair_counts.append(
            sum(n * query_counts[tile] for tile, n in member_counts.items())
        )
        return sides

    monkeypatch.setattr(embedding_dedup, "_tiles", count_pairs)
    background = normalise_rows(rng.standard_normal((100, 32)))
    cluster = rotate_vectors(np.tile(background[0], (900, 1)), 0.99, rng)
    border_points = rotate_vectors(np.tile(background[0], (20, 1)), 0.91, rng)
    matrix = np.vstack([background, cluster, border_points, cluster[:3]])
    assert search(spark, matrix, recall=1.0, block_rows=256) == brute_force_dedup(
        matrix
    )
    assert pair_counts[0] < 900**2 / 3


def test_probes_cover_all_lists_of_large_near_duplicate_cluster():
    rng = np.random.default_rng(3)
    vectors = normalise_rows(rng.standard_normal((15_000, 64)))
    vectors[:5_000] = rotate_vectors(np.tile(vectors[0], (5_000, 1)), 0.999, rng)
    quantiser = Quantiser.fit(vectors, 122, 0.9, rng)
    n_probes = quantiser.probes_for(vectors, 0.9, 0.995, rng)
    probes = quantiser.lists_by_distance(vectors[:5_000])[:, :n_probes]
    assert all(
        (probes == assigned_list).any(axis=1).all()
        for assigned_list in set(probes[:, 0])
    )
    assert n_probes < len(quantiser.centroids) / 3


def test_similarity_estimate_is_within_quantisation_error():
    rng = np.random.default_rng(2)
    vectors = normalise_rows(rng.standard_normal((800, 30)))
    quantiser = Quantiser.fit(vectors, 1, 0.9, rng)
    codes, quantisation_errors = quantiser.encode(vectors, np.zeros(len(vectors), int))
    estimate_errors = np.abs(
        quantiser.estimates(0, codes, vectors) - vectors @ vectors.T
    )
    assert codes.shape == (800, 8) and quantisation_errors.mean() < 0.5
    assert (estimate_errors <= quantisation_errors[:, None] + 1e-5).all()


def test_handles_edge_case_vectors_and_conflicting_columns(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    expected_links = {
        (1, (1e300, 1e300)): (3, 1),
        (2, (1e-300, 1e-300)): (3, 1),
        (None, (2.0, 2.1)): (3, 1),
        (3, (-1.0, -1.0)): (0, 3),
        (4, (1.0, 1.0, 0.0)): (0, 4),
        (6, (1.0, 0.0, 0.0, 0.0)): (1, 5),
        (5, (9.0, 3.0, 3.0, 1.0)): (1, 5),
    }
    valid_rows = [*expected_links, (2, (1e-300, 1e-300))]
    rows = [
        *((vec_id, list(vector)) for vec_id, vector in valid_rows),
        *enumerate(invalid_vectors, start=100),
    ]
    expected = [
        (row[0], *expected_links[row], row[0] == expected_links[row][1])
        for row in valid_rows
    ]
    expected += [
        (vec_id, 0, vec_id, True) for vec_id, _ in enumerate(invalid_vectors, start=100)
    ]
    vectors_df = corpus.with_conflicting_columns(
        create_df(spark, rows, VECTOR_SCHEMA), "vector", "n_links"
    )
    assert Counter(
        collect_sorted_rows(find_near_duplicate_vectors(vectors_df))
    ) == Counter(expected)


def test_handles_empty_input(spark):
    result_df = find_near_duplicate_vectors(create_df(spark, [], VECTOR_SCHEMA))
    assert (
        result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
        and result_df.isEmpty()
    )


def test_query_matches_brute_force(spark, small_dir):
    rows = collect_sorted_rows(
        queries.read_corpus_table(spark, small_dir, "embeddings")
    )
    result_df = queries.embedding_duplicates(spark, small_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert collect_sorted_rows(result_df) == brute_force_dedup(
        np.array([vector for _, vector, _ in rows])
    )
