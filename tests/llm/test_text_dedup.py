"""Test near-duplicate detection against brute force, and the sketch against its definition."""

import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablelearn.llm import queries, text_dedup
from tablelearn.llm.shingles import SimilaritySketcher, shingle_sets
from tablelearn.llm.text_dedup import (
    ShingleSearchConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tablelearn.operators.lookup import BROADCAST_CONF_KEY
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_words,
    documents_from_texts,
    generate_text,
)
from tests.support import collect_sorted_rows

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}


def brute_force_dedup(ids, texts):
    doc_shingles = list(map(shingles, texts))
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(doc_shingles), 2)
        if not left.isdisjoint(right)
        and 100 * len(left & right) >= 75 * len(left | right)
    ]
    groups = zip(ids, doc_shingles, corpus.min_id_per_component(list(ids), edges))
    return Counter(
        (doc_id, len(shingle_set), group, doc_id == group)
        for doc_id, shingle_set, group in groups
    )


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé \t\n\v\f\r\x1c\x85\xa0", max_size=40), max_size=5))
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed = [
        set(hashes.tolist()) for hashes in shingle_sets(pa.array(texts, pa.string()), 5)
    ]
    unhashed = list(map(shingles, texts))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@pytest.mark.parametrize("n_elements", [4, 40, 4_000])
def test_sketches_are_dense_mergeable_and_estimate_jaccard(n_elements):
    sketcher = SimilaritySketcher(48, 5, seed=1)
    rng = np.random.default_rng(0)
    estimates = []
    for _ in range(200):
        full_set = rng.integers(2**64, size=n_elements, dtype=np.uint64)
        subset, remainder = np.split(full_set, [3 * n_elements // 4])
        full_sketch, subset_sketch, remainder_sketch = map(
            sketcher.sketch, (full_set, subset, remainder)
        )
        assert remainder_sketch.max() >> 48 < 2 * sketcher.size
        assert (full_sketch == np.minimum(subset_sketch, remainder_sketch)).all()
        assert (sketcher.band_keys(full_set) == sketcher.band_keys(subset)).any()
        estimates.append(np.mean(full_sketch == subset_sketch))
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert np.std(estimates) < 1.15 * (0.75 * 0.25 / sketcher.size) ** 0.5


def test_query_matches_brute_force(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    result_df = queries.text_duplicates(spark, medium_dir)
    assert Counter(collect_sorted_rows(result_df)) == brute_force_dedup(
        table["doc_id"], table["text"]
    )


def test_near_threshold_groups_are_exact_with_small_tiles_and_no_broadcast(
    spark, configure
):
    configure(BROADCAST_CONF_KEY, 0)
    words = generate_text(400, 0).split()
    passage = generate_text(60, 1)
    texts = [
        *(" ".join(words[:n]) for n in (104, 79)),
        *(" ".join(words[200 : 200 + n]) for n in (104, 78)),
        *(
            " ".join(generate_text(300, 2).split()[i : i + 100])
            for i in range(96, -1, -12)
        ),
        *(replace_words(generate_text(120, 3), seed % 7, seed) for seed in range(90)),
        *(f"{passage} {generate_text(6 + seed % 12, seed)}" for seed in range(10, 50)),
    ]
    result_df = find_near_duplicate_groups(
        documents_from_texts(spark, texts), ShingleSearchConfig(block_shingles=12_000)
    )
    assert Counter(collect_sorted_rows(result_df)) == brute_force_dedup(
        range(len(texts)), texts
    )


@pytest.mark.parametrize(
    ("text_of", "n_groups"),
    [
        (lambda seed: replace_words(generate_text(200, 0), 1, seed), 1),
        (lambda seed: f"{generate_text(100, -1)} {generate_text(20, seed + 2)}", 1_500),
    ],
    ids=["near copies", "one template"],
)
def test_hot_bucket_is_resolved_without_tiling(spark, monkeypatch, text_of, n_groups):
    member_counts = []
    original_tiles = text_dedup._tiles

    def record_member_count(members_df, *args):
        member_counts.append(members_df.count())
        return original_tiles(members_df, *args)

    monkeypatch.setattr(text_dedup, "_tiles", record_member_count)
    # With blocks this small, any bucket of several hundred documents is treated as a hot bucket.
    docs_df = documents_from_texts(spark, list(map(text_of, range(1_500))))
    result_df = find_near_duplicate_groups(
        docs_df, ShingleSearchConfig(block_shingles=50_000)
    )
    group_sizes = collect_sorted_rows(result_df.groupBy("component_id").count())
    assert group_sizes == [(group, 1_500 // n_groups) for group in range(n_groups)]
    assert member_counts == [0]


def generate_near_duplicates(originals, n_copies, most_edits):
    """Generate near-duplicates of each original, each with its own unique edits."""
    return [
        replace_words(original, 1 + seed % most_edits, seed)
        for i, original in enumerate(originals)
        for seed in range(i * n_copies, (i + 1) * n_copies)
    ]


def test_large_clusters_sharing_buckets_avoid_pairwise_tiling(spark, monkeypatch):
    tile_row_counts = []
    original_tiles = text_dedup._tiles

    def record_tile_row_count(*args, **kwargs):
        tiles_df = original_tiles(*args, **kwargs)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(text_dedup, "_tiles", record_tile_row_count)
    # Three pairs of text windows: just below the similarity threshold, above it, and nested.
    windows = [
        (0, 0, 300),
        (0, 52, 352),
        (1, 0, 300),
        (1, 30, 330),
        (2, 0, 300),
        (2, 0, 205),
    ]
    originals = [
        " ".join(generate_text(400, seed).split()[start:end])
        for seed, start, end in windows
    ]
    outliers = [
        replace_words(original, 20, seed=-i) for i, original in enumerate(originals, 1)
    ]
    texts = [
        *originals,
        *outliers,
        *generate_near_duplicates(originals, 299, most_edits=1),
    ]
    result_df = find_near_duplicate_groups(
        documents_from_texts(spark, texts), ShingleSearchConfig(block_shingles=30_000)
    )
    clusters = [(0, 300), (1, 300), (2, 600), (4, 300), (5, 300)]
    singletons = [(doc_id, 1) for doc_id in range(6, 12)]
    assert (
        collect_sorted_rows(result_df.groupBy("component_id").count())
        == clusters + singletons
    )
    assert sum(tile_row_counts) < 4 * len(texts)


def test_clusters_connected_by_few_edges_match_brute_force(spark):
    words = generate_text(400, 0).split()
    other_words = generate_text(400, 1).split()
    originals = [
        " ".join(text[i : i + 150])
        for text in (words, other_words)
        for i in (0, 26, 52)
    ]
    # The first two bridges connect their clusters only via each other; the third matches both of its clusters.
    bridges = [
        " ".join(part) for part in (words[3:153], words[23:173], other_words[39:189])
    ]
    texts = [
        *originals,
        *bridges,
        *generate_near_duplicates(originals, 40, most_edits=6),
    ]
    result_df = find_near_duplicate_groups(
        documents_from_texts(spark, texts), ShingleSearchConfig(block_shingles=12_000)
    )
    assert Counter(collect_sorted_rows(result_df)) == brute_force_dedup(
        range(len(texts)), texts
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [*EDGE_CASE_ROWS, (7, generate_text(40, 4), "en", "src0")]
    docs_df = corpus.with_conflicting_columns(
        create_documents_df(spark, rows), "kept", "is_first"
    )
    ids, texts, *_ = zip(*rows)
    assert Counter(
        collect_sorted_rows(find_near_duplicate_groups(docs_df))
    ) == brute_force_dedup(ids, texts)

    deduplicated_df = drop_near_duplicates(docs_df)
    dropped = Counter(rows) - Counter(
        collect_sorted_rows(deduplicated_df.select(docs_df.columns[:4]))
    )
    assert sorted(dropped.values()) == [1, 1, 1] and {
        doc_id for doc_id, *_ in dropped
    } == {14, None, 5}
    assert (
        deduplicated_df.columns == docs_df.columns
        and corpus.preserves_conflicting_columns(deduplicated_df)
    )


def test_handles_empty_input(spark):
    result_df = find_near_duplicate_groups(create_documents_df(spark, []))
    assert (
        result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and result_df.isEmpty()
    )
