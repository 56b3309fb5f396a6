"""Tests against hand-computed results, independent of the SQL and brute-force references."""

from tablelearn.functions import hashing
from tablelearn.operators import roc
from tablelearn.plans import flowers, icu, rating_files, ratings
from tablelearn.sources.tables import read_table
from tests.support import create_df, collect_sorted_rows, write_data_folder


def test_hash_buckets_match_md5(spark):
    bucket_exprs = [
        hashing.hash_bucket(["7", "1093"], 42, 10_000),
        hashing.hash_bucket(["7", "1093"], "42|fold", 3),
        hashing.hash_bucket(["17"], 42, 10),
        hashing.hash_bucket(["17"], 0, 10_000),
    ]
    assert collect_sorted_rows(spark.range(1).selectExpr(*bucket_exprs)) == [
        (2384, 1, 1, 5644)
    ]


def test_split_and_fold_assignments_match_hash_buckets(spark, tmp_path):
    tables = {"ratings": [(7, 1093, 4.0, None)], "icu_train_lines": [(17, "1 " * 22)]}
    data_dir = write_data_folder(tmp_path, tables)
    assert collect_sorted_rows(ratings.ratings_split(spark, data_dir)) == [
        (7, 1093, 4.0, "train")
    ]
    assert collect_sorted_rows(ratings.ratings_folds(spark, data_dir)) == [
        (7, 1093, 4.0, 1)
    ]
    assert collect_sorted_rows(icu.icu_folds(spark, data_dir)) == [(17, 1, 1, 1, 1)]


def test_zero_rating_overrides_negative_rating_regardless_of_order(spark, tmp_path):
    lines = [
        "1::1::-1",
        "1::1::0",
        "2::1::0",
        "2::1::-1",
        "3::1::-1",
        "4::1::0",
        "4::1::2.5",
    ]
    data_dir = write_data_folder(tmp_path, {"rating_lines": list(enumerate(lines))})
    merged_df = rating_files.rating_lines_stream_merge(spark, data_dir)
    assert collect_sorted_rows(merged_df) == [(3, 1, -1.0, 1), (4, 1, 2.5, 2)]


def test_train_test_overlap_treats_negative_zero_as_zero(spark, tmp_path):
    tables = {
        "icu_train_lines": [(1, "0 0" + " 1.5" * 20), (2, "1 0.0" + " 1.5" * 20)],
        "icu_test_lines": [(8, "1 -0" + " 1.50" * 20), (9, "1 1e-9" + " 1.5" * 20)],
    }
    overlap_df = icu.icu_train_test_overlap(spark, write_data_folder(tmp_path, tables))
    assert collect_sorted_rows(overlap_df) == [(8, 1, 2, 1)]


def test_tied_scores_get_half_credit_in_auc_and_share_one_roc_point(spark):
    rows = [(1, 2.0), (1, 0.0), (0, -0.0), (0, 0.0), (0, -1.0)]
    scored_df = create_df(spark, rows, "label INT, score DOUBLE")
    assert collect_sorted_rows(roc.exact_area(scored_df, "score")) == [
        (2, 3, (3 + 0.5 + 0.5 + 1) / 6)
    ]
    points = [point[:4] for point in collect_sorted_rows(roc.curve(scored_df, "score"))]
    assert points == [(1, 2.0, 1, 0), (2, 0.0, 2, 2), (3, -1.0, 2, 3)]


def test_unseen_species_is_encoded_as_zeros_and_reported(spark, tmp_path):
    species_by_id = {17: "alba", 3: "nova"}
    rows = [
        (flower_id, 1.0, 1.0, 1.0, 1.0, name)
        for flower_id, name in species_by_id.items()
    ]
    data_dir = write_data_folder(tmp_path / "in", {"flowers": rows})
    encoded_df = flowers.flower_one_hot(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(encoded_df) == [
        (3, "test", "nova", 1, [0]),
        (17, "train", "alba", 0, [1]),
    ]
    assert collect_sorted_rows(
        read_table(spark, f"{tmp_path}/reports/unseen_species")
    ) == [("nova", 1)]
