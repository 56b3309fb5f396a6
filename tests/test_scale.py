"""Tests for query plan structure and the fallback strategies for large tables and skewed keys."""

import re
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tablelearn.operators import ordering, roc
from tablelearn.operators.blocks import group_into_blocks
from tablelearn.operators.lookup import BROADCAST_CONF_KEY, join_lookup
from tablelearn.operators.network.training import TrainingConfig
from tablelearn.operators.parsing import parse_records
from tablelearn.plans import (
    baseline,
    baseline_sql,
    biosignals,
    biosignals_sql,
    flower_net,
    flowers,
    flowers_sql,
    icu,
    icu_sql,
    mortality,
    mortality_sql,
    ratings,
    ratings_sql,
)
from tablelearn.sources.inputs import read_input
from tests import odd_tables
from tests.support import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    write_data_folder,
)


def max_partition_fraction(df):
    sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_duplicate_hot_key_rows_are_salted_when_lookup_is_large(
    spark, configure, hot_key
):
    df = spark.range(0, 90_000, 1, 24).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id % 5000) AS key"
    )
    lookup_df = spark.range(4_000).selectExpr("int(id) AS key", "-id AS found")
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(df, lookup_df, "key", "left")
    )

    configure(BROADCAST_CONF_KEY, 1_000)
    configure("spark.sql.adaptive.enabled", "false")
    joined_df = join_lookup(df, lookup_df, "key", "left")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert max_partition_fraction(joined_df) < 0.25
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", "left")
    )


def test_rows_with_map_columns_can_be_salted(spark, configure):
    configure(BROADCAST_CONF_KEY, 0)
    df = spark.range(9).selectExpr(
        "id % 2 AS key", "struct(map(id, 1)) AS `odd``.name`"
    )
    assert join_lookup(df, spark.range(1).toDF("key"), "key").count() == 5


@pytest.mark.parametrize("n_rows", [0, 50_000])
def test_large_lookup_is_not_replicated_without_skew(spark, configure, n_rows):
    configure(BROADCAST_CONF_KEY, 0)
    joined_df = join_lookup(
        spark.range(n_rows), spark.range(100).selectExpr("id", "-id found"), "id"
    )
    assert "explode" not in get_physical_plan(
        joined_df
    ) and "Broadcast" not in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == [
        (key, -key) for key in range(min(n_rows, 100))
    ]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (ratings.ratings_split_coverage, ratings_sql.SPLIT_COVERAGE),
        (ratings.unrated_candidates, ratings_sql.UNRATED_CANDIDATES),
        (baseline.baseline_cv_report, baseline_sql.ERRORS_BY_DAMPING_AND_FOLD),
        (baseline.baseline_top5_per_user, baseline_sql.TOP_PERSONAL_MOVIES),
        (icu.icu_train_test_overlap, icu_sql.OVERLAPPING_RECORDS),
        (mortality.mortality_auc_exact, mortality_sql.TEST_AUCS),
        (mortality.mortality_roc_curve, mortality_sql.ROC_CURVE),
        (
            biosignals.biosignal_stream_model_switch,
            biosignals_sql.SCORES_BY_ACTIVE_MODEL,
        ),
        (flowers.flower_baseline_metrics, flowers_sql.NEAREST_MEAN_METRICS),
        (flowers.flower_one_hot, flowers_sql.ONE_HOT_SPECIES),
        (flowers.flower_split_exact_sizes, flowers_sql.EXACT_SPLIT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_sql_without_broadcast_or_partition_coalescing(
    spark, odd_dir, configure, query, statement
):
    configure(BROADCAST_CONF_KEY, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_table(query(spark, odd_dir), run_sql(statement, odd_dir))


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write a dataset with 20,001 models (two per timestamp) and over 5,000 training species."""
    rng = np.random.default_rng(0)
    models = [
        (
            model_id,
            odd_tables.DST_START_DATE
            + timedelta(seconds=2 + model_id * 7 % 10_001 * 2),
            0.5,
            weights,
        )
        for model_id, weights in enumerate(rng.normal(0, 0.01, (20_001, 21)).tolist())
    ]
    measurements = rng.uniform(0, 9, (7_500, 4)).round(1).tolist()
    tables = {
        "mortality_models": models,
        "biosignal_messages": odd_tables.TABLES["biosignal_messages"][:12],
        **dict.fromkeys(
            icu.SOURCES,
            odd_tables.assign_line_ids(odd_tables.generate_stay_lines(14, seed=1)),
        ),
        "flowers": [(i, *row, f"kind {i}") for i, row in enumerate(measurements)],
    }
    return write_data_folder(tmp_path_factory.mktemp("crowded"), tables)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (mortality.mortality_batch_scores, mortality_sql.TEST_SCORES),
        (mortality.mortality_confusion_matrix, mortality_sql.CONFUSION_MATRICES),
        (mortality.mortality_alarm_levels, mortality_sql.ALARM_THRESHOLDS),
        (mortality.mortality_best_model_by_folds, mortality_sql.FOLD_AUC_SUMMARY),
        (
            biosignals.biosignal_stream_model_switch,
            biosignals_sql.SCORES_BY_ACTIVE_MODEL,
        ),
        (flowers.flower_baseline_metrics, flowers_sql.NEAREST_MEAN_METRICS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_sql_with_many_models_and_species(
    spark, crowded_dir, query, statement
):
    assert_same_table(query(spark, crowded_dir), run_sql(statement, crowded_dir))


def test_network_has_one_output_per_species_at_high_cardinality(
    spark, crowded_dir, tmp_path
):
    paths = f"{crowded_dir}/flowers.parquet", str(tmp_path)
    summary_df = flower_net.run_flower_classifier(
        spark, *paths, training=TrainingConfig(max_iterations=1)
    )
    n_train, n_test, n_unseen, n_classes, n_weights, *_ = summary_df.first()
    assert n_classes == n_train > 5_000 and n_unseen == n_test
    assert n_weights == 1744 + 17 * n_classes
    sample_df = flowers.read_valid_flowers(spark, crowded_dir).limit(500)
    predictions_df = flower_net.Network.load(spark, f"{tmp_path}/model").classify(
        sample_df
    )
    probabilities = np.stack(predictions_df.toArrow()["probabilities"].to_numpy())
    assert probabilities.shape == (500, n_classes) and np.allclose(
        probabilities.sum(axis=1), 1
    )


@pytest.mark.parametrize("measure", [roc.exact_area, roc.curve])
def test_roc_shuffles_scores_once_to_aggregate_and_once_to_sort(
    spark, monkeypatch, measure
):
    plans = []
    checkpoint = type(spark.range(0)).checkpoint
    monkeypatch.setattr(
        type(spark.range(0)),
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    scored_df = spark.range(999).selectExpr(
        "id % 2 AS label", "id % 3 AS g", "sin(id) AS score"
    )
    plans.append(get_physical_plan(measure(scored_df, "score", ["g"])))
    nodes = "\n".join(plans).splitlines()
    shuffle_inputs = [
        child for node, child in zip(nodes, nodes[1:]) if "- Exchange" in node
    ]
    range_totals_pattern = re.compile(r"Aggregate\(keys=\[g#\w+, range_no#\w+\]")
    assert sum(not range_totals_pattern.search(node) for node in shuffle_inputs) == 2


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = ordering.top_per_group(
        spark.range(99).selectExpr("id", "id % 2 AS g"), ["g"], ["id"], 5
    )
    after_shuffle, before_shuffle = get_physical_plan(top_df).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "WindowGroupLimit" in after_shuffle


def test_cleaning_and_splitting_prune_columns_and_shuffle_once(spark, odd_dir):
    plan = get_physical_plan(ratings.ratings_folds(spark, odd_dir))
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan and "rated_at" not in plan
    assert "PushedFilters: [IsNotNull(" in plan


def test_filtering_by_split_hashes_each_row_once(spark, odd_dir):
    test_df = (
        ratings.read_split_ratings(spark, odd_dir)
        .filter("split_name = 'test'")
        .drop("split_name")
    )
    assert str(test_df._jdf.queryExecution().optimizedPlan()).count("md5(") == 1


def test_grouping_into_many_blocks_shuffles_once(spark):
    sizes_df = group_into_blocks(spark.range(100_000), "id", 1_000).count()
    assert get_physical_plan(sizes_df).count("Exchange") == 1
    assert [block_no for block_no, _ in collect_sorted_rows(sizes_df)] == list(
        range(1_000)
    )
    assert sizes_df.rdd.getNumPartitions() < 1_000


@pytest.mark.parametrize("n_blocks", [100, 1_000])
def test_block_count_per_partition_is_bounded(spark, n_blocks):
    sizes_df = group_into_blocks(spark.range(100_000), "id", n_blocks).count()
    partition_stats = (
        sizes_df.groupBy(spark_partition_id()).agg(count("*"), F.sum("count")).collect()
    )
    assert max(block_count for _, block_count, _ in partition_stats) <= 4
    assert sum(row_count for _, _, row_count in partition_stats) == 100_000


def test_each_line_is_tokenized_once(spark, odd_dir):
    records_df = parse_records(read_input(spark, odd_dir, icu.TRAIN)).accepted
    assert get_physical_plan(records_df).count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "query",
    [
        mortality.mortality_auc_exact,
        mortality.mortality_auc_approx,
        mortality.mortality_roc_curve,
        mortality.mortality_confusion_matrix,
        icu.icu_feature_profile,
        icu.icu_folds,
        flowers.flower_correlations,
        flowers.flower_density_curves,
    ],
)
def test_reports_avoid_python_udfs_single_partitions_and_cross_joins(
    spark, odd_dir, query
):
    plan = get_physical_plan(query(spark, odd_dir))
    for operator in (
        "Python",
        "InArrow",
        "SinglePartition",
        "CartesianProduct",
        "NestedLoop",
    ):
        assert operator not in plan
