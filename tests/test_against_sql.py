"""Test each SQL-expressible query against its reference SQL on typical, edge-case and empty data."""

import pytest

from tablelearn.plans import (
    baseline,
    baseline_sql,
    biosignals,
    biosignals_sql,
    flowers,
    flowers_sql,
    icu,
    icu_sql,
    mortality,
    mortality_sql,
    rating_files,
    rating_files_sql,
    ratings,
    ratings_sql,
)
from tablelearn.streaming.runs import Schedule
from tests.support import assert_same_table, parametrize_data_dirs, run_sql

STATEMENTS = {
    rating_files.rating_lines_load: rating_files_sql.TYPED_RATING_LINES,
    rating_files.personal_lines_load: rating_files_sql.PERSONAL_LISTS,
    rating_files.movie_lines_load: rating_files_sql.LATEST_TITLES,
    rating_files.recommender_rejected_lines: rating_files_sql.MALFORMED_LINES,
    rating_files.rating_lines_stream_merge: rating_files_sql.CLEAN_RATINGS_FROM_LINES,
    ratings.ratings_clean: ratings_sql.CLEAN_RATINGS,
    ratings.ratings_keep_latest: ratings_sql.LATEST_RATINGS,
    ratings.ratings_profile: ratings_sql.RATING_COUNTS,
    ratings.ratings_split: ratings_sql.SPLIT_RATINGS,
    ratings.ratings_split_coverage: ratings_sql.SPLIT_COVERAGE,
    ratings.ratings_folds: ratings_sql.TRAINING_FOLDS,
    ratings.unrated_candidates: ratings_sql.UNRATED_CANDIDATES,
    ratings.ratings_merge_personal: ratings_sql.MERGED_RATINGS,
    baseline.baseline_predictions: baseline_sql.HELD_OUT_PREDICTIONS,
    baseline.baseline_error_metrics: baseline_sql.ERRORS_BY_SPLIT,
    baseline.baseline_grid_report: baseline_sql.ERRORS_BY_DAMPING,
    baseline.baseline_cv_report: baseline_sql.ERRORS_BY_DAMPING_AND_FOLD,
    baseline.baseline_top5_per_user: baseline_sql.TOP_PERSONAL_MOVIES,
    baseline.top5_movies_overall: baseline_sql.TOP_MOVIES_OVERALL,
    icu.icu_records_load: icu_sql.RECORDS,
    icu.icu_rejected_lines: icu_sql.INVALID_LINES,
    icu.icu_train_test_overlap: icu_sql.OVERLAPPING_RECORDS,
    icu.icu_feature_profile: icu_sql.FEATURE_PROFILE,
    icu.icu_folds: icu_sql.RECORD_FOLDS,
    mortality.mortality_model_save_load: mortality_sql.MODEL_WEIGHTS,
    mortality.mortality_batch_scores: mortality_sql.TEST_SCORES,
    mortality.mortality_confusion_matrix: mortality_sql.CONFUSION_MATRICES,
    mortality.mortality_calibration: mortality_sql.CALIBRATION_BANDS,
    mortality.mortality_auc_exact: mortality_sql.TEST_AUCS,
    mortality.mortality_roc_curve: mortality_sql.ROC_CURVE,
    mortality.mortality_alarm_levels: mortality_sql.ALARM_THRESHOLDS,
    mortality.mortality_best_model_by_folds: mortality_sql.FOLD_AUC_SUMMARY,
    biosignals.biosignal_publish_job: biosignals_sql.UNLABELLED_MESSAGES,
    biosignals.biosignal_paced_replay: biosignals_sql.REPLAY_SCHEDULE,
    biosignals.biosignal_scoring_job: biosignals_sql.MESSAGE_SCORES,
    biosignals.biosignal_timed_run: biosignals_sql.MESSAGE_SCORES,
    biosignals.biosignal_scoring_restart: biosignals_sql.MESSAGE_OUTCOMES,
    biosignals.biosignal_live_job: biosignals_sql.LINE_OUTCOMES,
    biosignals.biosignal_alarm_reasons: biosignals_sql.ALARM_REASONS,
    biosignals.biosignal_stream_rejects: biosignals_sql.INVALID_MESSAGES,
    biosignals.biosignal_stream_model_switch: biosignals_sql.SCORES_BY_ACTIVE_MODEL,
    biosignals.biosignal_stream_profile: biosignals_sql.MESSAGE_PROFILE,
    biosignals.biosignal_stream_hourly_risk: biosignals_sql.HOURLY_RISK,
    biosignals.biosignal_drift: biosignals_sql.FEATURE_DRIFT,
    biosignals.mortality_stream_accuracy: biosignals_sql.CONFUSION_CELLS,
    flowers.flowers_load: flowers_sql.VALIDATED_FLOWERS,
    flowers.flower_species_index: flowers_sql.SPECIES_INDEX,
    flowers.flower_split_exact_sizes: flowers_sql.EXACT_SPLIT,
    flowers.flower_one_hot: flowers_sql.ONE_HOT_SPECIES,
    flowers.flower_species_profile: flowers_sql.SPECIES_PROFILE,
    flowers.flower_pair_bins: flowers_sql.PAIR_BINS,
    flowers.flower_correlations: flowers_sql.CORRELATIONS,
    flowers.flower_baseline_metrics: flowers_sql.NEAREST_MEAN_METRICS,
}

# Use shorter intervals for queries that run on a wall-clock schedule.
FAST_TIMING_OPTIONS = {
    biosignals.biosignal_timed_run: {
        "schedule": Schedule(interval_seconds=2, run_seconds=5)
    },
    biosignals.biosignal_live_job: {"interval_seconds": 0.1},
}


@parametrize_data_dirs("medium", "odd", "empty")
@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query, data_dir):
    result_df = query(spark, data_dir, **FAST_TIMING_OPTIONS.get(query, {}))
    assert_same_table(result_df, run_sql(STATEMENTS[query], data_dir))
