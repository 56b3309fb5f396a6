"""DuckDB reference SQL for the queries on saved mortality models."""

from tablelearn.plans.icu_sql import WITH_RECORDS

# Scoring expressions. The input must have `features`, `intercept` and `coefficients` columns.
SCORE_COLUMNS = """
    list_sum([coefficients[i] * features[i] FOR i IN range(1, 22)]) AS risk,
    intercept + risk AS margin,
    1 / (1 + exp(-margin)) AS probability,
    (margin > 0)::INT AS prediction"""

IS_CURRENT_MODEL = "model_id = (SELECT max(model_id) FROM mortality_models)"

WITH_SCORES = f"""{WITH_RECORDS},
train_scores AS (SELECT *, {SCORE_COLUMNS} FROM train, mortality_models),
test_scores AS (SELECT *, {SCORE_COLUMNS} FROM test, mortality_models),
current_scores AS (SELECT * FROM test_scores WHERE {IS_CURRENT_MODEL})"""


def _auc_sql(scores_table: str, group_cols: str) -> str:
    """Build a ROC AUC subquery using the Mann-Whitney rank sum, with average ranks for ties."""
    return f"""(
        SELECT {group_cols}, sum(label) AS positives, sum(1 - label) AS negatives,
               (sum(label * mean_rank) - positives * (positives + 1) / 2)
                   / nullif(positives * negatives, 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY risk)
                        + (count(*) OVER (PARTITION BY {group_cols}, risk) - 1) / 2 AS mean_rank
              FROM {scores_table})
        GROUP BY {group_cols}
    )"""


MODEL_WEIGHTS = """
SELECT model_id, unnest(range(-1, 21))::INT AS term_no,
       unnest([intercept] || coefficients) AS weight
FROM mortality_models
"""

TEST_SCORES = f"""{WITH_SCORES}
SELECT line_id, label, margin, probability, prediction FROM current_scores
"""

CONFUSION_MATRICES = f"""{WITH_SCORES}
SELECT model_id, count(label) AS n_records,
       count(*) FILTER (label = 0 AND prediction = 0) AS true_negatives,
       count(*) FILTER (label = 0 AND prediction = 1) AS false_positives,
       count(*) FILTER (label = 1 AND prediction = 0) AS false_negatives,
       count(*) FILTER (label = 1 AND prediction = 1) AS true_positives,
       avg((label = prediction)::INT) AS accuracy,
       avg((label + prediction = 0)::INT) AS true_negative_share
FROM mortality_models LEFT JOIN test_scores USING (model_id) GROUP BY model_id
"""

CALIBRATION_BANDS = f"""{WITH_SCORES}
SELECT model_id, least(floor(10 * probability), 9)::INT AS band, count(*) AS n_records,
       avg(probability) AS mean_probability, avg(label) AS positive_share
FROM test_scores GROUP BY model_id, band
"""

TEST_AUCS = f"""{WITH_SCORES}
SELECT model_id, coalesce(positives, 0)::BIGINT AS n_positives,
       coalesce(negatives, 0)::BIGINT AS n_negatives, auc
FROM mortality_models LEFT JOIN {_auc_sql("test_scores", "model_id")} USING (model_id)
"""

ROC_CURVE = f"""{WITH_SCORES}
SELECT DISTINCT dense_rank() OVER falling AS point_no, margin,
       sum(label) OVER falling::BIGINT AS true_positives,
       sum(1 - label) OVER falling::BIGINT AS false_positives,
       true_positives / nullif(sum(label) OVER (), 0) AS true_positive_rate,
       false_positives / nullif(sum(1 - label) OVER (), 0) AS false_positive_rate
FROM current_scores WINDOW falling AS (ORDER BY margin DESC)
"""

ALARM_THRESHOLDS = f"""{WITH_SCORES},
deaths AS (
    SELECT model_id, margin, cume_dist() OVER (PARTITION BY model_id ORDER BY margin DESC) AS caught
    FROM test_scores WHERE label = 1
),
levels AS (
    SELECT model_id, wanted_sensitivity, max(margin) AS least_margin
    FROM (SELECT *, unnest([0.5, 0.8, 0.9, 0.95, 0.99])::DOUBLE AS wanted_sensitivity FROM deaths)
    WHERE caught >= wanted_sensitivity GROUP BY model_id, wanted_sensitivity
)
SELECT model_id, wanted_sensitivity, least_margin,
       count(*) FILTER (margin >= least_margin) AS n_alarms,
       avg(label) FILTER (margin >= least_margin) AS "precision",
       avg((margin >= least_margin)::INT) FILTER (label = 1) AS true_positive_rate,
       avg((margin >= least_margin)::INT) FILTER (label = 0) AS false_positive_rate
FROM levels JOIN test_scores USING (model_id) GROUP BY model_id, wanted_sensitivity, least_margin
"""

FOLD_AUC_SUMMARY = f"""{WITH_SCORES}
SELECT model_id, count(auc)::INT AS n_folds,
       avg(auc) AS mean_auc, min(auc) AS min_auc, max(auc) AS max_auc,
       n_folds > 0 AND row_number() OVER (ORDER BY round(mean_auc, 9) DESC, model_id) = 1 AS is_best
FROM mortality_models LEFT JOIN {_auc_sql("train_scores", "model_id, fold")} USING (model_id)
GROUP BY model_id
"""
